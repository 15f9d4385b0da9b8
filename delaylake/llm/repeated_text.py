"""Long byte strings that occur more than once in a corpus, removed everywhere.

Sorting every suffix of a corpus is hopeless in one place, so the places where
a repeat can end are found first.  Each window of ``LENGTH`` bytes picks one
``GRAM`` inside it by the smallest hash; equal windows pick the same one, so a
window can only be repeated if its gram is.  Around a repeated gram, windows
with equal surroundings are repeated as a whole.  What remains are the borders
of repeats: the windows there are cut into short runs that share all but a few
bytes, and runs with the same shared bytes meet in one block, where a suffix
order over bytes (the shared part is one symbol) shows which windows also start
elsewhere.  Shared bytes with more runs than a block holds have their windows
counted one by one over all tasks instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.near_duplicates import MIX, scramble
from delaylake.llm.near_vectors import grouped
from delaylake.llm.suffixes import repeated_starts
from delaylake.session import WorkTables

LENGTH = 200
GRAM = 50
RUN = 11  # windows that are judged together; they share LENGTH - RUN + 1 bytes
PIECE = 1 << 22
BLOCK_STRINGS = 10_000


def sliding(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over every run of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = combine(values[:-done], values[done:])
        done *= 2
    return combine(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """64-bit hashes of all runs of ``GRAM`` bytes."""
    single = scramble(raw.astype(np.uint64) + np.uint64(MIX[2]))
    values, done = single, 1
    mix = lambda a, b: scramble(a * np.uint64(MIX[0]) + b)
    while 2 * done <= GRAM:
        values = mix(values[:-done], values[done:])
        done *= 2
    return mix(values[: len(values) - (GRAM - done)], values[GRAM - done :]) if done < GRAM else values


def picked_grams(raw: bytes) -> list[np.ndarray]:
    """Columns gram, surroundings, place, first, last: every picked gram and the windows that pick it."""
    found = [[np.zeros(0, np.int64)] * 5]
    for offset in range(0, max(len(raw) - LENGTH + 1, 0), PIECE):
        piece = np.frombuffer(raw, np.uint8)[offset : offset + PIECE + LENGTH - 1]
        hashes = gram_hashes(piece)
        ranked = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
        place = (sliding(ranked, LENGTH - GRAM + 1, np.minimum) & np.uint64(0xFFFFFF)).astype(np.int64)
        edges = np.flatnonzero(place[1:] != place[:-1])
        firsts, lasts = np.append(0, edges + 1), np.append(edges, len(place) - 1)
        places = place[firsts]
        spots = zip((firsts + offset).tolist(), (lasts + offset + LENGTH).tolist(), (places - firsts).tolist())
        around = np.array([xxhash.xxh3_64_intdigest(raw[a:b], seed=at) for a, b, at in spots], np.uint64)
        found.append([hashes[places].view(np.int64), around.view(np.int64), places + offset, firsts + offset, lasts + offset])
    return [np.concatenate(column) for column in zip(*found)]


def border_runs(raw: bytes, places: list[dict]) -> list[tuple[bytes, bytes, bytes, int]]:
    """(shared, left, right, start): runs of windows, on a grid that hangs on the gram."""
    starts = set()  # grids of neighbouring grams may coincide
    for spot in places:
        grid = spot["place"] - (LENGTH - GRAM)
        starts.update(grid + k * RUN for k in range((spot["first"] - grid) // RUN, (spot["last"] - grid) // RUN + 1))
    runs = []
    for start in sorted(starts):
        low, high = start + RUN - 1, start + LENGTH
        if low >= 0 and high <= len(raw):
            runs.append((xxhash.xxh3_128_digest(raw[low:high]), raw[max(start, 0) : low], raw[high : high + RUN - 1], start))
    return runs


def repeated_windows(rows: list[dict]) -> np.ndarray:
    """For runs (shared, left, right): which of their windows also start in another run."""
    side = RUN - 1
    symbols = np.empty((len(rows), 2 * side + 1), np.int64)
    symbols[:] = 1_000_000 + np.arange(symbols.size).reshape(symbols.shape)  # beyond a text's end nothing is equal
    cores: dict[bytes, int] = {}
    for k, row in enumerate(rows):
        left, right = row["left"], row["right"]
        symbols[k, side - len(left) : side] = list(left)
        symbols[k, side + 1 : side + 1 + len(right)] = list(right)
        symbols[k, side] = 256 + cores.setdefault(row["shared"], len(cores))
    return repeated_starts(symbols.ravel(), RUN).reshape(symbols.shape)[:, :RUN]


def counted_windows(runs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end): windows of different ``runs`` that also start in another run."""
    side, window = RUN - 1, F.col("window")
    windows = runs.withColumn("window", F.explode(F.sequence(F.lit(0), F.lit(side)))).where(
        (F.length("left") >= side - window) & (F.length("right") >= window)
    ).withColumns({
        "before": F.substring("left", F.length("left") - side + window + 1, side - window), "after": F.substring("right", F.lit(1), window)
    })
    same = ["shared", "window", "before", "after"]
    again = windows.groupBy(*same).count().where("count > 1").select(*same)
    start = F.col("start") + window
    return windows.join(again, same).select("doc_id", "text_key", start.alias("start"), (start + LENGTH).alias("end"))


def gram_table(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, gram, around, place, first, last) of every picked gram."""
    names = ["gram", "around", "place", "first", "last"]
    kinds = [pa.int64()] * 2 + [pa.int32()] * 3

    def pick(batches):
        for batch in batches:
            grams = [picked_grams((text.as_py() or "").encode()) for text in batch["text"]]
            owner = pa.array(np.repeat(np.arange(len(grams)), [len(own[0]) for own in grams]))
            columns = [pa.array(np.concatenate(column)).cast(kind) for column, kind in zip(zip(*grams), kinds)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(owner), batch["text_key"].take(owner), *columns], ["doc_id", "text_key", *names])

    return texts.mapInArrow(pick, "doc_id long, text_key long, gram long, around long, place int, first int, last int")


def run_table(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, shared, left, right, start): the border runs of ``texts`` with their ``places``."""

    def cut(batches):
        for batch in batches:
            runs = [border_runs(t.encode(), p) for t, p in zip(batch["text"].to_pylist(), batch["places"].to_pylist())]
            owner = pa.array(np.repeat(np.arange(len(runs)), [len(r) for r in runs]))
            flat = [run for own in runs for run in own]
            columns = [pa.array([run[k] for run in flat], kind) for k, kind in enumerate([pa.binary()] * 3 + [pa.int32()])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(owner), batch["text_key"].take(owner), *columns], ["doc_id", "text_key", "shared", "left", "right", "start"]
            )

    return texts.mapInArrow(cut, "doc_id long, text_key long, shared binary, left binary, right binary, start int")


def compared_runs(distinct: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end): windows that start in several ``distinct`` runs, by suffix order."""

    def compare(batches):
        held: list[dict] = []

        def spans():
            seen = repeated_windows(held)
            at, window = np.nonzero(seen & np.array([r["n"] == 1 for r in held])[:, None])
            starts = np.array([r["start"] for r in held], np.int64)[at] + window
            columns = [pa.array([held[i][c] for i in at], pa.int64()) for c in ("doc_id", "text_key")]
            return pa.RecordBatch.from_arrays([*columns, pa.array(starts, pa.int32()), pa.array(starts + LENGTH, pa.int32())], ["doc_id", "text_key", "start", "end"])

        for block in grouped(batches, ["shared"]):
            if len(block) > 1:
                held += block.to_pylist()
                if len(held) >= BLOCK_STRINGS:
                    yield spans()
                    held = []
        if held:
            yield spans()

    met = distinct.repartition("shared").sortWithinPartitions("shared")
    return met.mapInArrow(compare, "doc_id long, text_key long, start int, end int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end): bytes inside windows of ``LENGTH`` that also start elsewhere."""
    work = WorkTables(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    grams = work.write("grams", gram_table(texts))
    hits = work.write("repeated-grams", grams.join(grams.groupBy("gram").count().where("count > 1").select("gram"), "gram"))
    work.remove("grams")

    own = F.struct("doc_id", "text_key", "place", "first", "last")
    alike = work.write("surroundings", hits.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(own).alias("sample")))
    whole = work.write("whole-spans", hits.join(alike.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "doc_id", "text_key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")
    ))
    work.remove("repeated-grams")

    # Where the surroundings of a gram differ, one of each kind is compared with the others.
    differing = alike.groupBy("gram").count().where("count > 1").select("gram")
    borders = alike.join(differing, "gram").select("sample.*").groupBy(F.struct("doc_id", "text_key").alias("key")).agg(
        F.collect_set(F.struct("place", "first", "last")).alias("places")
    )
    keyed = texts.select(F.struct("doc_id", "text_key").alias("key"), "text").join(borders, "key").select("key.*", "text", "places")
    runs = work.write("border-runs", run_table(keyed))
    work.remove("surroundings")

    same = ["shared", "left", "right"]
    first = F.min(F.struct("doc_id", "text_key", "start")).alias("first")
    distinct = work.write("distinct-runs", runs.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), first).select(*same, "n", "first.*"))
    equal = runs.join(distinct.where("n > 1").select(*same), same).where(F.length("left") + F.length("right") >= RUN - 1).select(
        "doc_id", "text_key", (F.col("start") + RUN - 1 - F.length("left")).alias("start"), (F.col("start") + LENGTH + F.length("right")).alias("end")
    )
    crowded = work.write("crowded-strings", distinct.groupBy("shared").count().where(F.col("count") > BLOCK_STRINGS).select("shared"))
    partly = compared_runs(distinct.join(crowded, "shared", "left_anti"))
    counted = counted_windows(distinct.join(crowded, "shared", "left_semi"))
    border = work.write("border-spans", equal.unionAll(partly).unionAll(counted))
    work.remove("border-runs", "distinct-runs", "crowded-strings")
    return whole.unionAll(border)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row of ``docs(doc_id, text)``.

    Texts are judged as UTF-8 bytes and never across documents; ``kept`` holds
    the bytes outside all repeated windows.  NULL and empty texts have no
    bytes; texts shorter than ``LENGTH`` stay whole; repeated rows repeat each
    other and lose all such windows.
    """
    spans = repeated_spans(docs).groupBy(F.struct("doc_id", "text_key").alias("key")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    joined = docs.select("doc_id", key.alias("key"), "text").join(spans, "key", "left").select("doc_id", "text", "spans")

    def remove(batches):
        for batch in batches:
            counts, kept = [], []
            for text, own in zip(batch["text"].to_pylist(), batch["spans"]):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int32)
                if own.is_valid:
                    np.add.at(edges, own.values.field("start").to_numpy(), 1)
                    np.add.at(edges, own.values.field("end").to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                counts.append((len(raw), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum())))
                kept.append(raw[~gone].tobytes())
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs and the digest of what stays."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
