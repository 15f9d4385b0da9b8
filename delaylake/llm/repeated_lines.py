"""Lines that many documents share, kept once: sorted hash ranges and keep bitmaps.

Every long line is reduced to a hash.  The hashes are partitioned by range and
sorted by hash, document and position, so one pass over a partition sees the
first occurrence of a line and then all later ones.  Ranges cut between
documents, never only between hashes: a very common line spreads over many
partitions, and each partition reports its first and last hash (two rows at
most) so that the pass knows the whole count of a line that crosses a border.
The result is a small compressed bitmap per changed document, not its text.
"""

from __future__ import annotations

import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from delaylake.session import cut_lineage

NO_ID = -(1 << 63)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(line, doc_id, text_key, pos): hash and place of every line of at least ``min_chars``.

    Lines are compared without ASCII white space at both ends and with A-Z in
    lower case.  Rows without a ``doc_id`` count as one document.
    """

    def cut(batches):
        for batch in batches:
            lines, owners, positions = [], [], []
            for owner, text in enumerate(batch["text"].to_pylist()):
                for pos, line in enumerate((text or "").encode().split(b"\n")):
                    if len(line) >= min_chars:
                        key = line.strip().lower()
                        if len(key) >= min_chars and len(key.decode()) >= min_chars:
                            lines.append(xxhash.xxh3_128_digest(key))
                            owners.append(owner)
                            positions.append(pos)
            at = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.binary()), batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(positions, pa.int32())],
                ["line", "doc_id", "text_key", "pos"],
            )

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
    )
    return rows.mapInArrow(cut, "line binary, doc_id long, text_key long, pos int")


def _rows(batches):
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _border_counts(batches):
    """Documents and largest document of the first and the last line of a partition."""
    first = last = None
    for line, rows in groupby(_rows(batches), key=lambda r: r[0]):
        n, top, before = 0, None, None
        for _, doc, *_ in rows:
            top = doc if top is None else top
            n += doc != before or before is None
            before = doc
        last = (line, n, top)
        first = first or last
    found = list({x for x in (first, last) if x})
    yield pa.RecordBatch.from_arrays(
        [pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.int64()), pa.array([x[2] for x in found], pa.int64())],
        ["line", "n", "top"],
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, text_key, keep): compressed bitmap of the lines to keep, for documents that lose any.

    A line found in at least ``min_docs`` documents stays only in the one with
    the largest ``doc_id`` (there with all its repeats).  Lines beyond the end
    of a bitmap stay.
    """
    lines = long_lines(docs, min_chars)
    order = [F.col("line"), F.col("doc_id").desc()]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order, "text_key", "pos")
    ranged = cut_lineage(ranged)  # fixes the ranges, which both passes rely on
    borders = ranged.mapInArrow(_border_counts, "line binary, n long, top long")
    borders = borders.groupBy("line").agg(F.sum("n").alias("n"), F.max("top").alias("top"))
    across = {bytes(r["line"]): (r["n"], r["top"]) for r in borders.collect()}  # two lines per partition at most
    shared = docs.sparkSession.sparkContext.broadcast(across)

    def later_occurrences(batches):
        out: list[tuple[int, int, int]] = []

        def packed():
            columns = zip(*out) if out else ((), (), ())
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_key", "pos"])
            out.clear()
            return batch

        for line, rows in groupby(_rows(batches), key=lambda r: r[0]):
            known, top = shared.value.get(line, (None, None))
            held, docs_seen, before = [], 0, None
            for _, doc, text_key, pos in rows:
                top = doc if top is None else top
                docs_seen += doc != before or before is None
                before = doc
                if doc == top or known is not None and known < min_docs:
                    continue
                held.append((doc, text_key, pos))
                if known is not None or docs_seen >= min_docs:
                    out += held
                    held = []
                    if len(out) >= 50_000:
                        yield packed()
        yield packed()

    dropped = ranged.mapInArrow(later_occurrences, "doc_id long, text_key long, pos long")

    @F.arrow_udf(BinaryType())
    def bitmap(positions: pa.Array) -> pa.Array:
        maps = []
        for row in positions:
            gone = row.values.to_numpy(zero_copy_only=False)
            keep = np.ones(int(gone.max()) + 1, bool)
            keep[gone] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes() + bytes([len(keep) % 8])))
        return pa.array(maps, pa.binary())

    return dropped.groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("gone")).select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "text_key", bitmap("gone").alias("keep")
    )


KEPT = StructType([StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])


@F.arrow_udf(KEPT)
def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """The lines of a text that its bitmap keeps, with the number of lines before and dropped."""
    out = []
    for text, packed in zip(texts.to_pylist(), bitmaps.to_pylist()):
        lines = (text or "").split("\n")
        keep = np.ones(len(lines), bool)
        if packed is not None:
            raw = zlib.decompress(packed)
            bits = np.unpackbits(np.frombuffer(raw[:-1], np.uint8)).astype(bool)
            bits = bits[: len(bits) - (-raw[-1]) % 8]
            keep[: len(bits)] = bits
        stay = text or "" if keep.all() else "\n".join(line for line, k in zip(lines, keep) if k)
        out.append({"text": stay, "n_lines": len(lines), "n_dropped": int((~keep).sum())})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, out: str = "lines_kept") -> DataFrame:
    """``docs`` with a struct column ``out``: the text that stays, its lines before, its lines dropped.

    NULL and empty texts are one empty line and stay empty.  Equal rows get
    equal results; other columns pass through.
    """
    maps = keep_bitmaps(docs, min_chars, min_docs).select(
        F.struct("doc_id", "text_key").alias("_row_of_lines"), F.col("keep").alias("_keep_lines")
    )
    keyed = docs.withColumn("_row_of_lines", F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")))
    joined = keyed.join(maps, "_row_of_lines", "left")
    return joined.withColumn(out, kept_lines("text", "_keep_lines")).select(*docs.columns, out)


def line_digests(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per document: lines, dropped lines and the digest of what stays."""
    kept = drop_repeated_lines(docs.select("doc_id", "text"), min_chars, min_docs)
    return kept.select("doc_id", "lines_kept.n_lines", "lines_kept.n_dropped", F.sha2("lines_kept.text", 256).alias("kept_sha256"))
