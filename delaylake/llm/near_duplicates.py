"""Groups of nearly equal documents: circulant MinHash, banding, exact verification.

A document is the set of its word shingles.  Two fixed permutations give the
whole MinHash signature: the first scatters the shingles over a ring, the
second supplies the values, and coordinate *k* reads the second one shifted by
*k* places.  The values of all coordinates therefore lie side by side, and one
gather per shingle yields them all.

Documents that agree in a band of coordinates are candidates.  Equal sets are
one vertex from the start, so exact copies cost nothing further.  In each
bucket the vertex that meets most others is compared with all of them.  Where a
bucket still holds several components afterwards, its members are compared
across components if they share one of their rare shingles.  Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from delaylake.llm.components import components
from delaylake.session import cut_lineage, fresh_dir

RING = 1 << 20
BANDS = 40
ROWS = 6  # a pair at similarity 0.8 meets in no band with probability 5e-6
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


@lru_cache(maxsize=1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the value permutation as windows of all coordinates."""
    draw = np.random.Generator(np.random.PCG64(20240229))
    scatter, values = draw.permutation(RING).astype(np.int32), draw.permutation(RING).astype(np.int32)
    ring = np.concatenate((values, values[: BANDS * ROWS - 1]))
    return scatter, np.lib.stride_tricks.sliding_window_view(ring, BANDS * ROWS)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(MIX[3])
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words.

    Words are the parts between ASCII white space with A-Z in lower case; a
    text with fewer words has one shingle, without words none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = scramble(total * np.uint64(MIX[0]) + hashes[k : k + len(total)])
    return np.unique(total)


def band_keys(members: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the circulant MinHash signature."""
    scatter, windows = permutations()
    places = scatter[(members % np.uint64(RING)).astype(np.int64)]
    lowest = np.full(BANDS * ROWS, RING, np.int32)
    for start in range(0, len(places), 4096):
        np.minimum(lowest, windows[places[start : start + 4096]].min(axis=0), out=lowest)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in lowest.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = scramble(keys * np.uint64(MIX[1]) + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_key, node, n_shingles, bands) per document; node names its shingle set (NULL: empty)."""

    def sign(batches):
        for batch in batches:
            nodes, counts, bands = [], [], []
            for text in batch["text"]:
                members = shingles(text.as_py(), size)
                counts.append(len(members))
                nodes.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
                bands.append(band_keys(members) if len(members) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(nodes, pa.binary()), pa.array(counts, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "node", "n_shingles", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(sign, "doc_id long, text_key long, node binary, n_shingles long, bands array<long>")


def similar_sets(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    both = np.sort(np.concatenate((x, y)), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def sharing_rare_shingles(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs(a, b) of ``rest(node, n, root)`` with different roots that can share ``percent`` of their union.

    All sets are read in one order: first the shingles that no other component
    holds, then the rarest.  A similar pair meets early in that order, for
    behind its first common shingle both sets must still have room for the
    whole overlap.  So only the head of each set is matched.  A passage that
    many texts share stands at the end, and brings together only those texts
    that hold little else.  No similar pair is lost.
    """

    def unpack(batches):
        for batch in batches:
            found = [np.frombuffer(m.as_buffer(), np.int64) for m in batch["members"]]
            held = pa.array(found, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["n"], batch["root"], held], ["node", "n", "root", "held"])

    unpacked = rest.join(sets, "node").select("node", "n", "root", "members").mapInArrow(unpack, "node binary, n long, root binary, held array<long>")
    owned = unpacked.select("node", "n", "root", F.explode("held").alias("shingle"))
    spread_out = owned.groupBy("shingle").agg(F.count(F.lit(1)).alias("owners"), F.min("root").alias("low"), F.max("root").alias("high"))
    spread_out = spread_out.where("low != high").select("shingle", "owners")
    common = owned.select("node", "shingle").join(spread_out, "shingle").groupBy("node")
    ordered = common.agg(F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias("common")).join(rest, "node")
    alone = F.col("n") - F.size("common")
    room = F.floor(F.col("n") * (100 - percent) / 100) + 1 - alone
    heads = ordered.where(room > 0).select(
        "node", "n", "root", alone.alias("alone"), F.posexplode(F.slice("common", F.lit(1), room.cast("int"))).alias("at", "common")
    )
    heads = cut_lineage(heads.select("node", "n", "root", "common.shingle", (F.col("n") - F.col("alone") - F.col("at")).alias("left")))

    other = heads.select("shingle", F.col("node").alias("b"), F.col("n").alias("m"), F.col("root").alias("other"), F.col("left").alias("left_b"))
    smaller = (F.col("n") < F.col("m")) | ((F.col("n") == F.col("m")) & (F.col("node") < F.col("b")))
    reach = F.least("left", "left_b") * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    short = heads.where(F.col("left") * (100 + percent) >= F.col("n") * 2 * percent)
    return short.join(other, "shingle").where((F.col("root") != F.col("other")) & smaller & reach).select(F.col("node").alias("a"), "b").distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets share at least ``percent`` of their union."""

    @F.arrow_udf(BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = ((np.frombuffer(s.as_buffer(), np.uint64) for s in pair) for pair in zip(left, right))
        return pa.array([similar_sets(x, y, percent) for x, y in sides], pa.bool_())

    left = sets.select(F.col("node").alias("a"), F.col("members").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, group) for every row of ``docs(doc_id, text)``.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Documents without words (NULL and empty texts) link with nothing and keep
    their own id.  Rows that repeat a text under several ids, or an id with
    several texts, are documents of their own.  A NULL ``doc_id`` is never the
    smallest; a group of such rows alone has a NULL component.  ``text_key``
    tells rows of one id apart (xxhash64 of the text).  ``group`` is equal for
    the rows of one group, and NULL for texts without words, which have none.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "signatures")
    signatures(docs, size).write.parquet(path)
    rows = spark.read.parquet(path)

    nodes = rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("lowest"), F.min("n_shingles").alias("n"), F.min(F.struct("doc_id", "text_key")).alias("sample")
    )
    buckets = rows.where(F.col("node").isNotNull()).select("node", "n_shingles", F.explode("bands").alias("band"))
    buckets = buckets.groupBy("band", "node").agg(F.min("n_shingles").alias("n"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    met = cut_lineage(buckets.join(shared, "band"))

    # The texts of candidates are read again: only their full sets are ever needed.
    met_often = met.groupBy("node").agg(F.sum("held").alias("popular"))
    wanted = nodes.join(met_often, "node").select("node", "sample.*")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])

    def members(batches):
        for batch in batches:
            sets = [shingles(t.as_py(), size).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], ["node", "members"])

    sets = texts.join(wanted, same).select("node", "text").mapInArrow(members, "node binary, members binary")
    sets_path = fresh_dir(spark, "shingle-sets")
    sets.dropDuplicates(["node"]).write.parquet(sets_path)
    sets = spark.read.parquet(sets_path)

    near_size = (F.col("n") * 100 >= F.col("m") * percent) & (F.col("m") * 100 >= F.col("n") * percent)
    centre = met.join(met_often, "node").groupBy("band").agg(F.max(F.struct("popular", "node", "n")).alias("centre"))
    centred = met.join(centre.select("band", F.col("centre.node").alias("b"), F.col("centre.n").alias("m")), "band")
    first = centred.where(near_size & (F.col("node") != F.col("b"))).select(
        F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")
    ).distinct()
    links = cut_lineage(verified(first, sets, percent))

    joined = components(links)
    placed = met.join(joined, "node", "left").select("band", "node", "n", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rest = cut_lineage(placed.join(mixed.select("band"), "band").select("node", "n", "root").distinct())
    across = sharing_rare_shingles(rest, sets, percent)
    linked = components(links.unionAll(verified(across, sets, percent)))

    lowest = linked.join(nodes, "node").groupBy("root").agg(F.min("lowest").alias("lowest"))
    named = linked.join(lowest, "root").select("node", "root", F.col("lowest").alias("linked_id"))
    named = nodes.join(named, "node", "left").select(
        "node", F.coalesce("root", "node").alias("group"), F.when(F.col("root").isNull(), F.col("lowest")).otherwise(F.col("linked_id")).alias("component_id")
    )
    return rows.join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "group",
    )


def document_groups(docs: DataFrame, size: int = 4, percent: int = 80) -> DataFrame:
    """Per document: shingles, component and whether it is the one that stays."""
    groups = near_duplicate_groups(docs, size, percent)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
