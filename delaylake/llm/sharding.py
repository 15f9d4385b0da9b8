"""Shards of documents, packed by size with documents of equal text kept together.

Groups of equal texts are the indivisible items.  They are packed best-fit
decreasing: from the largest to the smallest, each enters the shard with the
least room that still holds it, found in a balanced search tree.  Groups far
smaller than a shard are first gathered into parcels by the hash of their text,
so the number of items follows the number of shards, not of documents.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.session import cut_lineage

SHARDS = 24
ROW_BYTES = 8  # what a document takes besides its text
PARCELS_PER_SHARD = 512
ROWS_PER_RANGE = 10_000


# A tree is None or (key, priority, left, right): ordered by key from left to
# right and by random priority from top to bottom, which keeps it balanced.

def split(tree, key):
    """The trees of the keys below ``key`` and of the others."""
    if tree is None:
        return None, None
    own, priority, left, right = tree
    if own < key:
        low, high = split(right, key)
        return (own, priority, left, low), high
    low, high = split(left, key)
    return low, (own, priority, high, right)


def merged(low, high):
    """One tree of two, all keys of ``low`` being smaller."""
    if low is None or high is None:
        return low or high
    if low[1] > high[1]:
        return *low[:3], merged(low[3], high)
    return *high[:2], merged(low, high[2]), high[3]


def without_first(tree):
    """The smallest key and the tree without it."""
    key, priority, left, right = tree
    if left is None:
        return key, right
    first, rest = without_first(left)
    return first, (key, priority, rest, right)


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of every item, using few bins of ``capacity``; a larger item gets a bin of its own."""
    draw = random.Random(0).random
    bins, rooms, used = [0] * len(sizes), None, 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        tight, fitting = split(rooms, (sizes[item],))
        if fitting is None:
            room, bins[item], used = capacity, used, used + 1
        else:
            (room, bins[item]), fitting = without_first(fitting)
        low, high = split(merged(tight, fitting), key := (room - sizes[item], bins[item]))
        rooms = merged(merged(low, (key, draw(), None, None)), high)
    return bins


def evenly_packed(sizes: list[int], bins: int) -> list[int]:
    """The bin of every item, with the smallest capacity found at which ``bins`` suffice.

    An item above the fair share of what is left takes a bin for itself.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left, alone, found = sum(sizes), 0, [0] * len(sizes)
    while alone < min(bins - 1, len(order)) and sizes[order[alone]] * (bins - alone) > left:
        found[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    packed = [sizes[i] for i in rest]
    low = -(-left // (bins - alone))
    high = 2 * low + 1  # two bins together hold more than one capacity, so this suffices
    best = best_fit_decreasing(packed, high)
    while high - low > low // 10_000:
        middle = (low + high) // 2
        tried = best_fit_decreasing(packed, middle)
        if max(tried, default=0) < bins - alone:
            best, high = tried, middle
        else:
            low = middle + 1
    for item, at in zip(rest, best):
        found[item] = alone + at
    return found


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with each text's size in bytes and hash; a NULL text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"_size": (F.octet_length(text) + ROW_BYTES).cast("long"), "_text_key": F.xxhash64(text)})


def placed(rows: DataFrame, shards: int | None = SHARDS, capacity: int | None = None) -> DataFrame:
    """``rows``, which ``measured`` made, with their ``shard``.

    With a ``capacity`` in bytes the shards are as few as the packing finds.
    """
    total = rows.agg(F.sum("_size")).first()[0] or 0
    wanted = max(1, -(-total // capacity)) if capacity else shards
    parcels = wanted * PARCELS_PER_SHARD
    # Both kinds of items are bounded: at most one group per parcel's worth of bytes stands alone.
    alone = F.col("size").cast("decimal(38,0)") * parcels >= total
    groups = rows.groupBy("_text_key").agg(F.sum("_size").alias("size"))
    items = groups.groupBy(
        alone.alias("alone"), F.when(alone, F.col("_text_key")).otherwise(F.pmod("_text_key", F.lit(parcels))).alias("item")
    ).agg(F.sum("size").alias("size")).orderBy("alone", "item").collect()
    sizes = [i.size for i in items]
    bins = best_fit_decreasing(sizes, capacity) if capacity else evenly_packed(sizes, shards)

    def shard_of(kind: bool, key: str, shard: str) -> DataFrame:
        found = [(i.item, b) for i, b in zip(items, bins) if i.alone == kind]
        return F.broadcast(rows.sparkSession.createDataFrame(found, f"{key} long, {shard} int"))

    out = rows.withColumn("_parcel", F.pmod("_text_key", F.lit(parcels)))
    out = out.join(shard_of(True, "_text_key", "_own"), "_text_key", "left").join(shard_of(False, "_parcel", "_shared"), "_parcel", "left")
    return out.withColumn("shard", F.coalesce("_own", "_shared")).drop("_own", "_shared", "_parcel")


def sharded(docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None) -> DataFrame:
    """Every document with its ``shard``, from 0 on.

    Give ``shards`` for that many shards of near-equal size, or ``capacity`` for
    as few as possible of at most so many bytes.  Documents of equal text share
    a shard, NULL counting as empty; a group larger than a shard has one to
    itself.  All columns pass through; one called ``shard`` is replaced.
    """
    return placed(measured(docs), shards, capacity).select(*[c for c in docs.columns if c != "shard"], "shard")


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``slot``, which counts the rows of each shard from 0 without gaps.

    A shard is cut into ranges of rows by hash; each range is counted on its own
    and starts where the ranges before it end, so no task sorts a whole shard.
    """
    ranges = rows.count() // ROWS_PER_RANGE + 1
    rows = rows.withColumn("_range", F.pmod(F.xxhash64(*order), F.lit(ranges)))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_rows"))
    starts = starts.select("shard", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_range").orderBy(*order))
    return rows.join(starts, ["shard", "_range"]).withColumn("slot", F.col("_start") + place - 1).drop("_range", "_start")


def shard_slots(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    The law is ``bytes``: shards are near-equal in size.  ``grown_shard``, the
    place with one more shard, only exists for placement by key and is NULL.
    """
    rows = measured(docs.select("doc_id", "text")).select(
        "doc_id", "_size", "_text_key", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    rows = placed(cut_lineage(rows), shards)  # a few bytes per document, in place of its text
    return numbered(rows, ["doc_id", "_text_key", "_size"]).select(
        "doc_id", F.col("_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
