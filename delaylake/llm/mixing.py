"""Mixing sources to target weights, in fixed-length blocks of words.

The words of a source, document after document, form one long sequence that is
packed into blocks of equal length.  The output is a series of shards made of
slots.  A source has as many slots as its target asks for, and their numbers per
shard are drawn at random; a pseudorandom permutation of the source's block
numbers says which block fills which slot.  A second permutation starts when every block has been used once.
Blocks and slots meet in a join on source and block number.

Everything is an aggregate, a window over a bounded chunk of a source, or a
join on (source, chunk) or (source, block), so one source may hold most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
SHARD_SLOTS = 1024
CHUNKS = 4096
RUN_SLOTS = 4096
# Primes above any number of blocks, hence coprime to it.
STEPS = (1_000_000_000_039, 1_000_000_000_061, 1_000_000_000_063)


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """(src, source_size, target): words wanted of every source, from ``sizes(src, size)``.

    Sources in code point order, NULL last, take the weights in turn.  All
    targets together are ``share`` times all words; none is above ``most``
    times its source, and what a source cannot take is shared by weight among
    the others.  The windows here see one row per source.
    """
    totals = sizes.groupBy("src").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("src.source").asc_nulls_last())) - 1
    weighed = totals.select(
        "src", "source_size", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"), place.alias("place")
    ).withColumn("cap", F.col("source_size") * float(most))
    # Sources fill up in the order of cap / weight; the level is the first one that the next source does not reach.
    by_level = Window.orderBy("full_at", "place")
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    above = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = weighed.withColumn("full_at", F.col("cap") / F.col("weight"))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(below), F.lit(0.0))
    filled = filled.withColumn("level", left / F.sum("weight").over(above))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)["level"]
    return filled.select("src", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def numbered(rows: DataFrame, order: list, amount: str, totals: DataFrame) -> DataFrame:
    """``rows`` with ``start``: the sum of ``amount`` over all earlier rows of the same ``src``.

    ``totals(src, chunk, amount)`` holds the sums by chunk, so no window has to
    see a whole source.
    """
    earlier = Window.partitionBy("src").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.withColumn("before", F.coalesce(F.sum(amount).over(earlier), F.lit(0))).drop(amount)
    within = Window.partitionBy("src", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.withColumn("within", F.sum(amount).over(within) - F.col(amount))
    return running.join(before, ["src", "chunk"]).withColumn("start", F.col("before") + F.col("within")).drop("before", "within")


def permuted(i: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. n-1: steps by large primes, over the whole and over both halves."""

    def step(x: Column, size: Column, prime: int) -> Column:
        moved = x.cast("decimal(19,0)") * F.lit(prime).cast("decimal(14,0)") + F.pmod(F.xxhash64(seed, F.lit(prime)), F.lit(1 << 40))
        return F.pmod(moved, F.greatest(size, F.lit(1)).cast("decimal(19,0)")).cast("long")

    half = F.floor(n / 2).cast("long")
    first = step(i, n, STEPS[0])
    mixed = F.when(first < half, step(first, half, STEPS[1])).otherwise(half + step(first - half, n - half, STEPS[2]))
    return step(mixed, n, STEPS[1])


def drawn_slots(targets: DataFrame, seed: int) -> DataFrame:
    """(src, shard, slot, use, block): the block that fills each of a source's slots, and its how-manieth use.

    A source has as many slots as its target asks for.  Each slot draws its shard
    independently, so a source's counts over the shards are one multinomial draw,
    while its total stays exact.  The slots are laid out in runs that many tasks share.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS).cast("long")
    wanted = targets.where("source_size > 0").withColumn("blocks", blocks)
    wanted = wanted.withColumn("count", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")).where("count > 0")
    shards = F.ceil(F.sum("count").over(Window.partitionBy()) / SHARD_SLOTS).cast("long")
    runs = wanted.select("src", "blocks", "count", shards.alias("shards"), F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / RUN_SLOTS))).alias("run"))
    # A fixed number of partitions: the runs are small until they are laid out.
    runs = runs.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src", "run")
    end = F.least(F.col("count"), (F.col("run") + 1) * RUN_SLOTS) - 1
    slots = runs.select("src", "blocks", "shards", F.explode(F.sequence(F.col("run") * RUN_SLOTS, end)).alias("slot"))
    slots = slots.withColumn("use", F.floor(F.col("slot") / F.col("blocks")).cast("long")).where(F.col("use") < MOST_REPEATS)
    seeds = F.xxhash64(F.lit(seed), "src", "use")
    shard = F.pmod(F.xxhash64(F.lit(seed), "src", "slot"), F.col("shards"))
    return slots.select("src", shard.alias("shard"), "slot", "use", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), seeds).alias("block"))


def placed_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's place in its source's sequence of words, and the targets of the sources.

    The first frame has (doc_id, text_key, size, src, chunk, start, source_size, target).
    """
    sizes = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), n_words(F.col("text")).alias("size"), F.struct("source").alias("src"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CHUNKS)).alias("chunk"),
    )
    totals = sizes.groupBy("src", "chunk").agg(F.sum("size").alias("size"))
    targets = source_targets(totals)
    placed = numbered(sizes, ["doc_id", "size", "text_key"], "size", totals)
    # The targets reach the documents by (source, chunk): no join has a whole source under one key.
    known = totals.select("src", "chunk").join(targets, "src")
    return placed.join(known, ["src", "chunk"]), targets


def mixed_pieces(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents with every piece that the mix takes of them.

    One row per document and block it touches, with ``use`` NULL where the mix
    leaves the block out: columns of ``placed_documents`` and (shard, slot, use,
    from_word, words).  Documents without words have one row without a piece.
    """
    placed, targets = placed_documents(docs)
    ends = (F.col("start"), F.col("start") + F.col("size") - 1)
    first, last = (F.when(F.col("size") > 0, F.floor(x / BLOCK_WORDS)).otherwise(-1).cast("long") for x in ends)
    cut = placed.withColumn("block", F.explode(F.sequence(first, last)))
    start = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"))
    cut = cut.withColumns({"from_word": start - F.col("start"), "words": end - start})
    # There is a slot for every few blocks of text, so they are never broadcast.
    return cut.join(drawn_slots(targets, seed).hint("merge"), ["src", "block"], "left")


def taken_words(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it.

    NULL and empty texts have no words and none are taken; a NULL source is a
    source of its own.  Repeated rows are documents of their own, placed one
    after the other.
    """
    pieces = mixed_pieces(docs.select("doc_id", "text", "source"), seed)
    taken = F.sum(F.when(F.col("use").isNotNull(), F.col("words")).otherwise(0))
    firsts = [F.first(c).alias(c) for c in ("source_size", "target")]
    # Rows without words may share a place; their number is kept.
    rows = pieces.groupBy("src", "chunk", "start", "doc_id", "size", "text_key").agg(
        *firsts, taken.alias("taken"), F.when(F.col("size") == 0, F.count(F.lit(1))).otherwise(1).alias("rows")
    )
    return rows.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows").cast("long")))).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix as documents: the same columns, each text made of the pieces taken of it.

    Pieces of the first use come in reading order, then those of the second.
    Documents of which nothing is taken are gone.  Equal rows (same id and
    text) become one row that holds what is taken of all of them.  ``n_chars``
    follows the new text where the column exists.
    """
    pieces = mixed_pieces(docs, seed).where(F.col("use").isNotNull() & (F.col("words") > 0))
    lists = pieces.groupBy(F.struct("doc_id", "text_key").alias("_mix_row")).agg(
        F.array_sort(F.collect_list(F.struct("use", "from_word", "words"))).alias("_mix_pieces")
    )
    keyed = docs.withColumn("_mix_row", F.struct("doc_id", F.xxhash64("text").alias("text_key"))).dropDuplicates(["_mix_row"])
    joined = keyed.join(lists, "_mix_row")
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    joined = joined.withColumn("_mix_words", words)
    part = lambda p: F.array_join(F.slice("_mix_words", (p["from_word"] + 1).cast("int"), p["words"].cast("int")), "")
    mixed = joined.withColumn("text", F.array_join(F.transform("_mix_pieces", part), "\n"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
