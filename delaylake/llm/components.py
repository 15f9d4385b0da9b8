"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a vertex to the smallest vertex around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.join(low, "a").where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach a vertex and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionAll(low.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every vertex of ``links(a, b)``; the root is the smallest vertex reachable.

    Links have no direction, repeats and loops are harmless, and a vertex
    without a link to another has no row.  Each round works on the links
    alone, keeps their number and is written to the checkpoint folder; it ends
    when a round changes nothing, after a number of rounds that grows with the
    logarithm of the number of vertices.
    """
    current = cut_lineage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    mark = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        mark = seen
        current = cut_lineage(_small_star(_large_star(current)))
