"""Nearly equal embeddings: a neighbour graph refined through neighbours of neighbours.

The graph starts from vectors that lie close in several random orders.  A round
of refinement brings the neighbours of every vector together and keeps the
nearest for each; rounds go on until they add few links, the pairs at or above
the threshold.  Where many vectors are that close, a list is full of links and
may hide others.  The lists are then made twice as long, with all places for
vectors outside the component found so far, and the search goes on until no list
is full of links.  Inside a component all
vectors are compared, in blocks.  An audit measures the share of links found
for a sample of vectors against all others, and the search goes on with new
random orders until that share is high enough.

Equal vectors are one vertex with a count.  All blocks have a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.components import components
from delaylake.session import cut_lineage

NEIGHBOURS = 8  # places in a list at first
MIN_GAIN = 0.01  # share of new links that makes another refinement worth it
ORDERS = 10
BLOCK = 256
AUDITED = 2000
MIN_RECALL = 0.98
PAIR = "a long, b long, sim double"


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str], most: int | None = None) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches, cut after ``most`` rows."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys], axis=1) if keys else np.zeros((len(batch), 1))
        changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *changes], [*changes, len(batch)]):
            if held and (last != values[start]).any():
                yield pa.Table.from_batches(held)
                held = []
            last = values[start]
            while start < end:
                room = end - start if most is None else min(end - start, most - sum(map(len, held)))
                held.append(batch.slice(start, room))
                start += room
                if most is not None and sum(map(len, held)) == most:
                    yield pa.Table.from_batches(held)
                    held = []
    if held:
        yield pa.Table.from_batches(held)


def nearest_in_blocks(rows: DataFrame, keys: list[str], neighbours: int) -> DataFrame:
    """The nearest vectors of each row inside its block of the sorted ``rows(*keys, node, root, bar, embedding)``.

    Only neighbours of another ``root`` and nearer than the row's ``bar`` are worth a pair.
    """

    def compare(batches):
        for block in grouped(batches, keys, BLOCK):
            block = block.combine_chunks()
            nodes, roots, bars = (block[c].to_numpy() for c in ("node", "root", "bar"))
            unit = unit_rows(block["embedding"].combine_chunks())
            sims = unit @ unit.T
            sims[roots[:, None] == roots] = -2
            k = min(neighbours, len(nodes))
            nearest = np.argpartition(-sims, k - 1, axis=1)[:, :k]
            found = np.take_along_axis(sims, nearest, axis=1)
            a, at = np.nonzero(found > np.maximum(bars, -1)[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[nearest[a, at]]), pa.array(found[a, at])], ["a", "b", "sim"])

    return rows.mapInArrow(compare, PAIR)


def random_orders(vectors: DataFrame, width: int, seed: int, places: int) -> DataFrame:
    """Pairs of vectors of different roots that are near in one of several random orders."""

    def place(batches):
        planes = np.random.default_rng(seed).standard_normal((ORDERS, 30, width))
        for batch in batches:
            if len(batch):
                unit = unit_rows(batch["embedding"])
                for order in range(ORDERS):
                    spot = (unit @ planes[order].T > 0) @ (1 << np.arange(30, dtype=np.int64)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(batch), order)), pa.array(spot), batch["node"], batch["root"], pa.array(np.full(len(batch), -1.0)), batch["embedding"]],
                        ["order", "spot", "node", "root", "bar", "embedding"],
                    )

    kind = vectors.schema["embedding"].dataType.simpleString()
    spots = vectors.select("node", "root", "embedding").mapInArrow(place, f"order long, spot long, node long, root long, bar double, embedding {kind}")
    ranged = spots.repartitionByRange("order", "spot", "node").sortWithinPartitions("order", "spot", "node")
    return nearest_in_blocks(ranged, ["order"], places)


def best_neighbours(pairs: DataFrame, places: int) -> DataFrame:
    """(a, near): the nearest neighbours found for each vector."""
    near = F.slice(F.sort_array(F.collect_set(F.struct("sim", "b")), asc=False), 1, places)
    return pairs.groupBy("a").agg(near.alias("near"))


def refined(vectors: DataFrame, graph: DataFrame, places: int) -> DataFrame:
    """New pairs among the neighbours, in either direction, of every vector."""
    edges = graph.select("a", F.inline("near")).select("a", "b")
    around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    # A vector near very many others spreads them over several blocks.
    crowd = around.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    bars = graph.select(F.col("a").alias("node"), F.when(F.size("near") >= places, F.element_at("near", -1)["sim"]).otherwise(-1.0).alias("bar"))
    known = vectors.select("node", "root", "embedding").join(bars, "node")
    rows = around.join(crowd, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts"))).join(known, F.col("b") == F.col("node"))
    rows = rows.select(F.col("a").alias("centre"), "part", "node", "root", "bar", "embedding")
    met = rows.repartition("centre", "part").sortWithinPartitions("centre", "part", "node")
    return nearest_in_blocks(met, ["centre", "part"], places)


def neighbour_graph(vectors: DataFrame, width: int, seed: int, places: int, threshold: float) -> DataFrame:
    """(a, near): up to ``places`` nearest vectors of other roots, refined until few new links appear."""
    linked = F.sum(F.size(F.filter("near", lambda n: n["sim"] >= threshold)))
    graph = cut_lineage(best_neighbours(random_orders(vectors, width, seed, places), places))
    links = graph.agg(linked).first()[0] or 0
    while True:
        known = graph.select("a", F.inline("near")).select("a", "b", "sim")
        graph = cut_lineage(best_neighbours(known.unionAll(refined(vectors, graph, places)), places))
        before, links = links, graph.agg(linked).first()[0] or 0
        if links - before <= MIN_GAIN * links:
            return graph


def link_counts(vectors: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """(node, n_links): the copies of other vectors linked to each, searched in its whole component."""
    sizes = roots.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias("parts"))
    members = roots.join(sizes, "root").join(vectors, "node").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    spread = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    spread = spread.select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "copies", "embedding")

    def count(batches):
        for block in grouped(batches, ["root", "low", "high"]):
            block = block.combine_chunks()
            nodes, copies, part = (block[c].to_numpy() for c in ("node", "copies", "part"))
            unit = unit_rows(block["embedding"].combine_chunks())
            linked = (unit @ unit.T >= threshold) & (nodes[:, None] != nodes)
            if block["low"][0].as_py() != block["high"][0].as_py():
                linked &= part[:, None] != part
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(linked @ copies)], ["node", "n"])

    blocks = spread.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    return blocks.mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n_links"))


def audited_recall(vectors: DataFrame, found: DataFrame, threshold: float) -> float:
    """Share of the links of a sample of vectors (``AUDITED`` at most) that were found."""
    sample = vectors.select("node", "embedding").orderBy(F.xxhash64("node"), "node").limit(AUDITED).toArrow()
    if not len(sample):
        return 1.0
    nodes = sample["node"].to_numpy()
    shared = vectors.sparkSession.sparkContext.broadcast((nodes, unit_rows(sample["embedding"].combine_chunks())))

    def count(batches):
        own, queries = shared.value
        total = np.zeros(len(own), np.int64)
        for batch in batches:
            if len(batch):
                linked = (queries @ unit_rows(batch["embedding"]).T >= threshold) & (own[:, None] != batch["node"].to_numpy())
                total += linked @ batch["copies"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total)], ["node", "n"])

    true = vectors.select("node", "copies", "embedding").mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    seen = true.join(found, "node", "left").agg(F.sum(F.least("n", F.coalesce("n_links", F.lit(0)))), F.sum("n")).first()
    return seen[0] / seen[1] if seen[1] else 1.0


def linked_of_length(sound: DataFrame, width: int, threshold: float, min_recall: float) -> DataFrame:
    """(vec_id, n_links, component_id) per row of ``sound(vec_id, embedding, node)``, all of length ``width``."""
    classes = sound.groupBy("node").agg(F.min("vec_id").alias("lowest"), F.count(F.lit(1)).alias("copies"), F.min("embedding").alias("embedding"))
    vectors = cut_lineage(classes)

    roots, seed, places = vectors.select("node", F.col("node").alias("root")).where("false"), 0, NEIGHBOURS
    while True:
        # Only vectors outside a vector's component take places in its list.
        apart = vectors.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = cut_lineage(apart) if seed else apart
        graph = neighbour_graph(apart, width, seed, places, threshold)
        links = graph.select("a", F.inline("near")).where(F.col("sim") >= threshold).select("a", "b")
        full = graph.where((F.size("near") >= places) & (F.element_at("near", -1)["sim"] >= threshold))
        roots = cut_lineage(components(links.unionAll(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))))
        seed += 1
        if full.isEmpty():
            found = cut_lineage(link_counts(vectors, roots, threshold))
            if audited_recall(vectors, found, threshold) >= min_recall:
                break
        else:
            places *= 2

    lowest = roots.join(vectors, "node").groupBy("root").agg(F.min("lowest").alias("component"))
    placed = vectors.join(roots.join(lowest, "root"), "node", "left").join(found, "node", "left").select(
        "node", F.coalesce("component", "lowest").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n")
    )
    return sound.select("vec_id", "node").join(placed, "node").select("vec_id", F.col("n").alias("n_links"), F.col("component").alias("component_id"))


def linked_vectors(embeddings: DataFrame, threshold: float = 0.95, min_recall: float = MIN_RECALL) -> DataFrame:
    """Per row of ``embeddings(vec_id, embedding)``: links, component and whether it is the one that stays.

    ``n_links`` counts the other rows at a cosine of ``threshold`` or more,
    ``component_id`` is the smallest ``vec_id`` reachable.  Vectors that are
    NULL, zero, or hold NULL or non-finite components link with nothing; so do
    rows without ``vec_id``.  Vectors link with others of their length only.  Repeated rows are
    vectors of their own.  Other columns are ignored.
    """
    given = embeddings.select("vec_id", "embedding").withColumn("node", F.xxhash64("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    sound = given.where(usable).withColumn("width", F.size("embedding"))
    linked = given.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for (width,) in sound.select("width").distinct().orderBy("width").collect():
        linked = linked.unionAll(linked_of_length(sound.where(F.col("width") == width), width, threshold, min_recall))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
