from collections import Counter, defaultdict
from zlib import crc32

from hypothesis import given
from hypothesis import strategies as st

from delaylake.llm import sharding

SIZES = st.lists(st.integers(0, 50), max_size=60)


def plain_best_fit(sizes, capacity):
    """The same packing by looking at every bin."""
    rooms, found = [], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(room, b) for b, room in enumerate(rooms) if room >= sizes[item]]
        if fitting:
            found[item] = min(fitting)[1]
        else:
            found[item] = len(rooms)
            rooms.append(capacity)
        rooms[found[item]] -= sizes[item]
    return found


@given(SIZES, st.integers(1, 60))
def test_items_enter_the_tightest_bin(sizes, capacity):
    assert sharding.best_fit_decreasing(sizes, capacity) == plain_best_fit(sizes, capacity)


@given(SIZES, st.integers(1, 9))
def test_even_packing_uses_the_bins_given(sizes, bins):
    found = sharding.evenly_packed(sizes, bins)
    loads = Counter()
    for size, at in zip(sizes, found, strict=True):
        loads[at] += size
    assert all(0 <= at < bins for at in found)
    # Without an item above the fair share, no bin holds more than a fair share and the largest item.
    if max(sizes, default=0) * bins <= sum(sizes):
        assert max(loads.values(), default=0) <= 2 * (-(-sum(sizes) // bins)) + 1


def test_every_document_gets_one_slot_of_a_shard(docs, texts):
    docs = docs.unionAll(docs.where("doc_id in (1, 3)")).withColumnRenamed("n_lines", "shard")  # repeated rows, a clashing name
    rows = sharding.shard_slots(docs, 4).collect()
    text_of = dict(texts)
    assert sorted(r.doc_id for r in rows) == sorted([*text_of, 1, 3])
    slots, shards_of = defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (text_of[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, crc32(raw), "bytes", None)
        slots[r.shard].append(r.slot)
        shards_of[raw].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards_of.values())


def test_slots_have_no_gaps_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 7)
    rows = spark.range(500).selectExpr("id", "cast(if(id < 300, 0, id % 5) as int) as shard")
    slots = defaultdict(list)
    for r in sharding.numbered(rows, ["id"]).collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_near_equal_and_none_passes_a_capacity(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "repeat(cast(id % 4500 as string), cast(id % 37 as int)) as text")
    loads = [r[0] for r in sharding.shard_slots(docs, 6).groupBy("shard").agg({"size": "sum"}).select("sum(size)").collect()]
    assert len(loads) == 6 and max(loads) - min(loads) < 0.02 * max(loads)
    capped = sharding.measured(sharding.sharded(docs, capacity=50_000)).groupBy("shard").agg({"_size": "sum"})
    loads = [r[1] for r in capped.collect()]
    assert max(loads) <= 50_000 and len(loads) <= sum(loads) // 50_000 + 2


def test_all_columns_pass_and_no_documents_give_no_shards(docs, no_docs):
    assert sharding.sharded(docs, 3).columns == [*docs.columns, "shard"]
    assert sharding.sharded(docs, 3).count() == docs.count()
    assert sharding.shard_slots(no_docs).collect() == []
