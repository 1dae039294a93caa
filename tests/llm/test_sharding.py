import zlib
from collections import Counter, defaultdict

from cinerank.llm.sharding import shard_documents


def test_counts_are_even_and_slots_gapless(docs, rows):
    got = shard_documents(docs, 7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(slots) == 7
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_end_up_together(docs):
    homes = defaultdict(set)
    for r in shard_documents(docs, 7).collect():
        homes[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in homes.values())


def test_a_group_larger_than_a_shard_fills_whole_shards(spark):
    docs = spark.createDataFrame([(i, "same" if i % 3 == 0 else f"text {i}") for i in range(600)], "doc_id long, text string")
    held = Counter(r.shard for r in shard_documents(docs, 10).collect() if r.size == 20)
    assert sum(held.values()) == 200
    assert len(held) <= 5  # 60 rows a shard; 4 shards would do


def test_copies_meet_where_every_text_has_one(spark):
    docs = spark.createDataFrame([(i, f"text {i % 2000}") for i in range(4000)], "doc_id long, text string")
    homes, sizes = defaultdict(set), Counter()
    for r in shard_documents(docs, 7).collect():
        homes[r.text_crc32].add(r.shard)
        sizes[r.shard] += 1
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(len(s) > 1 for s in homes.values()) <= 7  # an odd quota splits a pair


def test_no_rows(nothing):
    assert shard_documents(nothing).collect() == []
