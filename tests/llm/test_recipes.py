import hashlib
from collections import defaultdict

from cinerank.llm.recipes import exact_duplicates, identifier

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows):
    """Groups by whole normalised texts: for each text, its ids and digest."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    return {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}


def check(got, rows):
    want = brute(rows)
    stays = defaultdict(int)
    for r in got:
        ids = want[r.text_sha256]
        assert r.doc_id in ids and r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
        stays[r.text_sha256] += r.kept
    assert len(got) == len(rows)
    assert stays == dict.fromkeys(want, 1)


def test_groups_are_those_of_whole_texts(docs, rows):
    check(exact_duplicates(docs).collect(), rows)


def test_long_texts_that_differ_in_one_place(spark):
    base = " ".join(f"word{k * k % 9973}" for k in range(20_000))
    texts = [base, base.upper(), base[:70_000] + "X" + base[70_001:], base + " ", "é" + base, "É" + base, "a" * 50_000, "A" * 50_000, "a" * 50_001]
    rows = list(enumerate(texts))
    check(exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect(), rows)


def test_chunks_that_share_an_identifier_are_named_anew(docs, rows):
    def weak_at_first(chunk: bytes, seed: int) -> bytes:
        return identifier(chunk, seed) if seed > 1 else bytes(15) + bytes([len(chunk) % 3])

    check(exact_duplicates(docs, weak_at_first).collect(), rows)


def test_no_rows(nothing):
    assert exact_duplicates(nothing).collect() == []
