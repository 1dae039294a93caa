import hashlib
import re

import pytest

from cinerank.llm.decontamination import contamination


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(rows, items, window=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(window, len(words))
        for k in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[k:k + n]), set()).add(str(item))
    spans = {len(w) for w in windows}
    for doc_id, text in rows:
        words, hit, found = words_of(text), set(), set()
        for n in spans:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= own
        yield repr((doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))


@pytest.mark.parametrize("short", [False, True])
def test_matches_a_plain_search(spark, docs, rows, short):
    text = {k: t for k, t in rows if k is not None}
    items = [(k, " ".join((text[k] or "").split()[a:b])) for k, a, b in ((2, 0, 25), (4, 3, 13), (5, 1, 400), (61, 20, 70), (62, 40, 55), (0, 0, 12))]
    items += [(10, items[0][1]), (10, items[0][1]), (11, None), (12, "  "), (13, "ten words that none of the documents hold in any place")]
    if short:
        items += [(20, "One"), (21, "two words"), (22, "ab ab ab"), (23, " ".join(text[7].split()[3:10]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(docs, benchmark).collect()
    assert sorted(repr(tuple(r)[:6]) for r in got) == sorted(plain(rows, items))
    assert any(r.contaminated for r in got)


def test_documents_shorter_than_a_window_are_clean(spark):
    """Quotes of 5 to 11 words from every place of a longer item."""
    words = [f"w{k}" for k in range(30)]
    rows = [(100 * n + k, " ".join(words[k:k + n])) for n in range(5, 12) for k in range(30 - n + 1)]
    items = [(1, " ".join(words))]
    got = contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(repr(tuple(r)[:6]) for r in got.collect()) == sorted(plain(rows, items))


def test_a_text_that_is_all_quotation(spark):
    """A long text equal to an item, and one that says the same words again and again."""
    long, again = " ".join(f"w{k}" for k in range(30_000)), "to be or not " * 500
    rows = [(1, long), (2, "so " + long), (3, again), (4, again[40:200])]
    got = contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(1, long), (2, again[:900])], "item_id long, text string"))
    assert sorted(repr(tuple(r)[:6]) for r in got.collect()) == sorted(plain(rows, [(1, long), (2, again[:900])]))


def test_no_rows(spark, docs, nothing):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contamination(nothing, benchmark).collect() == []
    assert not any(r.contaminated for r in contamination(docs, benchmark.limit(0)).collect())
