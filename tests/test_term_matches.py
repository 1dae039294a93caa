"""Blocked search gives what scoring every match gives."""

import random
from collections import defaultdict

import pyarrow as pa

from cinerank.operators import term_matches


def _made_up(n_docs=300, n_queries=60):
    """Postings where 'common' stands in every document, and queries; weights are sixteenths, so sums are exact."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(12)]
    postings = [(mid, field, term, draw.randint(1, 40) / 16) for mid in range(n_docs) for field in ("name", "descri")
                for term in ["common", *draw.sample(words, 3)]]
    queries = [(q, ["common", *draw.sample(words, draw.randint(1, 5))], 1 + q % 3) for q in range(n_queries)]
    return postings, queries


def _plain(postings, queries, n):
    out = {}
    for q, terms, need in queries:
        hits = defaultdict(list)
        for mid, field, term, weight in postings:
            if term in terms:
                hits[mid, field].append(weight)
        best = defaultdict(float)
        for (mid, _), weights in hits.items():
            if len(weights) >= need:
                best[mid] = max(best[mid], sum(weights))
        for rank, (mid, score) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:n], 1):
            out[q, rank] = (mid, score)
    return out


def test_matches_plain_scoring_over_many_blocks(spark):
    postings, queries = _made_up()
    got = term_matches.best_matches(
        spark.createDataFrame(postings, "mid long, field string, term string, bm25 double"),
        spark.createDataFrame(queries, "q long, terms array<string>, need int"), "q", 7, 500, 25).collect()
    assert {(r.q, r.rank): (r.mid, r.score) for r in got} == _plain(postings, queries, 7)


def test_a_word_in_every_document_leaves_a_block_with_the_best_only():
    entries = [{"mid": m, "bm25": 1.0 + m % 5} for m in range(5000)]
    kind = pa.list_(pa.struct([("mid", pa.int64()), ("bm25", pa.float64())]))
    lists = pa.table({"field": ["name"], "term": ["common"], "entries": pa.array([entries], kind)})
    asks = pa.table({"ask": list(range(50)), "terms": [["common"]] * 50, "need": [1] * 50})
    got = term_matches.best_in_block(asks, lists, 3)
    assert got.num_rows == 150 and got["mid"].to_pylist()[:3] == [4, 9, 14]


def test_more_queries_move_no_more_postings(spark, monkeypatch):
    """Each deal of queries reads the written postings; none gets copies of its own."""
    postings, queries = _made_up()
    moved = []

    def recorded(df, name, write=term_matches.materialize):
        moved.append((name, df._jdf.queryExecution().optimizedPlan().toString().count("Generate explode")))
        return write(df, name)

    monkeypatch.setattr(term_matches, "materialize", recorded)
    term_matches.best_matches(
        spark.createDataFrame(postings, "mid long, field string, term string, bm25 double"),
        spark.createDataFrame(queries, "q long, terms array<string>, need int"), "q", 7, 500, 25).collect()
    # Only the queries are dealt to every block.
    assert [n for name, n in moved if name == "block_matches"] == [1] * 3
