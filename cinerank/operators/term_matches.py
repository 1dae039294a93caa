"""Best documents for sets of terms, without a row for every match.

A common word stands in a fixed share of all documents, so joining queries to
postings makes rows with the product of both tables.  Here the postings are
dealt into blocks of documents and the queries into deals; the deals are asked
one after the other, so the postings are never copied.  A block scores a deal in
one task, and only a query's best documents of that block leave it.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.ranking import top_by_score
from cinerank.session import freed_shuffles, materialize, materialize_last

#: Postings and queries that one task scores, about.
POSTINGS_PER_BLOCK = 8_000_000
ASKS_PER_BLOCK = 131_072
#: Queries whose terms are Python objects at a time.
_ASKS_AT_ONCE = 8192


def _field_scores(lists: list[tuple[np.ndarray, np.ndarray]], need: int, total: np.ndarray,
                  count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents in at least ``need`` of the posting lists, and their summed
    weights.  ``total`` and ``count`` are zero before and after."""
    met = []
    for at, weight in lists:
        met.append(at[total[at] == 0])
        total[at] += weight
        count[at] += 1
    docs = np.concatenate(met)
    score, enough = total[docs], count[docs] >= need
    total[docs] = count[docs] = 0
    return docs[enough], score[enough]


def best_in_block(asks: pa.Table, lists: pa.Table, n: int) -> pa.Table:
    """The ``n`` best documents of one block for each of ``asks (ask, terms,
    need)``, ties to the lower mid; ``lists (field, term, entries)`` holds the
    block's postings."""
    entries = lists["entries"].combine_chunks()
    ends = np.cumsum(entries.value_lengths().to_numpy(zero_copy_only=False))[:-1]
    flat = entries.flatten()
    mids, places = np.unique(flat.field("mid").to_numpy(zero_copy_only=False), return_inverse=True)
    weights = flat.field("bm25").to_numpy(zero_copy_only=False)
    postings: dict[str, dict] = defaultdict(dict)
    for field, term, *posting in zip(lists["field"].to_pylist(), lists["term"].to_pylist(),
                                     np.split(places, ends), np.split(weights, ends), strict=True):
        postings[field][term] = posting
    total, best, count = np.zeros(len(mids)), np.zeros(len(mids)), np.zeros(len(mids), dtype=np.int32)
    found = []
    for ask, terms, need in (row for part in asks.select(["ask", "terms", "need"]).to_batches(_ASKS_AT_ONCE)
                             for row in zip(*(c.to_pylist() for c in part.columns), strict=True)):
        met = []
        for of_term in postings.values():
            if hits := [of_term[t] for t in terms if t in of_term]:
                docs, score = _field_scores(hits, need, total, count)
                met.append(docs[best[docs] == 0])
                best[docs] = np.maximum(best[docs], score)
        if not met:
            continue
        docs = np.concatenate(met)
        score = best[docs]
        best[docs] = 0
        if len(docs) > n:
            keep = score >= np.partition(score, -n)[-n]
            docs, score = docs[keep], score[keep]
        order = np.lexsort((docs, -score))[:n]
        found.append((np.full(len(order), ask), mids[docs[order]], score[order]))
    ask, mid, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else ([], [], [])
    return pa.table({"ask": pa.array(ask, pa.int64()), "mid": pa.array(mid, pa.int64()), "score": pa.array(score, pa.float64())})


def best_matches(postings: DataFrame, queries: DataFrame, key: str, n: int,
                 postings_per_block: int = POSTINGS_PER_BLOCK, asks_per_block: int = ASKS_PER_BLOCK) -> DataFrame:
    """The ``n`` best documents of each query: key, mid, score, rank.

    ``postings``: ``(mid, field, term, bm25)`` with positive weights.
    ``queries``: ``(<key>, terms, need)``; a document's score in a field is
    the sum over the query's terms there, provided it holds ``need`` of them,
    and its score the better field's.  Equal queries are answered once.
    Both tables are read more than once.
    """
    with freed_shuffles(postings.sparkSession):
        blocks = -(-max(1, postings.count()) // postings_per_block)
    queries = queries.select(key, F.array_sort("terms").alias("terms"), "need")
    sets = materialize(queries.groupBy("terms", "need").agg(F.min(key).alias("ask")), "term_sets")
    deals = -(-max(1, sets.count()) // asks_per_block)

    def best() -> DataFrame:
        lists = materialize(
            postings.join(sets.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi")
            .groupBy(F.pmod(F.xxhash64("mid"), F.lit(blocks)).alias("block"), "field", "term")
            .agg(F.collect_list(F.struct("mid", "bm25")).alias("entries")), "posting_lists")
        asks = sets.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        # Each deal is written before the next, so that one copy of the postings is on its way at a time.
        found = [materialize(
            asks.where(F.pmod(F.xxhash64("ask"), F.lit(deals)) == deal).groupBy("block").cogroup(lists.groupBy("block"))
            .applyInArrow(lambda a, b: best_in_block(a, b, n), "ask long, mid long, score double"), "block_matches")
            for deal in range(deals)]
        return top_by_score(reduce(DataFrame.unionByName, found), ["ask"], n)

    askers = queries.join(sets, ["terms", "need"]).select(key, "ask")
    return (materialize_last(best, "best_matches").join(askers, "ask")
            .select(key, "mid", "score", F.col("rank").cast("int")))
