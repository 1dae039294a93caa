import pytest
from pyspark.sql import Row

from cinerank.operators import feeds
from cinerank.plans import feeds as fd
from conftest import assert_same

CASES = [
    (fd.hybrid_recs, fd.HYBRID_RECS_SQL),
    (fd.hybrid_recs_summed, fd.HYBRID_RECS_SUMMED_SQL),
    (fd.cold_start_fallback, fd.COLD_START_FALLBACK_SQL),
    (fd.guess_feed, fd.GUESS_FEED_SQL),
    (fd.wish_feed, fd.WISH_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def _worked_lists(spark):
    requests = spark.createDataFrame([Row(request_id=1, uid=50, anchor=7, num=3)])
    item = spark.createDataFrame([Row(src_mid=7, mid=7, score=0.9), Row(src_mid=7, mid=8, score=0.85)])
    content = spark.createDataFrame([Row(seed_mid=7, mid=7, score=4.0)])
    live = spark.createDataFrame([Row(uid=50, mid=9, score=3.5)])
    return requests, item, content, live


def test_hybrid_worked_case(spark):
    got = [(r.mid, round(r.score, 6), r.source)
           for r in feeds.hybrid(*_worked_lists(spark)).orderBy("rank").collect()]
    assert got == [(9, 1.4, "live"), (7, 1.2, "content"), (7, 0.27, "item")]


def test_hybrid_summed_worked_case(spark):
    got = [(r.mid, round(r.score, 6), r.sources)
           for r in feeds.hybrid(*_worked_lists(spark), combine="sum").orderBy("rank").collect()]
    assert got == [(7, 1.47, 2), (9, 1.4, 1), (8, 0.255, 1)]


def test_cold_start_picks_first_word_and_needs_preferences(spark):
    tops = spark.createDataFrame([Row(genres="Science", mid=1, score=4.0, rank=1),
                                  Row(genres="Science", mid=2, score=3.0, rank=2),
                                  Row(genres="Drama", mid=3, score=5.0, rank=1)])
    requests = spark.createDataFrame(
        [Row(request_id=1, uid=4, pref_genres=["Science Fiction", "Drama"], num=1),
         Row(request_id=2, uid=5, pref_genres=[], num=5),
         Row(request_id=3, uid=-3, pref_genres=[" Drama"], num=5),
         Row(request_id=4, uid=7, pref_genres=None, num=5)],
        "request_id long, uid long, pref_genres array<string>, num int")
    got = sorted((r.request_id, r.mid) for r in feeds.cold_start(requests, tops).collect())
    assert got == [(1, 1)]
