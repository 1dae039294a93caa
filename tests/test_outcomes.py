import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinerank.operators import feeds, outcomes
from cinerank.plans import outcomes as op
from cinerank.plans.feeds import hybrid_recs
from conftest import assert_same

CASES = [
    (op.recommendation_reasons, op.RECOMMENDATION_REASONS_SQL),
    (op.feed_outcomes_job, op.FEED_OUTCOMES_SQL),
    (op.blend_tuning_job, op.BLEND_TUNING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def _at(day, second=0):
    return dt.datetime(2020, 1, day, 0, 0, second)


def test_outcomes_count_each_shown_movie_once_and_in_time(spark):
    # made-up requests and ratings for the test
    requests = spark.createDataFrame(
        [(1, "guess", 5, _at(1)), (2, "guess", 5, _at(1, 9)), (3, "wish", 6, _at(2)), (4, "wish", 7, _at(2))],
        "request_id long, feed string, uid long, requested_at timestamp")
    pages = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 10), (3, 12)], "request_id long, mid long")
    events = spark.createDataFrame(
        [(5, 10, _at(1, 5)), (5, 10, _at(1, 6)), (5, 11, _at(8)), (6, 10, _at(2)), (6, 12, _at(9, 1))],
        "uid long, mid long, logged_at timestamp")

    def counts(window):
        return sorted(tuple(r)[0:1] + tuple(r)[2:] for r in outcomes.feed_outcomes(requests, pages, events, window).collect())

    # Movie 11 is rated exactly seven days on; 12 a second too late; 10 at the moment of the request.
    assert counts(dt.timedelta(days=7)) == [("guess", 2, 0, 3, 2), ("wish", 2, 1, 2, 0)]
    assert counts(dt.timedelta(days=8)) == [("guess", 2, 0, 3, 2), ("wish", 2, 1, 2, 1)]
    assert counts(dt.timedelta(seconds=5)) == [("guess", 2, 0, 3, 1), ("wish", 2, 1, 2, 0)]


def test_usual_weights_hit_what_the_blended_feed_shows(spark, root):
    entries = feeds.list_entries(*op.blended_lists(spark, root, op.known_requests(spark, root))).checkpoint()
    wanted = entries.select("request_id", "mid").distinct().where("pmod(hash(request_id, mid), 3) = 0")
    shown = hybrid_recs(spark, root).select("request_id", "mid").distinct().join(wanted, ["request_id", "mid"], "left_semi")
    hits = {(r.item, r.content, r.live): r.hits for r in feeds.blend_hits(entries, wanted).collect()}
    assert len(hits) == 66 and hits[3, 3, 4] == shown.count() > 0


def test_reasons_read_the_recommended_movies_list(spark):
    # made-up lists for the test, with missing and odd scores
    recs = "uid long, recs array<struct<mid: long, score: double>>"
    lists = spark.createDataFrame([(1, [(10, 1.0), (11, 1.0), None, (None, 2.0)]), (1, [(10, 3.0)]), (2, [(10, 1.0)])], recs)
    near = spark.createDataFrame(
        [(10, [(20, 0.8), (21, 0.9), (22, 0.9), (10, 1.0), (23, float("nan")), (24, None), (20, 0.95)]), (20, [(11, 0.9)])],
        recs.replace("uid", "mid"))
    liked = spark.createDataFrame([(1, m) for m in (10, 20, 21, 22, 23, 24)] + [(2, 22), (2, 21)], "uid long, mid long")
    got = sorted(outcomes.reasons(lists, liked, near).select("uid", "mid", "because_mid", F.col("similarity")).collect())
    assert [tuple(r) for r in got] == [(1, 10, 20, 0.95), (1, 11, None, None), (2, 10, 21, 0.9)]
