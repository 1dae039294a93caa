import datetime as dt
import random

import pytest
from pyspark.sql import Row

from cinerank.operators import maintenance as mt
from cinerank.plans import maintenance as mp
from conftest import assert_same

CASES = [
    (mp.user_changes_job, mp.USER_CHANGES_SQL),
    (mp.tag_writes_job, mp.TAG_WRITES_SQL),
    (mp.deletions_job, mp.DELETIONS_SQL),
    (mp.ratings_cleanup_job, mp.RATINGS_CLEANUP_SQL),
    (mp.daily_refresh_job, mp.DAILY_REFRESH_SQL),
]

ACTIONS = "action_id long, at timestamp, action string, username string, mid long, value string"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def _t(s):
    return dt.datetime(2019, 4, 1, 0, 0, s)


def test_tag_then_untag_and_reverse(spark):
    # made-up users and service actions for the test
    profiles = spark.createDataFrame([Row(username="ann", uid=1)])
    tags = spark.createDataFrame([Row(uid=1, mid=5, tag="old", timestamp=10),
                                  Row(uid=1, mid=5, tag="old", timestamp=11)],
                                 "uid long, mid long, tag string, timestamp long")
    actions = spark.createDataFrame([
        (1, _t(1), "tag", "ann", 7, "x"), (2, _t(2), "untag", "ann", 7, "x"),
        (3, _t(3), "untag", "ann", 8, "y"), (4, _t(4), "tag", "ann", 8, "y"),
        (5, _t(5), "untag", "ann", 5, "old"), (6, _t(6), "tag", "bob", 9, "z"),
        (7, _t(7), "untag", "ann", 5, "OLD")], ACTIONS)
    got = sorted((r.uid, r.mid, r.tag) for r in mt.apply_tag_changes(tags, profiles, actions)
                 .collect())
    assert got == [(1, 8, "y")]


def test_tags_without_movie_or_text(spark):
    # made-up users and service actions for the test
    profiles = spark.createDataFrame([Row(username="ann", uid=1)])
    tags = spark.createDataFrame([(1, None, "old", 10), (1, 5, None, 11)],
                                 "uid long, mid long, tag string, timestamp long")
    actions = spark.createDataFrame([
        (1, _t(1), "tag", "ann", None, "x"), (2, _t(2), "tag", "ann", 7, None),
        (3, _t(3), "untag", "ann", None, "old"), (4, _t(4), "tag", "ann", 8, None),
        (5, _t(5), "untag", "ann", 8, None)], ACTIONS)
    got = {(r.uid, r.mid, r.tag) for r in mt.apply_tag_changes(tags, profiles, actions).collect()}
    assert got == {(1, 5, None), (1, None, "x"), (1, 7, None)}


def test_signup_then_preferences(spark):
    # made-up sign-ups and preference changes for the test
    profiles = spark.createDataFrame(
        [Row(username="ann", uid=1, first=True, timestamp=0, pref_genres=None)],
        "username string, uid long, first boolean, timestamp long, pref_genres array<string>")
    actions = spark.createDataFrame([
        (1, _t(1), "pref", "Aa", None, "Drama"),
        (2, _t(2), "register", "Aa", None, None),
        (3, _t(3), "register", "Aa", None, None),
        (4, _t(4), "pref", "Aa", None, "Comedy, War,,"),
        (5, _t(5), "pref", "ann", None, ",Horror"),
        (6, _t(6), "pref", "nobody", None, "War")], ACTIONS)
    got = {r.username: r for r in mt.apply_user_changes(profiles, actions).collect()}
    assert set(got) == {"ann", "Aa"}
    assert got["Aa"].uid == 2112 and got["Aa"].first is False
    assert got["Aa"].pref_genres == ["Comedy", " War"]
    assert got["ann"].pref_genres == ["", "Horror"] and got["ann"].first is False


RATINGS = "uid long, mid long, score double, timestamp long"


def test_cleanup_keeps_latest_score_and_first_time(spark):
    rows = [(1, 2, 4.0, 100), (1, 2, 3.5, 200_000_000_000), (1, 2, 9.0, 300), (1, 2, 3.0, 200_000_000),
            (3, 2, None, 5), (3, 2, float("nan"), 5), (4, 2, 5.0, None), (4, 2, 0.5, 7)]
    ratings = spark.createDataFrame(rows, RATINGS)
    clean = mt.one_rating_per_pair(ratings.where(mt.on_scale()))
    assert sorted(map(tuple, clean.collect())) == [(1, 2, 3.5, 100), (4, 2, 0.5, 7)]
    assert ratings.where(~mt.on_scale()).count() == 3


def test_rating_changes_match_a_replay(spark):
    # made-up users, log lines and service actions for the test
    rng = random.Random(3)
    stored = [(u, m, 1.0, u * 10 + m) for u in (1, 2) for m in range(4) for _ in range(rng.randint(0, 2))]
    lines = [(i, _t(rng.randint(0, 20)), f"MOVIE_RATING_PREFIX:{rng.randint(1, 3)}|{rng.randint(0, 5)}|{rng.randint(1, 5)}|{i}")
             for i in range(40)]
    unrates = [(i, _t(rng.randint(0, 20)), "unrate", rng.choice(["ann", "bob", "nobody"]), rng.choice([None, *range(6)]), None)
               for i in range(15)]
    uids = {"ann": 1, "bob": 2}
    changes = [(at, 0, i, v.split(":")[1].split("|")) for i, at, v in lines]
    changes += [(at, 1, i, (uids.get(name), mid)) for i, at, _, name, mid, _ in unrates]
    want = list(stored)
    for _, kind, _, what in sorted(changes, key=lambda c: c[:3]):
        if kind:
            want = [r for r in want if r[:2] != tuple(what)]
            continue
        u, m, score, at = int(what[0]), int(what[1]), float(what[2]), int(what[3])
        if any(r[:2] == (u, m) for r in want):
            want = [(*r[:2], score, r[3]) if r[:2] == (u, m) else r for r in want]
        else:
            want.append((u, m, score, at))
    tables = (spark.createDataFrame(lines, "offset long, logged_at timestamp, value string"),
              spark.createDataFrame(list(uids.items()), "username string, uid long"),
              spark.createDataFrame(unrates, ACTIONS))
    once = mt.apply_rating_changes(spark.createDataFrame(stored, RATINGS), *tables)
    assert sorted(map(tuple, once.collect())) == sorted(want)
    assert sorted(map(tuple, mt.apply_rating_changes(once, *tables).collect())) == sorted(want)
