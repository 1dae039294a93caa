import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cinerank.functions.columns import java_string_hash
from cinerank.plans import pages as pg
from conftest import assert_same

CASES = [
    (pg.movie_details, pg.MOVIE_DETAILS_SQL),
    (pg.movie_info_page, pg.MOVIE_INFO_PAGE_SQL),
    (pg.find_ratings, pg.FIND_RATINGS_SQL),
    (pg.movie_tags, pg.MOVIE_TAGS_SQL),
    (pg.user_movie_tags, pg.USER_MOVIE_TAGS_SQL),
    (pg.resolve_users, pg.RESOLVE_USERS_SQL),
    (pg.resolve_users_by_uid, pg.RESOLVE_USERS_BY_UID_SQL),
    (pg.tag_popularity, pg.TAG_POPULARITY_SQL),
    (pg.user_rated_movies, pg.USER_RATED_MOVIES_SQL),
    (pg.username_uid_collisions, pg.USERNAME_UID_COLLISIONS_SQL),
    (pg.hydrate_recs, pg.HYDRATE_RECS_SQL),
    (pg.similar_movies_top, pg.SIMILAR_MOVIES_TOP_SQL),
    (pg.user_recs_top, pg.USER_RECS_TOP_SQL),
    (pg.stream_recs_top, pg.STREAM_RECS_TOP_SQL),
    (pg.similar_movies_page, pg.SIMILAR_MOVIES_PAGE_SQL),
    (pg.hot_feed, pg.HOT_FEED_SQL),
    (pg.most_rated_feed, pg.MOST_RATED_FEED_SQL),
    (pg.search_corpus, pg.SEARCH_CORPUS_SQL),
    (pg.holdout_rmse, pg.HOLDOUT_RMSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_java_string_hash(spark):
    names = ["abc", "Aa", "BB", "polygenelubricants", "", "é😀"]
    df = spark.createDataFrame([Row(s=n) for n in names])
    got = [r.h for r in df.select(java_string_hash("s").alias("h")).collect()]

    def java_hash(s):
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h

    assert got == [java_hash(n) for n in names]
    assert got[:4] == [96354, 2112, 2112, -2147483648]


def test_hydrate_collapses_repeats_and_drops_unknown(spark):
    from cinerank.operators.catalogue import hydrate
    entries = spark.createDataFrame(
        [Row(k=1, mid=7, rank=1, score=0.9), Row(k=1, mid=7, rank=3, score=0.95),
         Row(k=1, mid=8, rank=2, score=0.5), Row(k=1, mid=99, rank=4, score=0.1)])
    catalog = spark.createDataFrame([Row(mid=7, name="a"), Row(mid=8, name="b")])
    ratings = spark.createDataFrame([Row(uid=1, mid=7, score=4.0),
                                     Row(uid=2, mid=7, score=3.0)])
    got = sorted((r.mid, r.rank, r.rec_score, r.avg_score)
                 for r in hydrate(entries, ["k"], catalog, ratings).collect())
    assert got == [(7, 1, 0.9, 3.5), (8, 2, 0.5, 0.0)]


def test_holdout_rmse_worked_case(spark):
    from cinerank.functions.ranking import explode_recs
    ratings = spark.createDataFrame([Row(uid=1, mid=1, score=4.0),
                                     Row(uid=1, mid=2, score=3.0),
                                     Row(uid=1, mid=3, score=5.0)])
    lists = spark.createDataFrame(
        [Row(uid=1, recs=[Row(mid=1, score=3.5), Row(mid=2, score=4.0)])],
        "uid long, recs array<struct<mid:long,score:double>>")
    pred = explode_recs(lists, "uid").withColumnRenamed("score", "p")
    out = ratings.join(pred, ["uid", "mid"]).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col("score") - F.col("p")) ** 2)).alias("r"))
    row = out.first()
    assert row.n == 2 and abs(row.r - 0.790569) < 1e-6
