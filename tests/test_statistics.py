import pytest
from pyspark.sql import Row

from cinerank.operators import stats
from cinerank.plans import statistics as st
from conftest import assert_same

CASES = [
    (st.rating_counts, st.RATING_COUNTS_SQL),
    (st.monthly_rating_counts, st.MONTHLY_RATING_COUNTS_SQL),
    (st.average_scores, st.AVERAGE_SCORES_SQL),
    (st.rating_histogram, st.RATING_HISTOGRAM_SQL),
    (st.genre_membership, st.GENRE_MEMBERSHIP_SQL),
    (st.most_rated, st.MOST_RATED_SQL),
    (st.hot_movies, st.HOT_MOVIES_SQL),
    (st.newest_movies, st.NEWEST_MOVIES_SQL),
    (st.newest_movies_lexical, st.NEWEST_MOVIES_LEXICAL_SQL),
    (st.movie_tag_sets, st.MOVIE_TAG_SETS_SQL),
    (st.user_genre_affinity, st.USER_GENRE_AFFINITY_SQL),
    (st.rating_statistics_job, st.GENRE_TOP_MOVIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_month_of_epoch_seconds(spark):
    df = spark.createDataFrame([Row(uid=1, mid=7, score=4.0, timestamp=1260759144),
                                Row(uid=1, mid=7, score=4.0, timestamp=1260759144000)])
    got = stats.monthly_rating_counts(df).collect()
    assert [(r.yearmonth, r["count"]) for r in got] == [(200912, 2)]


def test_histogram_bins_and_out_of_range(spark):
    df = spark.createDataFrame([Row(uid=1, score=s) for s in (0.5, 2.25, 5.0, 10.0)]
                               + [Row(uid=2, score=0.1)])
    got = {(r.uid, r.bin): r["count"] for r in stats.rating_histogram(df).collect()}
    assert len(got) == 20
    assert got[(1, 0.5)] == 1 and got[(1, 2.5)] == 1 and got[(1, 5.0)] == 1
    assert sum(got[(1, b / 2)] for b in range(1, 11)) == 3
    assert sum(got[(2, b / 2)] for b in range(1, 11)) == 0


def test_genre_substring_and_case(spark):
    df = spark.createDataFrame(
        [Row(mid=1, genres="Science Fiction|TV Movie"), Row(mid=2, genres=None),
         Row(mid=3, genres=""), Row(mid=1, genres="drama")],
        "mid long, genres string")
    got = sorted((r.genres, r.mid) for r in stats.genre_membership(df).collect())
    assert got == [("Drama", 1), ("Science", 1), ("Tv", 1)]


def test_newest_parses_dates(spark):
    from cinerank.operators.lists import newest_movies
    movies = spark.createDataFrame(
        [Row(mid=1, name="a", issue="September 1, 1999"),
         Row(mid=2, name="b", issue="March 3, 2004"),
         Row(mid=3, name="c", issue="Unknown")])
    ratings = spark.createDataFrame([Row(uid=1, mid=2, score=4.0)])
    parsed = [r.mid for r in newest_movies(movies, ratings, 3).orderBy("rank").collect()]
    lexical = [r.mid for r in newest_movies(movies, ratings, 3, lexical=True)
               .orderBy("rank").collect()]
    assert parsed == [2, 1, 3]
    assert lexical == [3, 1, 2]
