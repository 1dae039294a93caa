"""Statistics jobs over the ratings table: per-movie counts and means,
monthly counts, per-user histograms, genre leaderboards and the global
lists (most rated, hot, newest) that the landing pages show.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import GENRES, round6
from cinerank.functions.ranking import explode_recs, nest_recs, rank_within
from cinerank.operators import catalogue as cat
from cinerank.operators import lists, stats
from cinerank.plans.common import (CATALOGUE_SQL, MEAN_SCORES_SQL, YEAR_MONTH_SQL,
                                   load)
from cinerank.session import materialize, work_path
from cinerank.sources.tables import write_table


def rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of ratings per movie, the base of the most-rated list."""
    (ratings,) = load(spark, root, "ratings")
    return stats.rating_counts(ratings)


def monthly_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per movie and UTC calendar month, the base of the hot list."""
    (ratings,) = load(spark, root, "ratings")
    return stats.monthly_rating_counts(ratings)


def average_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per movie, with no minimum number of ratings."""
    (ratings,) = load(spark, root, "ratings")
    return stats.average_scores(ratings)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ratings over ten half-star bins, empty bins included."""
    (ratings,) = load(spark, root, "ratings")
    return stats.rating_histogram(ratings)


def genre_membership(spark: SparkSession, root: str) -> DataFrame:
    """Which catalogue movies belong to each of the twenty genre names."""
    (movies,) = load(spark, root, "movies")
    return stats.genre_membership(movies)


def most_rated(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The ``n`` movies with the most ratings."""
    (ratings,) = load(spark, root, "ratings")
    return lists.most_rated(ratings, n)


def hot_movies(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The first ``n`` monthly counts, latest month first."""
    (ratings,) = load(spark, root, "ratings")
    return lists.hot_movies(ratings, n)


def newest_movies(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The ``n`` most recently released movies with their mean rating."""
    movies, ratings = load(spark, root, "movies", "ratings")
    return lists.newest_movies(cat.catalogue(movies), ratings, n)


def newest_movies_lexical(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """Newest list ordered by release text compared as text (compatibility
    with lists produced by a plain string sort)."""
    movies, ratings = load(spark, root, "movies", "ratings")
    return lists.newest_movies(cat.catalogue(movies), ratings, n, lexical=True)


def movie_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's distinct tags joined with ``|``."""
    (tags,) = load(spark, root, "tags")
    return cat.movie_tag_sets(tags)


def user_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's mean rating per genre name."""
    movies, ratings = load(spark, root, "movies", "ratings")
    return stats.user_genre_affinity(movies, ratings)


def rating_statistics_job(spark: SparkSession, root: str,
                          out: str | None = None, k: int = 10) -> DataFrame:
    """The nightly statistics job.

    Writes rating counts, monthly counts and mean scores per movie, and the
    genre leaderboards nested per genre, under ``out`` (by default a fresh
    folder under the shared checkpoint folder).  Ratings are aggregated once, per
    movie and month; all tables derive from that.  Returns the
    leaderboards in long form ``(genres, mid, score, rank)``, read back from
    the written nested table.
    """
    out = out or work_path(spark, "rating_statistics")
    movies, ratings = load(spark, root, "movies", "ratings")
    monthly = materialize(stats.monthly_scores(ratings), "monthly_scores")
    write_table(monthly.select("yearmonth", "mid", "count"),
                os.path.join(out, "rate_more_recently_movies"),
                cluster_by=["yearmonth", "mid"])
    write_table(monthly.groupBy("mid").agg(F.sum("count").alias("count")),
                os.path.join(out, "rate_more_movies"), cluster_by=["mid"])
    write_table(monthly.groupBy("mid").agg((F.sum("total") / F.sum("scored")).alias("avg")),
                os.path.join(out, "average_movies"), cluster_by=["mid"])
    means = spark.read.parquet(os.path.join(out, "average_movies"))
    members = stats.genre_membership(movies)
    scored = members.join(means, "mid", "inner").withColumnRenamed("avg", "score")
    top = rank_within(scored, ["genres"], [round6("score").desc(), F.col("mid").asc()], k)
    write_table(nest_recs(top, "genres"), os.path.join(out, "genres_top_movies"))
    nested = spark.read.parquet(os.path.join(out, "genres_top_movies"))
    return (explode_recs(nested, "genres", with_position=True)
            .select("genres", "mid", "score", F.col("pos").cast("int").alias("rank")))


# Result SQL (DuckDB) for the jobs above.

RATING_COUNTS_SQL = "SELECT mid, count(*) AS count FROM ratings GROUP BY mid"

MONTHLY_RATING_COUNTS_SQL = f"""
SELECT {YEAR_MONTH_SQL} AS yearmonth, mid, count(*) AS count
FROM ratings GROUP BY ALL"""

AVERAGE_SCORES_SQL = "SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid"

RATING_HISTOGRAM_SQL = """
WITH users AS (SELECT DISTINCT uid FROM ratings),
     bins AS (SELECT range AS i FROM range(1, 11)),
     counted AS (SELECT uid, CAST(floor(score / 0.5 + 0.5) AS BIGINT) AS i, count(*) AS n
                 FROM ratings GROUP BY ALL)
SELECT u.uid, b.i / 2.0 AS bin, coalesce(c.n, 0) AS count
FROM users u CROSS JOIN bins b LEFT JOIN counted c ON c.uid = u.uid AND c.i = b.i"""

GENRE_NAMES_SQL = "genre_names(genres) AS (VALUES " + ", ".join(
    f"('{g}')" for g in GENRES) + ")"

GENRE_MEMBERSHIP_SQL = f"""
WITH {GENRE_NAMES_SQL}
SELECT DISTINCT g.genres, m.mid FROM movies m
JOIN genre_names g ON contains(lower(m.genres), lower(g.genres))"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {GENRE_NAMES_SQL},
members AS (SELECT DISTINCT g.genres, m.mid FROM genre_names g JOIN movies m
            ON contains(lower(m.genres), lower(g.genres)))
SELECT r.uid, m.genres, count(*) AS n, avg(r.score) AS avg_score
FROM ratings r JOIN members m USING (mid) GROUP BY r.uid, m.genres"""

GENRE_TOP_MOVIES_SQL = f"""
WITH {GENRE_NAMES_SQL}, {MEAN_SCORES_SQL},
members AS (SELECT DISTINCT g.genres, m.mid FROM movies m
            JOIN genre_names g ON contains(lower(m.genres), lower(g.genres))),
ranked AS (SELECT genres, mid, avg AS score,
                  row_number() OVER (PARTITION BY genres ORDER BY round(avg, 6) DESC, mid) AS rank
           FROM members JOIN means USING (mid))
SELECT genres, mid, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""

MOST_RATED_SQL = """
SELECT mid, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT mid, count, row_number() OVER (ORDER BY count DESC, mid) AS rank
  FROM (SELECT mid, count(*) AS count FROM ratings GROUP BY mid))
WHERE rank <= 6"""

HOT_MOVIES_SQL = f"""
SELECT yearmonth, mid, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY yearmonth DESC, count DESC, mid) AS rank
  FROM ({MONTHLY_RATING_COUNTS_SQL}))
WHERE rank <= 6"""

NEWEST_MOVIES_SQL = f"""
WITH {CATALOGUE_SQL}, {MEAN_SCORES_SQL},
ranked AS (SELECT mid, name, issue,
             row_number() OVER (ORDER BY try_strptime(issue, '%B %-d, %Y') DESC NULLS LAST, mid)
             AS rank
           FROM catalogue)
SELECT r.mid, r.name, r.issue, coalesce(m.avg, 0.0) AS score, CAST(r.rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN means m USING (mid) WHERE r.rank <= 6"""

NEWEST_MOVIES_LEXICAL_SQL = f"""
WITH {CATALOGUE_SQL}, {MEAN_SCORES_SQL},
ranked AS (SELECT mid, name, issue,
             row_number() OVER (ORDER BY issue DESC NULLS LAST, mid) AS rank
           FROM catalogue)
SELECT r.mid, r.name, r.issue, coalesce(m.avg, 0.0) AS score, CAST(r.rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN means m USING (mid) WHERE r.rank <= 6"""

MOVIE_TAG_SETS_SQL = """
SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags
FROM (SELECT DISTINCT mid, tag FROM tags) GROUP BY mid"""
