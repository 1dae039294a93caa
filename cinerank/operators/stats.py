"""Rating statistics: counts, monthly counts, means, per-user histograms and
the per-genre leaderboards built on them.

Every aggregate here is algebraic, so Spark combines partial results on the
map side and a movie holding a large share of all ratings costs one partial
row per input partition, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import (GENRES, epoch_seconds, half_star_bin,
                                        round6, year_month)
from cinerank.functions.ranking import rank_within

#: Ratings whose users' sums one task holds, about.
RATINGS_PER_PART = 1_000_000


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Number of rating rows per movie, every row counted."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per ``(yearmonth, mid)``; millisecond instants normalised,
    months taken in UTC."""
    return (ratings.select(year_month(epoch_seconds("timestamp")).alias("yearmonth"),
                           "mid")
            .groupBy("yearmonth", "mid").agg(F.count(F.lit(1)).alias("count")))


def monthly_scores(ratings: DataFrame) -> DataFrame:
    """Rating rows, scores that are not null and their sum per ``(yearmonth, mid)``:
    enough to derive counts and means over any longer time."""
    return (ratings.select(year_month(epoch_seconds("timestamp")).alias("yearmonth"), "mid", "score")
            .groupBy("yearmonth", "mid")
            .agg(F.count(F.lit(1)).alias("count"), F.count("score").alias("scored"),
                 F.sum("score").alias("total")))


def average_scores(ratings: DataFrame) -> DataFrame:
    """Mean score per movie with no minimum count."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Ten half-star bins per user, empty bins included.

    One pass of conditional counts per user (partial aggregation keeps a
    heavy user cheap), then the ten columns are unpivoted into rows.
    Scores whose bin falls outside 1..10 are left out.
    """
    b = half_star_bin("score")
    wide = ratings.groupBy("uid").agg(
        *[F.count_if(b == i).alias(f"b{i}") for i in range(1, 11)])
    pairs = ", ".join(f"{i / 2:.1f}D, b{i}" for i in range(1, 11))
    return wide.selectExpr("uid", f"stack(10, {pairs}) as (bin, count)")


def genre_membership(movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """``(genres, mid)`` for every movie whose genres text contains a genre
    name as a case-insensitive substring.

    The genre names are a fixed literal array, so the theta join is a
    per-row ``filter`` + ``explode`` with no join at all.
    """
    names = F.array(*[F.lit(g) for g in genres])
    low = F.lower(F.col("genres"))
    matched = F.filter(names, lambda g: F.contains(low, F.lower(g)))
    return (movies.where(F.col("genres").isNotNull() & (F.col("genres") != ""))
            .select(F.explode(matched).alias("genres"), "mid")
            .distinct())


def user_genre_affinity(movies: DataFrame, ratings: DataFrame,
                        genres: list[str] = GENRES) -> DataFrame:
    """Each user's number of ratings and mean score per genre name.

    A movie's genre names travel as one array, so ratings are joined once.
    Users are dealt into as many parts as the ratings need, so that the sums
    held by a task do not grow with the table.
    """
    parts = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // RATINGS_PER_PART))
    names = genre_membership(movies, genres).groupBy("mid").agg(F.collect_set("genres").alias("names"))
    return (ratings.join(names, "mid").select("uid", "score", "names").repartition(parts, "uid")
            .select("uid", "score", F.explode("names").alias("genres"))
            .groupBy("uid", "genres").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_score")))


def genre_top_movies(movies: DataFrame, ratings: DataFrame, k: int = 10,
                     genres: list[str] = GENRES) -> DataFrame:
    """Each genre's ``k`` best rated catalogue movies.

    Rated movies only; ordered by the mean rounded to six decimals, then
    mid.  ``score`` is the unrounded mean.  The window is partitioned by 20
    genre names, but the literal limit makes Spark cut each genre to ``k``
    rows per input partition before the shuffle.
    """
    members = genre_membership(movies, genres)
    means = average_scores(ratings)
    scored = members.join(means, "mid", "inner").withColumnRenamed("avg", "score")
    return (rank_within(scored, ["genres"],
                        [round6("score").desc(), F.col("mid").asc()], k)
            .select("genres", "mid", "score", F.col("rank").cast("int")))
