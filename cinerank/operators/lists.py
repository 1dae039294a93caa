"""Global leaderboards and cuts of stored ranked lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.ranking import explode_recs, top_by_score
from cinerank.operators.stats import monthly_rating_counts, rating_counts


def _global_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition
    keeps its own best ``n`` and only those reach one task, so the single
    unpartitioned window afterwards numbers at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def most_rated(ratings: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` movies with the most ratings, ties by mid."""
    return _global_top(rating_counts(ratings),
                       [F.col("count").desc(), F.col("mid").asc()], n) \
        .select("mid", "count", F.col("rank").cast("int"))


def hot_movies(ratings: DataFrame, n: int = 6) -> DataFrame:
    """First ``n`` monthly counts: latest month, then most ratings, then mid."""
    return _global_top(monthly_rating_counts(ratings),
                       [F.col("yearmonth").desc(), F.col("count").desc(),
                        F.col("mid").asc()], n) \
        .select("yearmonth", "mid", "count", F.col("rank").cast("int"))


def release_date(issue: str | Column) -> Column:
    """Release date from English ``Month d, yyyy`` text; null otherwise."""
    c = F.col(issue) if isinstance(issue, str) else issue
    return F.try_to_date(c, "MMMM d, yyyy")


def newest_movies(catalog: DataFrame, ratings: DataFrame, n: int = 6,
                  lexical: bool = False) -> DataFrame:
    """The ``n`` newest catalogue movies with their mean rating.

    By parsed release date, dateless last; with ``lexical`` the release
    text is compared as text, which is what a plain string sort gives.
    """
    if lexical:
        key = F.col("issue").desc_nulls_last()
    else:
        key = release_date("issue").desc_nulls_last()
    top = _global_top(catalog.select("mid", "name", "issue"),
                      [key, F.col("mid").asc()], n)
    means = (ratings.join(top.select("mid"), "mid", "left_semi")
             .groupBy("mid").agg(F.avg("score").alias("avg")))
    return (top.join(means, "mid", "left")
            .select("mid", "name", "issue", F.coalesce("avg", F.lit(0.0)).alias("score"),
                    F.col("rank").cast("int")))


def ranked_lists(lists: DataFrame, key: str,
                 wanted: DataFrame | None = None) -> DataFrame:
    """Stored lists of each key, one entry per mid with its largest score,
    ranked by score descending, ties by mid.

    With ``wanted`` only those keys' lists are read past the semi-join.
    """
    if wanted is not None:
        lists = lists.join(wanted.select(key).distinct(), key, "left_semi")
    merged = (explode_recs(lists, key).groupBy(key, "mid")
              .agg(F.max("score").alias("score")))
    return top_by_score(merged, [key])


def list_top(lists: DataFrame, key: str, requests: DataFrame,
             n: int | str) -> DataFrame:
    """First ``n`` entries of the stored list of each request's key.

    ``requests`` carries ``key``; ``n`` is a literal or the name of a
    per-request length column.  Each key's list is ranked once, however
    many requests name it, and the cut is a join filter on the rank.
    """
    ranked = ranked_lists(lists, key, requests)
    limit = F.col(n) if isinstance(n, str) else F.lit(n)
    return requests.join(ranked, key, "inner").where(F.col("rank") <= limit)
