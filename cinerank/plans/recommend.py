"""Collaborative-filtering scoring jobs on fixed factor tables.

The factors here are stand-ins derived from the ratings themselves (counts
of ratings per score range), which makes every step after model fitting --
prediction, all-users top-k and all-pairs item similarity -- exactly
checkable.  The same operators score fitted ALS factors in the offline job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalogue as cat
from cinerank.operators import factors as fx
from cinerank.plans.common import KNOWN_REQUESTS_SQL, known_requests, load


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Dot-product predictions for each requesting user and anchor movie."""
    (ratings,) = load(spark, root, "ratings")
    pairs = (known_requests(spark, root).where(F.col("anchor_mid").isNotNull())
             .select("uid", F.col("anchor_mid").alias("mid")))
    return fx.predict(pairs, fx.standin_user_factors(ratings),
                      fx.standin_item_factors(ratings))


def user_recs_from_factors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Each user's ``k`` best catalogue movies by predicted score."""
    ratings, movies = load(spark, root, "ratings", "movies")
    items = fx.standin_item_factors(ratings).join(cat.catalogue_mids(movies), "mid",
                                                   "left_semi")
    return fx.user_top_items(fx.standin_user_factors(ratings), items, k)


def user_recs_unseen_from_factors(spark: SparkSession, root: str,
                                  k: int = 20) -> DataFrame:
    """Each user's ``k`` best catalogue movies they have not rated yet."""
    ratings, movies = load(spark, root, "ratings", "movies")
    items = fx.standin_item_factors(ratings).join(cat.catalogue_mids(movies), "mid",
                                                   "left_semi")
    return fx.user_top_items(fx.standin_user_factors(ratings), items, k,
                             exclude=ratings.select("uid", "mid"))


def item_similarity_from_factors(spark: SparkSession, root: str, k: int = 20,
                                 threshold: float = 0.8) -> DataFrame:
    """Each movie's ``k`` most similar movies by factor cosine."""
    (ratings,) = load(spark, root, "ratings")
    return fx.item_similarity(fx.standin_item_factors(ratings), k, threshold)


def lsh_item_similarity(spark: SparkSession, root: str, k: int = 20,
                        threshold: float = 0.8) -> DataFrame:
    """Approximate similar-movie lists by locality-sensitive hashing."""
    (ratings,) = load(spark, root, "ratings")
    return fx.lsh_item_similarity(fx.standin_item_factors(ratings), k, threshold)


# Result SQL (DuckDB).

STANDIN_FACTORS_SQL = """
item_counts AS (
  SELECT mid, count_if(score > 0 AND score <= 2)::DOUBLE AS a0,
         count_if(score > 2 AND score <= 3)::DOUBLE AS a1,
         count_if(score > 3 AND score <= 4)::DOUBLE AS a2,
         count_if(score > 4 AND score <= 5)::DOUBLE AS a3
  FROM ratings GROUP BY mid),
items AS (SELECT * FROM item_counts WHERE a0 + a1 + a2 + a3 > 0),
user_counts AS (
  SELECT uid, count_if(score > 0 AND score <= 2) AS c0, count_if(score > 2 AND score <= 3) AS c1,
         count_if(score > 3 AND score <= 4) AS c2, count_if(score > 4 AND score <= 5) AS c3
  FROM ratings GROUP BY uid),
users AS (
  SELECT uid, c0 / (c0 + c1 + c2 + c3) AS u0, c1 / (c0 + c1 + c2 + c3) AS u1,
         c2 / (c0 + c1 + c2 + c3) AS u2, c3 / (c0 + c1 + c2 + c3) AS u3
  FROM user_counts WHERE c0 + c1 + c2 + c3 > 0)"""

DOT_SQL = "(u.u0 * i.a0 + u.u1 * i.a1 + u.u2 * i.a2 + u.u3 * i.a3)"

PREDICT_RATINGS_SQL = f"""
WITH {STANDIN_FACTORS_SQL}, {KNOWN_REQUESTS_SQL},
pairs AS (SELECT DISTINCT uid, anchor_mid AS mid FROM known WHERE anchor_mid IS NOT NULL)
SELECT p.uid, p.mid, {DOT_SQL} AS prediction
FROM pairs p JOIN users u USING (uid) JOIN items i ON i.mid = p.mid"""


def _user_recs_sql(unseen: bool) -> str:
    seen = ("AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = u.uid AND r.mid = i.mid)"
            if unseen else "")
    return f"""
WITH {STANDIN_FACTORS_SQL},
catalogue_mids AS (SELECT DISTINCT mid FROM movies),
scored AS (SELECT u.uid, i.mid, {DOT_SQL} AS score
           FROM users u CROSS JOIN items i JOIN catalogue_mids USING (mid)
           WHERE {DOT_SQL} > 0 {seen}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY round(score, 6) DESC, mid)
           AS rank FROM scored)
SELECT uid, mid, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 20"""


USER_RECS_FROM_FACTORS_SQL = _user_recs_sql(False)
USER_RECS_UNSEEN_FROM_FACTORS_SQL = _user_recs_sql(True)

ITEM_SIMILARITY_FROM_FACTORS_SQL = f"""
WITH {STANDIN_FACTORS_SQL},
pairs AS (
  SELECT a.mid AS src_mid, b.mid AS mid,
         round((a.a0 * b.a0 + a.a1 * b.a1 + a.a2 * b.a2 + a.a3 * b.a3)
               / (sqrt(a.a0 * a.a0 + a.a1 * a.a1 + a.a2 * a.a2 + a.a3 * a.a3)
                  * sqrt(b.a0 * b.a0 + b.a1 * b.a1 + b.a2 * b.a2 + b.a3 * b.a3)), 6) AS score
  FROM items a JOIN items b ON a.mid <> b.mid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src_mid ORDER BY score DESC, mid) AS rank
           FROM pairs WHERE score > 0.8)
SELECT src_mid, mid, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 20"""
