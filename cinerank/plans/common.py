"""Table access shared by the end-to-end jobs, and SQL fragments shared by
their result queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators.catalogue import resolve_requests
from cinerank.sources.tables import read_table


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Typed scans of several tables under ``root``."""
    return [read_table(spark, root, n) for n in names]


def known_requests(spark: SparkSession, root: str,
                   profile_cols: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Feed requests whose username names a profile, with that profile's
    columns attached."""
    requests, profiles = load(spark, root, "feed_requests", "user_profiles")
    return resolve_requests(requests, profiles, profile_cols)


# Result SQL fragments (DuckDB dialect).  Each names what it computes.

CATALOGUE_SQL = """catalogue AS (
  SELECT mid, max(name) AS name, max(descri) AS descri, max(timelong) AS timelong,
         max(issue) AS issue, max(shoot) AS shoot, max(language) AS language,
         max(genres) AS genres, max(actors) AS actors, max(directors) AS directors
  FROM movies GROUP BY mid)"""

MEAN_SCORES_SQL = """means AS (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid)"""

KNOWN_REQUESTS_SQL = """known AS (
  SELECT r.*, p.uid, p.pref_genres FROM feed_requests r
  JOIN user_profiles p ON p.username = r.username)"""

SECONDS_SQL = ("(CASE WHEN timestamp > 100000000000 THEN timestamp // 1000 "
               "ELSE timestamp END)")

YEAR_MONTH_SQL = ("CAST(year(DATE '1970-01-01' + CAST(floor({s} / 86400) AS INTEGER)) * 100"
                  " + month(DATE '1970-01-01' + CAST(floor({s} / 86400) AS INTEGER))"
                  " AS INTEGER)").format(s=SECONDS_SQL)
