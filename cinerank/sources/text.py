"""Loading the raw text files of a delivery straight from storage.

``movies`` lines are ten ``^``-separated fields; ``ratings`` and ``tags``
lines are ``uid,mid,score|tag,timestamp``.  No header, no quoting.  The
line rules are those of :mod:`cinerank.sources.landing`.  By default a
malformed line fails the load; with ``on_error="quarantine"`` the load
returns the typed rows and the rejected lines instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources import landing

_TYPED = {"movies": landing.typed_movies, "ratings": landing.typed_ratings,
          "tags": landing.typed_tags}


def _lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.lit(kind).alias("file"), F.col("value").alias("line")))


def load_text_table(spark: SparkSession, path: str, kind: str,
                    on_error: str = "fail") -> DataFrame | tuple[DataFrame, DataFrame]:
    """Typed rows of the ``kind`` text files under ``path``.

    ``on_error="fail"`` raises on the first malformed line (after one
    counting pass over the rejects); ``on_error="quarantine"`` returns
    ``(typed, rejects)`` with rejects as ``(line_id, file, line)``.
    """
    parsed = landing.parse_lines(_lines(spark, path, kind))
    typed = _TYPED[kind](parsed)
    rejects = landing.rejects(parsed)
    if on_error == "quarantine":
        return typed, rejects
    bad = rejects.limit(1).collect()
    if bad:
        raise ValueError(f"malformed {kind} line in {path}: {bad[0].line!r}")
    return typed


def load_movies(spark: SparkSession, path: str, on_error: str = "fail"):
    return load_text_table(spark, path, "movies", on_error)


def load_ratings(spark: SparkSession, path: str, on_error: str = "fail"):
    return load_text_table(spark, path, "ratings", on_error)


def load_tags(spark: SparkSession, path: str, on_error: str = "fail"):
    return load_text_table(spark, path, "tags", on_error)
