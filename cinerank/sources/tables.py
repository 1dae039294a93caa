"""Typed scans and whole-table writes of the recommender's tables.

Each table's schema is declared once here and applied on read, so a file
with drifted types fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinerank.session import freed_shuffles

RECS = T.ArrayType(T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
]))

MOVIE_FIELDS = ["name", "descri", "timelong", "issue", "shoot", "language",
                "genres", "actors", "directors"]

SCHEMAS: dict[str, T.StructType] = {
    "movies": T.StructType(
        [T.StructField("mid", T.LongType())]
        + [T.StructField(f, T.StringType()) for f in MOVIE_FIELDS]),
    "ratings": T.StructType([
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "tags": T.StructType([
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "user_profiles": T.StructType([
        T.StructField("username", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("first", T.BooleanType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("pref_genres", T.ArrayType(T.StringType())),
    ]),
    "rating_log": T.StructType([
        T.StructField("offset", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "movie_neighbours": T.StructType([
        T.StructField("mid", T.LongType()),
        T.StructField("recs", RECS),
    ]),
    "user_lists": T.StructType([
        T.StructField("uid", T.LongType()),
        T.StructField("recs", RECS),
    ]),
    "stream_lists": T.StructType([
        T.StructField("uid", T.LongType()),
        T.StructField("recs", RECS),
    ]),
    "search_requests": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "feed_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("anchor_mid", T.LongType()),
        T.StructField("num", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "service_actions": T.StructType([
        T.StructField("action_id", T.LongType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("mid", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "landing_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the table root ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Typed scan of a named table.

    Parquet is the default; any other Spark source format is passed through
    with its options, still under the declared schema.
    """
    reader = spark.read.format(fmt).schema(SCHEMAS[name])
    if options:
        reader = reader.options(**options)
    return reader.load(table_path(root, name))


def write_table(df: DataFrame, path: str, cluster_by: list[str] | None = None,
                fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the table at ``path`` with ``df``.

    With ``cluster_by`` the rows are range-partitioned and sorted on those
    keys, so readers that filter on them skip whole files and row groups.
    Never point ``path`` at a table the same plan reads.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = df.write.mode("overwrite").format(fmt)
    if options:
        writer = writer.options(**options)
    with freed_shuffles(df.sparkSession):
        writer.save(path)
