"""Helpers shared by the text operators: positions without a global sort,
lineage cuts and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.session import materialize

ROWS_PER_RUN = 50_000
TEXTS_PER_BATCH = 1000


def batch_texts(spark: SparkSession) -> None:
    """Whole documents are long, so Python workers get a thousand at a time
    (Spark's default is ten thousand rows), which bounds their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stored table ``<root>/<table>.parquet``."""
    batch_texts(spark)
    return spark.read.parquet(f"{root}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts lineage."""
    batch_texts(df.sparkSession)
    return materialize(df, name)


def runs_for(rows: int) -> int:
    """Into how many runs ``with_position`` should deal ``rows`` rows."""
    return rows // ROWS_PER_RUN + 1


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  runs: int, name: str) -> DataFrame:
    """Adds each row's position (long, gapless from 0) among rows of equal
    ``keys``, which must not be null.

    A key may hold any share of the rows: they are dealt into ``runs`` runs by
    a hash of ``order``, numbered inside their run, and shifted by the sizes
    of the runs before.  ``df`` is read twice, so it should be cheap or
    written.  Rows that agree in ``order`` must be interchangeable.
    """
    dealt = df.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, "_run").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = Window.partitionBy(*keys, "_run").orderBy(*order)
    return (dealt.withColumn("_at", F.row_number().over(inside) - 1)
            .join(starts, [*keys, "_run"])
            .withColumn(name, (F.col("_start") + F.col("_at")).cast("long"))
            .drop("_run", "_start", "_at"))


def _edge_state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b), where
    root is the smallest node reachable.

    Alternates the large-star and small-star steps, which turn every component
    into a star around its smallest node in a logarithmic number of rounds.
    Rows stay in proportion to the edges in each step.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = _edge_state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = large.checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = (small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        last, state = state, _edge_state(edges)
        if state == last:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(edges.select(F.col("b"), F.col("b"))).distinct())


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of ``text``; none if it is null."""
    return F.encode(F.coalesce(text, F.lit("")), "utf-8")
