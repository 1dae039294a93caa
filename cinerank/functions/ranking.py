"""Ranking helpers: per-key top-k, stored-list handling and nesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: list[str], order: list[Column],
                k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each key by ``order``; keep ``k``.

    ``row_number`` with a literal limit lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so at most ``k`` rows per key
    and partition cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def top_by_score(df: DataFrame, keys: list[str], k: int | None = None,
                 score: str = "score", mid: str = "mid",
                 rank_col: str = "rank") -> DataFrame:
    """Best ``k`` per key by score descending, ties by mid ascending."""
    return rank_within(df, keys, [F.col(score).desc(), F.col(mid).asc()], k,
                       rank_col)


def explode_recs(df: DataFrame, key: str, recs: str = "recs",
                 with_position: bool = False) -> DataFrame:
    """Stored lists in long form ``(key, mid, score[, pos])``.

    Null elements and null mids are skipped; ``pos`` is 1-based.
    """
    if with_position:
        out = df.select(key, F.posexplode(recs).alias("pos", "rec")) \
            .withColumn("pos", F.col("pos") + 1)
        cols = [key, "pos"]
    else:
        out = df.select(key, F.explode(recs).alias("rec"))
        cols = [key]
    return (out.where(F.col("rec").isNotNull() & F.col("rec.mid").isNotNull())
            .select(*cols, F.col("rec.mid").alias("mid"),
                    F.col("rec.score").alias("score")))


def nest_recs(df: DataFrame, key: str, rank: str = "rank") -> DataFrame:
    """Pack ranked long rows into ``(key, recs)``, best first.

    Each key's whole list becomes one row, so this belongs after a top-k;
    the one uncapped use (content lists) is the stored form its readers
    expect.
    """
    packed = df.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), "mid",
                                              "score"))).alias("ranked"))
    return packed.select(key, F.transform(
        "ranked", lambda x: F.struct(x["mid"].alias("mid"),
                                     x["score"].alias("score"))).alias("recs"))


def ordered_positions(df: DataFrame, group: str, score: str, key: str,
                      pos_col: str = "pos", bucket_bits: int = 12) -> DataFrame:
    """Position of each row within its group by ``score`` descending, then
    ``key`` ascending (``key`` unique within a group), with bounded windows.

    A plain ranking window sorts a whole group in one task; here a row's
    position is counted instead: rows of the group with a higher score, plus
    rows with the same score in lower key buckets (``key >> bucket_bits``),
    plus its number inside its own bucket.  Each window then spans at most
    the distinct scores of a group, the buckets of a score, or
    ``2 ** bucket_bits`` keys, so a group holding a third of all rows is
    spread over many tasks.
    """
    by_score = df.groupBy(group, score).agg(F.count(F.lit(1)).alias("_n"))
    above = by_score.select(
        group, score,
        F.coalesce(F.sum("_n").over(
            Window.partitionBy(group).orderBy(F.col(score).desc())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_above"))
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(key), bucket_bits))
    by_bucket = bucketed.groupBy(group, score, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = by_bucket.select(
        group, score, "_bucket",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy(group, score).orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    inside = F.row_number().over(Window.partitionBy(group, score, "_bucket").orderBy(key))
    return (bucketed.withColumn("_inside", inside)
            .join(above, [group, score])
            .join(earlier, [group, score, "_bucket"])
            .withColumn(pos_col, (F.col("_above") + F.col("_earlier") + F.col("_inside"))
                        .cast("long"))
            .drop("_bucket", "_inside", "_above", "_earlier"))
