import math

import pytest
from pyspark.sql import Row


def test_counted_positions_match_a_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cinerank.functions.ranking import ordered_positions
    rows = [Row(g=g, s=float(s), k=k) for g in (1, 2) for k, s in
            [(5, 1.0), (70000, 1.0), (3, 0.5), (4096, 1.0), (4095, 1.0), (-7, 0.5), (9, 0.25)]]
    rows += [Row(g=3, s=0.9, k=i * 1000) for i in range(50)]
    df = spark.createDataFrame(rows)
    got = {(r.g, r.k): r.pos for r in ordered_positions(df, "g", "s", "k").collect()}
    want = df.withColumn("p", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("s").desc(), F.col("k").asc())))
    assert got == {(r.g, r.k): r.p for r in want.collect()}
