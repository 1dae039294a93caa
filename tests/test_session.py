import glob
import os
import time

from pyspark.sql import functions as F

from cinerank.session import materialize, materialize_last


def shuffle_files(spark):
    local = spark.conf.get("spark.local.dir", None) or os.environ.get("SPARK_LOCAL_DIRS") or "/tmp"
    return {f for d in local.split(",") for f in glob.glob(f"{d}/**/shuffle_*.data", recursive=True)}


def test_a_written_stage_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = materialize(spark.range(200_000).repartition(5).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert rows.agg(F.sum("count")).first()[0] == 200_000
    kept = materialize(spark.range(200_000).repartition(5), "rows")
    for _ in range(50):
        left = {f for f in shuffle_files(spark) - before if os.path.getsize(f) > 10_000}
        if not left:
            break
        time.sleep(0.1)
    assert not left and kept.count() == 200_000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_only_the_last_stage_stays(spark):
    passed = []

    def build():
        passed.extend([materialize(spark.range(10), "first"), materialize_last(lambda: materialize(spark.range(5), "inner"), "second")])
        return passed[0].join(passed[1], "id")

    files = materialize_last(build, "joined")
    assert files.count() == 5 and all(os.path.exists(f.removeprefix("file:")) for f in files.inputFiles())
    assert not any(os.path.exists(f.removeprefix("file:")) for df in passed for f in df.inputFiles())
