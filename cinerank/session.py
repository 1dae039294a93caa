"""Session defaults and the shared work folder.

Jobs that persist state or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``.  The library never invents a local
folder: a session without that setting is a configuration error, except in
the local helper used by tests and examples.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for any timestamp rendering, adaptive
# execution for runtime broadcast decisions, partition coalescing and skew
# splitting of hot join keys.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "cinerank", driver_memory: str = "8g") -> SparkSession:
    """A local session with the library's defaults and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep state or cut "
            "lineage need a shared folder visible to every executor")
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    root = checkpoint_root(spark)
    return os.path.join(root, "cinerank", *parts, uuid.uuid4().hex)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Frees a write's shuffle files as soon as it is done, not when the
    session ends: what was written is read instead."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


# Stages written since the innermost ``materialize_last`` began.
_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts lineage so that a lost executor recomputes from the written table
    rather than from the start of a long plan.
    """
    spark = df.sparkSession
    path = work_path(spark, "stage", name)
    with freed_shuffles(spark):
        df.write.mode("overwrite").parquet(path)
    if (stages := _stages.get()) is not None:
        stages.append(path)
    return spark.read.parquet(path)


def materialize_last(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``build`` returns, then remove the stages that it has
    written on the way; nothing else may read those."""
    passed: list[str] = []
    outer = _stages.set(passed)
    try:
        df = build()
    finally:
        _stages.reset(outer)
    result = materialize(df, name)
    spark = df.sparkSession
    for path in passed:
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)
    return result
