"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), UTC for all date arithmetic,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Frees the shuffle files of a query on all executors' disks as soon as it ends.
FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and job output.

    The cluster names it in ``spark.checkpoint.dir``; a cluster session without
    it is refused, since executors could not read each other's files.  A
    local session falls back to a folder under the SQL warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").removeprefix("file:")
        current = os.path.join(warehouse, "_ledgerlens_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate once as Parquet in the shared folder and read it back.

    Later steps read the table instead of repeating the work, only the columns
    they need, and a lost executor costs no more than the tasks it ran.  The shuffle
    files behind the table are freed once it is written.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    before = spark.conf.get(FREE_SHUFFLE_FILES, "false")
    spark.conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate that several later steps reuse: its rows go to
    the shared folder and its lineage is cut, so a lost executor does not force
    a recompute of the whole upstream job."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
