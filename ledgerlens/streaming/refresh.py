"""Rebuild the listening marts as log files arrive.

Spark's file source takes files by the time they were written, which need not be
the order in which their rows were loaded.  New files are therefore put on a list
first, by their earliest ``loaded_at``, and the stream follows that list.  Every
micro-batch

1. lands its rows under (business date, batch id) partitions - a replayed
   batch overwrites exactly its own partitions, so landing is idempotent;
2. rebuilds every business date present in the batch from *all* landed rows
   of that date, so late rows are folded into their date;
3. gates the marts like a daily run and publishes them; a date whose latest
   rebuild fails is withdrawn, not shown with stale partial numbers.

The checkpoint lets a stopped stream resume without losing or double-counting
rows, and once the stream has consumed everything the published marts equal one
batch backfill.  Versions that later batches replaced are removed at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans import listening as L
from ledgerlens.session import stored
from ledgerlens.sources.publication import Publication, file_system
from ledgerlens.sources.tables import AUDITIONS

BATCH = "batch_id"


@dataclass(frozen=True)
class RefreshPaths:
    """Folders on shared storage used by one refresh stream."""
    root: str

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def arrivals(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def marts(self) -> str:
        return f"{self.root}/marts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def batch_sizes(known: int, new: int, least: int) -> list[int]:
    """How many of the new files each batch takes: ``least``, or half as many as came before if that is more.

    Late rows make a batch rebuild dates that earlier ones have built.  With batches
    that grow with the log, a long backlog needs few of them, and all rebuilds together
    stay in proportion to its rows."""
    sizes = []
    while new:
        sizes.append(min(new, max(least, known // 2)))
        known, new = known + sizes[-1], new - sizes[-1]
    return sizes


def list_arrivals(spark: SparkSession, source_dir: str, paths: RefreshPaths, files_per_batch: int, schema: T.StructType) -> None:
    """Put files that are not listed yet on the list, by their earliest ``loaded_at``, at least ``files_per_batch`` together.

    The list is a folder with one small text file per batch, which names the
    batch's log files.  Its modification times, which the stream goes by, are set
    to follow the order."""
    files, folder = file_system(spark, paths.arrivals)
    found = (spark.read.schema(schema).parquet(source_dir).groupBy(F.col("_metadata.file_path").alias("value"))
             .agg(F.min("loaded_at").alias("first")))
    known = 0
    if files.exists(folder):
        earlier = spark.read.text(paths.arrivals)
        known, found = earlier.count(), found.join(earlier, "value", "left_anti")
    new = [r["value"] for r in found.orderBy("first", "value").collect()]  # names of files, not rows
    listed = [f.getModificationTime() for f in files.listStatus(folder)] if files.exists(folder) else []
    clock = max([spark.sparkContext._jvm.java.lang.System.currentTimeMillis(), *(t + 1 for t in listed)])
    at = 0
    for i, size in enumerate(batch_sizes(known, len(new), files_per_batch)):
        # Written under a name that the stream skips, and renamed when it is whole.
        name = f"{clock + i:015d}.txt"
        path = lambda n: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{paths.arrivals}/{n}")
        out = files.create(path(f"_{name}"), True)
        out.write(bytearray("\n".join(new[at:at + size]).encode()))
        out.close()
        at += size
        files.setTimes(path(f"_{name}"), clock + i, -1)
        files.rename(path(f"_{name}"), path(name))


def _landed_schema() -> T.StructType:
    fields = [f for f in AUDITIONS.fields if f.name != "msk_business_dt_str"]
    return T.StructType(fields + [T.StructField(L.DATE, T.DateType()), T.StructField(BATCH, T.LongType())])


def read_landed(spark: SparkSession, paths: RefreshPaths, dates: list) -> DataFrame:
    """Landed rows of some dates from all batches (partition pruning)."""
    df = spark.read.schema(_landed_schema()).option("basePath", paths.landed).parquet(paths.landed)
    return df.where(F.col(L.DATE).isin(*dates)).drop(BATCH)


def process_batch(raw: DataFrame, batch_id: int, content: DataFrame, paths: RefreshPaths, target: Publication) -> None:
    """Land one batch of log rows and publish every date it touches anew."""
    landed = L.landed_rows(raw).withColumn(BATCH, F.lit(batch_id).cast("long"))
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(L.DATE, BATCH).parquet(paths.landed))
    # The dates one batch touches are calendar days: a small, bounded list.
    dates = sorted(r[0] for r in landed.select(L.DATE).distinct().collect())
    if dates:
        rows = read_landed(raw.sparkSession, paths, dates)
        # The version is the batch's own, so a replay writes it again and changes nothing else.
        L.publish_events(stored(L.prepare_events(rows, content), "events"), target, dates, L.input_digests(rows, content), f"batch-{batch_id}", withdraw=True)


def refresh_on_arrival(spark: SparkSession, source_dir: str, content: DataFrame, paths: RefreshPaths,
                       files_per_batch: int = 1, schema: T.StructType = AUDITIONS):
    """Consume every file now in ``source_dir`` (resuming from the checkpoint) and
    return the finished streaming query."""
    list_arrivals(spark, source_dir, paths, files_per_batch, schema)
    target = Publication(paths.marts)

    def follow(listed: DataFrame, batch_id: int) -> None:
        names = [r["value"] for r in listed.collect()]
        if names:
            process_batch(listed.sparkSession.read.schema(schema).parquet(*names), batch_id, content, paths, target)

    query = (spark.readStream.option("maxFilesPerTrigger", 1).text(paths.arrivals)
             .writeStream.foreachBatch(follow).option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    target.remove_superseded(spark)
    return query


def published_summary(spark: SparkSession, paths: RefreshPaths) -> DataFrame:
    """Rows, sessions and minutes per published mart and date."""
    return L.published_figures(spark, Publication(paths.marts))
