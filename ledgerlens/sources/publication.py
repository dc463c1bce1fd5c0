"""Tables that are published together, one business date at a time.

Rows go to a new version of each table first.  Then a record, one small file,
tells for all tables and dates at once which version is shown.  Readers therefore see
every table switch or none, and a run that fails between two writes leaves what
was published before as it was.  Versions that are shown no more stay on disk until
they are removed; their readers are not disturbed.

One publisher at a time writes to a folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Entry(NamedTuple):
    """What a record says of one table and date.  Without a version nothing is shown."""
    table: str
    day: dt.date
    version: str | None
    rows: int = 0
    #: Digest of the input that the rows were made from.
    source: str | None = None


_RECORD = "number long, table string, day date, version string, rows long, source string"


def file_system(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class Publication:
    """The tables under ``root``; rows carry their date in the column ``date_col``."""

    def __init__(self, root: str, date_col: str = "business_dt"):
        self.root, self.date_col = root.rstrip("/"), date_col
        self._written: set[tuple[str, str]] = set()

    def _versions(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _entries(self, spark: SparkSession) -> tuple[int, list[Entry]]:
        """Number of the last record, and the newest entry of every table and date (bounded by the calendar)."""
        records = f"{self.root}/records"
        files, path = file_system(spark, records)
        if not files.exists(path):
            return 0, []
        newest = (spark.read.schema(_RECORD).json(records).groupBy("table", "day")
                  .agg(F.max(F.struct("number", "version", "rows", "source")).alias("e")).select("table", "day", "e.*").collect())
        return max(r["number"] for r in newest), [Entry(r["table"], r["day"], r["version"], r["rows"], r["source"]) for r in newest]

    def shown(self, spark: SparkSession) -> dict[tuple[str, dt.date], Entry]:
        """What is published, by table and date."""
        return {(e.table, e.day): e for e in self._entries(spark)[1] if e.version is not None}

    def write(self, rows: DataFrame, table: str, version: str) -> DataFrame:
        """Write rows as a version of a table, not shown yet, and read them back."""
        path = f"{self._versions(table)}/version={version}"
        # Rebalanced by date: adaptive execution splits a large date over several writers.
        rows.hint("rebalance", self.date_col).write.mode("overwrite").partitionBy(self.date_col).parquet(path)
        self._written.add((table, version))
        return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def show(self, spark: SparkSession, entries: Iterable[Entry]) -> None:
        """Switch the entries' tables and dates to their versions, all at once."""
        entries = list(entries)
        if entries:
            number = self._entries(spark)[0] + 1
            record = spark.createDataFrame([(number, *e) for e in entries], _RECORD)
            record.coalesce(1).write.mode("append").json(f"{self.root}/records")

    def read(self, spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
        """The published rows of a table; only the folders of shown dates are opened."""
        base = self._versions(table)
        paths = [f"{base}/version={e.version}/{self.date_col}={e.day}" for (name, _), e in sorted(self.shown(spark).items()) if name == table]
        if not paths:
            return spark.createDataFrame([], schema)
        empty = spark.createDataFrame([], schema)
        return spark.read.schema(empty.schema).option("basePath", base).parquet(*paths).select(*empty.columns)

    def remove_superseded(self, spark: SparkSession) -> int:
        """Delete the date folders that this object wrote and no record shows (any more).

        Call it when nobody reads them, such as at the end of a run that published a
        date several times.  Returns how many folders went.
        """
        shown, gone = {(e.table, e.version, e.day.isoformat()) for e in self.shown(spark).values()}, 0
        for table, version in sorted(self._written):
            files, path = file_system(spark, f"{self._versions(table)}/version={version}")
            for folder in files.listStatus(path) if files.exists(path) else []:
                name = folder.getPath().getName()
                if name.startswith(f"{self.date_col}=") and (table, version, name.split("=", 1)[1]) not in shown:
                    gone += files.delete(folder.getPath(), True)
        return gone
