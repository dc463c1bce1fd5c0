"""Landing raw logs by business date and reading them back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import parse_iso_date


@dataclass(frozen=True)
class LandingReport:
    path: str
    rows: int
    days: int


def with_business_date(raw: DataFrame, text_col: str = "msk_business_dt_str",
                       date_col: str = "business_dt") -> DataFrame:
    """Parse the business-date text; rows whose text is not a real yyyy-MM-dd date are dropped."""
    return (raw.withColumn(date_col, parse_iso_date(text_col))
            .where(F.col(date_col).isNotNull()).drop(text_col))


def land_raw(raw: DataFrame, out: str, text_col: str = "msk_business_dt_str",
             date_col: str = "business_dt", start=None, end=None) -> LandingReport:
    """Write the dated rows partitioned by business date and report rows and days.

    ``start`` and ``end`` (inclusive) restrict the landing to the dates a run
    needs, so a single-date run writes one partition, not the whole log.

    Rows are rebalanced by date before the write: adaptive execution groups
    each date's rows into few files and splits a large date over several
    writers.  The counts come from the written table, not from a second pass
    over the raw log."""
    landed = with_business_date(raw, text_col, date_col)
    if start is not None:
        landed = landed.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        landed = landed.where(F.col(date_col) <= F.lit(end).cast("date"))
    (landed.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).parquet(out))
    written = raw.sparkSession.read.parquet(out)
    row = written.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(date_col).alias("days")).first()
    return LandingReport(out, int(row["rows"]), int(row["days"]))


def read_landed(spark: SparkSession, path: str, schema: T.StructType, date_col: str = "business_dt",
                start=None, end=None) -> DataFrame:
    """Read a landed log, optionally only the dates in [start, end] (partition pruning)."""
    full = T.StructType([f for f in schema.fields if f.name != date_col] + [T.StructField(date_col, T.DateType())])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(date_col) <= F.lit(end).cast("date"))
    return df
