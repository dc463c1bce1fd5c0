"""Relational building blocks used across the analyses."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import running_total


def keep_one_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row that is largest in ``prefer`` then in every
    other column, so the choice is repeatable.

    Written as ``max(struct(...))`` so duplicates collapse map-side before the
    shuffle; a hot key never lands whole in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(prefer) + [c for c in rest if c not in prefer]
    packed = F.max(F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)])).alias("_row")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_row._k{order.index(c)}").alias(c) for c in rest]).select(*df.columns)


def join_in_span(facts: DataFrame, time: str, spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Inner join of facts with the spans of their key that hold their time (from
    ``start`` on, before ``end``).

    Spans are cut at midnight and the join is on key and date, so the facts of one
    busy key are spread over as many tasks as its spans have days, and those of
    other days never meet a span."""
    days = F.sequence(F.to_date(start), F.to_date(end))
    cut = spans.where(F.col(start) < F.col(end)).withColumn("_day", F.explode(days))
    return (facts.withColumn("_day", F.to_date(time)).join(cut, [key, "_day"])
            .where((F.col(time) >= F.col(start)) & (F.col(time) < F.col(end))).drop("_day"))


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """The table, for joins that must not multiply rows: any use of it fails if a key occurs twice."""
    rest = [c for c in df.columns if c != key]
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*rest)).alias("_row"))
    repeated = F.raise_error(F.concat(F.lit(f"{key} occurs more than once: "), F.coalesce(F.col(key).cast("string"), F.lit("null"))))
    sure = F.when(F.col("_n") == 1, F.col("_row")).otherwise(repeated)
    return counted.select(key, sure.alias("_row")).select(key, "_row.*").select(*df.columns)


def date_bounds(df: DataFrame, column: str) -> tuple[_dt.date | None, _dt.date | None]:
    """Smallest and largest value of a date column (a one-row aggregate)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def calendar(spark, start, end, step: str = "1 day", name: str = "day") -> DataFrame:
    """Every date from start to end inclusive, one row each (empty when start is null)."""
    if start is None or end is None:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                             F.expr(f"interval {step}"))).alias(name))


def centred_mean(df: DataFrame, value: str, order: str, keys: Sequence[str] = (), width: int = 7,
                 name: str = "ma7") -> DataFrame:
    """Mean of ``width`` rows centred on each row; null where the frame is incomplete.

    The series is one row per calendar date within a key, so each window
    partition is bounded by the calendar length.
    """
    half = width // 2
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-half, half)
    return df.withColumn(name, F.when(F.count(F.lit(1)).over(w) == width, F.avg(value).over(w)))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position in a total order over all rows, computed in parallel."""
    out = running_total(df, order, prefix="_gr_")
    return out.withColumnRenamed("_gr_pos", name).drop("_gr_cum", "_gr_key_rows", "_gr_key_total")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows of a total order, with their rank (a distributed take-ordered)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def equal_width_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the smallest to the largest value;
    the last bin also holds the maximum; all bins are returned, empty ones with 0."""
    spark = values.sparkSession
    row = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    bins_df = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin_no"))
    if lo is None:
        return (bins_df.select("bin_no", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("users")))
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    if width == 0:
        bin_expr = F.lit(1)
    else:
        bin_expr = F.least(F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = (values.where(F.col(column).isNotNull()).select(bin_expr.alias("bin_no"))
              .groupBy("bin_no").agg(F.count(F.lit(1)).alias("users")))
    return (bins_df.join(counts, "bin_no", "left")
            .select("bin_no",
                    (F.lit(lo) + (F.col("bin_no") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin_no") * F.lit(width)).alias("upper"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct column names into one row.

    The rows are stacked and merged with ``max`` (which skips the nulls the
    stacking fills in), so no join is needed."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    names = []
    for f in frames:
        names += [c for c in f.columns if c not in names]
    return stacked.agg(*[F.max(c).alias(c) for c in names])
