"""Data profiling: null counts, duplicate surplus, summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import exact_quantiles


def null_profile(df: DataFrame, pairs: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One row per column (and per requested column pair, named ``a+b``):
    rows where it is null, and that share of all rows.  One pass over the data."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = list(df.columns)
    for i, c in enumerate(names):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
    for j, (a, b) in enumerate(pairs):
        aggs.append(F.count_if(F.col(a).isNull() & F.col(b).isNull()).alias(f"_p{j}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(names)]
    entries += [F.struct(F.lit(f"{a}+{b}").alias("column_name"), F.col(f"_p{j}").alias("nulls"))
                for j, (a, b) in enumerate(pairs)]
    return (wide.select("_rows", F.explode(F.array(*entries)).alias("e"))
            .select(F.col("e.column_name").alias("column_name"), F.col("e.nulls").cast("long").alias("nulls"),
                    F.try_divide(F.col("e.nulls").cast("double"), F.col("_rows").cast("double")).alias("share")))


def copies(df: DataFrame) -> DataFrame:
    """Distinct whole rows (nulls equal) with ``_copies``, the number of times each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def describe(df: DataFrame, measures: dict, percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, exact percentiles and max per measure.

    ``measures`` maps an output name to a column expression.  The measures are
    stacked into (measure, value) rows so one aggregation and one exact-quantile
    pass serve all of them.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("value"))
        for name, expr in measures.items()])).alias("m")).select("m.measure", "m.value")
    basic = stacked.groupBy("measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(stacked, "value", percentiles, keys=["measure"])
    cols = {p: f"p{int(round(p * 100))}" for p in percentiles}
    wide = qs.groupBy("measure").agg(*[F.max(F.when(F.col("p") == F.lit(p), F.col("q"))).alias(name)
                                       for p, name in cols.items()])
    out = basic.join(wide, "measure", "left")
    return out.select("measure", F.col("count").cast("long"), "mean", "std", "min", *cols.values(), "max")
