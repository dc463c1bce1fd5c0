"""Ordered running totals and exact quantiles without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` (a global rank or cumulative
share) runs in one task.  Here the rows are range-partitioned on the ordering
instead: each range computes local running sums in parallel, a table with
one row per (range, key) segment - at most ranges + keys rows - yields the
offsets of the earlier ranges, and those offsets are joined back.  The ranged
rows are checkpointed, so both branches read one range exchange whose bounds
were sampled once, and every call reads the tables as they are then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _join_segments(rows: DataFrame, seg: DataFrame, pid: str, keys: list[str]) -> DataFrame:
    """Attach each row's segment; keys are matched null-safely (a null key is its own group)."""
    seg = seg.select(*[F.col(c).alias(f"_sg_{c}") for c in seg.columns])
    cond = rows[pid] == seg[f"_sg_{pid}"]
    for k in keys:
        cond = cond & rows[k].eqNullSafe(seg[f"_sg_{k}"])
    joined = rows.join(seg, cond, "inner").drop(f"_sg_{pid}", *[f"_sg_{k}" for k in keys])
    return joined.select(*[F.col(c).alias(c[len("_sg_"):]) if c.startswith("_sg_") else F.col(c)
                           for c in joined.columns])


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def running_total(df: DataFrame, order: Sequence[Column], value: str | Column | None = None,
                  keys: Sequence[str] = (), buckets: int | None = None,
                  prefix: str = "") -> DataFrame:
    """Add ``{prefix}pos`` (1-based row position), ``{prefix}cum`` (inclusive
    running sum of ``value``), ``{prefix}key_rows`` and ``{prefix}key_total``
    within each key, following ``order``.

    ``order`` must be a total order within a key, so results are repeatable.
    """
    keys = list(keys)
    val = F.lit(1) if value is None else (F.col(value) if isinstance(value, str) else value)
    nb = _buckets(df, buckets)
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    # The range id feeds two branches (segment totals and local sums).  Each
    # planned range exchange samples its own bounds, so both branches read the
    # same checkpointed rows.  (A cached plan would also serve later calls, with
    # the rows of files that have changed since.)
    ranged = materialize(df.withColumn("_rt_v", val)
                         .repartitionByRange(nb, *key_cols, *order)
                         .withColumn("_rt_pid", F.spark_partition_id()))

    seg = (ranged.groupBy("_rt_pid", *keys)
           .agg(F.sum("_rt_v").alias("_rt_seg"), F.count(F.lit(1)).alias("_rt_segn")))
    w_prev = Window.partitionBy(*keys).orderBy("_rt_pid").rowsBetween(Window.unboundedPreceding, -1)
    w_key = Window.partitionBy(*keys)
    seg = seg.select(
        "_rt_pid", *keys,
        F.coalesce(F.sum("_rt_seg").over(w_prev), F.lit(0)).alias("_rt_off"),
        F.coalesce(F.sum("_rt_segn").over(w_prev), F.lit(0)).alias("_rt_offn"),
        F.sum("_rt_seg").over(w_key).alias(f"{prefix}key_total"),
        F.sum("_rt_segn").over(w_key).alias(f"{prefix}key_rows"),
    )
    w_local = Window.partitionBy("_rt_pid", *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = (ranged.withColumn("_rt_lcum", F.sum("_rt_v").over(w_local))
             .withColumn("_rt_lpos", F.row_number().over(Window.partitionBy("_rt_pid", *keys).orderBy(*order))))
    joined = _join_segments(local, seg, "_rt_pid", keys)
    return (joined
            .withColumn(f"{prefix}cum", F.col("_rt_lcum") + F.col("_rt_off"))
            .withColumn(f"{prefix}pos", (F.col("_rt_lpos") + F.col("_rt_offn")).cast("long"))
            .drop("_rt_v", "_rt_pid", "_rt_lcum", "_rt_lpos", "_rt_off", "_rt_offn", "_rt_seg", "_rt_segn"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (),
                    weight: str | None = None, buckets: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (position p x (n - 1), counted from 0), per key.

    Rows are first reduced to (key, value, weight) - a map-side combine - and
    the order statistics are then located with :func:`running_total`, so no
    task ever holds a whole group.  ``weight`` is an integer frequency per row.
    Returns one row per key and p with columns ``p`` and ``q``; null values are
    ignored and a null key is its own group.
    """
    keys = list(keys)
    w = F.col(weight) if weight else F.lit(1)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.sum(w).cast("long").alias("_q_w"))
              .where(F.col("_q_w") > 0))
    ranked = running_total(counts, [F.col(value).asc()], value="_q_w", keys=keys,
                           buckets=buckets, prefix="_q_")
    # Each row holds 0-based positions [cum - w, cum - 1].
    lo_pos = F.floor(F.col("p") * (F.col("_q_key_total") - 1))
    hi_pos = F.ceil(F.col("p") * (F.col("_q_key_total") - 1))
    start = F.col("_q_cum") - F.col("_q_w")
    end = F.col("_q_cum") - 1
    hits = (ranked.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
            .withColumn("_q_lo", lo_pos).withColumn("_q_hi", hi_pos)
            .where(((F.col("_q_lo") >= start) & (F.col("_q_lo") <= end))
                   | ((F.col("_q_hi") >= start) & (F.col("_q_hi") <= end))))
    frac = F.col("p") * (F.col("_q_key_total") - 1) - F.floor(F.col("p") * (F.col("_q_key_total") - 1))
    hits = hits.withColumn("_q_frac", frac)
    agg = hits.groupBy(*keys, "p").agg(
        F.max(F.when((F.col("_q_lo") >= start) & (F.col("_q_lo") <= end), F.col(value))).alias("_q_vlo"),
        F.max(F.when((F.col("_q_hi") >= start) & (F.col("_q_hi") <= end), F.col(value))).alias("_q_vhi"),
        F.max("_q_frac").alias("_q_frac"),
    )
    q = (F.col("_q_vlo").cast("double")
         + (F.col("_q_vhi").cast("double") - F.col("_q_vlo").cast("double")) * F.col("_q_frac"))
    return agg.select(*keys, "p", q.alias("q"))
