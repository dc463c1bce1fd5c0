"""Distributed operators agree with plain single-task computations."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import exact_quantiles, running_total
from ledgerlens.operators.profile import null_profile


def test_running_total_matches_a_global_window(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c"]), rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, k string, v int")
    got = running_total(df, [F.col("v").desc(), F.col("id")], value="v", keys=["k"], buckets=7)
    w = Window.partitionBy("k").orderBy(F.col("v").desc(), "id")
    ref = df.select("id", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                    F.row_number().over(w).alias("pos"), F.sum("v").over(Window.partitionBy("k")).alias("tot"))
    a = {r["id"]: (r["cum"], r["pos"], r["key_total"]) for r in got.collect()}
    b = {r["id"]: (r["cum"], r["pos"], r["tot"]) for r in ref.collect()}
    assert a == b


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    vals = {g: np.round(rng.gamma(2.0, 10.0, n), 2) for g, n in [("x", 301), ("y", 2), ("z", 1)]}
    rows = [(g, float(v)) for g, vs in vals.items() for v in vs] + [("x", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], keys=["g"],
                                                             buckets=5).collect()}
    for g, vs in vals.items():
        for p in [0.0, 0.25, 0.5, 0.9, 1.0]:
            assert abs(got[(g, p)] - float(np.quantile(vs, p))) < 1e-9


def test_weighted_quantiles_equal_repeated_rows(spark):
    rows = [("a", 1.0, 3), ("a", 2.0, 1), ("a", 5.0, 2)]
    w = exact_quantiles(spark.createDataFrame(rows, "g string, v double, w long"), "v", [0.5], keys=["g"],
                        weight="w").collect()[0]["q"]
    assert w == float(np.quantile([1, 1, 1, 2, 5, 5], 0.5))


def test_null_profile_counts_nulls_not_empty_text(spark):
    df = spark.createDataFrame([("", None), (None, 1), ("x", 2)], "a string, b int")
    got = {r["column_name"]: (r["nulls"], r["share"]) for r in null_profile(df, [("a", "b")]).collect()}
    assert got["a"] == (1, 1 / 3) and got["b"] == (1, 1 / 3) and got["a+b"] == (0, 0.0)
