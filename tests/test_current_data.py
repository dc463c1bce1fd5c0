"""Repeated calls in one session read the tables as they are then."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import stats
from ledgerlens.functions.columns import is_product_code
from ledgerlens.operators.ordered import exact_quantiles, running_total
from ledgerlens.plans import assortment as A
from ledgerlens.session import new_work_dir


def test_new_files_change_the_next_answer(spark):
    path = new_work_dir(spark, "growing")
    read = lambda: spark.read.schema("v long").parquet(path)
    ask = lambda: (running_total(read(), [F.col("v")], value="v").agg(F.max("cum")).first()[0],
                   exact_quantiles(read(), "v", [0.5]).first()["q"])
    spark.createDataFrame([(1,), (2,), (3,)], "v long").write.parquet(path)
    assert ask() == (6, 2.0)
    spark.createDataFrame([(100,), (101,)], "v long").write.mode("append").parquet(path)
    assert ask() == (207, 3.0)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_an_order_counts_for_each_of_its_customers(spark):
    sales = spark.createDataFrame([("1", "10001", 7), ("1", "10002", 8), ("2", "10001", None), ("2", "10002", None), ("3", "10002", 7)],
                                  "invoice string, stock_code string, customer_id long")
    abc = spark.createDataFrame([("10001", "C"), ("10002", "A")], "stock_code string, abc string")
    row = A.basket_affinity(sales, abc).first()
    assert (row["joint_orders"], row["known_customers"], row["anonymous_orders"], row["c_orders"], row["lift"]) == (2, 2, 1, 2, 1.0)


def test_units_beyond_32_bits_are_classified(spark):
    grid = spark.createDataFrame([("10001", 4_000_000_000), ("10001", 4_000_000_000)], "stock_code string, units long")
    assert A.xyz_classes(grid).first()["xyz"] == "X"


def test_a_code_may_not_end_in_a_line_break(spark):
    codes = spark.createDataFrame([("12345A",), ("12345A\n",)], "code string")
    assert [r[0] for r in codes.select(is_product_code("code")).collect()] == [True, False]


def test_a_statistic_that_does_not_converge_is_an_error(monkeypatch):
    monkeypatch.setattr(stats, "_MAX_ITER", 1)
    with pytest.raises(ArithmeticError):
        stats.regularized_beta(0.4, 30.0, 40.0)
