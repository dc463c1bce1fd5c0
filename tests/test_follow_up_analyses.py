"""Follow-up analyses of assortment, orders, cohorts and the onboarding experiment, by hand."""

import datetime as dt

import pytest

from ledgerlens.plans import assortment as A
from ledgerlens.plans import cohorts as C
from ledgerlens.plans import experiments as X
from ledgerlens.plans import retail as R

ABC = "stock_code string, abc string"
DAY = dt.datetime(2025, 1, 1)


def test_purchases_beside_another_class(spark):
    abc = spark.createDataFrame([("c", "C"), ("a", "A"), ("b", "B")], ABC)
    sales = spark.createDataFrame([("1", "c"), ("1", "c"), ("1", "a"), ("2", "c"), ("2", "a"), ("3", "c"), ("3", "b")], "invoice string, stock_code string")
    assert tuple(A.purchases_beside(sales, abc).first()) == (3, 2, pytest.approx(2 / 3))
    assert tuple(A.purchases_beside(sales.limit(0), abc).first()) == (0, 0, None)


def test_dependence_is_summed_by_class(spark):
    line = lambda code, customer, price: ("1", code, 1, price, customer)
    sales = spark.createDataFrame([line("p", 7, 60.0), line("p", 8, 40.0), line("q", 7, 5.0), line("q", None, 5.0), line("r", None, 10.0)],
                                  "invoice string, stock_code string, quantity long, price double, customer_id long")
    abc = spark.createDataFrame([("p", "A", 100, 120), ("q", "C", 10, 120), ("r", "C", 10, 120)], ABC + ", revenue_cents long, total_cents long")
    found = {r["abc"]: tuple(r)[1:] for r in A.dependence_by_class(A.customer_dependence(sales), abc).collect()}
    assert found == {"A": (1, 1, pytest.approx(100 / 120), 1, 0, 0), "C": (2, 1, pytest.approx(10 / 120), 1, 1, 1)}


def test_families_and_unproven_seasons(spark):
    products = spark.createDataFrame([("10001A", "delist", 10.0), ("10001B", "keep", 30.0), ("10002", "check_status", 60.0)],
                                     "stock_code string, recommendation string, revenue double")
    found = {r["in_family"]: tuple(r)[1:] for r in A.family_comparison(products).collect()}
    assert found == {True: (2, pytest.approx(2 / 3), 0.4, 1, 0.5), False: (1, pytest.approx(1 / 3), 0.6, 1, 1.0)}
    seasons = spark.createDataFrame([("10001A", 0.6, 5, 9), ("10001B", 0.9, 2, 2), ("10002", None, 1, 1)],
                                    "stock_code string, corr double, orders_prev long, orders_curr long")
    assert [tuple(r) for r in A.unproven_seasonality(products, seasons).collect()] == [("10001A", "delist", 10.0, 0.6, 5, 9)]


def test_order_values_fall_in_exact_bins(spark):
    sales = spark.createDataFrame(
        [("1", "X", 1, 4.0), ("1", "X", 2, 3.0), ("2", "X", 1, 20.0), ("3", "X", 1, 30.0), ("4", "X", 1, 40.0), ("5", None, 1, 0.1), ("6", None, 1, 0.1)],
        "invoice string, country string, quantity long, price double")
    rows = R.order_value_distribution(sales).collect()
    assert len(rows) == 40
    x = {r["bin_no"]: r for r in rows if r["country"] == "X"}
    assert {k for k, r in x.items() if r["orders"]} == {1, 7, 14, 20}
    assert (x[1]["lower"], x[1]["upper"], x[20]["upper"], x[1]["q1"], x[1]["median"], x[1]["q3"]) == (10.0, 11.5, 40.0, 17.5, 25.0, 32.5)
    alone = [(r["lower"], r["upper"], r["orders"]) for r in sorted(rows, key=lambda r: r["bin_no"]) if r["country"] is None]
    assert alone == [(0.1, 0.1, 2)] + [(0.1, 0.1, 0)] * 19


def test_repeats_are_counted_by_code_as_written(spark):
    line = lambda code, n: ("1", code, None, n, DAY, 1.0, None, "X")
    lines = spark.createDataFrame([line("a", 1)] * 3 + [line("a", 2), line("A", 1)] + [line("b", 1)] * 2,
                                  "invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, price double, customer_id long, country string")
    found = {r["stock_code"]: tuple(r)[1:] for r in R.repeated_lines_by_product(lines).collect()}
    assert found == {"a": (4, 2, pytest.approx(2 / 3)), "b": (2, 1, pytest.approx(1 / 3))}
    assert R.repeated_lines_by_product(lines.limit(1)).count() == 0


def test_a_channel_is_scored_from_its_first_to_the_latest_month(spark):
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    monthly = spark.createDataFrame([(jan, "a", 10, 2.0, 1.0), (feb, "a", 10, 9.0, 9.0), (mar, "a", 20, 3.0, 0.5), (feb, "b", 10, 1.0, 1.0)],
                                    "month date, channel string, users long, cac double, roi double")
    weekly = lambda hit: spark.createDataFrame([("a", 10, 1), ("a", 30, 7), ("b", 10, 0)], f"channel string, users long, {hit} long")
    payback = spark.createDataFrame([("a", 3), ("a", None), ("a", 1), ("b", None)], "channel string, payback_week int")
    found = {r["channel"]: tuple(r)[1:] for r in C.channel_scorecard(monthly, weekly("retained"), weekly("buyers"), payback).collect()}
    assert found == {"a": (40, 0.8, 2.0, 3.0, 0.5, 1.0, 0.5, 0.2, 0.2, 1, 3), "b": (10, 0.2) + (None,) * 5 + (0.0, 0.0, None, None)}


EVENTS = ("user_id string, country_code string, platform string, first_ts timestamp_ntz, first_dt date, event_ts timestamp_ntz, "
          "event_name string, amount double, asset string, risk_level string, test_group string")


def _event(user, group, name, hour=0, asset=None, risk=None):
    return (user, "CY", "web", DAY, DAY.date(), DAY + dt.timedelta(hours=hour), name, None, asset, risk, group)


def test_conversion_between_all_pairs_of_steps(spark):
    events = spark.createDataFrame(
        [_event("1", "control", "first_deposit"), _event("2", "control", "first_deposit"), _event("2", "control", "second_deposit"),
         _event("3", "test", "first_deposit"), _event("3", "test", "second_deposit"), _event("3", "test", "second_deposit"),
         _event("4", "test", "second_deposit"), _event("5", "test", "first_deposit"), _event("5", "control", "second_deposit")], EVENTS)
    rows = X.conversion_between_steps(events).collect()
    found = {(r["base"], r["goal"]): tuple(r)[2:] for r in rows}
    assert len(rows) == len(found) == 28
    assert found["first_deposit", "second_deposit"][:6] == (2, 1, 0.5, 1.0, 50.0, 100.0)
    assert found["first_deposit", "second_deposit"][6] == pytest.approx(0.3865, abs=1e-4)
    assert found["introduction", "registration"] == (0, 0) + (None,) * 5
    assert X.conversion_between_steps(events.limit(0)).count() == 28


def test_repeat_deposits_follow_the_first_purchase(spark):
    buy = "asset_purchase"
    events = spark.createDataFrame(
        [_event("1", "control", buy, 2, "gold", "low"), _event("1", "control", buy, 1, "tea", None), _event("1", "control", buy, 1, "oil", "high"),
         _event("1", "control", "second_deposit"), _event("2", "test", buy, 1, "oil"), _event("3", "test", "second_deposit")], EVENTS)
    rows = X.repeat_deposit_by_first_purchase(events, X.user_metrics(events)).collect()
    found = {(r["attribute"], r["value"]): tuple(r)[2:7] for r in rows}
    assert found["asset", "oil"] == (1, 1, 1.0, 0.0, -100.0)
    assert found["risk_level", "high"] == (1, 0, 1.0, None, None)
    assert found["risk_level", None] == (0, 1, None, 0.0, None)
    assert len(found) == 5
