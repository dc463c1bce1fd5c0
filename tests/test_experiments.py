"""Experiment users, windows and the rollout decision on made-up logs."""

import datetime as dt
import logging
import os
import time

import numpy as np
import pytest

from ledgerlens.operators.relational import join_in_span, one_row_per_key
from ledgerlens.plans import experiments as X

EVENTS = ("user_id string, country_code string, platform string, first_ts timestamp_ntz, first_dt date, event_ts timestamp_ntz, "
          "event_name string, amount double, asset string, risk_level string, test_group string")
START = dt.datetime(2025, 8, 11, 9)  # a Monday


def _event(user, arm, name, hours=1.0, amount=None, start=START):
    return (user, "AA", "ios", start, start.date(), start + dt.timedelta(hours=hours), name, amount, None, None, arm)


def test_join_in_span_keeps_exact_bounds(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    facts = spark.createDataFrame([(k, at(h)) for k in ("a", "b") for h in range(-30, 90, 5)], "k string, t timestamp_ntz")
    spans = spark.createDataFrame([("a", at(-10), at(50), 1), ("a", at(0), at(5), 2), ("b", at(5), at(5), 3), ("b", None, at(5), 4)],
                                  "k string, s timestamp_ntz, e timestamp_ntz, n int")
    found = sorted((r["n"], r["t"]) for r in join_in_span(facts, "t", spans, "k", "s", "e").collect())
    assert found == [(1, at(h)) for h in range(-10, 50, 5)] + [(2, at(0))]


def test_a_repeated_user_fails_the_join(spark):
    users = spark.createDataFrame([("a", 1), ("b", None)], "user_id string, n int")
    events = spark.createDataFrame([("a",), ("a",), ("c",)], "user_id string")
    assert events.join(one_row_per_key(users, "user_id"), "user_id").count() == 2
    with pytest.raises(Exception, match="occurs more than once: b"):
        one_row_per_key(users.union(users.where("user_id = 'b'")), "user_id").collect()


def test_window_ends_do_not_depend_on_the_local_time_zone(spark, monkeypatch):
    rows = [_event("a", "control", "first_deposit", 2, 5.0), _event("z", "test", "registration", 7 * 24)]
    events = spark.createDataFrame(rows, EVENTS)
    before = os.environ.get("TZ")
    try:
        for zone in ("America/New_York", "Asia/Tokyo"):
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            assert {r["user_id"]: r["complete"] for r in X.seven_day_users(events, X.user_metrics(events)).collect()} == {"a": True, "z": True}
    finally:
        monkeypatch.undo()
        assert os.environ.get("TZ") == before
        time.tzset()


def test_register_refuses_contradictory_users(spark):
    late = START + dt.timedelta(days=1)
    rows = [_event("a", "control", "first_deposit", 2, 5.25)] * 2 + [_event("a", "control", "second_deposit", 3, 1.5), _event("a", "control", "asset_purchase", 3, 99.0),
            _event("b", "control", "install"), _event("b", "test", "install"), _event("c", "test", "install"), _event("c", "test", "install", start=late)]
    found = {r["user_id"]: tuple(r)[1:] for r in X.user_register(spark.createDataFrame(rows, EVENTS)).collect()}
    assert found == {"a": (True, "control", START, 1, 1, 3, 6.75), "b": (False, None, None, 2, 1, 2, 0.0), "c": (False, None, None, 1, 2, 2, 0.0)}


def test_arms_are_audited_while_users_are_reduced(spark, caplog):
    rows = [_event(f"c{i}", "control", "install") for i in range(40)] + [_event(f"t{i}", "test", "install") for i in range(10)] + [_event("c1", "test", "install")]
    with caplog.at_level(logging.INFO, "ledgerlens.plans.experiments"):
        assert X.audited_users(spark.createDataFrame(rows, EVENTS)).count() == 49
    assert "39 control, 10 test; 1 in both" in caplog.text and "does not explain" in caplog.text


def test_resampled_positions_behave_like_sorted_resamples():
    count, wanted = 41, [10, 20, 30, 11, 20, 31]
    drawn = X.resampled_positions(count, wanted, 40_000, np.random.default_rng(1))
    plain = np.sort(np.random.default_rng(2).integers(0, count, (40_000, count)), axis=1)[:, wanted]
    assert np.allclose(drawn.mean(axis=0), plain.mean(axis=0), atol=0.15) and np.allclose(np.cov(drawn.T), np.cov(plain.T), atol=1.2)
    assert (drawn[:, 0] <= drawn[:, 1]).all() and (drawn[:, 1] == drawn[:, 4]).all() and drawn.max() < count


def test_rollout_stops_on_proven_harm_and_expands_when_safe(spark):
    schema = "user_id string, test_group string, start_ts timestamp_ntz, complete boolean, w_registration boolean, " \
             "w_first_deposit boolean, w_second_deposit boolean, w_amount double"
    rows = []
    for week, rate in enumerate([0.1, 0.5, 0.8]):  # the test arm's share of depositors; control has a half
        start = START + dt.timedelta(weeks=week, days=week)
        for arm, share in (("control", 0.5), ("test", rate)):
            rows += [(f"{week}{arm}{i}", arm, start, True, True, i < share * 100, i < share * 100, 10.0 * (i < share * 100)) for i in range(100)]
    rows += [("x", "test", START + dt.timedelta(weeks=9), True, False, True, True, 1.0), ("y", "test", START, False, True, True, True, 1.0)]
    found = X.staged_rollout_review(spark.createDataFrame(rows, schema)).collect()
    decisions = {r["stage"]: r["decision"] for r in found}
    monday = START.date()
    assert decisions == {monday: "stop", monday + dt.timedelta(weeks=1): "wait", monday + dt.timedelta(weeks=2): "expand", monday + dt.timedelta(weeks=9): "wait"}
    alone = next(r for r in found if r["stage"] == monday + dt.timedelta(weeks=9) and r["metric"] == "first_deposit")
    assert (alone["n_control"], alone["n_test"], alone["control"], alone["verdict"]) == (0, 0, None, "open")
