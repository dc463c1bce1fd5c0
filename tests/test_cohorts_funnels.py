"""Day, week and step boundaries of the cohort and funnel analyses."""

import datetime as dt

from ledgerlens.plans import cohorts as C
from ledgerlens.plans import experiments as X
from ledgerlens.plans import funnels as N

VISITS = "user_id bigint, channel string, device string, region string, session_start timestamp_ntz, " \
         "session_end timestamp_ntz"


def test_lifetime_counts_whole_24_hour_periods(spark):
    visits = spark.createDataFrame([(1, "organic", "PC", "R", dt.datetime(2025, 1, 5, 23), None)], VISITS)
    purchases = spark.createDataFrame([(1, dt.datetime(2025, 1, 6, 1), 4.99), (1, dt.datetime(2025, 1, 5, 22), 4.99),
                                       (1, dt.datetime(2025, 1, 6, 23), 4.99)],
                                      "user_id bigint, event_dt timestamp_ntz, revenue double")
    got = sorted(r["lifetime"] for r in C.purchase_lifetimes(purchases, C.first_touch_profiles(visits)).collect())
    assert got == [-1, 0, 1]


def test_retention_window_is_day_14_to_27(spark):
    start = dt.datetime(2025, 1, 1, 12)
    rows = [(u, "searchads", "PC", "R", start, None) for u in range(4)]
    rows += [(u, "searchads", "PC", "R", start + dt.timedelta(days=d), None) for u, d in enumerate([13, 14, 27, 28])]
    visits = spark.createDataFrame(rows, VISITS)
    r = C.window_retention(C.first_touch_profiles(visits), visits).collect()[0]
    assert (r["users"], r["retained"], r["rate"]) == (4, 2, 0.5)


def test_life_week_uses_calendar_weeks(spark):
    sunday = dt.datetime(2025, 1, 5, 10)
    visits = spark.createDataFrame([(1, "searchads", "PC", "R", sunday, None)], VISITS)
    profiles = C.first_touch_profiles(visits)
    purchases = spark.createDataFrame([(1, dt.datetime(2025, 1, 6, 9), 9.99)],
                                      "user_id bigint, event_dt timestamp_ntz, revenue double")
    cac = spark.createDataFrame([(1, 2.0)], "user_id bigint, cac double")
    r = C.cumulative_roi(profiles, cac, C.purchase_lifetimes(purchases, profiles)).collect()[0]
    assert r["week"] == dt.date(2024, 12, 30) and r["life_week"] == 1
    assert abs(r["roi_pct"] - 100 * (9.99 - 2.0) / 2.0) < 1e-9


def test_step_rates(spark):
    counts = spark.createDataFrame([(1, "a", 10), (2, "b", 0), (3, "c", 4), (4, "d", 6)],
                                   "step_no int, step string, users bigint")
    assert [r["rate"] for r in N.funnel_step_rates(counts).orderBy("step_no").collect()] == [0.0, 0.0, 150.0]


def test_seven_day_window_edges(spark):
    start = dt.datetime(2025, 8, 11, 12)
    schema = "user_id string, country_code string, platform string, first_ts timestamp_ntz, first_dt date, " \
             "event_ts timestamp_ntz, event_name string, amount double, asset string, risk_level string, " \
             "test_group string"
    ev = spark.createDataFrame([
        ("u1", "KZ", "ios", start, start.date(), start, "install", None, None, "low", "test"),
        ("u1", "KZ", "ios", start, start.date(), start + dt.timedelta(days=7), "first_deposit", 5.0, None, "low",
         "test"),
        ("u2", "KZ", "ios", start, start.date(), start + dt.timedelta(days=1), "first_deposit", 3.0, None, "low",
         "control"),
    ], schema)
    users = X.user_metrics(ev)
    w = {r["user_id"]: r for r in X.seven_day_users(ev, users).collect()}
    assert w["u1"]["complete"] and not w["u1"]["w_first_deposit"]  # exactly start + 7 days is outside
    assert w["u2"]["w_first_deposit"] and w["u2"]["w_amount"] == 3.0


def test_funnel_counts_steps_without_order(spark):
    schema = "user_id string, country_code string, platform string, first_ts timestamp_ntz, first_dt date, " \
             "event_ts timestamp_ntz, event_name string, amount double, asset string, risk_level string"
    t = dt.datetime(2025, 5, 5)
    ev = spark.createDataFrame([("u1", "GE", "ios", t, t.date(), t, "registration", None, None, "low"),
                                ("u2", "GE", "web", t, t.date(), t, "open_web", None, None, "low")], schema)
    got = {r["step_no"]: r["users"] for r in N.step_counts(ev).collect()}
    assert got[1] == 1 and got[2] == 0 and got[3] == 1
