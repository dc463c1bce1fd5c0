"""Marketplace analyses on rows small enough to work out by hand."""

import datetime as dt

import pytest

from ledgerlens.plans import marketplace as K

H1, H2 = dt.date(2025, 1, 1), dt.date(2025, 7, 1)
USERS = "user_id long, registered_on string, channel string, device string, region string, bonus_group string"
ORDERS = "order_id long, user_id long, ordered_at timestamp_ntz, amount double"


def test_dates_and_labels_are_brought_to_one_form(spark):
    texts = ["2025-06-30", "01.07.2025", "2025/12/31", "2025-02-30", "31.02.2025", "2025-1-5", "", None]
    users = K.dated_users(spark.createDataFrame([(i, t, " Email\t", "", None, None) for i, t in enumerate(texts)], USERS))
    rows = users.select("registered", K.half_start("registered").alias("half"), "channel", "device", "region").orderBy("user_id").collect()
    assert [r["half"] for r in rows] == [H1, H2, H2] + [None] * 5
    assert {tuple(r)[2:] for r in rows} == {("email", None, None)}


def test_growth_counts_costs_without_users_and_users_without_costs(spark):
    users = K.dated_users(spark.createDataFrame(
        [(1, "2025-01-02", "email", None, None, None), (2, "2025-03-02", "EMAIL ", None, None, None), (3, "02.02.2025", "", None, None, None),
         (4, "soon", "email", None, None, None)], USERS))
    at = dt.datetime(2025, 8, 1)
    orders = spark.createDataFrame([(1, 1, at, 10.5), (1, 1, at, 10.5), (2, 1, at, 4.5), (3, 2, at, None), (4, 9, at, 7.0)], ORDERS)
    costs = spark.createDataFrame([(H1, "Email", 5.0), (dt.date(2025, 6, 1), "email", None), (H1, "display", 15.0), (H2, "email", None)],
                                  "month date, channel string, cost double")
    found = {(r["half"], r["channel"]): r for r in K.growth_review(K.users_with_orders(users, orders), costs).collect()}
    assert set(found) == {(H1, "email"), (H1, None), (H1, "display"), (H2, "email")}
    assert tuple(found[H1, "email"])[2:] == (2, pytest.approx(2 / 3), 1, 0.5, 15.0, 5.0, 0.25, 2.5, 3.0)
    assert tuple(found[H1, None])[2:] == (1, pytest.approx(1 / 3), 0, 0.0, 0.0, None, None, None, None)
    assert tuple(found[H1, "display"])[2:] == (0, 0.0, 0, None, 0.0, 15.0, 0.75, None, 0.0)
    assert tuple(found[H2, "email"])[2:] == (0, None, 0, None, 0.0, None, None, None, None)


def _group(half, channel, users, buyers):
    return [(half, channel, None, None, int(i < buyers)) for i in range(users)]


def test_a_changed_mix_at_steady_rates_explains_the_whole_change(spark):
    rows = _group(H1, "email", 80, 40) + _group(H1, "search", 20, 2) + _group(H2, "email", 40, 20) + _group(H2, "search", 60, 6)
    buyers = spark.createDataFrame(rows, "half date, channel string, device string, region string, buyer int")
    found = K.conversion_change_drivers(buyers).collect()
    mix = {r["value"]: r["mix_effect"] for r in found if r["dimension"] == "channel"}
    assert mix == {"email": pytest.approx(-0.032), "search": pytest.approx(-0.128)}
    for dimension in ["channel", "device", "region"]:
        assert sum(r["mix_effect"] + r["rate_effect"] for r in found if r["dimension"] == dimension) == pytest.approx(0.26 - 0.42)


def test_values_seen_in_one_half_only_still_add_up(spark):
    rows = _group(H1, "old", 5, 5) + _group(H1, "both", 5, 1) + _group(H2, "both", 6, 3) + _group(H2, "new", 4, 1)
    buyers = spark.createDataFrame(rows, "half date, channel string, device string, region string, buyer int")
    found = [r for r in K.conversion_change_drivers(buyers).collect() if r["dimension"] == "channel"]
    assert sum(r["mix_effect"] + r["rate_effect"] for r in found) == pytest.approx(0.4 - 0.6)
    half = K.conversion_change_drivers(buyers.where(buyers["half"] == H1)).collect()
    assert {(r["mix_effect"], r["rate_effect"]) for r in half} == {(None, None)}


def test_checkout_reads_the_product_from_whole_json_only(spark):
    day = dt.datetime(2025, 3, 1)
    view, cart = "product_view", "cart_add"
    events = spark.createDataFrame(
        [(1, day, view, '{"product_id": 7, "price": 1.5}'), (1, day, view, '{"price": 1.5, "product_id": 7}'), (2, day, view, '{"product_id": 7}'),
         (2, day, cart, '{"app": {"product_id": 8}, "product_id": 7}'), (3, day, cart, '{"product_id": 7, "app": {"ver'),
         (4, day, cart, '{"product_id": 7} and more'), (5, day, cart, '{"app": {"product_id": 7}}'), (6, day, cart, None),
         (7, day, cart, '{"product_id": 99}'), (8, day, "visit", "{}")],
        "user_id long, event_ts timestamp_ntz, event_name string, attributes string")
    products = spark.createDataFrame([(7, "toys")], "product_id long, category string")
    found = {(r["category"], r["step_no"]): (r["users"], r["step_rate"]) for r in K.checkout_funnel(events, products).collect()}
    assert found == {("toys", 1): (2, None), ("toys", 2): (1, 0.5), ("toys", 3): (0, 0.0), ("toys", 4): (0, None),
                     (None, 1): (0, None), (None, 2): (5, None), (None, 3): (0, 0.0), (None, 4): (0, None)}


def test_the_bonus_is_judged_over_whole_windows(spark):
    user = lambda i, day, group, channel="clipfeed": (i, day, channel, None, None, group)
    users = spark.createDataFrame(
        [user(1, "2025-10-01", "control"), user(2, "01.10.2025", "control", "ClipFeed"), user(3, "2025-10-01", "bonus"),
         user(4, "2025-10-01", "bonus"), user(5, "2025-11-01", "bonus"), user(6, "2025-10-01", "bonus", "email"), user(7, "2025-10-01", None)], USERS)
    order = lambda i, who, day, amount: (i, who, dt.datetime(2025, 10, day), amount)
    orders = spark.createDataFrame(
        [order(1, 1, 1, 10.0), order(1, 1, 1, 10.0), order(2, 1, 22, 99.0), order(3, 3, 21, 20.0), order(4, 3, 2, 40.0), order(5, 4, 3, 30.0),
         order(6, 2, 3, None), order(7, 99, 25, 1.0)], ORDERS)
    found = {r["metric"]: tuple(r)[1:7] for r in K.bonus_test(K.dated_users(users), orders).collect()}
    assert found == {"conversion": (2, 2, 0.5, 1.0, 0.5, 100.0), "arpu": (2, 2, 5.0, 45.0, 40.0, 800.0),
                     "arppu": (1, 2, 10.0, 45.0, 35.0, 350.0), "aov": (1, 3, 10.0, 30.0, 20.0, 200.0)}
    empty = K.bonus_test(K.dated_users(users.limit(0)), orders.limit(0)).collect()
    assert [tuple(r) for r in empty] == [(m, 0, 0) + (None,) * 5 for m in K.BONUS_METRICS]


def test_segments_are_complete_and_compared_with_the_next(spark):
    users = spark.createDataFrame([(i, None, None, None, None, None) for i in range(5)], USERS)
    seen = [(u, dt.datetime(2025, 8, 1 + d)) for u, days in ((1, 2), (2, 4), (3, 1), (9, 9)) for d in range(days)]
    events = spark.createDataFrame(seen * 2, "user_id long, event_ts timestamp_ntz")
    at = dt.datetime(2025, 8, 1)
    orders = spark.createDataFrame([(1, 1, at, 5.0), (1, 1, at, 5.0), (2, 1, at, 2.5), (3, 2, at, None), (4, 9, at, 9.0)], ORDERS)
    found = [tuple(r) for r in K.activity_segments(users, events, orders).orderBy("segment_no").collect()]
    assert found == [(1, "light", 3, 0.6, 0, 0.0, 0, 0.0, 0.0, 1.5), (2, "medium", 2, 0.4, 1, 0.5, 1, 7.5, 3.75, None),
                     (3, "regular", 0, 0.0, 0, None, 0, 0.0, None, None)]


def test_payback_month_is_the_first_that_earns_the_cost(spark):
    users = K.dated_users(spark.createDataFrame([(1, "2025-01-20", "email", None, None, None), (2, "2025-01-05", None, None, None, None)], USERS))
    orders = spark.createDataFrame([(1, 1, dt.datetime(2025, 1, 19), 99.0), (2, 1, dt.datetime(2025, 1, 20), 1.0), (3, 1, dt.datetime(2025, 3, 1), 4.0)], ORDERS)
    costs = spark.createDataFrame([(H1, " Email", 5.0), (H2, "email", 1.0)], "month date, channel string, cost double")
    found = {(r["channel"], r["life_month"]): (r["cum_revenue"], r["roi"], r["payback_month"]) for r in K.cohort_payback(users, orders, costs).collect()}
    assert found == {("email", 0): (1.0, -0.8, 2), ("email", 1): (1.0, -0.8, 2), ("email", 2): (5.0, 0.0, 2), **{(None, m): (0.0, None, None) for m in range(3)}}
