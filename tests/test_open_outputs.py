"""Analyses without a SQL statement: round trips and agreement with the analyses they summarise."""

from pyspark.sql import functions as F

from ledgerlens.plans import assortment as A
from ledgerlens.plans import experiments as X
from ledgerlens.plans import jobs
from ledgerlens.plans.marketplace import extract_json
from tests.compare import data_dir


def test_json_attributes_round_trip(spark):
    # Made-up attribute texts, one of them malformed on purpose.
    df = spark.createDataFrame([(1, '{"k": 7}'), (2, '{"k": -3, "extra": 1}'), (3, "not json"), (4, None)],
                               "event_id bigint, props string")
    got = {r["event_id"]: (r["prop_k"], r["props_parsed"]) for r in extract_json(df, "props", "k bigint",
                                                                                   "prop_").collect()}
    assert got[1] == (7, True) and got[2] == (-3, True)
    assert got[3] == (None, False) and got[4] == (None, False)
    events = jobs.extract_json_attributes(spark, data_dir("sf0.001"))
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/events.parquet")
    assert events.count() == raw.count()
    back = events.select("event_id", F.to_json(F.struct(F.col("prop_k").alias("k"))).alias("j"))
    mismatched = back.join(raw.select("event_id", "props"), "event_id").where(
        F.regexp_replace("props", " ", "") != F.col("j"))
    assert mismatched.count() == 0


def test_duplicate_sensitivity_with_everything_in_the_overlap_changes_nothing(spark):
    job = A.AssortmentJob(spark.read.parquet(f"{data_dir('sf0.001')}/invoice_lines.parquet"))
    r = A.duplicate_sensitivity(job, overlap_days=400).collect()[0]
    assert r["restored_rows"] == 0 and r["revenue_uplift_share"] == 0.0
    assert r["abc_changed"] == r["xyz_changed"] == r["group_changed"] == 0
    d = A.duplicate_sensitivity(job).collect()[0]
    assert d["products"] == job.features.count() and d["restored_rows"] >= 0
    assert d["group_changed"] <= d["abc_changed"] + d["xyz_changed"]


def test_item_report_agrees_with_review_and_classes(spark):
    folder = data_dir("sf0.001")
    rep = {r["stock_code"]: r for r in jobs.item_report(spark, folder).collect()}
    review = {r["stock_code"]: r for r in jobs.assortment_review(spark, folder).collect()}
    abc = {r["stock_code"]: r for r in jobs.abc_classes(spark, folder).collect()}
    assert set(rep) == set(review) == set(abc)
    for code, r in rep.items():
        assert r["recommendation"] == review[code]["recommendation"] and r["abc"] == abc[code]["abc"]
        assert r["rank"] == abc[code]["rank"] and abs(r["cum_share"] - abc[code]["cum_share"]) < 1e-12


def test_scorecard_agrees_with_interval_and_exposure(spark):
    ev = spark.read.parquet(f"{data_dir('sf0.01')}/ab_events.parquet")
    window_users = X.seven_day_users(ev, X.user_metrics(ev))
    card = {r["metric"]: r for r in X.experiment_scorecard(window_users).collect()}
    ci = X.proportion_diff_ci(window_users).collect()[0]
    exposure = {r["test_group"]: r for r in X.fixed_window_exposure(window_users).collect()}
    fd = card["first_deposit_rate"]
    assert abs(fd["diff"] - ci["diff"]) < 1e-12 and abs(fd["ci_low"] - ci["ci_low"]) < 1e-12
    assert abs(card["arpu"]["test"] - exposure["test"]["arpu_7d"]) < 1e-9
    assert abs(card["arpu"]["control"] - exposure["control"]["arpu_7d"]) < 1e-9
    for r in card.values():
        assert 0.0 <= r["p_value"] <= 1.0 and r["ci_low"] <= r["diff"] <= r["ci_high"]
