"""Test statistics against known values."""

import math

from ledgerlens.functions import stats
from ledgerlens.plans import experiments as X

USERS = "user_id string, test_group string, deposit_amount double, is_payer boolean, has_first_deposit boolean, " \
        "platform string"


def test_tails_known_values():
    assert abs(stats.normal_p(1.959964) - 0.05) < 1e-6
    assert abs(stats.t_two_sided_p(2.228139, 10) - 0.05) < 1e-6
    assert abs(stats.t_quantile(0.975, 10) - 2.228139) < 1e-5
    assert abs(stats.t_quantile(0.975, 1e6) - 1.959964) < 1e-4
    assert abs(2 * stats.binomial_cdf_half(4568, 4847 + 4568) - 0.004167) < 5e-7


def test_proportion_z_test(spark):
    rows = [(f"c{i}", "control", 0.0, False, i < 40, "ios") for i in range(100)] + \
           [(f"t{i}", "test", 0.0, False, i < 60, "ios") for i in range(100)]
    r = {x["segment"]: x for x in X.proportion_ztest(spark.createDataFrame(rows, USERS)).collect()}
    assert abs(r["all"]["z"] - 2.8284) < 1e-4 and abs(r["all"]["p_value"] - 0.00468) < 1e-5
    assert abs(r["ios"]["p_value"] - 0.00234) < 1e-5 and r["ios"]["alternative"] == "larger"


def test_welch_t_test(spark):
    rows = [(f"t{v}", "test", float(v), True, True, "ios") for v in (2, 4, 6, 8)] + \
           [(f"c{v}", "control", float(v), True, True, "ios") for v in (1, 2, 3, 4)]
    r = X.welch_ttest(spark.createDataFrame(rows, USERS)).collect()[0]
    assert abs(r["t"] - 1.7321) < 1e-4 and abs(r["df"] - 4.4118) < 1e-4
    half = r["ci_high"] - r["diff"]
    se = math.sqrt(20 / 3 / 4 + 5 / 3 / 4)
    assert abs(half - stats.t_quantile(0.975, r["df"]) * se) < 1e-9
    assert abs(r["p_value"] - stats.t_two_sided_p(r["t"], r["df"])) < 1e-12


def test_sample_ratio(spark):
    rows = [(f"c{i}", "control", 0.0, False, False, "ios") for i in range(4847)] + \
           [(f"t{i}", "test", 0.0, False, False, "ios") for i in range(4568)]
    r = X.sample_ratio_test(spark.createDataFrame(rows, USERS)).collect()[0]
    assert abs(r["p_value"] - 0.004167) < 5e-7 and r["mismatch"]


def test_bootstrap_is_repeatable_and_centred(spark):
    import random
    rng = random.Random(3)
    rows = [(f"u{i}", "test" if i % 2 else "control", round(rng.uniform(1, 100) + (10 if i % 2 else 0), 2), True,
             True, "ios") for i in range(400)]
    users = spark.createDataFrame(rows, USERS)
    a = sorted(tuple(r) for r in X.bootstrap_quantile_lift(users, replicates=200).collect())
    b = sorted(tuple(r) for r in X.bootstrap_quantile_lift(users, replicates=200).collect())
    assert a == b
    observed = {r["p"]: r["diff"] for r in X.quantile_lift(users).collect()}
    for p, obs, lo, hi, _ in a:
        assert obs == observed[p] and lo <= obs <= hi
