"""A/B test readout: per-user metrics, arm audits, tests and replays.

The event log is reduced to one row per user in a single shuffle by user id;
every test then needs only per-arm counts, means and variances, so the
statistics run on a handful of aggregated rows.  Differences are always
test - control.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_by_time, moment, money
from ledgerlens.functions.stats import binomial_half_cdf, normal_p_value, t_crit_975, t_p_value
from ledgerlens.operators.ordered import exact_quantiles, running_total
from ledgerlens.operators.relational import centred_mean, date_bounds, join_in_span, one_row_per_key
from ledgerlens.plans.funnels import STEPS
from ledgerlens.session import materialize

log = logging.getLogger(__name__)

CONTROL, TEST = "control", "test"
DEPOSITS = ["first_deposit", "second_deposit"]
Z_975 = 1.959964


def user_metrics(events: DataFrame, seen: Observation | None = None) -> DataFrame:
    """One row per user in exactly one arm: deposit total, payer flag, event flags
    and the platform and country of the earliest event.

    Also carries ``has_registration``, ``enrolled_on`` (smallest first_dt) and
    ``start_ts`` (smallest first_ts) for the later steps.  ``seen`` observes the
    number of users per arm and of those in both."""
    d = events.distinct()
    name = F.col("event_name")
    has = lambda e: (F.count_if(name == e) > 0)
    per = d.groupBy("user_id").agg(
        F.min("test_group").alias("_g0"), F.max("test_group").alias("_g1"),
        F.coalesce(F.sum(F.when(name.isin(*DEPOSITS), F.col("amount"))), F.lit(0.0)).alias("deposit_amount"),
        (F.count_if(name.isin(*DEPOSITS)) > 0).alias("is_payer"),
        has("onboarding_complete").alias("has_onboarding"), has("first_deposit").alias("has_first_deposit"),
        has("asset_purchase").alias("has_asset_purchase"), has("second_deposit").alias("has_second_deposit"),
        has("registration").alias("has_registration"),
        first_by_time("event_ts", "platform").alias("platform"),
        first_by_time("event_ts", "country_code").alias("country_code"),
        F.min("first_dt").alias("enrolled_on"), F.min("first_ts").alias("start_ts"))
    if seen is not None:
        only = lambda arm: (F.col("_g0") == arm) & (F.col("_g1") == arm)
        per = per.observe(seen, F.count_if(only(CONTROL)).alias(CONTROL), F.count_if(only(TEST)).alias(TEST), F.count_if(F.col("_g0") != F.col("_g1")).alias("both"))
    return per.where(F.col("_g0") == F.col("_g1")).select(
        "user_id", F.col("_g0").alias("test_group"), "platform", "country_code", "deposit_amount", "is_payer",
        "has_onboarding", "has_first_deposit", "has_asset_purchase", "has_second_deposit", "has_registration",
        "enrolled_on", "start_ts")


USER_METRIC_COLUMNS = ["user_id", "test_group", "platform", "country_code", "deposit_amount", "is_payer",
                       "has_onboarding", "has_first_deposit", "has_asset_purchase", "has_second_deposit"]


def user_register(events: DataFrame) -> DataFrame:
    """One row per user of the log, and whether the user can take part in the experiment.

    A user seen in two arms or with two starts is refused; the sums show how much goes with those.
    Exact repeats count once."""
    d = events.distinct()
    deposit = F.when(F.col("event_name").isin(*DEPOSITS), money("amount"))
    # Per arm and start first, so that a busy user's events are combined before they meet.
    parts = d.groupBy("user_id", "test_group", "first_ts").agg(F.count(F.lit(1)).alias("events"), F.sum(deposit).alias("amount"))
    per = parts.groupBy("user_id").agg(
        F.min("test_group").alias("_arm"), F.min("first_ts").alias("_start"), F.count_distinct("test_group").cast("int").alias("arms"),
        F.count_distinct("first_ts").cast("int").alias("starts"), F.sum("events").alias("events"), F.sum("amount").cast("double").alias("_sum"))
    ok = (F.col("arms") == 1) & (F.col("starts") == 1)
    return per.select("user_id", ok.alias("accepted"), F.when(ok, F.col("_arm")).alias("test_group"), F.when(ok, F.col("_start")).alias("first_ts"),
                      "arms", "starts", "events", F.coalesce("_sum", F.lit(0.0)).alias("deposit_amount"))


def arm_balance(events: DataFrame) -> DataFrame:
    """Users and share per arm, overall and by enrolment day, country and platform."""
    attrs = events.groupBy("user_id").agg(
        first_by_time("event_ts", "first_dt").alias("first_dt"),
        first_by_time("event_ts", "country_code").alias("country_code"),
        first_by_time("event_ts", "platform").alias("platform"))
    arms = events.select("user_id", "test_group").distinct().join(attrs, "user_id")
    stacked = arms.select("test_group", F.explode(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("segment")),
        F.struct(F.lit("first_dt").alias("dimension"), F.date_format("first_dt", "yyyy-MM-dd").alias("segment")),
        F.struct(F.lit("country_code").alias("dimension"), F.col("country_code").alias("segment")),
        F.struct(F.lit("platform").alias("dimension"), F.col("platform").alias("segment")))).alias("d"))
    agg = stacked.groupBy("d.dimension", "d.segment", "test_group").agg(F.count(F.lit(1)).alias("users"))
    seg = Window.partitionBy("dimension", "segment")  # at most one row per arm
    return agg.select("dimension", "segment", "test_group", F.col("users").cast("long"),
                      (F.col("users") / F.sum("users").over(seg)).alias("share"))


def arm_overlap(events: DataFrame) -> DataFrame:
    per = events.groupBy("user_id").agg(
        F.count_distinct("test_group").alias("arms"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("test_group") == CONTROL).alias("control_rows"),
        F.count_if(F.col("test_group") == TEST).alias("test_rows"))
    return per.where(F.col("arms") >= 2).select("user_id", F.col("arms").cast("int"), F.col("rows").cast("long"),
                                                F.col("control_rows").cast("long"), F.col("test_rows").cast("long"))


def _arm(c: Column, arm: str, agg=F.max) -> Column:
    return agg(F.when(F.col("test_group") == arm, c))


def sample_ratio_test(users: DataFrame) -> DataFrame:
    """Exact two-sided binomial test of a 50/50 split."""
    agg = users.agg(F.count_if(F.col("test_group") == CONTROL).alias("n_control"),
                    F.count_if(F.col("test_group") == TEST).alias("n_test"))
    k = F.least("n_control", "n_test")
    n = F.col("n_control") + F.col("n_test")
    p = F.least(F.lit(1.0), 2.0 * binomial_half_cdf(k, n))
    return agg.select(F.col("n_control").cast("long"), F.col("n_test").cast("long"), p.alias("p_value"),
                      (p < 0.05).alias("mismatch"))


def _lift(mean_c: str, mean_t: str) -> list[Column]:
    diff = F.col(mean_t) - F.col(mean_c)
    return [diff.alias("diff"),
            F.when(F.col(mean_c) != 0, 100.0 * diff / F.col(mean_c)).alias("lift_pct")]


def arpu_lift(users: DataFrame) -> DataFrame:
    agg = users.agg(F.count_if(F.col("test_group") == CONTROL).alias("users_control"),
                    F.count_if(F.col("test_group") == TEST).alias("users_test"),
                    _arm(F.col("deposit_amount"), CONTROL, F.avg).alias("arpu_control"),
                    _arm(F.col("deposit_amount"), TEST, F.avg).alias("arpu_test"))
    return agg.select(F.col("users_control").cast("long"), F.col("users_test").cast("long"), "arpu_control",
                      "arpu_test", *_lift("arpu_control", "arpu_test"))


def arppu_lift(users: DataFrame) -> DataFrame:
    payers = users.where(F.col("is_payer"))
    agg = payers.agg(F.count_if(F.col("test_group") == CONTROL).alias("payers_control"),
                     F.count_if(F.col("test_group") == TEST).alias("payers_test"),
                     _arm(F.col("deposit_amount"), CONTROL, F.avg).alias("arppu_control"),
                     _arm(F.col("deposit_amount"), TEST, F.avg).alias("arppu_test"))
    return agg.select(F.col("payers_control").cast("long"), F.col("payers_test").cast("long"), "arppu_control",
                      "arppu_test", *_lift("arppu_control", "arppu_test"))


CONVERSION_GOALS = [("onboarding_complete", "has_onboarding"), ("first_deposit", "has_first_deposit"),
                    ("asset_purchase", "has_asset_purchase"), ("second_deposit", "has_second_deposit")]


def conversion_lift(users: DataFrame) -> DataFrame:
    """Conversion of registered users to each later step, per arm."""
    base = users.where(F.col("has_registration"))
    stacked = base.select("test_group", F.explode(F.array(*[
        F.struct(F.lit(goal).alias("goal"), F.lit(i).alias("_i"), F.col(flag).alias("hit"))
        for i, (goal, flag) in enumerate(CONVERSION_GOALS)])).alias("g")).select("test_group", "g.*")
    agg = stacked.groupBy("goal", "_i").agg(
        F.count_if(F.col("test_group") == CONTROL).alias("base_control"),
        F.count_if(F.col("test_group") == TEST).alias("base_test"),
        _arm(F.col("hit").cast("double"), CONTROL, F.avg).alias("rate_control"),
        _arm(F.col("hit").cast("double"), TEST, F.avg).alias("rate_test"))
    return agg.orderBy("_i").select(
        "goal", F.col("base_control").cast("long"), F.col("base_test").cast("long"), "rate_control", "rate_test",
        (100.0 * (F.col("rate_test") - F.col("rate_control"))).alias("diff_pp"),
        F.when(F.col("rate_control") != 0, 100.0 * (F.col("rate_test") / F.col("rate_control") - 1))
        .alias("lift_pct"))


def _z_columns(n_c: Column, n_t: Column, s_c: Column, s_t: Column) -> tuple[Column, Column, Column]:
    rate_c, rate_t = s_c / n_c, s_t / n_t
    pooled = (s_c + s_t) / (n_c + n_t)
    den = F.sqrt(pooled * (1 - pooled) * (1.0 / n_t + 1.0 / n_c))
    z = F.when(den > 0, (rate_t - rate_c) / den)
    return rate_c, rate_t, z


def pooled_z(n_c: Column, n_t: Column, s_c: Column, s_t: Column) -> Column:
    """Pooled z statistic of two shares from sizes and successes; null where undefined."""
    return _z_columns(n_c, n_t, s_c, s_t)[2]


def _compared_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rates, their difference in points and the pooled z, from ``_nc``, ``_nt`` (users of
    each arm) and ``_sc``, ``_st`` (successes); null where an arm has no users."""
    n_c, n_t = F.nullif("_nc", F.lit(0)), F.nullif("_nt", F.lit(0))
    rate_c, rate_t, z = _z_columns(n_c, n_t, F.col("_sc"), F.col("_st"))
    return df.select(*keys, "_nc", "_nt", rate_c.alias("rate_control"), rate_t.alias("rate_test"),
                     (100.0 * (rate_t - rate_c)).alias("diff_pp"), z.alias("z"))


def _arm_counts(weight: Column, hit: Column) -> list[Column]:
    """Users and successes of each arm, weighted."""
    arm = lambda group, cond: F.coalesce(F.sum(F.when((F.col("test_group") == group) & cond, weight)), F.lit(0))
    return [arm(CONTROL, F.lit(True)).alias("_nc"), arm(TEST, F.lit(True)).alias("_nt"),
            arm(CONTROL, hit).alias("_sc"), arm(TEST, hit).alias("_st")]


def conversion_between_steps(events: DataFrame) -> DataFrame:
    """Conversion from every onboarding step to every later one, per arm.

    Users shrink to the combinations of arm and steps reached (a few hundred rows
    at any size), and the pairs of steps are formed from those."""
    reached = [(F.count_if(F.col("event_name").isin(*names)) > 0).alias(f"_s{no}") for no, _, names in STEPS]
    users = events.groupBy("user_id").agg(F.min("test_group").alias("test_group"), F.max("test_group").alias("_g1"), *reached)
    combos = (users.where(F.col("test_group") == F.col("_g1"))
              .groupBy("test_group", *[f"_s{no}" for no, _, _ in STEPS]).agg(F.count(F.lit(1)).alias("_users")))
    pairs = [(b, g, base, goal) for b, base, _ in STEPS for g, goal, _ in STEPS if b < g]
    stacked = combos.select("test_group", "_users", F.explode(F.array(*[
        F.struct(F.lit(b).alias("_b"), F.lit(g).alias("_g"), F.col(f"_s{b}").alias("_from"), F.col(f"_s{g}").alias("_hit"))
        for b, g, _, _ in pairs])).alias("p")).select("test_group", "_users", "p.*").where("_from")
    counts = stacked.groupBy("_b", "_g").agg(*_arm_counts(F.col("_users"), F.col("_hit")))
    fixed = events.sparkSession.createDataFrame(pairs, "_b int, _g int, base string, goal string")
    out = _compared_rates(fixed.join(counts, ["_b", "_g"], "left").fillna(0, ["_nc", "_nt", "_sc", "_st"]),
                          ["_b", "_g", "base", "goal"])
    lift = F.when(F.col("rate_control") != 0, 100.0 * (F.col("rate_test") / F.col("rate_control") - 1))
    return (out.withColumn("p_value", normal_p_value(F.col("z"))).orderBy("_b", "_g")
            .select("base", "goal", F.col("_nc").alias("base_control"), F.col("_nt").alias("base_test"), "rate_control",
                    "rate_test", "diff_pp", lift.alias("lift_pct"), "p_value"))


FIRST_PURCHASE_ATTRIBUTES = ["risk_level", "asset", "platform", "country_code"]


def repeat_deposit_by_first_purchase(events: DataFrame, users: DataFrame) -> DataFrame:
    """Second-deposit conversion per arm by what each user's first asset purchase looked like."""
    first = (events.where(F.col("event_name") == "asset_purchase").groupBy("user_id")
             .agg(*[first_by_time("event_ts", a).alias(a) for a in FIRST_PURCHASE_ATTRIBUTES]))
    stacked = first.join(users.select("user_id", "test_group", "has_second_deposit"), "user_id").select(
        "test_group", "has_second_deposit", F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in FIRST_PURCHASE_ATTRIBUTES])).alias("a"))
    counts = stacked.groupBy("a.attribute", "a.value").agg(*_arm_counts(F.lit(1), F.col("has_second_deposit")))
    out = _compared_rates(counts, ["attribute", "value"])
    return out.select("attribute", "value", F.col("_nc").alias("n_control"), F.col("_nt").alias("n_test"), "rate_control",
                      "rate_test", "diff_pp", "z", normal_p_value(F.col("z"), "larger").alias("p_value"))


def proportion_ztest(users: DataFrame, success: str = "has_first_deposit") -> DataFrame:
    """Pooled z test: two-sided overall, one-sided (test > control) per platform."""
    stacked = users.select("test_group", F.col(success).cast("int").alias("_s"), F.explode(F.array(
        F.struct(F.lit("all").alias("segment"), F.lit("two-sided").alias("alternative")),
        F.struct(F.col("platform").alias("segment"), F.lit("larger").alias("alternative")))).alias("seg"))
    agg = stacked.groupBy("seg.segment", "seg.alternative").agg(
        F.count_if(F.col("test_group") == CONTROL).alias("n_control"),
        F.count_if(F.col("test_group") == TEST).alias("n_test"),
        _arm(F.col("_s"), CONTROL, F.sum).alias("_sc"), _arm(F.col("_s"), TEST, F.sum).alias("_st"))
    rate_c, rate_t, z = _z_columns(F.col("n_control"), F.col("n_test"), F.col("_sc"), F.col("_st"))
    out = agg.select("segment", "alternative", F.col("n_control").cast("long"), F.col("n_test").cast("long"),
                     rate_c.alias("rate_control"), rate_t.alias("rate_test"), z.alias("z"))
    p = normal_p_value(F.col("z"), F.col("alternative"))
    return out.withColumn("p_value", p).withColumn("significant", F.col("p_value") < 0.05)


def welch_columns(n_c: Column, n_t: Column, m_c: Column, m_t: Column, v_c: Column, v_t: Column) -> dict:
    """Welch t statistic, Welch-Satterthwaite df, two-sided p and 95% interval."""
    a, b = v_t / n_t, v_c / n_c
    se = F.sqrt(a + b)
    diff = m_t - m_c
    ok = se > 0
    t = F.when(ok, diff / se)
    df = F.when(ok, (a + b) * (a + b) / (a * a / (n_t - 1) + b * b / (n_c - 1)))
    return {"diff": diff, "se": se, "t": t, "df": df, "ok": ok}


def welch_ttest(users: DataFrame, value: str = "deposit_amount") -> DataFrame:
    agg = users.agg(
        F.count_if(F.col("test_group") == CONTROL).alias("n_control"),
        F.count_if(F.col("test_group") == TEST).alias("n_test"),
        _arm(F.col(value), CONTROL, F.avg).alias("mean_control"), _arm(F.col(value), TEST, F.avg).alias("mean_test"),
        _arm(F.col(value), CONTROL, F.var_samp).alias("_vc"), _arm(F.col(value), TEST, F.var_samp).alias("_vt"))
    w = welch_columns(F.col("n_control"), F.col("n_test"), F.col("mean_control"), F.col("mean_test"),
                      F.col("_vc"), F.col("_vt"))
    out = agg.select(F.col("n_control").cast("long"), F.col("n_test").cast("long"), "mean_control", "mean_test",
                     w["diff"].alias("diff"), w["t"].alias("t"), w["df"].alias("df"), w["se"].alias("_se"))
    crit = t_crit_975(F.col("df"))
    return out.select("n_control", "n_test", "mean_control", "mean_test", "diff", "t", "df",
                      t_p_value(F.col("t"), F.col("df")).alias("p_value"),
                      F.when(F.col("t").isNotNull(), F.col("diff") - crit * F.col("_se")).alias("ci_low"),
                      F.when(F.col("t").isNotNull(), F.col("diff") + crit * F.col("_se")).alias("ci_high"))


QUARTILES = [0.25, 0.5, 0.75]


def quantile_lift(users: DataFrame, probs=QUARTILES) -> DataFrame:
    payers = users.where(F.col("is_payer"))
    q = exact_quantiles(payers, "deposit_amount", probs, keys=["test_group"])
    wide = q.groupBy("p").agg(_arm(F.col("q"), CONTROL).alias("q_control"), _arm(F.col("q"), TEST).alias("q_test"))
    return wide.select("p", "q_control", "q_test", (F.col("q_test") - F.col("q_control")).alias("diff"))


def resampled_positions(count: int, positions: list[int], replicates: int, rng: np.random.Generator) -> np.ndarray:
    """Which of ``count`` sorted values stand at the given places of a sorted resample.

    A resample with replacement, put in order, takes value number floor(count * u) at
    place k, where u is the k-th smallest of ``count`` uniform draws.  The next wanted
    draw lies above the last one by a Beta share of what is left, so no
    resample is ever drawn whole.  One row per replicate."""
    u, last, columns = np.zeros(replicates), 0, {}
    for k in sorted({p + 1 for p in positions}):
        u = u + (1 - u) * rng.beta(k - last, count - k + 1, replicates)
        last, columns[k - 1] = k, np.minimum((u * count).astype(np.int64), count - 1)
    return np.stack([columns[p] for p in positions], axis=1)


def bootstrap_quantile_lift(users: DataFrame, probs=QUARTILES, replicates: int = 1000,
                            seed: int = 20240611) -> DataFrame:
    """Bootstrap intervals of the difference in payer quantiles between arms.

    Payers are ranked by amount once.  For each replicate only the places that its
    quantiles take in that ranking are drawn, and looked up: a few
    thousand amounts, however many payers there are."""
    spark = users.sparkSession
    payers = users.where(F.col("is_payer")).select("test_group", "deposit_amount", "user_id")
    ranked = running_total(payers, [F.col("deposit_amount"), F.col("user_id")], keys=["test_group"]).select("test_group", "pos", "deposit_amount")
    sizes = {r["test_group"]: r["count"] for r in payers.where(F.col("test_group").isin(CONTROL, TEST)).groupBy("test_group").count().collect()}
    drawn, share = {}, {}
    for arm, count in sorted(sizes.items()):
        at = np.array(probs) * (count - 1)
        low = np.floor(at).astype(int).tolist()
        high = np.ceil(at).astype(int).tolist()
        drawn[arm] = resampled_positions(count, low + high, replicates, np.random.default_rng([seed, arm == TEST]))
        share[arm] = at - low
    wanted = [(arm, int(p) + 1) for arm, rows in drawn.items() for p in np.unique(rows)]
    wanted = F.broadcast(spark.createDataFrame(wanted, "test_group string, pos long"))  # bounded by replicates and quantiles
    amounts = {(r["test_group"], r["pos"] - 1): r["deposit_amount"] for r in ranked.join(wanted, ["test_group", "pos"]).collect()}
    intervals = []
    if len(drawn) == 2:
        quantiles = {}
        for arm, rows in drawn.items():
            values = np.array([[amounts[arm, int(p)] for p in row] for row in rows])
            low, high = values[:, :len(probs)], values[:, len(probs):]
            quantiles[arm] = low + (high - low) * share[arm]
        low, high = np.quantile(quantiles[TEST] - quantiles[CONTROL], [0.025, 0.975], axis=0).tolist()
        intervals = [(float(p), a, b) for p, a, b in zip(probs, low, high)]
    found = F.broadcast(spark.createDataFrame(intervals, "p double, ci_low double, ci_high double"))
    return (quantile_lift(users, probs).join(found, "p", "left")
            .select("p", F.col("diff").alias("observed_diff"), "ci_low", "ci_high",
                    F.coalesce((F.col("ci_low") > 0) | (F.col("ci_high") < 0), F.lit(False)).alias("significant")))


def _dated_deposits(events: DataFrame, users: DataFrame) -> DataFrame:
    """Deposits with an amount (exact repeats once), dated no earlier than the user's enrolment."""
    dep = (events.where(F.col("event_name").isin(*DEPOSITS) & F.col("amount").isNotNull()).distinct()
           .select("user_id", "event_ts", "amount"))
    return (dep.join(users.select("user_id", "test_group", "enrolled_on"), "user_id")
            .select("user_id", "test_group", F.greatest(F.to_date("event_ts"), F.col("enrolled_on")).alias("day"),
                    F.col("amount").cast("decimal(18,2)").alias("amount")))


def _arm_days(users: DataFrame) -> DataFrame:
    lo, hi = date_bounds(users, "enrolled_on")
    arms = users.select("test_group").distinct()
    if lo is None:
        return arms.withColumn("day", F.lit(None).cast("date")).limit(0)
    return arms.withColumn("day", F.explode(F.sequence(F.lit(lo), F.lit(hi))))


def cumulative_arpu(events: DataFrame, users: DataFrame) -> DataFrame:
    """Deposits so far per user enrolled so far, per arm and day of the enrolment window."""
    grid = _arm_days(users)
    enrolled = users.groupBy("test_group", F.col("enrolled_on").alias("day")).agg(F.count(F.lit(1)).alias("_new"))
    deposits = _dated_deposits(events, users).groupBy("test_group", "day").agg(F.sum("amount").alias("_dep"))
    daily = grid.join(enrolled, ["test_group", "day"], "left").join(deposits, ["test_group", "day"], "left")
    w = Window.partitionBy("test_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = daily.select("day", "test_group", F.sum(F.coalesce("_new", F.lit(0))).over(w).alias("users"),
                       F.sum(F.coalesce("_dep", F.lit(0))).over(w).alias("_deposits"))
    return out.select("day", "test_group", F.col("users").cast("long"),
                      F.col("_deposits").cast("double").alias("deposits"),
                      F.try_divide(F.col("_deposits").cast("double"), F.col("users").cast("double")).alias("cum_arpu"))


def cumulative_pvalue(events: DataFrame, users: DataFrame, min_users: int = 10) -> DataFrame:
    """Welch p-value of running per-user deposit totals, day by day, without a users x days grid.

    When a user's total moves from a to b on a day, the arm's sum moves by
    b - a and its sum of squares by b^2 - a^2; running sums over days then give
    every day's n, mean and variance exactly (decimal arithmetic)."""
    per_day = _dated_deposits(events, users).groupBy("user_id", "test_group", "day").agg(F.sum("amount").alias("_d"))
    w_user = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.withColumn("_b", F.sum("_d").over(w_user)).withColumn("_a", F.col("_b") - F.col("_d"))
    moves = per_day.groupBy("test_group", "day").agg(
        F.sum("_d").alias("_dx"), F.sum(F.col("_b") * F.col("_b") - F.col("_a") * F.col("_a")).alias("_dxx"))
    enrolled = users.groupBy("test_group", F.col("enrolled_on").alias("day")).agg(F.count(F.lit(1)).alias("_new"))
    daily = _arm_days(users).join(enrolled, ["test_group", "day"], "left").join(moves, ["test_group", "day"], "left")
    w = Window.partitionBy("test_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = daily.select("test_group", "day", F.sum(F.coalesce("_new", F.lit(0))).over(w).alias("n"),
                       F.sum(F.coalesce("_dx", F.lit(0))).over(w).alias("sx"),
                       F.sum(F.coalesce("_dxx", F.lit(0))).over(w).alias("sxx"))
    mean = F.col("sx").cast("double") / F.col("n")
    var = F.try_divide((F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")).cast("double"),
                       (F.col("n") - 1).cast("double"))
    run = run.select("test_group", "day", "n", mean.alias("m"), var.alias("v"))
    wide = run.groupBy("day").agg(
        _arm(F.col("n"), CONTROL).alias("n_control"), _arm(F.col("n"), TEST).alias("n_test"),
        _arm(F.col("m"), CONTROL).alias("mean_control"), _arm(F.col("m"), TEST).alias("mean_test"),
        _arm(F.col("v"), CONTROL).alias("_vc"), _arm(F.col("v"), TEST).alias("_vt"))
    wide = wide.where((F.col("n_control") >= min_users) & (F.col("n_test") >= min_users))
    st = welch_columns(F.col("n_control"), F.col("n_test"), F.col("mean_control"), F.col("mean_test"),
                       F.col("_vc"), F.col("_vt"))
    out = wide.select("day", F.col("n_control").cast("long"), F.col("n_test").cast("long"), "mean_control",
                      "mean_test", st["t"].alias("t"), st["df"].alias("df"))
    return out.withColumn("p_value", t_p_value(F.col("t"), F.col("df")))


def seven_day_users(events: DataFrame, users: DataFrame, days: int = 7) -> DataFrame:
    """Users with a complete window (start + days <= last event of the log) and
    their window metrics; incomplete users are kept with ``complete`` false."""
    last = events.agg(F.max("event_ts").alias("_last")).first()["_last"]
    u = users.select("user_id", "test_group", "start_ts").withColumn(
        "_end", F.col("start_ts") + F.expr(f"interval {days} days"))
    u = u.withColumn("complete", F.col("_end") <= moment(last))
    win = join_in_span(events.distinct().select("user_id", "event_ts", "event_name", "amount"), "event_ts",
                       one_row_per_key(u.select("user_id", "start_ts", "_end"), "user_id"), "user_id", "start_ts", "_end")
    name = F.col("event_name")
    per = win.groupBy("user_id").agg(
        (F.count_if(name == "registration") > 0).alias("w_registration"),
        (F.count_if(name == "onboarding_complete") > 0).alias("w_onboarding"),
        (F.count_if(name == "first_deposit") > 0).alias("w_first_deposit"),
        (F.count_if(name == "second_deposit") > 0).alias("w_second_deposit"),
        F.sum(F.when(name.isin(*DEPOSITS), F.col("amount"))).alias("w_amount"))
    out = u.join(per, "user_id", "left")
    return out.select("user_id", "test_group", "start_ts", "complete",
                      *[F.coalesce(c, F.lit(False)).alias(c) for c in
                        ["w_registration", "w_onboarding", "w_first_deposit", "w_second_deposit"]],
                      F.coalesce("w_amount", F.lit(0.0)).alias("w_amount"))


def fixed_window_exposure(window_users: DataFrame) -> DataFrame:
    c = F.col("complete")
    return window_users.groupBy("test_group").agg(
        F.count_if(c).cast("long").alias("complete_users"), F.count_if(~c).cast("long").alias("incomplete_users"),
        F.avg(F.when(c, F.col("w_first_deposit").cast("double"))).alias("first_deposit_rate"),
        F.avg(F.when(c, F.col("w_amount"))).alias("arpu_7d"))


def _unpooled_ci(rate_c: Column, rate_t: Column, n_c: Column, n_t: Column) -> tuple[Column, Column]:
    se = F.sqrt(rate_t * (1 - rate_t) / n_t + rate_c * (1 - rate_c) / n_c)
    diff = rate_t - rate_c
    return diff - Z_975 * se, diff + Z_975 * se


def proportion_diff_ci(window_users: DataFrame, success: str = "w_first_deposit") -> DataFrame:
    u = window_users.where(F.col("complete"))
    agg = u.agg(F.count_if(F.col("test_group") == CONTROL).alias("n_control"),
                F.count_if(F.col("test_group") == TEST).alias("n_test"),
                _arm(F.col(success).cast("double"), CONTROL, F.avg).alias("rate_control"),
                _arm(F.col(success).cast("double"), TEST, F.avg).alias("rate_test"))
    lo, hi = _unpooled_ci(F.col("rate_control"), F.col("rate_test"), F.col("n_control"), F.col("n_test"))
    return agg.select(F.col("n_control").cast("long"), F.col("n_test").cast("long"), "rate_control", "rate_test",
                      (F.col("rate_test") - F.col("rate_control")).alias("diff"), lo.alias("ci_low"),
                      hi.alias("ci_high"))


SCORECARD_METRICS = [("onboarding_rate", "share", "w_onboarding"), ("first_deposit_rate", "share", "w_first_deposit"),
                     ("second_deposit_rate", "share", "w_second_deposit"), ("arpu", "money", "w_amount"),
                     ("arppu", "money", "w_amount")]


def experiment_scorecard(window_users: DataFrame) -> DataFrame:
    """Five seven-day metrics with difference, 95% interval and p-value, from one aggregation."""
    u = window_users.where(F.col("complete"))
    rows = []
    for i, (metric, unit, col) in enumerate(SCORECARD_METRICS):
        value = F.col(col).cast("double")
        keep = F.col("w_first_deposit") if metric == "arppu" else F.lit(True)
        rows.append(F.struct(F.lit(i).alias("_i"), F.lit(metric).alias("metric"), F.lit(unit).alias("unit"),
                             F.when(keep, value).alias("x")))
    stacked = u.select("test_group", F.explode(F.array(*rows)).alias("m")).select("test_group", "m.*")
    agg = stacked.groupBy("_i", "metric", "unit").agg(
        _arm(F.col("x").isNotNull().cast("int"), CONTROL, F.sum).alias("n_c"),
        _arm(F.col("x").isNotNull().cast("int"), TEST, F.sum).alias("n_t"),
        _arm(F.col("x"), CONTROL, F.avg).alias("control"), _arm(F.col("x"), TEST, F.avg).alias("test"),
        _arm(F.col("x"), CONTROL, F.var_samp).alias("v_c"), _arm(F.col("x"), TEST, F.var_samp).alias("v_t"),
        _arm(F.col("x"), CONTROL, F.sum).alias("s_c"), _arm(F.col("x"), TEST, F.sum).alias("s_t"))
    share = F.col("unit") == "share"
    _, _, z = _z_columns(F.col("n_c"), F.col("n_t"), F.col("s_c"), F.col("s_t"))
    lo_s, hi_s = _unpooled_ci(F.col("control"), F.col("test"), F.col("n_c"), F.col("n_t"))
    w = welch_columns(F.col("n_c"), F.col("n_t"), F.col("control"), F.col("test"), F.col("v_c"), F.col("v_t"))
    out = agg.select("_i", "metric", "unit", "control", "test", (F.col("test") - F.col("control")).alias("diff"),
                     F.when(share, z).alias("_z"), F.when(share, lo_s).alias("_lo_s"),
                     F.when(share, hi_s).alias("_hi_s"), F.when(~share, w["t"]).alias("_t"),
                     F.when(~share, w["df"]).alias("_df"), F.when(~share, w["se"]).alias("_se"))
    crit = t_crit_975(F.col("_df"))
    p = F.when(share, normal_p_value(F.col("_z"))).otherwise(t_p_value(F.col("_t"), F.col("_df")))
    return out.orderBy("_i").select(
        "metric", "unit", "control", "test", "diff",
        F.when(share, F.col("_lo_s")).otherwise(F.when(F.col("_t").isNotNull(), F.col("diff") - crit * F.col("_se")))
        .alias("ci_low"),
        F.when(share, F.col("_hi_s")).otherwise(F.when(F.col("_t").isNotNull(), F.col("diff") + crit * F.col("_se")))
        .alias("ci_high"),
        p.alias("p_value"))


def arm_trend_daily(users: DataFrame) -> DataFrame:
    """New users per enrolment day and arm, zero-filled, with a centred seven-day mean."""
    grid = _arm_days(users)
    counts = users.groupBy("test_group", F.col("enrolled_on").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))
    daily = grid.join(counts, ["test_group", "day"], "left").fillna(0, ["new_users"])
    out = centred_mean(daily, "new_users", "day", keys=["test_group"])
    return out.select("day", "test_group", F.col("new_users").cast("long"), "ma7")


def audited_users(events: DataFrame) -> DataFrame:
    """:func:`user_metrics`, written once, with an audit of the arms before anything is tested.

    Arm sizes and users in both arms are observed while the users are reduced,
    not counted in a pass of their own.  They are logged, with a warning when the
    split is further from even than chance explains (two-sided p below 0.05)."""
    seen = Observation("arms")
    users = materialize(user_metrics(events, seen))
    found = seen.get
    control, test = found[CONTROL], found[TEST]
    log.info("users per arm: %d control, %d test; %d in both arms are left out", control, test, found["both"])
    if control + test and math.erfc(abs(control - test) / math.sqrt(2 * (control + test))) < 0.05:
        log.warning("the arms hold %d and %d users, which an even split does not explain", control, test)
    return users


# ---- staged rollout ------------------------------------------------------------------------------

ROLLOUT_METRICS = ["first_deposit", "second_deposit", "deposit_amount"]


def staged_rollout_review(window_users: DataFrame, tolerated: float = 0.05) -> DataFrame:
    """Compare the arms at every weekly stage of a rollout and decide how to go on.

    A metric is safe when its interval excludes a fall beyond ``tolerated`` of the
    control figure, harmful when it proves one.  Any harmful metric stops the
    rollout; it expands when all are safe, else it waits."""
    number = lambda c: F.col(c).cast("double")
    values = [F.when(F.col("w_registration"), number("w_first_deposit")), number("w_second_deposit"), number("w_amount")]
    rows = [F.struct(F.lit(i).alias("_i"), F.lit(name).alias("metric"), x.alias("x")) for i, (name, x) in enumerate(zip(ROLLOUT_METRICS, values))]
    stacked = (window_users.where(F.col("complete")).select("test_group", F.date_trunc("week", "start_ts").cast("date").alias("stage"), F.explode(F.array(*rows)).alias("m"))
               .select("stage", "test_group", "m.*"))
    agg = stacked.groupBy("stage", "_i", "metric").agg(
        *[f(F.when(F.col("test_group") == arm, F.col("x"))).alias(f"{name}_{arm}") for arm in (CONTROL, TEST)
          for f, name in ((F.count, "n"), (F.avg, "mean"), (F.var_samp, "var"))])
    pair = lambda name: (F.col(f"{name}_{CONTROL}"), F.col(f"{name}_{TEST}"))
    n_c, n_t = (F.nullif(n, F.lit(0)) for n in pair("n"))
    control, test = pair("mean")
    welch, share = welch_columns(n_c, n_t, control, test, *pair("var")), F.col("metric") != "deposit_amount"
    low, high = _unpooled_ci(control, test, n_c, n_t)
    found = agg.select("stage", "_i", "metric", F.col(f"n_{CONTROL}").alias("n_control"), F.col(f"n_{TEST}").alias("n_test"), control.alias("control"), test.alias("test"),
                       (test - control).alias("diff"), F.when(share, low).alias("_low"), F.when(share, high).alias("_high"),
                       F.when(~share & welch["t"].isNotNull(), welch["se"]).alias("_se"), F.when(~share, welch["df"]).alias("_df"))
    half = t_crit_975(F.col("_df")) * F.col("_se")
    out = (found.withColumn("ci_low", F.coalesce("_low", F.col("diff") - half)).withColumn("ci_high", F.coalesce("_high", F.col("diff") + half))
           .withColumn("margin", tolerated * F.col("control")))
    out = out.withColumn("verdict", F.when(F.col("ci_low") >= -F.col("margin"), "safe").when(F.col("ci_high") < -F.col("margin"), "harmful").otherwise("open"))
    stage = Window.partitionBy("stage")  # three rows
    decision = F.when(F.max(F.col("verdict") == "harmful").over(stage), "stop").when(F.min(F.col("verdict") == "safe").over(stage), "expand").otherwise("wait")
    return out.select("stage", "metric", "n_control", "n_test", "control", "test", "diff", "ci_low", "ci_high", "margin", "verdict", decision.alias("decision"))
