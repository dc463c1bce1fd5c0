"""Acquisition cohorts and unit economics: first touch, CAC, LTV, ROI, retention.

A user's profile comes from their earliest session; every cohort measure is
an aggregate of profiles joined to purchases or later sessions by user id
(one shuffle by user), then grouped by cohort period and channel.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_by_time, month_start, safe_ratio, week_start, whole_days_between
from ledgerlens.operators.ordered import exact_quantiles
from ledgerlens.operators.relational import calendar, date_bounds, join_in_span


@dataclass(frozen=True)
class CohortSettings:
    """Cut-offs of the cohort analyses."""
    last_month: dt.date = dt.date(2025, 5, 1)     # monthly cohorts up to this month
    last_day: dt.date = dt.date(2025, 5, 31)      # weekly cohorts up to this day
    horizon_days: int = 28                        # lifetime value horizon
    retention_from: int = 14
    retention_to: int = 27
    roi_max_days: int = 70
    data_end: dt.date = dt.date(2025, 6, 30)
    churn_gap_days: int = 28
    cut_date: dt.date = dt.date(2025, 4, 1)


DEFAULT_SETTINGS = CohortSettings()


def first_touch_profiles(visits: DataFrame) -> DataFrame:
    """One profile per user: first session, first known channel, device and region
    of the first session, and the cohort day, month and week."""
    per = visits.groupBy("user_id").agg(
        F.min("session_start").alias("first_ts"),
        F.min(F.when(F.col("channel").isNotNull(), F.struct(F.col("session_start"), F.col("channel"))))
        ["channel"].alias("channel"),
        first_by_time("session_start", "device").alias("device"),
        first_by_time("session_start", "region").alias("region"))
    d = F.to_date("first_ts")
    return per.select("user_id", "first_ts", "channel", "device", "region", d.alias("dt"),
                      month_start(d).alias("month"), week_start(d).alias("week"))


def cac_allocation(profiles: DataFrame, costs: DataFrame) -> DataFrame:
    """Each channel-day's spend divided over the users acquired that day through it."""
    new_users = profiles.where(F.col("channel").isNotNull()).groupBy("dt", "channel").agg(
        F.count(F.lit(1)).alias("_new"))
    per_user = (new_users.join(costs.select("dt", "channel", "costs"), ["dt", "channel"], "inner")
                .select("dt", "channel", F.try_divide(F.col("costs"), F.col("_new").cast("double")).alias("cac")))
    return (profiles.select("user_id", "dt", "channel").join(per_user, ["dt", "channel"], "left")
            .select("user_id", "dt", "channel", "cac"))


def purchase_lifetimes(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases (exact repeats once) of known users with whole 24-hour periods since first touch."""
    p = purchases.select("user_id", "event_dt", "revenue").distinct()
    j = p.join(profiles, "user_id", "inner")
    return j.select("user_id", "event_dt", "revenue", "first_ts", "channel", "dt", "month", "week",
                    whole_days_between("first_ts", "event_dt").alias("lifetime"))


def active_users(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct active users per day and month, overall ('all') and per first-touch channel."""
    v = visits.select("user_id", F.to_date("session_start").alias("_day")).distinct() \
        .join(profiles.select("user_id", "channel"), "user_id", "left")
    out = None
    for grain, period in [("day", F.col("_day")), ("month", month_start("_day"))]:
        g = (v.withColumn("period", period)
             .rollup("period", "channel").agg(F.count_distinct("user_id").alias("users"),
                                              F.grouping("channel").alias("_all"), F.grouping("period").alias("_gp"))
             .where(F.col("_gp") == 0)
             .select(F.lit(grain).alias("grain"), "period",
                     F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("channel")).alias("channel"),
                     F.col("users").cast("long")))
        out = g if out is None else out.unionByName(g)
    return out


def stickiness(active: DataFrame) -> DataFrame:
    """Mean daily actives over active days, divided by monthly actives."""
    daily = (active.where(F.col("grain") == "day").groupBy(month_start("period").alias("month"), "channel")
             .agg(F.avg("users").alias("dau_mean")))
    monthly = active.where(F.col("grain") == "month").select(F.col("period").alias("month"), "channel",
                                                             F.col("users").alias("mau"))
    # The null channel is its own group, so the keys are matched null-safely.
    cond = (monthly["month"] == daily["month"]) & monthly["channel"].eqNullSafe(daily["channel"])
    j = monthly.join(daily, cond, "left").select(monthly["month"], monthly["channel"], "mau", "dau_mean")
    return j.select("month", "channel", "dau_mean", F.col("mau").cast("long"),
                    F.coalesce(F.try_divide(F.col("dau_mean"), F.col("mau").cast("double")), F.lit(0.0))
                    .alias("stickiness"))


def before_after(visits: DataFrame, cut: dt.date = DEFAULT_SETTINGS.cut_date) -> DataFrame:
    """Daily active users over every calendar date, before and after a cut date."""
    spark = visits.sparkSession
    days = visits.select(F.to_date("session_start").alias("day"), "user_id")
    lo, hi = date_bounds(days, "day")
    dau = days.groupBy("day").agg(F.count_distinct("user_id").alias("dau"))
    series = calendar(spark, lo, hi, name="day").join(dau, "day", "left").fillna(0, ["dau"])
    after = F.col("day") >= F.lit(cut)
    agg = series.agg(
        F.avg(F.when(~after, F.col("dau"))).alias("mean_before"), F.max(F.when(~after, F.col("dau"))).alias("max_before"),
        F.avg(F.when(after, F.col("dau"))).alias("mean_after"), F.max(F.when(after, F.col("dau"))).alias("max_after"))
    change = F.col("mean_after") - F.col("mean_before")
    return agg.select("mean_before", F.col("max_before").cast("long"), "mean_after",
                      F.col("max_after").cast("long"), change.alias("change_abs"),
                      F.try_divide(100.0 * change, F.col("mean_before")).alias("change_pct"))


def new_users_weekly(profiles: DataFrame) -> DataFrame:
    """New users per first-touch week and channel, zero-filled, with the channel's share of the week."""
    lo, hi = date_bounds(profiles, "week")
    channels = profiles.where(F.col("channel").isNotNull()).select("channel").distinct()
    grid = channels.withColumn("week", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 7 days")))) \
        if lo is not None else channels.withColumn("week", F.lit(None).cast("date"))
    counts = profiles.where(F.col("channel").isNotNull()).groupBy("week", "channel").agg(
        F.count(F.lit(1)).alias("new_users"))
    out = grid.join(counts, ["week", "channel"], "left").fillna(0, ["new_users"])
    per_week = Window.partitionBy("week")  # one row per channel in a week
    return out.select("week", "channel", F.col("new_users").cast("long"),
                      F.try_divide(F.col("new_users").cast("double"),
                                   F.sum("new_users").over(per_week).cast("double")).alias("share"))


def commerce_kpis(profiles: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Conversion, order value, ARPU and ARPPU by first-touch channel, device and region."""
    per_user = lifetimes.groupBy("user_id").agg(F.count(F.lit(1)).alias("_orders"),
                                                F.sum("revenue").alias("_rev"))
    users = profiles.select("user_id", "channel", "device", "region").join(per_user, "user_id", "left")
    stacked = users.select("_orders", "_rev", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ["channel", "device", "region"]
    ])).alias("d")).select("d.dimension", "d.value", "_orders", "_rev")
    agg = stacked.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("_orders") > 0).alias("buyers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("_rev"), F.lit(0.0)).alias("revenue"))
    return agg.select(
        "dimension", "value", F.col("users").cast("long"), F.col("buyers").cast("long"),
        safe_ratio("buyers", "users").alias("conversion"), F.col("orders").cast("long"), "revenue",
        safe_ratio("revenue", "orders").alias("aov"), safe_ratio("revenue", "users").alias("arpu"),
        safe_ratio("revenue", "buyers").alias("arppu"))


def channel_mix(profiles: DataFrame, costs: DataFrame) -> DataFrame:
    """Each channel's share of the week's new users and of its ad spend."""
    users = profiles.where(F.col("channel").isNotNull()).groupBy("week", "channel").agg(
        F.count(F.lit(1)).alias("new_users"))
    spend = costs.groupBy(week_start("dt").alias("week"), "channel").agg(F.sum("costs").alias("spend"))
    j = users.join(spend, ["week", "channel"], "full").fillna(0, ["new_users"])
    j = j.withColumn("spend", F.coalesce("spend", F.lit(0.0)))
    w = Window.partitionBy("week")  # one row per channel in a week
    return j.select("week", "channel", F.col("new_users").cast("long"),
                    F.try_divide(F.col("new_users").cast("double"), F.sum("new_users").over(w).cast("double"))
                    .alias("user_share"),
                    "spend", F.try_divide(F.col("spend"), F.sum("spend").over(w)).alias("spend_share"))


def _cohort_revenue(lifetimes: DataFrame, period: str, horizon: int) -> DataFrame:
    return (lifetimes.where(F.col("channel").isNotNull() & (F.col("lifetime") < horizon))
            .groupBy(period, "channel").agg(F.sum("revenue").alias("revenue_28d")))


def monthly_unit_economics(profiles: DataFrame, cac: DataFrame, lifetimes: DataFrame,
                           s: CohortSettings = DEFAULT_SETTINGS) -> DataFrame:
    """CAC (mean per-user CAC), 28-day LTV and ROI per monthly cohort and channel."""
    cohort = profiles.where((F.col("month") <= F.lit(s.last_month)) & F.col("channel").isNotNull())
    sizes = (cohort.join(cac.select("user_id", "cac"), "user_id", "left")
             .groupBy("month", "channel").agg(F.count(F.lit(1)).alias("users"), F.avg("cac").alias("cac")))
    rev = _cohort_revenue(lifetimes.where(F.col("month") <= F.lit(s.last_month)), "month", s.horizon_days)
    j = sizes.join(rev, ["month", "channel"], "left")
    ltv = F.try_divide(F.col("revenue_28d"), F.col("users").cast("double"))
    valid = F.col("cac").isNotNull() & (F.col("cac") != 0) & ltv.isNotNull()
    return j.select("month", "channel", F.col("users").cast("long"), "cac", "revenue_28d", ltv.alias("ltv"),
                    F.when(valid, (ltv - F.col("cac")) / F.col("cac")).alias("roi"),
                    F.when(valid, ltv / F.col("cac")).alias("ltv_cac"))


def weekly_cohorts(profiles: DataFrame, s: CohortSettings = DEFAULT_SETTINGS) -> DataFrame:
    return profiles.where((F.col("dt") <= F.lit(s.last_day)) & F.col("channel").isNotNull())


def weekly_unit_economics(profiles: DataFrame, costs: DataFrame, lifetimes: DataFrame,
                          s: CohortSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Weekly cohorts with CAC = the channel's whole weekly spend / the cohort's users."""
    cohort = weekly_cohorts(profiles, s)
    sizes = cohort.groupBy("week", "channel").agg(F.count(F.lit(1)).alias("users"))
    spend = costs.groupBy(week_start("dt").alias("week"), "channel").agg(F.sum("costs").alias("_spend"))
    rev = _cohort_revenue(lifetimes.join(cohort.select("user_id"), "user_id", "left_semi"), "week", s.horizon_days)
    j = sizes.join(spend, ["week", "channel"], "left").join(rev, ["week", "channel"], "left")
    spend_c = F.coalesce(F.col("_spend"), F.lit(0.0))
    cac = F.when(spend_c != 0, spend_c / F.col("users"))
    ltv = F.try_divide(F.col("revenue_28d"), F.col("users").cast("double"))
    return j.select("week", "channel", F.col("users").cast("long"), spend_c.alias("spend"), cac.alias("cac"),
                    "revenue_28d", ltv.alias("ltv"), F.try_divide(ltv - cac, cac).alias("roi"))


def window_retention(profiles: DataFrame, visits: DataFrame, s: CohortSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of a weekly cohort with a session between day 14 and day 27 after first touch."""
    cohort = weekly_cohorts(profiles, s).select("user_id", "week", "channel", "first_ts")
    after = lambda days: F.col("first_ts") + F.expr(f"interval {days} days")
    spans = cohort.select("user_id", after(s.retention_from).alias("_from"), after(s.retention_to + 1).alias("_to"))
    back = (join_in_span(visits.select("user_id", "session_start"), "session_start", spans, "user_id", "_from", "_to")
            .select("user_id").distinct().withColumn("_ret", F.lit(True)))
    j = cohort.join(back, "user_id", "left")
    agg = j.groupBy("week", "channel").agg(F.count(F.lit(1)).alias("users"),
                                           F.count_if(F.coalesce("_ret", F.lit(False))).alias("retained"))
    return agg.select("week", "channel", F.col("users").cast("long"), F.col("retained").cast("long"),
                      F.coalesce(safe_ratio("retained", "users"), F.lit(0.0)).alias("rate"))


def cohort_conversion(profiles: DataFrame, lifetimes: DataFrame, s: CohortSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of a weekly cohort that buys within the horizon."""
    cohort = weekly_cohorts(profiles, s).select("user_id", "week", "channel")
    buyers = (lifetimes.where(F.col("lifetime") < s.horizon_days).select("user_id").distinct()
              .withColumn("_buy", F.lit(True)))
    agg = cohort.join(buyers, "user_id", "left").groupBy("week", "channel").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.coalesce("_buy", F.lit(False))).alias("buyers"))
    return agg.select("week", "channel", F.col("users").cast("long"), F.col("buyers").cast("long"),
                      F.coalesce(safe_ratio("buyers", "users"), F.lit(0.0)).alias("rate"))


def cumulative_roi(profiles: DataFrame, cac: DataFrame, lifetimes: DataFrame,
                   s: CohortSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Running revenue per cohort user against mean CAC, by calendar life week.

    The running sum is per (channel, cohort week), a partition bounded by the
    number of life weeks."""
    cohort = profiles.where(F.col("channel").isNotNull())
    sizes = (cohort.join(cac.select("user_id", "cac"), "user_id", "left")
             .groupBy("channel", "week").agg(F.count(F.lit(1)).alias("users"), F.avg("cac").alias("cac")))
    life_week = (F.datediff(week_start("event_dt"), F.col("week")) / 7).cast("int")
    rev = (lifetimes.where(F.col("channel").isNotNull() & (F.col("lifetime") >= 0)
                           & (F.col("lifetime") <= s.roi_max_days))
           .groupBy("channel", "week", life_week.alias("life_week")).agg(F.sum("revenue").alias("revenue")))
    w = Window.partitionBy("channel", "week").orderBy("life_week").rowsBetween(Window.unboundedPreceding, 0)
    j = rev.join(sizes, ["channel", "week"], "inner").withColumn("cum_revenue", F.sum("revenue").over(w))
    cum_ltv = F.col("cum_revenue") / F.col("users")
    roi = F.when(F.col("cac").isNotNull() & (F.col("cac") != 0), 100.0 * (cum_ltv - F.col("cac")) / F.col("cac"))
    return j.select("channel", "week", "life_week", F.col("users").cast("long"), "revenue", "cum_revenue",
                    cum_ltv.alias("cum_ltv"), "cac", roi.alias("roi_pct"))


def roi_matrix(curve: DataFrame, max_week: int = 9) -> DataFrame:
    """Cohort x life-week table of cumulative ROI (no forward fill)."""
    weeks = list(range(0, max_week + 1))
    p = (curve.where(F.col("life_week").between(0, max_week))
         .groupBy("channel", "week").pivot("life_week", weeks).agg(F.first("roi_pct")))
    return p.select("channel", "week", *[F.col(str(k)).cast("double").alias(f"roi_w{k}") for k in weeks])


def channel_scorecard(monthly: DataFrame, retention: DataFrame, conversion: DataFrame, payback: DataFrame) -> DataFrame:
    """One line per channel: users, cost and return of the first and latest cohort
    month, retention, conversion and payback.

    Shares are of users, not means of weekly rates.  The inputs are the monthly
    economics, weekly retention and conversion and the payback table."""
    tiny = Window.partitionBy()  # one row per cohort month and channel, later per channel
    m = monthly.select("*", F.min("month").over(tiny).alias("_first"), F.max("month").over(tiny).alias("_last"))
    at = lambda end, c: F.max(F.when(F.col("month") == F.col(f"_{end}"), F.col(c))).alias(f"{c}_{end}")
    per = m.groupBy("channel").agg(F.sum("users").alias("users"), *[at(end, c) for c in ["cac", "roi"] for end in ["first", "last"]])
    share = lambda df, hit, name: df.groupBy("channel").agg(safe_ratio(F.sum(hit), F.sum("users")).alias(name))
    paid = payback.groupBy("channel").agg(F.min("payback_week").alias("payback_min"), F.max("payback_week").alias("payback_max"))
    return (per.join(share(retention, "retained", "retention"), "channel", "left")
            .join(share(conversion, "buyers", "conversion"), "channel", "left").join(paid, "channel", "left")
            .select("channel", "users", (F.col("users") / F.sum("users").over(tiny)).alias("user_share"), "cac_first", "cac_last",
                    (F.try_divide(F.col("cac_last"), F.col("cac_first")) - 1).alias("cac_change"), "roi_first", "roi_last",
                    "retention", "conversion", "payback_min", "payback_max"))


def payback_period(curve: DataFrame) -> DataFrame:
    """First life week with cumulative ROI >= 0, and the ROI of the latest week."""
    return curve.groupBy("channel", "week").agg(
        F.min(F.when(F.col("roi_pct") >= 0, F.col("life_week"))).cast("int").alias("payback_week"),
        F.max_by("roi_pct", "life_week").alias("final_roi_pct"))


def survival_curve(visits: DataFrame, profiles: DataFrame, s: CohortSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Kaplan-Meier survival of activity by first-touch channel, with median lifetime.

    Users are reduced to (channel, duration) counts first; the product-limit
    estimate is then a running product per channel over distinct durations."""
    churn_before = s.data_end - dt.timedelta(days=s.churn_gap_days - 1)
    last = visits.groupBy("user_id").agg(F.max("session_start").alias("_last"))
    u = profiles.select("user_id", "channel", "first_ts").join(last, "user_id")
    u = u.select("channel", F.datediff(F.to_date("_last"), F.to_date("first_ts")).alias("t"),
                 (F.col("_last") < F.lit(churn_before).cast("timestamp_ntz")).alias("_churned"))
    per_t = u.groupBy("channel", "t").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_churned").alias("churned"))
    down = Window.partitionBy("channel").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per_t = per_t.withColumn("at_risk", F.sum("_n").over(down)).where(F.col("churned") > 0)
    up = Window.partitionBy("channel").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    per_t = per_t.withColumn("survival", F.product(1.0 - F.col("churned") / F.col("at_risk")).over(up))
    med = Window.partitionBy("channel")
    return per_t.select("channel", F.col("t").cast("int"), F.col("at_risk").cast("long"),
                        F.col("churned").cast("long"), "survival",
                        F.min(F.when(F.col("survival") <= 0.5, F.col("t"))).over(med).cast("int").alias("median_days"))


def channel_domain_overlap(visits: DataFrame, costs: DataFrame) -> DataFrame:
    v = visits.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.count(F.lit(1)).alias("visit_rows"))
    c = costs.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.count(F.lit(1)).alias("cost_rows"))
    j = v.join(c, "channel", "full")
    return j.select("channel", F.col("visit_rows").isNotNull().alias("in_visits"),
                    F.col("cost_rows").isNotNull().alias("in_costs"),
                    F.coalesce("visit_rows", F.lit(0)).cast("long").alias("visit_rows"),
                    F.coalesce("cost_rows", F.lit(0)).cast("long").alias("cost_rows"))


def cohort_retention_matrix(profiles: DataFrame, visits: DataFrame,
                            s: CohortSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of each weekly cohort (per first-touch channel) active in each later
    lifetime week, where lifetime week = whole 24-hour periods since first touch
    divided by 7.  Week 0 is the acquisition week itself."""
    cohort = weekly_cohorts(profiles, s).select("user_id", "week", "channel", "first_ts")
    sizes = cohort.groupBy("week", "channel").agg(F.count(F.lit(1)).alias("users"))
    life_week = F.floor(whole_days_between("first_ts", "session_start") / 7).cast("int")
    active = (visits.select("user_id", "session_start").join(cohort, "user_id")
              .select("user_id", "week", "channel", life_week.alias("life_week"))
              .where(F.col("life_week") >= 0).distinct()
              .groupBy("week", "channel", "life_week").agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, ["week", "channel"])
            .select("week", "channel", "life_week", F.col("users").cast("long"), F.col("active").cast("long"),
                    (F.col("active") / F.col("users")).alias("rate")))


def ltv_by_lifetime_day(profiles: DataFrame, lifetimes: DataFrame,
                        s: CohortSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cumulative revenue per cohort user by lifetime day 0 .. horizon - 1, per
    monthly cohort and first-touch channel, zero-filled: the curve whose last
    point is the 28-day LTV."""
    cohort = profiles.where((F.col("month") <= F.lit(s.last_month)) & F.col("channel").isNotNull())
    sizes = cohort.groupBy("month", "channel").agg(F.count(F.lit(1)).alias("users"))
    daily = (lifetimes.where((F.col("month") <= F.lit(s.last_month)) & F.col("channel").isNotNull()
                             & F.col("lifetime").between(0, s.horizon_days - 1))
             .groupBy("month", "channel", "lifetime").agg(F.sum("revenue").alias("_rev")))
    grid = sizes.withColumn("lifetime", F.explode(F.sequence(F.lit(0), F.lit(s.horizon_days - 1))))
    j = grid.join(daily, ["month", "channel", "lifetime"], "left").fillna(0.0, ["_rev"])
    # One row per lifetime day inside a cohort: the window is bounded by the horizon.
    w = Window.partitionBy("month", "channel").orderBy("lifetime").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("month", "channel", F.col("lifetime").cast("int").alias("lifetime"),
                    F.col("users").cast("long"), F.col("_rev").alias("revenue"),
                    (F.sum("_rev").over(w) / F.col("users")).alias("cum_ltv"))


def session_length_profile(visits: DataFrame) -> DataFrame:
    """Distribution of session durations in seconds per session channel and
    device (nulls their own group): sessions, missing and negative durations,
    mean and exact quartiles of the valid ones, in seconds rounded half-even
    to the millisecond."""
    v = visits.select("channel", "device", F.timestamp_diff("MICROSECOND", "session_start", "session_end")
                      .alias("_us"))
    v = v.withColumn("seconds", F.when(F.col("_us") >= 0, F.col("_us") / 1e6))
    base = v.groupBy("channel", "device").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_us").isNull()).alias("missing_end"),
        F.count_if(F.col("_us") < 0).alias("negative"), F.avg("seconds").alias("mean_seconds"))
    qs = exact_quantiles(v, "seconds", [0.25, 0.5, 0.75], keys=["channel", "device"])
    wide = qs.groupBy("channel", "device").agg(*[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n)
                                  for p, n in [(0.25, "p25_seconds"), (0.5, "median_seconds"),
                                               (0.75, "p75_seconds")]])
    ms = lambda c: F.bround(F.col(c), 3).alias(c)
    # Null channel or device is its own group, so the two sides meet null-safely.
    cond = base["channel"].eqNullSafe(wide["channel"]) & base["device"].eqNullSafe(wide["device"])
    return base.join(wide, cond, "left").select(base["channel"], base["device"], "sessions", "missing_end",
                                                "negative", "mean_seconds", "p25_seconds", "median_seconds",
                                                "p75_seconds").select(
        "channel", "device", F.col("sessions").cast("long"), F.col("missing_end").cast("long"),
        F.col("negative").cast("long"), ms("mean_seconds"), ms("p25_seconds"), ms("median_seconds"),
        ms("p75_seconds"))


def weekly_revenue_by_channel(lifetimes: DataFrame) -> DataFrame:
    """Revenue, purchases and distinct buyers per calendar week of purchase and
    buyer's first-touch channel (null its own group): the revenue side of the
    channel mix."""
    return (lifetimes.groupBy(week_start("event_dt").alias("week"), "channel")
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).cast("long").alias("orders"),
                 F.count_distinct("user_id").cast("long").alias("buyers")))


def channel_payback_summary(payback: DataFrame, horizons=(4, 8, 12)) -> DataFrame:
    """Per channel: cohort weeks, and the share of them whose cumulative ROI
    reaches zero within each horizon of life weeks (never paying back counts
    as not within)."""
    aggs = [F.count(F.lit(1)).cast("long").alias("cohorts")]
    aggs += [F.avg(F.coalesce(F.col("payback_week") <= h, F.lit(False)).cast("double")).alias(f"paid_back_w{h}")
             for h in horizons]
    return payback.groupBy("channel").agg(*aggs)


def channel_cac_trend(profiles: DataFrame, costs: DataFrame) -> DataFrame:
    """Daily CAC per channel (the day's spend / users acquired that day through
    it), over every calendar day from the first to the last cost or acquisition
    day, with a centred seven-day mean of the defined values; null on days
    without spend or without new users."""
    new = (profiles.where(F.col("channel").isNotNull()).groupBy("dt", "channel")
           .agg(F.count(F.lit(1)).alias("new_users")))
    spend = costs.where(F.col("channel").isNotNull()).groupBy("dt", "channel").agg(F.sum("costs").alias("spend"))
    both = new.join(spend, ["dt", "channel"], "full")
    lo, hi = date_bounds(both, "dt")
    channels = both.select("channel").distinct()
    grid = channels.withColumn("dt", F.explode(F.sequence(F.lit(lo), F.lit(hi)))) if lo is not None \
        else channels.withColumn("dt", F.lit(None).cast("date")).limit(0)
    daily = grid.join(both, ["dt", "channel"], "left")
    cac = F.when(F.col("new_users") > 0, F.col("spend") / F.col("new_users"))
    # One row per calendar day within a channel: the window is bounded by the calendar.
    w = Window.partitionBy("channel").orderBy("dt").rowsBetween(-3, 3)
    out = daily.withColumn("cac", cac)
    return out.select("dt", "channel", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
                      "spend", "cac", F.when(F.count(F.lit(1)).over(w) == 7, F.avg("cac").over(w)).alias("cac_ma7"))
