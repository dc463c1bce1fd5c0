"""Onboarding acquisition and funnels over app event logs.

Step order is not enforced: a user counts at a step when any event of it
exists.  Every count is a distinct-user aggregate after one reduction to
(user, step) rows, so a heavy user never holds a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_by_time
from ledgerlens.operators.relational import centred_mean, date_bounds, equal_width_histogram

# Onboarding steps in order: (number, label, event names that reach it).
STEPS = [
    (1, "install/open_web", ["install", "open_web"]),
    (2, "introduction", ["introduction"]),
    (3, "registration", ["registration"]),
    (4, "main_page", ["main_page"]),
    (5, "onboarding_complete", ["onboarding_complete"]),
    (6, "first_deposit", ["first_deposit"]),
    (7, "asset_purchase", ["asset_purchase"]),
    (8, "second_deposit", ["second_deposit"]),
]
DEPOSITS = ["first_deposit", "second_deposit"]


def step_number(event_name: str | Column = "event_name") -> Column:
    c = F.col(event_name) if isinstance(event_name, str) else event_name
    expr = None
    for no, _, names in STEPS:
        expr = F.when(c.isin(*names), F.lit(no)) if expr is None else expr.when(c.isin(*names), F.lit(no))
    return expr


def steps_frame(spark) -> DataFrame:
    return spark.createDataFrame([(no, label) for no, label, _ in STEPS], "step_no int, step string")


def user_steps(events: DataFrame, segment: str | None = None) -> DataFrame:
    """One row per (user, step reached); with ``segment``, the segment value of
    the user's earliest event of that step (ties to the smallest value)."""
    e = events.select("user_id", "event_ts", step_number().alias("step_no"),
                      *( [segment] if segment else [])).where(F.col("step_no").isNotNull())
    aggs = [first_by_time("event_ts", segment).alias(segment)] if segment else [F.count(F.lit(1)).alias("_n")]
    return e.groupBy("user_id", "step_no").agg(*aggs)


def first_day_users(events: DataFrame) -> DataFrame:
    """Per user: first day (smallest first_dt) and platform of the earliest event."""
    return events.groupBy("user_id").agg(F.min("first_dt").alias("first_day"),
                                         first_by_time("event_ts", "platform").alias("platform"))


def new_users_daily(events: DataFrame) -> DataFrame:
    """New users per first day and platform, zero-filled, with a centred seven-day mean."""
    users = first_day_users(events)
    lo, hi = date_bounds(users, "first_day")
    platforms = users.select("platform").distinct()
    grid = platforms.withColumn("first_dt", F.explode(F.sequence(F.lit(lo), F.lit(hi)))) if lo is not None \
        else platforms.withColumn("first_dt", F.lit(None).cast("date")).limit(0)
    counts = users.groupBy(F.col("first_day").alias("first_dt"), "platform").agg(F.count(F.lit(1)).alias("new_users"))
    daily = grid.join(counts, grid["first_dt"].eqNullSafe(counts["first_dt"])
                      & grid["platform"].eqNullSafe(counts["platform"]), "left") \
        .select(grid["first_dt"], grid["platform"], F.coalesce(counts["new_users"], F.lit(0)).alias("new_users"))
    out = centred_mean(daily, "new_users", "first_dt", keys=["platform"])
    return out.select("first_dt", "platform", F.col("new_users").cast("long"), "ma7")


def onboarding_funnel(events: DataFrame) -> DataFrame:
    """Distinct users per platform and step, zero-filled over platforms seen x steps."""
    spark = events.sparkSession
    reached = user_steps(events, "platform")
    counts = reached.groupBy("platform", "step_no").agg(F.count(F.lit(1)).alias("users"))
    grid = events.select("platform").distinct().withColumn(
        "step_no", F.explode(F.array(*[F.lit(no) for no, _, _ in STEPS])))
    grid = grid.join(F.broadcast(steps_frame(spark)), "step_no")  # eight fixed steps
    j = grid.join(counts, grid["platform"].eqNullSafe(counts["platform"]) & (grid["step_no"] == counts["step_no"]),
                  "left")
    return j.select(grid["platform"], grid["step_no"].cast("int").alias("step_no"), "step",
                    F.coalesce(counts["users"], F.lit(0)).cast("long").alias("users"))


def step_counts(events: DataFrame) -> DataFrame:
    """Distinct users per step over all users, every step present."""
    spark = events.sparkSession
    counts = user_steps(events).groupBy("step_no").agg(F.count(F.lit(1)).alias("users"))
    return (F.broadcast(steps_frame(spark)).join(counts, "step_no", "left")
            .select("step_no", "step", F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def funnel_from_start(counts: DataFrame) -> DataFrame:
    eight = Window.orderBy("step_no")  # eight fixed steps
    first = F.first("users").over(eight.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.select("step_no", "step", "users",
                         F.when(first > 0, F.bround(100.0 * F.col("users") / first, 1)).alias("pct_of_start"))


def funnel_step_rates(counts: DataFrame) -> DataFrame:
    eight = Window.orderBy("step_no")  # eight fixed steps
    prev = F.lag("users").over(eight)
    out = counts.select("step_no", "step", prev.alias("prev_users"), "users")
    return out.where(F.col("step_no") > 1).select(
        "step_no", "step", F.col("prev_users").cast("long"), "users",
        F.when(F.col("prev_users") > 0, 100.0 * F.col("users") / F.col("prev_users")).otherwise(0.0).alias("rate"))


def conversion_by_first_country(events: DataFrame) -> DataFrame:
    """Deposit conversion of registered users by the country of their first registration."""
    per = events.groupBy("user_id").agg(
        (F.count_if(F.col("event_name") == "registration") > 0).alias("_reg"),
        (F.count_if(F.col("event_name") == "first_deposit") > 0).alias("_dep"))
    reg = events.where(F.col("event_name") == "registration").groupBy("user_id").agg(
        first_by_time("event_ts", "country_code").alias("country_code"))
    users = per.where("_reg").join(reg, "user_id")
    agg = users.groupBy("country_code").agg(F.count(F.lit(1)).alias("users"), F.count_if("_dep").alias("converted"))
    return agg.select("country_code", F.col("users").cast("long"), F.col("converted").cast("long"),
                      (F.col("converted") / F.col("users")).alias("rate"))


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean new users per weekday (1 = Monday) relative to the overall daily mean."""
    total = daily.groupBy("first_dt").agg(F.sum("new_users").alias("n"))
    wd = ((F.dayofweek("first_dt") + 5) % 7 + 1).alias("weekday")
    per = total.groupBy(wd).agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("_s"))
    seven = Window.partitionBy()  # seven weekday rows
    overall = F.sum("_s").over(seven) / F.sum("days").over(seven)
    return per.select(F.col("weekday").cast("int"), F.col("days").cast("long"),
                      (F.col("_s") / F.col("days")).alias("mean_users"),
                      F.try_divide(F.col("_s") / F.col("days"), overall).alias("index"))


def deposit_histogram(events: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of deposit totals per paying user."""
    totals = (events.distinct().where(F.col("event_name").isin(*DEPOSITS) & F.col("amount").isNotNull())
              .groupBy("user_id").agg(F.sum("amount").alias("total")))
    return equal_width_histogram(totals, "total", bins)


def arm_funnel(events: DataFrame) -> DataFrame:
    """Funnel per experiment arm (users in both arms excluded)."""
    spark = events.sparkSession
    arms = events.groupBy("user_id").agg(F.min("test_group").alias("test_group"),
                                         F.max("test_group").alias("_g1"))
    single = arms.where(F.col("test_group") == F.col("_g1")).select("user_id", "test_group")
    reached = user_steps(events.join(single.select("user_id"), "user_id", "left_semi")).join(single, "user_id")
    counts = reached.groupBy("test_group", "step_no").agg(F.count(F.lit(1)).alias("users"))
    grid = single.select("test_group").distinct().withColumn(
        "step_no", F.explode(F.array(*[F.lit(no) for no, _, _ in STEPS])))
    grid = grid.join(F.broadcast(steps_frame(spark)), "step_no")
    j = grid.join(counts, ["test_group", "step_no"], "left").fillna(0, ["users"])
    w = Window.partitionBy("test_group").orderBy("step_no")  # eight steps per arm
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("users").over(w)
    return j.select("test_group", F.col("step_no").cast("int"), "step", F.col("users").cast("long"),
                    F.try_divide(100.0 * F.col("users"), first.cast("double")).alias("pct_of_start"),
                    F.when(F.col("step_no") == 1, F.lit(None).cast("double"))
                    .when(prev > 0, 100.0 * F.col("users") / prev).otherwise(0.0).alias("step_rate"))


def event_log_profile(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log and event date: rows, users, exact-repeat surplus, null countries, events before first touch."""
    out = None
    for name, df in logs.items():
        c = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per = c.groupBy(F.to_date("event_ts").alias("event_date")).agg(
            F.sum("_n").alias("rows"), F.count_distinct("user_id").alias("users"),
            F.sum(F.col("_n") - 1).alias("surplus"),
            F.sum(F.when(F.col("country_code").isNull(), F.col("_n")).otherwise(0)).alias("null_country"),
            F.sum(F.when(F.col("event_ts") < F.col("first_ts"), F.col("_n")).otherwise(0)).alias("before_first"))
        per = per.select(F.lit(name).alias("log"), "event_date",
                         *[F.col(x).cast("long") for x in ["rows", "users", "surplus", "null_country", "before_first"]])
        out = per if out is None else out.unionByName(per)
    return out
