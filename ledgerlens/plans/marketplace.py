"""Marketplace analyses: growth by channel, conversion drivers, the checkout
funnel and the first-purchase bonus, plus event attributes held as JSON text.

Attributes are parsed once with a declared schema (no inference pass), so
every later aggregate works on typed columns and malformed text becomes null
rather than failing the job.  Orders are reduced to one row per user before they
meet the users, and every report is an aggregate of that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import moment, money, month_start, safe_ratio, strip_edges
from ledgerlens.functions.stats import normal_p_value, t_p_value
from ledgerlens.operators.relational import join_in_span
from ledgerlens.plans.experiments import CONTROL, TEST, pooled_z, welch_columns

# Attributes carried in the ``props`` text of the event log.
EVENT_PROPS_SCHEMA = "k bigint"

# Spellings of a registration date: what the text looks like, and how to read it.
REGISTRATION_FORMATS = [(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"), (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z", "dd.MM.yyyy"),
                        (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd")]

CHECKOUT_STEPS = ["product_view", "cart_add", "checkout_start", "checkout_complete"]

BONUS_METRICS = ["conversion", "arpu", "arppu", "aov"]


def extract_json(df: DataFrame, column: str, schema: str, prefix: str = "") -> DataFrame:
    """Turn a JSON text column into typed columns (one per schema field) and
    add ``{column}_parsed``: whether the text parsed to an object."""
    parsed = F.from_json(F.col(column), f"{schema}, _bad string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"})
    fields = [f.strip().split()[0] for f in schema.split(",")]
    out = df.withColumn("_parsed", parsed)
    return out.select(*[c for c in df.columns if c != column],
                      *[F.col(f"_parsed.{f}").alias(f"{prefix}{f}") for f in fields],
                      (F.col(column).isNotNull() & F.col("_parsed").isNotNull() & F.col("_parsed._bad").isNull()).alias(f"{column}_parsed"))


def event_attributes(events: DataFrame) -> DataFrame:
    """Typed view of the event log with its JSON attributes as columns."""
    return extract_json(events, "props", EVENT_PROPS_SCHEMA, prefix="prop_")


# ---- clean inputs ------------------------------------------------------------------------------

def half_start(day: str | Column) -> Column:
    """The 1 January or 1 July on or before a date."""
    month = month_start(day)
    return F.add_months(month, -((F.month(month) - 1) % 6))


def tidy_label(text: str | Column) -> Column:
    """Lower-case text without outer white space; empty text becomes null."""
    return F.nullif(F.lower(strip_edges(text)), F.lit(""))


def dated_users(users: DataFrame) -> DataFrame:
    """Users with ``registered`` as a date (null where the text is no readable date) and tidy labels."""
    text = F.col("registered_on")
    registered = F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, form)) for shape, form in REGISTRATION_FORMATS])
    return users.withColumns({"registered": registered} | {c: tidy_label(c) for c in ["channel", "device", "region"]})


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders with an amount, exact repeats once."""
    return orders.where(F.col("amount").isNotNull()).distinct()


def users_with_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users with a readable date, their half-year, and whether and for how much they bought."""
    spent = valid_orders(orders).groupBy("user_id").agg(F.sum(F.col("amount").cast("decimal(18,2)")).alias("spent"))
    return (users.where(F.col("registered").isNotNull()).join(spent, "user_id", "left")
            .select("channel", "device", "region", half_start("registered").alias("half"),
                    F.col("spent").isNotNull().cast("int").alias("buyer"), F.coalesce("spent", F.lit(0)).alias("spent")))


# ---- growth and its drivers ----------------------------------------------------------------------

def growth_review(buyers: DataFrame, costs: DataFrame) -> DataFrame:
    """Share, conversion, acquisition cost and return of every channel in each half-year.

    Users and cost rows are stacked, so a channel with only one of them, and the
    null channel, need no join."""
    spend = costs.select(half_start("month").alias("half"), tidy_label("channel").alias("channel"), F.col("cost").cast("decimal(18,2)"))
    both = buyers.select("half", "channel", F.lit(1).alias("_user"), "buyer", "spent").unionByName(spend, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    per = both.groupBy("half", "channel").agg(
        total("_user").alias("users"), total("buyer").alias("buyers"), total("spent").cast("double").alias("revenue"),
        F.sum("cost").cast("double").alias("cost"))
    half = Window.partitionBy("half")  # one row per channel in a half-year
    return per.select(
        "half", "channel", "users", safe_ratio("users", F.sum("users").over(half)).alias("user_share"), "buyers",
        safe_ratio("buyers", "users").alias("conversion"), "revenue", "cost",
        safe_ratio("cost", F.sum("cost").over(half)).alias("cost_share"), safe_ratio("cost", "users").alias("cac"),
        safe_ratio("revenue", "cost").alias("roi"))


def conversion_change_drivers(buyers: DataFrame, first: dt.date = dt.date(2025, 1, 1),
                              second: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Change of conversion between two half-years, split per channel, device and
    region into a changed mix of users and a changed conversion.

    The effects of a dimension add up to the overall change."""
    stacked = buyers.where(F.col("half").isin(first, second)).select("half", "buyer", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ["channel", "device", "region"]])).alias("d"))
    in_half = {1: F.col("half") == F.lit(first), 2: F.col("half") == F.lit(second)}
    per = stacked.groupBy("d.dimension", "d.value").agg(
        *[F.count_if(cond).alias(f"users_{k}") for k, cond in in_half.items()],
        *[F.count_if(cond & (F.col("buyer") == 1)).alias(f"_buyers_{k}") for k, cond in in_half.items()])
    whole = Window.partitionBy("dimension")  # one row per value of a dimension
    rated = per.select(
        "*", *[safe_ratio(f"_buyers_{k}", f"users_{k}").alias(f"rate_{k}") for k in in_half],
        *[safe_ratio(f"users_{k}", F.sum(f"users_{k}").over(whole)).alias(f"_share_{k}") for k in in_half],
        safe_ratio(F.sum("_buyers_1").over(whole), F.sum("users_1").over(whole)).alias("_overall"))
    before = F.coalesce("rate_1", "rate_2")
    change = F.when(F.col("users_2") == 0, F.lit(0.0)).otherwise(F.col("_share_2") * (F.col("rate_2") - before))
    return rated.select(
        "dimension", "value", "users_1", "users_2", "rate_1", "rate_2",
        ((F.col("_share_2") - F.col("_share_1")) * (before - F.col("_overall"))).alias("mix_effect"),
        F.when(F.col("_share_1").isNotNull() & F.col("_share_2").isNotNull(), change).alias("rate_effect"))


def checkout_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Users at each purchase step per half-year and product category.

    Events shrink to distinct (half, step, user, product) rows before they meet
    the products; the category is null where the attributes name no known product."""
    step = F.array_position(F.array(*[F.lit(s) for s in CHECKOUT_STEPS]), F.col("event_name")).cast("int")
    steps = events.select(half_start("event_ts").alias("half"), step.alias("step_no"), "user_id", "attributes").where("step_no > 0")
    # Read as a list of one object, text that goes on after the object is malformed too.
    objects = F.from_json(F.concat(F.lit("["), "attributes", F.lit("]")), "array<struct<product_id: bigint>>")
    seen = steps.select("half", "step_no", "user_id", F.when(F.size(objects) == 1, F.get(objects, 0)["product_id"]).alias("product_id")).distinct()
    reached = seen.join(products.select("product_id", "category"), "product_id", "left").select("half", "category", "step_no", "user_id").distinct()
    per = reached.groupBy("half", "category").agg(*[
        F.count_if((F.col("step_no") == no) & F.col("user_id").isNotNull()).alias(f"_u{no}") for no in range(1, len(CHECKOUT_STEPS) + 1)])
    rows = [F.struct(F.lit(no).alias("step_no"), F.lit(name).alias("step"), F.col(f"_u{no}").alias("users"),
                     (safe_ratio(f"_u{no}", f"_u{no - 1}") if no > 1 else F.lit(None).cast("double")).alias("step_rate"))
            for no, name in enumerate(CHECKOUT_STEPS, start=1)]
    return per.select("half", "category", F.explode(F.array(*rows)).alias("s")).select("half", "category", "s.*")


# ---- first-purchase bonus ------------------------------------------------------------------------

def bonus_test(users: DataFrame, orders: DataFrame, channel: str = "clipfeed", days: int = 21) -> DataFrame:
    """Conversion, revenue per user and per buyer, and order value of the bonus arm
    against control, over equal windows from the registration date.

    ``users`` come from :func:`dated_users`.  Users whose window the orders do not cover are left out."""
    last = orders.agg(F.max("ordered_at").alias("_last")).first()["_last"]
    start = F.col("registered").cast("timestamp_ntz")
    arms = (users.where((F.col("channel") == channel) & F.col("bonus_group").isin("control", "bonus"))
            .select("user_id", F.when(F.col("bonus_group") == "bonus", TEST).otherwise(CONTROL).alias("test_group"),
                    start.alias("_from"), (start + F.expr(f"interval {days} days")).alias("_to"))
            .where(F.col("_to") <= moment(last)))
    bought = join_in_span(valid_orders(orders).select("user_id", "ordered_at", "amount"), "ordered_at", arms, "user_id", "_from", "_to")
    spent = bought.groupBy("user_id").agg(F.sum("amount").alias("_spent"))
    per_user = arms.join(spent, "user_id", "left").select("test_group", F.explode(F.create_map(
        F.lit("conversion"), F.col("_spent").isNotNull().cast("double"), F.lit("arpu"), F.coalesce("_spent", F.lit(0.0)),
        F.lit("arppu"), F.col("_spent"))).alias("metric", "x"))
    values = per_user.unionByName(bought.select("test_group", F.lit("aov").alias("metric"), F.col("amount").alias("x")))
    arm = lambda agg, name: [agg(F.when(F.col("test_group") == g, F.col("x"))).alias(f"{name}_{g}") for g in (CONTROL, TEST)]
    found = values.groupBy("metric").agg(*arm(F.count, "n"), *arm(F.avg, "mean"), *arm(F.sum, "sum"), *arm(F.var_samp, "var"))
    fixed = users.sparkSession.createDataFrame(list(enumerate(BONUS_METRICS)), "_i int, metric string")
    pair = lambda name: (F.col(f"{name}_{CONTROL}"), F.col(f"{name}_{TEST}"))
    n_c, n_t = (F.nullif(n, F.lit(0)) for n in pair("n"))
    welch = welch_columns(n_c, n_t, *pair("mean"), *pair("var"))
    control, bonus = pair("mean")
    out = fixed.join(found, "metric", "left").select(
        "_i", "metric", *[F.coalesce(n, F.lit(0)).alias(name) for n, name in zip(pair("n"), ["n_control", "n_bonus"])],
        control.alias("control"), bonus.alias("bonus"), (bonus - control).alias("diff"),
        F.when(control != 0, 100.0 * (bonus - control) / control).alias("lift_pct"),
        pooled_z(n_c, n_t, *pair("sum")).alias("_z"), welch["t"].alias("_t"), welch["df"].alias("_df"))
    p = F.when(F.col("metric") == "conversion", normal_p_value(F.col("_z"))).otherwise(t_p_value(F.col("_t"), F.col("_df")))
    return out.withColumn("p_value", p).orderBy("_i").drop("_i", "_z", "_t", "_df")


# ---- activity and payback ------------------------------------------------------------------------

#: Segments of users by the days on which they were active, and the fewest days of each.
ACTIVITY_SEGMENTS = [("light", 0), ("medium", 2), ("regular", 5)]


def activity_segments(users: DataFrame, events: DataFrame, orders: DataFrame, segments=ACTIVITY_SEGMENTS) -> DataFrame:
    """Conversion and revenue by activity, and the buyers that a segment would gain
    if it converted like the next one.  All segments are returned, empty ones too."""
    active = events.select("user_id", F.to_date("event_ts").alias("day")).distinct().groupBy("user_id").agg(F.count("day").alias("days"))
    bought = valid_orders(orders).groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"), F.sum(money("amount")).alias("spent"))
    number = sum((F.coalesce("days", F.lit(0)) >= least).cast("int") for _, least in segments)
    per = (users.select("user_id").join(active, "user_id", "left").join(bought, "user_id", "left").groupBy(number.alias("segment_no"))
           .agg(F.count(F.lit(1)).alias("users"), F.count("orders").alias("buyers"), F.count_if(F.col("orders") > 1).alias("repeat_buyers"),
                F.sum("spent").cast("double").alias("revenue")))
    fixed = users.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(segments, 1)], "segment_no int, segment string")
    rows = fixed.join(per, "segment_no", "left").fillna(0, ["users", "buyers", "repeat_buyers", "revenue"])
    whole = Window.partitionBy()  # one row per segment
    rows = rows.withColumn("conversion", safe_ratio("buyers", "users"))
    following = F.lead("conversion").over(whole.orderBy("segment_no"))
    return rows.select("segment_no", "segment", "users", safe_ratio("users", F.sum("users").over(whole)).alias("user_share"), "buyers", "conversion",
                       "repeat_buyers", "revenue", safe_ratio("revenue", "users").alias("revenue_per_user"),
                       (F.col("users") * following - F.col("buyers")).alias("extra_buyers"))


def cohort_payback(users: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Cumulative revenue of every registration month and channel against its
    marketing cost, month by month, and the month in which the cost is earned.

    ``users`` come from :func:`dated_users`; orders from before a user's registration don't count."""
    last = month_start(F.lit(str(orders.agg(F.max("ordered_at").cast("date")).first()[0])).try_cast("date"))
    members = users.where(F.col("registered").isNotNull()).select("user_id", "registered", month_start("registered").alias("cohort"), "channel")
    month = lambda day: F.months_between(month_start(day), F.col("cohort")).cast("int")
    bought = (valid_orders(orders).join(members, "user_id").where(F.to_date("ordered_at") >= F.col("registered"))
              .select("cohort", "channel", month(F.to_date("ordered_at")).alias("life_month"), money("amount").alias("revenue")))
    sizes = members.groupBy("cohort", "channel").agg(F.count(F.lit(1)).alias("users")).where(F.col("cohort") <= last)
    grid = sizes.select("cohort", "channel", F.explode(F.sequence(F.lit(0), month(last))).alias("life_month"), "users")
    # Stacked, not joined, so that users without a channel meet their costs and orders too.
    revenue = grid.unionByName(bought, allowMissingColumns=True).groupBy("cohort", "channel", "life_month").agg(
        F.max("users").alias("users"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    spend = costs.select(month_start("month").alias("cohort"), tidy_label("channel").alias("channel"), F.lit(0).alias("life_month"), money("cost").alias("cost"))
    stacked = revenue.unionByName(spend, allowMissingColumns=True).groupBy("cohort", "channel", "life_month").agg(
        F.max("users").alias("users"), F.max("revenue").alias("revenue"), F.sum("cost").alias("_cost"))
    own = Window.partitionBy("cohort", "channel")  # one row per month of life
    rows = (stacked.withColumn("cost", F.max("_cost").over(own)).where(F.col("users").isNotNull())
            .withColumn("cum_revenue", F.sum("revenue").over(own.orderBy("life_month"))))
    number = lambda c: F.col(c).cast("double")
    return rows.select(
        "cohort", "channel", "life_month", "users", number("revenue").alias("revenue"), number("cum_revenue").alias("cum_revenue"), number("cost").alias("cost"),
        safe_ratio("cost", "users").alias("cac"), safe_ratio("cum_revenue", "users").alias("ltv"), safe_ratio(F.col("cum_revenue") - F.col("cost"), "cost").alias("roi"),
        F.min(F.when(F.col("cum_revenue") >= F.col("cost"), F.col("life_month"))).over(own).alias("payback_month"))
