"""ABC/XYZ assortment analysis and stocking recommendations.

ABC ranks products by revenue and cuts the cumulative share at 80% and 95%
(the product that crosses a bound falls in the next class).  XYZ cuts the
coefficient of variation of monthly units at 0.5 and 1.  Together with
lifecycle, seasonality, basket and customer features they drive one
recommendation per product, checked afterwards against the following month
and re-run a year earlier as a backtest.

The job shuffles by match key (cancellations), then by product, then by
invoice for baskets.  Cleaned sales and the product table are pinned once
(:func:`ledgerlens.session.materialize`) and reused by every later step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_match, line_cents, map_values
from ledgerlens.operators.ordered import exact_quantiles, running_total
from ledgerlens.operators.relational import merge_single_rows
from ledgerlens.plans import retail
from ledgerlens.plans.retail import DEFAULT_PERIODS, Periods, in_period
from ledgerlens.session import materialize


@dataclass(frozen=True)
class Rules:
    """Thresholds of the classification and recommendation rules."""
    abc_a: str = "0.80"
    abc_b: str = "0.95"
    xyz_x: str = "0.5"
    xyz_y: str = "1"
    new_from: dt.date = dt.date(2024, 12, 1)
    stopped_by: dt.date = dt.date(2024, 11, 1)
    season_corr: float = 0.6
    season_min_orders: int = 6
    max_orders: int = 12
    max_customers: int = 10
    companion_min_joint: int = 5
    companion_min_confidence: float = 0.5
    companion_min_buyers: int = 3
    use_seasonality: bool = True
    use_companions: bool = True
    months: int = 12


DEFAULT_RULES = Rules()


def _dec(text: str) -> Column:
    return F.lit(Decimal(text))


# ---- ABC ---------------------------------------------------------------------------------

def abc_rank(items: DataFrame, value: str = "revenue_cents", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank products by ``value`` (exact decimal) descending, ties by code, and
    class them by the cumulative share including the product itself.

    Adds ``rank``, ``cum_cents``, ``total_cents``, ``n_items`` and ``abc``."""
    r = running_total(items, [F.col(value).desc(), F.col("stock_code").asc()], value=value, prefix="_")
    cum, total = F.col("_cum"), F.col("_key_total")
    a, b = _dec(rules.abc_a), _dec(rules.abc_b)
    share = F.try_divide(cum.cast("double"), total.cast("double"))
    positive = total > 0
    in_a = F.when(positive, cum <= a * total).otherwise(share <= float(rules.abc_a))
    in_b = F.when(positive, cum <= b * total).otherwise(share <= float(rules.abc_b))
    cls = F.when(in_a, F.lit("A")).when(in_b, F.lit("B")).otherwise(F.lit("C"))
    return (r.withColumn("abc", cls).withColumnRenamed("_pos", "rank").withColumnRenamed("_cum", "cum_cents")
            .withColumnRenamed("_key_total", "total_cents").withColumnRenamed("_key_rows", "n_items"))


def abc_classes(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """ABC class per product with revenue, share, rank and cumulative share
    (plus the internal exact columns used by later steps)."""
    ranked = abc_rank(retail.product_revenue(sales), rules=rules)
    return ranked.select(
        "stock_code", F.col("revenue_cents").cast("double").alias("revenue"),
        F.try_divide(F.col("revenue_cents").cast("double"), F.col("total_cents").cast("double")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
        F.try_divide(F.col("cum_cents").cast("double"), F.col("total_cents").cast("double")).alias("cum_share"),
        "abc", "revenue_cents", "n_items", "total_cents")


ABC_COLUMNS = ["stock_code", "revenue", "share", "rank", "cum_share", "abc"]


def abc_class_summary(abc: DataFrame) -> DataFrame:
    """Per class: items, revenue, shares and the three highest-revenue products.

    Classes are contiguous in rank order, so a class's first three products are
    those ranked below its first rank + 3; only that handful is collected."""
    per = abc.groupBy("abc").agg(
        F.count(F.lit(1)).alias("items"), F.sum("revenue_cents").alias("_rev"),
        F.max("n_items").alias("_n"), F.max("total_cents").alias("_total"), F.min("rank").alias("_start"))
    starts = per.select("abc", "_start")
    heads = (abc.join(F.broadcast(starts), "abc")  # at most one row per class
             .where(F.col("rank") < F.col("_start") + 3)
             .groupBy("abc").agg(F.sort_array(F.collect_list(F.struct("rank", "stock_code"))).alias("_top")))
    return per.join(heads, "abc").select(
        "abc", F.col("items").cast("long"), F.col("_rev").cast("double").alias("revenue"),
        F.try_divide(F.col("items").cast("double"), F.col("_n").cast("double")).alias("item_share"),
        F.try_divide(F.col("_rev").cast("double"), F.col("_total").cast("double")).alias("revenue_share"),
        F.transform("_top", lambda x: x["stock_code"]).alias("top_items"))


def pareto_curve(abc: DataFrame) -> DataFrame:
    return abc.select("rank", "stock_code",
                      (100.0 * F.col("rank") / F.col("n_items")).alias("item_pct"),
                      (100.0 * F.col("cum_share")).alias("revenue_pct"))


def with_prev_class(abc: DataFrame, prev_abc: DataFrame) -> DataFrame:
    prev = prev_abc.select("stock_code", F.col("abc").alias("prev_abc"),
                           F.col("revenue_cents").alias("prev_revenue_cents"))
    return (abc.join(prev, "stock_code", "left")
            .withColumn("prev_abc", F.coalesce("prev_abc", F.lit("not sold"))))


def abc_transitions(abc: DataFrame, prev_abc: DataFrame) -> DataFrame:
    """Last year's class against this year's for current products, with margins."""
    j = with_prev_class(abc, prev_abc)
    cube = j.cube("prev_abc", "abc").agg(F.count(F.lit(1)).alias("items"),
                                         F.grouping("prev_abc").alias("_gp"), F.grouping("abc").alias("_ga"))
    return cube.select(
        F.when(F.col("_gp") == 1, F.lit("All")).otherwise(F.col("prev_abc")).alias("prev_abc"),
        F.when(F.col("_ga") == 1, F.lit("All")).otherwise(F.col("abc")).alias("abc"),
        F.col("items").cast("long")).where(F.col("items") > 0)


def abc_net_of_returns(abc: DataFrame, returns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """ABC again on revenue minus all returns of the period (no matching)."""
    ret = returns.groupBy("stock_code").agg(
        F.sum(line_cents(F.abs(F.col("quantity")), F.col("price"))).alias("_ret"))
    items = (abc.select("stock_code", "revenue", "abc", "revenue_cents").join(ret, "stock_code", "left")
             .withColumn("net_cents", F.col("revenue_cents") - F.coalesce("_ret", F.lit(0))))
    net = abc_rank(items.select("stock_code", "net_cents", "revenue", F.col("abc").alias("_old")),
                   value="net_cents", rules=rules)
    return net.select("stock_code", "revenue", F.col("_old").alias("abc"),
                      F.col("net_cents").cast("double").alias("net_revenue"), F.col("abc").alias("abc_net"),
                      (F.col("_old") != F.col("abc")).alias("changed"))


# ---- XYZ ---------------------------------------------------------------------------------

def month_list(start: dt.date, months: int) -> Column:
    """The first days of ``months`` consecutive months from ``start``, as an array."""
    return F.sequence(F.lit(start).cast("date"), F.add_months(F.lit(start).cast("date"), months - 1),
                      F.expr("interval 1 month"))


def demand_grid(sales: DataFrame, start: dt.date, months: int = 12) -> DataFrame:
    """Units per product and month of the period, zeros filled (products x months)."""
    units = sales.groupBy("stock_code", "month").agg(F.sum("quantity").alias("units"))
    products = sales.select("stock_code").distinct()
    grid = products.withColumn("month", F.explode(month_list(start, months)))
    return (grid.join(units, ["stock_code", "month"], "left")
            .select("stock_code", "month", F.coalesce("units", F.lit(0)).cast("long").alias("units")))


def _cv_class(n: Column, s: Column, q: Column, x_bound: str, y_bound: str) -> tuple[Column, Column, Column, Column]:
    """Mean, population deviation, CV and class from count, sum and sum of squares.

    The class compares n*Q - S^2 with b^2 * S^2 in exact integers, so boundary
    cases (CV exactly 0.5 or 1) are never lost to rounding."""
    n_d, s_d, q_d = n.cast("decimal(38,0)"), s.cast("decimal(38,0)"), q.cast("decimal(38,0)")
    spread = n_d * q_d - s_d * s_d
    mean = s.cast("double") / n.cast("double")
    std = F.sqrt(F.greatest(spread.cast("double"), F.lit(0.0))) / n.cast("double")
    cv = F.try_divide(std, mean)
    xb, yb = Decimal(x_bound), Decimal(y_bound)
    sq = s_d * s_d
    cls = (F.when(s_d <= 0, F.lit(None).cast("string"))
           .when(spread <= F.lit(xb * xb) * sq, F.lit("X"))
           .when(spread <= F.lit(yb * yb) * sq, F.lit("Y")).otherwise(F.lit("Z")))
    return mean, std, cv, cls


def _square(units: str) -> Column:
    """Units squared, exact beyond 64 bits."""
    return F.col(units).cast("decimal(18,0)") * F.col(units).cast("decimal(18,0)")


def xyz_classes(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    per = grid.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("units").alias("_s"),
        F.sum(_square("units")).alias("_q"))
    mean, std, cv, cls = _cv_class(F.col("_n"), F.col("_s"), F.col("_q"), rules.xyz_x, rules.xyz_y)
    return per.select("stock_code", mean.alias("mean_units"), std.alias("std_units"), cv.alias("cv"),
                      cls.alias("xyz"))


def _class_from_cv(cv: Column, rules: Rules) -> Column:
    return (F.when(cv.isNull(), F.lit(None).cast("string"))
            .when(cv <= float(rules.xyz_x), "X").when(cv <= float(rules.xyz_y), "Y").otherwise("Z"))


def xyz_deseasonalized(grid: DataFrame, xyz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Divide each month by the shop index (month total / mean month total) and reclassify."""
    totals = grid.groupBy("month").agg(F.sum("units").cast("double").alias("_t"))
    whole = Window.partitionBy()  # over the twelve monthly totals only
    totals = totals.select(
        "month", (F.col("_t") / F.avg("_t").over(whole)).alias("_index"),
        F.try_divide(F.stddev_pop("_t").over(whole), F.avg("_t").over(whole)).alias("shop_cv"))
    # A month in which the product sold nothing stays 0 whatever the index (also
    # when the whole shop sold nothing and the index is 0).
    adj = grid.join(F.broadcast(totals), "month").withColumn(
        "_adj", F.when(F.col("units") == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("units").cast("double"), F.col("_index"))))
    per = adj.groupBy("stock_code").agg(
        F.try_divide(F.stddev_pop("_adj"), F.avg("_adj")).alias("cv_adj"), F.max("shop_cv").alias("shop_cv"))
    return (per.join(xyz.select("stock_code", "xyz"), "stock_code")
            .select("stock_code", "xyz", "cv_adj", _class_from_cv(F.col("cv_adj"), rules).alias("xyz_adj"),
                    (F.col("xyz") != _class_from_cv(F.col("cv_adj"), rules)).alias("changed"), "shop_cv"))


def lifecycle_flags(main: DataFrame, prev: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First and last selling month over both years; new and stopped flags."""
    both = main.select("stock_code", "month").unionByName(prev.select("stock_code", "month"))
    span = both.groupBy("stock_code").agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    products = main.select("stock_code").distinct()
    return (products.join(span, "stock_code")
            .select("stock_code", "first_month", "last_month",
                    (F.col("first_month") >= F.lit(rules.new_from)).alias("is_new"),
                    (F.col("last_month") <= F.lit(rules.stopped_by)).alias("is_stopped")))


def xyz_since_launch(grid: DataFrame, lifecycle: DataFrame, rules: Rules = DEFAULT_RULES,
                     min_months: int = 3) -> DataFrame:
    """CV of new products from their first selling month of the period on."""
    new = lifecycle.where(F.col("is_new")).select("stock_code")
    g = grid.join(new, "stock_code", "left_semi")
    first = g.where(F.col("units") > 0).groupBy("stock_code").agg(F.min("month").alias("_first"))
    series = g.join(first, "stock_code").where(F.col("month") >= F.col("_first"))
    per = series.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("units").alias("_s"), F.sum(_square("units")).alias("_q"))
    _, _, cv, cls = _cv_class(F.col("_n"), F.col("_s"), F.col("_q"), rules.xyz_x, rules.xyz_y)
    return per.select("stock_code", F.col("_n").cast("int").alias("months"), cv.alias("cv_launch"),
                      cls.alias("xyz_launch"), (F.col("_n") >= min_months).alias("enough_months"))


def seasonality_flags(grid: DataFrame, prev: DataFrame, main: DataFrame, main_start: dt.date,
                      prev_start: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Correlate this year's monthly units with last year's, month by month.

    Pearson's r from integer sums; null when either series is constant."""
    months = rules.months
    curr = grid.select("stock_code", F.months_between("month", F.lit(main_start)).cast("int").alias("_i"),
                       F.col("units").alias("_x"))
    prev_units = (prev.join(grid.select("stock_code").distinct(), "stock_code", "left_semi")
                  .groupBy("stock_code", "month").agg(F.sum("quantity").alias("_y"))
                  .select("stock_code", F.months_between("month", F.lit(prev_start)).cast("int").alias("_i"), "_y"))
    pairs = curr.join(prev_units, ["stock_code", "_i"], "left").fillna({"_y": 0})
    d = lambda c: F.col(c).cast("decimal(38,0)")
    sums = pairs.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_x").alias("sx"), F.sum("_y").alias("sy"),
        F.sum(_square("_x")).alias("sxx"), F.sum(_square("_y")).alias("syy"),
        F.sum(F.col("_x").cast("decimal(19,0)") * F.col("_y").cast("decimal(18,0)")).alias("sxy"))
    vx = d("n") * d("sxx") - d("sx") * d("sx")
    vy = d("n") * d("syy") - d("sy") * d("sy")
    cov = d("n") * d("sxy") - d("sx") * d("sy")
    corr = F.when((vx > 0) & (vy > 0), cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))
    orders = lambda df, name: df.groupBy("stock_code").agg(F.count_distinct("invoice").alias(name))
    out = (sums.select("stock_code", corr.alias("corr"))
           .join(orders(prev, "orders_prev"), "stock_code", "left")
           .join(orders(main, "orders_curr"), "stock_code", "left")
           .fillna({"orders_prev": 0, "orders_curr": 0}))
    seasonal = F.coalesce((F.col("corr") >= rules.season_corr) & (F.col("orders_prev") >= rules.season_min_orders)
                          & (F.col("orders_curr") >= rules.season_min_orders), F.lit(False))
    return out.select("stock_code", "corr", F.col("orders_prev").cast("long"), F.col("orders_curr").cast("long"),
                      seasonal.alias("seasonal"))


def volatility_reasons(xyz: DataFrame, lifecycle: DataFrame, seasonality: DataFrame, abc: DataFrame) -> DataFrame:
    """Why Z products vary: new, stopped, seasonal, else unexplained."""
    j = (abc.select("stock_code", "revenue_cents").join(xyz.select("stock_code", "xyz"), "stock_code", "left")
         .join(lifecycle.select("stock_code", "is_new", "is_stopped"), "stock_code", "left")
         .join(seasonality.select("stock_code", "seasonal"), "stock_code", "left"))
    reason = F.when(F.col("xyz") == "Z", first_match(
        [(F.col("is_new"), "new"), (F.col("is_stopped"), "stopped"), (F.col("seasonal"), "seasonal")],
        "unexplained"))
    per = j.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("items"),
                                                F.sum("revenue_cents").alias("_rev"))
    tiny = Window.partitionBy()  # at most five reason rows
    out = per.select("reason", "items", "_rev",
                     F.sum(F.when(F.col("reason").isNotNull(), F.col("items"))).over(tiny).alias("_z"),
                     F.sum("_rev").over(tiny).alias("_total"))
    return out.where(F.col("reason").isNotNull()).select(
        "reason", F.col("items").cast("long"), F.col("_rev").cast("double").alias("revenue"),
        F.try_divide(F.col("items").cast("double"), F.col("_z").cast("double")).alias("item_share"),
        F.try_divide(F.col("_rev").cast("double"), F.col("_total").cast("double")).alias("revenue_share"))


# ---- product features ------------------------------------------------------------------------

def item_features(sales: DataFrame, abc: DataFrame, xyz: DataFrame) -> DataFrame:
    """Reach and value of every product, with its classes.

    Lines are combined per product and order first, so orders are counted, not
    compared; customers are the only distinct count left and have a pass of their own
    over two columns.  No row is copied for a distinct count."""
    orders = sales.groupBy("stock_code", "invoice").agg(
        F.sum(line_cents("quantity", "price")).alias("_cents"), F.sum("quantity").alias("_units"),
        F.max(F.col("customer_id").isNull()).alias("_anonymous"),
        F.collect_set(F.when(F.col("quantity") > 0, F.col("month"))).alias("_months"))
    per = orders.groupBy("stock_code").agg(
        F.sum("_cents").alias("_rev"), F.sum("_units").cast("long").alias("units"), F.count("invoice").alias("orders"),
        F.count_if(F.col("_anonymous") & F.col("invoice").isNotNull()).alias("anonymous_orders"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_months")))).alias("active_months"))  # the period's months at most
    buyers = sales.groupBy("stock_code").agg(F.count_distinct("customer_id").alias("known_customers"))
    per = per.join(buyers, "stock_code")
    return (per.join(abc.select("stock_code", "abc"), "stock_code", "left")
            .join(xyz.select("stock_code", "xyz"), "stock_code", "left")
            .select("stock_code", F.col("_rev").cast("double").alias("revenue"), "units",
                    F.col("orders").cast("long"), F.col("known_customers").cast("long"),
                    F.col("anonymous_orders").cast("long"), F.col("active_months").cast("int"),
                    F.try_divide(F.col("_rev").cast("double"), F.col("units").cast("double")).alias("avg_price"),
                    "abc", "xyz", F.concat("abc", "xyz").alias("grp")))


def abc_xyz_matrix(features: DataFrame, sales: DataFrame) -> DataFrame:
    """Per ABC+XYZ group: size, revenue, shares, reach and median activity and price."""
    per = features.groupBy("grp").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("revenue").cast("decimal(20,2)")).alias("_rev"),
        F.sum("units").cast("long").alias("units"))
    tiny = Window.partitionBy()  # at most nine group rows
    per = per.select("*", F.sum("items").over(tiny).alias("_n"), F.sum("_rev").over(tiny).alias("_total"))
    reach = (sales.join(features.select("stock_code", "grp"), "stock_code")
             .groupBy("grp").agg(F.count_distinct("invoice").alias("orders"),
                                 F.count_distinct("customer_id").alias("customers")))
    med = lambda c, name: (exact_quantiles(features.where(F.col("grp").isNotNull()), c, [0.5], keys=["grp"])
                           .select("grp", F.col("q").alias(name)))
    return (per.join(reach, "grp", "left").join(med("active_months", "median_active_months"), "grp", "left")
            .join(med("avg_price", "median_avg_price"), "grp", "left")
            .select("grp", F.col("items").cast("long"), F.col("_rev").cast("double").alias("revenue"),
                    F.try_divide(F.col("items").cast("double"), F.col("_n").cast("double")).alias("item_share"),
                    F.try_divide(F.col("_rev").cast("double"), F.col("_total").cast("double")).alias("revenue_share"),
                    "units", F.col("orders").cast("long"), F.col("customers").cast("long"),
                    "median_active_months", "median_avg_price"))


def customer_dependence(sales: DataFrame, share: float = 0.5) -> DataFrame:
    """Share of each product's revenue from its largest known customer."""
    cents = line_cents("quantity", "price")
    per_cust = (sales.where(F.col("customer_id").isNotNull())
                .groupBy("stock_code", "customer_id").agg(F.sum(cents).alias("_c")))
    top = per_cust.groupBy("stock_code").agg(
        F.max(F.struct(F.col("_c"), (-F.col("customer_id")).alias("_neg"))).alias("_t"))
    totals = sales.groupBy("stock_code").agg(
        F.sum(cents).alias("_rev"), F.sum(F.when(F.col("customer_id").isNull(), cents)).alias("_anon"),
        F.count_if(F.col("customer_id").isNotNull()).alias("_known"))
    j = totals.join(top, "stock_code", "left")
    top_share = F.coalesce(F.try_divide(F.col("_t._c").cast("double"), F.col("_rev").cast("double")), F.lit(0.0))
    return j.select(
        "stock_code", (-F.col("_t._neg")).alias("top_customer"), top_share.alias("top_share"),
        (top_share >= share).alias("dependent"), (F.col("_known") == 0).alias("no_known_customer"),
        F.coalesce(F.try_divide(F.col("_anon").cast("double"), F.col("_rev").cast("double")), F.lit(0.0))
        .alias("unknown_share"))


def dependence_by_class(dependence: DataFrame, abc: DataFrame) -> DataFrame:
    """How much of each ABC class hangs on single customers."""
    j = dependence.join(abc.select("stock_code", "abc", "revenue_cents", "total_cents"), "stock_code")
    dependent = F.sum(F.when(F.col("dependent"), F.col("revenue_cents"))).cast("double")
    return j.groupBy("abc").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("dependent").alias("dependent_items"),
        F.coalesce(F.try_divide(dependent, F.max("total_cents").cast("double")), F.lit(0.0)).alias("dependent_revenue_share"),
        F.count_distinct(F.when(F.col("dependent"), F.col("top_customer"))).alias("top_customers"),
        F.count_if("no_known_customer").alias("no_known_items"),
        # Half of an amount is exactly 0.5 of it in binary too.
        F.count_if(F.col("unknown_share") > 0.5).alias("mostly_unknown_items"))


def purchases_beside(sales: DataFrame, abc: DataFrame, of: str = "C", beside: str = "A") -> DataFrame:
    """Purchases (invoice and product) of one class, and how many were made in an
    order that also holds a product of the other."""
    bought = sales.select("invoice", "stock_code").distinct().join(
        abc.where(F.col("abc").isin(of, beside)).select("stock_code", "abc"), "stock_code")
    orders = bought.groupBy("invoice").agg(F.count_if(F.col("abc") == of).alias("_of"), F.count_if(F.col("abc") == beside).alias("_beside"))
    total = orders.agg(F.coalesce(F.sum("_of"), F.lit(0)).alias("_all"),
                       F.coalesce(F.sum(F.when(F.col("_beside") > 0, F.col("_of"))), F.lit(0)).alias("_with"))
    return total.select(F.col("_all").alias(f"{of.lower()}_purchases"), F.col("_with").alias(f"with_{beside.lower()}"),
                        F.try_divide(F.col("_with").cast("double"), F.col("_all").cast("double")).alias("share"))


def basket_affinity(sales: DataFrame, abc: DataFrame, left: str = "C", right: str = "A") -> DataFrame:
    """Joint orders, buyers, confidence and lift for (left-class, right-class) product pairs.

    An order counts for each of its known customers, and as anonymous when it
    has none.  Only left x right pairs inside an invoice are formed.  The left side
    is checkpointed with its customers, so the pairs need a single join on invoice,
    which adaptive execution can split where an invoice is very large.
    """
    lines = sales.select("invoice", "stock_code", "customer_id")
    orders = lines.groupBy("invoice").agg(F.collect_set("customer_id").alias("_customers"))
    per_item = lines.select("invoice", "stock_code").distinct().join(abc.select("stock_code", "abc"), "stock_code")
    lhs = per_item.where(F.col("abc") == left).select("invoice", "stock_code")
    rhs = per_item.where(F.col("abc") == right).select("invoice", F.col("stock_code").alias("partner"))
    # One row per customer of the order; the first stands for the order itself.
    owned = materialize(lhs.join(orders, "invoice").select("invoice", "stock_code", F.posexplode_outer("_customers").alias("_nth", "_cust")))
    pairs = owned.join(rhs, "invoice")
    joint = pairs.groupBy("stock_code", "partner").agg(
        F.count_if(F.coalesce("_nth", F.lit(0)) == 0).alias("joint_orders"), F.count_distinct("_cust").alias("known_customers"),
        F.count_if(F.col("_cust").isNull()).alias("anonymous_orders"))
    c_orders = lhs.groupBy("stock_code").agg(F.count(F.lit(1)).alias("c_orders"))
    a_orders = rhs.groupBy("partner").agg(F.count(F.lit(1)).alias("_a_orders"))
    n_orders = orders.count()
    conf = F.col("joint_orders") / F.col("c_orders")
    a_share = F.col("_a_orders") / F.lit(n_orders)
    return (joint.join(c_orders, "stock_code").join(a_orders, "partner")
            .select("stock_code", "partner", F.col("joint_orders").cast("long"), F.col("known_customers").cast("long"),
                    F.col("anonymous_orders").cast("long"), F.col("c_orders").cast("long"),
                    conf.alias("confidence"), F.try_divide(conf, a_share).alias("lift")))


def companion_items(affinity: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Best strong partner per left product: highest confidence, most joint orders, smallest code."""
    kept = affinity.where((F.col("joint_orders") >= rules.companion_min_joint)
                          & (F.col("confidence") >= rules.companion_min_confidence)
                          & (F.col("known_customers") + F.col("anonymous_orders") >= rules.companion_min_buyers))
    best = kept.groupBy("stock_code").agg(F.min(F.struct(
        (-F.col("confidence")).alias("nc"), (-F.col("joint_orders")).alias("nj"), F.col("partner").alias("p"),
        F.col("confidence").alias("c"), F.col("joint_orders").alias("j"), F.col("lift").alias("l"))).alias("b"))
    return best.select("stock_code", F.col("b.p").alias("partner"), F.col("b.j").alias("joint_orders"),
                       F.col("b.c").alias("confidence"), F.col("b.l").alias("lift"))


def recommendation(rules: Rules = DEFAULT_RULES) -> Column:
    """First rule that holds gives the label."""
    weak = ((F.col("grp") == "CZ") & (F.col("orders") <= rules.max_orders)
            & (F.col("known_customers") + F.col("anonymous_orders") <= rules.max_customers))
    return first_match([
        (F.col("is_new"), "watch"),
        (F.col("seasonal"), "keep_seasonal"),
        (F.col("is_stopped") & (F.col("abc") == "C"), "check_status"),
        (F.col("is_stopped") & F.col("abc").isin("A", "B"), "check_stock"),
        (weak & F.col("has_companion"), "manual_review"),
        (weak, "delist"),
    ], "keep")


# ---- the whole job ------------------------------------------------------------------------------

class AssortmentJob:
    """All steps of one assortment decision, sharing their intermediates.

    ``lines`` are raw invoice lines.  Matching runs once over the whole history;
    each period is cleaned with the decision cutoff; heavy shared results are
    pinned so later steps do not recompute them.
    """

    def __init__(self, lines: DataFrame, periods: Periods = DEFAULT_PERIODS, rules: Rules = DEFAULT_RULES,
                 matches: DataFrame | None = None, norm: DataFrame | None = None):
        self.lines = lines
        self.periods = periods
        self.rules = rules
        self._norm = norm
        self._matches = matches

    @cached_property
    def norm(self) -> DataFrame:
        return self._norm if self._norm is not None else retail.normalized_lines(self.lines)

    @cached_property
    def matches(self) -> DataFrame:
        return self._matches if self._matches is not None else materialize(retail.all_matches(self.norm))

    def clean(self, start, end, cutoff) -> DataFrame:
        return retail.clean_sales(self.norm, self.matches, start, end, cutoff)

    @cached_property
    def main_sales(self) -> DataFrame:
        p = self.periods
        return materialize(self.clean(p.main_start, p.main_end, p.cutoff))

    @cached_property
    def prev_sales(self) -> DataFrame:
        p = self.periods
        return materialize(self.clean(p.prev_start, p.prev_end, p.cutoff))

    @cached_property
    def abc(self) -> DataFrame:
        return materialize(abc_classes(self.main_sales, self.rules))

    @cached_property
    def prev_abc(self) -> DataFrame:
        return abc_classes(self.prev_sales, self.rules)

    @cached_property
    def grid(self) -> DataFrame:
        return demand_grid(self.main_sales, self.periods.main_start, self.rules.months)

    @cached_property
    def xyz(self) -> DataFrame:
        return xyz_classes(self.grid, self.rules)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return lifecycle_flags(self.main_sales, self.prev_sales, self.rules)

    @cached_property
    def seasonality(self) -> DataFrame:
        return seasonality_flags(self.grid, self.prev_sales, self.main_sales, self.periods.main_start,
                                 self.periods.prev_start, self.rules)

    @cached_property
    def features(self) -> DataFrame:
        return item_features(self.main_sales, self.abc, self.xyz)

    @cached_property
    def affinity(self) -> DataFrame:
        return basket_affinity(self.main_sales, self.abc)

    @cached_property
    def companions(self) -> DataFrame:
        return companion_items(self.affinity, self.rules)

    @cached_property
    def names(self) -> DataFrame:
        both = self.prev_sales.unionByName(self.main_sales)
        return retail.canonical_names(both)

    @cached_property
    def product_table(self) -> DataFrame:
        """Features, flags and the recommendation of every product of the main period."""
        r = self.rules
        t = (self.features.join(self.lifecycle.select("stock_code", "first_month", "last_month", "is_new",
                                                      "is_stopped"), "stock_code", "left"))
        if r.use_seasonality:
            t = t.join(self.seasonality.select("stock_code", "corr", "seasonal"), "stock_code", "left")
        else:
            t = t.withColumn("corr", F.lit(None).cast("double")).withColumn("seasonal", F.lit(False))
        if r.use_companions:
            t = t.join(self.companions.select("stock_code", F.col("partner").alias("companion")),
                       "stock_code", "left")
        else:
            t = t.withColumn("companion", F.lit(None).cast("string"))
        t = (t.withColumn("seasonal", F.coalesce("seasonal", F.lit(False)))
             .withColumn("has_companion", F.col("companion").isNotNull())
             .withColumn("recommendation", recommendation(r)))
        return materialize(t.join(self.names, "stock_code", "left"))

    def review(self) -> DataFrame:
        return self.product_table.select(
            "stock_code", "description", "abc", "xyz", "revenue", "orders", "is_new", "is_stopped", "seasonal",
            "has_companion", "recommendation")

    def export_review(self, path: str) -> str:
        """Write the product table as UTF-8 CSV with a header and return the path."""
        (self.review().write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path))
        return path


# ---- decisions and their checks -----------------------------------------------------------

LEAVING = ["delist", "check_status"]


def review_list(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Products to delist or check, smallest revenue first, and how many weak-looking
    products the customer limit alone keeps off the list."""
    near = ((F.col("grp") == "CZ") & (F.col("orders") <= rules.max_orders)
            & (F.col("known_customers") + F.col("anonymous_orders") > rules.max_customers))
    flagged = products.select("stock_code", "description", "recommendation", "revenue", "orders",
                              F.col("recommendation").isin(*LEAVING).alias("_listed"), near.alias("_near"))
    ranked = running_total(flagged, [F.col("_listed").desc(), F.col("revenue").asc(), F.col("stock_code").asc()],
                           value=F.col("_near").cast("long"), prefix="_")
    # Listed rows come first, so the near-miss count is the total minus any seen before them.
    return ranked.where(F.col("_listed")).select(
        F.col("_pos").cast("int").alias("position"), "stock_code", "description", "recommendation", "revenue",
        "orders", F.col("_key_total").cast("long").alias("limit_excluded"))


def threshold_scenarios() -> list[dict]:
    """Seventeen one-setting changes to the base rules, in order."""
    out = []
    for orders, customers in [(6, 5), (12, 10), (24, 15), (36, 25)]:
        out.append({"max_orders": orders, "max_customers": customers})
    for stopped in ["2024-08-01", "2024-09-01", "2024-11-01", "2025-01-01", "2025-02-01"]:
        out.append({"stopped_by": dt.date.fromisoformat(stopped)})
    for corr in [0.4, 0.5, 0.6, 0.7, 0.8]:
        out.append({"season_corr": corr})
    for new in ["2024-09-01", "2024-12-01", "2025-03-01"]:
        out.append({"new_from": dt.date.fromisoformat(new)})
    return out


def threshold_sweep(products: DataFrame, base: Rules = DEFAULT_RULES,
                    scenarios: list[dict] | None = None) -> DataFrame:
    """Candidates (delist or check_status) under each scenario, in one pass:
    every scenario is a column evaluated on the product table, then stacked."""
    scenarios = scenarios if scenarios is not None else threshold_scenarios()
    cents = F.col("revenue").cast("decimal(20,2)")
    cols = []
    for i, change in enumerate(scenarios, start=1):
        r = replace(base, **change)
        seasonal = F.coalesce((F.col("corr") >= r.season_corr)
                              & (F.col("_op") >= r.season_min_orders) & (F.col("_oc") >= r.season_min_orders),
                              F.lit(False)) if base.use_seasonality else F.lit(False)
        t = (F.struct(
            (F.col("first_month") >= F.lit(r.new_from)).alias("is_new"),
            seasonal.alias("seasonal"),
            (F.col("last_month") <= F.lit(r.stopped_by)).alias("is_stopped")))
        rec = first_match([
            (t["is_new"], "watch"), (t["seasonal"], "keep_seasonal"),
            (t["is_stopped"] & (F.col("abc") == "C"), "check_status"),
            (t["is_stopped"] & F.col("abc").isin("A", "B"), "check_stock"),
            (((F.col("grp") == "CZ") & (F.col("orders") <= r.max_orders)
              & (F.col("known_customers") + F.col("anonymous_orders") <= r.max_customers)
              & F.col("has_companion")), "manual_review"),
            (((F.col("grp") == "CZ") & (F.col("orders") <= r.max_orders)
              & (F.col("known_customers") + F.col("anonymous_orders") <= r.max_customers)), "delist"),
        ], "keep")
        cols.append(F.struct(F.lit(i).alias("scenario_no"), rec.alias("rec")))
    stacked = products.select(cents.alias("_cents"), F.col("recommendation").isin(*LEAVING).alias("_base"),
                              F.explode(F.array(*cols)).alias("s"))
    agg = stacked.groupBy(F.col("s.scenario_no").alias("scenario_no")).agg(
        F.count(F.lit(1)).alias("_products"), F.sum("_cents").alias("_total"),
        F.count_if(F.col("s.rec").isin(*LEAVING)).alias("candidates"),
        F.sum(F.when(F.col("s.rec").isin(*LEAVING), F.col("_cents"))).alias("_cand_rev"),
        F.count_if(F.col("s.rec").isin(*LEAVING) & F.col("_base")).alias("overlap"),
        F.count_if(F.col("s.rec") == "check_status").alias("check_status"))
    return agg.select(
        F.col("scenario_no").cast("int"), F.col("candidates").cast("long"),
        F.try_divide(100.0 * F.col("candidates"), F.col("_products").cast("double")).alias("item_pct"),
        F.coalesce(F.try_divide(100.0 * F.col("_cand_rev").cast("double"), F.col("_total").cast("double")),
                   F.lit(0.0)).alias("revenue_pct"),
        F.col("overlap").cast("long"), F.col("check_status").cast("long"))


def with_order_counts(products: DataFrame, seasonality: DataFrame) -> DataFrame:
    return products.join(seasonality.select("stock_code", F.col("orders_prev").alias("_op"),
                                            F.col("orders_curr").alias("_oc")), "stock_code", "left")


def product_families(products: DataFrame, prefix: int = 5) -> DataFrame:
    """Families of variants sharing a code prefix: which leave, and which leavers keep a staying sibling."""
    fam = products.select(F.substring("stock_code", 1, prefix).alias("family"),
                          F.col("recommendation").isin(*LEAVING).alias("_leave"),
                          (~F.col("recommendation").isin(*(LEAVING + ["check_stock"]))).alias("_stay"))
    per = fam.groupBy("family").agg(F.count(F.lit(1)).alias("variants"), F.count_if("_leave").alias("leaving"),
                                    F.count_if("_stay").alias("staying"))
    return per.where(F.col("variants") >= 2).select(
        "family", F.col("variants").cast("long"), F.col("leaving").cast("long"), F.col("staying").cast("long"),
        (F.col("leaving") == F.col("variants")).alias("family_leaves"),
        F.when(F.col("staying") > 0, F.col("leaving")).otherwise(0).cast("long").alias("leavers_with_sibling"))


def family_comparison(products: DataFrame, prefix: int = 5) -> DataFrame:
    """Products sold in several variants against single products: number, revenue and how many leave."""
    per = products.groupBy(F.substring("stock_code", 1, prefix).alias("family")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("revenue").cast("decimal(20,2)")).alias("_rev"),
        F.count_if(F.col("recommendation").isin(*LEAVING)).alias("_leaving"))
    both = per.groupBy((F.col("_n") >= 2).alias("in_family")).agg(
        F.sum("_n").alias("items"), F.sum("_rev").cast("double").alias("_rev"), F.sum("_leaving").alias("leaving_items"))
    tiny = Window.partitionBy()  # at most two rows
    return both.select(
        "in_family", "items", (F.col("items") / F.sum("items").over(tiny)).alias("item_share"),
        F.try_divide(F.col("_rev"), F.sum("_rev").over(tiny)).alias("revenue_share"), "leaving_items",
        (F.col("leaving_items") / F.col("items")).alias("leaving_share"))


def unproven_seasonality(products: DataFrame, seasonality: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Products about to leave that repeat last year's pattern, but with too few orders to prove it."""
    return (products.where(F.col("recommendation").isin(*LEAVING)).select("stock_code", "recommendation", "revenue")
            .join(seasonality.where(F.col("corr") >= rules.season_corr), "stock_code")
            .select("stock_code", "recommendation", "revenue", "corr", "orders_prev", "orders_curr"))


def delisting_effect(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Items, revenue and order reach per recommendation, with an 'All' row."""
    p = products.select("stock_code", "recommendation", F.col("revenue").cast("decimal(20,2)").alias("_cents"),
                        "is_new", "seasonal", "is_stopped")
    per = p.rollup("recommendation").agg(
        F.grouping("recommendation").alias("_all"), F.count(F.lit(1)).alias("items"), F.sum("_cents").alias("_rev"),
        F.count_if("is_new").alias("new_items"), F.count_if("seasonal").alias("seasonal_items"),
        F.count_if("is_stopped").alias("stopped_items"))
    lines = sales.select("invoice", "stock_code").join(p.select("stock_code", "recommendation"), "stock_code", "left")
    reach = lines.groupBy("recommendation").agg(F.count_distinct("invoice").alias("_orders")) \
        .where(F.col("recommendation").isNotNull())
    all_orders = sales.agg(F.count_distinct("invoice").alias("_orders"))
    reach = reach.select(F.col("recommendation").alias("_rec"), "_orders", F.lit(0).alias("_k")).unionByName(
        all_orders.select(F.lit(None).cast("string").alias("_rec"), "_orders", F.lit(1).alias("_k")))
    # One row per recommendation plus the total on both sides.
    j = per.join(reach, per["recommendation"].eqNullSafe(reach["_rec"]) & (per["_all"] == reach["_k"]), "left")
    tiny = Window.partitionBy()
    j = j.select("*", F.max(F.when(F.col("_all") == 1, F.col("_rev"))).over(tiny).alias("_total"),
                 F.max(F.when(F.col("_all") == 1, F.col("_orders"))).over(tiny).alias("_all_orders"))
    return j.select(
        F.when(F.col("_all") == 1, F.lit("All")).otherwise(F.col("recommendation")).alias("recommendation"),
        F.col("items").cast("long"), F.col("_rev").cast("double").alias("revenue"),
        F.try_divide(F.col("_rev").cast("double"), F.col("_total").cast("double")).alias("revenue_share"),
        F.try_divide(F.col("_orders").cast("double"), F.col("_all_orders").cast("double")).alias("orders_share"),
        F.col("new_items").cast("long"), F.col("seasonal_items").cast("long"), F.col("stopped_items").cast("long"))


def holdout_check(products: DataFrame, holdout: DataFrame) -> DataFrame:
    """Per recommendation: products sold again after the decision, and their share of all holdout revenue."""
    hold = retail.product_revenue(holdout)
    j = products.select("stock_code", "recommendation").join(hold, "stock_code", "left")
    per = j.groupBy("recommendation").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("revenue_cents") > 0).alias("sold_again"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("_rev"))
    total = hold.agg(F.sum("revenue_cents").alias("_all"))
    both = per.unionByName(total.select(F.lit(None).cast("string").alias("recommendation"),
                                        F.lit(None).cast("long").alias("items"),
                                        F.lit(None).cast("long").alias("sold_again"),
                                        F.col("_all").alias("_rev")), allowMissingColumns=False)
    tiny = Window.partitionBy()  # one row per recommendation plus the holdout total
    marked = both.withColumn("_is_total", F.col("items").isNull())
    out = marked.select("*", F.max(F.when(F.col("_is_total"), F.col("_rev"))).over(tiny).alias("_total"))
    return out.where(~F.col("_is_total")).select(
        "recommendation", F.col("items").cast("long"), F.col("sold_again").cast("long"),
        F.col("_rev").cast("double").alias("holdout_revenue"),
        F.try_divide(F.col("_rev").cast("double"), F.col("_total").cast("double")).alias("holdout_share"))


def former_hits(products: DataFrame, prev_abc: DataFrame, prev_sales: DataFrame) -> DataFrame:
    """Stopped C products ('check_status') by last year's class."""
    prev_rev = retail.product_revenue(prev_sales).withColumnRenamed("revenue_cents", "_prev")
    p = (products.where(F.col("recommendation") == "check_status")
         .select("stock_code", F.col("revenue").cast("decimal(20,2)").alias("_main"))
         .join(prev_abc.select("stock_code", F.col("abc").alias("prev_abc")), "stock_code", "left")
         .join(prev_rev, "stock_code", "left")
         .withColumn("prev_abc", F.coalesce("prev_abc", F.lit("not sold"))))
    return p.groupBy("prev_abc").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.coalesce(F.sum("_prev"), F.lit(0)).cast("double").alias("prev_revenue"),
        F.coalesce(F.sum("_main"), F.lit(0)).cast("double").alias("main_revenue"))


def lost_revenue_estimate(products: DataFrame, main: DataFrame, prev: DataFrame,
                          periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Revenue at risk from stopped A/B products in the second half of the main year."""
    start = periods.main_start
    h2 = dt.date(start.year + (start.month + 5 - 1) // 12, (start.month + 5) % 12 + 1, 1)
    prev_h2 = dt.date(h2.year - 1, h2.month, 1)
    tag = products.select(
        "stock_code",
        (F.col("recommendation") == "check_stock").alias("_stopped"),
        ((F.col("recommendation") == "keep") & F.col("abc").isin("A", "B")).alias("_plain"))
    cents = line_cents("quantity", "price")
    m = main.select("stock_code", "month", cents.alias("_c"), F.lit(True).alias("_main"))
    pv = prev.select("stock_code", "month", cents.alias("_c"), F.lit(False).alias("_main"))
    lines = m.unionByName(pv).join(tag, "stock_code")
    h1_cond = F.col("_main") & (F.col("month") < F.lit(h2))
    h2_cond = F.col("_main") & (F.col("month") >= F.lit(h2))
    prev_cond = ~F.col("_main") & (F.col("month") >= F.lit(prev_h2))
    agg = lines.agg(
        F.sum(F.when(F.col("_stopped") & prev_cond, F.col("_c"))).alias("_last_year"),
        F.sum(F.when(F.col("_stopped") & h1_cond, F.col("_c"))).alias("_h1"),
        F.sum(F.when(F.col("_plain") & h1_cond, F.col("_c"))).alias("_plain_h1"),
        F.sum(F.when(F.col("_plain") & h2_cond, F.col("_c"))).alias("_plain_h2"))
    items = products.agg(F.count_if(F.col("recommendation") == "check_stock").alias("items"))
    growth = F.try_divide(F.col("_plain_h2").cast("double"), F.col("_plain_h1").cast("double"))
    h1 = F.coalesce(F.col("_h1"), F.lit(0)).cast("double")
    out = agg.select(
        F.coalesce(F.col("_last_year"), F.lit(0)).cast("double").alias("same_period_last_year"),
        h1.alias("h1_revenue"), growth.alias("growth"), (h1 * growth).alias("growth_estimate"))
    return merge_single_rows(items, out).select(F.col("items").cast("long"), "same_period_last_year",
                                               "h1_revenue", "growth", "growth_estimate")


EXPOSURE_BANDS = [(1, "(0, 5%]", "0.05"), (2, "(5, 20%]", "0.20"), (3, "(20, 50%]", "0.50"),
                  (4, "(50, 100%]", "1.00")]


def customer_exposure(sales: DataFrame, products: DataFrame, label: str = "delist") -> DataFrame:
    """Known customers by the share of their spend on products proposed for delisting."""
    listed = products.where(F.col("recommendation") == label).select("stock_code", F.lit(True).alias("_listed"))
    cents = line_cents("quantity", "price")
    per = (sales.where(F.col("customer_id").isNotNull()).join(listed, "stock_code", "left")
           .groupBy("customer_id").agg(F.sum(cents).alias("_rev"),
                                       F.coalesce(F.sum(F.when(F.col("_listed"), cents)), F.lit(0)).alias("_exp")))
    band = None
    for no, _, bound in EXPOSURE_BANDS:
        cond = F.col("_exp") * 100 <= F.col("_rev") * int(100 * Decimal(bound))
        band = F.when(cond, F.lit(no)) if band is None else band.when(cond, F.lit(no))
    banded = per.where((F.col("_exp") > 0) & (F.col("_rev") > 0)).withColumn("band_no", band)
    counts = banded.groupBy("band_no").agg(F.count(F.lit(1)).alias("customers"), F.sum("_rev").alias("_r"),
                                           F.sum("_exp").alias("_e"))
    spark = sales.sparkSession
    bands = spark.createDataFrame([(no, name) for no, name, _ in EXPOSURE_BANDS], "band_no int, band string")
    return (bands.join(counts, "band_no", "left")
            .select("band_no", "band", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    F.coalesce("_r", F.lit(0)).cast("double").alias("revenue"),
                    F.coalesce("_e", F.lit(0)).cast("double").alias("exposed_revenue")))


def monthly_item_report(main: DataFrame, prev: DataFrame, abc: DataFrame, xyz: DataFrame) -> DataFrame:
    """Revenue and units per period, month and product with the current classes."""
    cents = line_cents("quantity", "price")
    both = (main.select(F.lit("main").alias("period"), "month", "stock_code", "quantity", cents.alias("_c"))
            .unionByName(prev.select(F.lit("prev").alias("period"), "month", "stock_code", "quantity",
                                     cents.alias("_c"))))
    per = both.groupBy("period", "month", "stock_code").agg(F.sum("_c").alias("_rev"),
                                                            F.sum("quantity").cast("long").alias("units"))
    classes = abc.select("stock_code", "abc").join(xyz.select("stock_code", "xyz"), "stock_code", "left")
    label = "not in main period"
    return (per.join(classes, "stock_code", "left")
            .select("period", "month", "stock_code", F.col("_rev").cast("double").alias("revenue"), "units",
                    F.coalesce("abc", F.lit(label)).alias("abc"),
                    F.when(F.col("abc").isNull(), F.lit(label)).otherwise(F.col("xyz")).alias("xyz")))


def item_report(job: AssortmentJob) -> DataFrame:
    """Wide per-product export for dashboards."""
    t = job.product_table
    abc = job.abc.select("stock_code", "share", "rank", "cum_share", "n_items")
    dep = customer_dependence(job.main_sales).select("stock_code", "top_share", "dependent", "unknown_share")
    xyz = job.xyz.select("stock_code", "cv")
    labels = {"watch": "Watch: new product", "keep_seasonal": "Keep: seasonal", "check_status": "Check status",
              "check_stock": "Check stock", "manual_review": "Manual review", "delist": "Delist", "keep": "Keep"}
    return (t.join(abc, "stock_code", "left").join(dep, "stock_code", "left").join(xyz, "stock_code", "left")
            .select("stock_code", "description", "abc", "xyz", "grp", "revenue", "share", "rank", "cum_share",
                    (100.0 * F.col("rank") / F.col("n_items")).alias("item_pct"), "units", "orders",
                    "known_customers", "anonymous_orders", "active_months", "avg_price", "cv", "first_month",
                    "last_month", "is_new", "is_stopped", "corr", "seasonal", "companion", "has_companion",
                    "top_share", "dependent", "unknown_share", "recommendation",
                    map_values("recommendation", labels).alias("recommendation_label")))


def duplicate_sensitivity(job: AssortmentJob, overlap_days: int = 9) -> DataFrame:
    """Treat exact repeats outside the known file overlap (the first ``overlap_days``
    of the main period) as real repeat sales: restore one extra copy of each,
    pass them through the other cleaning rules, reclassify and count changes."""
    p = job.periods
    overlap_end = p.main_start + dt.timedelta(days=overlap_days)
    period = retail.upper_codes(job.lines.select(*retail.LINE_COLUMNS)).where(in_period(p.main_start, p.main_end))
    surplus = (period.groupBy(*retail.LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
               .where((F.col("_copies") > 1) & ~in_period(p.main_start, overlap_end)).drop("_copies"))
    restored = retail.clean_sales(surplus, job.matches, p.main_start, p.main_end, p.cutoff)
    with_restored = job.main_sales.unionByName(restored)
    abc2 = abc_classes(with_restored, job.rules).select("stock_code", F.col("abc").alias("abc2"))
    xyz2 = xyz_classes(demand_grid(with_restored, p.main_start, job.rules.months), job.rules) \
        .select("stock_code", F.col("xyz").alias("xyz2"))
    base = job.features.select("stock_code", "abc", "xyz", "grp")
    j = base.join(abc2, "stock_code", "left").join(xyz2, "stock_code", "left") \
        .withColumn("grp2", F.concat("abc2", "xyz2"))
    changes = j.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(~F.col("abc").eqNullSafe(F.col("abc2"))).alias("abc_changed"),
        F.count_if(~F.col("xyz").eqNullSafe(F.col("xyz2"))).alias("xyz_changed"),
        F.count_if(~F.col("grp").eqNullSafe(F.col("grp2"))).alias("group_changed"),
        F.count_if((F.col("grp2") == "CZ") & ~(F.col("grp") == "CZ")).alias("entered_cz"),
        F.count_if(~F.coalesce(F.col("grp2") == "CZ", F.lit(False)) & (F.col("grp") == "CZ")).alias("left_cz"))
    uplift = restored.select(line_cents("quantity", "price").alias("_c"), F.lit(True).alias("_r")).unionByName(
        job.main_sales.select(line_cents("quantity", "price").alias("_c"), F.lit(False).alias("_r"))).agg(
        F.count_if("_r").alias("restored_rows"),
        F.try_divide(F.sum(F.when(F.col("_r"), F.col("_c"))).cast("double"),
                     F.sum(F.when(~F.col("_r"), F.col("_c"))).cast("double")).alias("revenue_uplift_share"))
    return merge_single_rows(uplift, changes).select(
        F.col("restored_rows").cast("long"), F.coalesce("revenue_uplift_share", F.lit(0.0)).alias("revenue_uplift_share"),
        F.col("products").cast("long"), F.col("abc_changed").cast("long"), F.col("xyz_changed").cast("long"),
        F.col("group_changed").cast("long"), F.col("entered_cz").cast("long"), F.col("left_cz").cast("long"))


def backtest(lines: DataFrame, matches: DataFrame, norm: DataFrame, rules: Rules = DEFAULT_RULES,
             decision: dt.date = dt.date(2024, 6, 1), later: Periods = DEFAULT_PERIODS,
             later_abc: DataFrame | None = None) -> DataFrame:
    """Rerun the rules a year earlier with only then-known cancellations,
    seasonality and companions off; show next-year revenue and class."""
    # The decision date closes the earlier main year; only cancellations before it count.
    earlier = Periods(main_start=dt.date(decision.year - 1, decision.month, 1), main_end=decision,
                      prev_start=dt.date(decision.year - 2, decision.month, 1), cutoff=decision,
                      holdout_end=dt.date(decision.year, decision.month + 1, 1) if decision.month < 12
                      else dt.date(decision.year + 1, 1, 1))
    shift = lambda d: dt.date(d.year - 1, d.month, d.day)
    r = replace(rules, new_from=shift(rules.new_from), stopped_by=shift(rules.stopped_by),
                use_seasonality=False, use_companions=False)
    past = AssortmentJob(lines, earlier, r, matches=matches, norm=norm)
    next_sales = retail.clean_sales(norm, matches, later.main_start, later.main_end, later.cutoff)
    next_rev = retail.product_revenue(next_sales)
    next_abc = later_abc if later_abc is not None else abc_classes(next_sales, rules)
    return (past.product_table.select("stock_code", "recommendation")
            .join(next_rev, "stock_code", "left").join(next_abc.select("stock_code", F.col("abc").alias("next_abc")),
                                                       "stock_code", "left")
            .select("stock_code", "recommendation",
                    F.coalesce(F.col("revenue_cents"), F.lit(0)).cast("double").alias("next_revenue"),
                    F.coalesce("next_abc", F.lit("not sold")).alias("next_abc")))


def demand_grid_reconcile(sales: DataFrame, grid: DataFrame, abc: DataFrame) -> DataFrame:
    """The demand grid keeps the product count and units of the sales it came
    from, and the ABC table keeps their revenue."""
    s = sales.agg(F.count_distinct("stock_code").alias("products_sales"),
                  F.sum("quantity").cast("long").alias("units_sales"),
                  F.sum(line_cents("quantity", "price")).alias("_rev_s"))
    g = grid.agg(F.count_distinct("stock_code").alias("products_grid"), F.sum("units").cast("long").alias("units_grid"))
    a = abc.agg(F.sum("revenue_cents").alias("_rev_i"))
    m = merge_single_rows(s, g, a)
    return m.select(
        F.col("products_sales").cast("long"), F.col("products_grid").cast("long"), "units_sales", "units_grid",
        F.col("_rev_s").cast("double").alias("revenue_sales"), F.col("_rev_i").cast("double").alias("revenue_items"),
        ((F.col("products_sales") == F.col("products_grid")) & (F.col("units_sales") == F.col("units_grid"))
         & F.col("_rev_s").eqNullSafe(F.col("_rev_i"))).alias("ok"))
