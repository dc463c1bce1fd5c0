"""Invoice-line cleaning, cancellation matching reports and retail summaries.

Invoice numbers starting with a digit are sales, ``C`` cancellations and
``A`` adjustments.  Product codes are upper-cased before any rule runs.
Money is summed as exact cents so class boundaries never flip with the order
in which partitions are added.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    is_product_code, line_cents, month_start, starts_with_digit, strip_edges)
from ledgerlens.operators.matching import closed_purchases, match_cancellations
from ledgerlens.operators.ordered import exact_quantiles, running_total
from ledgerlens.operators.profile import copies, describe, null_profile
from ledgerlens.operators.relational import merge_single_rows
from ledgerlens.session import materialize

LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                "customer_id", "country"]


@dataclass(frozen=True)
class Periods:
    """Analysis calendar: the main year, the year before, the decision date and
    the month after it.  Periods are half-open [start, end)."""
    main_start: dt.date = dt.date(2024, 6, 1)
    main_end: dt.date = dt.date(2025, 6, 1)
    prev_start: dt.date = dt.date(2023, 6, 1)
    cutoff: dt.date = dt.date(2025, 6, 1)
    holdout_end: dt.date = dt.date(2025, 7, 1)

    @property
    def prev_end(self) -> dt.date:
        return self.main_start


DEFAULT_PERIODS = Periods()


def ts(d) -> Column:
    return F.lit(d).cast("timestamp_ntz")


def in_period(start, end, column: str = "invoice_date") -> Column:
    return (F.col(column) >= ts(start)) & (F.col(column) < ts(end))


def upper_codes(lines: DataFrame) -> DataFrame:
    return lines.withColumn("stock_code", F.upper("stock_code"))


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Codes upper-cased, then exact repeated rows kept once (nulls equal)."""
    return upper_codes(lines.select(*LINE_COLUMNS)).distinct()


def is_purchase() -> Column:
    return starts_with_digit("invoice") & (F.col("quantity") > 0)


def is_cancellation() -> Column:
    return F.col("invoice").startswith("C") & (F.col("quantity") < 0)


def all_matches(norm: DataFrame) -> DataFrame:
    """Match every cancellation of the whole history (no cutoff)."""
    eligible = norm.where(F.col("customer_id").isNotNull() & is_product_code("stock_code"))
    return match_cancellations(eligible.where(is_purchase()), eligible.where(is_cancellation()))


def cancellation_matches(matches: DataFrame, cutoff=DEFAULT_PERIODS.cutoff) -> DataFrame:
    """Cancellations dated before ``cutoff`` with the purchase each one closes."""
    m = matches if cutoff is None else matches.where(F.col("invoice_date") < ts(cutoff))
    return m.select("invoice", "stock_code", "customer_id", "quantity", "price", "invoice_date",
                    "matched", "purchase_invoice", "purchase_date", "open_purchases", "ambiguous")


def match_report(matches: DataFrame, cutoff=DEFAULT_PERIODS.cutoff) -> DataFrame:
    """Totals of a matching run: matched, unmatched, ambiguous, ambiguous across
    months, and the value of matched and unmatched cancellations."""
    m = matches if cutoff is None else matches.where(F.col("invoice_date") < ts(cutoff))
    value = line_cents(F.abs(F.col("quantity")), F.col("price"))
    cross = (F.col("ambiguous") & (F.trunc(F.col("earliest_open_date").cast("date"), "month")
                                   != F.trunc(F.col("purchase_date").cast("date"), "month")))
    return m.agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count_if(F.col("matched")).alias("matched"),
        F.count_if(~F.col("matched")).alias("unmatched"),
        F.count_if(F.col("ambiguous")).alias("ambiguous"),
        F.count_if(F.coalesce(cross, F.lit(False))).alias("ambiguous_cross_month"),
        F.coalesce(F.sum(F.when(F.col("matched"), value)), F.lit(0)).cast("double").alias("matched_value"),
        F.coalesce(F.sum(F.when(~F.col("matched"), value)), F.lit(0)).cast("double").alias("unmatched_value"),
    )


def late_cancellations(matches: DataFrame, start=DEFAULT_PERIODS.main_start, end=DEFAULT_PERIODS.main_end,
                       decision=DEFAULT_PERIODS.cutoff) -> DataFrame:
    """Purchases of [start, end) closed only by a cancellation dated on or after ``decision``."""
    closed = closed_purchases(matches)
    return (closed.where(in_period(start, end) & (F.col("cancel_date") >= ts(decision)))
            .select("invoice", "stock_code", "customer_id", "quantity", "price", "invoice_date",
                    "cancel_invoice", "cancel_date"))


def manual_reversals(norm: DataFrame, credit_code: str = "M") -> DataFrame:
    """Purchases reversed by a manual credit of the same customer, day and
    amount (two decimals, half-even).  Reported only; nothing is removed."""
    amount = lambda q: F.bround(q * F.col("price"), 2)
    purchases = (norm.where(is_purchase() & F.col("customer_id").isNotNull() & is_product_code("stock_code"))
                 .select("invoice", "stock_code", "customer_id", "invoice_date",
                         F.to_date("invoice_date").alias("_day"), amount(F.col("quantity")).alias("amount")))
    credits = (norm.where((F.col("stock_code") == credit_code) & F.col("invoice").startswith("C")
                          & F.col("customer_id").isNotNull())
               .select(F.col("invoice").alias("credit_invoice"), "customer_id",
                       F.to_date("invoice_date").alias("_day"), amount(F.abs(F.col("quantity"))).alias("amount")))
    return (purchases.join(credits, on=["customer_id", "_day", "amount"], how="inner")
            .select("invoice", "stock_code", "customer_id", "invoice_date", "amount", "credit_invoice"))


_ID_COLUMNS = ["invoice", "stock_code", "customer_id", "price", "quantity", "invoice_date"]
_NULLABLE_ID_COLUMNS = ["description", "country"]


def _closed_ids(matches: DataFrame, cutoff) -> DataFrame:
    """Closed purchases with prefixed columns, ready for a null-safe join to lines."""
    closed = closed_purchases(matches, cutoff).drop("cancel_invoice", "cancel_date").distinct()
    return closed.select(*[F.col(c).alias(f"_cp_{c}") for c in _ID_COLUMNS + _NULLABLE_ID_COLUMNS])


def _closed_condition(lines: DataFrame) -> Column:
    cond = None
    for c in _ID_COLUMNS:
        part = F.col(c) == F.col(f"_cp_{c}")
        cond = part if cond is None else cond & part
    for c in _NULLABLE_ID_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_cp_{c}"))
    return cond


def mark_closed(lines: DataFrame, matches: DataFrame, cutoff) -> DataFrame:
    """Add ``cancelled``: the line is a purchase closed by a cancellation dated before cutoff."""
    closed = _closed_ids(matches, cutoff).withColumn("_cp_hit", F.lit(True))
    joined = lines.join(closed, _closed_condition(lines), "left")
    return joined.select(*lines.columns, F.coalesce(F.col("_cp_hit"), F.lit(False)).alias("cancelled"))


def clean_sales(norm: DataFrame, matches: DataFrame, start=DEFAULT_PERIODS.main_start,
                end=DEFAULT_PERIODS.main_end, cutoff=DEFAULT_PERIODS.cutoff,
                exclusions: DataFrame | None = None) -> DataFrame:
    """Product sales of [start, end): repeats once, sale invoices, positive
    quantity and price, product codes, not a purchase cancelled before
    ``cutoff`` and not on the (invoice, stock_code) exclusion list."""
    lines = norm.where(in_period(start, end) & starts_with_digit("invoice") & (F.col("quantity") > 0)
                       & (F.col("price") > 0) & is_product_code("stock_code"))
    lines = lines.join(_closed_ids(matches, cutoff), _closed_condition(lines), "left_anti")
    if exclusions is not None:
        lines = lines.join(exclusions.select("invoice", F.upper("stock_code").alias("stock_code")),
                           on=["invoice", "stock_code"], how="left_anti")
    return lines.select(*LINE_COLUMNS, (F.col("quantity") * F.col("price")).alias("revenue"),
                        month_start("invoice_date").alias("month"))


WATERFALL_STEPS = ["input", "exact_duplicates", "not_sale_invoice", "quantity_not_positive",
                   "price_not_positive", "not_product_code", "cancelled", "excluded"]


def cleaning_waterfall(lines: DataFrame, matches: DataFrame, start=DEFAULT_PERIODS.main_start,
                       end=DEFAULT_PERIODS.main_end, cutoff=DEFAULT_PERIODS.cutoff,
                       exclusions: DataFrame | None = None) -> DataFrame:
    """Rows left and removed after each cleaning rule, in rule order.

    Each distinct row is labelled with the first rule it fails (its surplus
    copies fail the duplicate rule), so one aggregation counts every step.
    """
    spark = lines.sparkSession
    period = upper_codes(lines.select(*LINE_COLUMNS)).where(in_period(start, end))
    distinct_rows = mark_closed(copies(period), matches, cutoff)
    if exclusions is not None:
        excl = exclusions.select("invoice", F.upper("stock_code").alias("stock_code")).distinct() \
            .withColumn("_excluded", F.lit(True))
        distinct_rows = distinct_rows.join(excl, ["invoice", "stock_code"], "left")
    else:
        distinct_rows = distinct_rows.withColumn("_excluded", F.lit(None).cast("boolean"))
    failed = (F.when(~starts_with_digit("invoice"), F.lit(2))
              .when(~(F.col("quantity") > 0), F.lit(3))
              .when(~(F.col("price") > 0), F.lit(4))
              .when(~is_product_code("stock_code"), F.lit(5))
              .when(F.col("cancelled"), F.lit(6))
              .when(F.coalesce(F.col("_excluded"), F.lit(False)), F.lit(7)))
    labelled = distinct_rows.select(F.col("_copies"), failed.alias("_step"))
    counts = labelled.agg(
        F.sum("_copies").alias("s0"), F.sum(F.col("_copies") - 1).alias("s1"),
        *[F.count_if(F.col("_step") == k).alias(f"s{k}") for k in range(2, 8)])
    steps = counts.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("step_no"), F.lit(name).alias("step"),
                 F.coalesce(F.col(f"s{k}"), F.lit(0)).cast("long").alias("removed"),
                 F.coalesce(F.col("s0"), F.lit(0)).cast("long").alias("input"))
        for k, name in enumerate(WATERFALL_STEPS)])).alias("e")).select("e.*")
    # Eight fixed steps: a window over them is trivially small.
    removed_so_far = F.sum(F.when(F.col("step_no") > 0, F.col("removed")).otherwise(0)).over(
        Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = steps.withColumn("rows_left", F.col("input") - removed_so_far)
    return out.select(
        F.col("step_no").cast("int"), "step", F.col("rows_left").cast("long"),
        F.when(F.col("step_no") == 0, F.lit(0)).otherwise(F.col("removed")).cast("long").alias("rows_removed"),
        F.try_divide(100.0 * F.col("rows_left"), F.col("input").cast("double")).alias("pct_of_input"))


def modal_value(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Most frequent non-null value per key, ties to the smallest value.

    Counted per (key, value) first, so it combines map-side."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias("_b"))
    return best.select(*keys, F.col("_b.v").alias(name))


def canonical_names(sales: DataFrame) -> DataFrame:
    """One display name per product: the modal description, then trimmed."""
    codes = sales.select("stock_code").distinct()
    modal = modal_value(sales, ["stock_code"], "description", "description")
    return (codes.join(modal, "stock_code", "left")
            .select("stock_code", strip_edges("description").alias("description")))


def return_lines(norm: DataFrame, start=DEFAULT_PERIODS.main_start, end=DEFAULT_PERIODS.main_end) -> DataFrame:
    """Cancellation lines of product codes in [start, end), any customer, unmatched too."""
    return norm.where(in_period(start, end) & is_cancellation() & is_product_code("stock_code"))


def returns_summary(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Returned rows, units and value, and their share of clean revenue (one pass
    over both inputs stacked together)."""
    both = (returns.select(F.lit(True).alias("_ret"), "quantity", "price")
            .unionByName(sales.select(F.lit(False).alias("_ret"), "quantity", "price")))
    ret_value = F.sum(F.when(F.col("_ret"), line_cents(F.abs(F.col("quantity")), F.col("price"))))
    agg = both.agg(
        F.count_if(F.col("_ret")).alias("returned_rows"),
        F.coalesce(F.sum(F.when(F.col("_ret"), F.abs("quantity"))), F.lit(0)).cast("long").alias("returned_units"),
        F.coalesce(ret_value, F.lit(0)).alias("_value"),
        F.sum(F.when(~F.col("_ret"), line_cents("quantity", "price"))).alias("_revenue"))
    return agg.select(
        "returned_rows", "returned_units", F.col("_value").cast("double").alias("returned_value"),
        F.try_divide(F.col("_value").cast("double"), F.col("_revenue").cast("double")).alias("revenue_share"))


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Headline figures of clean sales, with the exact median order value.

    Lines are combined per order first.  Products and customers are counted in passes
    of their own over one column each, so no row is copied for a distinct count."""
    cents = line_cents("quantity", "price")
    orders = sales.groupBy("invoice").agg(F.sum(cents).alias("_cents"), F.sum("quantity").alias("_units"),
                                          F.sum(F.when(F.col("customer_id").isNull(), cents)).alias("_anon"))
    median = exact_quantiles(orders.select(F.col("_cents").cast("double").alias("order_value")), "order_value", [0.5])
    head = merge_single_rows(
        orders.agg(F.count("invoice").alias("orders"), F.sum("_units").cast("long").alias("units"), F.sum("_cents").alias("_rev"), F.sum("_anon").alias("_anon")),
        sales.agg(F.count_distinct("stock_code").alias("products")), sales.agg(F.count_distinct("customer_id").alias("known_customers")),
        median.select(F.col("q").alias("median_order_value")))
    return head.select(
        "products", "orders", "known_customers", "units", F.col("_rev").cast("double").alias("revenue"),
        F.try_divide(F.col("_rev").cast("double"), F.col("orders").cast("double")).alias("mean_order_value"),
        "median_order_value",
        F.try_divide(F.coalesce(F.col("_anon"), F.lit(0)).cast("double"), F.col("_rev").cast("double"))
        .alias("anonymous_revenue_share"))


def monthly_totals(main: DataFrame, prev: DataFrame, main_start=DEFAULT_PERIODS.main_start) -> DataFrame:
    """Revenue and orders per month of the main year beside the month a year earlier."""
    spark = main.sparkSession
    months = spark.range(1, 13).select(
        F.col("id").cast("int").alias("month_no"),
        F.add_months(F.lit(main_start).cast("date"), (F.col("id") - 1).cast("int")).alias("month"))
    months = months.withColumn("prev_month", F.add_months("month", -12))
    agg = lambda df: df.groupBy("month").agg(
        F.sum(line_cents("quantity", "price")).alias("_rev"), F.count_distinct("invoice").alias("_orders"))
    m = agg(main)
    p = agg(prev).withColumnRenamed("month", "prev_month").withColumnRenamed("_rev", "_prev_rev") \
        .withColumnRenamed("_orders", "_prev_orders")
    out = months.join(m, "month", "left").join(p, "prev_month", "left")
    return out.select(
        "month_no", "month", F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("orders"), "prev_month",
        F.coalesce(F.col("_prev_rev"), F.lit(0)).cast("double").alias("prev_revenue"),
        F.coalesce(F.col("_prev_orders"), F.lit(0)).cast("long").alias("prev_orders"))


def product_revenue(sales: DataFrame) -> DataFrame:
    """Exact revenue (decimal cents) per product."""
    return sales.groupBy("stock_code").agg(F.sum(line_cents("quantity", "price")).alias("revenue_cents"))


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Share of revenue in the top 10, the top n // 100 and the bottom n // 2
    products, and the share of products under 100 in revenue."""
    items = running_total(product_revenue(sales), [F.col("revenue_cents").desc(), F.col("stock_code").asc()],
                          value="revenue_cents", prefix="_")
    n, rank = F.col("_key_rows"), F.col("_pos")
    agg = items.agg(
        F.max(n).alias("n"), F.max("_key_total").alias("total"),
        F.sum(F.when(rank <= 10, F.col("revenue_cents"))).alias("top10"),
        F.sum(F.when(rank <= F.floor(n / 100), F.col("revenue_cents"))).alias("top_pct"),
        F.sum(F.when(rank > n - F.floor(n / 2), F.col("revenue_cents"))).alias("bottom"),
        F.count_if(F.col("revenue_cents") < 100).alias("small"))
    share = lambda c: F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("total").cast("double")), F.lit(0.0))
    return agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("products"),
                      share("top10").alias("top10_share"),
                      share("top_pct").alias("top_pct_share"), share("bottom").alias("bottom_half_share"),
                      F.try_divide(F.col("small").cast("double"), F.col("n").cast("double")).alias("small_item_share"))


# ---- profiling of the raw lines -------------------------------------------------------------

def line_null_profile(lines: DataFrame) -> DataFrame:
    return null_profile(lines.select(*LINE_COLUMNS), pairs=[("customer_id", "description")]) \
        .withColumn("column_name", F.regexp_replace("column_name", r"^customer_id\+description$",
                                                    "customer_id+description"))


def line_duplicate_profile(lines: DataFrame, start=DEFAULT_PERIODS.prev_start,
                           end=DEFAULT_PERIODS.main_end) -> DataFrame:
    """Surplus copies of exactly repeated lines per month, flagged inside the analysed years."""
    c = copies(lines.select(*LINE_COLUMNS))
    per = c.groupBy(month_start("invoice_date").alias("month")).agg(
        F.sum("_copies").cast("long").alias("rows"), F.sum(F.col("_copies") - 1).cast("long").alias("surplus"))
    return per.select("month", "rows", "surplus",
                      F.try_divide(F.col("surplus").cast("double"), F.col("rows").cast("double")).alias("share"),
                      ((F.col("month") >= F.lit(start).cast("date")) & (F.col("month") < F.lit(end).cast("date")))
                      .alias("in_periods"))


def repeated_lines_by_product(lines: DataFrame) -> DataFrame:
    """Codes that carry exactly repeated lines, and their share of all surplus copies."""
    per = materialize(copies(lines.select(*LINE_COLUMNS)).groupBy("stock_code").agg(
        F.sum("_copies").alias("line_count"), F.sum(F.col("_copies") - 1).alias("surplus")).where("surplus > 0"))
    total = per.agg(F.sum("surplus").alias("n")).first()["n"]
    return per.select("stock_code", "line_count", "surplus", (F.col("surplus") / F.lit(total)).alias("surplus_share"))


def order_value_distribution(sales: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram and exact quartiles of order totals per country.

    Totals are whole cents, reduced to counts per country and amount; an order's
    bin is an integer division, so no edge depends on rounding."""
    totals = sales.groupBy("country", "invoice").agg((F.sum(line_cents("quantity", "price")) * 100).cast("long").alias("_cents"))
    counts = materialize(totals.groupBy("country", "_cents").agg(F.count(F.lit(1)).alias("_n")))
    span = counts.groupBy("country").agg(F.min("_cents").alias("_lo"), F.max("_cents").alias("_hi"))
    quartiles = exact_quantiles(counts, "_cents", [0.25, 0.5, 0.75], keys=["country"], weight="_n").groupBy(F.col("country").alias("_c")).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q") / 100)).alias(name) for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]])
    # A null country is its own group, so the sides meet null-safely.
    spans = materialize(span.join(quartiles, span["country"].eqNullSafe(quartiles["_c"])).drop("_c"))
    bounds = spans.select(F.col("country").alias("_c"), "_lo", "_hi")
    bin_no = F.when(F.col("_lo") == F.col("_hi"), 1).otherwise(
        F.least(F.expr(f"(_cents - _lo) * {bins} div nullif(_hi - _lo, 0)") + 1, F.lit(bins))).cast("int")
    filled = (counts.join(bounds, counts["country"].eqNullSafe(bounds["_c"])).groupBy("_c", bin_no.alias("_bin"))
              .agg(F.sum("_n").alias("orders")))
    grid = spans.withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    edge = lambda k: (F.col("_lo") * bins + k * (F.col("_hi") - F.col("_lo"))) / (100 * bins)
    return (grid.join(filled, grid["country"].eqNullSafe(filled["_c"]) & (grid["bin_no"] == filled["_bin"]), "left")
            .select("country", "bin_no", edge(F.col("bin_no") - 1).alias("lower"), edge(F.col("bin_no")).alias("upper"),
                    F.coalesce("orders", F.lit(0)).alias("orders"), "q1", "median", "q3"))


def line_describe(lines: DataFrame) -> DataFrame:
    return describe(lines, {"quantity": F.col("quantity"), "price": F.col("price"),
                            "revenue": F.col("quantity") * F.col("price")})


def line_anomaly_profile(lines: DataFrame) -> DataFrame:
    """Cancellations, negative non-cancellations, non-positive prices, free
    items and adjustments among the distinct raw lines."""
    d = lines.select(*LINE_COLUMNS).distinct()
    kinds = [
        ("cancellation", F.col("invoice").startswith("C")),
        ("negative_not_cancellation", (F.col("quantity") < 0) & ~F.col("invoice").startswith("C")),
        ("price_not_positive", F.col("price") <= 0),
        ("free_item", (F.col("price") == 0) & (F.col("quantity") > 0)),
        ("adjustment", F.col("invoice").startswith("A")),
    ]
    value = F.col("quantity") * F.col("price")
    aggs = []
    for i, (_, cond) in enumerate(kinds):
        c = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(c).alias(f"r{i}"), F.sum(F.when(c, F.col("quantity"))).alias(f"u{i}"),
                 F.sum(F.when(c, value)).alias(f"v{i}"),
                 F.count_if(c & F.col("customer_id").isNull()).alias(f"n{i}")]
    wide = d.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("kind"), F.col(f"r{i}").cast("long").alias("rows"),
                 F.coalesce(F.col(f"u{i}"), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.col(f"v{i}"), F.lit(0.0)).cast("double").alias("value"),
                 F.col(f"n{i}").cast("long").alias("rows_without_customer"))
        for i, (name, _) in enumerate(kinds)])).alias("e")).select("e.*")


def mixed_case_codes(lines: DataFrame) -> DataFrame:
    """Codes written in several spellings of case, and whether the spellings'
    modal names differ."""
    d = lines.select(*LINE_COLUMNS).distinct().withColumn("_upper", F.upper("stock_code"))
    per_code = d.groupBy("_upper").agg(F.count_distinct("stock_code").alias("spellings"),
                                       F.count(F.lit(1)).alias("rows"))
    modal = modal_value(d, ["_upper", "stock_code"], "description", "_modal")
    differ = modal.groupBy("_upper").agg((F.count_distinct("_modal") > 1).alias("modal_names_differ"))
    return (per_code.where(F.col("spellings") >= 2).join(differ, "_upper", "left")
            .select(F.col("_upper").alias("stock_code"), F.col("spellings").cast("int"), F.col("rows").cast("long"),
                    F.coalesce("modal_names_differ", F.lit(False)).alias("modal_names_differ")))


def service_code_summary(norm: DataFrame) -> DataFrame:
    """Rows, revenue and first and last dates of every non-product code."""
    return (norm.where(~is_product_code("stock_code"))
            .groupBy("stock_code").agg(
                F.count(F.lit(1)).alias("rows"), F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
                F.min("invoice_date").alias("first_seen"), F.max("invoice_date").alias("last_seen")))


def description_conflicts(lines: DataFrame) -> DataFrame:
    """Product codes carrying two or more distinct trimmed descriptions."""
    d = upper_codes(lines.select(*LINE_COLUMNS)).where(is_product_code("stock_code"))
    return (d.groupBy("stock_code").agg(F.count_distinct(strip_edges("description")).alias("labels"),
                                        F.count(F.lit(1)).alias("rows"))
            .where(F.col("labels") >= 2)
            .select("stock_code", F.col("labels").cast("int"), F.col("rows").cast("long")))


# ---- customers ---------------------------------------------------------------------------------

RFM_CUTS = [0.2, 0.4, 0.6, 0.8]


def rfm_scores(sales: DataFrame, as_of=DEFAULT_PERIODS.cutoff) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) of known customers.

    Cut points are the exact 20/40/60/80th percentiles of each measure over all
    customers, found with the distributed exact-quantile pass (keyed by measure)."""
    per = (sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.to_date(F.max("invoice_date"))).alias("recency_days"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum(line_cents("quantity", "price")).cast("double").alias("monetary")))
    stacked = per.select(F.explode(F.array(
        F.struct(F.lit("r").alias("m"), F.col("recency_days").cast("double").alias("v")),
        F.struct(F.lit("f").alias("m"), F.col("frequency").cast("double").alias("v")),
        F.struct(F.lit("m").alias("m"), F.col("monetary").alias("v")))).alias("s")).select("s.m", "s.v")
    cuts = exact_quantiles(stacked, "v", RFM_CUTS, keys=["m"])
    # Twelve cut points: collected as literals, bounded by construction.
    points = {(r["m"], r["p"]): r["q"] for r in cuts.collect()}
    cut = lambda m, p: F.lit(points.get((m, p))).cast("double")
    below = lambda col_, m: sum((F.col(col_) > cut(m, p)).cast("int") for p in RFM_CUTS)
    j = per
    r = (5 - below("recency_days", "r")).cast("int")
    f = (1 + below("frequency", "f")).cast("int")
    m = (1 + below("monetary", "m")).cast("int")
    return j.select("customer_id", F.col("recency_days").cast("int"), F.col("frequency").cast("long"), "monetary",
                    r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
                    F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm"))


def line_time_coverage(lines: DataFrame) -> DataFrame:
    """Rows, invoices and first and last timestamp per month of the raw lines, with
    each month's share of all rows: the coverage check run before choosing the
    analysed years."""
    per = lines.groupBy(month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("invoice").alias("invoices"),
        F.min("invoice_date").alias("first_seen"), F.max("invoice_date").alias("last_seen"))
    months = Window.partitionBy()  # one row per calendar month of the data
    return per.select("month", F.col("rows").cast("long"), F.col("invoices").cast("long"), "first_seen",
                      "last_seen", (F.col("rows") / F.sum("rows").over(months)).alias("share_of_rows"))
