"""Named analyses bound to a folder of input tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the analysis as a DataFrame.  The
DataFrame-level logic lives in the domain modules; this module only reads
inputs, shares intermediates within one analysis and chooses defaults.
Jobs that write (landing, publishing) use a fresh folder under the shared
checkpoint folder of the session.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.relational import calendar, date_bounds
from ledgerlens.plans import assortment as A
from ledgerlens.plans import cohorts as C
from ledgerlens.plans import experiments as X
from ledgerlens.plans import funnels as N
from ledgerlens.plans import listening as L
from ledgerlens.plans import marketplace as K
from ledgerlens.plans import retail as R
from ledgerlens.session import materialize, new_work_dir
from ledgerlens.sources import landing
from ledgerlens.sources.publication import Publication
from ledgerlens.sources.tables import AUDITIONS, SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    schema = SCHEMAS.get(name)
    if schema is not None:
        return spark.read.schema(schema).parquet(table_path(base, name))
    return read_table(spark, base, name)


# ---- listening marts ---------------------------------------------------------------------------

def _landed(spark, base):
    return L.landed_rows(_read(spark, base, "auditions"))


def _prepared(spark, base):
    return L.prepare_events(_landed(spark, base), _read(spark, base, "content"))


def land_auditions(spark: SparkSession, base: str) -> DataFrame:
    """Land the raw log by business date and return the landed rows as written."""
    out = new_work_dir(spark, "landed-auditions")
    report = landing.land_raw(_read(spark, base, "auditions"), out)
    log.info("landed %d rows over %d business days into %s", report.rows, report.days, report.path)
    return landing.read_landed(spark, out, AUDITIONS).select(*L.LANDED_COLUMNS)


def prepare_auditions(spark, base):
    return _prepared(spark, base)


def mart_content_type(spark, base):
    return L.build_mart(_prepared(spark, base), "mart_content_type")


def mart_geo(spark, base):
    return L.build_mart(_prepared(spark, base), "mart_geo")


def mart_content_top(spark, base):
    return L.build_mart(_prepared(spark, base), "mart_content_top")


def mart_quality_report(spark, base):
    landed = _landed(spark, base)
    events = materialize(L.prepare_events(landed, _read(spark, base, "content")))
    lo, hi = date_bounds(landed, L.DATE)
    days = calendar(spark, lo, hi, name=L.DATE)
    return L.quality_report(L.build_marts(events), days)


def _land_for_run(spark, base, start=None, end=None) -> str:
    """Land the raw log (only the dates in [start, end] when given) into a fresh folder."""
    path = new_work_dir(spark, "landed")
    landing.land_raw(_read(spark, base, "auditions"), path, start=start, end=end)
    return path


def _publish(spark, base, start, end, landed: str | None, target: str | None) -> DataFrame:
    """Publish [start, end] (default: every landed date) from a landed log, which is
    landed first unless its folder is given, into a fresh target unless one is given."""
    path = landed or _land_for_run(spark, base, start, end)
    if start is None or end is None:
        lo, hi = date_bounds(landing.read_landed(spark, path, AUDITIONS), L.DATE)
        start, end = start or lo, end or hi
    if start is None:
        return spark.createDataFrame([], L.PUBLISHED)
    rows = landing.read_landed(spark, path, AUDITIONS, start=start, end=end)
    return L.publish_range(rows, _read(spark, base, "content"), Publication(target or new_work_dir(spark, "marts")), start, end)


def daily_mart_run(spark, base, day: dt.date = dt.date(2025, 4, 15), landed: str | None = None, target: str | None = None):
    """One business date end to end."""
    return _publish(spark, base, day, day, landed, target)


def mart_backfill(spark, base, start: dt.date | None = None, end: dt.date | None = None,
                  landed: str | None = None, target: str | None = None):
    """Bring the marts of a date range (default: every landed date) up to date in one job."""
    return _publish(spark, base, start, end, landed, target)


def mart_date_repair(spark, base, mart: str = "mart_geo", day: dt.date = dt.date(2025, 4, 15)):
    """Rewrite one mart for one date in a full set of stored marts, and read all of them back."""
    path, content = _land_for_run(spark, base), _read(spark, base, "content")
    target = Publication(new_work_dir(spark, "marts"))
    L.store_marts(landing.read_landed(spark, path, AUDITIONS), content, target)
    before = target.shown(spark)
    L.repair_date(landing.read_landed(spark, path, AUDITIONS, start=day, end=day), content, target, mart, day)
    rewritten = [(n, d, True) for (n, d), entry in target.shown(spark).items() if before.get((n, d)) != entry]
    marks = spark.createDataFrame(rewritten, f"mart string, {L.DATE} date, rewritten boolean")
    return (L.published_figures(spark, target).join(marks, ["mart", L.DATE], "left")
            .select("mart", L.DATE, "row_count", "sessions", F.coalesce("rewritten", F.lit(False)).alias("rewritten")))


def daily_figures_restated(spark, base):
    """Publish each date from its timely rows, then again where late rows change its marts."""
    landed = landing.read_landed(spark, _land_for_run(spark, base), AUDITIONS)
    return L.restate_figures(landed, _read(spark, base, "content"), Publication(new_work_dir(spark, "marts")))


def raw_partition_status(spark, base, start: dt.date = dt.date(2025, 3, 1), end: dt.date = dt.date(2025, 6, 30),
                         target: str | None = None):
    """Status of each date against a mart target (a fresh one unless given)."""
    landed = _landed(spark, base).where(F.col(L.DATE).between(F.lit(start), F.lit(end)))
    return L.partition_status(landed, Publication(target or new_work_dir(spark, "marts")), start, end)


def _mart(spark, base, name):
    return L.build_mart(_prepared(spark, base), name)


def daily_minutes(spark, base):
    return L.daily_minutes(_mart(spark, base, "mart_content_type"))


def weekend_split(spark, base):
    return L.weekend_split(_mart(spark, base, "mart_content_type"))


def minutes_by_type(spark, base):
    return L.minutes_by_type(_mart(spark, base, "mart_content_type"))


def top_regions(spark, base):
    return L.top_regions(_mart(spark, base, "mart_geo"))


def top_titles(spark, base):
    return L.top_titles(_mart(spark, base, "mart_content_top"))


def content_join_coverage(spark, base):
    return L.content_join_coverage(_read(spark, base, "auditions"), _read(spark, base, "content"))


def daily_arrival_profile(spark, base):
    return L.daily_arrival_profile(_read(spark, base, "auditions"))


def audition_repeat_profile(spark, base):
    return L.audition_repeat_profile(_landed(spark, base))


def listening_null_profile(spark, base):
    return L.listening_null_profile(_read(spark, base, "auditions"))


# ---- invoice lines -----------------------------------------------------------------------------

def _lines(spark, base):
    return _read(spark, base, "invoice_lines")


def _retail(spark, base):
    lines = _lines(spark, base)
    norm = R.normalized_lines(lines)
    return lines, norm, R.all_matches(norm)


def cancellation_matches(spark, base):
    _, _, m = _retail(spark, base)
    return R.cancellation_matches(m)


def cancellation_match_report(spark, base):
    _, _, m = _retail(spark, base)
    return R.match_report(m)


def late_cancellations(spark, base):
    _, _, m = _retail(spark, base)
    return R.late_cancellations(m)


def manual_reversals(spark, base):
    return R.manual_reversals(R.normalized_lines(_lines(spark, base)))


def clean_sales(spark, base):
    _, norm, m = _retail(spark, base)
    return R.clean_sales(norm, m)


def cleaning_waterfall(spark, base):
    lines, _, m = _retail(spark, base)
    return R.cleaning_waterfall(lines, m)


def _job(spark, base) -> A.AssortmentJob:
    return A.AssortmentJob(_lines(spark, base))


def canonical_names(spark, base):
    return _job(spark, base).names


def returns_summary(spark, base):
    job = _job(spark, base)
    return R.returns_summary(R.return_lines(job.norm), job.main_sales)


def sales_kpis(spark, base):
    return R.sales_kpis(_job(spark, base).main_sales)


def monthly_totals(spark, base):
    job = _job(spark, base)
    return R.monthly_totals(job.main_sales, job.prev_sales)


def revenue_concentration(spark, base):
    return R.revenue_concentration(_job(spark, base).main_sales)


def line_null_profile(spark, base):
    return R.line_null_profile(_lines(spark, base))


def line_duplicate_profile(spark, base):
    return R.line_duplicate_profile(_lines(spark, base))


def repeated_lines_by_product(spark, base):
    return R.repeated_lines_by_product(_lines(spark, base))


def order_value_distribution(spark, base):
    return R.order_value_distribution(_job(spark, base).main_sales)


def line_time_coverage(spark, base):
    return R.line_time_coverage(_lines(spark, base))


def line_describe(spark, base):
    return R.line_describe(_lines(spark, base))


def line_anomaly_profile(spark, base):
    return R.line_anomaly_profile(_lines(spark, base))


def mixed_case_codes(spark, base):
    return R.mixed_case_codes(_lines(spark, base))


def service_code_summary(spark, base):
    return R.service_code_summary(R.normalized_lines(_lines(spark, base)))


def description_conflicts(spark, base):
    return R.description_conflicts(_lines(spark, base))


def demand_grid_reconcile(spark, base):
    job = _job(spark, base)
    return A.demand_grid_reconcile(job.main_sales, job.grid, job.abc)


def rfm_scores(spark, base):
    return R.rfm_scores(_job(spark, base).main_sales)


# ---- assortment --------------------------------------------------------------------------------

def abc_classes(spark, base):
    return _job(spark, base).abc.select(*A.ABC_COLUMNS)


def abc_class_summary(spark, base):
    return A.abc_class_summary(_job(spark, base).abc)


def pareto_curve(spark, base):
    return A.pareto_curve(_job(spark, base).abc)


def abc_transitions(spark, base):
    job = _job(spark, base)
    return A.abc_transitions(job.abc, job.prev_abc)


def abc_net_of_returns(spark, base):
    job = _job(spark, base)
    return A.abc_net_of_returns(job.abc, R.return_lines(job.norm))


def demand_grid(spark, base):
    return _job(spark, base).grid


def xyz_classes(spark, base):
    return _job(spark, base).xyz


def xyz_deseasonalized(spark, base):
    job = _job(spark, base)
    return A.xyz_deseasonalized(job.grid, job.xyz)


def lifecycle_flags(spark, base):
    return _job(spark, base).lifecycle


def xyz_since_launch(spark, base):
    job = _job(spark, base)
    return A.xyz_since_launch(job.grid, job.lifecycle)


def seasonality_flags(spark, base):
    return _job(spark, base).seasonality


def volatility_reasons(spark, base):
    job = _job(spark, base)
    return A.volatility_reasons(job.xyz, job.lifecycle, job.seasonality, job.abc)


def item_features(spark, base):
    return _job(spark, base).features


def abc_xyz_matrix(spark, base):
    job = _job(spark, base)
    return A.abc_xyz_matrix(job.features, job.main_sales)


def customer_dependence(spark, base):
    return A.customer_dependence(_job(spark, base).main_sales)


def customer_dependence_by_class(spark, base):
    job = _job(spark, base)
    return A.dependence_by_class(A.customer_dependence(job.main_sales), job.abc)


def c_purchases_beside_a(spark, base):
    job = _job(spark, base)
    return A.purchases_beside(job.main_sales, job.abc)


def basket_affinity(spark, base):
    return _job(spark, base).affinity


def companion_items(spark, base):
    return _job(spark, base).companions


def assortment_review(spark, base):
    """The whole decision job; the product table is also exported as CSV."""
    job = _job(spark, base)
    job.export_review(new_work_dir(spark, "assortment-review-csv"))
    return job.review()


def review_list(spark, base):
    return A.review_list(_job(spark, base).product_table)


def threshold_sweep(spark, base):
    job = _job(spark, base)
    return A.threshold_sweep(A.with_order_counts(job.product_table, job.seasonality))


def product_families(spark, base):
    return A.product_families(_job(spark, base).product_table)


def family_comparison(spark, base):
    return A.family_comparison(_job(spark, base).product_table)


def unproven_seasonality(spark, base):
    job = _job(spark, base)
    return A.unproven_seasonality(job.product_table, job.seasonality)


def delisting_effect(spark, base):
    job = _job(spark, base)
    return A.delisting_effect(job.product_table, job.main_sales)


def holdout_check(spark, base):
    job = _job(spark, base)
    p = job.periods
    holdout = R.clean_sales(job.norm, job.matches, p.main_end, p.holdout_end, cutoff=None)
    return A.holdout_check(job.product_table, holdout)


def backtest_recommendations(spark, base):
    job = _job(spark, base)
    return A.backtest(job.lines, job.matches, job.norm, later_abc=job.abc)


def former_hits(spark, base):
    job = _job(spark, base)
    return A.former_hits(job.product_table, job.prev_abc, job.prev_sales)


def lost_revenue_estimate(spark, base):
    job = _job(spark, base)
    return A.lost_revenue_estimate(job.product_table, job.main_sales, job.prev_sales)


def customer_exposure(spark, base):
    job = _job(spark, base)
    return A.customer_exposure(job.main_sales, job.product_table)


def monthly_item_report(spark, base):
    job = _job(spark, base)
    return A.monthly_item_report(job.main_sales, job.prev_sales, job.abc, job.xyz)


def item_report(spark, base):
    return A.item_report(_job(spark, base))


def duplicate_sensitivity(spark, base):
    return A.duplicate_sensitivity(_job(spark, base))


# ---- acquisition cohorts -----------------------------------------------------------------------

def _profiles(spark, base):
    return C.first_touch_profiles(_read(spark, base, "visits"))


def _lifetimes(spark, base, profiles=None):
    profiles = profiles if profiles is not None else _profiles(spark, base)
    return C.purchase_lifetimes(_read(spark, base, "purchases"), profiles)


def first_touch_profiles(spark, base):
    return _profiles(spark, base)


def cac_allocation(spark, base):
    return C.cac_allocation(_profiles(spark, base), _read(spark, base, "ad_costs"))


def purchase_lifetimes(spark, base):
    return _lifetimes(spark, base)


def active_users(spark, base):
    return C.active_users(_read(spark, base, "visits"), _profiles(spark, base))


def stickiness(spark, base):
    return C.stickiness(active_users(spark, base))


def before_after(spark, base):
    return C.before_after(_read(spark, base, "visits"))


def new_users_weekly(spark, base):
    return C.new_users_weekly(_profiles(spark, base))


def commerce_kpis(spark, base):
    p = _profiles(spark, base)
    return C.commerce_kpis(p, _lifetimes(spark, base, p))


def channel_mix(spark, base):
    return C.channel_mix(_profiles(spark, base), _read(spark, base, "ad_costs"))


def monthly_unit_economics(spark, base):
    p = _profiles(spark, base)
    cac = C.cac_allocation(p, _read(spark, base, "ad_costs"))
    return C.monthly_unit_economics(p, cac, _lifetimes(spark, base, p))


def weekly_unit_economics(spark, base):
    p = _profiles(spark, base)
    return C.weekly_unit_economics(p, _read(spark, base, "ad_costs"), _lifetimes(spark, base, p))


def window_retention(spark, base):
    return C.window_retention(_profiles(spark, base), _read(spark, base, "visits"))


def cohort_retention_matrix(spark, base):
    return C.cohort_retention_matrix(_profiles(spark, base), _read(spark, base, "visits"))


def ltv_by_lifetime_day(spark, base):
    p = _profiles(spark, base)
    return C.ltv_by_lifetime_day(p, _lifetimes(spark, base, p))


def weekly_revenue_by_channel(spark, base):
    return C.weekly_revenue_by_channel(_lifetimes(spark, base))


def session_length_profile(spark, base):
    return C.session_length_profile(_read(spark, base, "visits"))


def cohort_conversion(spark, base):
    p = _profiles(spark, base)
    return C.cohort_conversion(p, _lifetimes(spark, base, p))


def cumulative_roi(spark, base):
    p = _profiles(spark, base)
    cac = C.cac_allocation(p, _read(spark, base, "ad_costs"))
    return C.cumulative_roi(p, cac, _lifetimes(spark, base, p))


def roi_matrix(spark, base):
    return C.roi_matrix(cumulative_roi(spark, base))


def channel_roi_year(spark, base, channel: str = "socialfeed"):
    """Return of one channel's cohorts over 364 days; the table of cohorts by life week
    is also written, to a fresh folder."""
    p = _profiles(spark, base).where(F.col("channel") == channel)
    cac = C.cac_allocation(p, _read(spark, base, "ad_costs"))
    curve = materialize(C.cumulative_roi(p, cac, _lifetimes(spark, base, p), replace(C.DEFAULT_SETTINGS, roi_max_days=364)))
    path = new_work_dir(spark, "roi-by-life-week")
    C.roi_matrix(curve, max_week=31).drop("channel").write.parquet(path)
    log.info("wrote the return of %s by cohort and life week to %s", channel, path)
    return curve.drop("channel")


def channel_scorecard(spark, base):
    p = _profiles(spark, base)
    visits, costs, lifetimes = _read(spark, base, "visits"), _read(spark, base, "ad_costs"), _lifetimes(spark, base, p)
    cac = C.cac_allocation(p, costs)
    return C.channel_scorecard(C.monthly_unit_economics(p, cac, lifetimes), C.window_retention(p, visits),
                               C.cohort_conversion(p, lifetimes), C.payback_period(C.cumulative_roi(p, cac, lifetimes)))


def payback_period(spark, base):
    return C.payback_period(cumulative_roi(spark, base))


def channel_cac_trend(spark, base):
    return C.channel_cac_trend(_profiles(spark, base), _read(spark, base, "ad_costs"))


def channel_payback_summary(spark, base):
    return C.channel_payback_summary(payback_period(spark, base))


def survival_curve(spark, base):
    return C.survival_curve(_read(spark, base, "visits"), _profiles(spark, base))


def channel_domain_overlap(spark, base):
    return C.channel_domain_overlap(_read(spark, base, "visits"), _read(spark, base, "ad_costs"))


# ---- experiment --------------------------------------------------------------------------------

def _ab(spark, base):
    return _read(spark, base, "ab_events")


def _users(spark, base):
    return X.user_metrics(_ab(spark, base))


def event_log_profile(spark, base):
    return N.event_log_profile({"app_events": _read(spark, base, "app_events"), "ab_events": _ab(spark, base)})


def user_metrics(spark, base):
    return _users(spark, base).select(*X.USER_METRIC_COLUMNS)


def arm_balance(spark, base):
    return X.arm_balance(_ab(spark, base))


def arm_overlap(spark, base):
    return X.arm_overlap(_ab(spark, base))


def sample_ratio_test(spark, base):
    return X.sample_ratio_test(_users(spark, base))


def arpu_lift(spark, base):
    return X.arpu_lift(_users(spark, base))


def arppu_lift(spark, base):
    return X.arppu_lift(_users(spark, base))


def conversion_lift(spark, base):
    return X.conversion_lift(_users(spark, base))


def conversion_between_steps(spark, base):
    return X.conversion_between_steps(_ab(spark, base))


def repeat_deposit_by_first_purchase(spark, base):
    return X.repeat_deposit_by_first_purchase(_ab(spark, base), _users(spark, base))


def proportion_ztest(spark, base):
    return X.proportion_ztest(_users(spark, base))


def welch_ttest(spark, base):
    return X.welch_ttest(_users(spark, base))


def quantile_lift(spark, base):
    return X.quantile_lift(_users(spark, base))


def cumulative_arpu(spark, base):
    ev = _ab(spark, base)
    return X.cumulative_arpu(ev, X.user_metrics(ev))


def cumulative_pvalue(spark, base):
    ev = _ab(spark, base)
    return X.cumulative_pvalue(ev, X.user_metrics(ev))


def bootstrap_quantile_lift(spark, base):
    return X.bootstrap_quantile_lift(_users(spark, base))


def _window_users(spark, base):
    ev = _ab(spark, base)
    return X.seven_day_users(ev, X.user_metrics(ev))


def fixed_window_exposure(spark, base):
    return X.fixed_window_exposure(_window_users(spark, base))


def proportion_diff_ci(spark, base):
    return X.proportion_diff_ci(_window_users(spark, base))


def experiment_scorecard(spark, base):
    """Audit the arms, reduce to one row per user, keep full seven-day windows, test."""
    ev = _ab(spark, base)
    return X.experiment_scorecard(X.seven_day_users(ev, X.audited_users(ev)))


def staged_rollout_review(spark, base):
    """The arms at every weekly stage, and whether to expand the rollout, wait or stop."""
    return X.staged_rollout_review(_window_users(spark, base))


def experiment_user_register(spark, base):
    """The experiment's users, written as a table, with refused users beside it in a folder of their own."""
    path = new_work_dir(spark, "experiment-users")
    X.user_register(_ab(spark, base)).write.partitionBy("accepted").parquet(path)
    log.info("the user table is in %s/accepted=true, refused users in %s/accepted=false", path, path)
    return spark.read.parquet(path).select("user_id", F.col("accepted").cast("boolean").alias("accepted"), "test_group", "first_ts", "arms", "starts", "events", "deposit_amount")


def arm_trend_daily(spark, base):
    return X.arm_trend_daily(_users(spark, base))


def extract_json_attributes(spark, base):
    return K.event_attributes(_read(spark, base, "events"))


# ---- marketplace -------------------------------------------------------------------------------

def _market_users(spark, base):
    return K.dated_users(_read(spark, base, "market_users"))


def marketplace_growth_review(spark, base):
    """Growth per channel and half-year; users without a readable registration date
    are set aside in a fresh folder."""
    users = _market_users(spark, base)
    path = new_work_dir(spark, "users-without-date")
    users.where(F.col("registered").isNull()).write.parquet(path)
    log.info("users without a readable registration date are in %s", path)
    return K.growth_review(K.users_with_orders(users, _read(spark, base, "market_orders")), _read(spark, base, "market_costs"))


def conversion_change_drivers(spark, base):
    return K.conversion_change_drivers(K.users_with_orders(_market_users(spark, base), _read(spark, base, "market_orders")))


def checkout_funnel_by_category(spark, base):
    return K.checkout_funnel(_read(spark, base, "market_events"), _read(spark, base, "market_products"))


def first_purchase_bonus_test(spark, base):
    return K.bonus_test(_market_users(spark, base), _read(spark, base, "market_orders"))


def marketplace_activity_segments(spark, base):
    return K.activity_segments(_read(spark, base, "market_users"), _read(spark, base, "market_events"), _read(spark, base, "market_orders"))


def marketplace_cohort_payback(spark, base):
    return K.cohort_payback(_market_users(spark, base), _read(spark, base, "market_orders"), _read(spark, base, "market_costs"))


# ---- onboarding funnels ------------------------------------------------------------------------

def _app(spark, base):
    return _read(spark, base, "app_events")


def new_users_daily(spark, base):
    return N.new_users_daily(_app(spark, base))


def onboarding_funnel(spark, base):
    return N.onboarding_funnel(_app(spark, base))


def funnel_from_start(spark, base):
    return N.funnel_from_start(N.step_counts(_app(spark, base)))


def funnel_step_rates(spark, base):
    return N.funnel_step_rates(N.step_counts(_app(spark, base)))


def conversion_by_first_country(spark, base):
    return N.conversion_by_first_country(_app(spark, base))


def weekday_profile(spark, base):
    return N.weekday_profile(N.new_users_daily(_app(spark, base)))


def deposit_histogram(spark, base):
    return N.deposit_histogram(_app(spark, base))


def arm_funnel(spark, base):
    return N.arm_funnel(_ab(spark, base))
