"""Daily listening marts: prepare events, aggregate, gate and publish.

One run covers a whole date range in a single job: the landed log is read
with partition pruning, events are cleaned and joined to the content
dimension, three marts are written as a new version, every (mart, date) is gated,
and one record then shows the dates that pass in all three marts.  A range run
therefore publishes exactly what one run per date would, a rerun leaves dates with
unchanged input alone, and a failed run changes nothing that readers see.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_weekend, parse_iso_date
from ledgerlens.operators.profile import null_profile
from ledgerlens.operators.relational import calendar, global_rank, keep_one_per_key, top_k
from ledgerlens.session import stored
from ledgerlens.sources.landing import with_business_date
from ledgerlens.sources.publication import Entry, Publication
from ledgerlens.sources.tables import AUDITIONS

DATE = "business_dt"

MART_KEYS: dict[str, list[str]] = {
    "mart_content_type": [DATE, "main_content_type", "adult_content_flg", "kids_content_flg", "is_weekend"],
    "mart_geo": [DATE, "usage_country_name", "usage_geo_id_name"],
    "mart_content_top": [DATE, "main_content_id"],
}
# Attributes carried by a mart besides its key (functions of the key).
MART_ATTRIBUTES: dict[str, list[str]] = {"mart_content_top": ["main_content_name", "main_content_type"]}
MART_NAMES = list(MART_KEYS)
_MEASURES = "total_minutes long, sessions long, unique_users long"
MART_SCHEMAS = {
    "mart_content_type": f"{DATE} date, main_content_type string, adult_content_flg boolean, kids_content_flg boolean, is_weekend boolean, {_MEASURES}",
    "mart_geo": f"{DATE} date, usage_country_name string, usage_geo_id_name string, {_MEASURES}",
    "mart_content_top": f"{DATE} date, main_content_id string, main_content_name string, main_content_type string, {_MEASURES}",
}
PUBLISHED = f"mart string, {DATE} date, row_count long, passed boolean, published boolean"

PREPARED_COLUMNS = [DATE, "audition_id", "puid", "main_content_id", "main_content_type", "main_content_name",
                    "adult_content_flg", "kids_content_flg", "is_weekend", "minutes", "usage_country_name",
                    "usage_geo_id_name"]

LANDED_COLUMNS = [f.name for f in AUDITIONS.fields if f.name != "msk_business_dt_str"] + [DATE]


def landed_rows(raw: DataFrame) -> DataFrame:
    """Raw log rows with a real business date, text column replaced by ``business_dt``."""
    return with_business_date(raw).select(*LANDED_COLUMNS)


def prepare_events(landed: DataFrame, content: DataFrame) -> DataFrame:
    """Minutes (hours x 60 truncated toward zero), weekend flag, rows without an
    adult flag dropped, inner join to content, then one row per (date, event id).

    Repeated event ids keep the copy with the latest ``loaded_at``, then the one with
    most minutes (then the largest other values), collapsed map-side before the shuffle."""
    one = keep_one_per_key(_known_plays(landed, content), [DATE, "audition_id"], prefer=["loaded_at", "minutes"])
    return one.select(*PREPARED_COLUMNS)


def _known_plays(landed: DataFrame, content: DataFrame) -> DataFrame:
    """Prepared columns and ``loaded_at`` of every copy of an event."""
    ev = (landed
          .withColumn("minutes", (F.col("hours_sessions_long") * 60).try_cast("int"))
          .withColumn("is_weekend", is_weekend(DATE))
          .where(F.col("adult_content_flg").isNotNull()))
    dim = content.select("main_content_id", "main_content_type", "main_content_name")
    return ev.join(dim, "main_content_id", "inner").select(*PREPARED_COLUMNS, "loaded_at")


def event_states(landed: DataFrame, content: DataFrame, early: Column) -> DataFrame:
    """Events as prepared from the ``early`` rows and from all rows, in one pass.

    One row per event: its date, ``first`` (null if no early row has it) and
    ``revised``, set only where all rows give other values than ``first``."""
    order = ["loaded_at", "minutes", *(c for c in PREPARED_COLUMNS if c not in (DATE, "audition_id", "minutes"))]
    early, row = F.coalesce(early, F.lit(False)), F.struct(*order)
    # A row counts for one of the two, so the shuffle carries it once.
    both = _known_plays(landed, content).groupBy(DATE, "audition_id").agg(F.max(F.when(early, row)).alias("first"), F.max(F.when(~early, row)).alias("late"))
    first, final = (c.dropFields("loaded_at") for c in (F.col("first"), F.greatest("first", "late")))
    return both.select(DATE, first.alias("first"), F.when(~final.eqNullSafe(first), final).alias("revised"))


def build_mart(events: DataFrame, name: str) -> DataFrame:
    """Minutes, sessions and distinct listeners per mart key (null keys group together)."""
    keys = MART_KEYS[name] + MART_ATTRIBUTES.get(name, [])
    out = events.groupBy(*keys).agg(
        F.sum("minutes").cast("long").alias("total_minutes"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("puid").alias("unique_users"))
    order = MART_KEYS[name] + MART_ATTRIBUTES.get(name, [])
    if name == "mart_content_top":
        order = [DATE, "main_content_id", "main_content_name", "main_content_type"]
    return out.select(*order, "total_minutes", "sessions", "unique_users")


def build_marts(events: DataFrame) -> dict[str, DataFrame]:
    return {name: build_mart(events, name) for name in MART_NAMES}


def check_mart(mart: DataFrame, name: str, dates: DataFrame) -> DataFrame:
    """Every failure of one mart per date: empty, negative measures, more users
    than sessions, duplicate keys (nulls compare equal)."""
    other_keys = [k for k in MART_KEYS[name] if k != DATE]
    per = mart.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if((F.col("total_minutes") < 0) | (F.col("sessions") < 0) | (F.col("unique_users") < 0))
        .alias("negative_rows"),
        F.count_if(F.col("unique_users") > F.col("sessions")).alias("users_over_sessions"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*other_keys))).alias("duplicate_key_rows"))
    out = dates.join(per, DATE, "left").fillna(0, ["row_count", "negative_rows", "users_over_sessions",
                                                    "duplicate_key_rows"])
    passed = ((F.col("row_count") > 0) & (F.col("negative_rows") == 0) & (F.col("users_over_sessions") == 0)
              & (F.col("duplicate_key_rows") == 0))
    return out.select(F.lit(name).alias("mart"), DATE, *[F.col(c).cast("long") for c in
                      ["row_count", "negative_rows", "users_over_sessions", "duplicate_key_rows"]],
                      passed.alias("passed"))


def quality_report(marts: dict[str, DataFrame], dates: DataFrame) -> DataFrame:
    """Gate of all marts over a calendar of dates (dates without rows fail)."""
    reports = [check_mart(marts[name], name, dates) for name in MART_NAMES]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def input_digests(landed: DataFrame, content: DataFrame) -> dict[dt.date, str]:
    """A digest of everything that the marts of each landed date are made from.

    Sums of row hashes, so neither the order of rows nor their files matter."""
    def total(df: DataFrame):
        return F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")))

    titles = content.agg(total(content)).first()[0]
    per_date = landed.groupBy(DATE).agg(total(landed).alias("digest")).collect()  # one row per calendar date
    return {r[DATE]: f"{r['digest']}/{titles}" for r in per_date}


def publish_events(events: DataFrame, target: Publication, days: list[dt.date], sources: dict[dt.date, str],
                   version: str | None = None, withdraw: bool = False) -> DataFrame:
    """Build the marts of the given dates from their events, gate and publish them.

    Each date is gated on its own.  One that passes in all three marts is shown, and
    all its marts switch together; one that fails keeps its earlier publication or,
    with ``withdraw``, loses it.  Returns one row per mart and date: row_count,
    passed, published."""
    version = version or uuid.uuid4().hex
    return publish_staged(stage_marts(events, target, version), target, days, sources, version, withdraw)


def stage_marts(events: DataFrame, target: Publication, version: str) -> dict[str, DataFrame]:
    """Write the marts of some events as a version that is not shown yet."""
    return {name: target.write(mart, name, version) for name, mart in build_marts(events).items()}


def publish_staged(staged: dict[str, DataFrame], target: Publication, days: list[dt.date], sources: dict[dt.date, str],
                   version: str, withdraw: bool = False) -> DataFrame:
    """Gate and publish the given dates of staged marts, as :func:`publish_events` does."""
    spark = next(iter(staged.values())).sparkSession
    report = quality_report(staged, spark.createDataFrame([(d,) for d in days], f"{DATE} date")).collect()
    failing = {r[DATE] for r in report if not r["passed"]}
    target.show(spark, [Entry(r["mart"], r[DATE], version, r["row_count"], sources.get(r[DATE])) if r[DATE] not in failing
                        else Entry(r["mart"], r[DATE], None) for r in report if withdraw or r[DATE] not in failing])
    return spark.createDataFrame([(r["mart"], r[DATE], r["row_count"], r["passed"], r[DATE] not in failing) for r in report], PUBLISHED)


def publish_range(landed: DataFrame, content: DataFrame, target: Publication, start: dt.date, end: dt.date,
                  days: list[dt.date] | None = None) -> DataFrame:
    """Bring the published marts of every date in [start, end] up to date.

    Dates whose input is what their published marts were made from are not
    rebuilt; dates outside the range are never touched.  ``days`` narrows the run
    to some dates of the range.  Returns the rows of :func:`publish_events` for
    all dates of the run."""
    spark = landed.sparkSession
    scoped = landed.where(F.col(DATE).between(F.lit(start), F.lit(end)))
    days = days if days is not None else [start + dt.timedelta(i) for i in range((end - start).days + 1)]
    sources, shown = input_digests(scoped, content), target.shown(spark)
    current = [d for d in days if d in sources and all((n, d) in shown and shown[n, d].source == sources[d] for n in MART_NAMES)]
    kept = spark.createDataFrame([(n, d, shown[n, d].rows, True, True) for n in MART_NAMES for d in current], PUBLISHED)
    due = sorted(set(days) - set(current))
    if not due:
        return kept
    events = stored(prepare_events(scoped.where(F.col(DATE).isin(due)), content), "events")  # all three marts read it
    return publish_events(events, target, due, sources).unionByName(kept)


def store_marts(landed: DataFrame, content: DataFrame, target: Publication) -> None:
    """Show the marts of all landed dates without gating them."""
    events, version, entries = stored(prepare_events(landed, content), "events"), uuid.uuid4().hex, []
    for name, mart in build_marts(events).items():
        per_date = target.write(mart, name, version).groupBy(DATE).count().collect()  # one row per calendar date
        entries += [Entry(name, r[DATE], version, r["count"]) for r in per_date]
    target.show(landed.sparkSession, entries)


def repair_date(landed: DataFrame, content: DataFrame, target: Publication, mart: str, day: dt.date) -> None:
    """Rebuild one mart for one date and replace whatever is published there.

    ``landed`` needs the rows of that date only.  Without events the date ends up
    empty.  No other date and no other mart is written."""
    version = uuid.uuid4().hex
    rows = target.write(build_mart(prepare_events(landed.where(F.col(DATE) == F.lit(day)), content), mart), mart, version).count()
    target.show(landed.sparkSession, [Entry(mart, day, version if rows else None, rows)])


def published_figures(spark: SparkSession, target: Publication) -> DataFrame:
    """Rows, sessions and minutes of every published mart and date."""
    out = None
    for name in MART_NAMES:
        per = target.read(spark, name, MART_SCHEMAS[name]).groupBy(DATE).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("sessions").alias("sessions"), F.sum("total_minutes").alias("total_minutes"))
        per = per.select(F.lit(name).alias("mart"), DATE, "row_count", "sessions", "total_minutes")
        out = per if out is None else out.unionByName(per)
    return out


def restated_dates(first: dict[str, DataFrame], final: dict[str, DataFrame]) -> DataFrame:
    """Dates on which any row of any mart differs between two states of the marts."""
    out = None
    for name in MART_NAMES:
        both = first[name].withColumn("_side", F.lit(1)).unionByName(final[name].withColumn("_side", F.lit(-1)))
        columns = [c for c in both.columns if c != "_side"]
        changed = both.groupBy(*columns).agg(F.sum("_side").alias("_side")).where("_side != 0").select(DATE)
        out = changed if out is None else out.unionByName(changed)
    return out.distinct()


def restate_figures(landed: DataFrame, content: DataFrame, target: Publication) -> DataFrame:
    """Publish every date from the rows that came within a day after it, then anew
    the dates whose marts late rows have changed.

    The marts of each state are built once: those that were staged are compared, and
    of the later ones only the dates that differ are shown.  Returns one row per landed
    date: sessions and minutes of both states, and whether the date was restated."""
    spark = landed.sparkSession
    timely = F.col("loaded_at") < F.date_add(F.col(DATE), 2).cast("timestamp_ntz")
    states = stored(event_states(landed, content, timely), "event-states")
    all_sources = input_digests(landed, content)
    versions = uuid.uuid4().hex, uuid.uuid4().hex
    first = stage_marts(states.where("first is not null").select(DATE, "first.*"), target, versions[0])
    publish_staged(first, target, sorted(all_sources), input_digests(landed.where(timely), content), versions[0])

    final = F.coalesce("revised", "first")
    revised = [r[DATE] for r in states.where("revised is not null").select(DATE).distinct().collect()]  # calendar dates
    changed = []
    if revised:
        again = stage_marts(states.where(F.col(DATE).isin(revised)).select(DATE, final.alias("e")).select(DATE, "e.*"), target, versions[1])
        before = {name: mart.where(F.col(DATE).isin(revised)) for name, mart in first.items()}
        changed = sorted(r[DATE] for r in restated_dates(before, again).collect())
    if changed:
        publish_staged({name: mart.where(F.col(DATE).isin(changed)) for name, mart in again.items()}, target, changed, all_sources, versions[1])

    totals = states.groupBy(DATE).agg(
        F.count("first").alias("first_sessions"), F.count(F.lit(1)).alias("final_sessions"),
        F.sum("first.minutes").cast("long").alias("first_minutes"), F.sum(final["minutes"]).cast("long").alias("final_minutes"))
    figures = ["first_sessions", "final_sessions", "first_minutes", "final_minutes"]
    days = spark.createDataFrame([(d, d in set(changed)) for d in all_sources], f"{DATE} date, restated boolean")
    return days.join(totals, DATE, "left").fillna(0, figures).select(DATE, *figures, "restated")


def partition_status(landed: DataFrame, target: Publication, start: dt.date, end: dt.date) -> DataFrame:
    """Per date: 'published' in all three marts, else 'ready' with landed rows, else 'missing'."""
    spark = landed.sparkSession
    counts = landed.groupBy(DATE).agg(F.count(F.lit(1)).alias("landed_rows"))
    shown = target.shown(spark)
    published = [d for _, d in shown if all((name, d) in shown for name in MART_NAMES)]
    out = calendar(spark, start, end, name=DATE).join(counts, DATE, "left").fillna(0, ["landed_rows"])
    status = (F.when(F.col(DATE).isin(published), "published").when(F.col("landed_rows") > 0, "ready").otherwise("missing"))
    return out.select(DATE, status.alias("status"), "landed_rows")


# ---- dashboard queries over the marts ---------------------------------------------------------

def daily_minutes(mart_type: DataFrame) -> DataFrame:
    return mart_type.groupBy(DATE).agg(F.sum("total_minutes").cast("long").alias("total_minutes"))


def weekend_split(mart_type: DataFrame) -> DataFrame:
    """Minutes and share on weekdays against weekends, per adult flag and overall."""
    by_flag = mart_type.groupBy("adult_content_flg", "is_weekend").agg(F.sum("total_minutes").alias("_m"))
    overall = mart_type.groupBy("is_weekend").agg(F.sum("total_minutes").alias("_m")) \
        .select(F.lit(None).cast("boolean").alias("adult_content_flg"), "is_weekend", "_m")
    both = by_flag.unionByName(overall)
    per_flag = Window.partitionBy("adult_content_flg")  # at most three flag values
    return both.select(
        "adult_content_flg", "is_weekend",
        F.when(F.col("is_weekend"), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
        F.col("_m").cast("long").alias("total_minutes"),
        F.try_divide(F.col("_m").cast("double"), F.sum("_m").over(per_flag).cast("double")).alias("share"))


def minutes_by_type(mart_type: DataFrame) -> DataFrame:
    per = mart_type.groupBy("main_content_type").agg(F.sum("total_minutes").cast("long").alias("total_minutes"),
                                                     F.sum("sessions").cast("long").alias("sessions"))
    ranked = global_rank(per, [F.col("total_minutes").desc_nulls_last(),
                               F.col("main_content_type").asc_nulls_last()], "rank")
    return ranked.select("main_content_type", "total_minutes", "sessions", F.col("rank").cast("int"))


def top_regions(mart_geo: DataFrame, k: int = 10) -> DataFrame:
    per = (mart_geo.where(F.col("usage_geo_id_name").isNotNull()).groupBy("usage_geo_id_name")
           .agg(F.sum("total_minutes").cast("long").alias("total_minutes"),
                F.sum("sessions").cast("long").alias("sessions")))
    top = top_k(per, [F.col("total_minutes").desc_nulls_last(), F.col("usage_geo_id_name").asc()], k)
    return top.select("usage_geo_id_name", "total_minutes", "sessions", F.col("rank").cast("int"))


def top_titles(mart_top: DataFrame, k: int = 10) -> DataFrame:
    """Top titles by minutes; ``user_days`` sums the daily distinct listeners."""
    per = (mart_top.where(F.col("main_content_name").isNotNull())
           .groupBy("main_content_type", "main_content_name")
           .agg(F.sum("total_minutes").cast("long").alias("total_minutes"),
                F.sum("unique_users").cast("long").alias("user_days")))
    top = top_k(per, [F.col("total_minutes").desc_nulls_last(), F.col("main_content_type").asc_nulls_last(),
                      F.col("main_content_name").asc()], k)
    return top.select("main_content_type", "main_content_name", "total_minutes", "user_days",
                      F.col("rank").cast("int"))


# ---- profiles of the raw log -------------------------------------------------------------------

def content_join_coverage(raw: DataFrame, content: DataFrame) -> DataFrame:
    """Rows and listeners kept or lost by the inner join to content."""
    ids = content.select("main_content_id").distinct().withColumn("_hit", F.lit(True))
    j = raw.select("puid", "main_content_id").join(ids, "main_content_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    agg = j.agg(F.count(F.lit(1)).alias("rows_total"), F.count_if(hit).alias("rows_matched"),
                F.count_distinct("puid").alias("users_total"),
                F.count_distinct(F.when(hit, F.col("puid"))).alias("users_matched"))
    return agg.select(
        F.col("rows_total").cast("long"), F.col("rows_matched").cast("long"),
        (F.col("rows_total") - F.col("rows_matched")).cast("long").alias("rows_unmatched"),
        F.col("users_total").cast("long"), F.col("users_matched").cast("long"),
        (F.col("users_total") - F.col("users_matched")).cast("long").alias("users_lost"),
        F.try_divide(F.col("rows_matched").cast("double"), F.col("rows_total").cast("double")).alias("match_rate"))


def daily_arrival_profile(raw: DataFrame) -> DataFrame:
    """Per business date (null for undated rows): rows, listeners, arrival window, late rows, repeated ids."""
    d = raw.withColumn(DATE, parse_iso_date("msk_business_dt_str"))
    late = F.col("loaded_at") >= F.date_add(F.col(DATE), 2).cast("timestamp_ntz")
    return d.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("puid").alias("users"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        (F.count(F.lit(1)) - F.count_distinct("audition_id")).alias("repeated_ids"))


def audition_repeat_profile(landed: DataFrame) -> DataFrame:
    """Exact copies, re-sent copies (differing only in loaded_at) and conflicting ids per date.

    Three nested aggregations, each combining map-side, so a heavily repeated
    event never gathers its copies in one task."""
    cols = landed.columns
    without_load = [c for c in cols if c != "loaded_at"]
    whole = landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    ignoring = whole.groupBy(*without_load).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_v"))
    per_id = ignoring.groupBy(DATE, "audition_id").agg(
        F.sum("_n").alias("_rows"), F.sum("_v").alias("_whole"), F.count(F.lit(1)).alias("_k"))
    return per_id.groupBy(DATE).agg(
        F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        (F.sum("_rows") - F.sum("_whole")).cast("long").alias("exact_surplus"),
        (F.sum("_whole") - F.sum("_k")).cast("long").alias("resent_surplus"),
        F.count_if(F.col("_k") > 1).cast("long").alias("conflicting_ids"))


def listening_null_profile(raw: DataFrame) -> DataFrame:
    return null_profile(raw)
