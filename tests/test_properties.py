"""Properties: results do not depend on partitioning, the waterfall adds up, a
range backfill equals one run per date, and the plans prune and broadcast."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.ordered import running_total
from ledgerlens.plans import jobs
from ledgerlens.plans import listening as L
from ledgerlens.plans import retail as R
from ledgerlens.session import new_work_dir
from ledgerlens.sources import landing
from ledgerlens.sources.publication import Publication
from ledgerlens.sources.tables import AUDITIONS
from tests.compare import data_dir, normalized


def test_running_total_ignores_bucket_count(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 101).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id")]
    runs = [{r["id"]: (r["cum"], r["pos"]) for r in running_total(df, order, value="v", buckets=b).collect()}
            for b in (1, 4, 13)]
    assert runs[0] == runs[1] == runs[2]


def test_marts_ignore_shuffle_partitions(spark):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append(normalized([tuple(r) for r in jobs.mart_content_top(spark, folder).collect()]))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_waterfall_removals_add_up(spark):
    folder = data_dir("sf0.001")
    w = jobs.cleaning_waterfall(spark, folder).orderBy("step_no").collect()
    clean = jobs.clean_sales(spark, folder).count()
    assert w[-1]["rows_left"] == clean
    assert sum(r["rows_removed"] for r in w) == w[0]["rows_left"] - clean


def test_backfill_equals_daily_runs(spark):
    landed = jobs._land_for_run(spark, data_dir("sf0.001"), dt.date(2025, 5, 1), dt.date(2025, 5, 4))
    content = spark.read.parquet(f"{data_dir('sf0.001')}/content.parquet")
    rows = landing.read_landed(spark, landed, AUDITIONS)
    # Made-up negative minutes on one date: its gate fails.
    rows = rows.withColumn("hours_sessions_long", F.when(F.col("business_dt") == "2025-05-02", -5.0).otherwise(F.col("hours_sessions_long")))
    days = [dt.date(2025, 5, d) for d in range(1, 5)]
    whole, daily = (Publication(new_work_dir(spark, name)) for name in ("marts-whole", "marts-daily"))
    outcome = L.publish_range(rows, content, whole, days[0], days[-1]).collect()
    one_by_one = [r for d in days for r in L.publish_range(rows, content, daily, d, d).collect()]
    assert sorted(map(tuple, outcome)) == sorted(map(tuple, one_by_one))
    assert {r["business_dt"] for r in outcome if not r["published"]} == {days[1]}
    for name, schema in L.MART_SCHEMAS.items():
        assert normalized(map(tuple, whole.read(spark, name, schema).collect())) == normalized(map(tuple, daily.read(spark, name, schema).collect()))


def test_prepared_events_prune_columns_and_broadcast_content(spark):
    plan = jobs.prepare_auditions(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "audition_id" in line][0]
    assert "app_version" not in scan and "usage_platform_ru" not in scan


def test_period_filter_reaches_the_scan(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        lines = spark.read.parquet(f"{data_dir('sf0.001')}/invoice_lines.parquet")
        plan = lines.where(R.in_period(dt.date(2024, 6, 1), dt.date(2025, 6, 1)))._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThanOrEqual(invoice_date" in plan and "LessThan(invoice_date" in plan
