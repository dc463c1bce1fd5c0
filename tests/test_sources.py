"""CSV sources and sinks: declared-schema raw logs, header CSV with timestamps, UTF-8 export."""

import datetime as dt

from ledgerlens.plans import assortment as A
from ledgerlens.session import new_work_dir
from ledgerlens.sources import landing
from ledgerlens.sources.tables import AUDITIONS, read_csv_with_timestamps, read_raw_csv
from tests.compare import data_dir


def test_headerless_raw_log_with_declared_schema(spark):
    path = new_work_dir(spark, "raw-csv")
    # Made-up raw log lines; the second one has a malformed business date.
    lines = ["7,11,abc,web,2025-03-03,6.0,true,0.5,0.25,false,m1,North Oblast,Varnia,2025-03-04 01:00:00",
             "7,12,abd,ios,15.04.2025,6.0,false,1.0,1.0,false,m2,North Oblast,Varnia,2025-03-04 02:00:00"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    raw = read_raw_csv(spark, path, AUDITIONS)
    assert raw.schema == AUDITIONS and raw.count() == 2
    report = landing.land_raw(raw, new_work_dir(spark, "landed"))
    assert (report.rows, report.days) == (1, 1)


def test_header_csv_with_timestamps(spark):
    path = new_work_dir(spark, "visits-csv")
    df = spark.createDataFrame([(1, "organic", "2025-01-01 10:00:00"), (2, None, "bad")],
                               "user_id bigint, channel string, session_start string")
    df.coalesce(1).write.option("header", True).csv(path)
    got = read_csv_with_timestamps(spark, path, ["session_start"]).orderBy("user_id").collect()
    assert got[0]["session_start"] == dt.datetime(2025, 1, 1, 10) and got[1]["session_start"] is None


def test_review_export_round_trip(spark):
    job = A.AssortmentJob(spark.read.parquet(f"{data_dir('sf0.001')}/invoice_lines.parquet"))
    path = job.export_review(new_work_dir(spark, "review-csv"))
    back = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    review = job.review()
    assert back.columns == review.columns and back.count() == review.count()
    a = {r["stock_code"]: r["recommendation"] for r in back.collect()}
    b = {r["stock_code"]: r["recommendation"] for r in review.collect()}
    assert a == b
