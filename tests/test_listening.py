"""Listening marts: derived columns, join and dedup, mart shape, gate and idempotent publishing."""

import datetime as dt

import pytest

from ledgerlens.plans import listening as L
from ledgerlens.session import new_work_dir
from ledgerlens.sources import landing
from ledgerlens.sources.publication import Publication

LANDED = ("usage_geo_id int, audition_id bigint, puid string, usage_platform_ru string, app_version string, "
          "adult_content_flg boolean, hours double, hours_sessions_long double, kids_content_flg boolean, "
          "main_content_id string, usage_geo_id_name string, usage_country_name string, loaded_at timestamp_ntz, "
          "business_dt date")
CONTENT = ("main_content_id string, main_content_type string, main_content_name string, "
           "main_content_duration_hours double, published_topic_title_list string, main_author_id string")


def _play(number, when, title="m7", listener="aa", long_hours=0.25, adult=False, region="North Oblast", hour=3):
    """One made-up landed row, loaded at ``hour`` of the next day."""
    day = dt.date.fromisoformat(when)
    return (40, number, listener, "ios", "9.2", adult, long_hours, long_hours, True, title, region, "Freedonia",
            dt.datetime.combine(day + dt.timedelta(days=1), dt.time(hour)), day)


def _titles(spark):
    return spark.createDataFrame([("m7", "Book", "Low Tide", None, "[]", "w1"), ("m8", "Comicbook", None, None, None, None)], CONTENT)


def _prepared(spark, plays):
    return L.prepare_events(spark.createDataFrame(plays, LANDED), _titles(spark))


def test_weekend_flag_over_a_whole_week(spark):
    days = [f"2025-04-{d:02d}" for d in range(7, 14)]  # Monday to Sunday
    flags = {r["business_dt"].isoweekday(): r["is_weekend"] for r in _prepared(spark, [_play(i, d) for i, d in enumerate(days)]).collect()}
    assert [d for d, weekend in flags.items() if weekend] == [6, 7] and len(flags) == 7


def test_resent_event_keeps_its_latest_copy(spark):
    plays = [_play(5, "2025-04-08", long_hours=0.2, hour=2), _play(5, "2025-04-08", long_hours=0.6, hour=9), _play(5, "2025-04-08", long_hours=0.4, hour=4)]
    assert [r["minutes"] for r in _prepared(spark, plays).collect()] == [36]


def test_marts_agree_on_minutes_and_split_listeners(spark):
    plays = [_play(1, "2025-04-08", listener="aa"), _play(2, "2025-04-08", listener="bb", title="m8"),
             _play(3, "2025-04-08", listener="aa", region="East Province"), _play(4, "2025-04-09", title="gone"),
             _play(6, "2025-04-09", adult=None)]
    marts = {name: mart.collect() for name, mart in L.build_marts(_prepared(spark, plays)).items()}
    assert {name: sum(r["total_minutes"] for r in rows) for name, rows in marts.items()} == dict.fromkeys(marts, 45)
    assert sorted((r["usage_geo_id_name"], r["unique_users"]) for r in marts["mart_geo"]) == [("East Province", 1), ("North Oblast", 2)]
    assert sorted((r["main_content_id"], r["sessions"], r["unique_users"]) for r in marts["mart_content_top"]) == [("m7", 2, 1), ("m8", 1, 1)]


def test_gate_reports_every_failure(spark):
    schema = "business_dt date, main_content_id string, main_content_name string, main_content_type string, " \
             "total_minutes bigint, sessions bigint, unique_users bigint"
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    mart = spark.createDataFrame([
        (d1, "c1", "n", "t", -5, 1, 1),
        (d2, "c1", "n", "t", 5, 1, 2),
        (d3, None, "n", "t", 5, 2, 1), (d3, None, "n", "t", 5, 2, 1)], schema)
    days = spark.createDataFrame([(d1,), (d2,), (d3,), (dt.date(2026, 1, 4),)], "business_dt date")
    rep = {r["business_dt"]: r for r in L.check_mart(mart, "mart_content_top", days).collect()}
    assert rep[d1]["negative_rows"] == 1 and not rep[d1]["passed"]
    assert rep[d2]["users_over_sessions"] == 1 and not rep[d2]["passed"]
    assert rep[d3]["duplicate_key_rows"] == 1 and not rep[d3]["passed"]
    assert rep[dt.date(2026, 1, 4)]["row_count"] == 0 and not rep[dt.date(2026, 1, 4)]["passed"]


def _publish(spark, target, plays, first, last=None):
    return L.publish_range(spark.createDataFrame(plays, LANDED), _titles(spark), target, first, last or first).collect()


def _shown(spark, target, name="mart_geo"):
    return {r["business_dt"]: (r["sessions"], r["total_minutes"]) for r in target.read(spark, name, L.MART_SCHEMAS[name]).collect()}


TUESDAY, WEDNESDAY = dt.date(2025, 4, 8), dt.date(2025, 4, 9)


def test_reload_replaces_only_its_dates(spark):
    target = Publication(new_work_dir(spark, "marts-test"))
    _publish(spark, target, [_play(1, "2025-04-08"), _play(2, "2025-04-09", long_hours=0.5)], TUESDAY, WEDNESDAY)
    for _ in range(2):  # a rerun is idempotent
        _publish(spark, target, [_play(1, "2025-04-08", long_hours=0.75), _play(7, "2025-04-08", listener="bb")], TUESDAY)
    assert _shown(spark, target) == {TUESDAY: (2, 60), WEDNESDAY: (1, 30)}


def test_failing_date_keeps_earlier_publication(spark):
    target = Publication(new_work_dir(spark, "marts-test"))
    for hours, published in ((0.25, True), (-0.5, False)):
        assert {r["published"] for r in _publish(spark, target, [_play(1, "2025-04-08", long_hours=hours)], TUESDAY)} == {published}
    assert _shown(spark, target) == {TUESDAY: (1, 15)}


def test_failure_between_two_marts_leaves_earlier_publication_whole(spark, monkeypatch):
    target = Publication(new_work_dir(spark, "marts-test"))
    _publish(spark, target, [_play(1, "2025-04-08")], TUESDAY)
    write = Publication.write

    def breaks_at_last(self, rows, table, version):
        if table == L.MART_NAMES[-1]:
            raise OSError("made-up failure")
        return write(self, rows, table, version)

    monkeypatch.setattr(Publication, "write", breaks_at_last)
    with pytest.raises(OSError):
        _publish(spark, target, [_play(1, "2025-04-08", long_hours=2.0)], TUESDAY)
    assert [_shown(spark, target, name) for name in L.MART_NAMES] == [{TUESDAY: (1, 15)}] * 3
    monkeypatch.undo()
    assert target.remove_superseded(spark) == 2 and _shown(spark, target) == {TUESDAY: (1, 15)}


def test_second_backfill_rewrites_only_changed_dates(spark):
    target = Publication(new_work_dir(spark, "marts-test"))
    plays = [_play(1, "2025-04-08"), _play(2, "2025-04-09")]
    _publish(spark, target, plays, TUESDAY, WEDNESDAY)
    before = target.shown(spark)
    again = _publish(spark, target, [*reversed(plays), _play(3, "2025-04-09")], TUESDAY, WEDNESDAY)
    after = target.shown(spark)
    assert {day for key, day in before if before[key, day].version != after[key, day].version} == {WEDNESDAY}
    assert len(again) == 6 and all(r["published"] and r["row_count"] == 1 for r in again)


def test_repair_rewrites_one_date_of_one_mart(spark):
    target, content = Publication(new_work_dir(spark, "marts-test")), _titles(spark)
    plays = spark.createDataFrame([_play(1, "2025-04-08"), _play(2, "2025-04-09", long_hours=-1.0)], LANDED)
    L.store_marts(plays, content, target)
    before = target.shown(spark)
    L.repair_date(spark.createDataFrame([_play(1, "2025-04-08", long_hours=1.0)], LANDED), content, target, "mart_geo", TUESDAY)
    assert _shown(spark, target) == {TUESDAY: (1, 60), WEDNESDAY: (1, -60)}
    assert [k for k, e in target.shown(spark).items() if before[k] != e] == [("mart_geo", TUESDAY)]
    L.repair_date(spark.createDataFrame([], LANDED), content, target, "mart_geo", TUESDAY)
    assert _shown(spark, target) == {WEDNESDAY: (1, -60)} and _shown(spark, target, "mart_content_top")[TUESDAY] == (1, 15)


def test_restated_dates_are_those_that_late_rows_change(spark):
    target = Publication(new_work_dir(spark, "marts-test"))
    late = lambda play, days: (*play[:12], play[12] + dt.timedelta(days=days), play[13])
    plays = [_play(1, "2025-04-07"), late(_play(1, "2025-04-07"), 4),  # sent again without a change
             _play(2, "2025-04-08"), late(_play(3, "2025-04-08"), 4),
             late(_play(4, "2025-04-09"), 4)]
    rows = L.restate_figures(spark.createDataFrame(plays, LANDED), _titles(spark), target).orderBy("business_dt").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 1, 15, 15, False), (1, 2, 15, 30, True), (0, 1, 0, 15, True)]
    assert _shown(spark, target) == {dt.date(2025, 4, 7): (1, 15), TUESDAY: (2, 30), WEDNESDAY: (1, 15)}


def test_marts_of_each_state_are_built_once(spark, monkeypatch):
    built, build = [], L.build_mart
    monkeypatch.setattr(L, "build_mart", lambda events, name: built.append(name) or build(events, name))
    late = _play(2, "2025-04-08")
    plays = [_play(1, "2025-04-08"), (*late[:12], late[12] + dt.timedelta(days=4), late[13])]
    rows = L.restate_figures(spark.createDataFrame(plays, LANDED), _titles(spark), Publication(new_work_dir(spark, "marts-test"))).collect()
    assert [r["restated"] for r in rows] == [True] and sorted(built) == sorted(2 * L.MART_NAMES)


def test_partition_filter_reaches_the_scan(spark):
    path = new_work_dir(spark, "landed-test")
    raw = spark.createDataFrame(
        [(1, 10, "p", "web", "2026-06-08", "1", True, 1.0, 1.0, False, "c1", "R", "C", dt.datetime(2026, 6, 9))],
        "usage_geo_id int, audition_id bigint, puid string, usage_platform_ru string, msk_business_dt_str string, "
        "app_version string, adult_content_flg boolean, hours double, hours_sessions_long double, "
        "kids_content_flg boolean, main_content_id string, usage_geo_id_name string, usage_country_name string, "
        "loaded_at timestamp_ntz")
    report = landing.land_raw(raw, path)
    assert (report.rows, report.days) == (1, 1)
    from ledgerlens.sources.tables import AUDITIONS
    df = landing.read_landed(spark, path, AUDITIONS, start=dt.date(2026, 6, 8), end=dt.date(2026, 6, 8))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "business_dt" in plan
