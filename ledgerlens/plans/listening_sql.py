"""DuckDB SQL stating what the listening analyses return, over the raw tables
``auditions`` and ``content``.  Used to check the Spark plans."""

# Landed rows: the business-date text parsed when it is a real yyyy-MM-dd date.
LANDED_SQL = """
SELECT usage_geo_id, audition_id, puid, usage_platform_ru, app_version, adult_content_flg, hours,
       hours_sessions_long, kids_content_flg, main_content_id, usage_geo_id_name, usage_country_name, loaded_at,
       CAST(try_strptime(msk_business_dt_str, '%Y-%m-%d') AS DATE) AS business_dt
FROM auditions
WHERE regexp_full_match(msk_business_dt_str, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(msk_business_dt_str, '%Y-%m-%d') IS NOT NULL
"""

# Prepared events: minutes, weekend flag, known adult flag, known content, one row
# per (date, event id) keeping the latest load, then most minutes (then the largest other values).
PREPARED_EVENTS_SQL = f"""
WITH landed AS ({LANDED_SQL}),
ev AS (
  SELECT l.*, TRY_CAST(trunc(hours_sessions_long * 60) AS INTEGER) AS minutes,
         dayofweek(business_dt) IN (0, 6) AS is_weekend
  FROM landed l WHERE adult_content_flg IS NOT NULL
),
j AS (
  SELECT e.*, c.main_content_type, c.main_content_name FROM ev e JOIN content c USING (main_content_id)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY business_dt, audition_id
    ORDER BY loaded_at DESC, minutes DESC NULLS LAST, puid DESC NULLS LAST, main_content_id DESC NULLS LAST,
             main_content_type DESC NULLS LAST, main_content_name DESC NULLS LAST,
             adult_content_flg DESC NULLS LAST, kids_content_flg DESC NULLS LAST, is_weekend DESC NULLS LAST,
             usage_country_name DESC NULLS LAST, usage_geo_id_name DESC NULLS LAST) AS rn
  FROM j
)
SELECT business_dt, audition_id, puid, main_content_id, main_content_type, main_content_name, adult_content_flg,
       kids_content_flg, is_weekend, minutes, usage_country_name, usage_geo_id_name
FROM ranked WHERE rn = 1
"""

_MEASURES = """CAST(sum(minutes) AS BIGINT) AS total_minutes, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT puid) AS BIGINT) AS unique_users"""

MART_CONTENT_TYPE_SQL = f"""
WITH p AS ({PREPARED_EVENTS_SQL})
SELECT business_dt, main_content_type, adult_content_flg, kids_content_flg, is_weekend, {_MEASURES}
FROM p GROUP BY ALL
"""

MART_GEO_SQL = f"""
WITH p AS ({PREPARED_EVENTS_SQL})
SELECT business_dt, usage_country_name, usage_geo_id_name, {_MEASURES}
FROM p GROUP BY ALL
"""

MART_CONTENT_TOP_SQL = f"""
WITH p AS ({PREPARED_EVENTS_SQL})
SELECT business_dt, main_content_id, main_content_name, main_content_type, {_MEASURES}
FROM p GROUP BY ALL
"""

DAILY_MINUTES_SQL = f"""
WITH m AS ({MART_CONTENT_TYPE_SQL})
SELECT business_dt, CAST(sum(total_minutes) AS BIGINT) AS total_minutes FROM m GROUP BY business_dt
"""

WEEKEND_SPLIT_SQL = f"""
WITH m AS ({MART_CONTENT_TYPE_SQL}),
g AS (
  SELECT adult_content_flg, is_weekend, sum(total_minutes) AS mins FROM m GROUP BY 1, 2
  UNION ALL
  SELECT NULL, is_weekend, sum(total_minutes) FROM m GROUP BY 2
)
SELECT adult_content_flg, is_weekend, CASE WHEN is_weekend THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(mins AS BIGINT) AS total_minutes,
       mins / sum(mins) OVER (PARTITION BY adult_content_flg) AS share
FROM g
"""

MINUTES_BY_TYPE_SQL = f"""
WITH m AS ({MART_CONTENT_TYPE_SQL}),
g AS (SELECT main_content_type, CAST(sum(total_minutes) AS BIGINT) AS total_minutes,
             CAST(sum(sessions) AS BIGINT) AS sessions FROM m GROUP BY 1)
SELECT main_content_type, total_minutes, sessions,
       CAST(row_number() OVER (ORDER BY total_minutes DESC NULLS LAST, main_content_type ASC NULLS LAST) AS INTEGER)
       AS rank
FROM g
"""

TOP_REGIONS_SQL = f"""
WITH m AS ({MART_GEO_SQL}),
g AS (SELECT usage_geo_id_name, CAST(sum(total_minutes) AS BIGINT) AS total_minutes,
             CAST(sum(sessions) AS BIGINT) AS sessions
      FROM m WHERE usage_geo_id_name IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_minutes DESC NULLS LAST, usage_geo_id_name) AS INTEGER)
             AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
"""

TOP_TITLES_SQL = f"""
WITH m AS ({MART_CONTENT_TOP_SQL}),
g AS (SELECT main_content_type, main_content_name, CAST(sum(total_minutes) AS BIGINT) AS total_minutes,
             CAST(sum(unique_users) AS BIGINT) AS user_days
      FROM m WHERE main_content_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_minutes DESC NULLS LAST, main_content_type ASC NULLS LAST,
                                        main_content_name) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
"""

_GATE_PER_MART = """
SELECT '{name}' AS mart, d.business_dt,
       CAST(coalesce(s.row_count, 0) AS BIGINT) AS row_count,
       CAST(coalesce(s.negative_rows, 0) AS BIGINT) AS negative_rows,
       CAST(coalesce(s.users_over_sessions, 0) AS BIGINT) AS users_over_sessions,
       CAST(coalesce(s.duplicate_key_rows, 0) AS BIGINT) AS duplicate_key_rows
FROM days d LEFT JOIN (
  SELECT business_dt, count(*) AS row_count,
         count(*) FILTER (WHERE total_minutes < 0 OR sessions < 0 OR unique_users < 0) AS negative_rows,
         count(*) FILTER (WHERE unique_users > sessions) AS users_over_sessions,
         count(*) - count(DISTINCT {key}) AS duplicate_key_rows
  FROM {name} GROUP BY business_dt) s USING (business_dt)
"""

MART_QUALITY_REPORT_SQL = f"""
WITH landed AS ({LANDED_SQL}),
days AS (SELECT CAST(unnest(generate_series(min(business_dt), max(business_dt), INTERVAL 1 DAY)) AS DATE)
                AS business_dt FROM landed),
mart_content_type AS ({MART_CONTENT_TYPE_SQL}),
mart_geo AS ({MART_GEO_SQL}),
mart_content_top AS ({MART_CONTENT_TOP_SQL}),
r AS (
  {_GATE_PER_MART.format(name="mart_content_type",
                         key="row(main_content_type, adult_content_flg, kids_content_flg, is_weekend)")}
  UNION ALL
  {_GATE_PER_MART.format(name="mart_geo", key="row(usage_country_name, usage_geo_id_name)")}
  UNION ALL
  {_GATE_PER_MART.format(name="mart_content_top", key="row(main_content_id)")}
)
SELECT *, row_count > 0 AND negative_rows = 0 AND users_over_sessions = 0 AND duplicate_key_rows = 0 AS passed
FROM r
"""

MART_BACKFILL_SQL = f"""
WITH q AS ({MART_QUALITY_REPORT_SQL}),
ok AS (SELECT business_dt, bool_and(passed) AS all_passed FROM q GROUP BY 1)
SELECT q.mart, q.business_dt, q.row_count, q.passed, ok.all_passed AS published
FROM q JOIN ok USING (business_dt)
"""

DAILY_MART_RUN_SQL = f"""
WITH b AS ({MART_BACKFILL_SQL})
SELECT mart, business_dt, row_count, passed, published FROM b WHERE business_dt = DATE '2025-04-15'
"""

RAW_PARTITION_STATUS_SQL = f"""
WITH landed AS ({LANDED_SQL}),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-03-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE)
                AS business_dt),
c AS (SELECT business_dt, count(*) AS n FROM landed GROUP BY 1)
SELECT d.business_dt, CASE WHEN coalesce(c.n, 0) > 0 THEN 'ready' ELSE 'missing' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS landed_rows
FROM days d LEFT JOIN c USING (business_dt)
"""

MART_REFRESH_ON_ARRIVAL_SQL = f"""
WITH b AS ({MART_BACKFILL_SQL}),
live AS (SELECT DISTINCT business_dt FROM b WHERE published),
mart_content_type AS ({MART_CONTENT_TYPE_SQL}),
mart_geo AS ({MART_GEO_SQL}),
mart_content_top AS ({MART_CONTENT_TOP_SQL}),
u AS (
  SELECT 'mart_content_type' AS mart, business_dt, sessions, total_minutes FROM mart_content_type
  UNION ALL SELECT 'mart_geo', business_dt, sessions, total_minutes FROM mart_geo
  UNION ALL SELECT 'mart_content_top', business_dt, sessions, total_minutes FROM mart_content_top
)
SELECT mart, business_dt, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(total_minutes) AS BIGINT) AS total_minutes
FROM u JOIN live USING (business_dt) GROUP BY 1, 2
"""

LAND_AUDITIONS_SQL = LANDED_SQL

PREPARE_AUDITIONS_SQL = PREPARED_EVENTS_SQL

CONTENT_JOIN_COVERAGE_SQL = """
WITH j AS (
  SELECT a.puid, a.main_content_id IN (SELECT main_content_id FROM content) AS hit FROM auditions a
), s AS (
  SELECT count(*) AS rows_total, count(*) FILTER (WHERE coalesce(hit, false)) AS rows_matched,
         count(DISTINCT puid) AS users_total,
         count(DISTINCT puid) FILTER (WHERE coalesce(hit, false)) AS users_matched
  FROM j
)
SELECT CAST(rows_total AS BIGINT) AS rows_total, CAST(rows_matched AS BIGINT) AS rows_matched,
       CAST(rows_total - rows_matched AS BIGINT) AS rows_unmatched, CAST(users_total AS BIGINT) AS users_total,
       CAST(users_matched AS BIGINT) AS users_matched, CAST(users_total - users_matched AS BIGINT) AS users_lost,
       rows_matched / rows_total AS match_rate
FROM s
"""

DAILY_ARRIVAL_PROFILE_SQL = """
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(msk_business_dt_str, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(msk_business_dt_str, '%Y-%m-%d') AS DATE) END AS business_dt
  FROM auditions
)
SELECT business_dt, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT puid) AS BIGINT) AS users,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(business_dt + INTERVAL 2 DAY AS TIMESTAMP)) AS BIGINT)
         AS late_rows,
       CAST(count(*) - count(DISTINCT audition_id) AS BIGINT) AS repeated_ids
FROM d GROUP BY business_dt
"""

AUDITION_REPEAT_PROFILE_SQL = f"""
WITH l AS ({LANDED_SQL}),
per_id AS (
  SELECT business_dt, audition_id, count(*) AS n,
         count(DISTINCT row(usage_geo_id, puid, usage_platform_ru, app_version, adult_content_flg, hours,
                            hours_sessions_long, kids_content_flg, main_content_id, usage_geo_id_name,
                            usage_country_name, loaded_at)) AS whole,
         count(DISTINCT row(usage_geo_id, puid, usage_platform_ru, app_version, adult_content_flg, hours,
                            hours_sessions_long, kids_content_flg, main_content_id, usage_geo_id_name,
                            usage_country_name)) AS k
  FROM l GROUP BY 1, 2
)
SELECT business_dt, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_ids,
       CAST(sum(n) - sum(whole) AS BIGINT) AS exact_surplus, CAST(sum(whole) - sum(k) AS BIGINT) AS resent_surplus,
       CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS conflicting_ids
FROM per_id GROUP BY business_dt
"""

_AUDITION_COLUMNS = ["usage_geo_id", "audition_id", "puid", "usage_platform_ru", "msk_business_dt_str",
                     "app_version", "adult_content_flg", "hours", "hours_sessions_long", "kids_content_flg",
                     "main_content_id", "usage_geo_id_name", "usage_country_name", "loaded_at"]

LISTENING_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS share FROM auditions" for c in _AUDITION_COLUMNS)

MART_DATE_REPAIR_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS mart, business_dt, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(sessions) AS BIGINT) AS sessions,
       '{name}' = 'mart_geo' AND business_dt = DATE '2025-04-15' AS rewritten
FROM ({sql}) GROUP BY business_dt""" for name, sql in [
    ("mart_content_type", MART_CONTENT_TYPE_SQL), ("mart_geo", MART_GEO_SQL), ("mart_content_top", MART_CONTENT_TOP_SQL)])

# The same marts from the rows that had come by the end of the day after their date.
_TIMELY_LOG = "auditions WHERE loaded_at < CAST(try_strptime(msk_business_dt_str, '%Y-%m-%d') AS DATE) + INTERVAL 2 DAY AND"


def _timely(sql: str) -> str:
    return sql.replace("auditions\nWHERE", _TIMELY_LOG)


def _rows(sql: str) -> str:
    return f"SELECT business_dt, md5(CAST(m AS VARCHAR)) FROM ({sql}) m"


_CHANGED_ROWS = " UNION ALL ".join(f"({_rows(a)} EXCEPT {_rows(b)})" for sql in (MART_CONTENT_TYPE_SQL, MART_GEO_SQL, MART_CONTENT_TOP_SQL)
                                   for a, b in [(sql, _timely(sql)), (_timely(sql), sql)])
DAILY_FIGURES_RESTATED_SQL = f"""
WITH days AS (SELECT DISTINCT business_dt FROM ({LANDED_SQL})),
early AS (SELECT business_dt, count(*) AS sessions, sum(minutes) AS minutes FROM ({_timely(PREPARED_EVENTS_SQL)}) GROUP BY 1),
late AS (SELECT business_dt, count(*) AS sessions, sum(minutes) AS minutes FROM ({PREPARED_EVENTS_SQL}) GROUP BY 1),
changed AS (SELECT DISTINCT business_dt FROM ({_CHANGED_ROWS}))
SELECT d.business_dt, CAST(coalesce(e.sessions, 0) AS BIGINT) AS first_sessions, CAST(coalesce(l.sessions, 0) AS BIGINT) AS final_sessions,
       CAST(coalesce(e.minutes, 0) AS BIGINT) AS first_minutes, CAST(coalesce(l.minutes, 0) AS BIGINT) AS final_minutes,
       d.business_dt IN (SELECT business_dt FROM changed) AS restated
FROM days d LEFT JOIN early e USING (business_dt) LEFT JOIN late l USING (business_dt)
"""

SQL = {
    "mart_date_repair": MART_DATE_REPAIR_SQL,
    "daily_figures_restated": DAILY_FIGURES_RESTATED_SQL,
    "land_auditions": LAND_AUDITIONS_SQL,
    "prepare_auditions": PREPARE_AUDITIONS_SQL,
    "mart_content_type": MART_CONTENT_TYPE_SQL,
    "mart_geo": MART_GEO_SQL,
    "mart_content_top": MART_CONTENT_TOP_SQL,
    "mart_quality_report": MART_QUALITY_REPORT_SQL,
    "mart_backfill": MART_BACKFILL_SQL,
    "daily_mart_run": DAILY_MART_RUN_SQL,
    "raw_partition_status": RAW_PARTITION_STATUS_SQL,
    "mart_refresh_on_arrival": MART_REFRESH_ON_ARRIVAL_SQL,
    "daily_minutes": DAILY_MINUTES_SQL,
    "weekend_split": WEEKEND_SPLIT_SQL,
    "minutes_by_type": MINUTES_BY_TYPE_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "top_titles": TOP_TITLES_SQL,
    "content_join_coverage": CONTENT_JOIN_COVERAGE_SQL,
    "daily_arrival_profile": DAILY_ARRIVAL_PROFILE_SQL,
    "audition_repeat_profile": AUDITION_REPEAT_PROFILE_SQL,
    "listening_null_profile": LISTENING_NULL_PROFILE_SQL,
}
