"""DuckDB SQL stating what the onboarding funnel analyses return, over
``app_events`` and ``ab_events``."""

# Step number of an event name (steps in order; install and open_web are one step).
_STEP = """CASE event_name WHEN 'install' THEN 1 WHEN 'open_web' THEN 1 WHEN 'introduction' THEN 2
  WHEN 'registration' THEN 3 WHEN 'main_page' THEN 4 WHEN 'onboarding_complete' THEN 5
  WHEN 'first_deposit' THEN 6 WHEN 'asset_purchase' THEN 7 WHEN 'second_deposit' THEN 8 END"""

_STEPS = """(SELECT * FROM (VALUES (1, 'install/open_web'), (2, 'introduction'), (3, 'registration'),
  (4, 'main_page'), (5, 'onboarding_complete'), (6, 'first_deposit'), (7, 'asset_purchase'),
  (8, 'second_deposit')) s(step_no, step))"""

_DAILY = """
users AS (
  SELECT f.user_id, f.first_day, p.platform FROM
    (SELECT user_id, min(first_dt) AS first_day FROM app_events GROUP BY 1) f
    JOIN (SELECT user_id, platform FROM (SELECT user_id, platform, row_number() OVER (
            PARTITION BY user_id ORDER BY event_ts, platform IS NULL, platform) AS rn FROM app_events) WHERE rn = 1) p
    USING (user_id)),
days AS (SELECT CAST(unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY)) AS DATE) AS first_dt
         FROM users),
plats AS (SELECT DISTINCT platform FROM users),
n AS (SELECT first_day AS first_dt, platform, count(*) AS n FROM users GROUP BY 1, 2),
daily AS (SELECT d.first_dt, pl.platform, coalesce(n.n, 0) AS new_users FROM days d, plats pl
          LEFT JOIN n ON n.first_dt = d.first_dt AND n.platform IS NOT DISTINCT FROM pl.platform)
"""

NEW_USERS_DAILY_SQL = f"""
WITH {_DAILY}
SELECT first_dt, platform, CAST(new_users AS BIGINT) AS new_users,
       CASE WHEN count(*) OVER w = 7 THEN avg(new_users) OVER w END AS ma7
FROM daily WINDOW w AS (PARTITION BY platform ORDER BY first_dt ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""

ONBOARDING_FUNNEL_SQL = f"""
WITH e AS (SELECT user_id, event_ts, platform, {_STEP} AS step_no FROM app_events),
r AS (SELECT user_id, step_no, platform FROM (
        SELECT user_id, step_no, platform, row_number() OVER (
          PARTITION BY user_id, step_no ORDER BY event_ts, platform IS NULL, platform) AS rn
        FROM e WHERE step_no IS NOT NULL) WHERE rn = 1),
c AS (SELECT platform, step_no, count(*) AS users FROM r GROUP BY 1, 2),
plats AS (SELECT DISTINCT platform FROM app_events)
SELECT pl.platform, CAST(s.step_no AS INTEGER) AS step_no, s.step, CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM plats pl, {_STEPS} s
LEFT JOIN c ON c.platform IS NOT DISTINCT FROM pl.platform AND c.step_no = s.step_no
"""

_COUNTS = f"""
counts AS (
  SELECT CAST(s.step_no AS INTEGER) AS step_no, s.step, CAST(coalesce(c.users, 0) AS BIGINT) AS users
  FROM {_STEPS} s LEFT JOIN (
    SELECT {_STEP} AS step_no, count(DISTINCT user_id) AS users FROM app_events GROUP BY 1) c USING (step_no))
"""

FUNNEL_FROM_START_SQL = f"""
WITH {_COUNTS}
SELECT step_no, step, users,
       CASE WHEN first_value(users) OVER (ORDER BY step_no) > 0
            THEN round_even(100.0 * users / first_value(users) OVER (ORDER BY step_no), 1) END AS pct_of_start
FROM counts
"""

FUNNEL_STEP_RATES_SQL = f"""
WITH {_COUNTS},
l AS (SELECT step_no, step, lag(users) OVER (ORDER BY step_no) AS prev_users, users FROM counts)
SELECT step_no, step, CAST(prev_users AS BIGINT) AS prev_users, users,
       CASE WHEN prev_users > 0 THEN 100.0 * users / prev_users ELSE 0.0 END AS rate
FROM l WHERE step_no > 1
"""

CONVERSION_BY_FIRST_COUNTRY_SQL = """
WITH reg AS (SELECT user_id, country_code FROM (
               SELECT user_id, country_code, row_number() OVER (
                 PARTITION BY user_id ORDER BY event_ts, country_code IS NULL, country_code) AS rn
               FROM app_events WHERE event_name = 'registration') WHERE rn = 1),
dep AS (SELECT DISTINCT user_id FROM app_events WHERE event_name = 'first_deposit'),
g AS (SELECT reg.country_code, count(*) AS users, count(dep.user_id) AS converted
      FROM reg LEFT JOIN dep USING (user_id) GROUP BY 1)
SELECT country_code, CAST(users AS BIGINT) AS users, CAST(converted AS BIGINT) AS converted,
       converted / users AS rate FROM g
"""

WEEKDAY_PROFILE_SQL = f"""
WITH {_DAILY},
t AS (SELECT first_dt, sum(new_users) AS n FROM daily GROUP BY 1),
w AS (SELECT isodow(first_dt) AS weekday, count(*) AS days, sum(n) AS s FROM t GROUP BY 1)
SELECT CAST(weekday AS INTEGER) AS weekday, CAST(days AS BIGINT) AS days, s / days AS mean_users,
       (s / days) / (sum(s) OVER () / sum(days) OVER ()) AS index
FROM w
"""

DEPOSIT_HISTOGRAM_SQL = """
WITH t AS (SELECT user_id, sum(amount) AS total FROM (SELECT DISTINCT * FROM app_events)
           WHERE event_name IN ('first_deposit', 'second_deposit') AND amount IS NOT NULL GROUP BY 1),
b AS (SELECT min(total) AS lo, max(total) AS hi, (max(total) - min(total)) / 20 AS width FROM t),
bins AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin_no),
c AS (SELECT CASE WHEN b.width = 0 THEN 1
                  ELSE least(CAST(floor((t.total - b.lo) / b.width) AS INTEGER) + 1, 20) END AS bin_no,
             count(*) AS users
      FROM t, b GROUP BY 1)
SELECT bins.bin_no, b.lo + (bins.bin_no - 1) * b.width AS lower, b.lo + bins.bin_no * b.width AS upper,
       CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM bins, b LEFT JOIN c ON c.bin_no = bins.bin_no
"""

ARM_FUNNEL_SQL = f"""
WITH single AS (SELECT user_id, min(test_group) AS test_group FROM ab_events GROUP BY 1
                HAVING count(DISTINCT test_group) = 1),
r AS (SELECT DISTINCT e.user_id, s.test_group, {_STEP} AS step_no FROM ab_events e JOIN single s USING (user_id)),
c AS (SELECT test_group, step_no, count(*) AS users FROM r WHERE step_no IS NOT NULL GROUP BY 1, 2),
g AS (SELECT a.test_group, s.step_no, s.step, coalesce(c.users, 0) AS users
      FROM (SELECT DISTINCT test_group FROM single) a, {_STEPS} s
      LEFT JOIN c ON c.test_group = a.test_group AND c.step_no = s.step_no)
SELECT test_group, CAST(step_no AS INTEGER) AS step_no, step, CAST(users AS BIGINT) AS users,
       100.0 * users / first_value(users) OVER (PARTITION BY test_group ORDER BY step_no) AS pct_of_start,
       CASE WHEN step_no = 1 THEN NULL
            WHEN lag(users) OVER (PARTITION BY test_group ORDER BY step_no) > 0
            THEN 100.0 * users / lag(users) OVER (PARTITION BY test_group ORDER BY step_no) ELSE 0.0 END
         AS step_rate
FROM g
"""


def _log_profile(table: str) -> str:
    return f"""
SELECT '{table}' AS log, CAST(event_ts AS DATE) AS event_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(sum(n - 1) AS BIGINT) AS surplus,
       CAST(sum(n) FILTER (WHERE country_code IS NULL) AS BIGINT) AS null_country,
       CAST(sum(n) FILTER (WHERE event_ts < first_ts) AS BIGINT) AS before_first
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY 1, 2"""


EVENT_LOG_PROFILE_SQL = f"""
WITH p AS ({_log_profile("app_events")} UNION ALL {_log_profile("ab_events")})
SELECT log, event_date, rows, users, surplus, coalesce(null_country, 0) AS null_country,
       coalesce(before_first, 0) AS before_first FROM p
"""

SQL = {
    "new_users_daily": NEW_USERS_DAILY_SQL,
    "onboarding_funnel": ONBOARDING_FUNNEL_SQL,
    "funnel_from_start": FUNNEL_FROM_START_SQL,
    "funnel_step_rates": FUNNEL_STEP_RATES_SQL,
    "conversion_by_first_country": CONVERSION_BY_FIRST_COUNTRY_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "deposit_histogram": DEPOSIT_HISTOGRAM_SQL,
    "arm_funnel": ARM_FUNNEL_SQL,
    "event_log_profile": EVENT_LOG_PROFILE_SQL,
}
