"""DuckDB SQL stating what the cohort and unit-economics analyses return, over
``visits``, ``purchases`` and ``ad_costs``."""


def _first_value_sql(col: str) -> str:
    return f"""(SELECT user_id, {col} FROM (
      SELECT user_id, {col}, row_number() OVER (PARTITION BY user_id ORDER BY session_start, {col} IS NULL, {col})
             AS rn FROM visits) WHERE rn = 1)"""


# One profile per user: first session, first known channel, device and region of the first session.
PROFILES_SQL = f"""
WITH f AS (SELECT user_id, min(session_start) AS first_ts FROM visits GROUP BY 1),
ch AS (SELECT user_id, channel FROM (
         SELECT user_id, channel, row_number() OVER (PARTITION BY user_id ORDER BY session_start, channel) AS rn
         FROM visits WHERE channel IS NOT NULL) WHERE rn = 1),
dv AS {_first_value_sql("device")},
rg AS {_first_value_sql("region")}
SELECT f.user_id, f.first_ts, ch.channel, dv.device, rg.region, CAST(f.first_ts AS DATE) AS dt,
       CAST(date_trunc('month', CAST(f.first_ts AS DATE)) AS DATE) AS month,
       CAST(date_trunc('week', CAST(f.first_ts AS DATE)) AS DATE) AS week
FROM f LEFT JOIN ch USING (user_id) LEFT JOIN dv USING (user_id) LEFT JOIN rg USING (user_id)
"""

CAC_SQL = f"""
WITH p AS ({PROFILES_SQL}),
n AS (SELECT dt, channel, count(*) AS new_users FROM p WHERE channel IS NOT NULL GROUP BY 1, 2),
c AS (SELECT n.dt, n.channel, a.costs / n.new_users AS cac FROM n JOIN ad_costs a USING (dt, channel))
SELECT p.user_id, p.dt, p.channel, c.cac FROM p LEFT JOIN c USING (dt, channel)
"""

LIFETIMES_SQL = f"""
WITH p AS ({PROFILES_SQL}),
b AS (SELECT DISTINCT user_id, event_dt, revenue FROM purchases)
SELECT b.user_id, b.event_dt, b.revenue, p.first_ts, p.channel, p.dt, p.month, p.week,
       CAST(floor((epoch_us(b.event_dt) - epoch_us(p.first_ts)) / 86400000000.0) AS INTEGER) AS lifetime
FROM b JOIN p USING (user_id)
"""

ACTIVE_USERS_SQL = f"""
WITH p AS ({PROFILES_SQL}),
v AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS d FROM visits),
j AS (SELECT v.user_id, v.d, p.channel FROM v LEFT JOIN p USING (user_id)),
x AS (SELECT 'day' AS grain, d AS period, channel, user_id FROM j
      UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), channel, user_id FROM j)
SELECT grain, period, channel, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM x GROUP BY ALL
UNION ALL
SELECT grain, period, 'all', CAST(count(DISTINCT user_id) AS BIGINT) FROM x GROUP BY grain, period
"""

STICKINESS_SQL = f"""
WITH a AS ({ACTIVE_USERS_SQL}),
d AS (SELECT CAST(date_trunc('month', period) AS DATE) AS month, channel, avg(users) AS dau_mean
      FROM a WHERE grain = 'day' GROUP BY 1, 2),
m AS (SELECT period AS month, channel, users AS mau FROM a WHERE grain = 'month')
SELECT m.month, m.channel, d.dau_mean, m.mau, coalesce(d.dau_mean / m.mau, 0.0) AS stickiness
FROM m LEFT JOIN d ON m.month = d.month AND m.channel IS NOT DISTINCT FROM d.channel
"""

BEFORE_AFTER_SQL = """
WITH d AS (SELECT CAST(session_start AS DATE) AS day, count(DISTINCT user_id) AS dau FROM visits GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
s AS (SELECT cal.day, coalesce(d.dau, 0) AS dau FROM cal LEFT JOIN d USING (day)),
g AS (SELECT avg(dau) FILTER (WHERE day < DATE '2025-04-01') AS mean_before,
             max(dau) FILTER (WHERE day < DATE '2025-04-01') AS max_before,
             avg(dau) FILTER (WHERE day >= DATE '2025-04-01') AS mean_after,
             max(dau) FILTER (WHERE day >= DATE '2025-04-01') AS max_after FROM s)
SELECT mean_before, CAST(max_before AS BIGINT) AS max_before, mean_after, CAST(max_after AS BIGINT) AS max_after,
       mean_after - mean_before AS change_abs,
       CASE WHEN mean_before <> 0 THEN 100.0 * (mean_after - mean_before) / mean_before END AS change_pct
FROM g
"""

NEW_USERS_WEEKLY_SQL = f"""
WITH p AS ({PROFILES_SQL}),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM p),
ch AS (SELECT DISTINCT channel FROM p WHERE channel IS NOT NULL),
n AS (SELECT week, channel, count(*) AS n FROM p WHERE channel IS NOT NULL GROUP BY 1, 2),
g AS (SELECT w.week, c.channel, coalesce(n.n, 0) AS new_users FROM weeks w, ch c
      LEFT JOIN n ON n.week = w.week AND n.channel = c.channel)
SELECT week, channel, CAST(new_users AS BIGINT) AS new_users,
       CASE WHEN sum(new_users) OVER (PARTITION BY week) > 0
            THEN new_users / sum(new_users) OVER (PARTITION BY week) END AS share
FROM g
"""

COMMERCE_KPIS_SQL = f"""
WITH p AS ({PROFILES_SQL}),
l AS ({LIFETIMES_SQL}),
u AS (SELECT p.user_id, p.channel, p.device, p.region, coalesce(o.n, 0) AS n, coalesce(o.rev, 0.0) AS rev
      FROM p LEFT JOIN (SELECT user_id, count(*) AS n, sum(revenue) AS rev FROM l GROUP BY 1) o USING (user_id)),
s AS (SELECT 'channel' AS dimension, channel AS value, n, rev FROM u
      UNION ALL SELECT 'device', device, n, rev FROM u
      UNION ALL SELECT 'region', region, n, rev FROM u),
g AS (SELECT dimension, value, count(*) AS users, count(*) FILTER (WHERE n > 0) AS buyers, sum(n) AS orders,
             sum(rev) AS revenue FROM s GROUP BY 1, 2)
SELECT dimension, value, CAST(users AS BIGINT) AS users, CAST(buyers AS BIGINT) AS buyers,
       CASE WHEN users > 0 THEN buyers / users END AS conversion, CAST(orders AS BIGINT) AS orders, revenue,
       CASE WHEN orders > 0 THEN revenue / orders END AS aov, CASE WHEN users > 0 THEN revenue / users END AS arpu,
       CASE WHEN buyers > 0 THEN revenue / buyers END AS arppu
FROM g
"""

CHANNEL_MIX_SQL = f"""
WITH p AS ({PROFILES_SQL}),
u AS (SELECT week, channel, count(*) AS new_users FROM p WHERE channel IS NOT NULL GROUP BY 1, 2),
s AS (SELECT CAST(date_trunc('week', dt) AS DATE) AS week, channel, sum(costs) AS spend FROM ad_costs GROUP BY 1, 2),
j AS (SELECT coalesce(u.week, s.week) AS week, coalesce(u.channel, s.channel) AS channel,
             coalesce(u.new_users, 0) AS new_users, coalesce(s.spend, 0.0) AS spend
      FROM u FULL JOIN s ON u.week = s.week AND u.channel = s.channel)
SELECT week, channel, CAST(new_users AS BIGINT) AS new_users,
       CASE WHEN sum(new_users) OVER (PARTITION BY week) <> 0
            THEN new_users / sum(new_users) OVER (PARTITION BY week) END AS user_share,
       spend,
       CASE WHEN sum(spend) OVER (PARTITION BY week) <> 0 THEN spend / sum(spend) OVER (PARTITION BY week) END
         AS spend_share
FROM j
"""

MONTHLY_UNIT_ECONOMICS_SQL = f"""
WITH p AS ({PROFILES_SQL}),
c AS ({CAC_SQL}),
l AS ({LIFETIMES_SQL}),
coh AS (SELECT p.month, p.channel, count(*) AS users, avg(c.cac) AS cac
        FROM p LEFT JOIN c USING (user_id)
        WHERE p.month <= DATE '2025-05-01' AND p.channel IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, channel, sum(revenue) AS revenue_28d FROM l
      WHERE month <= DATE '2025-05-01' AND channel IS NOT NULL AND lifetime < 28 GROUP BY 1, 2),
j AS (SELECT coh.*, r.revenue_28d, r.revenue_28d / coh.users AS ltv FROM coh LEFT JOIN r USING (month, channel))
SELECT month, channel, CAST(users AS BIGINT) AS users, cac, revenue_28d, ltv,
       CASE WHEN cac IS NOT NULL AND cac <> 0 AND ltv IS NOT NULL THEN (ltv - cac) / cac END AS roi,
       CASE WHEN cac IS NOT NULL AND cac <> 0 AND ltv IS NOT NULL THEN ltv / cac END AS ltv_cac
FROM j
"""

_WEEKLY_COHORTS = "(SELECT * FROM p WHERE dt <= DATE '2025-05-31' AND channel IS NOT NULL)"

WEEKLY_UNIT_ECONOMICS_SQL = f"""
WITH p AS ({PROFILES_SQL}),
l AS ({LIFETIMES_SQL}),
coh AS (SELECT week, channel, count(*) AS users FROM {_WEEKLY_COHORTS} GROUP BY 1, 2),
s AS (SELECT CAST(date_trunc('week', dt) AS DATE) AS week, channel, sum(costs) AS spend FROM ad_costs GROUP BY 1, 2),
r AS (SELECT week, channel, sum(revenue) AS revenue_28d FROM l
      WHERE dt <= DATE '2025-05-31' AND channel IS NOT NULL AND lifetime < 28 GROUP BY 1, 2),
j AS (SELECT coh.week, coh.channel, coh.users, coalesce(s.spend, 0.0) AS spend, r.revenue_28d
      FROM coh LEFT JOIN s USING (week, channel) LEFT JOIN r USING (week, channel)),
k AS (SELECT *, CASE WHEN spend <> 0 THEN spend / users END AS cac, revenue_28d / users AS ltv FROM j)
SELECT week, channel, CAST(users AS BIGINT) AS users, spend, cac, revenue_28d, ltv,
       CASE WHEN cac <> 0 THEN (ltv - cac) / cac END AS roi
FROM k
"""

WINDOW_RETENTION_SQL = f"""
WITH p AS ({PROFILES_SQL}),
coh AS {_WEEKLY_COHORTS},
back AS (SELECT DISTINCT v.user_id FROM visits v JOIN coh USING (user_id)
         WHERE floor((epoch_us(v.session_start) - epoch_us(coh.first_ts)) / 86400000000.0) BETWEEN 14 AND 27),
g AS (SELECT week, channel, count(*) AS users, count(back.user_id) AS retained
      FROM coh LEFT JOIN back USING (user_id) GROUP BY 1, 2)
SELECT week, channel, CAST(users AS BIGINT) AS users, CAST(retained AS BIGINT) AS retained,
       coalesce(retained / users, 0.0) AS rate FROM g
"""

COHORT_CONVERSION_SQL = f"""
WITH p AS ({PROFILES_SQL}),
l AS ({LIFETIMES_SQL}),
coh AS {_WEEKLY_COHORTS},
b AS (SELECT DISTINCT user_id FROM l WHERE lifetime < 28),
g AS (SELECT week, channel, count(*) AS users, count(b.user_id) AS buyers
      FROM coh LEFT JOIN b USING (user_id) GROUP BY 1, 2)
SELECT week, channel, CAST(users AS BIGINT) AS users, CAST(buyers AS BIGINT) AS buyers,
       coalesce(buyers / users, 0.0) AS rate FROM g
"""

CUMULATIVE_ROI_SQL = f"""
WITH p AS ({PROFILES_SQL}),
c AS ({CAC_SQL}),
l AS ({LIFETIMES_SQL}),
coh AS (SELECT p.channel, p.week, count(*) AS users, avg(c.cac) AS cac
        FROM p LEFT JOIN c USING (user_id) WHERE p.channel IS NOT NULL GROUP BY 1, 2),
r AS (SELECT channel, week,
             CAST(datediff('day', week, CAST(date_trunc('week', CAST(event_dt AS DATE)) AS DATE)) / 7 AS INTEGER)
               AS life_week,
             sum(revenue) AS revenue
      FROM l WHERE channel IS NOT NULL AND lifetime BETWEEN 0 AND 70 GROUP BY 1, 2, 3),
j AS (SELECT r.channel, r.week, r.life_week, coh.users, r.revenue,
             sum(r.revenue) OVER (PARTITION BY r.channel, r.week ORDER BY r.life_week) AS cum_revenue, coh.cac
      FROM r JOIN coh USING (channel, week))
SELECT channel, week, life_week, CAST(users AS BIGINT) AS users, revenue, cum_revenue,
       cum_revenue / users AS cum_ltv, cac,
       CASE WHEN cac IS NOT NULL AND cac <> 0 THEN 100.0 * (cum_revenue / users - cac) / cac END AS roi_pct
FROM j
"""

ROI_MATRIX_SQL = f"""
WITH c AS ({CUMULATIVE_ROI_SQL})
SELECT channel, week,
       {", ".join(f"max(roi_pct) FILTER (WHERE life_week = {k}) AS roi_w{k}" for k in range(10))}
FROM c WHERE life_week BETWEEN 0 AND 9 GROUP BY 1, 2
"""

PAYBACK_PERIOD_SQL = f"""
WITH c AS ({CUMULATIVE_ROI_SQL})
SELECT channel, week, CAST(min(life_week) FILTER (WHERE roi_pct >= 0) AS INTEGER) AS payback_week,
       arg_max(roi_pct, life_week) AS final_roi_pct
FROM c GROUP BY 1, 2
"""

SURVIVAL_CURVE_SQL = f"""
WITH p AS ({PROFILES_SQL}),
last AS (SELECT user_id, max(session_start) AS last_ts FROM visits GROUP BY 1),
u AS (SELECT p.channel, datediff('day', CAST(p.first_ts AS DATE), CAST(last.last_ts AS DATE)) AS t,
             last.last_ts < TIMESTAMP '2025-06-03 00:00:00' AS churned
      FROM p JOIN last USING (user_id)),
g AS (SELECT channel, t, count(*) AS n, count(*) FILTER (WHERE churned) AS churned FROM u GROUP BY 1, 2),
r AS (SELECT channel, t, churned,
             sum(n) OVER (PARTITION BY channel ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS at_risk FROM g),
k AS (SELECT channel, t, at_risk, churned FROM r WHERE churned > 0),
s AS (SELECT *, product(1.0 - churned / at_risk) OVER (PARTITION BY channel ORDER BY t
                                                        ROWS UNBOUNDED PRECEDING) AS survival FROM k)
SELECT channel, CAST(t AS INTEGER) AS t, CAST(at_risk AS BIGINT) AS at_risk, CAST(churned AS BIGINT) AS churned,
       survival,
       CAST(min(t) FILTER (WHERE survival <= 0.5) OVER (PARTITION BY channel) AS INTEGER) AS median_days
FROM s
"""

CHANNEL_DOMAIN_OVERLAP_SQL = """
WITH v AS (SELECT channel, count(*) AS visit_rows FROM visits WHERE channel IS NOT NULL GROUP BY 1),
c AS (SELECT channel, count(*) AS cost_rows FROM ad_costs WHERE channel IS NOT NULL GROUP BY 1)
SELECT coalesce(v.channel, c.channel) AS channel, v.visit_rows IS NOT NULL AS in_visits,
       c.cost_rows IS NOT NULL AS in_costs, CAST(coalesce(v.visit_rows, 0) AS BIGINT) AS visit_rows,
       CAST(coalesce(c.cost_rows, 0) AS BIGINT) AS cost_rows
FROM v FULL JOIN c USING (channel)
"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH p AS ({PROFILES_SQL}),
coh AS {_WEEKLY_COHORTS},
sizes AS (SELECT week, channel, count(*) AS users FROM coh GROUP BY 1, 2),
a AS (SELECT DISTINCT v.user_id, coh.week, coh.channel,
             CAST(floor(floor((epoch_us(v.session_start) - epoch_us(coh.first_ts)) / 86400000000.0) / 7) AS INTEGER)
               AS life_week
      FROM visits v JOIN coh USING (user_id)),
g AS (SELECT week, channel, life_week, count(*) AS active FROM a WHERE life_week >= 0 GROUP BY 1, 2, 3)
SELECT g.week, g.channel, g.life_week, CAST(sizes.users AS BIGINT) AS users, CAST(g.active AS BIGINT) AS active,
       g.active / sizes.users AS rate
FROM g JOIN sizes USING (week, channel)
"""

LTV_BY_LIFETIME_DAY_SQL = f"""
WITH p AS ({PROFILES_SQL}),
l AS ({LIFETIMES_SQL}),
sizes AS (SELECT month, channel, count(*) AS users FROM p WHERE month <= DATE '2025-05-01' AND channel IS NOT NULL
          GROUP BY 1, 2),
d AS (SELECT month, channel, lifetime, sum(revenue) AS rev FROM l
      WHERE month <= DATE '2025-05-01' AND channel IS NOT NULL AND lifetime BETWEEN 0 AND 27 GROUP BY 1, 2, 3),
g AS (SELECT s.month, s.channel, CAST(t.lifetime AS INTEGER) AS lifetime, s.users, coalesce(d.rev, 0.0) AS revenue
      FROM sizes s CROSS JOIN range(0, 28) t(lifetime)
      LEFT JOIN d ON d.month = s.month AND d.channel = s.channel AND d.lifetime = t.lifetime)
SELECT month, channel, lifetime, CAST(users AS BIGINT) AS users, revenue,
       sum(revenue) OVER (PARTITION BY month, channel ORDER BY lifetime) / users AS cum_ltv
FROM g
"""

SESSION_LENGTH_PROFILE_SQL = """
WITH v AS (SELECT channel, device, epoch_us(session_end) - epoch_us(session_start) AS us FROM visits)
SELECT channel, device, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE us IS NULL) AS BIGINT) AS missing_end,
       CAST(count(*) FILTER (WHERE us < 0) AS BIGINT) AS negative,
       round_even(avg(us / 1e6) FILTER (WHERE us >= 0), 3) AS mean_seconds,
       round_even(quantile_cont(us / 1e6, 0.25) FILTER (WHERE us >= 0), 3) AS p25_seconds,
       round_even(quantile_cont(us / 1e6, 0.5) FILTER (WHERE us >= 0), 3) AS median_seconds,
       round_even(quantile_cont(us / 1e6, 0.75) FILTER (WHERE us >= 0), 3) AS p75_seconds
FROM v GROUP BY 1, 2
"""

WEEKLY_REVENUE_BY_CHANNEL_SQL = f"""
WITH l AS ({LIFETIMES_SQL})
SELECT CAST(date_trunc('week', CAST(event_dt AS DATE)) AS DATE) AS week, channel, sum(revenue) AS revenue,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers
FROM l GROUP BY 1, 2
"""

CHANNEL_PAYBACK_SUMMARY_SQL = f"""
WITH p AS ({PAYBACK_PERIOD_SQL})
SELECT channel, CAST(count(*) AS BIGINT) AS cohorts,
       avg(CAST(coalesce(payback_week <= 4, false) AS DOUBLE)) AS paid_back_w4,
       avg(CAST(coalesce(payback_week <= 8, false) AS DOUBLE)) AS paid_back_w8,
       avg(CAST(coalesce(payback_week <= 12, false) AS DOUBLE)) AS paid_back_w12
FROM p GROUP BY channel
"""

CHANNEL_CAC_TREND_SQL = f"""
WITH p AS ({PROFILES_SQL}),
n AS (SELECT dt, channel, count(*) AS new_users FROM p WHERE channel IS NOT NULL GROUP BY 1, 2),
s AS (SELECT dt, channel, sum(costs) AS spend FROM ad_costs WHERE channel IS NOT NULL GROUP BY 1, 2),
b AS (SELECT coalesce(n.dt, s.dt) AS dt, coalesce(n.channel, s.channel) AS channel, n.new_users, s.spend
      FROM n FULL JOIN s ON n.dt = s.dt AND n.channel = s.channel),
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM b),
ch AS (SELECT DISTINCT channel FROM b),
g AS (SELECT d.dt, ch.channel, coalesce(b.new_users, 0) AS new_users, b.spend,
             CASE WHEN b.new_users > 0 THEN b.spend / b.new_users END AS cac
      FROM days d CROSS JOIN ch LEFT JOIN b ON b.dt = d.dt AND b.channel = ch.channel)
SELECT dt, channel, CAST(new_users AS BIGINT) AS new_users, spend, cac,
       CASE WHEN count(*) OVER w = 7 THEN avg(cac) OVER w END AS cac_ma7
FROM g WINDOW w AS (PARTITION BY channel ORDER BY dt ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""

SQL = {
    "channel_cac_trend": CHANNEL_CAC_TREND_SQL,
    "channel_payback_summary": CHANNEL_PAYBACK_SUMMARY_SQL,
    "weekly_revenue_by_channel": WEEKLY_REVENUE_BY_CHANNEL_SQL,
    "ltv_by_lifetime_day": LTV_BY_LIFETIME_DAY_SQL,
    "session_length_profile": SESSION_LENGTH_PROFILE_SQL,
    "cohort_retention_matrix": COHORT_RETENTION_MATRIX_SQL,
    "first_touch_profiles": PROFILES_SQL,
    "cac_allocation": CAC_SQL,
    "purchase_lifetimes": LIFETIMES_SQL,
    "active_users": ACTIVE_USERS_SQL,
    "stickiness": STICKINESS_SQL,
    "before_after": BEFORE_AFTER_SQL,
    "new_users_weekly": NEW_USERS_WEEKLY_SQL,
    "commerce_kpis": COMMERCE_KPIS_SQL,
    "channel_mix": CHANNEL_MIX_SQL,
    "monthly_unit_economics": MONTHLY_UNIT_ECONOMICS_SQL,
    "weekly_unit_economics": WEEKLY_UNIT_ECONOMICS_SQL,
    "window_retention": WINDOW_RETENTION_SQL,
    "cohort_conversion": COHORT_CONVERSION_SQL,
    "cumulative_roi": CUMULATIVE_ROI_SQL,
    "roi_matrix": ROI_MATRIX_SQL,
    "payback_period": PAYBACK_PERIOD_SQL,
    "survival_curve": SURVIVAL_CURVE_SQL,
    "channel_domain_overlap": CHANNEL_DOMAIN_OVERLAP_SQL,
}
