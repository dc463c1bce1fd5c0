"""DuckDB SQL stating what the marketplace analyses return, over the ``market_*`` tables."""

_LABEL = r"nullif(lower(regexp_replace({0}, '^\s+|\s+$', '', 'g')), '')"

# Registration text in one of three spellings; other text gives no date.
_USERS = f"""
SELECT user_id, {_LABEL.format("channel")} AS channel, CAST(CASE
  WHEN regexp_full_match(registered_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(registered_on, '%Y-%m-%d')
  WHEN regexp_full_match(registered_on, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN try_strptime(registered_on, '%d.%m.%Y')
  WHEN regexp_full_match(registered_on, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(registered_on, '%Y/%m/%d') END AS DATE) AS registered
FROM market_users
"""
_ORDERS = "SELECT DISTINCT * FROM market_orders WHERE amount IS NOT NULL"

ACTIVITY_SEGMENTS_SQL = f"""
WITH active AS (SELECT user_id, count(DISTINCT CAST(event_ts AS DATE)) AS days FROM market_events GROUP BY 1),
bought AS (SELECT user_id, count(*) AS orders, sum(amount) AS spent FROM ({_ORDERS}) GROUP BY 1),
u AS (SELECT CASE WHEN days >= 5 THEN 3 WHEN days >= 2 THEN 2 ELSE 1 END AS segment_no, orders, spent
      FROM market_users LEFT JOIN active USING (user_id) LEFT JOIN bought USING (user_id)),
s AS (SELECT f.segment_no, f.segment, count(u.segment_no) AS users, count(orders) AS buyers, count(*) FILTER (WHERE orders > 1) AS repeat_buyers,
             coalesce(sum(spent), 0.0) AS revenue
      FROM (VALUES (1, 'light'), (2, 'medium'), (3, 'regular')) f(segment_no, segment) LEFT JOIN u USING (segment_no) GROUP BY ALL)
SELECT segment_no, segment, users, users / nullif(sum(users) OVER (), 0) AS user_share, buyers, buyers / nullif(users, 0) AS conversion, repeat_buyers, revenue,
       revenue / nullif(users, 0) AS revenue_per_user, users * lead(buyers / nullif(users, 0)) OVER (ORDER BY segment_no) - buyers AS extra_buyers
FROM s
"""

COHORT_PAYBACK_SQL = f"""
WITH u AS (SELECT *, CAST(date_trunc('month', registered) AS DATE) AS cohort FROM ({_USERS}) WHERE registered IS NOT NULL),
size AS (SELECT cohort, channel, count(*) AS users FROM u GROUP BY ALL),
grid AS (SELECT s.*, unnest(range(0, datediff('month', cohort, (SELECT max(ordered_at) FROM market_orders)) + 1)) AS life_month FROM size s),
sold AS (SELECT cohort, channel, datediff('month', cohort, ordered_at) AS life_month, sum(CAST(amount AS DECIMAL(18, 2))) AS revenue
         FROM ({_ORDERS}) JOIN u USING (user_id) WHERE CAST(ordered_at AS DATE) >= registered GROUP BY ALL),
spent AS (SELECT month AS cohort, {_LABEL.format("channel")} AS channel, sum(CAST(cost AS DECIMAL(18, 2))) AS cost FROM market_costs GROUP BY ALL),
cum AS (
  SELECT g.*, coalesce(revenue, 0) AS revenue, cost, sum(coalesce(revenue, 0)) OVER (PARTITION BY g.cohort, g.channel ORDER BY g.life_month) AS cum_revenue
  FROM grid g LEFT JOIN sold s ON s.cohort = g.cohort AND s.channel IS NOT DISTINCT FROM g.channel AND s.life_month = g.life_month
  LEFT JOIN spent c ON c.cohort = g.cohort AND c.channel IS NOT DISTINCT FROM g.channel)
SELECT cohort, channel, CAST(life_month AS INTEGER) AS life_month, users, CAST(revenue AS DOUBLE) AS revenue, CAST(cum_revenue AS DOUBLE) AS cum_revenue,
       CAST(cost AS DOUBLE) AS cost, cost / users AS cac, cum_revenue / users AS ltv, CAST(cum_revenue - cost AS DOUBLE) / nullif(cost, 0) AS roi,
       CAST(min(life_month) FILTER (WHERE cum_revenue >= cost) OVER (PARTITION BY cohort, channel) AS INTEGER) AS payback_month
FROM cum
"""

SQL = {"marketplace_activity_segments": ACTIVITY_SEGMENTS_SQL, "marketplace_cohort_payback": COHORT_PAYBACK_SQL}
