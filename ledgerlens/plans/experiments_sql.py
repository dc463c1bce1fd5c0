"""DuckDB SQL stating what the experiment analyses return, over ``ab_events``.

Tail probabilities are written as numerical integrals of the density
(Simpson's rule on 2,000 intervals), accurate far beyond the compared digits.
Analyses whose interval needs a Student-t quantile have no entry here; their
statistics are checked against known values in the tests instead."""


def _first_value(col: str) -> str:
    return f"""(SELECT user_id, {col} FROM (
      SELECT user_id, {col}, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, {col} IS NULL, {col}) AS rn
      FROM ab_events) WHERE rn = 1)"""


# Users in exactly one arm, reduced to one row with their metrics and flags.
USERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ab_events),
single AS (SELECT user_id FROM d GROUP BY 1 HAVING count(DISTINCT test_group) = 1),
agg AS (
  SELECT user_id, min(test_group) AS test_group,
         coalesce(sum(amount) FILTER (WHERE event_name IN ('first_deposit', 'second_deposit')), 0.0)
           AS deposit_amount,
         count(*) FILTER (WHERE event_name IN ('first_deposit', 'second_deposit')) > 0 AS is_payer,
         count(*) FILTER (WHERE event_name = 'onboarding_complete') > 0 AS has_onboarding,
         count(*) FILTER (WHERE event_name = 'first_deposit') > 0 AS has_first_deposit,
         count(*) FILTER (WHERE event_name = 'asset_purchase') > 0 AS has_asset_purchase,
         count(*) FILTER (WHERE event_name = 'second_deposit') > 0 AS has_second_deposit,
         count(*) FILTER (WHERE event_name = 'registration') > 0 AS has_registration,
         min(first_dt) AS enrolled_on, min(first_ts) AS start_ts
  FROM d JOIN single USING (user_id) GROUP BY user_id
)
SELECT agg.user_id, test_group, p.platform, c.country_code, deposit_amount, is_payer, has_onboarding,
       has_first_deposit, has_asset_purchase, has_second_deposit, has_registration, enrolled_on, start_ts
FROM agg LEFT JOIN {_first_value("platform")} p USING (user_id)
         LEFT JOIN {_first_value("country_code")} c USING (user_id)
"""

USER_METRICS_SQL = f"""
WITH u AS ({USERS_SQL})
SELECT user_id, test_group, platform, country_code, deposit_amount, is_payer, has_onboarding, has_first_deposit,
       has_asset_purchase, has_second_deposit FROM u
"""

ARM_BALANCE_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, test_group FROM ab_events),
j AS (SELECT a.test_group, f.first_dt, c.country_code, p.platform FROM a
      LEFT JOIN {_first_value("first_dt")} f USING (user_id)
      LEFT JOIN {_first_value("country_code")} c USING (user_id)
      LEFT JOIN {_first_value("platform")} p USING (user_id)),
s AS (SELECT 'all' AS dimension, 'all' AS segment, test_group FROM j
      UNION ALL SELECT 'first_dt', strftime(first_dt, '%Y-%m-%d'), test_group FROM j
      UNION ALL SELECT 'country_code', country_code, test_group FROM j
      UNION ALL SELECT 'platform', platform, test_group FROM j),
g AS (SELECT dimension, segment, test_group, count(*) AS users FROM s GROUP BY ALL)
SELECT dimension, segment, test_group, CAST(users AS BIGINT) AS users,
       users / sum(users) OVER (PARTITION BY dimension, segment) AS share FROM g
"""

ARM_OVERLAP_SQL = """
SELECT user_id, CAST(count(DISTINCT test_group) AS INTEGER) AS arms, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE test_group = 'control') AS BIGINT) AS control_rows,
       CAST(count(*) FILTER (WHERE test_group = 'test') AS BIGINT) AS test_rows
FROM ab_events GROUP BY user_id HAVING count(DISTINCT test_group) >= 2
"""

SAMPLE_RATIO_TEST_SQL = f"""
WITH u AS ({USERS_SQL}),
c AS (SELECT count(*) FILTER (WHERE test_group = 'control') AS nc, count(*) FILTER (WHERE test_group = 'test') AS nt
      FROM u),
k AS (SELECT nc, nt, nc + nt AS n, least(nc, nt) AS k FROM c),
terms AS (SELECT n, unnest(range(0, k + 1)) AS i FROM k),
cdf AS (SELECT sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) - n * ln(2))) AS p FROM terms)
SELECT CAST(nc AS BIGINT) AS n_control, CAST(nt AS BIGINT) AS n_test, least(1.0, 2 * coalesce(p, 0.0)) AS p_value,
       least(1.0, 2 * coalesce(p, 0.0)) < 0.05 AS mismatch
FROM k, cdf
"""


def _lift_sql(n_name: str, m_name: str, where: str) -> str:
    return f"""
WITH u AS ({USERS_SQL}),
g AS (SELECT count(*) FILTER (WHERE test_group = 'control') AS nc, count(*) FILTER (WHERE test_group = 'test') AS nt,
             avg(deposit_amount) FILTER (WHERE test_group = 'control') AS mc,
             avg(deposit_amount) FILTER (WHERE test_group = 'test') AS mt
      FROM u WHERE {where})
SELECT CAST(nc AS BIGINT) AS {n_name}_control, CAST(nt AS BIGINT) AS {n_name}_test, mc AS {m_name}_control,
       mt AS {m_name}_test, mt - mc AS diff, CASE WHEN mc <> 0 THEN 100.0 * (mt - mc) / mc END AS lift_pct
FROM g
"""


ARPU_LIFT_SQL = _lift_sql("users", "arpu", "true")
ARPPU_LIFT_SQL = _lift_sql("payers", "arppu", "is_payer")

CONVERSION_LIFT_SQL = f"""
WITH u AS ({USERS_SQL}),
b AS (SELECT * FROM u WHERE has_registration),
s AS (SELECT 'onboarding_complete' AS goal, test_group, has_onboarding AS hit FROM b
      UNION ALL SELECT 'first_deposit', test_group, has_first_deposit FROM b
      UNION ALL SELECT 'asset_purchase', test_group, has_asset_purchase FROM b
      UNION ALL SELECT 'second_deposit', test_group, has_second_deposit FROM b),
g AS (SELECT goal, count(*) FILTER (WHERE test_group = 'control') AS bc, count(*) FILTER (WHERE test_group = 'test') AS bt,
             avg(CAST(hit AS DOUBLE)) FILTER (WHERE test_group = 'control') AS rc,
             avg(CAST(hit AS DOUBLE)) FILTER (WHERE test_group = 'test') AS rt
      FROM s GROUP BY goal)
SELECT goal, CAST(bc AS BIGINT) AS base_control, CAST(bt AS BIGINT) AS base_test, rc AS rate_control,
       rt AS rate_test, 100.0 * (rt - rc) AS diff_pp, CASE WHEN rc <> 0 THEN 100.0 * (rt / rc - 1) END AS lift_pct
FROM g
"""

# Upper tail of the standard normal beyond |z|, by Simpson's rule on [0, |z|].
_NORMAL_UPPER = """(0.5 - (SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                                  * exp(-0.5 * pow(abs({z}) * i / 2000.0, 2)))
                        * (abs({z}) / 2000.0) / 3.0 / sqrt(2 * pi()) FROM range(0, 2001) r(i)))"""

PROPORTION_ZTEST_SQL = f"""
WITH u AS ({USERS_SQL}),
s AS (SELECT 'all' AS segment, 'two-sided' AS alternative, test_group, has_first_deposit AS hit FROM u
      UNION ALL SELECT platform, 'larger', test_group, has_first_deposit FROM u),
g AS (SELECT segment, alternative, count(*) FILTER (WHERE test_group = 'control') AS nc,
             count(*) FILTER (WHERE test_group = 'test') AS nt,
             count(*) FILTER (WHERE test_group = 'control' AND hit) AS sc,
             count(*) FILTER (WHERE test_group = 'test' AND hit) AS st
      FROM s GROUP BY 1, 2),
z AS (SELECT *, sc / nc AS rc, st / nt AS rt, (sc + st) / (nc + nt) AS pooled FROM g),
zz AS (SELECT *, CASE WHEN pooled * (1 - pooled) * (1.0 / nt + 1.0 / nc) > 0
                      THEN (rt - rc) / sqrt(pooled * (1 - pooled) * (1.0 / nt + 1.0 / nc)) END AS zval FROM z),
p AS (SELECT *, {_NORMAL_UPPER.format(z="zval")} AS tail FROM zz)
SELECT segment, alternative, CAST(nc AS BIGINT) AS n_control, CAST(nt AS BIGINT) AS n_test, rc AS rate_control,
       rt AS rate_test, zval AS z,
       CASE WHEN zval IS NULL THEN NULL WHEN alternative = 'larger'
            THEN CASE WHEN zval >= 0 THEN tail ELSE 1 - tail END ELSE 2 * tail END AS p_value,
       CASE WHEN zval IS NULL THEN NULL WHEN alternative = 'larger'
            THEN CASE WHEN zval >= 0 THEN tail ELSE 1 - tail END ELSE 2 * tail END < 0.05 AS significant
FROM p
"""

QUANTILE_LIFT_SQL = f"""
WITH u AS ({USERS_SQL}),
q AS (SELECT test_group, quantile_cont(deposit_amount, [0.25, 0.5, 0.75]) AS qs FROM u WHERE is_payer GROUP BY 1),
r AS (SELECT unnest([0.25, 0.5, 0.75]) AS p, unnest(range(1, 4)) AS i),
w AS (SELECT r.p, max(q.qs[r.i]) FILTER (WHERE q.test_group = 'control') AS qc,
             max(q.qs[r.i]) FILTER (WHERE q.test_group = 'test') AS qt FROM r, q GROUP BY r.p)
SELECT p, qc AS q_control, qt AS q_test, qt - qc AS diff FROM w
"""

CUMULATIVE_ARPU_SQL = f"""
WITH u AS ({USERS_SQL}),
dep AS (SELECT user_id, event_ts, amount FROM (SELECT DISTINCT * FROM ab_events)
        WHERE event_name IN ('first_deposit', 'second_deposit') AND amount IS NOT NULL),
dated AS (SELECT u.test_group, greatest(CAST(dep.event_ts AS DATE), u.enrolled_on) AS day,
                 CAST(dep.amount AS DECIMAL(18, 2)) AS amount FROM dep JOIN u USING (user_id)),
days AS (SELECT CAST(unnest(generate_series(min(enrolled_on), max(enrolled_on), INTERVAL 1 DAY)) AS DATE) AS day
         FROM u),
arms AS (SELECT DISTINCT test_group FROM u),
grid AS (SELECT arms.test_group, days.day FROM arms, days),
n AS (SELECT test_group, enrolled_on AS day, count(*) AS n FROM u GROUP BY 1, 2),
d AS (SELECT test_group, day, sum(amount) AS s FROM dated GROUP BY 1, 2),
r AS (SELECT g.day, g.test_group,
             sum(coalesce(n.n, 0)) OVER (PARTITION BY g.test_group ORDER BY g.day) AS users,
             sum(coalesce(d.s, 0)) OVER (PARTITION BY g.test_group ORDER BY g.day) AS deposits
      FROM grid g LEFT JOIN n USING (test_group, day) LEFT JOIN d USING (test_group, day))
SELECT day, test_group, CAST(users AS BIGINT) AS users, CAST(deposits AS DOUBLE) AS deposits,
       CASE WHEN users > 0 THEN CAST(deposits AS DOUBLE) / users END AS cum_arpu FROM r
"""

# Two-sided Student-t tail P(|T| >= |t|): Simpson's rule after s = tan(theta).
_T_TWO_SIDED = """(2 * (SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
        * CASE WHEN i = 2000 THEN 0 ELSE pow(1 + pow(tan(atan(abs({t})) + (pi() / 2 - atan(abs({t}))) * i / 2000.0), 2)
                                             / {df}, -({df} + 1) / 2)
               / pow(cos(atan(abs({t})) + (pi() / 2 - atan(abs({t}))) * i / 2000.0), 2) END)
      * ((pi() / 2 - atan(abs({t}))) / 2000.0) / 3.0
      * exp(lgamma(({df} + 1) / 2) - lgamma({df} / 2)) / sqrt({df} * pi()) FROM range(0, 2001) r(i)))"""

CUMULATIVE_PVALUE_SQL = f"""
WITH u AS ({USERS_SQL}),
dep AS (SELECT user_id, event_ts, amount FROM (SELECT DISTINCT * FROM ab_events)
        WHERE event_name IN ('first_deposit', 'second_deposit') AND amount IS NOT NULL),
dated AS (SELECT u.user_id, u.test_group, greatest(CAST(dep.event_ts AS DATE), u.enrolled_on) AS day,
                 CAST(dep.amount AS DECIMAL(18, 2)) AS amount FROM dep JOIN u USING (user_id)),
days AS (SELECT CAST(unnest(generate_series(min(enrolled_on), max(enrolled_on), INTERVAL 1 DAY)) AS DATE) AS day
         FROM u),
vals AS (SELECT days.day, u.user_id, u.test_group,
                coalesce((SELECT sum(amount) FROM dated d WHERE d.user_id = u.user_id AND d.day <= days.day), 0)
                  AS x
         FROM days JOIN u ON u.enrolled_on <= days.day),
g AS (SELECT day, count(*) FILTER (WHERE test_group = 'control') AS nc, count(*) FILTER (WHERE test_group = 'test') AS nt,
             avg(CAST(x AS DOUBLE)) FILTER (WHERE test_group = 'control') AS mc,
             avg(CAST(x AS DOUBLE)) FILTER (WHERE test_group = 'test') AS mt,
             var_samp(CAST(x AS DOUBLE)) FILTER (WHERE test_group = 'control') AS vc,
             var_samp(CAST(x AS DOUBLE)) FILTER (WHERE test_group = 'test') AS vt
      FROM vals GROUP BY day),
w AS (SELECT *, vt / nt + vc / nc AS se2 FROM g WHERE nc >= 10 AND nt >= 10),
t AS (SELECT *, CASE WHEN se2 > 0 THEN (mt - mc) / sqrt(se2) END AS tval,
             CASE WHEN se2 > 0 THEN se2 * se2 / (pow(vt / nt, 2) / (nt - 1) + pow(vc / nc, 2) / (nc - 1)) END AS dfv
      FROM w)
SELECT day, CAST(nc AS BIGINT) AS n_control, CAST(nt AS BIGINT) AS n_test, mc AS mean_control, mt AS mean_test,
       tval AS t, dfv AS df, CASE WHEN tval IS NOT NULL THEN {_T_TWO_SIDED.format(t="tval", df="dfv")} END AS p_value
FROM t
"""

_WINDOW_USERS = f"""
u AS ({USERS_SQL}),
last AS (SELECT max(event_ts) AS last_ts FROM ab_events),
wu AS (SELECT u.user_id, u.test_group, u.start_ts, u.start_ts + INTERVAL 7 DAY AS end_ts,
              u.start_ts + INTERVAL 7 DAY <= last.last_ts AS complete FROM u, last),
win AS (SELECT e.user_id, e.event_name, e.amount FROM (SELECT DISTINCT * FROM ab_events) e JOIN wu USING (user_id)
        WHERE e.event_ts >= wu.start_ts AND e.event_ts < wu.end_ts),
per AS (SELECT user_id, count(*) FILTER (WHERE event_name = 'onboarding_complete') > 0 AS w_onboarding,
               count(*) FILTER (WHERE event_name = 'first_deposit') > 0 AS w_first_deposit,
               count(*) FILTER (WHERE event_name = 'second_deposit') > 0 AS w_second_deposit,
               sum(amount) FILTER (WHERE event_name IN ('first_deposit', 'second_deposit')) AS w_amount
        FROM win GROUP BY 1),
wuser AS (SELECT wu.user_id, wu.test_group, wu.complete, coalesce(w_onboarding, false) AS w_onboarding,
                 coalesce(w_first_deposit, false) AS w_first_deposit,
                 coalesce(w_second_deposit, false) AS w_second_deposit, coalesce(w_amount, 0.0) AS w_amount
          FROM wu LEFT JOIN per USING (user_id))
"""

FIXED_WINDOW_EXPOSURE_SQL = f"""
WITH {_WINDOW_USERS}
SELECT test_group, CAST(count(*) FILTER (WHERE complete) AS BIGINT) AS complete_users,
       CAST(count(*) FILTER (WHERE NOT complete) AS BIGINT) AS incomplete_users,
       avg(CAST(w_first_deposit AS DOUBLE)) FILTER (WHERE complete) AS first_deposit_rate,
       avg(w_amount) FILTER (WHERE complete) AS arpu_7d
FROM wuser GROUP BY test_group
"""

PROPORTION_DIFF_CI_SQL = f"""
WITH {_WINDOW_USERS},
g AS (SELECT count(*) FILTER (WHERE test_group = 'control') AS nc, count(*) FILTER (WHERE test_group = 'test') AS nt,
             avg(CAST(w_first_deposit AS DOUBLE)) FILTER (WHERE test_group = 'control') AS rc,
             avg(CAST(w_first_deposit AS DOUBLE)) FILTER (WHERE test_group = 'test') AS rt
      FROM wuser WHERE complete)
SELECT CAST(nc AS BIGINT) AS n_control, CAST(nt AS BIGINT) AS n_test, rc AS rate_control, rt AS rate_test,
       rt - rc AS diff, rt - rc - 1.959964 * sqrt(rt * (1 - rt) / nt + rc * (1 - rc) / nc) AS ci_low,
       rt - rc + 1.959964 * sqrt(rt * (1 - rt) / nt + rc * (1 - rc) / nc) AS ci_high
FROM g
"""

ARM_TREND_DAILY_SQL = f"""
WITH u AS ({USERS_SQL}),
days AS (SELECT CAST(unnest(generate_series(min(enrolled_on), max(enrolled_on), INTERVAL 1 DAY)) AS DATE) AS day
         FROM u),
arms AS (SELECT DISTINCT test_group FROM u),
n AS (SELECT test_group, enrolled_on AS day, count(*) AS n FROM u GROUP BY 1, 2),
g AS (SELECT days.day, arms.test_group, coalesce(n.n, 0) AS new_users FROM arms, days
      LEFT JOIN n ON n.test_group = arms.test_group AND n.day = days.day)
SELECT day, test_group, CAST(new_users AS BIGINT) AS new_users,
       CASE WHEN count(*) OVER w = 7 THEN avg(new_users) OVER w END AS ma7
FROM g WINDOW w AS (PARTITION BY test_group ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""

EXPERIMENT_USER_REGISTER_SQL = """
WITH d AS (SELECT DISTINCT * FROM ab_events),
u AS (
  SELECT user_id, min(test_group) AS arm, min(first_ts) AS start, CAST(count(DISTINCT test_group) AS INTEGER) AS arms,
         CAST(count(DISTINCT first_ts) AS INTEGER) AS starts, CAST(count(*) AS BIGINT) AS events,
         coalesce(sum(amount) FILTER (WHERE event_name IN ('first_deposit', 'second_deposit')), 0.0) AS deposit_amount
  FROM d GROUP BY user_id
)
SELECT user_id, arms = 1 AND starts = 1 AS accepted, CASE WHEN arms = 1 AND starts = 1 THEN arm END AS test_group,
       CASE WHEN arms = 1 AND starts = 1 THEN start END AS first_ts, arms, starts, events, deposit_amount
FROM u
"""

SQL = {
    "experiment_user_register": EXPERIMENT_USER_REGISTER_SQL,
    "user_metrics": USER_METRICS_SQL,
    "arm_balance": ARM_BALANCE_SQL,
    "arm_overlap": ARM_OVERLAP_SQL,
    "sample_ratio_test": SAMPLE_RATIO_TEST_SQL,
    "arpu_lift": ARPU_LIFT_SQL,
    "arppu_lift": ARPPU_LIFT_SQL,
    "conversion_lift": CONVERSION_LIFT_SQL,
    "proportion_ztest": PROPORTION_ZTEST_SQL,
    "quantile_lift": QUANTILE_LIFT_SQL,
    "cumulative_arpu": CUMULATIVE_ARPU_SQL,
    "cumulative_pvalue": CUMULATIVE_PVALUE_SQL,
    "fixed_window_exposure": FIXED_WINDOW_EXPOSURE_SQL,
    "proportion_diff_ci": PROPORTION_DIFF_CI_SQL,
    "arm_trend_daily": ARM_TREND_DAILY_SQL,
}
