"""DuckDB SQL stating what the assortment analyses return, over ``invoice_lines``.

Built from the clean-sales statements of the invoice-line module, so the
classes, features and recommendations follow exactly the same cleaning."""

from ledgerlens.plans.retail_sql import HOLDOUT_SQL, MAIN_SQL, PREV_SQL, clean_sql

_CENTS = "CAST(quantity * price AS DECIMAL(20, 2))"


def abc_sql(sales: str) -> str:
    """Rank, exact cumulative revenue and class per product."""
    return f"""
SELECT *, CASE WHEN cum <= 0.80 * total THEN 'A' WHEN cum <= 0.95 * total THEN 'B' ELSE 'C' END AS abc FROM (
  SELECT stock_code, rev, row_number() OVER (ORDER BY rev DESC, stock_code) AS rk,
         sum(rev) OVER (ORDER BY rev DESC, stock_code ROWS UNBOUNDED PRECEDING) AS cum,
         sum(rev) OVER () AS total, count(*) OVER () AS n
  FROM (SELECT stock_code, sum({_CENTS}) AS rev FROM ({sales}) GROUP BY 1))"""


ABC_MAIN = abc_sql(MAIN_SQL)
ABC_PREV = abc_sql(PREV_SQL)

ABC_CLASSES_SQL = f"""
SELECT stock_code, CAST(rev AS DOUBLE) AS revenue, CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) AS share,
       CAST(rk AS INTEGER) AS rank, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share, abc
FROM ({ABC_MAIN})
"""

ABC_CLASS_SUMMARY_SQL = f"""
WITH a AS ({ABC_MAIN})
SELECT abc, CAST(count(*) AS BIGINT) AS items, CAST(sum(rev) AS DOUBLE) AS revenue, count(*) / max(n) AS item_share,
       CAST(sum(rev) AS DOUBLE) / CAST(max(total) AS DOUBLE) AS revenue_share,
       (list(stock_code ORDER BY rk))[1:3] AS top_items
FROM a GROUP BY abc
"""

PARETO_CURVE_SQL = f"""
SELECT CAST(rk AS INTEGER) AS rank, stock_code, 100.0 * rk / n AS item_pct,
       100.0 * (CAST(cum AS DOUBLE) / CAST(total AS DOUBLE)) AS revenue_pct
FROM ({ABC_MAIN})
"""

ABC_TRANSITIONS_SQL = f"""
WITH j AS (SELECT coalesce(p.abc, 'not sold') AS prev_abc, m.abc FROM ({ABC_MAIN}) m
           LEFT JOIN ({ABC_PREV}) p USING (stock_code)),
c AS (SELECT prev_abc, abc, grouping(prev_abc) AS gp, grouping(abc) AS ga, count(*) AS items
      FROM j GROUP BY CUBE (prev_abc, abc))
SELECT CASE WHEN gp = 1 THEN 'All' ELSE prev_abc END AS prev_abc, CASE WHEN ga = 1 THEN 'All' ELSE abc END AS abc,
       CAST(items AS BIGINT) AS items
FROM c WHERE items > 0
"""

RETURNS_BY_ITEM = f"""
SELECT stock_code, sum(CAST(abs(quantity) * price AS DECIMAL(20, 2))) AS ret
FROM (SELECT DISTINCT invoice, upper(stock_code) AS stock_code, description, quantity, invoice_date, price,
             customer_id, country FROM invoice_lines)
WHERE invoice_date >= TIMESTAMP '2024-06-01' AND invoice_date < TIMESTAMP '2025-06-01' AND invoice LIKE 'C%'
  AND quantity < 0 AND regexp_full_match(stock_code, '[0-9]{{5}}[A-Z]*')
GROUP BY 1"""

ABC_NET_OF_RETURNS_SQL = f"""
WITH m AS ({ABC_MAIN}),
i AS (SELECT m.stock_code, m.rev, m.abc, m.rev - coalesce(r.ret, 0) AS net FROM m LEFT JOIN ({RETURNS_BY_ITEM}) r
      USING (stock_code)),
k AS (SELECT *, sum(net) OVER (ORDER BY net DESC, stock_code ROWS UNBOUNDED PRECEDING) AS cum,
             sum(net) OVER () AS total FROM i),
c AS (SELECT *, CASE WHEN total > 0 THEN
                  CASE WHEN cum <= 0.80 * total THEN 'A' WHEN cum <= 0.95 * total THEN 'B' ELSE 'C' END
                ELSE CASE WHEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) <= 0.80 THEN 'A'
                          WHEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) <= 0.95 THEN 'B' ELSE 'C' END END
                  AS abc_net FROM k)
SELECT stock_code, CAST(rev AS DOUBLE) AS revenue, abc, CAST(net AS DOUBLE) AS net_revenue, abc_net,
       abc <> abc_net AS changed FROM c
"""

_MONTHS = "(SELECT CAST(DATE '{start}' + to_months(CAST(i AS INTEGER)) AS DATE) AS month, i FROM range(0, 12) t(i))"


def grid_sql(sales: str, start: str) -> str:
    """Units per product and month of the twelve months from ``start``, zeros filled."""
    return f"""
SELECT p.stock_code, mo.month, CAST(coalesce(u.units, 0) AS BIGINT) AS units, mo.i
FROM (SELECT DISTINCT stock_code FROM ({sales})) p, {_MONTHS.format(start=start)} mo
LEFT JOIN (SELECT stock_code, month, sum(quantity) AS units FROM ({sales}) GROUP BY 1, 2) u
  ON u.stock_code = p.stock_code AND u.month = mo.month"""


GRID_MAIN = grid_sql(MAIN_SQL, "2024-06-01")

DEMAND_GRID_SQL = f"SELECT stock_code, month, units FROM ({GRID_MAIN})"


def xyz_sql(grid: str) -> str:
    """Mean, population deviation, CV and exact class from the twelve monthly values."""
    return f"""
SELECT stock_code, s / n AS mean_units, sqrt(greatest(CAST(n * q - s * s AS DOUBLE), 0)) / n AS std_units,
       (sqrt(greatest(CAST(n * q - s * s AS DOUBLE), 0)) / n) / (s / n) AS cv,
       CASE WHEN s <= 0 THEN NULL WHEN 4 * (n * q - s * s) <= s * s THEN 'X' WHEN n * q - s * s <= s * s THEN 'Y'
            ELSE 'Z' END AS xyz
FROM (SELECT stock_code, CAST(count(*) AS HUGEINT) AS n, CAST(sum(units) AS HUGEINT) AS s,
             CAST(sum(units * units) AS HUGEINT) AS q FROM ({grid}) GROUP BY 1)"""


XYZ_MAIN = xyz_sql(GRID_MAIN)
XYZ_CLASSES_SQL = XYZ_MAIN

XYZ_DESEASONALIZED_SQL = f"""
WITH g AS ({GRID_MAIN}),
t AS (SELECT month, CAST(sum(units) AS DOUBLE) AS tot FROM g GROUP BY 1),
idx AS (SELECT month, tot / avg(tot) OVER () AS ix, stddev_pop(tot) OVER () / avg(tot) OVER () AS shop_cv FROM t),
a AS (SELECT g.stock_code, CASE WHEN g.units = 0 THEN 0.0 ELSE CAST(g.units AS DOUBLE) / idx.ix END AS adj,
             idx.shop_cv FROM g JOIN idx USING (month)),
p AS (SELECT stock_code, stddev_pop(adj) / avg(adj) AS cv_adj, max(shop_cv) AS shop_cv FROM a GROUP BY 1),
x AS ({XYZ_MAIN})
SELECT p.stock_code, x.xyz, p.cv_adj,
       CASE WHEN cv_adj IS NULL THEN NULL WHEN cv_adj <= 0.5 THEN 'X' WHEN cv_adj <= 1 THEN 'Y' ELSE 'Z' END AS xyz_adj,
       x.xyz <> CASE WHEN cv_adj IS NULL THEN NULL WHEN cv_adj <= 0.5 THEN 'X' WHEN cv_adj <= 1 THEN 'Y' ELSE 'Z' END
         AS changed,
       p.shop_cv
FROM p JOIN x USING (stock_code)
"""


def lifecycle_sql(main: str, prev: str, new_from: str, stopped_by: str) -> str:
    return f"""
SELECT p.stock_code, s.first_month, s.last_month, s.first_month >= DATE '{new_from}' AS is_new,
       s.last_month <= DATE '{stopped_by}' AS is_stopped
FROM (SELECT DISTINCT stock_code FROM ({main})) p
JOIN (SELECT stock_code, min(month) AS first_month, max(month) AS last_month FROM (
        SELECT stock_code, month FROM ({main}) UNION ALL SELECT stock_code, month FROM ({prev})) GROUP BY 1) s
  USING (stock_code)"""


LIFECYCLE_MAIN = lifecycle_sql(MAIN_SQL, PREV_SQL, "2024-12-01", "2024-11-01")
LIFECYCLE_FLAGS_SQL = LIFECYCLE_MAIN

XYZ_SINCE_LAUNCH_SQL = f"""
WITH g AS ({GRID_MAIN}),
new AS (SELECT stock_code FROM ({LIFECYCLE_MAIN}) WHERE is_new),
f AS (SELECT stock_code, min(month) AS first FROM g WHERE units > 0 GROUP BY 1),
s AS (SELECT g.* FROM g JOIN new USING (stock_code) JOIN f USING (stock_code) WHERE g.month >= f.first),
x AS ({xyz_sql("SELECT * FROM s")}),
n AS (SELECT stock_code, count(*) AS months FROM s GROUP BY 1)
SELECT stock_code, CAST(months AS INTEGER) AS months, cv AS cv_launch, xyz AS xyz_launch, months >= 3 AS enough_months
FROM x JOIN n USING (stock_code)
"""

SEASONALITY_MAIN = f"""
WITH g AS ({GRID_MAIN}),
pu AS (SELECT stock_code, CAST(datediff('month', DATE '2023-06-01', month) AS INTEGER) AS i, sum(quantity) AS y
       FROM ({PREV_SQL}) GROUP BY 1, 2),
pairs AS (SELECT g.stock_code, CAST(g.units AS HUGEINT) AS x, CAST(coalesce(pu.y, 0) AS HUGEINT) AS y FROM g
          LEFT JOIN pu ON pu.stock_code = g.stock_code AND pu.i = g.i),
s AS (SELECT stock_code, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy,
             sum(x * y) AS sxy FROM pairs GROUP BY 1),
c AS (SELECT stock_code,
             CASE WHEN n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
                  THEN CAST(n * sxy - sx * sy AS DOUBLE)
                       / sqrt(CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - sy * sy AS DOUBLE)) END AS corr
      FROM s),
op AS (SELECT stock_code, count(DISTINCT invoice) AS o FROM ({PREV_SQL}) GROUP BY 1),
oc AS (SELECT stock_code, count(DISTINCT invoice) AS o FROM ({MAIN_SQL}) GROUP BY 1)
SELECT c.stock_code, c.corr, CAST(coalesce(op.o, 0) AS BIGINT) AS orders_prev,
       CAST(coalesce(oc.o, 0) AS BIGINT) AS orders_curr,
       coalesce(c.corr >= 0.6 AND coalesce(op.o, 0) >= 6 AND coalesce(oc.o, 0) >= 6, false) AS seasonal
FROM c LEFT JOIN op USING (stock_code) LEFT JOIN oc USING (stock_code)
"""
SEASONALITY_FLAGS_SQL = SEASONALITY_MAIN


def features_sql(sales: str, abc: str, xyz: str) -> str:
    return f"""
SELECT f.stock_code, CAST(f.rev AS DOUBLE) AS revenue, CAST(f.units AS BIGINT) AS units,
       CAST(f.orders AS BIGINT) AS orders, CAST(f.kc AS BIGINT) AS known_customers,
       CAST(f.ao AS BIGINT) AS anonymous_orders, CAST(f.am AS INTEGER) AS active_months,
       CAST(f.rev AS DOUBLE) / CAST(f.units AS DOUBLE) AS avg_price, a.abc, x.xyz, a.abc || x.xyz AS grp
FROM (SELECT stock_code, sum({_CENTS}) AS rev, sum(quantity) AS units, count(DISTINCT invoice) AS orders,
             count(DISTINCT customer_id) AS kc, count(DISTINCT invoice) FILTER (WHERE customer_id IS NULL) AS ao,
             count(DISTINCT month) FILTER (WHERE quantity > 0) AS am
      FROM ({sales}) GROUP BY 1) f
LEFT JOIN ({abc}) a USING (stock_code) LEFT JOIN ({xyz}) x USING (stock_code)"""


FEATURES_MAIN = features_sql(MAIN_SQL, ABC_MAIN, XYZ_MAIN)
ITEM_FEATURES_SQL = FEATURES_MAIN

VOLATILITY_REASONS_SQL = f"""
WITH j AS (SELECT a.stock_code, a.rev, x.xyz, l.is_new, l.is_stopped, s.seasonal FROM ({ABC_MAIN}) a
           LEFT JOIN ({XYZ_MAIN}) x USING (stock_code) LEFT JOIN ({LIFECYCLE_MAIN}) l USING (stock_code)
           LEFT JOIN ({SEASONALITY_MAIN}) s USING (stock_code)),
r AS (SELECT rev, CASE WHEN xyz = 'Z' THEN CASE WHEN coalesce(is_new, false) THEN 'new'
                                                WHEN coalesce(is_stopped, false) THEN 'stopped'
                                                WHEN coalesce(seasonal, false) THEN 'seasonal' ELSE 'unexplained' END
             END AS reason FROM j),
g AS (SELECT reason, count(*) AS items, sum(rev) AS rev FROM r GROUP BY 1),
w AS (SELECT *, sum(items) FILTER (WHERE reason IS NOT NULL) OVER () AS z, sum(rev) OVER () AS total FROM g)
SELECT reason, CAST(items AS BIGINT) AS items, CAST(rev AS DOUBLE) AS revenue, items / z AS item_share,
       CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) AS revenue_share
FROM w WHERE reason IS NOT NULL
"""

ABC_XYZ_MATRIX_SQL = f"""
WITH f AS ({FEATURES_MAIN}),
g AS (SELECT grp, count(*) AS items, sum(CAST(revenue AS DECIMAL(20, 2))) AS rev, sum(units) AS units,
             quantile_cont(active_months, 0.5) AS median_active_months,
             quantile_cont(avg_price, 0.5) AS median_avg_price FROM f GROUP BY 1),
reach AS (SELECT f.grp, count(DISTINCT s.invoice) AS orders, count(DISTINCT s.customer_id) AS customers
          FROM ({MAIN_SQL}) s JOIN f USING (stock_code) GROUP BY 1)
SELECT g.grp, CAST(items AS BIGINT) AS items, CAST(rev AS DOUBLE) AS revenue, items / sum(items) OVER () AS item_share,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS revenue_share, CAST(units AS BIGINT) AS units,
       CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers, median_active_months,
       median_avg_price
FROM g LEFT JOIN reach USING (grp)
"""

CUSTOMER_DEPENDENCE_SQL = f"""
WITH s AS ({MAIN_SQL}),
pc AS (SELECT stock_code, customer_id, sum({_CENTS}) AS c FROM s WHERE customer_id IS NOT NULL GROUP BY 1, 2),
top AS (SELECT stock_code, customer_id, c FROM (
          SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY c DESC, customer_id) AS rn FROM pc)
        WHERE rn = 1),
t AS (SELECT stock_code, sum({_CENTS}) AS rev, sum({_CENTS}) FILTER (WHERE customer_id IS NULL) AS anon,
             count(*) FILTER (WHERE customer_id IS NOT NULL) AS known FROM s GROUP BY 1)
SELECT t.stock_code, top.customer_id AS top_customer,
       coalesce(CAST(top.c AS DOUBLE) / CAST(t.rev AS DOUBLE), 0.0) AS top_share,
       coalesce(CAST(top.c AS DOUBLE) / CAST(t.rev AS DOUBLE), 0.0) >= 0.5 AS dependent,
       t.known = 0 AS no_known_customer, coalesce(CAST(t.anon AS DOUBLE) / CAST(t.rev AS DOUBLE), 0.0) AS unknown_share
FROM t LEFT JOIN top USING (stock_code)
"""

BASKET_AFFINITY_SQL = f"""
WITH s AS ({MAIN_SQL}),
a AS ({ABC_MAIN}),
o AS (SELECT DISTINCT invoice, cust FROM (
        SELECT invoice, customer_id AS cust, count(customer_id) OVER (PARTITION BY invoice) AS known FROM s)
      WHERE cust IS NOT NULL OR known = 0),
pi AS (SELECT DISTINCT s.invoice, s.stock_code, a.abc FROM s JOIN a USING (stock_code)),
l AS (SELECT invoice, stock_code FROM pi WHERE abc = 'C'),
r AS (SELECT invoice, stock_code AS partner FROM pi WHERE abc = 'A'),
j AS (SELECT l.stock_code, r.partner, count(DISTINCT invoice) AS joint, count(DISTINCT o.cust) AS kc,
             count(*) FILTER (WHERE o.cust IS NULL) AS ao
      FROM l JOIN r USING (invoice) JOIN o USING (invoice) GROUP BY 1, 2),
co AS (SELECT stock_code, count(*) AS c FROM l GROUP BY 1),
ao AS (SELECT partner, count(*) AS a FROM r GROUP BY 1),
n AS (SELECT count(DISTINCT invoice) AS n FROM o)
SELECT j.stock_code, j.partner, CAST(joint AS BIGINT) AS joint_orders, CAST(kc AS BIGINT) AS known_customers,
       CAST(j.ao AS BIGINT) AS anonymous_orders, CAST(co.c AS BIGINT) AS c_orders, joint / co.c AS confidence,
       (joint / co.c) / (ao.a / n.n) AS lift
FROM j JOIN co USING (stock_code) JOIN ao USING (partner), n
"""

COMPANION_ITEMS_SQL = f"""
WITH b AS ({BASKET_AFFINITY_SQL}),
k AS (SELECT * FROM b WHERE joint_orders >= 5 AND confidence >= 0.5 AND known_customers + anonymous_orders >= 3)
SELECT stock_code, partner, joint_orders, confidence, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY confidence DESC, joint_orders DESC, partner) AS rn
  FROM k) WHERE rn = 1
"""

_NAMES = f"""
SELECT codes.stock_code, regexp_replace(best.description, '^\\s+|\\s+$', '', 'g') AS description
FROM (SELECT DISTINCT stock_code FROM ({MAIN_SQL} UNION ALL {PREV_SQL})) codes
LEFT JOIN (SELECT stock_code, description FROM (
             SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn FROM (
               SELECT stock_code, description, count(*) AS n FROM ({MAIN_SQL} UNION ALL {PREV_SQL})
               WHERE description IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1) best USING (stock_code)"""

_RECOMMEND = """CASE WHEN coalesce(is_new, false) THEN 'watch'
  WHEN coalesce(seasonal, false) THEN 'keep_seasonal'
  WHEN coalesce(is_stopped, false) AND abc = 'C' THEN 'check_status'
  WHEN coalesce(is_stopped, false) AND abc IN ('A', 'B') THEN 'check_stock'
  WHEN coalesce(grp = 'CZ' AND orders <= {mo} AND known_customers + anonymous_orders <= {mc}, false)
       AND has_companion THEN 'manual_review'
  WHEN coalesce(grp = 'CZ' AND orders <= {mo} AND known_customers + anonymous_orders <= {mc}, false) THEN 'delist'
  ELSE 'keep' END"""


def products_sql(features: str, lifecycle: str, seasonality: str | None, companions: str | None) -> str:
    season = (f"LEFT JOIN (SELECT stock_code, corr, seasonal, orders_prev, orders_curr FROM ({seasonality})) s "
              "USING (stock_code)") if seasonality else \
        "LEFT JOIN (SELECT NULL::VARCHAR AS stock_code, NULL::DOUBLE AS corr, false AS seasonal, " \
        "0::BIGINT AS orders_prev, 0::BIGINT AS orders_curr) s USING (stock_code)"
    comp = f"LEFT JOIN (SELECT stock_code, partner AS companion FROM ({companions})) c USING (stock_code)" \
        if companions else "LEFT JOIN (SELECT NULL::VARCHAR AS stock_code, NULL::VARCHAR AS companion) c USING (stock_code)"
    return f"""
SELECT *, {_RECOMMEND.format(mo=12, mc=10)} AS recommendation FROM (
  SELECT f.*, l.first_month, l.last_month, l.is_new, l.is_stopped, s.corr, coalesce(s.seasonal, false) AS seasonal,
         s.orders_prev, s.orders_curr, c.companion, c.companion IS NOT NULL AS has_companion
  FROM ({features}) f LEFT JOIN ({lifecycle}) l USING (stock_code) {season} {comp})"""


PRODUCTS_MAIN = products_sql(FEATURES_MAIN, LIFECYCLE_MAIN, SEASONALITY_MAIN, COMPANION_ITEMS_SQL)

ASSORTMENT_REVIEW_SQL = f"""
SELECT p.stock_code, n.description, p.abc, p.xyz, p.revenue, p.orders, p.is_new, p.is_stopped, p.seasonal,
       p.has_companion, p.recommendation
FROM ({PRODUCTS_MAIN}) p LEFT JOIN ({_NAMES}) n USING (stock_code)
"""

REVIEW_LIST_SQL = f"""
WITH r AS ({ASSORTMENT_REVIEW_SQL}),
p AS ({PRODUCTS_MAIN}),
x AS (SELECT count(*) AS limit_excluded FROM p
      WHERE grp = 'CZ' AND orders <= 12 AND known_customers + anonymous_orders > 10)
SELECT CAST(row_number() OVER (ORDER BY revenue, stock_code) AS INTEGER) AS position, stock_code, description,
       recommendation, revenue, orders, CAST(x.limit_excluded AS BIGINT) AS limit_excluded
FROM r, x WHERE recommendation IN ('delist', 'check_status')
"""

THRESHOLD_SWEEP_SQL = f"""
WITH p AS ({PRODUCTS_MAIN}),
sc AS (SELECT * FROM (VALUES
  (1, 6, 5, DATE '2024-11-01', 0.6, DATE '2024-12-01'), (2, 12, 10, DATE '2024-11-01', 0.6, DATE '2024-12-01'),
  (3, 24, 15, DATE '2024-11-01', 0.6, DATE '2024-12-01'), (4, 36, 25, DATE '2024-11-01', 0.6, DATE '2024-12-01'),
  (5, 12, 10, DATE '2024-08-01', 0.6, DATE '2024-12-01'), (6, 12, 10, DATE '2024-09-01', 0.6, DATE '2024-12-01'),
  (7, 12, 10, DATE '2024-11-01', 0.6, DATE '2024-12-01'), (8, 12, 10, DATE '2025-01-01', 0.6, DATE '2024-12-01'),
  (9, 12, 10, DATE '2025-02-01', 0.6, DATE '2024-12-01'), (10, 12, 10, DATE '2024-11-01', 0.4, DATE '2024-12-01'),
  (11, 12, 10, DATE '2024-11-01', 0.5, DATE '2024-12-01'), (12, 12, 10, DATE '2024-11-01', 0.6, DATE '2024-12-01'),
  (13, 12, 10, DATE '2024-11-01', 0.7, DATE '2024-12-01'), (14, 12, 10, DATE '2024-11-01', 0.8, DATE '2024-12-01'),
  (15, 12, 10, DATE '2024-11-01', 0.6, DATE '2024-09-01'), (16, 12, 10, DATE '2024-11-01', 0.6, DATE '2024-12-01'),
  (17, 12, 10, DATE '2024-11-01', 0.6, DATE '2025-03-01')) v(no, mo, mc, stopped_by, corr_min, new_from)),
e AS (SELECT sc.no, CAST(p.revenue AS DECIMAL(20, 2)) AS cents, p.recommendation IN ('delist', 'check_status') AS base,
             CASE WHEN p.first_month >= sc.new_from THEN 'watch'
                  WHEN coalesce(p.corr >= sc.corr_min AND p.orders_prev >= 6 AND p.orders_curr >= 6, false)
                    THEN 'keep_seasonal'
                  WHEN p.last_month <= sc.stopped_by AND p.abc = 'C' THEN 'check_status'
                  WHEN p.last_month <= sc.stopped_by AND p.abc IN ('A', 'B') THEN 'check_stock'
                  WHEN coalesce(p.grp = 'CZ' AND p.orders <= sc.mo AND p.known_customers + p.anonymous_orders <= sc.mc,
                                false) AND p.has_companion THEN 'manual_review'
                  WHEN coalesce(p.grp = 'CZ' AND p.orders <= sc.mo AND p.known_customers + p.anonymous_orders <= sc.mc,
                                false) THEN 'delist'
                  ELSE 'keep' END AS rec
      FROM p, sc)
SELECT CAST(no AS INTEGER) AS scenario_no, CAST(count(*) FILTER (WHERE rec IN ('delist', 'check_status')) AS BIGINT)
         AS candidates,
       100.0 * count(*) FILTER (WHERE rec IN ('delist', 'check_status')) / count(*) AS item_pct,
       coalesce(100.0 * CAST(sum(cents) FILTER (WHERE rec IN ('delist', 'check_status')) AS DOUBLE)
                / CAST(sum(cents) AS DOUBLE), 0.0) AS revenue_pct,
       CAST(count(*) FILTER (WHERE rec IN ('delist', 'check_status') AND base) AS BIGINT) AS overlap,
       CAST(count(*) FILTER (WHERE rec = 'check_status') AS BIGINT) AS check_status
FROM e GROUP BY no
"""

PRODUCT_FAMILIES_SQL = f"""
WITH p AS ({PRODUCTS_MAIN}),
f AS (SELECT left(stock_code, 5) AS family, count(*) AS variants,
             count(*) FILTER (WHERE recommendation IN ('delist', 'check_status')) AS leaving,
             count(*) FILTER (WHERE recommendation NOT IN ('delist', 'check_status', 'check_stock')) AS staying
      FROM p GROUP BY 1)
SELECT family, CAST(variants AS BIGINT) AS variants, CAST(leaving AS BIGINT) AS leaving,
       CAST(staying AS BIGINT) AS staying, leaving = variants AS family_leaves,
       CAST(CASE WHEN staying > 0 THEN leaving ELSE 0 END AS BIGINT) AS leavers_with_sibling
FROM f WHERE variants >= 2
"""

DELISTING_EFFECT_SQL = f"""
WITH p AS ({PRODUCTS_MAIN}),
s AS ({MAIN_SQL}),
g AS (SELECT coalesce(recommendation, 'All') AS recommendation, grouping(recommendation) AS gall, count(*) AS items,
             sum(CAST(revenue AS DECIMAL(20, 2))) AS rev, count(*) FILTER (WHERE is_new) AS new_items,
             count(*) FILTER (WHERE seasonal) AS seasonal_items, count(*) FILTER (WHERE is_stopped) AS stopped_items
      FROM p GROUP BY ROLLUP (recommendation)),
o AS (SELECT p.recommendation, count(DISTINCT s.invoice) AS orders FROM s JOIN p USING (stock_code) GROUP BY 1),
n AS (SELECT count(DISTINCT invoice) AS n FROM s)
SELECT g.recommendation, CAST(items AS BIGINT) AS items, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / CAST(max(rev) FILTER (WHERE gall = 1) OVER () AS DOUBLE) AS revenue_share,
       CASE WHEN gall = 1 THEN 1.0 ELSE o.orders / n.n END AS orders_share, CAST(new_items AS BIGINT) AS new_items,
       CAST(seasonal_items AS BIGINT) AS seasonal_items, CAST(stopped_items AS BIGINT) AS stopped_items
FROM g LEFT JOIN o ON o.recommendation = g.recommendation AND g.gall = 0, n
"""

HOLDOUT_CHECK_SQL = f"""
WITH p AS ({PRODUCTS_MAIN}),
h AS (SELECT stock_code, sum({_CENTS}) AS rev FROM ({HOLDOUT_SQL}) GROUP BY 1),
t AS (SELECT sum(rev) AS total FROM h),
g AS (SELECT p.recommendation, count(*) AS items, count(h.rev) FILTER (WHERE h.rev > 0) AS sold_again,
             coalesce(sum(h.rev), 0) AS rev FROM p LEFT JOIN h USING (stock_code) GROUP BY 1)
SELECT recommendation, CAST(items AS BIGINT) AS items, CAST(sold_again AS BIGINT) AS sold_again,
       CAST(rev AS DOUBLE) AS holdout_revenue, CAST(rev AS DOUBLE) / CAST(t.total AS DOUBLE) AS holdout_share
FROM g, t
"""

_BT_MAIN = clean_sql("2023-06-01", "2024-06-01", "2024-06-01")
_BT_PREV = clean_sql("2022-06-01", "2023-06-01", "2024-06-01")
_BT_ABC = abc_sql(_BT_MAIN)
_BT_PRODUCTS = products_sql(features_sql(_BT_MAIN, _BT_ABC, xyz_sql(grid_sql(_BT_MAIN, "2023-06-01"))),
                            lifecycle_sql(_BT_MAIN, _BT_PREV, "2023-12-01", "2023-11-01"), None, None)

BACKTEST_RECOMMENDATIONS_SQL = f"""
SELECT b.stock_code, b.recommendation, CAST(coalesce(a.rev, 0) AS DOUBLE) AS next_revenue,
       coalesce(a.abc, 'not sold') AS next_abc
FROM ({_BT_PRODUCTS}) b LEFT JOIN ({ABC_MAIN}) a USING (stock_code)
"""

FORMER_HITS_SQL = f"""
WITH p AS ({PRODUCTS_MAIN}),
pr AS ({ABC_PREV})
SELECT coalesce(pr.abc, 'not sold') AS prev_abc, CAST(count(*) AS BIGINT) AS items,
       CAST(coalesce(sum(pr.rev), 0) AS DOUBLE) AS prev_revenue,
       CAST(coalesce(sum(CAST(p.revenue AS DECIMAL(20, 2))), 0) AS DOUBLE) AS main_revenue
FROM p LEFT JOIN pr USING (stock_code) WHERE p.recommendation = 'check_status' GROUP BY 1
"""

LOST_REVENUE_ESTIMATE_SQL = f"""
WITH p AS ({PRODUCTS_MAIN}),
t AS (SELECT stock_code, recommendation = 'check_stock' AS stopped,
             recommendation = 'keep' AND abc IN ('A', 'B') AS plain FROM p),
l AS (SELECT stock_code, month, {_CENTS} AS c, true AS main FROM ({MAIN_SQL})
      UNION ALL SELECT stock_code, month, {_CENTS}, false FROM ({PREV_SQL})),
j AS (SELECT * FROM l JOIN t USING (stock_code)),
a AS (SELECT sum(c) FILTER (WHERE stopped AND NOT main AND month >= DATE '2023-12-01') AS last_year,
             sum(c) FILTER (WHERE stopped AND main AND month < DATE '2024-12-01') AS h1,
             sum(c) FILTER (WHERE plain AND main AND month < DATE '2024-12-01') AS ph1,
             sum(c) FILTER (WHERE plain AND main AND month >= DATE '2024-12-01') AS ph2 FROM j),
i AS (SELECT count(*) AS items FROM p WHERE recommendation = 'check_stock')
SELECT CAST(i.items AS BIGINT) AS items, CAST(coalesce(last_year, 0) AS DOUBLE) AS same_period_last_year,
       CAST(coalesce(h1, 0) AS DOUBLE) AS h1_revenue,
       CASE WHEN ph1 <> 0 THEN CAST(ph2 AS DOUBLE) / CAST(ph1 AS DOUBLE) END AS growth,
       CAST(coalesce(h1, 0) AS DOUBLE) * CASE WHEN ph1 <> 0 THEN CAST(ph2 AS DOUBLE) / CAST(ph1 AS DOUBLE) END
         AS growth_estimate
FROM a, i
"""

CUSTOMER_EXPOSURE_SQL = f"""
WITH p AS ({PRODUCTS_MAIN}),
c AS (SELECT s.customer_id, sum({_CENTS}) AS rev,
             coalesce(sum({_CENTS}) FILTER (WHERE p.recommendation = 'delist'), 0) AS exp
      FROM ({MAIN_SQL}) s LEFT JOIN p USING (stock_code) WHERE s.customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT *, CASE WHEN exp / rev <= 0.05 THEN 1 WHEN exp / rev <= 0.20 THEN 2 WHEN exp / rev <= 0.50 THEN 3
                     ELSE 4 END AS band_no FROM c WHERE exp > 0 AND rev > 0),
bands AS (SELECT * FROM (VALUES (1, '(0, 5%]'), (2, '(5, 20%]'), (3, '(20, 50%]'), (4, '(50, 100%]')) v(band_no, band))
SELECT bands.band_no, bands.band, CAST(count(b.customer_id) AS BIGINT) AS customers,
       CAST(coalesce(sum(b.rev), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(b.exp), 0) AS DOUBLE) AS exposed_revenue
FROM bands LEFT JOIN b USING (band_no) GROUP BY 1, 2
"""

MONTHLY_ITEM_REPORT_SQL = f"""
WITH l AS (SELECT 'main' AS period, month, stock_code, quantity, {_CENTS} AS c FROM ({MAIN_SQL})
           UNION ALL SELECT 'prev', month, stock_code, quantity, {_CENTS} FROM ({PREV_SQL})),
g AS (SELECT period, month, stock_code, sum(c) AS rev, sum(quantity) AS units FROM l GROUP BY 1, 2, 3)
SELECT g.period, g.month, g.stock_code, CAST(g.rev AS DOUBLE) AS revenue, CAST(g.units AS BIGINT) AS units,
       coalesce(a.abc, 'not in main period') AS abc, CASE WHEN a.abc IS NULL THEN 'not in main period' ELSE x.xyz END
         AS xyz
FROM g LEFT JOIN ({ABC_MAIN}) a USING (stock_code) LEFT JOIN ({XYZ_MAIN}) x USING (stock_code)
"""

DEMAND_GRID_RECONCILE_SQL = f"""
WITH s AS (SELECT count(DISTINCT stock_code) AS ps, sum(quantity) AS us, sum({_CENTS}) AS rs FROM ({MAIN_SQL})),
g AS (SELECT count(DISTINCT stock_code) AS pg, sum(units) AS ug FROM ({GRID_MAIN})),
a AS (SELECT sum(rev) AS ri FROM ({ABC_MAIN}))
SELECT CAST(ps AS BIGINT) AS products_sales, CAST(pg AS BIGINT) AS products_grid, CAST(us AS BIGINT) AS units_sales,
       CAST(ug AS BIGINT) AS units_grid, CAST(rs AS DOUBLE) AS revenue_sales, CAST(ri AS DOUBLE) AS revenue_items,
       ps = pg AND us = ug AND rs IS NOT DISTINCT FROM ri AS ok
FROM s, g, a
"""

SQL = {
    "abc_classes": ABC_CLASSES_SQL,
    "abc_class_summary": ABC_CLASS_SUMMARY_SQL,
    "pareto_curve": PARETO_CURVE_SQL,
    "abc_transitions": ABC_TRANSITIONS_SQL,
    "abc_net_of_returns": ABC_NET_OF_RETURNS_SQL,
    "demand_grid": DEMAND_GRID_SQL,
    "xyz_classes": XYZ_CLASSES_SQL,
    "xyz_deseasonalized": XYZ_DESEASONALIZED_SQL,
    "lifecycle_flags": LIFECYCLE_FLAGS_SQL,
    "xyz_since_launch": XYZ_SINCE_LAUNCH_SQL,
    "seasonality_flags": SEASONALITY_FLAGS_SQL,
    "volatility_reasons": VOLATILITY_REASONS_SQL,
    "item_features": ITEM_FEATURES_SQL,
    "abc_xyz_matrix": ABC_XYZ_MATRIX_SQL,
    "customer_dependence": CUSTOMER_DEPENDENCE_SQL,
    "basket_affinity": BASKET_AFFINITY_SQL,
    "companion_items": COMPANION_ITEMS_SQL,
    "assortment_review": ASSORTMENT_REVIEW_SQL,
    "review_list": REVIEW_LIST_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "product_families": PRODUCT_FAMILIES_SQL,
    "delisting_effect": DELISTING_EFFECT_SQL,
    "holdout_check": HOLDOUT_CHECK_SQL,
    "backtest_recommendations": BACKTEST_RECOMMENDATIONS_SQL,
    "former_hits": FORMER_HITS_SQL,
    "lost_revenue_estimate": LOST_REVENUE_ESTIMATE_SQL,
    "customer_exposure": CUSTOMER_EXPOSURE_SQL,
    "monthly_item_report": MONTHLY_ITEM_REPORT_SQL,
    "demand_grid_reconcile": DEMAND_GRID_RECONCILE_SQL,
}
