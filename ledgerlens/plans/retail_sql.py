"""DuckDB SQL stating what the invoice-line analyses return, over ``invoice_lines``.

The statements are composed from shared pieces (normalized lines, matching,
clean sales of a period) so every analysis states the same rules."""

_PRODUCT = "regexp_full_match({c}, '[0-9]{{5}}[A-Z]*')"
_COLS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"

# Codes upper-cased, then exact repeats kept once.
NORM_SQL = f"""SELECT DISTINCT invoice, upper(stock_code) AS stock_code, description, quantity, invoice_date, price,
       customer_id, country FROM invoice_lines"""

_ORDER = "invoice_date, kind, invoice, description ASC NULLS FIRST, country ASC NULLS FIRST"
_KEY = "customer_id, stock_code, aq, price"

# Every cancellation matched to the latest still-open purchase of its key (stack
# order), over all history.
MATCHES_SQL = f"""
WITH norm AS ({NORM_SQL}),
el AS (SELECT *, abs(quantity) AS aq FROM norm
       WHERE customer_id IS NOT NULL AND {_PRODUCT.format(c="stock_code")}),
canc AS (SELECT *, 1 AS kind, -1 AS step FROM el WHERE invoice LIKE 'C%' AND quantity < 0),
pur AS (SELECT el.*, 0 AS kind, 1 AS step FROM el
        SEMI JOIN (SELECT DISTINCT {_KEY} FROM canc) k USING ({_KEY})
        WHERE regexp_matches(invoice, '^[0-9]') AND quantity > 0),
ev AS (SELECT * FROM pur UNION ALL SELECT * FROM canc),
s1 AS (SELECT *, sum(step) OVER (PARTITION BY {_KEY} ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS s FROM ev),
s2 AS (SELECT *, s - least(0, min(s) OVER (PARTITION BY {_KEY} ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING)) AS h
       FROM s1),
s3 AS (SELECT *, coalesce(lag(h) OVER (PARTITION BY {_KEY} ORDER BY {_ORDER}), 0) AS before FROM s2),
s4 AS (SELECT *, CASE WHEN kind = 0 THEN h ELSE before END AS level FROM s3),
s5 AS (SELECT *, last_value(CASE WHEN kind = 0 AND level = 1 THEN invoice_date END IGNORE NULLS)
                   OVER (PARTITION BY {_KEY} ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS bottom FROM s4),
s6 AS (SELECT *, lag(kind) OVER w AS pkind, lag(invoice) OVER w AS pinv, lag(invoice_date) OVER w AS pdate,
              lag(description) OVER w AS pdesc, lag(country) OVER w AS pcountry
       FROM s5 WINDOW w AS (PARTITION BY {_KEY}, level ORDER BY {_ORDER}))
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       level > 0 AND pkind = 0 AS matched,
       CASE WHEN level > 0 AND pkind = 0 THEN pinv END AS purchase_invoice,
       CASE WHEN level > 0 AND pkind = 0 THEN pdate END AS purchase_date,
       CASE WHEN level > 0 AND pkind = 0 THEN pdesc END AS purchase_description,
       CASE WHEN level > 0 AND pkind = 0 THEN pcountry END AS purchase_country,
       CAST(before AS INTEGER) AS open_purchases, before > 1 AS ambiguous,
       CASE WHEN before > 0 THEN bottom END AS earliest_open_date
FROM s6 WHERE kind = 1
"""


def closed_sql(cutoff: str | None) -> str:
    """Purchases closed by a cancellation dated before ``cutoff`` (any date when None)."""
    where = "matched" + (f" AND invoice_date < TIMESTAMP '{cutoff}'" if cutoff else "")
    return f"""SELECT purchase_invoice AS invoice, stock_code, customer_id, price, abs(quantity) AS quantity,
       purchase_date AS invoice_date, purchase_description AS description, purchase_country AS country,
       invoice AS cancel_invoice, invoice_date AS cancel_date
FROM ({MATCHES_SQL}) WHERE {where}"""


def clean_sql(start: str, end: str, cutoff: str | None = "2025-06-01") -> str:
    """Clean product sales of [start, end)."""
    return f"""
SELECT n.invoice, n.stock_code, n.description, n.quantity, n.invoice_date, n.price, n.customer_id, n.country,
       n.quantity * n.price AS revenue, CAST(date_trunc('month', n.invoice_date) AS DATE) AS month
FROM ({NORM_SQL}) n
WHERE n.invoice_date >= TIMESTAMP '{start}' AND n.invoice_date < TIMESTAMP '{end}'
  AND regexp_matches(n.invoice, '^[0-9]') AND n.quantity > 0 AND n.price > 0 AND {_PRODUCT.format(c="n.stock_code")}
  AND NOT EXISTS (
    SELECT 1 FROM ({closed_sql(cutoff)}) c
    WHERE c.invoice = n.invoice AND c.stock_code = n.stock_code AND c.customer_id = n.customer_id
      AND c.price = n.price AND c.quantity = n.quantity AND c.invoice_date = n.invoice_date
      AND c.description IS NOT DISTINCT FROM n.description AND c.country IS NOT DISTINCT FROM n.country)
"""


MAIN_SQL = clean_sql("2024-06-01", "2025-06-01")
PREV_SQL = clean_sql("2023-06-01", "2024-06-01")
HOLDOUT_SQL = clean_sql("2025-06-01", "2025-07-01", None)

CANCELLATION_MATCHES_SQL = f"""
SELECT invoice, stock_code, customer_id, quantity, price, invoice_date, matched, purchase_invoice, purchase_date,
       open_purchases, ambiguous
FROM ({MATCHES_SQL}) WHERE invoice_date < TIMESTAMP '2025-06-01'
"""

CANCELLATION_MATCH_REPORT_SQL = f"""
WITH m AS (SELECT * FROM ({MATCHES_SQL}) WHERE invoice_date < TIMESTAMP '2025-06-01')
SELECT CAST(count(*) AS BIGINT) AS cancellations, CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE NOT matched) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE ambiguous) AS BIGINT) AS ambiguous,
       CAST(count(*) FILTER (WHERE ambiguous AND date_trunc('month', earliest_open_date)
                                              <> date_trunc('month', purchase_date)) AS BIGINT)
         AS ambiguous_cross_month,
       CAST(coalesce(sum(CAST(abs(quantity) * price AS DECIMAL(20, 2))) FILTER (WHERE matched), 0) AS DOUBLE)
         AS matched_value,
       CAST(coalesce(sum(CAST(abs(quantity) * price AS DECIMAL(20, 2))) FILTER (WHERE NOT matched), 0) AS DOUBLE)
         AS unmatched_value
FROM m
"""

LATE_CANCELLATIONS_SQL = f"""
SELECT invoice, stock_code, customer_id, quantity, price, invoice_date, cancel_invoice, cancel_date
FROM ({closed_sql(None)})
WHERE invoice_date >= TIMESTAMP '2024-06-01' AND invoice_date < TIMESTAMP '2025-06-01'
  AND cancel_date >= TIMESTAMP '2025-06-01'
"""

MANUAL_REVERSALS_SQL = f"""
WITH norm AS ({NORM_SQL}),
p AS (SELECT invoice, stock_code, customer_id, invoice_date, CAST(invoice_date AS DATE) AS day,
             round_even(quantity * price, 2) AS amount
      FROM norm WHERE regexp_matches(invoice, '^[0-9]') AND quantity > 0 AND customer_id IS NOT NULL
        AND {_PRODUCT.format(c="stock_code")}),
c AS (SELECT invoice AS credit_invoice, customer_id, CAST(invoice_date AS DATE) AS day,
             round_even(abs(quantity) * price, 2) AS amount
      FROM norm WHERE stock_code = 'M' AND invoice LIKE 'C%' AND customer_id IS NOT NULL)
SELECT p.invoice, p.stock_code, p.customer_id, p.invoice_date, p.amount, c.credit_invoice
FROM p JOIN c USING (customer_id, day, amount)
"""

CLEAN_SALES_SQL = MAIN_SQL

CLEANING_WATERFALL_SQL = f"""
WITH period AS (SELECT invoice, upper(stock_code) AS stock_code, description, quantity, invoice_date, price,
                       customer_id, country FROM invoice_lines
                WHERE invoice_date >= TIMESTAMP '2024-06-01' AND invoice_date < TIMESTAMP '2025-06-01'),
d AS (SELECT *, count(*) AS copies FROM period GROUP BY ALL),
closed AS ({closed_sql("2025-06-01")}),
lab AS (
  SELECT copies, CASE
    WHEN NOT regexp_matches(invoice, '^[0-9]') THEN 2 WHEN NOT quantity > 0 THEN 3 WHEN NOT price > 0 THEN 4
    WHEN NOT {_PRODUCT.format(c="stock_code")} THEN 5
    WHEN EXISTS (SELECT 1 FROM closed c WHERE c.invoice = d.invoice AND c.stock_code = d.stock_code
                   AND c.customer_id = d.customer_id AND c.price = d.price AND c.quantity = d.quantity
                   AND c.invoice_date = d.invoice_date AND c.description IS NOT DISTINCT FROM d.description
                   AND c.country IS NOT DISTINCT FROM d.country) THEN 6 END AS step
  FROM d),
tot AS (SELECT sum(copies) AS input, sum(copies - 1) AS s1,
               {", ".join(f"count(*) FILTER (WHERE step = {k}) AS s{k}" for k in range(2, 7))}, 0 AS s7 FROM lab),
steps AS (SELECT unnest(range(0, 8)) AS step_no, unnest(['input', 'exact_duplicates', 'not_sale_invoice',
                 'quantity_not_positive', 'price_not_positive', 'not_product_code', 'cancelled', 'excluded']) AS step),
r AS (SELECT step_no, step, input, CASE step_no WHEN 0 THEN 0 WHEN 1 THEN s1 WHEN 2 THEN s2 WHEN 3 THEN s3
                                             WHEN 4 THEN s4 WHEN 5 THEN s5 WHEN 6 THEN s6 ELSE s7 END AS removed
      FROM steps, tot)
SELECT CAST(step_no AS INTEGER) AS step_no, step,
       CAST(input - sum(removed) OVER (ORDER BY step_no) AS BIGINT) AS rows_left, CAST(removed AS BIGINT)
         AS rows_removed,
       100.0 * (input - sum(removed) OVER (ORDER BY step_no)) / input AS pct_of_input
FROM r
"""

CANONICAL_NAMES_SQL = f"""
WITH s AS ({MAIN_SQL} UNION ALL {PREV_SQL}),
c AS (SELECT stock_code, description, count(*) AS n FROM s WHERE description IS NOT NULL GROUP BY 1, 2),
best AS (SELECT stock_code, description FROM (
           SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn FROM c) WHERE rn = 1)
SELECT codes.stock_code, regexp_replace(best.description, '^\\s+|\\s+$', '', 'g') AS description
FROM (SELECT DISTINCT stock_code FROM s) codes LEFT JOIN best USING (stock_code)
"""

RETURNS_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM ({NORM_SQL}) WHERE invoice_date >= TIMESTAMP '2024-06-01'
             AND invoice_date < TIMESTAMP '2025-06-01' AND invoice LIKE 'C%' AND quantity < 0
             AND {_PRODUCT.format(c="stock_code")}),
a AS (SELECT count(*) AS n, coalesce(sum(abs(quantity)), 0) AS units,
             coalesce(sum(CAST(abs(quantity) * price AS DECIMAL(20, 2))), 0) AS value FROM r),
s AS (SELECT sum(CAST(quantity * price AS DECIMAL(20, 2))) AS revenue FROM ({MAIN_SQL}))
SELECT CAST(n AS BIGINT) AS returned_rows, CAST(units AS BIGINT) AS returned_units,
       CAST(value AS DOUBLE) AS returned_value, CAST(value AS DOUBLE) / CAST(revenue AS DOUBLE) AS revenue_share
FROM a, s
"""

SALES_KPIS_SQL = f"""
WITH s AS ({MAIN_SQL}),
o AS (SELECT invoice, CAST(sum(CAST(quantity * price AS DECIMAL(20, 2))) AS DOUBLE) AS v FROM s GROUP BY 1),
h AS (SELECT count(DISTINCT stock_code) AS products, count(DISTINCT invoice) AS orders,
             count(DISTINCT customer_id) AS known_customers, sum(quantity) AS units,
             sum(CAST(quantity * price AS DECIMAL(20, 2))) AS rev,
             coalesce(sum(CAST(quantity * price AS DECIMAL(20, 2))) FILTER (WHERE customer_id IS NULL), 0) AS anon
      FROM s)
SELECT CAST(products AS BIGINT) AS products, CAST(orders AS BIGINT) AS orders,
       CAST(known_customers AS BIGINT) AS known_customers, CAST(units AS BIGINT) AS units,
       CAST(rev AS DOUBLE) AS revenue, CAST(rev AS DOUBLE) / orders AS mean_order_value,
       (SELECT quantile_cont(v, 0.5) FROM o) AS median_order_value,
       CAST(anon AS DOUBLE) / CAST(rev AS DOUBLE) AS anonymous_revenue_share
FROM h
"""

MONTHLY_TOTALS_SQL = f"""
WITH m AS ({MAIN_SQL}), p AS ({PREV_SQL}),
months AS (SELECT CAST(i AS INTEGER) AS month_no, CAST(DATE '2024-06-01' + to_months(CAST(i - 1 AS INTEGER)) AS DATE)
                  AS month FROM range(1, 13) t(i)),
am AS (SELECT month, sum(CAST(quantity * price AS DECIMAL(20, 2))) AS rev, count(DISTINCT invoice) AS orders
       FROM m GROUP BY 1),
ap AS (SELECT month, sum(CAST(quantity * price AS DECIMAL(20, 2))) AS rev, count(DISTINCT invoice) AS orders
       FROM p GROUP BY 1)
SELECT months.month_no, months.month, CAST(coalesce(am.rev, 0) AS DOUBLE) AS revenue,
       CAST(coalesce(am.orders, 0) AS BIGINT) AS orders,
       CAST(months.month - INTERVAL 12 MONTH AS DATE) AS prev_month,
       CAST(coalesce(ap.rev, 0) AS DOUBLE) AS prev_revenue, CAST(coalesce(ap.orders, 0) AS BIGINT) AS prev_orders
FROM months LEFT JOIN am USING (month)
LEFT JOIN ap ON ap.month = CAST(months.month - INTERVAL 12 MONTH AS DATE)
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH i AS (SELECT stock_code, sum(CAST(quantity * price AS DECIMAL(20, 2))) AS rev FROM ({MAIN_SQL}) GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC, stock_code) AS rk, count(*) OVER () AS n,
             sum(rev) OVER () AS total FROM i)
SELECT CAST(max(n) AS BIGINT) AS products,
       coalesce(CAST(sum(rev) FILTER (WHERE rk <= 10) AS DOUBLE) / CAST(max(total) AS DOUBLE), 0.0) AS top10_share,
       coalesce(CAST(sum(rev) FILTER (WHERE rk <= n // 100) AS DOUBLE) / CAST(max(total) AS DOUBLE), 0.0)
         AS top_pct_share,
       coalesce(CAST(sum(rev) FILTER (WHERE rk > n - n // 2) AS DOUBLE) / CAST(max(total) AS DOUBLE), 0.0)
         AS bottom_half_share,
       count(*) FILTER (WHERE rev < 100) / max(n) AS small_item_share
FROM r
"""

_LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id",
                 "country"]

LINE_NULL_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
     f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS share FROM invoice_lines" for c in _LINE_COLUMNS]
    + ["SELECT 'customer_id+description', CAST(count(*) FILTER (WHERE customer_id IS NULL AND description IS NULL) "
       "AS BIGINT), count(*) FILTER (WHERE customer_id IS NULL AND description IS NULL) / count(*) "
       "FROM invoice_lines"])

LINE_DUPLICATE_PROFILE_SQL = """
WITH c AS (SELECT *, count(*) AS n FROM invoice_lines GROUP BY ALL)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n - 1) AS BIGINT) AS surplus, sum(n - 1) / sum(n) AS share,
       CAST(date_trunc('month', invoice_date) AS DATE) >= DATE '2023-06-01'
         AND CAST(date_trunc('month', invoice_date) AS DATE) < DATE '2025-06-01' AS in_periods
FROM c GROUP BY 1
"""

LINE_DESCRIBE_SQL = """
WITH s AS (SELECT 'quantity' AS measure, CAST(quantity AS DOUBLE) AS v FROM invoice_lines
           UNION ALL SELECT 'price', price FROM invoice_lines
           UNION ALL SELECT 'revenue', quantity * price FROM invoice_lines)
SELECT measure, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM s GROUP BY measure
"""

_KINDS = [("cancellation", "invoice LIKE 'C%'"),
          ("negative_not_cancellation", "quantity < 0 AND NOT invoice LIKE 'C%'"),
          ("price_not_positive", "price <= 0"), ("free_item", "price = 0 AND quantity > 0"),
          ("adjustment", "invoice LIKE 'A%'")]

LINE_ANOMALY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{k}' AS kind, CAST(count(*) FILTER (WHERE {c}) AS BIGINT) AS rows,
       CAST(coalesce(sum(quantity) FILTER (WHERE {c}), 0) AS BIGINT) AS units,
       coalesce(sum(quantity * price) FILTER (WHERE {c}), 0.0) AS value,
       CAST(count(*) FILTER (WHERE ({c}) AND customer_id IS NULL) AS BIGINT) AS rows_without_customer
FROM (SELECT DISTINCT * FROM invoice_lines)""" for k, c in _KINDS)

MIXED_CASE_CODES_SQL = """
WITH d AS (SELECT DISTINCT *, upper(stock_code) AS up FROM invoice_lines),
g AS (SELECT up, count(DISTINCT stock_code) AS spellings, count(*) AS n FROM d GROUP BY 1),
c AS (SELECT up, stock_code, description, count(*) AS k FROM d WHERE description IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT up, stock_code, description FROM (
        SELECT *, row_number() OVER (PARTITION BY up, stock_code ORDER BY k DESC, description) AS rn FROM c)
      WHERE rn = 1),
x AS (SELECT up, count(DISTINCT description) > 1 AS differ FROM m GROUP BY 1)
SELECT g.up AS stock_code, CAST(spellings AS INTEGER) AS spellings, CAST(n AS BIGINT) AS rows,
       coalesce(x.differ, false) AS modal_names_differ
FROM g LEFT JOIN x USING (up) WHERE spellings >= 2
"""

SERVICE_CODE_SUMMARY_SQL = f"""
SELECT stock_code, CAST(count(*) AS BIGINT) AS rows, sum(quantity * price) AS revenue, min(invoice_date) AS first_seen,
       max(invoice_date) AS last_seen
FROM ({NORM_SQL}) WHERE NOT {_PRODUCT.format(c="stock_code")} GROUP BY stock_code
"""

DESCRIPTION_CONFLICTS_SQL = f"""
SELECT upper(stock_code) AS stock_code,
       CAST(count(DISTINCT regexp_replace(description, '^\\s+|\\s+$', '', 'g')) AS INTEGER) AS labels,
       CAST(count(*) AS BIGINT) AS rows
FROM invoice_lines WHERE {_PRODUCT.format(c="upper(stock_code)")}
GROUP BY 1 HAVING count(DISTINCT regexp_replace(description, '^\\s+|\\s+$', '', 'g')) >= 2
"""

RFM_SCORES_SQL = f"""
WITH s AS ({MAIN_SQL}),
c AS (SELECT customer_id, datediff('day', CAST(max(invoice_date) AS DATE), DATE '2025-06-01') AS recency_days,
             count(DISTINCT invoice) AS frequency, CAST(sum(CAST(quantity * price AS DECIMAL(20, 2))) AS DOUBLE)
             AS monetary
      FROM s WHERE customer_id IS NOT NULL GROUP BY 1),
q AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8])
             AS f, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m FROM c),
sc AS (SELECT c.*,
         CAST(5 - ((recency_days > r[1])::INT + (recency_days > r[2])::INT + (recency_days > r[3])::INT
                   + (recency_days > r[4])::INT) AS INTEGER) AS r_score,
         CAST(1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT
              + (frequency > f[4])::INT AS INTEGER) AS f_score,
         CAST(1 + (monetary > m[1])::INT + (monetary > m[2])::INT + (monetary > m[3])::INT
              + (monetary > m[4])::INT AS INTEGER) AS m_score
       FROM c, q)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, CAST(frequency AS BIGINT) AS frequency, monetary,
       r_score, f_score, m_score, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
         AS rfm
FROM sc
"""

LINE_TIME_COVERAGE_SQL = """
WITH g AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS rows,
                  count(DISTINCT invoice) AS invoices, min(invoice_date) AS first_seen, max(invoice_date) AS last_seen
           FROM invoice_lines GROUP BY 1)
SELECT month, CAST(rows AS BIGINT) AS rows, CAST(invoices AS BIGINT) AS invoices, first_seen, last_seen,
       rows / sum(rows) OVER () AS share_of_rows
FROM g
"""

SQL = {
    "line_time_coverage": LINE_TIME_COVERAGE_SQL,
    "cancellation_matches": CANCELLATION_MATCHES_SQL,
    "cancellation_match_report": CANCELLATION_MATCH_REPORT_SQL,
    "late_cancellations": LATE_CANCELLATIONS_SQL,
    "manual_reversals": MANUAL_REVERSALS_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "cleaning_waterfall": CLEANING_WATERFALL_SQL,
    "canonical_names": CANONICAL_NAMES_SQL,
    "returns_summary": RETURNS_SUMMARY_SQL,
    "sales_kpis": SALES_KPIS_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "revenue_concentration": REVENUE_CONCENTRATION_SQL,
    "line_null_profile": LINE_NULL_PROFILE_SQL,
    "line_duplicate_profile": LINE_DUPLICATE_PROFILE_SQL,
    "line_describe": LINE_DESCRIBE_SQL,
    "line_anomaly_profile": LINE_ANOMALY_PROFILE_SQL,
    "mixed_case_codes": MIXED_CASE_CODES_SQL,
    "service_code_summary": SERVICE_CODE_SUMMARY_SQL,
    "description_conflicts": DESCRIPTION_CONFLICTS_SQL,
    "rfm_scores": RFM_SCORES_SQL,
}
