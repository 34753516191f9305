"""Answer SQL for the named queries, in DuckDB's dialect.

Each constant states, over views named after the tables (``sales_raw``,
``sales_dirty``, ``sales_clean``, ``employees``, ``price_list``), what the
query of the same name in :mod:`orderlens.queries` returns.  The test suite
runs both and compares them.  Queries whose result is approximate, random or
a fitted model have no constant here; they are tested against brute-force
versions and invariants instead.
"""

from __future__ import annotations

# A valid order date: ISO date text, optionally followed by 'T' or a space
# and a time of day, naming a real calendar day.
_ORDER_DATE = (
    "(CASE WHEN regexp_full_match(order_date, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]{1,9})?)?)?') "
    "THEN CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) END)"
)

FACT_SALES_SQL = f"""
SELECT order_id,
       {_ORDER_DATE} AS order_date,
       CAST(year({_ORDER_DATE}) AS INTEGER) AS year,
       CAST(month({_ORDER_DATE}) AS INTEGER) AS month,
       category, region, customer_segment, price, quantity, total_value
FROM sales_raw
"""

ORDER_DATE_PARTS_SQL = f"""
SELECT order_id, order_date,
       CAST(year({_ORDER_DATE}) AS INTEGER) AS year,
       CAST(month({_ORDER_DATE}) AS INTEGER) AS month
FROM sales_raw
"""

MONTHLY_SALES_MART_SQL = f"""
WITH fact AS ({FACT_SALES_SQL})
SELECT year, month, SUM(total_value) AS total_revenue, COUNT(*) AS orders_count,
       AVG(total_value) AS avg_order_value
FROM fact GROUP BY year, month
"""

CATEGORY_PERFORMANCE_MART_SQL = f"""
WITH fact AS ({FACT_SALES_SQL}),
c AS (SELECT category, SUM(total_value) AS total_revenue, COUNT(*) AS orders_count,
             AVG(total_value) AS avg_order_value
      FROM fact GROUP BY category)
SELECT category, total_revenue, orders_count, avg_order_value,
       ROUND(100.0 * total_revenue / NULLIF(SUM(total_revenue) OVER (), 0), 2) AS revenue_share_pct
FROM c
"""

REGION_SEGMENT_MART_SQL = f"""
WITH fact AS ({FACT_SALES_SQL})
SELECT region, customer_segment, SUM(total_value) AS total_revenue, COUNT(*) AS orders_count
FROM fact GROUP BY region, customer_segment
"""

REFRESHED_TABLE_TOTALS_SQL = f"""
WITH fact AS ({FACT_SALES_SQL}),
m AS ({MONTHLY_SALES_MART_SQL}),
c AS ({CATEGORY_PERFORMANCE_MART_SQL}),
r AS ({REGION_SEGMENT_MART_SQL})
SELECT 'sales_raw_stage' AS table_name, COUNT(*) AS row_count, SUM(total_value) AS total_revenue FROM sales_raw
UNION ALL SELECT 'fact_sales', COUNT(*), SUM(total_value) FROM fact
UNION ALL SELECT 'agg_sales_monthly', COUNT(*), SUM(total_revenue) FROM m
UNION ALL SELECT 'agg_category_performance', COUNT(*), SUM(total_revenue) FROM c
UNION ALL SELECT 'agg_region_segment', COUNT(*), SUM(total_revenue) FROM r
"""

MART_RECONCILIATION_SQL = f"""
WITH fact AS ({FACT_SALES_SQL}),
f AS (SELECT COUNT(*) AS fact_rows, SUM(total_value) AS fact_revenue FROM fact),
marts AS (
  SELECT 'agg_sales_monthly' AS mart_name, SUM(orders_count) AS mart_orders,
         SUM(total_revenue) AS mart_revenue FROM ({MONTHLY_SALES_MART_SQL})
  UNION ALL SELECT 'agg_category_performance', SUM(orders_count), SUM(total_revenue)
            FROM ({CATEGORY_PERFORMANCE_MART_SQL})
  UNION ALL SELECT 'agg_region_segment', SUM(orders_count), SUM(total_revenue)
            FROM ({REGION_SEGMENT_MART_SQL}))
SELECT mart_name, CAST(mart_orders AS BIGINT) AS mart_orders, fact_rows, mart_revenue, fact_revenue,
       (mart_orders = fact_rows AND abs(mart_revenue - fact_revenue) <= 1e-9 * abs(fact_revenue)) AS matches
FROM marts, f
"""

FACT_PARTITION_ROWS_SQL = f"""
WITH fact AS ({FACT_SALES_SQL})
SELECT year, month, COUNT(*) AS rows FROM fact GROUP BY year, month
"""

FACT_MONTH_2025_11_SQL = f"""
WITH fact AS ({FACT_SALES_SQL})
SELECT * FROM fact WHERE year = 2025 AND month = 11
"""

LATEST_FACT_PER_ORDER_SQL = f"""
WITH v AS (
  SELECT order_id, {_ORDER_DATE} AS order_date,
         CAST(year({_ORDER_DATE}) AS INTEGER) AS year, CAST(month({_ORDER_DATE}) AS INTEGER) AS month,
         category, region, customer_segment, price, quantity, total_value, ingest_ts
  FROM sales_raw)
SELECT * FROM v
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH fact AS ({FACT_SALES_SQL}),
g AS (SELECT year, month, category, SUM(total_value) AS total_revenue, COUNT(*) AS orders_count
      FROM fact GROUP BY year, month, category)
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY total_revenue DESC NULLS LAST) AS INTEGER)
          AS rank_in_month
FROM g
"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH m AS ({MONTHLY_SALES_MART_SQL}),
d AS (SELECT year, month, total_revenue FROM m WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT a.year, a.month, a.total_revenue, b.total_revenue AS prev_year_revenue,
       ROUND(100.0 * (a.total_revenue - b.total_revenue) / NULLIF(b.total_revenue, 0), 2) AS yoy_growth_pct
FROM d a LEFT JOIN d b ON b.year = a.year - 1 AND b.month = a.month
"""

CATEGORY_YEAR_TO_DATE_SQL = f"""
WITH m AS ({MONTHLY_CATEGORY_REVENUE_SQL})
SELECT year, month, category, total_revenue AS monthly_revenue,
       SUM(total_revenue) OVER (PARTITION BY category, year ORDER BY month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM m WHERE year IS NOT NULL AND month IS NOT NULL AND category IS NOT NULL
"""

REGION_SEGMENT_SHARE_SQL = f"""
WITH r AS ({REGION_SEGMENT_MART_SQL})
SELECT region, customer_segment, total_revenue,
       ROUND(100.0 * total_revenue / NULLIF(SUM(total_revenue) OVER (), 0), 2) AS share_pct,
       ROUND(100.0 * total_revenue / NULLIF(SUM(total_revenue) OVER (PARTITION BY region), 0), 2)
         AS share_of_region_pct
FROM r
"""

CATEGORY_PARETO_SQL = f"""
WITH c AS (SELECT category, total_revenue FROM ({CATEGORY_PERFORMANCE_MART_SQL})
           WHERE total_revenue IS NOT NULL),
o AS (SELECT category, total_revenue,
             CAST(row_number() OVER w AS INTEGER) AS position,
             SUM(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
             COALESCE(SUM(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS before_revenue,
             SUM(total_revenue) OVER () AS grand
      FROM c WINDOW w AS (ORDER BY total_revenue DESC, category ASC NULLS LAST))
SELECT position, category, total_revenue, cumulative_revenue,
       ROUND(100.0 * cumulative_revenue / NULLIF(grand, 0), 2) AS cumulative_share_pct,
       COALESCE(100.0 * before_revenue / NULLIF(grand, 0) < 80, false) AS in_top_80
FROM o ORDER BY position
"""

ORDER_VALUE_BANDS_SQL = """
WITH b AS (
  SELECT category, total_value,
         CASE WHEN total_value < 0 THEN 'below_0' WHEN total_value < 25 THEN '0-25'
              WHEN total_value < 50 THEN '25-50' WHEN total_value < 100 THEN '50-100'
              WHEN total_value < 250 THEN '100-250' WHEN total_value < 1000 THEN '250-1000'
              ELSE '1000+' END AS band
  FROM sales_raw WHERE category IS NOT NULL AND total_value IS NOT NULL),
g AS (SELECT category, band, COUNT(*) AS orders, SUM(total_value) AS revenue FROM b GROUP BY category, band)
SELECT category, band, orders, revenue,
       ROUND(100.0 * orders / SUM(orders) OVER (PARTITION BY category), 2) AS share_of_category_pct
FROM g
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS (
  SELECT CAST(year({_ORDER_DATE}) AS INTEGER) AS year, CAST(month({_ORDER_DATE}) AS INTEGER) AS month,
         date_diff('day', {_ORDER_DATE}, CAST(ingest_ts AS DATE)) AS lag_days, total_value
  FROM sales_raw)
SELECT year, month,
       CASE WHEN lag_days IS NULL THEN 'unknown' WHEN lag_days < 0 THEN 'negative'
            WHEN lag_days <= 3 THEN '0-3' WHEN lag_days <= 30 THEN '4-30'
            WHEN lag_days <= 90 THEN '31-90' ELSE '91+' END AS lag_bucket,
       COUNT(*) AS records, SUM(total_value) AS revenue
FROM l GROUP BY ALL
"""

CATEGORY_REVENUE_SUM_SQL = """
SELECT category, COALESCE(SUM(total_value), 0.0) AS total_value
FROM sales_raw WHERE category IS NOT NULL GROUP BY category ORDER BY category
"""

CATEGORY_REVENUE_SUM_SQL_RULES_SQL = """
SELECT category, SUM(total_value) AS total_value_sum
FROM sales_raw GROUP BY category ORDER BY total_value_sum DESC NULLS LAST, category ASC NULLS LAST
"""

GRAND_TOTAL_REVENUE_SQL = """
SELECT COALESCE(SUM(total_value), 0.0) AS total_revenue FROM sales_raw
"""

LOOKUP_BASE_PRICE_SQL = """
SELECT s.order_id, s.category, p.base_price
FROM sales_raw s LEFT JOIN price_list p ON s.category = p.category
"""

APPLY_PRICE_UPLIFTS_SQL = f"""
SELECT order_id, price,
       price * (CASE WHEN customer_segment = 'business' THEN 1.10 ELSE 1.0 END)
             * (CASE WHEN month({_ORDER_DATE}) IN (11, 12) THEN 1.15 ELSE 1.0 END) AS adjusted_price
FROM sales_raw
"""

CATEGORY_PRICE_INDEX_SQL = """
WITH c AS (SELECT category, COUNT(price) AS priced_rows, AVG(price) AS avg_price
           FROM sales_raw WHERE category IS NOT NULL GROUP BY category)
SELECT c.category, c.priced_rows, c.avg_price, p.base_price,
       c.avg_price / NULLIF(p.base_price, 0) AS price_index
FROM c LEFT JOIN price_list p ON c.category = p.category
"""

# Unicode white space removed from both ends of a label before comparing.
_UNICODE_SPACES = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) "
    "|| chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) "
    "|| chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) "
    "|| chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)"
)

CATEGORY_SPELLING_VARIANTS_SQL = f"""
WITH s AS (SELECT category AS spelling, COUNT(*) AS rows FROM sales_raw
           WHERE category IS NOT NULL GROUP BY category),
n AS (SELECT lower(trim(nfc_normalize(spelling), {_UNICODE_SPACES})) AS normalized, spelling, rows FROM s)
SELECT normalized, list_sort(list(spelling)) AS spellings, SUM(rows) AS rows,
       arg_min(spelling, (-rows, spelling)) AS dominant
FROM n GROUP BY normalized HAVING COUNT(*) >= 2
"""

_REASONS = f"""list_filter([
    CASE WHEN {_ORDER_DATE} IS NULL THEN 'bad_order_date' END,
    CASE WHEN category IS NULL THEN 'missing_category' END,
    CASE WHEN region IS NULL THEN 'missing_region' END,
    CASE WHEN customer_segment IS NULL THEN 'missing_segment' END,
    CASE WHEN price IS NULL OR price <= 0 THEN 'bad_price' END,
    CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END,
    CASE WHEN total_value IS NULL THEN 'missing_total_value' END], lambda x: x IS NOT NULL)"""

INGEST_VALIDATION_SQL = f"""
WITH r AS (SELECT order_id, ingest_ts, source_file, {_REASONS} AS reasons FROM sales_raw)
SELECT order_id, ingest_ts, source_file, len(reasons) = 0 AS valid, reasons FROM r
"""

QUARANTINE_REASON_COUNTS_SQL = f"""
WITH r AS (SELECT source_file, unnest({_REASONS}) AS reason FROM sales_raw)
SELECT source_file, reason, COUNT(*) AS records FROM r GROUP BY source_file, reason
"""

LATEST_ORDER_VERSIONS_SQL = """
SELECT * FROM sales_raw
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
"""

DUPLICATE_ORDER_REPORT_SQL = """
SELECT order_id, COUNT(*) AS deliveries,
       COUNT(DISTINCT (order_date, category, region, customer_segment, price, quantity, total_value,
                       order_note)) AS versions,
       MIN(ingest_ts) AS first_ingest_ts, MAX(ingest_ts) AS last_ingest_ts
FROM sales_raw GROUP BY order_id HAVING COUNT(*) > 1
"""

PRICE_OUTLIERS_SQL = """
WITH pos AS (
  SELECT category, price, row_number() OVER (PARTITION BY category ORDER BY price) AS rn,
         COUNT(*) OVER (PARTITION BY category) AS m
  FROM sales_raw WHERE category IS NOT NULL AND price > 0),
med AS (SELECT category, price AS category_median FROM pos WHERE rn = CAST(ceil(m / 2.0) AS BIGINT)),
flag AS (
  SELECT s.order_id, s.ingest_ts, s.category, s.price, med.category_median,
         CASE WHEN s.price <= 0 THEN 'non_positive'
              WHEN s.price > 10 * med.category_median THEN 'too_high'
              WHEN s.price < med.category_median / 10 THEN 'too_low' END AS reason
  FROM sales_raw s LEFT JOIN med ON s.category = med.category
  WHERE s.category IS NOT NULL AND s.price IS NOT NULL)
SELECT * FROM flag WHERE reason IS NOT NULL
"""

TOTAL_VALUE_MISMATCHES_SQL = """
SELECT order_id, ingest_ts, price, quantity, total_value, price * quantity AS expected_value,
       total_value - price * quantity AS difference
FROM sales_raw
WHERE price IS NOT NULL AND quantity IS NOT NULL AND total_value IS NOT NULL
  AND abs(total_value - price * quantity) > 0.005
"""

INBOUND_FILE_AUDIT_SQL = f"""
SELECT source_file, COUNT(*) AS records, COUNT(DISTINCT order_id) AS distinct_orders,
       MIN(ingest_ts) AS first_ingest_ts, MAX(ingest_ts) AS last_ingest_ts,
       SUM(total_value) AS revenue,
       COUNT(*) FILTER (WHERE {_ORDER_DATE} IS NULL) AS bad_dates
FROM sales_raw GROUP BY source_file
"""

PROFILE_SHAPE_SQL = """
SELECT COUNT(*) AS row_count, 11 AS column_count FROM sales_raw
"""

PROFILE_NULLS_SQL = """
UNPIVOT (SELECT COUNT(*) - COUNT(order_id) AS order_id, COUNT(*) - COUNT(order_date) AS order_date,
                COUNT(*) - COUNT(category) AS category, COUNT(*) - COUNT(region) AS region,
                COUNT(*) - COUNT(customer_segment) AS customer_segment, COUNT(*) - COUNT(price) AS price,
                COUNT(*) - COUNT(quantity) AS quantity, COUNT(*) - COUNT(total_value) AS total_value,
                COUNT(*) - COUNT(order_note) AS order_note, COUNT(*) - COUNT(ingest_ts) AS ingest_ts,
                COUNT(*) - COUNT(source_file) AS source_file
         FROM sales_raw)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

PROFILE_SCHEMA_SQL = """
SELECT * FROM (VALUES
  ('order_id', 1, 'bigint', (SELECT COUNT(order_id) FROM sales_raw)),
  ('order_date', 2, 'string', (SELECT COUNT(order_date) FROM sales_raw)),
  ('category', 3, 'string', (SELECT COUNT(category) FROM sales_raw)),
  ('region', 4, 'string', (SELECT COUNT(region) FROM sales_raw)),
  ('customer_segment', 5, 'string', (SELECT COUNT(customer_segment) FROM sales_raw)),
  ('price', 6, 'double', (SELECT COUNT(price) FROM sales_raw)),
  ('quantity', 7, 'bigint', (SELECT COUNT(quantity) FROM sales_raw)),
  ('total_value', 8, 'double', (SELECT COUNT(total_value) FROM sales_raw)),
  ('order_note', 9, 'string', (SELECT COUNT(order_note) FROM sales_raw)),
  ('ingest_ts', 10, 'timestamp_ntz', (SELECT COUNT(ingest_ts) FROM sales_raw)),
  ('source_file', 11, 'string', (SELECT COUNT(source_file) FROM sales_raw))
) AS t(column_name, position, data_type, non_null_count)
"""

# Cleaning of the text export: missing categories filled, plain decimals parsed.
_DECIMAL = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"
CLEANED_EXPORT_SQL = f"""
SELECT id,
       CASE WHEN category IS NULL OR category = ''
                 OR category IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN 'Unknown' ELSE category END AS category,
       CASE WHEN regexp_full_match(trim(price, ' '), {_DECIMAL}) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END
         AS price,
       CASE WHEN regexp_full_match(trim(quantity, ' '), {_DECIMAL})
            THEN TRY_CAST(trim(quantity, ' ') AS DOUBLE) END AS quantity
FROM sales_dirty
"""

CLEANED_COMPLETE_ROWS_SQL = f"""
SELECT id, category, price, quantity, price * quantity AS total_value
FROM ({CLEANED_EXPORT_SQL}) WHERE price IS NOT NULL AND quantity IS NOT NULL
"""

CLEANING_AUDIT_SQL = f"""
SELECT COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) AS rows_after
FROM ({CLEANED_EXPORT_SQL})
"""

INCOMPLETE_ROWS_REPORT_SQL = f"""
WITH c AS (
  SELECT d.id, d.price AS raw_price, d.quantity AS raw_quantity,
         CASE WHEN d.price IS NULL OR trim(d.price, ' ') = '' THEN 'missing'
              WHEN NOT regexp_full_match(trim(d.price, ' '), {_DECIMAL})
                   OR TRY_CAST(trim(d.price, ' ') AS DOUBLE) IS NULL THEN 'unparseable' END AS price_issue,
         CASE WHEN d.quantity IS NULL OR trim(d.quantity, ' ') = '' THEN 'missing'
              WHEN NOT regexp_full_match(trim(d.quantity, ' '), {_DECIMAL})
                   OR TRY_CAST(trim(d.quantity, ' ') AS DOUBLE) IS NULL THEN 'unparseable' END AS quantity_issue
  FROM sales_dirty d)
SELECT * FROM c WHERE price_issue IS NOT NULL OR quantity_issue IS NOT NULL
"""

THRESHOLD_REPORT_SQL = f"""
SELECT category, SUM(total_value) AS total_value_sum
FROM ({CLEANED_COMPLETE_ROWS_SQL}) GROUP BY category HAVING SUM(total_value) >= 30.0
"""

CATEGORY_WINDOW_REPORTS_SQL = f"""
WITH t AS (SELECT category, SUM(total_value) AS category_total FROM ({CLEANED_COMPLETE_ROWS_SQL})
           GROUP BY category)
SELECT category, category_total,
       SUM(category_total) OVER () AS overall_total,
       ROUND(100.0 * category_total / NULLIF(SUM(category_total) OVER (), 0), 2) AS percentage_of_total,
       CAST(rank() OVER (ORDER BY category_total DESC) AS INTEGER) AS rank_by_sales,
       SUM(category_total) OVER (ORDER BY category_total DESC, category ASC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       AVG(category_total) OVER () AS avg_category_total,
       CAST(CASE WHEN category_total >= AVG(category_total) OVER () THEN 1 ELSE 0 END AS INTEGER) AS above_avg
FROM t ORDER BY category_total DESC, category ASC
"""

CATEGORY_FEATURE_TABLE_SQL = f"""
WITH s AS (SELECT category, COUNT(*) AS order_count, SUM(total_value) AS total_revenue,
                  AVG(total_value) AS avg_order_value, MIN(total_value) AS min_order_value,
                  MAX(total_value) AS max_order_value
           FROM ({CLEANED_COMPLETE_ROWS_SQL}) GROUP BY category)
SELECT *, ROUND(ROUND(total_revenue / NULLIF(SUM(total_revenue) OVER (), 0), 2) * 100, 0)
          AS revenue_share_pct
FROM s
"""

DIRTY_EXPORT_OUTPUT_ROWS_SQL = f"""
SELECT 'cleaned_all' AS output, COUNT(*) AS rows FROM sales_dirty
UNION ALL SELECT 'cleaned_complete', COUNT(*) FROM ({CLEANED_COMPLETE_ROWS_SQL})
UNION ALL SELECT 'sales_table', COUNT(*) FROM ({CLEANED_COMPLETE_ROWS_SQL})
UNION ALL SELECT 'threshold_report', COUNT(*) FROM ({THRESHOLD_REPORT_SQL})
UNION ALL SELECT 'window_reports', COUNT(DISTINCT category) FROM ({CLEANED_COMPLETE_ROWS_SQL})
UNION ALL SELECT 'feature_table', COUNT(DISTINCT category) FROM ({CLEANED_COMPLETE_ROWS_SQL})
"""

CLEAN_EXPORT_SUMMARY_SQL = """
SELECT category, SUM(price * quantity) AS total_value
FROM sales_clean WHERE category IS NOT NULL GROUP BY category ORDER BY category
"""

EMPLOYEES_IN_OPERATIONS_SQL = """
SELECT * FROM employees WHERE department = 'Operations'
"""

EMPLOYEES_BY_SALARY_SQL = """
SELECT * FROM employees ORDER BY salary DESC NULLS LAST, employee_id ASC
"""

DEPARTMENT_SALARY_STATS_SQL = """
SELECT department, COUNT(*) AS headcount, COUNT(salary) AS salaried, AVG(salary) AS avg_salary,
       MIN(salary) AS min_salary, MAX(salary) AS max_salary
FROM employees GROUP BY department
"""

SALARY_RANK_IN_DEPARTMENT_SQL = """
SELECT employee_id, department, salary,
       CASE WHEN salary IS NOT NULL THEN
         CAST(rank() OVER (PARTITION BY department, salary IS NULL ORDER BY salary DESC) AS INTEGER) END
         AS salary_rank
FROM employees
"""

FIT_GENERATOR_PARAMETERS_SQL = f"""
WITH r AS (
  SELECT s.*, CAST(month({_ORDER_DATE}) AS VARCHAR) AS month_level, {_ORDER_DATE} AS d, p.base_price
  FROM sales_raw s LEFT JOIN price_list p ON s.category = p.category),
w AS (
  SELECT 'category_weight' AS parameter, category AS level,
         COUNT(*) / SUM(COUNT(*)) OVER () AS estimate FROM r WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 'region_weight', region, COUNT(*) / SUM(COUNT(*)) OVER () FROM r WHERE region IS NOT NULL GROUP BY region
  UNION ALL
  SELECT 'segment_weight', customer_segment, COUNT(*) / SUM(COUNT(*)) OVER ()
  FROM r WHERE customer_segment IS NOT NULL GROUP BY customer_segment
  UNION ALL
  SELECT 'month_weight', month_level, COUNT(*) / SUM(COUNT(*)) OVER ()
  FROM r WHERE month_level IS NOT NULL GROUP BY month_level
  UNION ALL
  SELECT 'poisson_lambda', customer_segment, AVG(quantity - 1)
  FROM r WHERE customer_segment IS NOT NULL AND quantity >= 1 GROUP BY customer_segment
  UNION ALL
  SELECT 'price_sigma', category,
         stddev_pop(ln(price / (base_price * (CASE WHEN customer_segment = 'business' THEN 1.10 ELSE 1.0 END)
                                       * (CASE WHEN month(d) IN (11, 12) THEN 1.15 ELSE 1.0 END))))
  FROM r WHERE price > 0 AND d IS NOT NULL AND customer_segment IN ('retail', 'business')
         AND base_price IS NOT NULL AND category IS NOT NULL
  GROUP BY category)
SELECT parameter, level, CAST(estimate AS DOUBLE) AS estimate FROM w
"""

DISTINCT_RAW_ROWS_SQL = """
SELECT DISTINCT * FROM sales_raw
"""

ON_TIME_DAILY_REVENUE_SQL = f"""
WITH d AS (SELECT {_ORDER_DATE} AS order_date, total_value,
                  date_diff('day', {_ORDER_DATE}, CAST(ingest_ts AS DATE)) > 30 AS is_late
           FROM sales_raw)
SELECT order_date, COUNT(*) FILTER (WHERE NOT is_late) AS on_time_records,
       COUNT(*) FILTER (WHERE is_late) AS late_records,
       SUM(total_value) FILTER (WHERE NOT is_late) AS on_time_revenue
FROM d WHERE order_date IS NOT NULL GROUP BY order_date
"""

MONTHLY_SALES_MART_LATEST_SQL = f"""
WITH latest AS (SELECT * FROM sales_raw
                QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1),
fact AS (SELECT CAST(year({_ORDER_DATE}) AS INTEGER) AS year, CAST(month({_ORDER_DATE}) AS INTEGER) AS month,
                total_value FROM latest)
SELECT year, month, SUM(total_value) AS total_revenue, COUNT(*) AS orders_count,
       AVG(total_value) AS avg_order_value
FROM fact GROUP BY year, month
"""

CATEGORY_CANONICAL_LABELS_SQL = f"""
WITH v AS ({CATEGORY_SPELLING_VARIANTS_SQL})
SELECT unnest(spellings) AS spelling, normalized, dominant AS canonical FROM v
"""

CATEGORY_PERFORMANCE_MERGED_SQL = f"""
WITH m AS ({CATEGORY_CANONICAL_LABELS_SQL}),
fact AS (SELECT COALESCE(m.canonical, s.category) AS category, s.total_value
         FROM sales_raw s LEFT JOIN m ON s.category = m.spelling),
c AS (SELECT category, SUM(total_value) AS total_revenue, COUNT(*) AS orders_count,
             AVG(total_value) AS avg_order_value
      FROM fact GROUP BY category)
SELECT category, total_revenue, orders_count, avg_order_value,
       ROUND(100.0 * total_revenue / NULLIF(SUM(total_revenue) OVER (), 0), 2) AS revenue_share_pct
FROM c
"""


def _canonical_labels_sql(column: str, table: str = "sales_raw") -> str:
    return f"""
WITH s AS (SELECT {column} AS spelling, COUNT(*) AS rows FROM {table}
           WHERE {column} IS NOT NULL GROUP BY {column}),
n AS (SELECT lower(trim(nfc_normalize(spelling), {_UNICODE_SPACES})) AS normalized, spelling, rows FROM s),
v AS (SELECT normalized, list(spelling) AS spellings, arg_min(spelling, (-rows, spelling)) AS dominant
      FROM n GROUP BY normalized HAVING COUNT(*) >= 2)
SELECT unnest(spellings) AS spelling, dominant AS canonical FROM v
"""


REGION_SEGMENT_MART_MERGED_SQL = f"""
WITH r AS ({_canonical_labels_sql("region")}),
g AS ({_canonical_labels_sql("customer_segment")}),
fact AS (SELECT COALESCE(r.canonical, s.region) AS region,
                COALESCE(g.canonical, s.customer_segment) AS customer_segment, s.total_value
         FROM sales_raw s LEFT JOIN r ON s.region = r.spelling
                          LEFT JOIN g ON s.customer_segment = g.spelling)
SELECT region, customer_segment, SUM(total_value) AS total_revenue, COUNT(*) AS orders_count
FROM fact GROUP BY region, customer_segment
"""

SHARE_OF_TOTAL_SQL = f"""
SELECT category, category_total, overall_total, percentage_of_total
FROM ({CATEGORY_WINDOW_REPORTS_SQL}) ORDER BY category
"""

RANK_BY_SALES_SQL = f"""
SELECT category, category_total, rank_by_sales
FROM ({CATEGORY_WINDOW_REPORTS_SQL}) ORDER BY category_total DESC, category
"""

RUNNING_TOTAL_SQL = f"""
SELECT category, category_total, running_total
FROM ({CATEGORY_WINDOW_REPORTS_SQL}) ORDER BY category_total DESC, category
"""

ABOVE_AVERAGE_SQL = f"""
SELECT category, category_total, avg_category_total, above_avg
FROM ({CATEGORY_WINDOW_REPORTS_SQL}) ORDER BY category_total DESC, category
"""

INBOUND_FILE_LATENESS_SQL = f"""
WITH r AS (SELECT source_file, total_value, {_ORDER_DATE} AS d, CAST(ingest_ts AS DATE) AS arrived FROM sales_raw),
l AS (SELECT *, d IS NOT NULL AND arrived > last_day(d) + INTERVAL 3 DAY AS late FROM r)
SELECT source_file, COUNT(*) AS records, COUNT(d) AS dated_records,
       COUNT(*) FILTER (WHERE late) AS late_records,
       SUM(total_value) FILTER (WHERE late) AS late_revenue,
       ROUND(100.0 * COUNT(*) FILTER (WHERE late) / NULLIF(COUNT(d), 0), 2) AS late_share_pct
FROM l GROUP BY source_file
"""

CORRECTION_IMPACT_SQL = f"""
WITH ranked AS (
    SELECT order_date, total_value,
           row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts) AS a,
           row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) AS z
    FROM sales_raw),
sums AS (
    SELECT CAST(year({_ORDER_DATE}) AS INTEGER) AS year, CAST(month({_ORDER_DATE}) AS INTEGER) AS month,
           COALESCE(SUM(total_value) FILTER (a = 1), 0) AS first_revenue,
           COALESCE(SUM(total_value) FILTER (z = 1), 0) AS latest_revenue
    FROM ranked WHERE a = 1 OR z = 1 GROUP BY 1, 2)
SELECT *, round(latest_revenue - first_revenue, 2) AS difference FROM sums
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH latest AS (SELECT * FROM sales_raw
                QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1),
yearly AS (
    SELECT category, CAST(year({_ORDER_DATE}) AS INTEGER) AS year,
           CAST(SUM(quantity) AS BIGINT) AS units, SUM(total_value) AS revenue
    FROM latest
    WHERE {_ORDER_DATE} IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL AND total_value IS NOT NULL
    GROUP BY 1, 2)
SELECT n.category, n.year, n.units, p.units AS prev_units, n.revenue, p.revenue AS prev_revenue,
       CASE WHEN n.units <> 0 AND p.units <> 0
            THEN round((n.units - p.units) * (p.revenue / p.units), 2) END AS volume_effect,
       CASE WHEN n.units <> 0 AND p.units <> 0
            THEN round((n.revenue / n.units - p.revenue / p.units) * n.units, 2) END AS price_effect
FROM yearly n JOIN yearly p ON p.category = n.category AND p.year = n.year - 1
"""

PRICE_INDEX_AT_ORDER_DATE_SQL = f"""
WITH orders AS (SELECT category, price, {_ORDER_DATE} AS day FROM sales_raw WHERE category IS NOT NULL),
history AS (SELECT category, valid_from, MAX(base_price) AS base_price FROM price_history GROUP BY ALL),
priced AS (
  SELECT o.category, CASE WHEN h.base_price IS NOT NULL THEN o.price END AS price,
         CASE WHEN o.price IS NOT NULL THEN h.base_price END AS base_price
  FROM orders o ASOF LEFT JOIN history h ON o.category = h.category AND o.day >= h.valid_from)
SELECT category, COUNT(price) AS compared_rows, AVG(price) AS avg_price, AVG(base_price) AS avg_base_price,
       AVG(price) / NULLIF(AVG(base_price), 0) AS price_index
FROM priced GROUP BY category
"""

REVENUE_AS_KNOWN_SQL = f"""
WITH arrived AS (
  SELECT order_id, ingest_ts, total_value, {_ORDER_DATE} AS day, date_trunc('month', ingest_ts) AS since
  FROM sales_raw WHERE ingest_ts IS NOT NULL),
months AS (SELECT DISTINCT since AS known FROM arrived),
latest AS (
  SELECT known, order_id, arg_max(struct_pack(day := day, total_value := total_value), ingest_ts) AS v
  FROM months JOIN arrived ON since <= known GROUP BY known, order_id)
SELECT CAST(year(known) AS INTEGER) AS known_year, CAST(month(known) AS INTEGER) AS known_month,
       CAST(year(v.day) AS INTEGER) AS year, CAST(month(v.day) AS INTEGER) AS month,
       COUNT(*) AS orders_count, SUM(v.total_value) AS total_revenue
FROM latest GROUP BY 1, 2, 3, 4
"""

BAD_ORDER_DATES_SQL = f"""
SELECT order_date, COUNT(*) AS records, COUNT(DISTINCT source_file) AS files
FROM sales_raw WHERE order_date IS NOT NULL AND {_ORDER_DATE} IS NULL GROUP BY order_date
"""

ORDER_REVENUE_CONCENTRATION_SQL = f"""
WITH latest AS ({LATEST_ORDER_VERSIONS_SQL}),
valued AS (SELECT order_id, total_value, CAST(total_value AS DECIMAL(28,6)) AS exact FROM latest WHERE total_value IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER down AS position, rank() OVER (ORDER BY total_value DESC) AS value_rank,
         SUM(exact) OVER (down ROWS UNBOUNDED PRECEDING) AS running, SUM(exact) OVER () AS whole
  FROM valued WINDOW down AS (ORDER BY total_value DESC, order_id))
SELECT order_id, total_value, position, value_rank, CAST(running AS DOUBLE) AS running_revenue,
       100 * CAST(running AS DOUBLE) / NULLIF(CAST(whole AS DOUBLE), 0) AS running_share_pct
FROM placed
"""

_VERSION_COLUMNS = ("order_date", "category", "region", "customer_segment", "price", "quantity", "total_value", "order_note")
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM LAG({c}) OVER v THEN '{c}' END" for c in _VERSION_COLUMNS)

ORDER_VERSION_HISTORY_SQL = f"""
WITH versions AS (SELECT * FROM sales_raw QUALIFY row_number() OVER (PARTITION BY order_id, ingest_ts) = 1)
SELECT order_id, CAST(row_number() OVER v AS INTEGER) AS version, ingest_ts AS valid_from, LEAD(ingest_ts) OVER v AS valid_to,
       CASE WHEN row_number() OVER v = 1 THEN [] ELSE list_filter([{_CHANGED}], lambda c: c IS NOT NULL) END AS changed_columns,
       {", ".join(_VERSION_COLUMNS)}, source_file
FROM versions WINDOW v AS (PARTITION BY order_id ORDER BY ingest_ts)
"""

MARTS_OF_LATEST_VERSIONS_SQL = f"""
WITH latest AS (SELECT *, {_ORDER_DATE} AS day FROM ({LATEST_ORDER_VERSIONS_SQL})),
categories AS (SELECT category, SUM(total_value) AS revenue, COUNT(*) AS orders, AVG(total_value) AS mean FROM latest GROUP BY category)
SELECT 'monthly' AS mart, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, NULL AS category, NULL AS region,
       NULL AS customer_segment, SUM(total_value) AS total_revenue, COUNT(*) AS orders_count, AVG(total_value) AS avg_order_value,
       NULL AS revenue_share_pct
FROM latest GROUP BY year(day), month(day)
UNION ALL
SELECT 'category', NULL, NULL, category, NULL, NULL, revenue, orders, mean, ROUND(100.0 * revenue / NULLIF(SUM(revenue) OVER (), 0), 2)
FROM categories
UNION ALL
SELECT 'region_segment', NULL, NULL, NULL, region, customer_segment, SUM(total_value), COUNT(*), NULL, NULL
FROM latest GROUP BY region, customer_segment
"""

CLEAN_ORDERS_SQL = f"""
WITH latest AS (
  SELECT * REPLACE (CASE WHEN category NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN category END AS category)
  FROM ({LATEST_ORDER_VERSIONS_SQL})),
c AS ({_canonical_labels_sql("category", "latest")}),
r AS ({_canonical_labels_sql("region", "latest")}),
g AS ({_canonical_labels_sql("customer_segment", "latest")})
SELECT order_id, {_ORDER_DATE} AS order_date, CAST(year({_ORDER_DATE}) AS INTEGER) AS year,
       CAST(month({_ORDER_DATE}) AS INTEGER) AS month, COALESCE(c.canonical, category, 'Unknown') AS category,
       COALESCE(r.canonical, region) AS region, COALESCE(g.canonical, customer_segment) AS customer_segment,
       price, quantity, ROUND(price * quantity, 2) AS total_value
FROM latest LEFT JOIN c ON category = c.spelling LEFT JOIN r ON region = r.spelling
            LEFT JOIN g ON customer_segment = g.spelling
WHERE price IS NOT NULL AND quantity IS NOT NULL
"""

PRICE_CHANGE_RESPONSE_SQL = f"""
WITH orders AS (SELECT category, quantity, total_value, {_ORDER_DATE} AS day FROM ({LATEST_ORDER_VERSIONS_SQL})),
calendar AS (SELECT unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS day FROM orders),
history AS (SELECT category, valid_from, MAX(base_price) AS base_price FROM price_history GROUP BY ALL),
priced_days AS (
  SELECT h.category, h.valid_from, h.base_price, d.day
  FROM (SELECT day, category FROM calendar, (SELECT DISTINCT category FROM history)) d
  ASOF JOIN history h ON d.category = h.category AND d.day >= h.valid_from),
sales AS (SELECT category, day, SUM(quantity) AS units, SUM(total_value) AS revenue FROM orders GROUP BY category, day),
periods AS (
  SELECT p.category, valid_from, base_price, CAST(COUNT(*) AS INTEGER) AS days, CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units,
         COALESCE(SUM(revenue), 0) AS revenue, COALESCE(SUM(units), 0) / COUNT(*) AS units_per_day
  FROM priced_days p LEFT JOIN sales s ON p.category = s.category AND p.day = s.day GROUP BY ALL)
SELECT *, 100 * (base_price / NULLIF(LAG(base_price) OVER w, 0) - 1) AS price_change_pct,
       100 * (units_per_day / NULLIF(LAG(units_per_day) OVER w, 0) - 1) AS units_change_pct
FROM periods WINDOW w AS (PARTITION BY category ORDER BY valid_from)
"""
