"""Revenue, customer and feed-health queries over ``<root>/raw_orders.parquet``.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view per
table, written independently of the Spark plan where that is practical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewise.catalog import read_stored, read_table
from storewise.operators import orders as order_ops
from storewise.operators import revenue as ops
from storewise.plans.orders import ENRICHED_ORDERS_SQL, money_sum_sql, valid_date_sql
from storewise.schemas import RAW_ORDERS


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_orders")


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.enriched_orders(_raw(spark, root))


def weekday_revenue_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekday_revenue_profile(_enriched(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_products_per_category(_enriched(spark, root))


def order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_value_percentiles(_enriched(spark, root))


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_abc_classes(_enriched(spark, root))


def order_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_value_outliers(_enriched(spark, root))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_arrivals_report(_raw(spark, root))


def duplicate_orders_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_orders_report(_raw(spark, root))


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_status_transitions(_raw(spark, root))


def revenue_month_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    return ops.revenue_month_category_rollup(_enriched(spark, root))


def category_month_rank(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_month_rank(_enriched(spark, root))


def revenue_mom_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.revenue_mom_growth(_enriched(spark, root))


def daily_revenue_running(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_revenue_running(_enriched(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_lifetime_value(_enriched(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_customers(ops.customer_lifetime_value(_enriched(spark, root)))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_cohort_retention(_enriched(spark, root))


def return_cancel_rates(spark: SparkSession, root: str) -> DataFrame:
    return ops.return_cancel_rates(_enriched(spark, root))


def city_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.city_category_revenue(_enriched(spark, root))


def payment_mix_by_city(spark: SparkSession, root: str) -> DataFrame:
    return ops.payment_mix_by_city(_enriched(spark, root))


def dq_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.column_profile(read_stored(spark, root, "raw_orders"))


def dq_daily_volume_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_volume_anomaly(_raw(spark, root))


def dq_category_drift(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_drift(_enriched(spark, root))


# --- DuckDB statements of the same results ---------------------------------

_MS = money_sum_sql("total_amount")

WEEKDAY_REVENUE_PROFILE_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f""",
g AS (
  SELECT category, isodow(order_date)::INTEGER AS weekday, count(*) AS n_orders, {_MS} AS revenue
  FROM revenue_orders WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT g.*, CASE WHEN t.total <> 0 THEN g.revenue / t.total END AS share
FROM g JOIN (SELECT category, sum(revenue) AS total FROM g GROUP BY 1) t USING (category)"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f""",
g AS (SELECT category, product_name, count(*) AS orders, {_MS} AS revenue FROM revenue_orders GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_name NULLS FIRST) AS p FROM g)
SELECT category, p::INTEGER AS position, product_name, orders, revenue FROM r WHERE p <= 5"""
)

ORDER_VALUE_PERCENTILES_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + """,
v AS (
  SELECT category, total_amount AS x,
         row_number() OVER (PARTITION BY category ORDER BY total_amount) AS rn,
         count(*) OVER (PARTITION BY category) AS n
  FROM revenue_orders WHERE total_amount IS NOT NULL)
SELECT category, any_value(n)::BIGINT AS n, min(x) AS min_value,
       min(x) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       min(x) FILTER (WHERE rn = ceil(0.9 * n)) AS p90,
       min(x) FILTER (WHERE rn = ceil(0.99 * n)) AS p99,
       max(x) AS max_value
FROM v GROUP BY category"""
)

PRODUCT_ABC_CLASSES_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + """,
names AS (
  SELECT product_name, coalesce(sum(total_amount::DECIMAL(18,2)), 0)::DECIMAL(28,2) AS r
  FROM revenue_orders GROUP BY product_name),
ranked AS (
  SELECT product_name, r, row_number() OVER (ORDER BY r DESC, product_name NULLS FIRST) AS position,
         coalesce(sum(r) OVER (ORDER BY r DESC, product_name NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b,
         sum(r) OVER () AS t
  FROM names)
SELECT product_name, r::DOUBLE AS revenue, position, b::DOUBLE AS revenue_before,
       CASE WHEN b * 100 < t * 80 THEN 'A' WHEN b * 100 < t * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""
)

ORDER_VALUE_OUTLIERS_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + """,
s AS (SELECT category, avg(total_amount) AS m, stddev_pop(total_amount) AS sd
      FROM enriched_orders WHERE total_amount IS NOT NULL GROUP BY category)
SELECT e.order_id, e.category, e.total_amount, s.m AS category_mean, s.sd AS category_sd,
       (e.total_amount - s.m) / s.sd AS z
FROM enriched_orders e JOIN s ON e.category IS NOT DISTINCT FROM s.category
WHERE e.total_amount IS NOT NULL AND s.sd > 0 AND abs(e.total_amount - s.m) > 3 * s.sd"""
)

LATE_ARRIVALS_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(ingested_at AS DATE) AS ingest_day,
         CASE WHEN {valid_date_sql('order_date')}
              THEN floor(date_diff('microsecond', strptime(order_date, '%Y-%m-%d'), ingested_at) / 86400000000)
         END::INTEGER AS late
  FROM raw_orders)
SELECT ingest_day, count(*) AS delivered_rows, count(late) AS dated_rows,
       count(*) FILTER (WHERE late >= 2) AS late_rows, max(late) AS max_lateness_days
FROM r GROUP BY ingest_day"""

DUPLICATE_ORDERS_REPORT_SQL = """
WITH v AS (
  SELECT order_id, count(*) AS versions FROM (
    SELECT DISTINCT order_id, order_date, customer_id, category, product_name,
           CASE WHEN isnan(unit_price) THEN 'NaN' ELSE unit_price::VARCHAR END AS price_text,
           quantity, payment_method, status, shipping_city FROM raw_orders)
  GROUP BY order_id)
SELECT r.order_id, count(*) AS delivered_rows, count(DISTINCT ingest_seq) AS distinct_records,
       count(*) - count(DISTINCT ingest_seq) AS verbatim_copies, any_value(v.versions) > 1 AS differing,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_orders r JOIN v ON r.order_id IS NOT DISTINCT FROM v.order_id
GROUP BY r.order_id HAVING count(*) > 1"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH rec AS (SELECT DISTINCT order_id, ingest_seq, ingested_at, status FROM raw_orders),
n AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, ingest_seq) AS a,
            row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, ingest_seq DESC) AS d,
            count(*) OVER (PARTITION BY order_id) AS k
  FROM rec),
o AS (
  SELECT order_id, any_value(status) FILTER (WHERE a = 1) AS from_status,
         any_value(status) FILTER (WHERE d = 1) AS to_status, any_value(k) AS k
  FROM n WHERE k >= 2 GROUP BY order_id)
SELECT from_status, to_status, count(*) AS n_orders, sum(k)::BIGINT AS n_records
FROM o GROUP BY ALL
ORDER BY n_orders DESC, from_status NULLS FIRST, to_status NULLS FIRST"""

REVENUE_MONTH_CATEGORY_ROLLUP_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f"""
SELECT 'month_category' AS level, order_month, category, count(*) AS orders, {_MS} AS revenue
FROM revenue_orders GROUP BY order_month, category
UNION ALL
SELECT 'month', order_month, NULL, count(*), {_MS} FROM revenue_orders GROUP BY order_month
UNION ALL
SELECT 'all', NULL, NULL, count(*), {_MS} FROM revenue_orders"""
)

_MONTHLY_CATEGORY_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f""",
mc AS (SELECT order_month, category, {_MS} AS revenue FROM revenue_orders
       WHERE order_month <> 'NaT' GROUP BY 1, 2)"""
)

CATEGORY_MONTH_RANK_SQL = (
    _MONTHLY_CATEGORY_SQL
    + """
SELECT order_month, category, revenue,
       (1 + (SELECT count(*) FROM mc b WHERE b.order_month = a.order_month AND b.revenue > a.revenue))::INTEGER
         AS rank,
       CASE WHEN t.total <> 0 THEN revenue / t.total END AS share
FROM mc a JOIN (SELECT order_month, sum(revenue) AS total FROM mc GROUP BY 1) t USING (order_month)"""
)

REVENUE_MOM_GROWTH_SQL = (
    _MONTHLY_CATEGORY_SQL
    + """
SELECT c.category, c.order_month, c.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue) / p.revenue END AS growth
FROM mc c LEFT JOIN mc p
  ON p.category = c.category
 AND strptime(p.order_month || '-01', '%Y-%m-%d') = strptime(c.order_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH"""
)

DAILY_REVENUE_RUNNING_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + """,
d AS (SELECT CAST(order_date AS DATE) AS day, sum(CAST(total_amount AS DECIMAL(18,2))) AS cents
      FROM revenue_orders WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(t AS DATE) AS day FROM
        (SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS t FROM d)),
s AS (SELECT cal.day, coalesce(d.cents, 0) AS cents FROM cal LEFT JOIN d USING (day))
SELECT day, cents::DOUBLE AS revenue,
       sum(cents) OVER (PARTITION BY date_trunc('month', day) ORDER BY day)::DOUBLE AS month_to_date,
       (SELECT sum(b.cents) FROM s b WHERE b.day BETWEEN a.day - 6 AND a.day)::DOUBLE / 7 AS trailing_7d_avg
FROM s a"""
)

CUSTOMER_LIFETIME_VALUE_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + """,
c AS (
  SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE is_revenue) AS revenue_orders,
         coalesce(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE is_revenue), 0)::DOUBLE AS revenue,
         count(total_amount) FILTER (WHERE is_revenue) AS n_amounts,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM enriched_orders GROUP BY customer_id)
SELECT customer_id, orders, revenue_orders, revenue,
       CASE WHEN n_amounts > 0 THEN revenue / n_amounts END AS avg_order_value, first_order_date, last_order_date
FROM c"""
)

TOP_CUSTOMERS_SQL = (
    "SELECT customer_id, revenue, revenue_orders,\n"
    "       row_number() OVER (ORDER BY revenue DESC, customer_id NULLS FIRST)::INTEGER AS position\nFROM ("
    + CUSTOMER_LIFETIME_VALUE_SQL
    + "\n) clv ORDER BY revenue DESC, customer_id NULLS FIRST LIMIT 100"
)

CUSTOMER_COHORT_RETENTION_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + """,
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM revenue_orders
      WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY 1),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, date_diff('month', c.cohort, a.m)::INTEGER AS month_offset,
       any_value(z.cohort_size) AS cohort_size, count(*) AS active_customers,
       count(*) / any_value(z.cohort_size) AS retention
FROM a JOIN c USING (customer_id) JOIN z USING (cohort)
GROUP BY c.cohort, a.m"""
)

RETURN_CANCEL_RATES_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + """
SELECT category, count(*) AS orders,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'returned') AS returned,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'returned', 'cancelled', 'pending'))
         AS other,
       count(*) FILTER (WHERE status = 'returned') / count(*) AS return_rate,
       count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate
FROM enriched_orders GROUP BY category"""
)

CITY_CATEGORY_REVENUE_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f""",
g AS (SELECT shipping_city, category, count(*) AS orders, {_MS} AS revenue
      FROM revenue_orders WHERE shipping_city IS NOT NULL GROUP BY 1, 2)
SELECT g.*, CASE WHEN t.total <> 0 THEN g.revenue / t.total END AS city_share
FROM g JOIN (SELECT shipping_city, sum(revenue) AS total FROM g GROUP BY 1) t USING (shipping_city)"""
)

PAYMENT_MIX_BY_CITY_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + "\nSELECT shipping_city, "
    + ", ".join(f"count(*) FILTER (WHERE payment_method = '{m}') AS {m}" for m in ops.PAYMENT_METHODS)
    + ", count(*) FILTER (WHERE payment_method IS NULL OR payment_method NOT IN ("
    + ", ".join(f"'{m}'" for m in ops.PAYMENT_METHODS)
    + ")) AS other, count(*) AS total\nFROM revenue_orders WHERE shipping_city IS NOT NULL GROUP BY shipping_city"
)


def _profile_sql(name: str, kind: str) -> str:
    value = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if kind == "double" else name
    empty = f"count(*) FILTER (WHERE {name} = '')" if kind == "string" else "0::BIGINT"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ({value}) IS NULL) AS null_count, "
        f"count(DISTINCT {value}) AS distinct_count, {empty} AS empty_count FROM raw_orders"
    )


DQ_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(f.name, f.dataType.simpleString()) for f in RAW_ORDERS.fields
)

DQ_DAILY_VOLUME_ANOMALY_SQL = """
WITH d AS (SELECT CAST(ingested_at AS DATE) AS day, count(*) AS n FROM raw_orders GROUP BY 1),
cal AS (SELECT CAST(t AS DATE) AS day FROM
        (SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS t FROM d)),
s AS (SELECT cal.day, coalesce(d.n, 0) AS n, row_number() OVER (ORDER BY cal.day) AS i
      FROM cal LEFT JOIN d USING (day)),
w AS (
  SELECT day, n, CASE WHEN i > 28 THEN avg(n) OVER p END AS mean_28,
         CASE WHEN i > 28 THEN stddev_pop(n) OVER p END AS sd_28
  FROM s WINDOW p AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, n::BIGINT AS rows, mean_28, sd_28, coalesce(abs(n - mean_28) > 3 * sd_28, false) AS is_anomaly
FROM w"""

DQ_CATEGORY_DRIFT_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + """,
k AS (SELECT order_month, category, count(*) AS k FROM enriched_orders WHERE order_month <> 'NaT' GROUP BY 1, 2),
s AS (SELECT strptime(order_month || '-01', '%Y-%m-%d') AS m, category,
             k / sum(k) OVER (PARTITION BY order_month) AS share FROM k),
months AS (SELECT DISTINCT m FROM s),
pairs AS (SELECT a.m, b.m AS p FROM months a JOIN months b ON b.m = a.m - INTERVAL 1 MONTH),
cats AS (SELECT pairs.m, pairs.p, s.category FROM pairs JOIN s ON s.m IN (pairs.m, pairs.p) GROUP BY ALL),
ch AS (
  SELECT cats.m, cats.p, cats.category,
         abs(coalesce(cur.share, 0) - coalesce(prev.share, 0)) AS change
  FROM cats LEFT JOIN s cur ON cur.m = cats.m AND cur.category IS NOT DISTINCT FROM cats.category
            LEFT JOIN s prev ON prev.m = cats.p AND prev.category IS NOT DISTINCT FROM cats.category)
SELECT strftime(m, '%Y-%m') AS order_month, strftime(p, '%Y-%m') AS prev_month, sum(change) / 2 AS tv_distance,
       arg_min(category, (-change, category)) AS top_mover
FROM ch GROUP BY m, p"""
)
