"""Order feed queries over ``<root>/raw_orders.parquet``.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view per
table; the tests compare both engines on the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storewise.catalog import job_dir, materialize, read_table, write_table
from storewise.operators import orders as ops


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_orders")


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return ops.enriched_orders(_raw(spark, root))


def orders_dedup(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedup_orders(_raw(spark, root))


def orders_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders; first records with unreadable dates are written to ``quarantined_orders``."""
    firsts = materialize(ops.first_records(_raw(spark, root)), "first-orders")
    write_table(ops.rejected_orders(firsts, ops.BAD_DATE), os.path.join(job_dir(spark, "orders_clean", root), "quarantined_orders"))
    return ops.apply_cleaning(firsts)


def orders_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every removed row with its reason, also written to ``quarantined_orders``."""
    found = materialize(ops.quarantine_orders(_raw(spark, root)), "quarantined-orders")
    write_table(found, os.path.join(job_dir(spark, "orders_quarantine", root), "quarantined_orders"))
    return found


def orders_enrich(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_revenue(_enriched(spark, root))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_summary(_enriched(spark, root))


def city_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.city_summary(_enriched(spark, root))


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.payment_summary(_enriched(spark, root))


def order_summaries(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_summaries(_enriched(spark, root))


def order_run_stats(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return ops.order_run_stats(raw, ops.enriched_orders(raw))


# --- DuckDB statements of the same results ---------------------------------

VALID_DATE_SQL = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"
)


def valid_date_sql(c: str) -> str:
    return VALID_DATE_SQL.format(c=c)


FIRST_RECORDS_SQL = """
first_records AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, ingest_seq) AS _rn
    FROM raw_orders) WHERE _rn = 1
)"""

CLEANED_ORDERS_SQL = (
    FIRST_RECORDS_SQL
    + """,
cleaned_orders AS (
  SELECT order_id,
         CAST(CASE WHEN """
    + valid_date_sql("order_date")
    + """ THEN try_strptime(order_date, '%Y-%m-%d') END AS TIMESTAMP) AS order_date,
         customer_id, category, product_name,
         abs(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END) AS unit_price,
         quantity, payment_method, status, shipping_city, ingested_at, ingest_seq
  FROM first_records
  WHERE customer_id IS NOT NULL AND quantity > 0
    AND (order_date IS NULL OR order_date = '' OR """
    + valid_date_sql("order_date")
    + """)
)"""
)

ENRICHED_ORDERS_SQL = (
    CLEANED_ORDERS_SQL
    + """,
enriched_orders AS (
  SELECT *,
         round_even(unit_price * quantity * 100, 0) / 100 AS total_amount,
         coalesce(strftime(order_date, '%Y-%m'), 'NaT') AS order_month,
         coalesce(status IN ('completed', 'pending'), false) AS is_revenue
  FROM cleaned_orders
),
revenue_orders AS (SELECT * FROM enriched_orders WHERE is_revenue)"""
)

ORDERS_DEDUP_SQL = "WITH" + FIRST_RECORDS_SQL + "\nSELECT * FROM first_records"

ORDERS_CLEAN_SQL = "WITH" + CLEANED_ORDERS_SQL + "\nSELECT * FROM cleaned_orders"

ORDERS_ENRICH_SQL = "WITH" + ENRICHED_ORDERS_SQL + "\nSELECT * FROM enriched_orders"

MONEY_SUM_SQL = "coalesce(sum(CAST({c} AS DECIMAL(18,2))), 0)::DOUBLE"


def money_sum_sql(c: str) -> str:
    return MONEY_SUM_SQL.format(c=c)


MONTHLY_REVENUE_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f"""
SELECT order_month, {money_sum_sql('total_amount')} AS revenue
FROM revenue_orders GROUP BY order_month ORDER BY order_month"""
)

CATEGORY_SUMMARY_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f"""
SELECT category, count(*) AS total_orders, {money_sum_sql('total_amount')} AS total_revenue,
       {money_sum_sql('total_amount')} / nullif(count(total_amount), 0) AS avg_order_value
FROM revenue_orders WHERE category IS NOT NULL GROUP BY category
ORDER BY total_revenue DESC, category"""
)

CITY_SUMMARY_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f"""
SELECT shipping_city, count(*) AS total_orders, {money_sum_sql('total_amount')} AS total_revenue
FROM revenue_orders WHERE shipping_city IS NOT NULL GROUP BY shipping_city
ORDER BY total_revenue DESC, shipping_city"""
)

PAYMENT_SUMMARY_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + """
SELECT payment_method, count(*) AS order_count
FROM revenue_orders WHERE payment_method IS NOT NULL GROUP BY payment_method
ORDER BY order_count DESC, payment_method"""
)

ORDER_SUMMARIES_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f"""
SELECT 'monthly_revenue' AS summary, order_month AS group_value, CAST(NULL AS BIGINT) AS order_count,
       {money_sum_sql('total_amount')} AS revenue, CAST(NULL AS DOUBLE) AS avg_order_value
FROM revenue_orders GROUP BY order_month
UNION ALL
SELECT 'category_summary', category, count(*), {money_sum_sql('total_amount')},
       {money_sum_sql('total_amount')} / nullif(count(total_amount), 0)
FROM revenue_orders WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'city_summary', shipping_city, count(*), {money_sum_sql('total_amount')}, NULL
FROM revenue_orders WHERE shipping_city IS NOT NULL GROUP BY shipping_city
UNION ALL
SELECT 'payment_summary', payment_method, count(*), NULL, NULL
FROM revenue_orders WHERE payment_method IS NOT NULL GROUP BY payment_method"""
)

ORDER_RUN_STATS_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + f"""
SELECT (SELECT count(*) FROM raw_orders) AS raw_rows,
       (SELECT count(*) FROM enriched_orders) AS cleaned_rows,
       (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM enriched_orders) AS removed_rows,
       (SELECT count(DISTINCT order_id) FROM raw_orders) AS distinct_orders,
       (SELECT count(*) FROM revenue_orders) AS revenue_orders,
       (SELECT count(DISTINCT order_month) FROM revenue_orders) AS revenue_months,
       (SELECT count(DISTINCT category) FROM revenue_orders) AS categories,
       (SELECT count(DISTINCT shipping_city) FROM revenue_orders) AS cities,
       (SELECT {money_sum_sql('total_amount')} FROM revenue_orders) AS total_revenue"""
)

ORDERS_QUARANTINE_SQL = (
    "WITH"
    + FIRST_RECORDS_SQL
    + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, ingest_seq) AS _rn FROM raw_orders
)
SELECT * EXCLUDE (_rn), 'duplicate' AS reason FROM numbered WHERE _rn > 1
UNION ALL
SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_customer'
               WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
               ELSE 'bad_date' END AS reason
FROM first_records
WHERE customer_id IS NULL OR quantity IS NULL OR quantity <= 0
   OR (order_date IS NOT NULL AND order_date <> '' AND NOT """
    + valid_date_sql("order_date")
    + ")"
)
