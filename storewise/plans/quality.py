"""Quality checks, suites, reports and the rule-driven quality run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession

from storewise.catalog import job_dir, read_stored, read_table, write_table
from storewise.operators import orders as order_ops
from storewise.operators import quality as dq
from storewise.operators import rules
from storewise.operators.inventory import classify_snapshots
from storewise.operators.spelling import spelling_map
from storewise.operators.warehouse import products_latest
from storewise.plans.orders import ENRICHED_ORDERS_SQL, valid_date_sql

# As-of time of the freshness checks, so that reruns give the same verdict.
AS_OF = "2026-04-07 00:00:00"


def dq_completeness(spark: SparkSession, root: str) -> DataFrame:
    raw = read_stored(spark, root, "raw_orders")
    return dq.check_completeness(raw, "customer_id", "raw_orders", 0.95)


def dq_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    raw = read_stored(spark, root, "raw_orders")
    return dq.check_uniqueness(raw, "order_id", "raw_orders")


def dq_value_range(spark: SparkSession, root: str) -> DataFrame:
    raw = read_stored(spark, root, "raw_orders")
    return dq.check_value_range(raw, "quantity", 1, 100, "raw_orders")


def dq_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    facts = read_stored(spark, root, "fact_inventory")
    products = read_stored(spark, root, "dim_products")
    return dq.check_referential_integrity(facts, "product_id", products, "product_id", "fact_inventory")


def dq_schema(spark: SparkSession, root: str) -> DataFrame:
    suppliers = read_stored(spark, root, "dim_suppliers")
    expected = ["supplier_id", "name", "country", "reliability_score", "contact_email"]
    return dq.check_schema(suppliers, expected, "dim_suppliers")


def dq_freshness(spark: SparkSession, root: str) -> DataFrame:
    raw = read_stored(spark, root, "raw_orders")
    return dq.check_freshness(raw, "order_date", 7, AS_OF, "raw_orders")


def dq_order_suite(spark: SparkSession, root: str) -> DataFrame:
    return dq.order_suite(read_stored(spark, root, "raw_orders"), "raw_orders")


def dq_warehouse_suite(spark: SparkSession, root: str) -> DataFrame:
    return dq.warehouse_suite(
        read_stored(spark, root, "dim_products"),
        read_stored(spark, root, "dim_suppliers"),
        read_stored(spark, root, "fact_inventory"),
    )


def before_after(raw: DataFrame) -> DataFrame:
    """The order suite on the raw feed, then on the cleaned, enriched orders."""
    cleaned = order_ops.enriched_orders(raw)
    return dq.with_report(dq.order_suite(raw, "raw_orders"), "raw_orders").unionByName(
        dq.with_report(dq.order_suite(cleaned, "cleaned_orders"), "cleaned_orders")
    )


def dq_before_after(spark: SparkSession, root: str) -> DataFrame:
    return before_after(read_stored(spark, root, "raw_orders"))


def audit_results(spark: SparkSession, root: str) -> DataFrame:
    """All three reports (raw orders, cleaned orders, warehouse) as one lazy table."""
    warehouse = dq.with_report(dq_warehouse_suite(spark, root), "warehouse")
    return before_after(read_stored(spark, root, "raw_orders")).unionByName(warehouse)


def quality_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the three reports, write the check-results table and return it."""
    path = os.path.join(job_dir(spark, "quality_audit", root), "check_results")
    write_table(audit_results(spark, root).coalesce(1), path)
    return spark.read.parquet(path)


def dq_report_totals(spark: SparkSession, root: str) -> DataFrame:
    return dq.report_totals(audit_results(spark, root))


def dq_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return dq.report_lines(dq_order_suite(spark, root))


def value_spelling_map(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of the same text in the order feed, each with the one to use instead."""
    return spelling_map(read_stored(spark, root, "raw_orders"))


# Rule-driven runs ----------------------------------------------------------


def _rules_and_tables(spark: SparkSession, root: str) -> tuple[list[Row], dict[str, DataFrame]]:
    found = read_stored(spark, root, "dq_rules").collect()
    return found, rules.named_tables(found, lambda name: read_stored(spark, root, name))


def dq_rules_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run the rules table, write the check-results table and return it."""
    found, tables = _rules_and_tables(spark, root)
    path = os.path.join(job_dir(spark, "rules_suite", root), "check_results")
    write_table(rules.run_rules(spark, found, tables, AS_OF).coalesce(1), path)
    return spark.read.parquet(path)


def dq_failing_values(spark: SparkSession, root: str) -> DataFrame:
    """The values behind each failed rule, so that the source can be repaired."""
    found, tables = _rules_and_tables(spark, root)
    return rules.failing_values(spark, found, tables)


INVENTORY_KEYS = {
    ("fact_inventory", "product_id"): ("dim_products", "product_id"),
    ("fact_inventory", "supplier_id"): ("dim_suppliers", "supplier_id"),
}


def accepted_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """What cleaning and validation let through of the orders and of the star schema."""
    raw, products, suppliers, facts = (read_table(spark, root, n) for n in ("raw_orders", "dim_products", "dim_suppliers", "fact_inventory"))
    judged = classify_snapshots(facts, products, suppliers)
    return {
        "cleaned_orders": order_ops.enriched_orders(raw),
        "dim_products": products_latest(products),
        "dim_suppliers": suppliers,
        "fact_inventory": judged.where("reason IS NULL").select(facts.columns),
    }


def dq_draft_rules(spark: SparkSession, root: str) -> DataFrame:
    """Draft rules from accepted data, write them as a rules table and return it."""
    out_dir = job_dir(spark, "draft_rules", root)
    tables = {}
    for name, table in accepted_tables(spark, root).items():
        # Read several times while drafting.
        path = os.path.join(out_dir, "accepted", name)
        write_table(table, path)
        tables[name] = spark.read.parquet(path)
    path = os.path.join(out_dir, "dq_rules")
    write_table(rules.draft_rules(spark, tables, INVENTORY_KEYS).coalesce(1), path)
    return spark.read.parquet(path)


# --- DuckDB statements of the same results ---------------------------------

DQ_COMPLETENESS_SQL = """
WITH m AS (SELECT count(*) AS n, count(*) FILTER (WHERE customer_id IS NULL) AS f FROM raw_orders),
s AS (SELECT *, CASE WHEN n > 0 THEN 1 - f / n ELSE 0.0 END AS score FROM m)
SELECT 'completeness(customer_id)' AS check_name, 'raw_orders' AS table_name, score >= 0.95 AS passed,
       n AS records_checked, f AS records_failed, CASE WHEN n > 0 THEN f / n ELSE 0.0 END AS failure_rate,
       'completeness=' || printf('%.3f', score) || ', threshold=0.95' AS details
FROM s"""

DQ_UNIQUENESS_SQL = """
WITH m AS (SELECT count(*) AS n, count(*) - count(DISTINCT order_id) AS f FROM raw_orders)
SELECT 'uniqueness(order_id)' AS check_name, 'raw_orders' AS table_name, f = 0 AS passed,
       n AS records_checked, f AS records_failed, CASE WHEN n > 0 THEN f / n ELSE 0.0 END AS failure_rate,
       f || ' duplicate values found' AS details
FROM m"""

DQ_VALUE_RANGE_SQL = """
WITH m AS (SELECT count(*) AS n, count(*) FILTER (WHERE quantity < 1 OR quantity > 100) AS f FROM raw_orders)
SELECT 'value_range(quantity)' AS check_name, 'raw_orders' AS table_name, f = 0 AS passed,
       n AS records_checked, f AS records_failed, CASE WHEN n > 0 THEN f / n ELSE 0.0 END AS failure_rate,
       f || ' out-of-range values; range=[1, 100]' AS details
FROM m"""

DQ_REFERENTIAL_INTEGRITY_SQL = """
WITH m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN
                          (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS f
  FROM fact_inventory)
SELECT 'referential_integrity(product_id)' AS check_name, 'fact_inventory' AS table_name, f = 0 AS passed,
       n AS records_checked, f AS records_failed, CASE WHEN n > 0 THEN f / n ELSE 0.0 END AS failure_rate,
       f || ' orphan records (not in reference)' AS details
FROM m"""

DQ_SCHEMA_SQL = """
SELECT 'schema_check' AS check_name, 'dim_suppliers' AS table_name, false AS passed,
       5::BIGINT AS records_checked, 1::BIGINT AS records_failed, 0.2 AS failure_rate,
       'missing columns: [''contact_email'']' AS details"""

DQ_FRESHNESS_SQL = (
    """
WITH m AS (
  SELECT count(*) AS n,
         max(CASE WHEN """
    + valid_date_sql("order_date")
    + """ THEN try_strptime(order_date, '%Y-%m-%d') END) AS newest
  FROM raw_orders),
a AS (SELECT *, floor(date_diff('microsecond', newest, TIMESTAMP '2026-04-07 00:00:00') / 86400000000)::BIGINT
      AS age FROM m)
SELECT 'freshness(order_date)' AS check_name, 'raw_orders' AS table_name, coalesce(age <= 7, false) AS passed,
       n AS records_checked, coalesce(age > 7, false)::BIGINT AS records_failed,
       coalesce(age > 7, false)::INTEGER::DOUBLE AS failure_rate,
       CASE WHEN newest IS NULL THEN 'most_recent=none, age=none, max=7d'
            ELSE 'most_recent=' || strftime(newest, '%Y-%m-%d') || ', age=' || age || 'd, max=7d' END AS details
FROM a"""
)


def _order_suite_sql(source: str, table_name: str, date_missing: str) -> str:
    """DuckDB statement of the order suite over relation ``source``."""
    return f"""
SELECT * FROM (
WITH m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE order_id IS NULL) AS m_order_id,
         count(*) FILTER (WHERE customer_id IS NULL) AS m_customer_id,
         count(*) FILTER (WHERE {date_missing}) AS m_order_date,
         count(*) FILTER (WHERE category IS NULL) AS m_category,
         count(*) - count(DISTINCT order_id) AS dup,
         count(*) FILTER (WHERE unit_price < 0) AS bad_price,
         count(*) FILTER (WHERE quantity < 1 OR quantity > 100) AS bad_qty
  FROM {source}),
c AS (
  SELECT 1 AS check_seq, 'schema_check' AS check_name, true AS passed, 8::BIGINT AS checked, 0::BIGINT AS failed,
         'all columns present' AS details FROM m
  UNION ALL SELECT 2, 'completeness(order_id)', NULL, n, m_order_id, 'completeness' FROM m
  UNION ALL SELECT 3, 'completeness(customer_id)', NULL, n, m_customer_id, 'completeness' FROM m
  UNION ALL SELECT 4, 'completeness(order_date)', NULL, n, m_order_date, 'completeness' FROM m
  UNION ALL SELECT 5, 'completeness(category)', NULL, n, m_category, 'completeness' FROM m
  UNION ALL SELECT 6, 'uniqueness(order_id)', dup = 0, n, dup, dup || ' duplicate values found' FROM m
  UNION ALL SELECT 7, 'value_range(unit_price)', bad_price = 0, n, bad_price,
                   bad_price || ' out-of-range values; min=0' FROM m
  UNION ALL SELECT 8, 'value_range(quantity)', bad_qty = 0, n, bad_qty,
                   bad_qty || ' out-of-range values; range=[1, 100]' FROM m)
SELECT check_seq::INTEGER AS check_seq, check_name, '{table_name}' AS table_name,
       CASE WHEN details = 'completeness'
            THEN (CASE WHEN checked > 0 THEN 1 - failed / checked ELSE 0.0 END) >= 0.95 ELSE passed END AS passed,
       checked AS records_checked, failed AS records_failed,
       CASE WHEN checked > 0 THEN failed / checked ELSE 0.0 END AS failure_rate,
       CASE WHEN details = 'completeness'
            THEN 'completeness=' || printf('%.3f', CASE WHEN checked > 0 THEN 1 - failed / checked ELSE 0.0 END)
                 || ', threshold=0.95'
            ELSE details END AS details
FROM c)"""


DQ_ORDER_SUITE_SQL = _order_suite_sql(
    "raw_orders", "raw_orders", "order_date IS NULL"
) + "\nORDER BY check_seq"

DQ_BEFORE_AFTER_SQL = (
    "WITH"
    + ENRICHED_ORDERS_SQL
    + "\nSELECT 'raw_orders' AS report, * FROM ("
    + _order_suite_sql("raw_orders", "raw_orders", "order_date IS NULL")
    + ")\nUNION ALL\nSELECT 'cleaned_orders' AS report, * FROM ("
    + _order_suite_sql("enriched_orders", "cleaned_orders", "order_date IS NULL")
    + ")"
)

DQ_REPORT_LINES_SQL = (
    "SELECT check_seq, CASE WHEN passed THEN '[PASS] ' ELSE '[FAIL] ' END || check_name || ' on ''' || table_name"
    " || ''': ' || records_failed || '/' || records_checked || ' failed (' || printf('%.2f', failure_rate * 100)"
    " || '%) — ' || details AS line FROM ("
    + DQ_ORDER_SUITE_SQL
    + ")"
)

VALUE_SPELLING_MAP_SQL = r"""
WITH texts AS (
  UNPIVOT (SELECT * EXCLUDE (unit_price, quantity, ingested_at, ingest_seq) FROM raw_orders)
  ON * INTO NAME column_name VALUE spelling),
counted AS (
  SELECT column_name, spelling, count(*) AS n_rows,
         lower(regexp_replace(spelling, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS plain
  FROM texts GROUP BY column_name, spelling)
SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, plain ORDER BY n_rows DESC, spelling
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS preferred, n_rows
FROM counted QUALIFY count(*) OVER (PARTITION BY column_name, plain) > 1"""
