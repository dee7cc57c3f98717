"""Queries that hold stock against deliveries, with their DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewise.catalog import read_table
from storewise.operators import ledger
from storewise.plans.orders import valid_date_sql
from storewise.plans.warehouse import LATEST_POSITION_CTE_SQL


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """What was received, used or appeared without a delivery, to find losses and receipts never booked."""
    return ledger.stock_ledger(read_table(spark, root, "fact_inventory"), read_table(spark, root, "stock_receipts"))


def stock_age_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Age and value of the stock on hand, to find what doesn't sell."""
    return ledger.stock_age(read_table(spark, root, "fact_inventory"), read_table(spark, root, "stock_receipts"))


RECEIPTS_CTE_SQL = f"""
receipts AS (
  SELECT b.product_id AS product_id, b.supplier_id AS supplier_id, b.day AS day, b.units AS units
  FROM (SELECT receipt_id, min(struct_pack(day := CAST(received_date AS DATE), product_id := product_id,
                                           supplier_id := supplier_id, units := units)) AS b
        FROM (SELECT * FROM stock_receipts WHERE {valid_date_sql('received_date')} AND units IS NOT NULL)
        GROUP BY receipt_id))"""

STOCK_LEDGER_SQL = f"""
WITH {LATEST_POSITION_CTE_SQL}, {RECEIPTS_CTE_SQL},
moves AS (
  SELECT product_id, supplier_id, CAST(snapshot_date AS DATE) AS snapshot_date, stock_quantity AS closing_stock,
         lag(CAST(snapshot_date AS DATE)) OVER pair AS previous_date, lag(stock_quantity) OVER pair AS opening_stock
  FROM pair_days WINDOW pair AS (PARTITION BY product_id, supplier_id ORDER BY snapshot_date)),
filled AS (
  SELECT m.product_id, m.supplier_id, m.snapshot_date, m.previous_date, m.opening_stock, m.closing_stock,
         coalesce(sum(r.units), 0)::BIGINT AS received_units
  FROM moves m LEFT JOIN receipts r ON r.product_id = m.product_id AND r.supplier_id IS NOT DISTINCT FROM m.supplier_id
    AND r.day > m.previous_date AND r.day <= m.snapshot_date
  WHERE m.previous_date IS NOT NULL GROUP BY ALL)
SELECT product_id, supplier_id, snapshot_date, previous_date, opening_stock, received_units,
       greatest(opening_stock + received_units - closing_stock, 0) AS used_units,
       greatest(closing_stock - opening_stock - received_units, 0) AS unexplained_units, closing_stock
FROM filled"""

STOCK_AGE_BY_DELIVERY_SQL = f"""
WITH {LATEST_POSITION_CTE_SQL}, {RECEIPTS_CTE_SQL},
held AS (
  SELECT product_id, supplier_id, CAST(snapshot_date AS DATE) AS day, stock_quantity AS stock, unit_cost
  FROM latest_position WHERE stock_quantity > 0),
delivered AS (
  SELECT h.*, r.day AS received_date, sum(r.units) AS units
  FROM held h JOIN receipts r ON r.product_id = h.product_id AND r.supplier_id IS NOT DISTINCT FROM h.supplier_id AND r.day <= h.day
  WHERE r.units > 0 GROUP BY ALL),
filled AS (
  SELECT *, least(units, stock - coalesce(sum(units) OVER (PARTITION BY product_id, supplier_id ORDER BY received_date DESC
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS units_left
  FROM delivered),
undated AS (
  SELECT h.*, h.stock - coalesce((SELECT sum(d.units) FROM delivered d
    WHERE d.product_id = h.product_id AND d.supplier_id IS NOT DISTINCT FROM h.supplier_id), 0) AS units_left
  FROM held h)
SELECT product_id, supplier_id, received_date, units_left::BIGINT AS units_left,
       (day - received_date)::INT AS age_days, units_left::BIGINT * unit_cost AS stock_value
FROM filled WHERE units_left > 0
UNION ALL
SELECT product_id, supplier_id, NULL, units_left::BIGINT, NULL, units_left::BIGINT * unit_cost FROM undated WHERE units_left > 0"""
