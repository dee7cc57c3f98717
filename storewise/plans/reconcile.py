"""Queries that hold two views of the tables against each other, with their DuckDB statements."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from storewise.catalog import read_table
from storewise.operators import inventory, merge, orders, outlook, reconcile
from storewise.plans import jobs
from storewise.plans import orders as order_sql
from storewise.plans import warehouse as warehouse_sql

#: Orders and outcomes known by then count.
OUTLOOK_AS_OF = datetime.datetime(2026, 1, 1)


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How far corrections, returns and cancellations move each month's revenue after it was first reported."""
    raw = read_table(spark, root, "raw_orders")
    return reconcile.revenue_restatement(orders.enriched_orders(raw), merge.merged_orders(orders.newest_records(raw)))


def sales_and_stock_by_product(spark: SparkSession, root: str) -> DataFrame:
    """What sells without stock, and what lies in stock without selling."""
    raw, products, facts = (read_table(spark, root, name) for name in ("raw_orders", "dim_products", "fact_inventory"))
    return reconcile.sales_and_stock(orders.enriched_orders(raw), products, facts)


def supplier_restock_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long stock stays low before each supplier replenishes it."""
    return inventory.supplier_restock_delay(read_table(spark, root, "fact_inventory"))


def revenue_outlook(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's revenue is kept, lost or still open, and how much of that will probably go."""
    enriched = orders.enriched_orders(read_table(spark, root, "raw_orders"))
    return outlook.revenue_outlook(enriched, read_table(spark, root, "order_outcomes"), OUTLOOK_AS_OF)


#: The settled part of the outlook; the expected losses are learned and have no statement.
REVENUE_BY_FATE_SQL = f"""
WITH final AS (
  SELECT order_id, max(struct_pack(final_at := final_at, outcome := outcome)).outcome AS outcome
  FROM order_outcomes WHERE final_at < TIMESTAMP '{OUTLOOK_AS_OF}' GROUP BY 1),
fates AS (
  SELECT o.*, CASE WHEN f.order_id IS NULL THEN 'open' WHEN f.outcome IN ('returned', 'cancelled') THEN 'lost' ELSE 'kept' END AS fate
  FROM ({order_sql.ORDERS_ENRICH_SQL}) o LEFT JOIN final f ON o.order_id = f.order_id
  WHERE is_revenue AND order_date IS NOT NULL AND total_amount IS NOT NULL AND ingested_at < TIMESTAMP '{OUTLOOK_AS_OF}')
SELECT order_month, {order_sql.money_sum_sql("CASE WHEN fate = 'kept' THEN total_amount END")} AS kept_revenue,
       {order_sql.money_sum_sql("CASE WHEN fate = 'lost' THEN total_amount END")} AS lost_revenue,
       {order_sql.money_sum_sql("CASE WHEN fate = 'open' THEN total_amount END")} AS open_revenue,
       count(*) FILTER (fate = 'open') AS open_orders
FROM fates GROUP BY 1"""

REVENUE_RESTATEMENT_SQL = f"""
SELECT coalesce(f.order_month, c.order_month) AS order_month,
       {order_sql.money_sum_sql('f.total_amount')} AS first_revenue,
       {order_sql.money_sum_sql('c.total_amount')} AS current_revenue,
       (coalesce(sum(CAST(c.total_amount AS DECIMAL(18,2))), 0) - coalesce(sum(CAST(f.total_amount AS DECIMAL(18,2))), 0))::DOUBLE AS revenue_change,
       count(*) FILTER (c.order_month IS NULL) AS orders_removed,
       count(*) FILTER (f.order_month IS NULL) AS orders_added
FROM (SELECT * FROM ({order_sql.ORDERS_ENRICH_SQL}) WHERE is_revenue) f
FULL JOIN (SELECT * FROM ({jobs.ORDERS_UPSERT_MERGE_SQL}) WHERE is_revenue) c
  ON f.order_id IS NOT DISTINCT FROM c.order_id AND f.order_month = c.order_month
GROUP BY 1 ORDER BY 1"""

SALES_AND_STOCK_BY_PRODUCT_SQL = f"""
WITH sales AS (
  SELECT product_name, count(*) AS orders, sum(quantity)::BIGINT AS units_sold, {order_sql.money_sum_sql('total_amount')} AS revenue
  FROM ({order_sql.ORDERS_ENRICH_SQL}) WHERE is_revenue AND product_name IS NOT NULL GROUP BY 1),
stock AS (
  SELECT product_id, sum(stock_quantity) AS units FROM ({warehouse_sql.LATEST_INVENTORY_POSITION_SQL}) GROUP BY 1),
catalogue AS (
  SELECT p.product_name, count(*) AS product_ids, sum(units)::BIGINT AS stock_units
  FROM ({warehouse_sql.PRODUCTS_LATEST_SQL}) p LEFT JOIN stock USING (product_id)
  WHERE p.product_name IS NOT NULL GROUP BY 1)
SELECT product_name, coalesce(product_ids, 0) AS product_ids, coalesce(orders, 0) AS orders,
       coalesce(units_sold, 0) AS units_sold, coalesce(revenue, 0) AS revenue, stock_units
FROM catalogue FULL JOIN sales USING (product_name)"""

SUPPLIER_RESTOCK_DELAY_SQL = f"""
WITH days AS (
  SELECT product_id, supplier_id, CAST(snapshot_date AS DATE) AS day, min(stock_quantity) AS stock,
         max(reorder_point) AS reorder_point, max(lead_time_days) AS lead_time
  FROM (SELECT * FROM fact_inventory WHERE {order_sql.valid_date_sql('snapshot_date')})
  WHERE product_id IS NOT NULL AND stock_quantity >= 0 GROUP BY 1, 2, 3),
marked AS (
  SELECT *, coalesce(stock > lag(stock) OVER pair, false) AS restocked FROM days
  WINDOW pair AS (PARTITION BY product_id, supplier_id ORDER BY day)),
low AS (
  SELECT *, (SELECT min(r.day) FROM marked r WHERE r.restocked AND r.day > m.day AND r.product_id = m.product_id
             AND r.supplier_id IS NOT DISTINCT FROM m.supplier_id) AS ended
  FROM marked m WHERE stock < reorder_point),
waits AS (
  SELECT supplier_id, ended - min(day) AS days, arg_min(struct_pack(v := lead_time), day).v AS lead_time
  FROM low WHERE ended IS NOT NULL GROUP BY product_id, supplier_id, ended)
SELECT supplier_id, count(*) AS waits, avg(days) AS avg_wait_days, avg(lead_time) AS avg_lead_time_days,
       count(*) FILTER (days <= lead_time) / count(*) AS in_time_share
FROM waits GROUP BY 1"""
