"""Warehouse queries over ``dim_products``, ``dim_suppliers`` and ``fact_inventory``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storewise.catalog import job_dir, materialize, read_table, write_table
from storewise.operators import inventory as inv
from storewise.operators import warehouse as wh
from storewise.plans.orders import valid_date_sql


def star(spark: SparkSession, root: str) -> wh.StarSchema:
    return wh.StarSchema(
        dim_products=read_table(spark, root, "dim_products"),
        dim_suppliers=read_table(spark, root, "dim_suppliers"),
        fact_inventory=read_table(spark, root, "fact_inventory"),
    )


def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return wh.low_stock_alerts(s.fact_inventory, s.dim_products)


def low_stock_top10(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return wh.least_stock(wh.low_stock_alerts(s.fact_inventory, s.dim_products), 10)


def category_inventory(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return wh.category_inventory(s.fact_inventory, s.dim_products)


def supplier_reliability(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return wh.supplier_reliability(s.fact_inventory, s.dim_suppliers)


def warehouse_profile(spark: SparkSession, root: str) -> DataFrame:
    return wh.warehouse_profile(star(spark, root))


def products_latest(spark: SparkSession, root: str) -> DataFrame:
    return wh.products_latest(star(spark, root).dim_products)


def latest_inventory_position(spark: SparkSession, root: str) -> DataFrame:
    return wh.latest_inventory_position(star(spark, root).fact_inventory)


def low_stock_latest(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return wh.low_stock_latest(s.fact_inventory, s.dim_products)


def inventory_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return wh.inventory_value_by_category(s.fact_inventory, s.dim_products)


def brand_category_inventory(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return wh.brand_category_inventory(s.fact_inventory, s.dim_products)


def inactive_products_with_stock(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return wh.inactive_products_with_stock(s.fact_inventory, s.dim_products)


def product_supplier_coverage(spark: SparkSession, root: str) -> DataFrame:
    return wh.product_supplier_coverage(star(spark, root).fact_inventory)


def inventory_days_of_cover(spark: SparkSession, root: str) -> DataFrame:
    return inv.days_of_cover(star(spark, root).fact_inventory)


def inventory_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return inv.snapshot_gaps(star(spark, root).fact_inventory)


def stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    return inv.stockout_streaks(star(spark, root).fact_inventory)


def restated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return inv.restated_snapshots(star(spark, root).fact_inventory)


def daily_stock_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return inv.daily_stock_by_category(s.fact_inventory, s.dim_products)


def supplier_lead_time_stats(spark: SparkSession, root: str) -> DataFrame:
    return inv.supplier_lead_time_stats(star(spark, root).fact_inventory)


def supplier_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return inv.supplier_fill_rate(s.fact_inventory, s.dim_suppliers)


def stock_below_cost(spark: SparkSession, root: str) -> DataFrame:
    """Stock that cost more than the catalogue price in force on the day."""
    s = star(spark, root)
    return inv.stock_below_cost(s.fact_inventory, s.dim_products)


def inventory_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write valid snapshots to ``fact_inventory`` and failing ones to ``quarantined_inventory``; return the latter."""
    s = star(spark, root)
    labelled = materialize(inv.classify_snapshots(s.fact_inventory, s.dim_products, s.dim_suppliers), "labelled-snapshots")
    failing, out_dir = labelled.where("reason IS NOT NULL"), job_dir(spark, "inventory_quarantine", root)
    write_table(labelled.where("reason IS NULL").drop("reason"), os.path.join(out_dir, "fact_inventory"))
    write_table(failing, os.path.join(out_dir, "quarantined_inventory"))
    return failing


# --- DuckDB statements of the same results ---------------------------------

LOW_STOCK_ALERTS_SQL = """
SELECT f.*, p.product_name, p.category, p.brand
FROM fact_inventory f LEFT JOIN dim_products p ON f.product_id = p.product_id
WHERE f.stock_quantity < f.reorder_point"""

LOW_STOCK_TOP10_SQL = (
    "SELECT * FROM ("
    + LOW_STOCK_ALERTS_SQL
    + """) ORDER BY stock_quantity, snapshot_date NULLS FIRST, product_id NULLS FIRST,
  supplier_id NULLS FIRST, reorder_point NULLS FIRST, lead_time_days NULLS FIRST, unit_cost NULLS FIRST,
  product_name NULLS FIRST, category NULLS FIRST, brand NULLS FIRST LIMIT 10"""
)

CATEGORY_INVENTORY_SQL = """
SELECT p.category, coalesce(sum(f.stock_quantity), 0)::BIGINT AS total_stock,
       avg(f.stock_quantity) AS avg_stock, count(f.stock_quantity) AS n_snapshots
FROM fact_inventory f JOIN dim_products p ON f.product_id = p.product_id
WHERE p.category IS NOT NULL GROUP BY p.category ORDER BY total_stock DESC, category"""

SUPPLIER_RELIABILITY_SQL = """
SELECT s.supplier_id, s.name, s.country, s.reliability_score,
       coalesce(sum(f.stock_quantity), 0)::BIGINT AS total_supplied, avg(f.lead_time_days) AS avg_lead_time
FROM fact_inventory f JOIN dim_suppliers s ON f.supplier_id = s.supplier_id
WHERE s.name IS NOT NULL AND s.country IS NOT NULL AND s.reliability_score IS NOT NULL
GROUP BY s.supplier_id, s.name, s.country, s.reliability_score
ORDER BY reliability_score DESC, supplier_id, country"""

WAREHOUSE_PROFILE_SQL = """
SELECT (SELECT count(*) FROM dim_products) AS n_products,
       (SELECT count(*) FROM dim_suppliers) AS n_suppliers,
       (SELECT count(*) FROM fact_inventory) AS n_snapshots,
       (SELECT count(DISTINCT category) FROM dim_products) AS n_categories,
       (SELECT count(DISTINCT brand) FROM dim_products) AS n_brands"""

PRODUCTS_LATEST_CTE_SQL = """
products_latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS _rn FROM dim_products)
  WHERE _rn = 1
)"""

PRODUCTS_LATEST_SQL = "WITH" + PRODUCTS_LATEST_CTE_SQL + "\nSELECT * FROM products_latest"

LATEST_POSITION_CTE_SQL = (
    """
pair_days AS (
  SELECT product_id, supplier_id, snapshot_date, min(stock_quantity) AS stock_quantity,
         max(reorder_point) AS reorder_point, max(lead_time_days) AS lead_time_days,
         max(unit_cost) AS unit_cost, count(*) AS n_rows_that_day
  FROM fact_inventory
  WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL AND """
    + valid_date_sql("snapshot_date")
    + """
  GROUP BY product_id, supplier_id, snapshot_date
),
latest_position AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, supplier_id ORDER BY snapshot_date DESC) AS _rn
    FROM pair_days) WHERE _rn = 1
)"""
)

LATEST_INVENTORY_POSITION_SQL = "WITH" + LATEST_POSITION_CTE_SQL + "\nSELECT * FROM latest_position"

LOW_STOCK_LATEST_SQL = (
    "WITH"
    + LATEST_POSITION_CTE_SQL
    + ","
    + PRODUCTS_LATEST_CTE_SQL
    + """
SELECT l.product_id, l.supplier_id, l.snapshot_date, l.stock_quantity, l.reorder_point, l.lead_time_days,
       l.reorder_point - l.stock_quantity AS shortfall, p.product_name, p.category, p.brand, p.is_active
FROM latest_position l LEFT JOIN products_latest p ON l.product_id = p.product_id
WHERE l.stock_quantity < l.reorder_point"""
)

INVENTORY_VALUE_BY_CATEGORY_SQL = (
    "WITH"
    + LATEST_POSITION_CTE_SQL
    + ","
    + PRODUCTS_LATEST_CTE_SQL
    + """
SELECT p.category, count(*) AS pairs, sum(l.stock_quantity)::BIGINT AS units,
       coalesce(sum(l.stock_quantity::DECIMAL(20,0) * l.unit_cost::DECIMAL(18,2)), 0)::DOUBLE AS stock_value
FROM latest_position l LEFT JOIN products_latest p ON l.product_id = p.product_id
GROUP BY p.category"""
)

BRAND_CATEGORY_INVENTORY_SQL = (
    "WITH"
    + LATEST_POSITION_CTE_SQL
    + ","
    + PRODUCTS_LATEST_CTE_SQL
    + """
SELECT p.brand, p.category, count(*) AS pairs, sum(l.stock_quantity)::BIGINT AS units,
       count(*) FILTER (WHERE l.stock_quantity <= 0) AS zero_stock_pairs
FROM latest_position l JOIN products_latest p ON l.product_id = p.product_id
WHERE p.brand IS NOT NULL AND p.category IS NOT NULL
GROUP BY p.brand, p.category"""
)

INACTIVE_PRODUCTS_WITH_STOCK_SQL = (
    "WITH"
    + LATEST_POSITION_CTE_SQL
    + ","
    + PRODUCTS_LATEST_CTE_SQL
    + """
SELECT l.product_id, p.product_name, p.category, count(*) AS pairs, sum(l.stock_quantity)::BIGINT AS units
FROM latest_position l JOIN products_latest p ON l.product_id = p.product_id
WHERE p.is_active = false
GROUP BY l.product_id, p.product_name, p.category
HAVING sum(l.stock_quantity) > 0"""
)

PRODUCT_SUPPLIER_COVERAGE_SQL = """
SELECT product_id, count(DISTINCT supplier_id) AS n_suppliers, count(DISTINCT supplier_id) = 1 AS single_sourced,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot, count(*) AS n_rows
FROM fact_inventory WHERE product_id IS NOT NULL GROUP BY product_id"""

RESTATED_SNAPSHOTS_SQL = """
SELECT snapshot_date, product_id, supplier_id, count(*) AS n_rows,
       count(DISTINCT (snapshot_date, product_id, supplier_id, stock_quantity, reorder_point, lead_time_days,
                       unit_cost)) AS n_distinct_rows,
       count(DISTINCT stock_quantity) + max(CASE WHEN stock_quantity IS NULL THEN 1 ELSE 0 END) AS n_stock_values,
       min(stock_quantity) AS min_stock, max(stock_quantity) AS max_stock,
       count(DISTINCT stock_quantity) + max(CASE WHEN stock_quantity IS NULL THEN 1 ELSE 0 END) > 1 AS restated
FROM fact_inventory GROUP BY snapshot_date, product_id, supplier_id HAVING count(*) > 1"""

SUPPLIER_LEAD_TIME_STATS_SQL = """
SELECT supplier_id, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       min(lead_time_days) AS min_lead, max(lead_time_days) AS max_lead, avg(lead_time_days) AS avg_lead,
       quantile_disc(lead_time_days, 0.5) AS median_lead
FROM fact_inventory GROUP BY supplier_id"""

INVENTORY_QUARANTINE_SQL = (
    """
SELECT f.*, CASE
    WHEN f.product_id IS NULL THEN 'missing_product'
    WHEN f.product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL) THEN 'unknown_product'
    WHEN f.supplier_id IS NULL
      OR f.supplier_id NOT IN (SELECT supplier_id FROM dim_suppliers WHERE supplier_id IS NOT NULL)
      THEN 'unknown_supplier'
    WHEN f.stock_quantity IS NULL THEN 'missing_stock'
    WHEN f.stock_quantity < 0 THEN 'negative_stock'
    WHEN NOT """
    + valid_date_sql("f.snapshot_date")
    + """ THEN 'bad_date' END AS reason
FROM fact_inventory f WHERE reason IS NOT NULL"""
)

INVENTORY_SNAPSHOT_GAPS_SQL = (
    """
WITH d AS (
  SELECT DISTINCT product_id, supplier_id, strptime(snapshot_date, '%Y-%m-%d')::DATE AS day FROM fact_inventory
  WHERE product_id IS NOT NULL AND """
    + valid_date_sql("snapshot_date")
    + """
), l AS (
  SELECT *, lag(day) OVER (PARTITION BY product_id, supplier_id ORDER BY day) AS prev FROM d
)
SELECT product_id, supplier_id, (prev + 1) AS gap_start, (day - 1) AS gap_end, (day - prev - 1)::INTEGER AS days
FROM l WHERE day - prev > 1"""
)

STOCKOUT_STREAKS_SQL = (
    """
WITH d AS (
  SELECT product_id, supplier_id, strptime(snapshot_date, '%Y-%m-%d')::DATE AS day, min(stock_quantity) AS stock
  FROM fact_inventory
  WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL AND """
    + valid_date_sql("snapshot_date")
    + """
  GROUP BY ALL
), o AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY product_id, supplier_id ORDER BY day) AS INTEGER) AS anchor
  FROM d WHERE stock <= 0
)
SELECT product_id, supplier_id, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS days
FROM o GROUP BY product_id, supplier_id, anchor"""
)

INVENTORY_DAYS_OF_COVER_SQL = (
    """
WITH d AS (
  SELECT product_id, supplier_id, strptime(snapshot_date, '%Y-%m-%d')::DATE AS day,
         min(stock_quantity) AS stock, max(lead_time_days) AS lead
  FROM fact_inventory
  WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL AND """
    + valid_date_sql("snapshot_date")
    + """
  GROUP BY ALL
), l AS (
  SELECT *, lag(day) OVER w AS prev_day, lag(stock) OVER w AS prev_stock,
         max(day) OVER (PARTITION BY product_id, supplier_id) AS latest_date
  FROM d WINDOW w AS (PARTITION BY product_id, supplier_id ORDER BY day)
), a AS (
  SELECT product_id, supplier_id, max(latest_date) AS latest_date,
         max(CASE WHEN day = latest_date THEN stock END) AS latest_stock,
         avg(CASE WHEN day > latest_date - 28 AND prev_day = day - 1 THEN greatest(prev_stock - stock, 0) END)
           AS avg_daily_use,
         max(CASE WHEN day = latest_date THEN lead END) AS lead_time_days
  FROM l GROUP BY product_id, supplier_id
)
SELECT product_id, supplier_id, latest_date, latest_stock, avg_daily_use,
       CASE WHEN avg_daily_use <> 0 THEN latest_stock / avg_daily_use END AS days_of_cover, lead_time_days,
       CASE WHEN avg_daily_use <> 0 THEN latest_stock / avg_daily_use END >= lead_time_days AS covers_lead_time
FROM a"""
)

DAILY_STOCK_BY_CATEGORY_SQL = (
    "WITH"
    + PRODUCTS_LATEST_CTE_SQL
    + """,
d AS (
  SELECT product_id, supplier_id, strptime(snapshot_date, '%Y-%m-%d')::DATE AS day, min(stock_quantity) AS stock
  FROM fact_inventory
  WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL AND """
    + valid_date_sql("snapshot_date")
    + """
  GROUP BY ALL
), c AS (
  SELECT d.day, p.category, sum(d.stock)::BIGINT AS units, count(*) AS pairs
  FROM d LEFT JOIN products_latest p ON d.product_id = p.product_id GROUP BY d.day, p.category
)
SELECT day AS snapshot_date, category, units, pairs,
       avg(units) OVER (PARTITION BY category ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
         AS avg_7d
FROM c"""
)

SUPPLIER_FILL_RATE_SQL = (
    """
WITH d AS (
  SELECT product_id, supplier_id, strptime(snapshot_date, '%Y-%m-%d')::DATE AS day, min(stock_quantity) AS stock
  FROM fact_inventory
  WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL AND """
    + valid_date_sql("snapshot_date")
    + """
  GROUP BY ALL
), c AS (
  SELECT supplier_id, count(*) AS n_pair_days, count(*) FILTER (WHERE stock > 0) AS n_in_stock_days
  FROM d GROUP BY supplier_id
)
SELECT c.supplier_id, s.name, s.country, s.reliability_score, c.n_pair_days, c.n_in_stock_days,
       c.n_in_stock_days / c.n_pair_days AS fill_rate
FROM c LEFT JOIN dim_suppliers s ON c.supplier_id = s.supplier_id"""
)

STOCK_BELOW_COST_SQL = (
    """
WITH days AS (
  SELECT product_id, supplier_id, strptime(snapshot_date, '%Y-%m-%d')::DATE AS day,
         min(stock_quantity) AS stock, max(unit_cost) AS cost
  FROM (SELECT * FROM fact_inventory WHERE """
    + valid_date_sql("snapshot_date")
    + """)
  WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL GROUP BY ALL
), priced AS (
  SELECT *, (SELECT arg_max(base_price, updated_at) FROM dim_products p
             WHERE p.product_id = d.product_id AND p.updated_at::DATE <= d.day) AS price
  FROM days d
)
SELECT product_id, supplier_id, count(*) AS loss_days, min(day) AS first_date, max(day) AS last_date,
       max(stock * (cost - price)) AS max_loss
FROM priced WHERE stock > 0 AND price >= 0 AND NOT isnan(price) AND NOT isnan(cost) AND cost > price GROUP BY ALL"""
)
