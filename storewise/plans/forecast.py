"""Forecasts and learned models over the order feed and the inventory snapshots.

``revenue_exp_smoothing`` has an exact definition and a DuckDB statement;
the forecasts and models are checked in the tests against brute-force
recomputation and held-out data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewise.catalog import read_table
from storewise.operators import forecast, models, recommend
from storewise.operators import orders as ops
from storewise.plans.orders import ENRICHED_ORDERS_SQL


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return ops.enriched_orders(read_table(spark, root, "raw_orders"))


def revenue_exp_smoothing(spark: SparkSession, root: str) -> DataFrame:
    return forecast.revenue_exp_smoothing(_enriched(spark, root))


def monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.monthly_revenue_forecast(_enriched(spark, root))


def stock_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.stock_demand_forecast(read_table(spark, root, "fact_inventory"))


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    return forecast.reorder_plan(read_table(spark, root, "fact_inventory"), read_table(spark, root, "dim_suppliers"))


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    segments, _ = models.customer_segments(_enriched(spark, root))
    return segments


def return_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.return_risk(_enriched(spark, root)).scored


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five products for each customer that they haven't bought, learned from what similar customers bought."""
    return recommend.recommend_products(_enriched(spark, root))


REVENUE_EXP_SMOOTHING_SQL = (
    "WITH RECURSIVE"
    + ENRICHED_ORDERS_SQL.replace("revenue_orders AS (", "revenue_rows AS (")
    + """,
monthly AS (
  SELECT category, order_month, coalesce(sum(CAST(total_amount AS DECIMAL(18,2))), 0)::DOUBLE AS x
  FROM revenue_rows WHERE order_month <> 'NaT' GROUP BY category, order_month
),
bounds AS (
  SELECT category, strptime(min(order_month) || '-01', '%Y-%m-%d') AS lo,
         strptime(max(order_month) || '-01', '%Y-%m-%d') AS hi
  FROM monthly GROUP BY category
),
calendar AS (
  SELECT category, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM bounds
),
series AS (
  SELECT c.category, strftime(c.m, '%Y-%m') AS order_month,
         row_number() OVER (PARTITION BY c.category ORDER BY c.m) AS i,
         coalesce(s.x, 0)::DOUBLE AS x
  FROM calendar c LEFT JOIN monthly s ON s.category = c.category AND s.order_month = strftime(c.m, '%Y-%m')
),
smoothing AS (
  SELECT category, order_month, i, x, x AS s FROM series WHERE i = 1
  UNION ALL
  SELECT n.category, n.order_month, n.i, n.x, 0.3 * n.x + 0.7 * p.s
  FROM smoothing p JOIN series n ON n.category = p.category AND n.i = p.i + 1
)
SELECT category, order_month, x AS revenue, s AS smoothed, s AS forecast_next
FROM smoothing ORDER BY category, order_month"""
)
