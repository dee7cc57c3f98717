"""Approximate order-feed queries and the stratified sample over ``<root>/raw_orders.parquet``.

None of them has a DuckDB statement: their results are estimates or hash
draws, checked in the tests against the exact answers by their error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewise.catalog import read_stored, read_table
from storewise.operators import approx
from storewise.operators import orders as ops

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240601


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_orders")


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return ops.enriched_orders(_raw(spark, root))


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(_enriched(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_enriched(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(_enriched(spark, root))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_column_profile(read_stored(spark, root, "raw_orders"))


def sample_orders_stratified(
    spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    return approx.stratified_sample(_enriched(spark, root), "category", "order_id", fraction, seed)
