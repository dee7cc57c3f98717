"""Load-test tables generated from the shape of the given tables.

Each query profiles its source table with Spark and generates as many rows
as the source holds, so the generated volume grows with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewise.catalog import read_table
from storewise.operators import orders as ops
from storewise.sources import generate as gen

SEED = 42
SNAPSHOTS_PER_PRODUCT = 50


def gen_orders(spark: SparkSession, root: str) -> DataFrame:
    """A dirty order feed as large as the given one, drawn from its profile."""
    raw = read_table(spark, root, "raw_orders")
    return gen.generate_raw_orders(spark, gen.profile_orders(raw), raw.count(), SEED)


def inject_defects(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned orders (one row per order id) made dirty again."""
    cleaned = ops.clean_orders(read_table(spark, root, "raw_orders"))
    return gen.inject_defects(cleaned, "order_id", SEED)


def gen_products(spark: SparkSession, root: str) -> DataFrame:
    """A catalogue as large as the given one, with its brands and price bands per category."""
    products = read_table(spark, root, "dim_products")
    return gen.generate_products(spark, gen.profile_products(products), products.count(), SEED)


def gen_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots drawing their keys uniformly from the given product and supplier tables."""
    products = read_table(spark, root, "dim_products")
    suppliers = read_table(spark, root, "dim_suppliers")
    n = products.select("product_id").distinct().count() * SNAPSHOTS_PER_PRODUCT
    return gen.generate_inventory(spark, products, suppliers, n, SEED)
