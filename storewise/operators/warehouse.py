"""Inventory star schema: dimensions, the daily snapshot fact and its queries.

Joins are plain equi-joins on the dimension key. Catalyst and adaptive
execution pick a broadcast join only when the dimension's measured size is
under the broadcast threshold, and a shuffle join (with skew splitting of a
hot product) otherwise; nothing here forces a strategy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions.expressions import iso_date
from storewise.operators.orders import pick_one_per_key
from storewise.schemas import FACT_COLUMNS


@dataclass(frozen=True)
class StarSchema:
    """The three warehouse tables, kept as given (no deduplication)."""

    dim_products: DataFrame
    dim_suppliers: DataFrame
    fact_inventory: DataFrame


def low_stock_alerts(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Snapshots strictly below their own reorder point, with product attributes.

    Every snapshot date and product counts, active or not. A product listed
    twice in the catalogue pairs with each of its rows; a fact with no
    catalogue match keeps null attributes.
    """
    low = facts.where(F.col("stock_quantity") < F.col("reorder_point"))
    attrs = products.select("product_id", "product_name", "category", "brand")
    joined = low.join(attrs, on="product_id", how="left")
    return joined.select(*FACT_COLUMNS, "product_name", "category", "brand").orderBy(
        F.asc("stock_quantity"), *[F.asc_nulls_first(c) for c in FACT_COLUMNS if c != "stock_quantity"]
    )


ALERT_COLUMNS = FACT_COLUMNS + ["product_name", "category", "brand"]


def least_stock(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` alerts with least stock; ties ordered by every other column."""
    order = [F.asc("stock_quantity")] + [F.asc_nulls_first(c) for c in ALERT_COLUMNS if c != "stock_quantity"]
    return alerts.orderBy(*order).limit(k)


def category_inventory(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Total, mean and count of stock per product category over all snapshots."""
    joined = facts.select("product_id", "stock_quantity").join(
        products.select("product_id", "category").where(F.col("category").isNotNull()), "product_id"
    )
    return (
        joined.groupBy("category")
        .agg(
            F.coalesce(F.sum("stock_quantity"), F.lit(0)).alias("total_stock"),
            F.avg("stock_quantity").alias("avg_stock"),
            F.count("stock_quantity").alias("n_snapshots"),
        )
        .orderBy(F.desc("total_stock"), F.asc("category"))
    )


def supplier_reliability(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Stock supplied and mean lead time per supplier row, beside its score."""
    keys = ["supplier_id", "name", "country", "reliability_score"]
    sup = suppliers.select(*keys).where(
        F.col("name").isNotNull() & F.col("country").isNotNull() & F.col("reliability_score").isNotNull()
    )
    joined = facts.select("supplier_id", "stock_quantity", "lead_time_days").join(sup, "supplier_id")
    return (
        joined.groupBy(*keys)
        .agg(
            F.coalesce(F.sum("stock_quantity"), F.lit(0)).alias("total_supplied"),
            F.avg("lead_time_days").alias("avg_lead_time"),
        )
        .orderBy(F.desc("reliability_score"), F.asc("supplier_id"), F.asc("country"))
    )


def warehouse_profile(star: StarSchema) -> DataFrame:
    """Row counts of the three tables and distinct categories and brands.

    The tables are stacked with a source tag and reduced in one aggregation.
    """
    p = star.dim_products.select(F.lit("p").alias("_t"), "category", "brand")
    s = star.dim_suppliers.select(
        F.lit("s").alias("_t"), F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("brand")
    )
    f = star.fact_inventory.select(
        F.lit("f").alias("_t"), F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("brand")
    )
    t = F.col("_t")
    return (
        p.unionByName(s)
        .unionByName(f)
        .agg(
            F.count_if(t == "p").alias("n_products"),
            F.count_if(t == "s").alias("n_suppliers"),
            F.count_if(t == "f").alias("n_snapshots"),
            F.count_distinct("category").alias("n_categories"),
            F.count_distinct("brand").alias("n_brands"),
        )
    )


def products_latest(products: DataFrame) -> DataFrame:
    """Newest version (largest ``updated_at``) of every product."""
    return pick_one_per_key(products, ["product_id"], [F.col("updated_at").desc_nulls_last()])


def product_history(products: DataFrame) -> DataFrame:
    """One row per product version with validity interval and current flag.

    Rows equal in ``product_id`` and ``updated_at`` are one version.
    """
    versions = pick_one_per_key(
        products, ["product_id", "updated_at"], [F.col(c).asc_nulls_first() for c in products.columns]
    )
    w = Window.partitionBy("product_id").orderBy("updated_at")
    return versions.select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "base_price",
        "weight_kg",
        "is_active",
        "created_date",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def valid_snapshots(facts: DataFrame, need_stock: bool = True) -> DataFrame:
    """Snapshots with a product, a readable date (``snapshot_day``) and, optionally, a stock figure."""
    cond = F.col("product_id").isNotNull() & iso_date("snapshot_date").isNotNull()
    if need_stock:
        cond = cond & F.col("stock_quantity").isNotNull()
    return facts.where(cond).withColumn("snapshot_day", iso_date("snapshot_date"))


def pair_days(facts: DataFrame) -> DataFrame:
    """One row per (product, supplier, day): lowest stock, largest other figures."""
    return (
        valid_snapshots(facts)
        .groupBy("product_id", "supplier_id", "snapshot_day")
        .agg(
            F.min("snapshot_date").alias("snapshot_date"),
            F.min("stock_quantity").alias("stock_quantity"),
            F.max("reorder_point").alias("reorder_point"),
            F.max("lead_time_days").alias("lead_time_days"),
            F.max("unit_cost").alias("unit_cost"),
            F.count("*").alias("n_rows_that_day"),
        )
    )


def latest_inventory_position(facts: DataFrame) -> DataFrame:
    """Latest day of every (product, supplier) pair with that day's figures."""
    days = pair_days(facts)
    latest = pick_one_per_key(days, ["product_id", "supplier_id"], [F.col("snapshot_day").desc()])
    return latest.select(
        "product_id",
        "supplier_id",
        "snapshot_date",
        "stock_quantity",
        "reorder_point",
        "lead_time_days",
        "unit_cost",
        "n_rows_that_day",
    )


def with_current_product(position: DataFrame, products: DataFrame, *attrs: str) -> DataFrame:
    """Attach attributes of the newest catalogue version; null when unknown."""
    current = products_latest(products).select("product_id", *attrs)
    return position.join(current, "product_id", "left")


def low_stock_latest(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs whose latest stock is below the reorder point, largest shortfall first."""
    pos = latest_inventory_position(facts).where(F.col("stock_quantity") < F.col("reorder_point"))
    out = with_current_product(pos, products, "product_name", "category", "brand", "is_active")
    return out.select(
        "product_id",
        "supplier_id",
        "snapshot_date",
        "stock_quantity",
        "reorder_point",
        "lead_time_days",
        (F.col("reorder_point") - F.col("stock_quantity")).alias("shortfall"),
        "product_name",
        "category",
        "brand",
        "is_active",
    ).orderBy(F.desc("shortfall"), "product_id", "supplier_id")


def inventory_value_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Latest stock valued at unit cost, per current category (null for unknown)."""
    pos = with_current_product(latest_inventory_position(facts), products, "category")
    value = F.col("stock_quantity").cast("decimal(20,0)") * F.col("unit_cost").cast("decimal(18,2)")
    return (
        pos.groupBy("category")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("stock_quantity").alias("units"),
            F.coalesce(F.sum(value), F.lit(0)).cast("double").alias("stock_value"),
        )
        .orderBy(F.desc("stock_value"), F.asc_nulls_first("category"))
    )


def brand_category_inventory(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Latest stock per (brand, category) of known products."""
    pos = latest_inventory_position(facts).join(
        products_latest(products)
        .select("product_id", "brand", "category")
        .where(F.col("brand").isNotNull() & F.col("category").isNotNull()),
        "product_id",
    )
    return pos.groupBy("brand", "category").agg(
        F.count("*").alias("pairs"),
        F.sum("stock_quantity").alias("units"),
        F.count_if(F.col("stock_quantity") <= 0).alias("zero_stock_pairs"),
    )


def inactive_products_with_stock(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose newest version is inactive but whose latest stock is positive."""
    per_product = (
        latest_inventory_position(facts)
        .groupBy("product_id")
        .agg(F.sum("stock_quantity").alias("units"), F.count("*").alias("pairs"))
        .where(F.col("units") > 0)
    )
    current = products_latest(products).where(F.col("is_active") == F.lit(False))
    return per_product.join(current.select("product_id", "product_name", "category"), "product_id").select(
        "product_id", "product_name", "category", "pairs", "units"
    )


def product_supplier_coverage(facts: DataFrame) -> DataFrame:
    """Suppliers per product, single-sourced flag and snapshot span."""
    return (
        facts.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_distinct("supplier_id").alias("n_suppliers"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            F.count("*").alias("n_rows"),
        )
        .select(
            "product_id",
            "n_suppliers",
            (F.col("n_suppliers") == 1).alias("single_sourced"),
            "first_snapshot",
            "last_snapshot",
            "n_rows",
        )
    )
