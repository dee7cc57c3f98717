"""Table generators: reproducible, schema-true, and drawing only valid keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from storewise.catalog import read_table
from storewise.plans import generate as plans
from storewise.sources import generate as gen


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_orders_have_feed_schema_and_are_reproducible(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_orders")
    profile = gen.profile_orders(raw)
    a = gen.generate_raw_orders(spark, profile, 500, seed=7)
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in raw.schema]
    # the same seed gives the same rows whatever the partitioning
    b = gen.generate_raw_orders(spark, profile, 500, seed=7).repartition(5)
    assert _rows(a) == _rows(b)
    # a prefix of a larger run: row content depends only on the row id
    bigger = gen.generate_orders(spark, profile, 800, seed=7)
    first = gen.generate_orders(spark, profile, 500, seed=7)
    assert _rows(first) == _rows(bigger.where(F.col("ingest_seq") <= 500))


def test_generated_orders_stay_in_profiled_domains(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_orders")
    out = plans.gen_orders(spark, small_dir)
    for column in ("category", "payment_method"):
        seen = {r[0] for r in out.select(column).distinct().collect()}
        known = {r[0] for r in raw.select(column).distinct().collect()}
        assert seen <= known
    assert out.where(F.col("quantity") <= 0).count() == 0


def test_inject_defects_rates_and_copies(spark):
    clean = spark.range(20_000).select(
        F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"),
        F.lit("c").alias("customer_id"),
        F.lit(10.0).alias("unit_price"),
    )
    dirty = gen.inject_defects(clean, "k", seed=3, null_rate=0.05, negate_rate=0.02, copy_rate=0.01)
    stats = dirty.agg(
        F.count("*").alias("n"),
        F.countDistinct("k").alias("keys"),
        F.sum(F.col("customer_id").isNull().cast("int")).alias("nulls"),
        F.sum((F.col("unit_price") < 0).cast("int")).alias("neg"),
    ).first()
    assert stats["keys"] == 20_000
    copies = stats["n"] - 20_000
    assert 100 < copies < 300
    # every appended copy is an exact duplicate of its original
    assert dirty.distinct().count() == 20_000
    assert 0.8 * 1000 < stats["nulls"] < 1.2 * 1000 + copies
    assert 0.7 * 400 < stats["neg"] < 1.3 * 400 + copies


def test_products_keep_brands_within_their_category(spark, small_dir):
    source = read_table(spark, small_dir, "dim_products")
    out = plans.gen_products(spark, small_dir)
    assert out.count() == source.count()
    assert out.select("product_id").distinct().count() == out.count()
    pairs = source.select("category", "brand").distinct()
    assert out.select("category", "brand").join(pairs, ["category", "brand"], "left_anti").count() == 0


def test_inventory_keys_come_from_the_dimensions(spark, small_dir):
    products = read_table(spark, small_dir, "dim_products")
    suppliers = read_table(spark, small_dir, "dim_suppliers")
    out = gen.generate_inventory(spark, products, suppliers, 4000, seed=11)
    assert out.count() == 4000
    assert out.join(products.select("product_id").distinct(), "product_id", "left_anti").count() == 0
    assert out.join(suppliers.select("supplier_id"), "supplier_id", "left_anti").count() == 0
    # uniform draws: every supplier appears, none far above its fair share
    n_sup = suppliers.select("supplier_id").distinct().count()
    per = [r["count"] for r in out.groupBy("supplier_id").count().collect()]
    assert len(per) == n_sup
    assert max(per) < 3 * 4000 / n_sup
