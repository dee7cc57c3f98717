"""Whole jobs: they write tables under the session's shared folder and return a small result.

Output folders are ``<spark.checkpoint.dir>/storewise/<job>/...``. The order
and warehouse jobs replace their outputs on a rerun, so a rerun on the same
input writes the same tables. The merge jobs append to tables that they
keep across runs and derive the current state when read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.catalog import job_dir, materialize, read_table, write_table
from storewise.functions.expressions import money_sum
from storewise.operators import changes, merge, publish
from storewise.operators import orders as ops
from storewise.operators import quality as dq
from storewise.operators import warehouse as wh
from storewise.plans import orders as order_sql
from storewise.plans import warehouse as warehouse_sql

#: Ingestion days that the incremental order job writes at once; a failure costs no more than these.
DAYS_PER_COMMIT = 120

ORDER_SUMMARIES = {
    "monthly_revenue": ops.monthly_revenue,
    "category_summary": ops.category_summary,
    "city_summary": ops.city_summary,
    "payment_summary": ops.payment_summary,
}


def run_order_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean and enrich the feed, write the enriched orders, the quarantine and four summaries.

    The feed is shuffled once, to judge every row, and the summaries read the
    written enriched table. Returns one row of run statistics computed
    from the written tables in a single aggregation.
    """
    enriched_path = os.path.join(out_dir, "enriched_orders")
    quarantine_path = os.path.join(out_dir, "quarantined_orders")
    judged = materialize(ops.judge_orders(raw), "judged-orders")
    write_table(ops.enrich_orders(ops.repair_values(judged.where("reason IS NULL").drop("reason"))), enriched_path)
    write_table(judged.where("reason IS NOT NULL"), quarantine_path)
    enriched = spark.read.parquet(enriched_path)
    for name, summarize in ORDER_SUMMARIES.items():
        write_table(summarize(enriched).coalesce(1), os.path.join(out_dir, name))

    def tagged(path: str, tag: str, measure=None, flag=None):
        df = spark.read.parquet(path)
        return df.select(
            F.lit(tag).alias("_t"),
            (measure if measure is not None else F.lit(None).cast("double")).alias("_v"),
            (flag if flag is not None else F.lit(True)).alias("_f"),
        )

    parts = (
        raw.select(F.lit("raw").alias("_t"), F.lit(None).cast("double").alias("_v"), F.lit(True).alias("_f"))
        .unionByName(tagged(enriched_path, "cleaned"))
        .unionByName(tagged(quarantine_path, "quarantine", flag=F.col("reason") == ops.BAD_DATE))
        .unionByName(tagged(os.path.join(out_dir, "monthly_revenue"), "months", measure=F.col("revenue")))
        .unionByName(tagged(os.path.join(out_dir, "category_summary"), "categories"))
        .unionByName(tagged(os.path.join(out_dir, "city_summary"), "cities"))
    )
    t = F.col("_t")
    stats = parts.agg(
        F.count_if(t == "raw").alias("raw_rows"),
        F.count_if(t == "cleaned").alias("cleaned_rows"),
        F.count_if((t == "quarantine") & F.col("_f")).alias("quarantined_rows"),
        F.count_if(t == "months").alias("revenue_months"),
        F.count_if(t == "categories").alias("categories"),
        F.count_if(t == "cities").alias("cities"),
        F.coalesce(money_sum(F.when(t == "months", F.col("_v"))), F.lit(0.0)).alias("total_revenue"),
    )
    return stats.select(
        "raw_rows",
        "cleaned_rows",
        "quarantined_rows",
        (F.col("raw_rows") - F.col("cleaned_rows")).alias("removed_rows"),
        "revenue_months",
        "categories",
        "cities",
        F.col("total_revenue").cast("double").alias("total_revenue"),
    )


def order_etl_job(spark: SparkSession, root: str) -> DataFrame:
    """The order job over ``<root>/raw_orders.parquet``, writing under the shared folder."""
    return run_order_job(spark, read_table(spark, root, "raw_orders"), job_dir(spark, "order_etl", root))


def run_warehouse_job(spark: SparkSession, star: wh.StarSchema, out_dir: str) -> DataFrame:
    """Write the star schema (dimensions first), then the three standard queries over it.

    Returns the profile row of the written schema.
    """
    for name in ("dim_products", "dim_suppliers", "fact_inventory"):
        write_table(getattr(star, name), os.path.join(out_dir, name))
    written = wh.StarSchema(
        dim_products=spark.read.parquet(os.path.join(out_dir, "dim_products")),
        dim_suppliers=spark.read.parquet(os.path.join(out_dir, "dim_suppliers")),
        fact_inventory=spark.read.parquet(os.path.join(out_dir, "fact_inventory")),
    )
    write_table(wh.low_stock_alerts(written.fact_inventory, written.dim_products), os.path.join(out_dir, "low_stock_alerts"))
    write_table(
        wh.category_inventory(written.fact_inventory, written.dim_products).coalesce(1),
        os.path.join(out_dir, "category_inventory"),
    )
    write_table(
        wh.supplier_reliability(written.fact_inventory, written.dim_suppliers).coalesce(1),
        os.path.join(out_dir, "supplier_reliability"),
    )
    return wh.warehouse_profile(written)


def warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse job over the three star-schema tables, writing under the shared folder."""
    star = wh.StarSchema(
        dim_products=read_table(spark, root, "dim_products"),
        dim_suppliers=read_table(spark, root, "dim_suppliers"),
        fact_inventory=read_table(spark, root, "fact_inventory"),
    )
    return run_warehouse_job(spark, star, job_dir(spark, "warehouse", root))


PUBLISHED_COLUMNS = (
    "table_name string, set_name string, n_rows long, checks long, passed_checks long, pass_rate double, published boolean"
)


def table_sets(raw: DataFrame, star: wh.StarSchema) -> list[publish.TableSet]:
    """The two sets that readers get: cleaned orders and the star schema, each with its audit.

    Orders may fail a check now and then; the star schema must pass all of its own.
    """
    return [
        publish.TableSet(
            "orders",
            {"cleaned_orders": ops.enriched_orders(raw)},
            lambda t: dq.order_suite(t["cleaned_orders"], "cleaned_orders"),
            lambda pass_rate: pass_rate > 0.8,
        ),
        publish.TableSet("warehouse", vars(star), lambda t: dq.warehouse_suite(t["dim_products"], t["dim_suppliers"], t["fact_inventory"]), lambda pass_rate: pass_rate == 1),
    ]


def audited_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage cleaned orders and the star schema, audit them, and publish each set that passes.

    Readers get the published tables with :func:`storewise.operators.publish.read_published`.
    """
    star = wh.StarSchema(*(read_table(spark, root, name) for name in ("dim_products", "dim_suppliers", "fact_inventory")))
    out_dir = job_dir(spark, "published", root)
    rows = []
    for table_set in table_sets(read_table(spark, root, "raw_orders"), star):
        rows += publish.audit_and_publish(spark, table_set, os.path.join(out_dir, table_set.name))
    return spark.createDataFrame(rows, PUBLISHED_COLUMNS)


def orders_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into its lasting current-orders table, then clean and enrich the current state."""
    table_dir = os.path.join(job_dir(spark, "orders_upsert", root), "orders_current")
    merge.upsert_orders(spark, table_dir, read_table(spark, root, "raw_orders"))
    return merge.merged_orders(merge.current_orders(spark, table_dir))


def orders_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily changes of the current orders, one folder per day, for systems that keep a copy.

    A rerun replaces the table, so no change is there twice.
    """
    path = os.path.join(job_dir(spark, "orders_change_feed", root), "order_changes")
    found = changes.order_changes(read_table(spark, root, "raw_orders"))
    write_table(found.hint("rebalance", "change_date"), path, ["change_date"])
    return spark.read.schema(found.schema).parquet(path).select(found.columns)


def products_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the product extract into its lasting history table and return all versions."""
    table_dir = os.path.join(job_dir(spark, "products_history", root), "product_history")
    merge.append_product_versions(spark, table_dir, read_table(spark, root, "dim_products"))
    return merge.product_history(spark, table_dir)


def order_etl_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Take the days that the lasting order table lacks, committing some at a time.

    After a failure or stop, the next call goes on with the first day that was not committed.
    """
    raw = read_table(spark, root, "raw_orders")
    table_dir = os.path.join(job_dir(spark, "orders_incremental", root), "orders_by_batch")
    # Fewer days than that are the last ones.
    while merge.run_incremental_orders(spark, raw, table_dir, max_batches=DAYS_PER_COMMIT) == DAYS_PER_COMMIT:
        pass
    return merge.incremental_enriched(spark, table_dir)


# --- DuckDB statements of the same results ---------------------------------

ORDER_ETL_JOB_SQL = (
    "WITH"
    + order_sql.ENRICHED_ORDERS_SQL
    + f""",
bad_dates AS (
  SELECT * FROM first_records
  WHERE customer_id IS NOT NULL AND quantity > 0
    AND order_date IS NOT NULL AND order_date <> '' AND NOT {order_sql.valid_date_sql('order_date')}
)
SELECT (SELECT count(*) FROM raw_orders) AS raw_rows,
       (SELECT count(*) FROM enriched_orders) AS cleaned_rows,
       (SELECT count(*) FROM bad_dates) AS quarantined_rows,
       (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM enriched_orders) AS removed_rows,
       (SELECT count(DISTINCT order_month) FROM revenue_orders) AS revenue_months,
       (SELECT count(DISTINCT category) FROM revenue_orders) AS categories,
       (SELECT count(DISTINCT shipping_city) FROM revenue_orders) AS cities,
       (SELECT {order_sql.money_sum_sql('total_amount')} FROM revenue_orders) AS total_revenue"""
)

WAREHOUSE_JOB_SQL = warehouse_sql.WAREHOUSE_PROFILE_SQL

ORDER_ETL_INCREMENTAL_SQL = order_sql.ORDERS_ENRICH_SQL

# The newest record of each order replaces the first one; the cleaning and
# enrichment steps are the same statements.
ORDERS_UPSERT_MERGE_SQL = order_sql.ORDERS_ENRICH_SQL.replace(
    "ORDER BY ingested_at, ingest_seq", "ORDER BY ingested_at DESC, ingest_seq DESC"
)

PRODUCTS_SCD2_MERGE_SQL = """
WITH versions AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, updated_at) AS _rn FROM dim_products)
  WHERE _rn = 1
)
SELECT product_id, product_name, category, brand, base_price, weight_kg, is_active, created_date,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) IS NULL AS is_current
FROM versions"""
