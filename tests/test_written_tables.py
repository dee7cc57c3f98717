"""Tables that queries write beside their results, and deliveries whose layout or content has changed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storewise.catalog import job_dir, read_table
from storewise.operators import revenue
from storewise.operators import orders as ops
from storewise.operators.sizing import spread_by_key
from storewise.plans import orders, quality, warehouse
from tests.oracle import shuffles, spark_rows


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_cleaning_writes_unreadable_dates(spark, odd_dir):
    orders.orders_clean(spark, odd_dir)
    written = spark.read.parquet(os.path.join(job_dir(spark, "orders_clean", odd_dir), "quarantined_orders"))
    _same(written, ops.quarantine_orders(read_table(spark, odd_dir, "raw_orders")).where(F.col("reason") == ops.BAD_DATE))


def test_rejected_orders_take_one_shuffle(spark, odd_dir):
    assert shuffles(ops.quarantine_orders(read_table(spark, odd_dir, "raw_orders"))) == 1


def test_order_job_spreads_a_large_feed(spark, odd_dir, monkeypatch):
    raw = read_table(spark, odd_dir, "raw_orders")
    want = ops.judge_orders(raw)
    monkeypatch.setattr(ops, "spread_by_key", lambda df, key: spread_by_key(df, key, rows_per_task=100))
    spread = ops.judge_orders(raw)
    # Asked first, since a plan that has run is shown twice.
    assert shuffles(spread) == 1
    assert spread.rdd.getNumPartitions() == -(-raw.count() // 100) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    _same(spread, want)


def test_every_snapshot_is_written_once(spark, odd_dir):
    first = warehouse.inventory_quarantine(spark, odd_dir)
    warehouse.inventory_quarantine(spark, odd_dir)
    out_dir = job_dir(spark, "inventory_quarantine", odd_dir)
    valid, failing = (spark.read.parquet(os.path.join(out_dir, name)) for name in ("fact_inventory", "quarantined_inventory"))
    _same(failing, first)
    _same(valid.unionByName(failing.drop("reason")), read_table(spark, odd_dir, "fact_inventory"))


def test_checks_see_the_columns_that_a_table_has(spark, small_dir, scratch):
    # A supplier extract made up for the test: one expected column dropped, another added.
    suppliers = read_table(spark, small_dir, "dim_suppliers").drop("reliability_score").withColumn("contact_email", F.lit("x"))
    suppliers.write.parquet(os.path.join(scratch, "dim_suppliers.parquet"))
    found = quality.dq_schema(spark, scratch).first()
    assert (found.passed, found.records_failed, found.details) == (False, 1, "missing columns: ['reliability_score']")
    with pytest.raises(ValueError, match="reliability_score"):
        read_table(spark, scratch, "dim_suppliers")


def test_equal_category_shifts_name_the_first(spark):
    # Shares of 2/3 and 1/3, then a half each: both move by a sixth.
    rows = [("2025-01", "A")] * 2 + [("2025-01", "B")] + [("2025-02", "A"), ("2025-02", "B")]
    found = revenue.category_drift(spark.createDataFrame(rows, "order_month string, category string")).collect()
    assert [(r.order_month, r.top_mover) for r in found] == [("2025-02", "A")]
    assert found[0].tv_distance == pytest.approx(1 / 6)


@pytest.mark.parametrize(
    "query,key",
    [
        (warehouse.category_inventory, lambda r: (-r.total_stock, r.category)),
        (orders.category_summary, lambda r: (-r.total_revenue, r.category)),
        (orders.city_summary, lambda r: (-r.total_revenue, r.shipping_city)),
        (orders.monthly_revenue, lambda r: r.order_month),
        (orders.payment_summary, lambda r: (-r.order_count, r.payment_method)),
        (warehouse.low_stock_alerts, lambda r: r.stock_quantity),
    ],
)
def test_sorted_results(spark, small_dir, query, key):
    rows = query(spark, small_dir).collect()
    keys = [key(r) for r in rows]
    assert len(keys) > 1 and keys == sorted(keys)
