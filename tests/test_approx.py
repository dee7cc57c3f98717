"""Approximate queries stay within their stated bounds of the exact answers.

The exact answers come from DuckDB over the same files; the enriched-order
statement is the one the exact queries are tested with.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storewise.plans import approx as plans
from storewise.plans.orders import ORDERS_ENRICH_SQL
from tests.oracle import duck

REVENUE = f"SELECT * FROM ({ORDERS_ENRICH_SQL}) WHERE is_revenue"


@pytest.fixture(params=["mid_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_within_five_percent(spark, root):
    got = {r.order_month: r for r in plans.approx_distinct_customers_monthly(spark, root).collect()}
    exact = duck(
        root,
        f"SELECT order_month, count(*) AS n, count(DISTINCT customer_id) AS d FROM ({REVENUE}) "
        "WHERE order_month <> 'NaT' GROUP BY order_month",
    )
    assert set(got) == set(exact.order_month)
    for month, n, d in exact.itertuples(index=False):
        assert got[month].revenue_orders == n
        assert abs(got[month].approx_customers - d) <= 0.05 * d


def test_quantiles_within_one_percent_of_rank(spark, root):
    got = plans.approx_order_value_quantiles(spark, root).collect()
    values = duck(root, f"SELECT category, total_amount FROM ({REVENUE}) WHERE total_amount IS NOT NULL")
    by_cat = {c: sorted(g.total_amount) for c, g in values.groupby("category", dropna=False)}
    assert len(got) == len(by_cat)
    for row in got:
        key = row.category if row.category is not None else next(k for k in by_cat if not isinstance(k, str))
        vals = by_cat[key]
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            at_most = sum(1 for x in vals if x <= v)
            at_least = sum(1 for x in vals if x >= v)
            assert at_most >= (q - 0.01) * n
            assert at_least >= (1 - q - 0.01) * n


def test_top_products_report_frequent_names_only(spark, root):
    got = {r.product_name: r.approx_orders for r in plans.approx_top_products(spark, root).collect()}
    exact = duck(root, f"SELECT product_name, count(*) AS c FROM ({REVENUE}) GROUP BY product_name")
    n = int(exact.c.sum())
    counts = dict(zip(exact.product_name, exact.c))
    for name, c in counts.items():
        if c >= 0.002 * n:
            assert name in got
    for name, est in got.items():
        assert counts[name] >= 0.0005 * n
        assert abs(est - counts[name]) <= 0.0005 * n


def test_column_profile_exact_nulls_estimated_distinct(spark, root):
    got = {r.column_name: r for r in plans.approx_column_profile(spark, root).collect()}
    from storewise.plans.revenue import DQ_COLUMN_PROFILE_SQL

    exact = duck(root, DQ_COLUMN_PROFILE_SQL)
    assert set(got) == set(exact.column_name)
    for row in exact.itertuples(index=False):
        mine = got[row.column_name]
        assert mine.rows == row.rows
        assert mine.null_count == row.null_count
        assert abs(mine.approx_distinct - row.distinct_count) <= 0.05 * row.distinct_count


def test_stratified_sample_is_a_bounded_reproducible_subset(spark, root):
    sample = plans.sample_orders_stratified(spark, root)
    rows = sample.collect()
    again = plans.sample_orders_stratified(spark, root).repartition(7).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    ids = [r.order_id for r in rows]
    assert len(ids) == len(set(ids))
    enriched = duck(root, ORDERS_ENRICH_SQL)
    assert set(ids) <= set(enriched.order_id)
    assert sample.columns == list(enriched.columns)
    sizes = enriched.groupby("category", dropna=False).size()
    picked = sample.groupBy("category").count().collect()
    picked = {r["category"]: r["count"] for r in picked}
    for cat, n in sizes.items():
        k = picked.get(None if not isinstance(cat, str) else cat, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_stratified_sample_rows_are_unchanged(spark, small_dir):
    from storewise.plans.orders import orders_enrich

    sample = plans.sample_orders_stratified(spark, small_dir, fraction=0.2)
    full = orders_enrich(spark, small_dir)
    assert sample.exceptAll(full).count() == 0
    other_seed = plans.sample_orders_stratified(spark, small_dir, fraction=0.2, seed=1)
    assert other_seed.select("order_id").exceptAll(sample.select("order_id")).count() > 0
    assert sample.where(F.col("order_id").isNull()).count() == 0
