"""Audited publishing, product recommendations and the streamed quality monitor."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storewise.catalog import job_dir
from storewise.operators import publish, recommend
from storewise.operators.inventory import stock_below_cost
from storewise.plans import forecast, jobs
from tests.oracle import spark_rows


def _set(spark, values, passes=True):
    tables = {name: spark.createDataFrame([(v,) for v in values], "v int") for name in ("left", "right")}
    return publish.TableSet("pair", tables, lambda t: t["left"].agg(F.lit(passes).alias("passed")), lambda rate: rate == 1)


def _published(spark, folder):
    return [sorted(r.v for r in t.collect()) for t in publish.read_published(spark, folder, "left", "right")]


def test_readers_only_see_whole_sets_that_passed(spark, scratch):
    folder = os.path.join(scratch, "pair")
    with pytest.raises(ValueError):
        publish.read_published(spark, folder, "left")
    rows = publish.audit_and_publish(spark, _set(spark, [1, 2]), folder)
    assert rows == [(n, "pair", 2, 1, 1, 1.0, True) for n in ("left", "right")]
    assert _published(spark, folder) == [[1, 2]] * 2
    # A set that fails its audit, and a run that stops once its tables are written.
    assert not publish.audit_and_publish(spark, _set(spark, [3], passes=False), folder)[0][-1]
    publish.stage(spark, _set(spark, [4]).tables, folder)
    assert _published(spark, folder) == [[1, 2]] * 2
    publish.audit_and_publish(spark, _set(spark, [5]), folder)
    version = publish.published_version(spark, folder)
    publish.audit_and_publish(spark, _set(spark, [5]), folder)
    assert _published(spark, folder) == [[5]] * 2
    assert publish.published_version(spark, folder) == version


def test_nightly_job_publishes_cleaned_orders(spark, odd_dir):
    first = spark_rows(jobs.audited_publish_job(spark, odd_dir))
    assert first == spark_rows(jobs.audited_publish_job(spark, odd_dir))
    assert [r[0] for r in first] == ["cleaned_orders", "dim_products", "dim_suppliers", "fact_inventory"]
    for name, set_name, n_rows, checks, passed, rate, published in first:
        folder = os.path.join(job_dir(spark, "published", odd_dir), set_name)
        assert published == (rate > 0.8 if set_name == "orders" else rate == 1) and rate == pytest.approx(passed / checks, abs=1e-5)
        if published:
            assert publish.read_published(spark, folder, name)[0].count() == n_rows
        else:
            assert publish.published_version(spark, folder) is None


def _orders(spark, bought):
    return spark.createDataFrame([(c, p, True) for c, p in bought], "customer_id string, product_name string, is_revenue boolean")


def test_customers_get_what_similar_ones_bought(spark):
    # Two tastes made up for the test: each customer buys most products of one kind.
    bought = [(f"{kind}{c}", f"{kind}-{p}") for kind in "ab" for c in range(30) for p in range(20) if (c + 3 * p) % 5]
    found = recommend.recommend_products(_orders(spark, bought), k=3).collect()
    assert len(found) == 60 * 3
    assert sum(r.customer_id[0] == r.product_name[0] for r in found) >= 0.95 * len(found)
    assert not {(r.customer_id, r.product_name) for r in found} & set(bought)


def test_recommendations_are_complete(spark, odd_dir):
    # One customer made up for the test has bought all but two products.
    bought = [("all", f"p{i}") for i in range(8)] + [("one", "p9"), ("two", "p8"), (None, "p1")]
    found = recommend.recommend_products(_orders(spark, bought)).collect()
    assert {r.product_name for r in found if r.customer_id == "all"} == {"p8", "p9"}
    assert recommend.recommend_products(_orders(spark, [])).collect() == []

    enriched = forecast._enriched(spark, odd_dir).where("is_revenue")
    known = {(r.customer_id, r.product_name) for r in enriched.select("customer_id", "product_name").distinct().collect()}
    rows = forecast.product_recommendations(spark, odd_dir).collect()
    lists: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.position)):
        lists.setdefault(r.customer_id, []).append(r)
    assert set(lists) == {c for c, _ in known}
    for customer, mine in lists.items():
        assert [r.position for r in mine] == [1, 2, 3, 4, 5]
        assert len({r.product_name for r in mine}) == 5 and not {(customer, r.product_name) for r in mine} & known
        assert all(a.score >= b.score for a, b in zip(mine, mine[1:], strict=False))


def test_ranked_recommendations_are_not_shuffled(spark, capsys):
    # Tastes made up for the test; no table of it is small enough to be broadcast unasked.
    bought = [(f"c{c}", f"p{p}") for c in range(12) for p in range(12) if (c + p) % 3]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recommend.recommend_products(_orders(spark, bought), k=3).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    ranked = capsys.readouterr().out.split("Union")[1].split("FileScan")[0]
    assert "Exchange hashpartitioning" not in ranked


def test_prices_count_from_their_own_day(spark):
    at = datetime.datetime
    products = [("p", 10.0, at(2025, 7, 2, 23)), ("p", 5.0, at(2025, 7, 4, 1)), ("p", 50.0, at(2025, 7, 4)), ("p", float("nan"), at(2025, 7, 6))]
    days = [("2025-07-01", 3), ("2025-07-02", 3), ("2025-07-03", 0), ("2025-07-04", 2), ("2025-07-05", 1), ("2025-07-06", 9), ("bad", 9)]
    facts = spark.createDataFrame([(d, "p", None, n, 1, 1, 12.0) for d, n in days], "snapshot_date string, product_id string, supplier_id string, stock_quantity long, reorder_point long, lead_time_days long, unit_cost double")
    found = stock_below_cost(facts, spark.createDataFrame(products, "product_id string, base_price double, updated_at timestamp_ntz")).collect()
    assert [tuple(r) for r in found] == [("p", None, 3, datetime.date(2025, 7, 2), datetime.date(2025, 7, 5), 14.0)]
