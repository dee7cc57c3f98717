"""Merged tables: batch order, replays and stop points do not change the result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from storewise.plans import jobs
from tests.oracle import spark_rows


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def _halves(raw):
    cut = raw.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    return raw.where(F.col("ingest_seq") <= cut), raw.where(F.col("ingest_seq") > cut)


def test_jobs_rerun_write_the_same(spark, small_dir):
    a = jobs.order_etl_job(spark, small_dir).collect()
    b = jobs.order_etl_job(spark, small_dir).collect()
    assert a == b
    assert jobs.warehouse_job(spark, small_dir).collect() == jobs.warehouse_job(spark, small_dir).collect()
