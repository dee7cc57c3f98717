"""Quality jobs against counts taken one by one, and the result tables that they write."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storewise.catalog import job_dir, read_stored
from storewise.plans import quality
from tests.oracle import spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_rules_match_single_counts(spark, small_dir):
    rules = read_stored(spark, small_dir, "dq_rules").collect()
    result = quality.dq_rules_suite(spark, small_dir)
    found = {r.rule_id: r for r in result.collect()}
    assert found.keys() == {r.rule_id for r in rules}
    counted = 0
    for rule in rules:
        row, table = found[rule.rule_id], read_stored(spark, small_dir, rule.table_name)
        assert (row.suite, row.table_name) == (rule.suite, rule.table_name)
        if rule.check_type != "schema" and rule.column_name not in table.columns:
            assert (row.passed, row.records_failed, row.details) == (False, 0, "column not found")
            continue
        value = F.col(rule.column_name) if rule.column_name else None
        if rule.check_type == "uniqueness":
            failed = table.count() - table.where(value.isNotNull()).select(value).distinct().count()
        elif rule.check_type == "value_range":
            below = value < rule.min_val if rule.min_val is not None else F.lit(False)
            above = value > rule.max_val if rule.max_val is not None else F.lit(False)
            failed = table.where((below | above) & ~F.isnan(value.cast("double"))).count()
        elif rule.check_type == "referential_integrity":
            known = read_stored(spark, small_dir, rule.ref_table).select(F.col(rule.ref_column).alias(rule.column_name))
            failed = table.join(known.distinct(), rule.column_name, "left_anti").count()
        else:
            continue
        counted += 1
        assert (row.records_checked, row.records_failed) == (table.count(), failed), row.check_name
    assert counted
    written = spark.read.parquet(os.path.join(job_dir(spark, "rules_suite", small_dir), "check_results"))
    assert _sorted(written) == _sorted(result)


def test_audit_holds_the_suites_and_their_totals(spark, small_dir):
    audit = quality.quality_audit_job(spark, small_dir)
    for report, suite in (("raw_orders", quality.dq_order_suite), ("warehouse", quality.dq_warehouse_suite)):
        own = suite(spark, small_dir)
        assert _sorted(audit.where(F.col("report") == report).select(own.columns)) == _sorted(own)
    rows = audit.collect()
    assert {r.report for r in rows} == {"raw_orders", "cleaned_orders", "warehouse"}
    again = quality.quality_audit_job(spark, small_dir)
    assert sorted(map(repr, rows)) == sorted(map(repr, again.collect()))
    for total in quality.dq_report_totals(spark, small_dir).collect():
        own = [r.passed for r in rows if r.report == total.report]
        assert (len(own), sum(own)) == (total.total_checks, total.passed_checks)
