"""Rules held as rows: their results, the values behind failures, drafted rules, and report lines."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import Row

from storewise.catalog import read_stored, read_table
from storewise.operators import quality as dq
from storewise.operators import rules
from storewise.operators.spelling import spelling_map
from storewise.plans import approx, quality, revenue
from storewise.schemas import CHECK_RESULT, DQ_RULES


def _rule(**fields) -> Row:
    return Row(**(dict.fromkeys(DQ_RULES.names) | {"suite": "s", "table_name": "t"} | fields))


@pytest.fixture()
def prices(spark):
    rows = [("a", 1.0, 5), ("a", -2.0, 5), ("a", float("nan"), None), (None, -2.0, 5), (None, None, 7), ("A", 0.0, 2**40)]
    return spark.createDataFrame(rows, "name string, price double, code long")


def test_failing_values_are_listed_with_their_records(spark, prices):
    parent = spark.createDataFrame([("a",)], "name string")
    found = rules.failing_values(
        spark,
        [
            _rule(rule_id=1, check_type="completeness", column_name="price", threshold=0.1),
            _rule(rule_id=2, check_type="uniqueness", column_name="name"),
            _rule(rule_id=3, check_type="value_range", column_name="price", min_val=0.0),
            _rule(rule_id=4, check_type="referential_integrity", column_name="name", ref_table="p", ref_column="name"),
            _rule(rule_id=5, check_type="uniqueness", column_name="code"),
            _rule(rule_id=6, check_type="uniqueness", column_name="absent"),
            _rule(rule_id=7, check_type="referential_integrity", column_name="name", ref_table="p", ref_column="absent"),
            _rule(rule_id=8, check_type="schema", expected_columns=["x"]),
        ],
        {"t": prices, "p": parent},
    )
    assert {(r.rule_id, r.text_value, r.number_value): r.records_failed for r in found.collect()} == {
        (1, None, None): 2,
        (2, "a", None): 2,
        (2, None, None): 2,
        (3, None, -2.0): 2,
        (4, None, None): 2,
        (4, "A", None): 1,
        (5, None, 5.0): 2,
        (5, None, None): 1,
    }


def test_failing_values_add_up_to_the_suite(spark, odd_dir):
    totals: Counter = Counter()
    found = quality.dq_failing_values(spark, odd_dir).collect()
    for r in found:
        totals[r.rule_id] += r.records_failed
    assert len({(r.rule_id, r.text_value, r.number_value) for r in found}) == len(found)
    kinds = {r.rule_id: r.check_type for r in read_stored(spark, odd_dir, "dq_rules").collect()}
    suite = {r.rule_id: r.records_failed for r in quality.dq_rules_suite(spark, odd_dir).collect() if kinds[r.rule_id] not in ("schema", "freshness")}
    assert sum(suite.values()) and {k: totals[k] for k in suite} == suite


def test_unusual_rule_tables(spark, prices):
    assert rules.run_rules(spark, [], {}).collect() == []
    assert rules.failing_values(spark, [], {}).collect() == []
    large = _rule(rule_id=2**40, check_type="referential_integrity", column_name="name")
    found = rules.run_rules(spark, [large], {"t": prices}).first()
    assert (found.rule_id, found.passed, found.details) == (2**40, False, "column not found")


def test_drafted_rules_hold_on_accepted_data(spark, odd_dir):
    drafted = quality.dq_draft_rules(spark, odd_dir).collect()
    tables = quality.accepted_tables(spark, odd_dir)
    assert all(r.passed for r in rules.run_rules(spark, drafted, tables).collect())
    keys = {(r.table_name, r.check_type, r.column_name) for r in drafted}
    assert len(keys) == len(drafted) == len({r.rule_id for r in drafted})
    assert {("cleaned_orders", "uniqueness", "order_id"), ("fact_inventory", "referential_integrity", "supplier_id")} <= keys
    # No rule that holds is left out: a column of distinct values has its uniqueness rule, and no other has one.
    for name, table in tables.items():
        n = table.count()
        distinct = {c for c in table.columns if table.select(c).where(table[c].isNotNull()).distinct().count() == n}
        assert distinct == {c for t, kind, c in keys if (t, kind) == (name, "uniqueness")}


def test_drafting_skips_what_fails(spark, prices):
    found = {(r.check_type, r.column_name): r for r in rules.draft_rules(spark, {"t": prices}, {}).collect()}
    assert set(found) == {("schema", None), ("value_range", "price"), ("value_range", "code")}
    assert (found["value_range", "price"].min_val, found["value_range", "price"].max_val) == (-2.0, 1.0)


@pytest.mark.parametrize("failed,checked", [(0, 5), (2, 25), (1, 2), (5, 5), (1, 3), (684, 10_000), (1, 800), (3, 800)])
def test_report_lines_print_any_rate(spark, failed, checked):
    result = [(1, "c", "t", False, checked, failed, failed / checked, "d")]
    layout = "check_seq int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHECK_RESULT.fields)
    line = dq.report_lines(spark.createDataFrame(result, layout)).first().line
    assert line == f"[FAIL] c on 't': {failed}/{checked} failed ({failed / checked * 100:.2f}%) — d"


def test_repaired_spellings_leave_nothing_to_report(spark, odd_dir):
    # Odd spellings made up for the test: Unicode spaces outside, accents, inner space, ties.
    rows = [("Zürich",)] * 2 + [("ZÜRICH ",), (" zürich",), ("Zurich",), ("a  b",), ("a b",), ("x",), ("X",), ("",), (" ",), (None,)]
    table = spark.createDataFrame(rows, "city string")
    found = {r.spelling: (r.preferred, r.n_rows) for r in spelling_map(table).collect()}
    assert found == {
        "Zürich": ("Zürich", 2), "ZÜRICH ": ("Zürich", 1), " zürich": ("Zürich", 1),
        "x": ("X", 1), "X": ("X", 1), "": ("", 1), " ": ("", 1),
    }
    raw = read_table(spark, odd_dir, "raw_orders")
    repairs = quality.value_spelling_map(spark, odd_dir).collect()
    assert repairs
    for column in {r.column_name for r in repairs}:
        raw = raw.replace({r.spelling: r.preferred for r in repairs if r.column_name == column}, subset=[column])
    assert spelling_map(raw).isEmpty()


def test_profiles_see_added_columns(spark, small_dir, scratch):
    read_table(spark, small_dir, "raw_orders").selectExpr("*", "1 AS added").write.parquet(os.path.join(scratch, "raw_orders.parquet"))
    for profile in (revenue.dq_column_profile, approx.approx_column_profile):
        assert "added" in {r.column_name for r in profile(spark, scratch).collect()}
