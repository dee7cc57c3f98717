"""Profile of the feed's columns and report of repeated orders, on rows made up for the test."""

from __future__ import annotations

import datetime

from storewise.operators import revenue


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_columns_are_profiled_apart(spark):
    nan = float("nan")
    rows = [("a", 1.0, 1), ("A", nan, 1), ("", 0.0, None), ("a", -0.0, 2), (None, None, 3)]
    table = spark.createDataFrame(rows, "name string, price double, n long")
    found = revenue.column_profile(table)
    assert [tuple(r) for r in found.collect()] == [("name", 5, 1, 3, 1), ("price", 5, 2, 2, 0), ("n", 5, 1, 3, 0)]
    assert [tuple(r) for r in revenue.column_profile(table.limit(0)).collect()] == [(c, 0, 0, 0, 0) for c in table.columns]
    # Copying each row once per column would multiply what a task holds.
    assert "Expand" not in _plan(found)


def test_repeated_orders(spark):
    nan, day = float("nan"), datetime.datetime(2024, 1, 1)
    content = ("2024-01-01", "c", "toys", "bear", nan, 1, "card", None, "Bern")
    other = (*content[:-2], "pending", None)
    later = day + datetime.timedelta(days=1)
    rows = [("once", *content, day, 1), ("copied", *content, day, 2), ("copied", *content, day, 2), ("resent", *content, day, 3), ("resent", *content, later, 4)]
    rows += [("changed", *content, day, 5), ("changed", *other, later, 6), ("changed", *other, later, 6), (None, *content, day, 7), (None, *content, later, 8)]
    kinds = ["string"] * 5 + ["double", "long"] + ["string"] * 3
    layout = ", ".join(f"{c} {k}" for c, k in zip(revenue.BUSINESS_COLUMNS, kinds, strict=True))
    raw = spark.createDataFrame(rows, f"{layout}, ingested_at timestamp_ntz, ingest_seq long")
    report = revenue.duplicate_orders_report(raw)
    assert {tuple(r) for r in report.collect()} == {
        ("copied", 2, 1, 1, False, day, day),
        ("resent", 2, 2, 0, False, day, later),
        ("changed", 3, 2, 1, True, day, later),
        (None, 2, 2, 0, False, day, later),
    }
