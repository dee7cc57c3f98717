"""The change feed replayed against the merged orders, and the revenue outlook against later outcomes."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from storewise.catalog import read_table
from storewise.operators.changes import order_changes
from storewise.operators.orders import enriched_orders, newest_records
from storewise.operators.outlook import revenue_outlook, settled_orders
from storewise.plans.reconcile import OUTLOOK_AS_OF, REVENUE_BY_FATE_SQL
from tests.oracle import assert_same

# Made-up records of one order: rejected ones have no customer.
STEPS = [
    (1, "c", 1, "insert"),
    (2, "c", 1, None),
    (3, "c", 2, "update"),
    (4, None, 2, "delete"),
    (5, None, 3, None),
    (6, "c", 2, "insert"),
    (8, "d", 2, "update"),
]


def record(order: str, day: int, hour: int, customer: str | None, quantity: int) -> tuple:
    at = datetime.datetime(2025, 3, day, hour)
    return order, "2025-03-01", customer, "Drones", "x", 2.5, quantity, "card", "completed", "Town", at, day * 100 + hour


def replay(changes, until=None) -> dict:
    held: dict = {}
    for row in sorted(changes, key=lambda r: r.change_date):
        if until and row.change_date > until:
            break
        assert (row.order_id in held) == (row.change_type != "insert")
        if row.change_type == "delete":
            del held[row.order_id]
        else:
            assert held.get(row.order_id) != row[3:]
            held[row.order_id] = row[3:]
    return held


def test_each_kind_of_change(spark, small_dir):
    schema = read_table(spark, small_dir, "raw_orders").schema
    rows = [record("a", day, 5, customer, quantity) for day, customer, quantity, _ in STEPS]
    # A change that is taken back within the day, and an order that is never valid.
    rows += [record("a", 7, 1, None, 9), record("a", 7, 2, "c", 2), record("b", 1, 1, None, 1)]
    found = order_changes(spark.createDataFrame([*rows, rows[0]], schema)).collect()
    assert sorted((r.change_date.day, r.change_type) for r in found) == [(day, kind) for day, *_, kind in STEPS if kind]
    assert all(r.customer_id is None and r.is_revenue is None for r in found if r.change_type == "delete")


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_outlook_matches_later_outcomes(spark, request, tables):
    root = request.getfixturevalue(tables)
    enriched, outcomes = enriched_orders(read_table(spark, root, "raw_orders")), read_table(spark, root, "order_outcomes")
    found = revenue_outlook(enriched, outcomes, OUTLOOK_AS_OF)
    assert_same(found.drop("expected_lost_orders", "expected_loss"), root, REVENUE_BY_FATE_SQL)
    rows = found.collect()
    assert all(0 <= r.expected_lost_orders <= r.open_orders and 0 <= r.expected_loss <= r.open_revenue + 1e-6 for r in rows)
    known = enriched.where(F.col("ingested_at") < F.lit(OUTLOOK_AS_OF))
    settled = settled_orders(known, outcomes, OUTLOOK_AS_OF)
    if settled.where("fate <> 'open'").count() >= 1000:
        in_the_end = settled_orders(known, outcomes, datetime.datetime(2030, 1, 1))
        lost = in_the_end.where("fate = 'lost'").count() - settled.where("fate = 'lost'").count()
        assert abs(sum(r.expected_lost_orders for r in rows) - lost) <= 0.1 * lost + 4 * math.sqrt(lost) + 4
