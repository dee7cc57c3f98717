"""Every query that has a DuckDB statement returns the same rows as DuckDB.

Queries are found by convention: a function ``name`` in a plans module with a
``NAME_SQL`` constant beside it. Both engines read the same Parquet files.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import storewise.plans
from tests.oracle import assert_same


def _paired_queries():
    pairs = []
    for info in pkgutil.iter_modules(storewise.plans.__path__):
        mod = importlib.import_module(f"storewise.plans.{info.name}")
        for attr in dir(mod):
            sql = getattr(mod, f"{attr.upper()}_SQL", None)
            fn = getattr(mod, attr)
            if callable(fn) and isinstance(sql, str) and attr.islower():
                pairs.append(pytest.param(fn, sql, id=f"{info.name}.{attr}"))
    return pairs


PAIRS = _paired_queries()


def test_every_plan_module_pairs_queries():
    assert len(PAIRS) >= 30


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_small_scale(spark, small_dir, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)
