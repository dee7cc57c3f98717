"""Forecasts against brute-force recomputation; models against held-out data."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storewise.catalog import read_table
from storewise.operators import forecast, models
from storewise.plans import forecast as plans
from storewise.plans.orders import orders_enrich


def _holt(xs, a, b):
    level = xs[0]
    trend = xs[1] - xs[0] if len(xs) > 1 else 0.0
    for x in xs[1:]:
        new_level = a * x + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        level = new_level
    return level, trend


def test_monthly_forecast_matches_plain_recursion(spark, odd_dir):
    enriched = orders_enrich(spark, odd_dir)
    series = forecast.monthly_category_series(enriched).toPandas()
    got = plans.monthly_revenue_forecast(spark, odd_dir).toPandas()
    assert set(got.horizon) == {1, 2, 3}
    for cat, group in series.groupby("category"):
        group = group.sort_values("order_month")
        level, trend = _holt(list(group.revenue), 0.5, 0.3)
        last = datetime.date.fromisoformat(group.order_month.iloc[-1] + "-01")
        mine = got[got.category == cat].sort_values("horizon")
        for h, row in zip((1, 2, 3), mine.itertuples()):
            month = (last.month - 1 + h) % 12 + 1
            year = last.year + (last.month - 1 + h) // 12
            assert row.forecast_month == f"{year:04d}-{month:02d}"
            assert math.isclose(row.forecast_revenue, max(level + h * trend, 0.0), rel_tol=1e-9, abs_tol=1e-6)
            assert row.history_months == len(group)


def test_series_fills_every_month_with_zero(spark, small_dir):
    series = forecast.monthly_category_series(orders_enrich(spark, small_dir)).toPandas()
    for _, group in series.groupby("category"):
        months = sorted(group.order_month)
        first = datetime.date.fromisoformat(months[0] + "-01")
        expected = []
        y, m = first.year, first.month
        while len(expected) < len(months):
            expected.append(f"{y:04d}-{m:02d}")
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        assert months == expected
        assert (group.revenue >= 0).all()


def test_stock_demand_forecast_matches_pandas(spark, small_dir):
    facts = read_table(spark, small_dir, "fact_inventory")
    from storewise.operators.warehouse import pair_days

    days = pair_days(facts).select("product_id", "supplier_id", "snapshot_day", "stock_quantity").toPandas()
    got = plans.stock_demand_forecast(spark, small_dir).toPandas().set_index(["product_id", "supplier_id"])
    assert len(got) == len(days.groupby(["product_id", "supplier_id"]))
    for (p, s), g in days.groupby(["product_id", "supplier_id"]):
        g = g.sort_values("snapshot_day")
        uses = []
        prev_day, prev_stock = None, None
        for day, stock in zip(g.snapshot_day, g.stock_quantity):
            if prev_day is not None and day - prev_day == datetime.timedelta(days=1):
                uses.append(float(max(prev_stock - stock, 0)))
            prev_day, prev_stock = day, stock
        row = got.loc[(p, s)]
        if not uses:
            assert pd.isna(row.forecast_daily_use)
            continue
        smooth = uses[0]
        for u in uses[1:]:
            smooth = 0.2 * u + 0.8 * smooth
        assert math.isclose(row.forecast_daily_use, smooth, rel_tol=1e-9, abs_tol=1e-9)
        assert row.use_days == len(uses)
        assert row.latest_stock == g.stock_quantity.iloc[-1]


def test_segments_are_nearest_centres_and_reproducible(spark, small_dir):
    enriched = orders_enrich(spark, small_dir)
    segments, model = models.customer_segments(enriched, k=4, seed=7)
    again, _ = models.customer_segments(enriched.repartition(3), k=4, seed=7)
    a = segments.toPandas().sort_values("customer_id").reset_index(drop=True)
    b = again.toPandas().sort_values("customer_id").reset_index(drop=True)
    assert (a.segment.values == b.segment.values).all()
    assert a.customer_id.is_unique
    assert set(a.segment) == {0, 1, 2, 3}
    scaled = model.transform(models.with_log_rfm(models.customer_rfm(enriched))).select(
        "customer_id", "features", "_cluster"
    ).toPandas()
    centres = np.array(model.stages[-1].clusterCenters())
    for feat, cluster in zip(scaled.features, scaled._cluster):
        d = ((centres - feat.toArray()) ** 2).sum(axis=1)
        assert d[cluster] <= d.min() + 1e-9
    # labels run from lowest to highest mean spend
    spend = a.groupby("segment").monetary.median()
    assert spend.loc[0] <= spend.loc[3]


def test_return_risk_learns_a_planted_signal(spark):
    # made-up orders: category A mostly fails, category B mostly completes
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        cat = "A" if i % 2 else "B"
        failed = rng.random() < (0.85 if cat == "A" else 0.1)
        rows.append(
            (
                f"o{i}",
                cat,
                float(rng.uniform(5, 50)),
                int(rng.integers(1, 4)),
                "card",
                "Springfield",
                ("returned" if failed else "completed"),
            )
        )
    enriched = spark.createDataFrame(
        rows, "order_id string, category string, unit_price double, quantity long, payment_method string, "
        "shipping_city string, status string"
    )
    fitted = models.return_risk(enriched, held_out=0.25, seed=5)
    held = fitted.scored.where(F.col("split") == "held_out").select(
        F.col("returned_or_cancelled").cast("double").alias("label"), F.col("return_risk").alias("rawPrediction")
    )
    assert 800 < held.count() < 1200
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)
    assert auc > 0.85
    by_cat = {r.category: r.m for r in fitted.scored.groupBy("category").agg(F.avg("return_risk").alias("m")).collect()}
    assert by_cat["A"] > 0.7 and by_cat["B"] < 0.25


def test_return_risk_is_calibrated_on_held_out_orders(spark, small_dir):
    scored = plans.return_risk_model(spark, small_dir)
    enriched = orders_enrich(spark, small_dir)
    assert scored.count() == enriched.count()
    held = scored.where((F.col("split") == "held_out") & F.col("returned_or_cancelled").isNotNull())
    stats = held.agg(
        F.avg(F.col("returned_or_cancelled").cast("double")).alias("rate"),
        F.avg("return_risk").alias("risk"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats.n > 100
    assert abs(stats.rate - stats.risk) < 4 * math.sqrt(stats.rate * (1 - stats.rate) / stats.n) + 0.02
    assert scored.where((F.col("return_risk") < 0) | (F.col("return_risk") > 1)).count() == 0


def test_reorder_plan_sums_due_pairs_per_supplier(spark, odd_dir):
    from storewise.operators.warehouse import latest_inventory_position

    facts = read_table(spark, odd_dir, "fact_inventory")
    fc = forecast.stock_demand_forecast(facts).toPandas()
    cost = latest_inventory_position(facts).select("product_id", "supplier_id", "unit_cost").toPandas()
    pairs = fc.merge(cost, on=["product_id", "supplier_id"], how="left")
    horizon = pd.to_timedelta(7, unit="D")
    due = pairs[
        pairs.reorder_now.fillna(False).astype(bool)
        | (pd.to_datetime(pairs.reorder_by) < pd.to_datetime(pairs.latest_date) + horizon).fillna(False)
    ].copy()
    fallback = (due.reorder_point - due.latest_stock).clip(lower=0)
    due["units"] = due.suggested_units.where(due.suggested_units.notna(), fallback)
    due["line_cost"] = due.units * due.unit_cost
    got = plans.reorder_plan(spark, odd_dir).toPandas().set_index("supplier_id")
    assert len(got) == due.supplier_id.nunique(dropna=False)
    for sup, g in due.groupby("supplier_id", dropna=False):
        row = got.loc[sup]
        assert row.n_pairs == len(g)
        assert row.units == int(g.units.fillna(0).sum())
        assert math.isclose(row.cost, round(float(g.line_cost.fillna(0).sum()), 2), abs_tol=0.011)
    names = read_table(spark, odd_dir, "dim_suppliers").toPandas().groupby("supplier_id").name.nunique()
    for sup, n in names.items():
        if sup in got.index and n > 1:
            assert len(got.loc[sup, "names"]) == n
