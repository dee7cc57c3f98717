"""Time-series smoothing and forecasts: monthly category revenue and daily stock use.

Series are first reduced to one value per key and period (a month per
category, a day per product and supplier pair), so every recursion below
runs over a calendar, never over raw rows: its length is bounded by the
number of periods, whatever the table size or a key's share of it. The
recursions are ``aggregate`` higher-order functions over ordered arrays,
evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions.expressions import money_sum
from storewise.operators.orders import revenue_orders
from storewise.operators.warehouse import pair_days

PAIR = ["product_id", "supplier_id"]

# Weight of the newest month in exponential smoothing of revenue.
REVENUE_SMOOTHING = 0.3


def _first_day(month: Column) -> Column:
    return F.to_date(F.concat(month, F.lit("-01")))


def monthly_category_series(enriched: DataFrame) -> DataFrame:
    """Revenue per category and calendar month, from its first to its last month with revenue.

    Months inside that span without revenue carry 0.
    """
    rev = revenue_orders(enriched).where(F.col("order_month") != "NaT")
    monthly = rev.groupBy("category", "order_month").agg(money_sum("total_amount").alias("revenue"))
    calendar = (
        monthly.groupBy("category")
        .agg(F.min("order_month").alias("_lo"), F.max("order_month").alias("_hi"))
        .select(
            "category",
            F.explode(F.sequence(_first_day(F.col("_lo")), _first_day(F.col("_hi")), F.expr("INTERVAL 1 MONTH"))).alias(
                "_m"
            ),
        )
        .select("category", F.date_format("_m", "yyyy-MM").alias("order_month"))
    )
    return calendar.join(monthly, ["category", "order_month"], "left").select(
        "category", "order_month", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def _smooth(values: Column, weight: float) -> Column:
    """Exponential smoothing of an array: starts at the first value, then w·x + (1−w)·previous."""
    keep = 1.0 - weight
    return F.aggregate(
        F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(1))),
        values[0],
        lambda acc, x: F.lit(weight) * x + F.lit(keep) * acc,
    )


def revenue_exp_smoothing(enriched: DataFrame, weight: float = REVENUE_SMOOTHING) -> DataFrame:
    """Per category and month: revenue, its exponential smoothing, and the one-month-ahead forecast.

    The smoothed value of a month folds the category's revenue up to that
    month; a window collects that prefix, so each category is one window
    partition of at most its number of months.
    """
    series = monthly_category_series(enriched)
    upto = Window.partitionBy("category").orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    smoothed = series.withColumn("smoothed", _smooth(F.collect_list("revenue").over(upto), weight))
    return smoothed.select(
        "category", "order_month", "revenue", "smoothed", F.col("smoothed").alias("forecast_next")
    ).orderBy("category", "order_month")


def holt_forecast(
    series: DataFrame,
    key: str,
    period: str,
    value: str,
    level_weight: float,
    trend_weight: float,
) -> DataFrame:
    """Holt's linear-trend method per ``key`` over an ordered ``period``: final level and trend.

    The level starts at the first value and the trend at the first change;
    each later value x updates level ← a·x + (1−a)(level + trend) and
    trend ← b(level' − level) + (1−b)·trend.
    """
    a, b = level_weight, trend_weight
    hist = series.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(period).alias("p"), F.col(value).alias("x")))).alias("_h"),
    )
    x = F.col("_h.x")
    start = F.struct(
        x[0].alias("level"),
        F.when(F.size(x) > 1, x[1] - x[0]).otherwise(F.lit(0.0)).alias("trend"),
    )

    def step(acc: Column, v: Column) -> Column:
        level = F.lit(a) * v + F.lit(1.0 - a) * (acc["level"] + acc["trend"])
        trend = F.lit(b) * (level - acc["level"]) + F.lit(1.0 - b) * acc["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    fitted = F.aggregate(F.slice(x, 2, F.greatest(F.size(x) - 1, F.lit(1))), start, step)
    return hist.select(
        key,
        F.element_at(F.col("_h.p"), -1).alias("last_period"),
        F.size("_h").alias("periods"),
        fitted["level"].alias("level"),
        fitted["trend"].alias("trend"),
    )


def monthly_revenue_forecast(
    enriched: DataFrame, horizon: int = 3, level_weight: float = 0.5, trend_weight: float = 0.3
) -> DataFrame:
    """Revenue forecast per category for the ``horizon`` months after its last month with revenue.

    Holt's linear trend over the zero-filled monthly series; a forecast
    never goes below zero.
    """
    fit = holt_forecast(
        monthly_category_series(enriched), "category", "order_month", "revenue", level_weight, trend_weight
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return steps.select(
        "category",
        F.date_format(F.add_months(_first_day(F.col("last_period")), F.col("horizon")), "yyyy-MM").alias("forecast_month"),
        "horizon",
        F.greatest(F.col("level") + F.col("horizon") * F.col("trend"), F.lit(0.0)).alias("forecast_revenue"),
        F.col("periods").alias("history_months"),
    ).orderBy("category", "horizon")


def daily_use(days: DataFrame) -> DataFrame:
    """Stock used per pair and day of :func:`pair_days`: the drop from the previous calendar day, never negative.

    Only days whose previous day has a snapshot count; a rise is a restock
    and counts as no use.
    """
    by_day = Window.partitionBy(*PAIR).orderBy("snapshot_day")
    d = days.withColumns(
        {
            "_prev_day": F.lag("snapshot_day").over(by_day),
            "_prev_stock": F.lag("stock_quantity").over(by_day),
        }
    )
    return d.where(F.col("_prev_day") == F.date_sub("snapshot_day", 1)).select(
        *PAIR, "snapshot_day", F.greatest(F.col("_prev_stock") - F.col("stock_quantity"), F.lit(0)).cast("double").alias("use")
    )


def stock_demand_forecast(
    facts: DataFrame, weight: float = 0.2, cover_days: int = 14
) -> DataFrame:
    """Forecast daily use per pair and the date by which to reorder.

    The forecast is the exponential smoothing (newest day weighted
    ``weight``) of the pair's daily use. From the latest snapshot, the stock
    lasts ``latest_stock / forecast`` days; an order placed ``lead_time_days``
    before that arrives in time, so that date is the reorder date. The
    suggested quantity covers the lead time and ``cover_days`` more at the
    forecast rate. Pairs without any measurable use get no forecast.
    """
    return _pair_demand(facts, weight, cover_days).drop("unit_cost")


#: Stock that lasts longer than this gets no reorder date.
REORDER_HORIZON_DAYS = 3_650


def _pair_demand(facts: DataFrame, weight: float, cover_days: int) -> DataFrame:
    days = pair_days(facts)
    latest = days.groupBy(*PAIR).agg(
        F.max("snapshot_day").alias("latest_date"),
        F.max_by("stock_quantity", "snapshot_day").alias("latest_stock"),
        F.max_by("reorder_point", "snapshot_day").alias("reorder_point"),
        F.max_by("lead_time_days", "snapshot_day").alias("lead_time_days"),
        F.max_by("unit_cost", "snapshot_day").alias("unit_cost"),
    )
    uses = daily_use(days).groupBy(*PAIR).agg(
        F.sort_array(F.collect_list(F.struct("snapshot_day", "use"))).alias("_u")
    )
    forecast = uses.select(*PAIR, _smooth(F.col("_u.use"), weight).alias("forecast_daily_use"), F.size("_u").alias("use_days"))
    joined = latest.join(forecast, PAIR, "left")
    rate = F.col("forecast_daily_use")
    lasts = F.when(rate > 0, F.col("latest_stock") / rate)
    # Stock that hardly moves has no reorder date.
    days_left = F.when(lasts <= REORDER_HORIZON_DAYS, F.floor(lasts) - F.col("lead_time_days"))
    reorder_date = F.date_add(F.col("latest_date"), days_left.cast("int"))
    return joined.select(
        *PAIR,
        "latest_date",
        "latest_stock",
        "reorder_point",
        "lead_time_days",
        F.coalesce("use_days", F.lit(0)).alias("use_days"),
        "forecast_daily_use",
        lasts.alias("days_of_stock"),
        reorder_date.alias("reorder_by"),
        (F.coalesce(reorder_date <= F.col("latest_date"), F.lit(False)) | (F.col("latest_stock") < F.col("reorder_point"))).alias(
            "reorder_now"
        ),
        F.when(rate > 0, F.ceil(rate * (F.col("lead_time_days") + cover_days))).cast("long").alias("suggested_units"),
        "unit_cost",
    )


def reorder_plan(
    facts: DataFrame, suppliers: DataFrame, horizon_days: int = 7, weight: float = 0.2, cover_days: int = 14
) -> DataFrame:
    """Purchase suggestions per supplier: what to order within ``horizon_days`` and its cost.

    A pair is due when :func:`stock_demand_forecast` says reorder now or its
    reorder date falls before the latest snapshot plus ``horizon_days``. Its
    units are the forecast's suggestion; a pair below its reorder point with
    no measurable use orders back up to that point. Units are priced at the
    pair's unit cost on its latest day. Pairs are reduced per supplier id
    before the dimension is joined; an id registered more than once lists
    all its names, so its cost is counted once.
    """
    plan = _pair_demand(facts, weight, cover_days)
    due = F.col("reorder_now") | (F.col("reorder_by") < F.date_add(F.col("latest_date"), horizon_days))
    units = F.coalesce(
        F.col("suggested_units"), F.greatest(F.col("reorder_point") - F.col("latest_stock"), F.lit(0)).cast("long")
    )
    lines = plan.where(due).select(
        "supplier_id", "reorder_by", units.alias("units"), (units * F.col("unit_cost")).alias("line_cost")
    )
    per_supplier = lines.groupBy("supplier_id").agg(
        F.count("*").alias("n_pairs"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        money_sum("line_cost").alias("cost"),
        F.min("reorder_by").alias("earliest_reorder_by"),
    )
    names = suppliers.groupBy("supplier_id").agg(F.sort_array(F.collect_set("name")).alias("names"))
    return per_supplier.join(names, "supplier_id", "left").select(
        "supplier_id", "names", "n_pairs", "units", "cost", "earliest_reorder_by"
    )
