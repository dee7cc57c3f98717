"""Revenue, customer and feed-health analytics over the order tables.

Every function takes the enriched orders (or the raw feed) as a DataFrame and
returns a lazy DataFrame. Heavy work is always an aggregation with map-side
partial aggregation first, so a hot key such as one reseller account or one
big category ships one partial row per task, never its rows. Windows run only
on aggregated results (a handful of rows per group), and daily series are
bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from storewise.catalog import materialize
from storewise.functions.expressions import MONEY, iso_date, mean_money, money_sum, nan_to_null, safe_ratio
from storewise.operators.orders import revenue_orders
from storewise.operators.sizing import broadcast_if_small

PAYMENT_METHODS = ("card", "bank_transfer", "wallet", "pay_later", "gift_card", "cash_on_delivery")
STATUS_WORDS = ("completed", "returned", "cancelled", "pending")
MICROS_PER_DAY = 86_400_000_000


def _ratio_or_null(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator != 0, numerator / denominator)


def weekday_revenue_profile(enriched: DataFrame) -> DataFrame:
    """Revenue orders and revenue per (category, ISO weekday), with the weekday's share."""
    rev = revenue_orders(enriched).where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
    per_day = rev.groupBy("category", (F.weekday("order_date") + 1).cast("int").alias("weekday")).agg(
        F.count("*").alias("n_orders"), money_sum("total_amount").alias("revenue")
    )
    category_total = F.sum("revenue").over(Window.partitionBy("category"))
    return per_day.withColumn("share", _ratio_or_null(F.col("revenue"), category_total))


def top_products_per_category(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the most revenue per category.

    ``row_number() <= n`` lets Spark keep only the best ``n`` rows of each
    category in every task before the shuffle.
    """
    per_name = (
        revenue_orders(enriched)
        .groupBy("category", "product_name")
        .agg(F.count("*").alias("orders"), money_sum("total_amount").alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc_nulls_first("product_name"))
    ranked = per_name.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select("category", F.col("position").cast("int"), "product_name", "orders", "revenue")


def in_ranges(df: DataFrame, order: Sequence[Column], job: str) -> DataFrame:
    """``df`` written in sorted ranges of about equal size; ``_range`` numbers them in that order."""
    return materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), job)


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, quantiles: Sequence[tuple[str, str]]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value with at least ``q*n`` values at or below it.

    Distinct values are counted and dealt into sorted ranges. Each range runs
    its own count on from the total of the ranges before it, so a large group
    spreads over many tasks. ``quantiles`` pairs an output name with the
    quantile as decimal text (``"0.5"``), so that ``q*n`` is exact.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_k"))
    counted = in_ranges(counted, [F.col(group), F.col(value)], "value-counts")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = counted.groupBy(group, "_range").agg(F.sum("_k").alias("_in"))
    before = per_range.select(
        F.col(group).alias("_g"),
        F.col("_range").alias("_r"),
        F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_in").over(Window.partitionBy(group)).alias("_n"),
    )
    w = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.join(before, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r")))
    running = running.withColumn("_cum", F.sum("_k").over(w) + F.col("_before"))
    picks = []
    for name, q in quantiles:
        need = F.ceil(F.lit(q).cast("decimal(10,6)") * F.col("_n").cast("decimal(20,0)"))
        picks.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name))
    return running.groupBy(group).agg(
        F.first("_n").alias("n"), F.min(value).alias("min_value"), *picks, F.max(value).alias("max_value")
    )


def order_value_percentiles(enriched: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of revenue order value per category."""
    stats = nearest_rank_percentiles(
        revenue_orders(enriched), "category", "total_amount", [("p50", "0.5"), ("p90", "0.9"), ("p99", "0.99")]
    )
    return stats.select("category", "n", "min_value", "p50", "p90", "p99", "max_value")


def order_value_outliers(enriched: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Orders more than ``sigmas`` population standard deviations from their category mean.

    The per-category statistics are one row per category; they are joined
    back by broadcast after a size check, so the orders are never shuffled by
    category (which would put a whole category in one task).
    """
    valued = enriched.where(F.col("total_amount").isNotNull())
    stats = valued.groupBy(F.col("category").alias("_stats_category")).agg(
        F.avg("total_amount").alias("category_mean"), F.stddev_pop("total_amount").alias("category_sd")
    )
    small = broadcast_if_small(stats)
    joined = valued.join(small, F.col("category").eqNullSafe(F.col("_stats_category")), "inner")
    dev = F.col("total_amount") - F.col("category_mean")
    return joined.where((F.col("category_sd") > 0) & (F.abs(dev) > F.lit(sigmas) * F.col("category_sd"))).select(
        "order_id",
        "category",
        "total_amount",
        "category_mean",
        "category_sd",
        (dev / F.col("category_sd")).alias("z"),
    )


def late_arrivals_report(raw: DataFrame, late_days: int = 2) -> DataFrame:
    """Per ingestion day: rows delivered, rows with a valid order date, late rows, worst lateness."""
    placed = iso_date("order_date").cast("timestamp_ntz")
    lateness = F.floor(F.timestamp_diff("MICROSECOND", placed, F.col("ingested_at")) / F.lit(MICROS_PER_DAY))
    return (
        raw.select(F.to_date("ingested_at").alias("ingest_day"), lateness.cast("int").alias("_late"))
        .groupBy("ingest_day")
        .agg(
            F.count("*").alias("delivered_rows"),
            F.count("_late").alias("dated_rows"),
            F.count_if(F.col("_late") >= late_days).alias("late_rows"),
            F.max("_late").alias("max_lateness_days"),
        )
    )


BUSINESS_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "category",
    "product_name",
    "unit_price",
    "quantity",
    "payment_method",
    "status",
    "shipping_city",
)


def duplicate_orders_report(raw: DataFrame) -> DataFrame:
    """Order ids delivered more than once: records, verbatim copies, and whether contents differ.

    Contents are compared only for these ids, so most of the feed is never grouped by content.
    """
    per_id = raw.groupBy("order_id").agg(
        F.count("*").alias("delivered_rows"),
        F.count_distinct("ingest_seq").alias("distinct_records"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    repeated = materialize(per_id.where(F.col("delivered_rows") > 1), "repeated-orders")
    same_id = F.col("order_id").eqNullSafe(F.col("_id"))
    contents = raw.select(*BUSINESS_COLUMNS).join(repeated.select(F.col("order_id").alias("_id")), same_id, "left_semi").distinct()
    versions = contents.groupBy(F.col("order_id").alias("_id")).agg((F.count("*") > 1).alias("differing"))
    return repeated.join(versions, same_id).select(
        "order_id",
        "delivered_rows",
        "distinct_records",
        (F.col("delivered_rows") - F.col("distinct_records")).alias("verbatim_copies"),
        "differing",
        "first_ingested_at",
        "last_ingested_at",
    )


def order_status_transitions(raw: DataFrame) -> DataFrame:
    """(first status, newest status) pairs of orders re-sent at least once.

    One aggregation per order id: the first and newest records are the min
    and max of (ingested_at, ingest_seq, status) structs, and verbatim copies
    change neither.
    """
    record = F.struct("ingested_at", "ingest_seq", "status")
    per_order = raw.groupBy("order_id").agg(
        F.count_distinct("ingest_seq").alias("_records"),
        F.min(record).alias("_first"),
        F.max(record).alias("_last"),
    )
    return (
        per_order.where(F.col("_records") >= 2)
        .groupBy(F.col("_first.status").alias("from_status"), F.col("_last.status").alias("to_status"))
        .agg(F.count("*").alias("n_orders"), F.sum("_records").alias("n_records"))
        .orderBy(F.desc("n_orders"), F.asc_nulls_first("from_status"), F.asc_nulls_first("to_status"))
    )


def revenue_month_category_rollup(enriched: DataFrame) -> DataFrame:
    """Revenue per (month, category), per month and overall, from one rollup aggregation."""
    grouped = revenue_orders(enriched).rollup("order_month", "category").agg(
        F.grouping_id("order_month", "category").alias("_gid"),
        F.count("*").alias("orders"),
        money_sum("total_amount").alias("revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("month_category")).when(F.col("_gid") == 1, F.lit("month")).otherwise(F.lit("all"))
    )
    return grouped.select(level.alias("level"), "order_month", "category", "orders", "revenue")


def _monthly_category_revenue(enriched: DataFrame) -> DataFrame:
    return (
        revenue_orders(enriched)
        .where(F.col("order_month") != "NaT")
        .groupBy("order_month", "category")
        .agg(money_sum("total_amount").alias("revenue"))
    )


def category_month_rank(enriched: DataFrame) -> DataFrame:
    """Rank (ties share, gaps follow) and share of each category's revenue within its month."""
    monthly = _monthly_category_revenue(enriched)
    in_month = Window.partitionBy("order_month")
    return monthly.select(
        "order_month",
        "category",
        "revenue",
        F.rank().over(in_month.orderBy(F.desc("revenue"))).cast("int").alias("rank"),
        _ratio_or_null(F.col("revenue"), F.sum("revenue").over(in_month)).alias("share"),
    )


def revenue_mom_growth(enriched: DataFrame) -> DataFrame:
    """Revenue per category and month with the previous calendar month's revenue and the growth."""
    monthly = _monthly_category_revenue(enriched).withColumn(
        "_month", F.to_date(F.concat("order_month", F.lit("-01")))
    )
    w = Window.partitionBy("category").orderBy("_month")
    prev = F.when(F.lag("_month").over(w) == F.add_months("_month", -1), F.lag("revenue").over(w))
    return monthly.withColumn("prev_revenue", prev).select(
        "category",
        "order_month",
        "revenue",
        "prev_revenue",
        _ratio_or_null(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth"),
    )


def _calendar(days: DataFrame, day: str) -> DataFrame:
    """Every calendar day from the first to the last value of ``day``, one column ``day``."""
    bounds = days.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("day"))


def daily_revenue_running(enriched: DataFrame) -> DataFrame:
    """Daily revenue over the whole date range, month-to-date total and trailing seven-day mean.

    The daily series has one row per calendar day, so its windows are small
    whatever the order volume.
    """
    daily = (
        revenue_orders(enriched)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("day"))
        .agg(F.sum(F.col("total_amount").cast("decimal(18,2)")).alias("_cents"))
    )
    series = _calendar(daily, "day").join(daily, "day", "left").withColumn(
        "_cents", F.coalesce("_cents", F.lit(0).cast("decimal(18,2)"))
    )
    month = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return series.select(
        "day",
        F.col("_cents").cast("double").alias("revenue"),
        F.sum("_cents").over(month).cast("double").alias("month_to_date"),
        (F.sum("_cents").over(trailing).cast("double") / 7.0).alias("trailing_7d_avg"),
    )


def customer_lifetime_value(enriched: DataFrame) -> DataFrame:
    """Per customer id (exact text): orders, revenue orders, revenue, mean order value, first and last order."""
    rev = F.col("is_revenue")
    amount = F.when(rev, F.col("total_amount"))
    return enriched.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(rev).alias("revenue_orders"),
        money_sum(amount).alias("revenue"),
        mean_money(amount).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_customers(lifetime: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with most revenue (ties by id); a top-k that never sorts all customers."""
    top = lifetime.orderBy(F.desc("revenue"), F.asc_nulls_first("customer_id")).limit(n)
    w = Window.orderBy(F.desc("revenue"), F.asc_nulls_first("customer_id"))
    return top.select("customer_id", "revenue", "revenue_orders", F.row_number().over(w).cast("int").alias("position"))


def customer_cohort_retention(enriched: DataFrame) -> DataFrame:
    """Cohorts by month of first revenue order, and the share of each cohort buying in later months.

    Orders are reduced to distinct (customer, month) pairs first, so a
    customer with a huge number of orders contributes one row per month.
    """
    active = (
        revenue_orders(enriched)
        .where(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    paired = active.join(cohorts, active["customer_id"].eqNullSafe(cohorts["customer_id"]))
    offset = F.months_between("month", "cohort").cast("int")
    counts = paired.groupBy("cohort", offset.alias("month_offset")).agg(F.count("*").alias("active_customers"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def return_cancel_rates(enriched: DataFrame) -> DataFrame:
    """Status mix per category with return and cancel rates; statuses compare as exact text."""
    status = F.col("status")
    known = F.coalesce(status.isin(*STATUS_WORDS), F.lit(False))
    counts = enriched.groupBy("category").agg(
        F.count("*").alias("orders"),
        *[F.count_if(status == w).alias(w) for w in STATUS_WORDS],
        F.count_if(~known).alias("other"),
    )
    return counts.select(
        "category",
        "orders",
        *STATUS_WORDS,
        "other",
        safe_ratio(F.col("returned"), F.col("orders")).alias("return_rate"),
        safe_ratio(F.col("cancelled"), F.col("orders")).alias("cancel_rate"),
    )


def city_category_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue per (city, category) and the category's share of the city's revenue."""
    per_pair = (
        revenue_orders(enriched)
        .where(F.col("shipping_city").isNotNull())
        .groupBy("shipping_city", "category")
        .agg(F.count("*").alias("orders"), money_sum("total_amount").alias("revenue"))
    )
    city_total = F.sum("revenue").over(Window.partitionBy("shipping_city"))
    return per_pair.withColumn("city_share", _ratio_or_null(F.col("revenue"), city_total))


def payment_mix_by_city(enriched: DataFrame, methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Revenue orders per city, one count column per payment method plus ``other`` and ``total``."""
    method = F.col("payment_method")
    known = F.coalesce(method.isin(*methods), F.lit(False))
    return (
        revenue_orders(enriched)
        .where(F.col("shipping_city").isNotNull())
        .groupBy("shipping_city")
        .agg(
            *[F.count_if(method == m).alias(m) for m in methods],
            F.count_if(~known).alias("other"),
            F.count("*").alias("total"),
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Exact profile of every column: rows, nulls (NaN counts as null), distinct, empty.

    Each column is counted by value on its own, so a task holds the values of one column at a time.
    """
    profiles = []
    for field in df.schema.fields:
        c = F.col(field.name)
        value = nan_to_null(c) if isinstance(field.dataType, (DoubleType, FloatType)) else c
        values = df.select(value.alias("value")).groupBy("value").agg(F.count("*").alias("n"))
        empty = F.col("value") == "" if isinstance(field.dataType, StringType) else F.lit(False)

        def rows(which: Column) -> Column:
            return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0).cast("long"))

        profiles.append(
            values.agg(
                F.lit(field.name).alias("column_name"),
                rows(F.lit(True)).alias("rows"),
                rows(F.col("value").isNull()).alias("null_count"),
                F.count("value").alias("distinct_count"),
                rows(empty).alias("empty_count"),
            )
        )
    return reduce(DataFrame.unionAll, profiles)


def daily_volume_anomaly(raw: DataFrame, days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Rows ingested per calendar day against the mean and deviation of the previous ``days`` days."""
    daily = raw.groupBy(F.to_date("ingested_at").alias("day")).agg(F.count("*").alias("rows"))
    series = _calendar(daily, "day").join(daily, "day", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    w = Window.orderBy("day")
    prior = w.rowsBetween(-days, -1)
    full = F.row_number().over(w) > days
    mean = F.when(full, F.avg("rows").over(prior))
    sd = F.when(full, F.stddev_pop("rows").over(prior))
    out = series.select("day", F.col("rows").cast("long"), mean.alias("mean_28"), sd.alias("sd_28"))
    anomaly = F.coalesce(F.abs(F.col("rows") - F.col("mean_28")) > F.lit(sigmas) * F.col("sd_28"), F.lit(False))
    return out.withColumn("is_anomaly", anomaly)


def category_drift(enriched: DataFrame) -> DataFrame:
    """Total-variation distance between each month's category mix and the previous month's."""
    month = F.to_date(F.concat("order_month", F.lit("-01"))).alias("month")
    counts = enriched.where(F.col("order_month") != "NaT").groupBy(month, "category").agg(F.count("*").alias("k"))
    counts = materialize(counts, "monthly-categories")
    totals = counts.groupBy("month").agg(F.sum("k").alias("total"))
    # Months whose previous calendar month also has rows.
    pairs = totals.join(totals.select(F.add_months("month", 1).alias("month"), F.col("total").alias("prev_total")), "month")
    prev = counts.select(F.add_months("month", 1).alias("month"), "category", F.col("k").alias("prev_k"))
    both = counts.join(prev, ["month", "category"], "full_outer").join(pairs, "month").fillna(0, ["k", "prev_k"])
    change = F.abs(F.col("k") / F.col("total") - F.col("prev_k") / F.col("prev_total"))
    # The same difference over the months' common denominator, where equal changes are exactly equal.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    exact = F.abs(whole("k") * whole("prev_total") - whole("prev_k") * whole("total"))
    per_month = both.groupBy("month").agg(
        (F.sum(change) / 2.0).alias("tv_distance"),
        F.min(F.struct((-exact).alias("_neg"), F.col("category"))).alias("_top"),
    )
    return per_month.select(
        F.date_format("month", "yyyy-MM").alias("order_month"),
        F.date_format(F.add_months("month", -1), "yyyy-MM").alias("prev_month"),
        "tv_distance",
        F.col("_top.category").alias("top_mover"),
    )


def product_abc_classes(enriched: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Class A, B or C for every product name by its place in cumulative revenue, to set stocking effort.

    A name is in class A while the names before it bring less than
    ``a_percent`` of all revenue, in B while they bring less than
    ``b_percent``. Names are ranked within sorted ranges, and each range runs
    on from those before it, so no task holds them all.
    """
    revenue = F.coalesce(F.sum(F.col("total_amount").cast(MONEY)), F.lit(0)).cast("decimal(28,2)")
    names = revenue_orders(enriched).groupBy("product_name").agg(revenue.alias("_revenue"))
    order = [F.desc("_revenue"), F.asc_nulls_first("product_name")]
    ranged = in_ranges(names, order, "product-revenue")
    # One row per range.
    per_range = ranged.groupBy("_range").agg(F.count("*").alias("_names"), F.sum("_revenue").alias("_in"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = per_range.select(
        "_range",
        F.coalesce(F.sum("_names").over(earlier), F.lit(0)).alias("_names_before"),
        F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_revenue_before"),
        F.sum("_in").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    own = F.coalesce(F.sum("_revenue").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = ranged.join(before, "_range").select(
        "product_name",
        F.col("_revenue").cast("double").alias("revenue"),
        (F.row_number().over(within) + F.col("_names_before")).cast("long").alias("position"),
        (own + F.col("_revenue_before")).alias("_before"),
        "_total",
    )
    share = F.col("_before") * 100
    abc = F.when(share < F.col("_total") * a_percent, "A").when(share < F.col("_total") * b_percent, "B").otherwise("C")
    return ranked.select("product_name", "revenue", "position", F.col("_before").cast("double").alias("revenue_before"), abc.alias("abc_class"))
