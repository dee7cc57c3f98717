"""Order feed: deduplication, cleaning, quarantine, enrichment and revenue summaries.

The feed may deliver an order several times: verbatim re-deliveries repeat a
record's ``ingest_seq``, and re-sent versions carry new content. "First" is
decided by data, never by file position: the earliest ``ingested_at``, ties
broken by the smallest ``ingest_seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions.expressions import (
    cents,
    is_bad_date,
    iso_date,
    mean_money,
    money_sum,
    nan_to_null,
)
from storewise.operators.sizing import spread_by_key

REVENUE_STATUSES = ("completed", "pending")
FIRST_ORDER = ("ingested_at", "ingest_seq")

# Reasons a raw row does not reach the cleaned table, in the order the
# cleaning steps apply.
DUPLICATE = "duplicate"
MISSING_CUSTOMER = "missing_customer"
BAD_QUANTITY = "bad_quantity"
BAD_DATE = "bad_date"


def pick_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the row that sorts first by ``order_by`` within each key.

    Planned as ``row_number() == 1``; Spark trims every key to its best row
    on the map side before the shuffle, so a hot key ships one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def first_records(raw: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key``: its earliest record (``ingested_at``, then ``ingest_seq``)."""
    return pick_one_per_key(raw, [key], [F.col(c).asc_nulls_last() for c in FIRST_ORDER])


def newest_records(raw: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key``: its newest record (latest ``ingested_at``, then ``ingest_seq``)."""
    return pick_one_per_key(raw, [key], [F.col(c).desc_nulls_last() for c in FIRST_ORDER])


def rejection_reason(df: DataFrame) -> Column:
    """First cleaning rule a deduplicated record breaks, null when it passes."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit(MISSING_CUSTOMER))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit(BAD_QUANTITY))
        .when(is_bad_date("order_date"), F.lit(BAD_DATE))
    )


def repair_values(records: DataFrame) -> DataFrame:
    """Prices as their absolute value (NaN is missing) and ``order_date`` parsed, null if unreadable."""
    return records.withColumn("unit_price", F.abs(nan_to_null("unit_price"))).withColumn(
        "order_date", iso_date("order_date").cast("timestamp_ntz")
    )


def apply_cleaning(records: DataFrame) -> DataFrame:
    """Cleaning rules after deduplication, on one record per order.

    Drops missing customers, repairs prices to their absolute value (NaN is
    missing), keeps positive quantities and parses ``order_date``; unreadable
    dates leave the output (see :func:`quarantine_orders`).
    """
    return repair_values(records.where(rejection_reason(records).isNull()))


def dedup_orders(raw: DataFrame) -> DataFrame:
    """Keep the first record of each order id, all raw columns unchanged."""
    return first_records(raw)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Keep-first deduplication, then the cleaning rules, in that order.

    Deduplication comes first on purpose: an order whose first record is
    invalid is lost even when a later record is valid.
    """
    return apply_cleaning(first_records(raw))


def rejected_orders(firsts: DataFrame, reason: str | None = None) -> DataFrame:
    """First records that break a cleaning rule, each with the first one; only those with ``reason``, if given."""
    rejected = firsts.withColumn("reason", rejection_reason(firsts)).where("reason IS NOT NULL")
    return rejected.where(F.col("reason") == reason) if reason else rejected


def judge_orders(raw: DataFrame) -> DataFrame:
    """Every raw row with the first ``reason`` that cleaning removes it, null if it stays.

    The records of each order are numbered, earliest first: all but the first
    are ``duplicate``, and a first record that breaks a rule carries that
    rule's reason. Each row is shuffled once, and tasks don't grow with the feed.
    """
    w = Window.partitionBy("order_id").orderBy(*(F.col(c).asc_nulls_last() for c in FIRST_ORDER))
    numbered = spread_by_key(raw, "order_id").withColumn("_place", F.row_number().over(w))
    return numbered.withColumn("reason", F.when(F.col("_place") > 1, F.lit(DUPLICATE)).otherwise(rejection_reason(raw))).drop("_place")


def quarantine_orders(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning removes, with the first reason that removed it."""
    return judge_orders(raw).where("reason IS NOT NULL")


def enrich_orders(cleaned: DataFrame, revenue_statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Add ``total_amount``, ``order_month`` and ``is_revenue`` to cleaned orders."""
    return cleaned.withColumns(
        {
            "total_amount": cents(F.col("unit_price") * F.col("quantity").cast("double")),
            "order_month": F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("NaT")),
            "is_revenue": F.coalesce(F.col("status").isin(*revenue_statuses), F.lit(False)),
        }
    )


def enriched_orders(raw: DataFrame) -> DataFrame:
    """Raw feed to enriched orders: dedup, clean, enrich."""
    return enrich_orders(clean_orders(raw))


def revenue_orders(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("is_revenue"))


def monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue per order month over revenue orders, month ascending."""
    return (
        revenue_orders(enriched)
        .groupBy("order_month")
        .agg(money_sum("total_amount").alias("revenue"))
        .orderBy("order_month")
    )


def category_summary(enriched: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per category, revenue descending."""
    return (
        revenue_orders(enriched)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("total_orders"),
            money_sum("total_amount").alias("total_revenue"),
            mean_money("total_amount").alias("avg_order_value"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("category"))
    )


def city_summary(enriched: DataFrame) -> DataFrame:
    """Orders and revenue per shipping city (exact text), revenue descending."""
    return (
        revenue_orders(enriched)
        .where(F.col("shipping_city").isNotNull())
        .groupBy("shipping_city")
        .agg(F.count("*").alias("total_orders"), money_sum("total_amount").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("shipping_city"))
    )


def payment_summary(enriched: DataFrame) -> DataFrame:
    """Revenue orders per payment method, count descending."""
    return (
        revenue_orders(enriched)
        .where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.count("*").alias("order_count"))
        .orderBy(F.desc("order_count"), F.asc("payment_method"))
    )


SUMMARY_KEYS = {
    "monthly_revenue": "order_month",
    "category_summary": "category",
    "city_summary": "shipping_city",
    "payment_summary": "payment_method",
}


def order_summaries(enriched: DataFrame) -> DataFrame:
    """All four revenue summaries from one pass, stacked as a long table.

    One grouping-sets aggregation: each revenue row is expanded once per
    summary, partially aggregated on the map side, and shuffled once.
    """
    rev = revenue_orders(enriched).select(
        *SUMMARY_KEYS.values(), F.col("total_amount").cast("decimal(18,2)").alias("amount")
    )
    keys = list(SUMMARY_KEYS.values())
    grouped = rev.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.count("*").alias("_rows"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(18,2)")).cast("double").alias("_revenue"),
        F.count("amount").alias("_amounts"),
    )
    n = len(keys)
    summary = F.lit(None).cast("string")
    group_value = F.lit(None).cast("string")
    for i, (name, key) in reversed(list(enumerate(SUMMARY_KEYS.items()))):
        # grouping_id sets a bit for every key left out of the grouping set.
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        summary = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(summary)
        group_value = F.when(F.col("_gid") == gid, F.col(key)).otherwise(group_value)
    out = grouped.select(
        summary.alias("summary"),
        group_value.alias("group_value"),
        F.col("_rows"),
        F.col("_revenue"),
        F.col("_amounts"),
    ).where(F.col("group_value").isNotNull())
    return out.select(
        "summary",
        "group_value",
        F.when(F.col("summary") != "monthly_revenue", F.col("_rows")).alias("order_count"),
        F.when(F.col("summary") != "payment_summary", F.col("_revenue")).alias("revenue"),
        F.when(F.col("summary") == "category_summary", F.try_divide(F.col("_revenue"), F.col("_amounts").cast("double"))).alias(
            "avg_order_value"
        ),
    )


def order_run_stats(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row of run statistics, from one aggregation over both tables.

    The raw feed and the enriched orders are stacked with a source tag and
    reduced together, so the result needs no join of one-row frames.
    """
    tagged = raw.select(
        F.lit(True).alias("_raw"),
        "order_id",
        F.lit(False).alias("is_revenue"),
        F.lit(None).cast("string").alias("order_month"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("shipping_city"),
        F.lit(None).cast("double").alias("total_amount"),
    ).unionByName(
        enriched.select(
            F.lit(False).alias("_raw"),
            F.lit(None).cast("string").alias("order_id"),
            "is_revenue",
            "order_month",
            "category",
            "shipping_city",
            "total_amount",
        )
    )
    rev = F.col("is_revenue")
    stats = tagged.agg(
        F.count_if(F.col("_raw")).alias("raw_rows"),
        F.count_if(~F.col("_raw")).alias("cleaned_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if(rev).alias("revenue_orders"),
        F.count_distinct(F.when(rev, F.col("order_month"))).alias("revenue_months"),
        F.count_distinct(F.when(rev, F.col("category"))).alias("categories"),
        F.count_distinct(F.when(rev, F.col("shipping_city"))).alias("cities"),
        money_sum(F.when(rev, F.col("total_amount"))).alias("total_revenue"),
    )
    return stats.select(
        "raw_rows",
        "cleaned_rows",
        (F.col("raw_rows") - F.col("cleaned_rows")).alias("removed_rows"),
        "distinct_orders",
        "revenue_orders",
        "revenue_months",
        "categories",
        "cities",
        "total_revenue",
    )
