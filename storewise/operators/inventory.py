"""Time-series views of the daily inventory snapshot.

All per-pair logic runs as window functions partitioned by
(product_id, supplier_id) over one row per pair-day; a pair has at most one
row per calendar day after :func:`pair_days`, so no window partition grows
with the fact table beyond the length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions.expressions import iso_date
from storewise.operators.warehouse import pair_days, products_latest, valid_snapshots
from storewise.schemas import FACT_COLUMNS

PAIR = ["product_id", "supplier_id"]


def days_of_cover(facts: DataFrame, window_days: int = 28) -> DataFrame:
    """Days of stock left at each pair's latest snapshot, from recent daily use.

    Use on day d is the drop from day d-1 (never negative), counted only when
    both days have a snapshot and d lies in the last ``window_days`` days up
    to the pair's latest date.
    """
    days = pair_days(facts)
    by_day = Window.partitionBy(*PAIR).orderBy("snapshot_day")
    whole = Window.partitionBy(*PAIR)
    d = days.withColumns(
        {
            "_prev_day": F.lag("snapshot_day").over(by_day),
            "_prev_stock": F.lag("stock_quantity").over(by_day),
            "latest_date": F.max("snapshot_day").over(whole),
        }
    )
    in_window = (F.col("snapshot_day") > F.date_sub("latest_date", window_days)) & (
        F.col("_prev_day") == F.date_sub("snapshot_day", 1)
    )
    use = F.when(in_window, F.greatest(F.col("_prev_stock") - F.col("stock_quantity"), F.lit(0)))
    agg = d.groupBy(*PAIR).agg(
        F.max("latest_date").alias("latest_date"),
        F.max_by("stock_quantity", "snapshot_day").alias("latest_stock"),
        F.max_by("lead_time_days", "snapshot_day").alias("lead_time_days"),
        F.avg(use).alias("avg_daily_use"),
    )
    cover = F.when(F.col("avg_daily_use") != 0, F.col("latest_stock") / F.col("avg_daily_use"))
    return agg.select(
        *PAIR,
        "latest_date",
        "latest_stock",
        "avg_daily_use",
        cover.alias("days_of_cover"),
        "lead_time_days",
        (cover >= F.col("lead_time_days")).alias("covers_lead_time"),
    )


def snapshot_gaps(facts: DataFrame) -> DataFrame:
    """Runs of missing calendar days inside each pair's snapshot series."""
    days = valid_snapshots(facts, need_stock=False).select(*PAIR, "snapshot_day").distinct()
    w = Window.partitionBy(*PAIR).orderBy("snapshot_day")
    d = days.withColumn("_prev", F.lag("snapshot_day").over(w))
    gaps = d.where(F.datediff("snapshot_day", "_prev") > 1)
    return gaps.select(
        *PAIR,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("snapshot_day", 1).alias("gap_end"),
        (F.datediff("snapshot_day", "_prev") - 1).cast("int").alias("days"),
    )


def stockout_streaks(facts: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days with stock at or below zero."""
    out = pair_days(facts).where(F.col("stock_quantity") <= 0).select(*PAIR, "snapshot_day")
    w = Window.partitionBy(*PAIR).orderBy("snapshot_day")
    # Consecutive days share the same (day - position) anchor.
    islands = out.withColumn("_anchor", F.date_sub("snapshot_day", F.row_number().over(w)))
    return (
        islands.groupBy(*PAIR, "_anchor")
        .agg(F.min("snapshot_day").alias("start_date"), F.max("snapshot_day").alias("end_date"), F.count("*").alias("_n"))
        .select(*PAIR, "start_date", "end_date", F.col("_n").cast("int").alias("days"))
    )


def restated_snapshots(facts: DataFrame) -> DataFrame:
    """Pair-days delivered more than once: copies versus restated stock counts.

    Distinct rows are counted by first grouping on all seven columns (null
    equals null and NaN equals NaN in Spark grouping).
    """
    key = ["snapshot_date", "product_id", "supplier_id"]
    distinct_rows = facts.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("_copies"))
    return (
        distinct_rows.groupBy(*key)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            (F.count_distinct("stock_quantity") + F.max(F.col("stock_quantity").isNull().cast("long"))).alias(
                "n_stock_values"
            ),
            F.min("stock_quantity").alias("min_stock"),
            F.max("stock_quantity").alias("max_stock"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("restated", F.col("n_stock_values") > 1)
    )


def daily_stock_by_category(facts: DataFrame, products: DataFrame, days: int = 7) -> DataFrame:
    """Units on hand per day and current category, with a trailing mean.

    The trailing mean runs over the category's daily rows dated within the
    day and the ``days - 1`` before; the windowed table has one row per
    (day, category), so it stays small whatever the fact size.
    """
    cats = products_latest(products).select("product_id", "category")
    daily = (
        pair_days(facts)
        .join(cats, "product_id", "left")
        .groupBy("snapshot_day", "category")
        .agg(F.sum("stock_quantity").alias("units"), F.count("*").alias("pairs"))
    )
    w = Window.partitionBy("category").orderBy(F.unix_date("snapshot_day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        F.col("snapshot_day").alias("snapshot_date"),
        "category",
        "units",
        "pairs",
        F.avg("units").over(w).alias("avg_7d"),
    )


def supplier_lead_time_stats(facts: DataFrame) -> DataFrame:
    """Lead-time distribution per supplier, with a nearest-rank median.

    The median comes from per-(supplier, lead time) counts and a running sum,
    so memory per supplier is bounded by its distinct lead times.
    """
    counts = facts.groupBy("supplier_id", "lead_time_days").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("supplier_id").orderBy("lead_time_days").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"_cum": F.sum("_n").over(w), "_total": F.sum("_n").over(Window.partitionBy("supplier_id"))})
    median = ranked.groupBy("supplier_id").agg(
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("lead_time_days"))).alias("median_lead")
    )
    stats = facts.groupBy("supplier_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"),
        F.min("lead_time_days").alias("min_lead"),
        F.max("lead_time_days").alias("max_lead"),
        F.avg("lead_time_days").alias("avg_lead"),
    )
    return stats.join(median, "supplier_id").select(
        "supplier_id", "n_rows", "n_products", "min_lead", "max_lead", "avg_lead", "median_lead"
    )


def supplier_fill_rate(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Share of each supplier's pair-days with stock above zero, beside its score.

    A pair-day is one (product, supplier, day) after :func:`pair_days`; its
    stock is the lowest figure delivered for that day. Counts are reduced per
    supplier id before the join, so the join sees one row per id. An id
    registered more than once gets one row per registration (name, country
    and score), each with the id's counts; ids missing from the dimension
    keep their counts with no name or score.
    """
    counts = pair_days(facts).groupBy("supplier_id").agg(
        F.count("*").alias("n_pair_days"),
        F.count(F.when(F.col("stock_quantity") > 0, 1)).alias("n_in_stock_days"),
    )
    dim = suppliers.select("supplier_id", "name", "country", "reliability_score")
    return counts.join(dim, "supplier_id", "left").select(
        "supplier_id",
        "name",
        "country",
        "reliability_score",
        "n_pair_days",
        "n_in_stock_days",
        (F.col("n_in_stock_days") / F.col("n_pair_days")).alias("fill_rate"),
    )


# Reasons a snapshot row fails validation, in the order they are tested.
INVENTORY_REASONS = (
    "missing_product",
    "unknown_product",
    "unknown_supplier",
    "missing_stock",
    "negative_stock",
    "bad_date",
)


def classify_snapshots(facts: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every fact row with ``reason``: the first failing test, or null when valid.

    Membership in each dimension is a left join to its distinct keys, so the
    fact side is never deduplicated or multiplied.
    """
    pkeys = products.select(F.col("product_id").alias("_pk")).where("_pk IS NOT NULL").distinct()
    skeys = suppliers.select(F.col("supplier_id").alias("_sk")).where("_sk IS NOT NULL").distinct()
    j = facts.join(pkeys, facts["product_id"] == pkeys["_pk"], "left").join(
        skeys, facts["supplier_id"] == skeys["_sk"], "left"
    )
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("missing_product"))
        .when(F.col("_pk").isNull(), F.lit("unknown_product"))
        .when(F.col("_sk").isNull(), F.lit("unknown_supplier"))
        .when(F.col("stock_quantity").isNull(), F.lit("missing_stock"))
        .when(F.col("stock_quantity") < 0, F.lit("negative_stock"))
        .when(iso_date("snapshot_date").isNull(), F.lit("bad_date"))
    )
    return j.select(*FACT_COLUMNS, reason.alias("reason"))


def inventory_quarantine(facts: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Snapshot rows that fail validation, each with its first failing reason."""
    return classify_snapshots(facts, products, suppliers).where(F.col("reason").isNotNull())


def supplier_restock_delay(facts: DataFrame) -> DataFrame:
    """Days from stock falling below the reorder point to the restock, per supplier, beside the promised lead time.

    Restocks cut the days of a pair into stretches. Windows run over the days
    of one pair, which the calendar bounds.
    """
    pair = ["product_id", "supplier_id"]
    days = pair_days(facts.where("stock_quantity >= 0"))
    in_order = Window.partitionBy(*pair).orderBy("snapshot_day")
    restocked = F.coalesce(F.col("stock_quantity") > F.lag("stock_quantity").over(in_order), F.lit(False))
    stretches = days.withColumn("restocked", restocked.cast("int")).withColumn("stretch", F.sum("restocked").over(in_order))
    low = F.when(F.col("stock_quantity") < F.col("reorder_point"), F.struct("snapshot_day", "lead_time_days"))
    stretches = stretches.groupBy(*pair, "stretch").agg(F.min(low).alias("start"), F.min("snapshot_day").alias("opened"))
    ended = F.lead("opened").over(Window.partitionBy(*pair).orderBy("stretch"))
    waits = stretches.withColumn("ended", ended).where("start IS NOT NULL AND ended IS NOT NULL")
    waits = waits.select("supplier_id", F.date_diff("ended", "start.snapshot_day").alias("days"), F.col("start.lead_time_days").alias("promised"))
    return waits.groupBy("supplier_id").agg(
        F.count("*").alias("waits"),
        F.avg("days").alias("avg_wait_days"),
        F.avg("promised").alias("avg_lead_time_days"),
        (F.count_if(F.col("days") <= F.col("promised")) / F.count("*")).alias("in_time_share"),
    )


def stock_below_cost(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs whose stock cost more than the catalogue price in force, with the days and the largest loss of one day.

    Price versions and stock days are stacked per product, and each version's
    price is carried forward to the days that follow it, its own included. A
    product has at most one row per supplier and day there, so no window grows with the
    deliveries. Days without a version, or with a negative or NaN price or a
    NaN cost, are no loss.
    """
    versions = products.select("product_id", F.to_date("updated_at").alias("day"), "updated_at", "base_price").where("product_id IS NOT NULL")
    prices = versions.groupBy("product_id", "day").agg(F.max_by("base_price", "updated_at").alias("price"))
    stock = pair_days(facts).where((F.col("stock_quantity") > 0) & ~F.isnan("unit_cost")).select(
        *PAIR, F.col("snapshot_day").alias("day"), "stock_quantity", "unit_cost"
    )
    stacked = stock.withColumn("version", F.lit(None).cast("struct<price:double>")).unionByName(
        prices.select("product_id", "day", F.struct("price").alias("version")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    price = F.last("version", ignorenulls=True).over(so_far)["price"]
    priced = stacked.withColumn("price", price).where((F.col("stock_quantity") > 0) & (F.col("price") >= 0) & (F.col("unit_cost") > F.col("price")))
    return priced.groupBy(*PAIR).agg(
        F.count("*").alias("loss_days"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.max(F.col("stock_quantity") * (F.col("unit_cost") - F.col("price"))).alias("max_loss"),
    )
