"""Approximate answers with stated error bounds, and a reproducible stratified sample.

Every estimate here is a mergeable sketch (HyperLogLog, Greenwald-Khanna
quantiles, frequent-items): each task builds a small sketch of its rows,
only sketches cross the shuffle, and the memory per group is fixed whatever
the data size. That is what makes them cheaper than the exact versions on
very large tables, and safe under a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, LongType, StringType

from storewise.functions.expressions import nan_to_null
from storewise.operators.orders import revenue_orders

# Log2 of the HyperLogLog sketch size. 2^14 slots give a relative standard
# error near 0.8%, so a 5% bound is six standard errors away. The sketch is
# one binary buffer per group, cheap to update and merge for many columns at once.
DISTINCT_LG_K = 14

# Greenwald-Khanna accuracy: the rank error is at most n / accuracy, here
# 0.01% of a group, well inside a one-percent rank bound.
QUANTILE_ACCURACY = 10_000

# Frequent-items sketch size. Its count error is about 3.5 / size of the
# rows, so 65536 slots keep it near 0.005% of the rows.
TOP_ITEMS_TRACKED = 65_536


def _sketchable(c: Column, data_type: DataType) -> Column:
    """The column as a type the HyperLogLog sketch takes; other types by their exact text."""
    if isinstance(data_type, (StringType, LongType, IntegerType)):
        return c
    return c.cast("string")


def distinct_estimate(c: Column, data_type: DataType = StringType(), lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``c``, as a double."""
    value = _sketchable(c, data_type)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")
    # The sketch passes over empty text, which is a value like any other.
    return estimate + F.coalesce(F.max(F.when(value.cast("string") == "", 1.0)), F.lit(0.0))


def approx_distinct_customers_monthly(enriched: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Exact revenue-order count and estimated distinct customers per known month."""
    return (
        revenue_orders(enriched)
        .where(F.col("order_month") != "NaT")
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("revenue_orders"),
            distinct_estimate(F.col("customer_id"), lg_k=lg_k).alias("approx_customers"),
        )
        .orderBy("order_month")
    )


def approx_order_value_quantiles(
    enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Count and approximate 50th, 90th and 99th percentile order value per category.

    Each percentile is an observed value whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    values = revenue_orders(enriched).where(F.col("total_amount").isNotNull())
    grouped = values.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return grouped.select(
        "category",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    ).orderBy(F.asc_nulls_first("category"))


def approx_top_products(
    enriched: DataFrame,
    report_share: float = 0.001,
    candidates: int = 2_000,
    tracked: int = TOP_ITEMS_TRACKED,
) -> DataFrame:
    """Product names whose estimated revenue-order count is at least ``report_share`` of all rows.

    One aggregation yields the exact row count and a frequent-items sketch
    of product names; the sketch's candidates are kept when their estimate
    reaches the share. With a count error far below the share, every name
    above twice the share is reported and none below half of it.
    ``candidates`` only has to exceed ``1 / report_share``, the most names
    that can reach the share.
    """
    rows = revenue_orders(enriched)
    sketch = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.call_function("approx_top_k", F.col("product_name"), F.lit(candidates), F.lit(tracked)).alias(
            "_top"
        ),
    )
    items = sketch.select("_n", F.explode("_top").alias("_item"))
    return (
        items.select(
            F.col("_item.item").alias("product_name"),
            F.col("_item.count").cast("double").alias("approx_orders"),
            "_n",
        )
        .where(F.col("approx_orders") >= F.col("_n") * F.lit(report_share))
        .drop("_n")
        .orderBy(F.desc("approx_orders"), "product_name")
    )


def approx_column_profile(df: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per column: exact rows and nulls (NaN counts as null), estimated distinct values.

    All columns are profiled by one aggregation over one scan; the
    distinct estimates are HyperLogLog sketches, so no column's values are
    shuffled.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        value = nan_to_null(c) if isinstance(field.dataType, (DoubleType, FloatType)) else c
        exprs.append(F.count_if(value.isNull()).alias(f"_n{i}"))
        exprs.append(distinct_estimate(value, field.dataType, lg_k).alias(f"_d{i}"))
    wide = df.agg(*exprs)
    rows = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("null_count"),
            F.col(f"_d{i}").alias("approx_distinct"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*rows)))


def hash_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key`` alone, spread uniformly over keys."""
    scale = 1 << 53
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(scale)).cast("double") / float(scale)


def stratified_sample(
    df: DataFrame,
    stratum: str,
    key: str,
    fraction: float,
    seed: int,
    fractions: dict[str, float] | None = None,
) -> DataFrame:
    """Keep each row with its stratum's probability, decided by a hash of ``seed`` and ``key``.

    Every stratum is sampled at ``fraction`` unless ``fractions`` names
    its own rate. A row's draw depends on its key and the seed only, so the
    same input gives the same sample under any partitioning and the
    selection ignores the other columns. The filter needs no shuffle, and a
    stratum holding a third of the rows costs no more than any other.
    ``key`` must be unique for rows to be drawn independently.
    """
    rate = F.lit(float(fraction))
    for name, value in (fractions or {}).items():
        rate = F.when(F.col(stratum) == F.lit(name), F.lit(float(value))).otherwise(rate)
    return df.where(hash_uniform(F.col(key), seed) < rate)
