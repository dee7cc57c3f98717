"""The order quality suite per ingestion day, kept current while the feed streams in.

The state holds one row of counts per day, and each order id once per day for
the uniqueness check. A late row changes the counts of its own day, whose
results are then written anew, so the newest results of a day are always those
of all its rows so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from storewise.operators import quality as dq
from storewise.operators.orders import pick_one_per_key
from storewise.schemas import CHECK_RESULT, RAW_ORDERS
from storewise.streaming.feed import BATCH_ID, BatchHandler, read_batches, write_batch

DAY = "batch_date"
TABLE_NAME = "raw_orders"
RESULTS_SCHEMA = StructType([StructField(DAY, DateType()), StructField("check_seq", RAW_ORDERS["quantity"].dataType), *CHECK_RESULT.fields])

# Counts per day: all rows, distinct order ids, and rows that fail check i.
ROWS, DISTINCT = "rows", "distinct_ids"


def _failed(place: int) -> str:
    return f"failed_{place}"


def daily_counts(raw_stream: DataFrame) -> DataFrame:
    """What the order suite needs to know of each day of ``ingested_at``; run it in update output mode.

    Counts of rows are sums. Distinct ids come from a streaming deduplication of
    (day, order id) that feeds the same aggregation.
    """
    judged = {_failed(i): c.failing for i, c in enumerate(dq.order_checks(raw_stream, TABLE_NAME)) if c.failing is not None}
    day, none = F.to_date("ingested_at").alias(DAY), F.lit(0).cast("long")
    rows = raw_stream.select(day, F.lit(1).cast("long").alias(ROWS), none.alias(DISTINCT), *[c.cast("long").alias(n) for n, c in judged.items()])
    ids = raw_stream.where("order_id IS NOT NULL").select(day, "order_id").dropDuplicates([DAY, "order_id"])
    ids = ids.select(DAY, none.alias(ROWS), F.lit(1).cast("long").alias(DISTINCT), *[none.alias(n) for n in judged])
    return rows.unionByName(ids).groupBy(DAY).agg(*[F.sum(c).alias(c) for c in (ROWS, DISTINCT, *judged)])


def daily_results(counts: DataFrame) -> DataFrame:
    """The suite's eight results for each day of :func:`daily_counts`."""
    layout = counts.sparkSession.createDataFrame([], RAW_ORDERS)
    checks = dq.order_checks(layout, TABLE_NAME)
    measured = [F.col(DAY)]
    for i, check in enumerate(checks):
        # Every check that reads rows measures their number, then what fails or is distinct.
        own = (ROWS, DISTINCT if check.failing is None else _failed(i))
        measured += [F.col(source).alias(alias) for alias, source in zip(check.metrics, own, strict=False)]
    return dq.result_rows(counts.select(*measured), checks, range(1, len(checks) + 1), keys=[DAY])


def monitor_handler(results_dir: str) -> BatchHandler:
    """Write the results of the days that a micro-batch changed to the monitoring table."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(daily_results(changed), results_dir, batch_id)

    return handle


def current_results(spark: SparkSession, results_dir: str) -> DataFrame:
    """The newest results of each day and check, with the share of days so far that passed it."""
    written = read_batches(spark, results_dir, RESULTS_SCHEMA)
    newest = pick_one_per_key(written, [DAY, "check_seq"], [F.col(BATCH_ID).desc()])
    # One row per calendar day and check.
    so_far = Window.partitionBy("check_seq").orderBy(DAY)
    run, passed = F.count("*").over(so_far), F.count_if("passed").over(so_far)
    return newest.select(
        DAY,
        F.col("check_seq").cast("int").alias("check_seq"),
        *dq.RESULT_COLUMNS,
        run.alias("batches_run"),
        passed.alias("batches_passed"),
        (passed / run).alias("running_pass_rate"),
    )
