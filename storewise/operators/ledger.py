"""Stock held against deliveries: what moved between snapshots, and how old the stock on hand is.

Snapshots and deliveries of a product and supplier are stacked and read in date
order, one row per pair and day, so neither side is joined to the other and a
missing supplier is a pair like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions.expressions import iso_date
from storewise.operators.inventory import PAIR
from storewise.operators.warehouse import latest_inventory_position, pair_days


def valid_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with units and a readable date (``received_day``); of those with one number, the first in order."""
    day = iso_date("received_date")
    known = receipts.where(F.col("units").isNotNull() & day.isNotNull()).withColumn("received_day", day)
    booked = F.struct("received_day", *PAIR, "units")
    return known.groupBy("receipt_id").agg(F.min(booked).alias("booked")).select("receipt_id", "booked.*")


def stock_ledger(facts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Units received, used and unexplained between each snapshot of a pair and the one before it.

    What the opening stock and deliveries can't account for is unexplained:
    stock rose without a delivery on record.
    """
    stock = pair_days(facts).select(*PAIR, F.col("snapshot_day").alias("day"), "stock_quantity", F.lit(0).cast("long").alias("units"))
    received = valid_receipts(receipts).select(*PAIR, F.col("received_day").alias("day"), F.lit(None).cast("long").alias("stock_quantity"), "units")
    days = stock.unionByName(received).groupBy(*PAIR, "day").agg(F.max("stock_quantity").alias("closing_stock"), F.sum("units").alias("units"))
    in_order = Window.partitionBy(*PAIR).orderBy("day")
    snapshots = days.withColumn("received_so_far", F.sum("units").over(in_order)).where("closing_stock IS NOT NULL")
    moved = snapshots.select(
        *PAIR,
        F.col("day").alias("snapshot_date"),
        F.lag("day").over(in_order).alias("previous_date"),
        F.lag("closing_stock").over(in_order).alias("opening_stock"),
        (F.col("received_so_far") - F.lag("received_so_far").over(in_order)).alias("received_units"),
        "closing_stock",
    ).where("previous_date IS NOT NULL")
    used = F.col("opening_stock") + F.col("received_units") - F.col("closing_stock")
    nothing = F.lit(0).cast("long")
    return moved.select(
        *PAIR,
        "snapshot_date",
        "previous_date",
        "opening_stock",
        "received_units",
        F.greatest(used, nothing).alias("used_units"),
        F.greatest(-used, nothing).alias("unexplained_units"),
        "closing_stock",
    )


def stock_age(facts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Stock on hand by the delivery it came with, if the oldest units leave first.

    Deliveries are filled up from the newest back until they hold the stock; what
    is left then came before all deliveries on record and has no date.
    """
    position = latest_inventory_position(facts).where("stock_quantity > 0")
    # The last place to look, after all deliveries, can hold everything.
    undated = position.select(
        *PAIR,
        F.lit(None).cast("date").alias("received_date"),
        F.col("stock_quantity").alias("units"),
        F.struct(iso_date("snapshot_date").alias("day"), F.col("stock_quantity").alias("stock"), "unit_cost").alias("position"),
    )
    delivered = valid_receipts(receipts).where("units > 0").groupBy(*PAIR, F.col("received_day").alias("received_date")).agg(F.sum("units").alias("units"))
    pair = Window.partitionBy(*PAIR)
    places = undated.unionByName(delivered, allowMissingColumns=True).withColumn("position", F.max("position").over(pair))
    in_time = places.where("position IS NOT NULL AND (received_date IS NULL OR received_date <= position.day)")
    newer = pair.orderBy(F.desc_nulls_last("received_date")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("position.stock") - F.coalesce(F.sum("units").over(newer), F.lit(0))
    left = in_time.withColumn("units_left", F.least("units", rest)).where("units_left > 0")
    return left.select(
        *PAIR,
        "received_date",
        "units_left",
        F.date_diff("position.day", "received_date").alias("age_days"),
        (F.col("units_left") * F.col("position.unit_cost")).alias("stock_value"),
    )
