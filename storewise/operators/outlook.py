"""How much of the reported revenue will stay once all orders are settled."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.functions.expressions import money_sum
from storewise.operators.orders import revenue_orders

#: Days after which an order is taken to have had all the time it needs to settle.
SETTLING_DAYS = 90
LOST = ("returned", "cancelled")


def settled_orders(enriched: DataFrame, outcomes: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Revenue orders known at ``as_of``: what became of them by then, their age and how long they took to settle.

    Of several outcomes of one order, the last one before ``as_of`` counts.
    ``fate`` is kept, lost or open; ages and waits stop at ``SETTLING_DAYS``.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    orders = revenue_orders(enriched).where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull() & (F.col("ingested_at") < now))
    known = outcomes.where(F.col("final_at") < now).groupBy("order_id").agg(F.max(F.struct("final_at", "outcome")).alias("final"))
    lost = F.coalesce(F.col("final.outcome").isin(*LOST), F.lit(False))
    longest = F.lit(SETTLING_DAYS)

    def days_until(end) -> Column:
        return F.least(F.greatest(F.date_diff(end, "order_date"), F.lit(0)), longest)

    return orders.join(known, "order_id", "left").select(
        "order_month",
        "total_amount",
        F.when(F.col("final").isNull(), "open").when(lost, "lost").otherwise("kept").alias("fate"),
        days_until(now).alias("age"),
        F.when(F.col("final").isNull(), longest).otherwise(days_until(F.col("final.final_at"))).alias("waited"),
    )


def chances_of_loss(settled: DataFrame) -> DataFrame:
    """For each age in days, the share of orders still open then that were lost later.

    Learned from orders old enough to have settled; without any, there are no rows.
    """
    old = settled.where(F.col("age") >= SETTLING_DAYS)
    waits = old.groupBy("waited").agg(F.count("*").alias("orders"), F.count_if(F.col("fate") == "lost").alias("lost"))
    # An order that took some days was open at each age up to then.
    open_at = waits.select(F.explode(F.sequence(F.lit(0), "waited")).alias("age"), "orders", "lost")
    return open_at.groupBy("age").agg((F.sum("lost") / F.sum("orders")).alias("chance"))


def revenue_outlook(enriched: DataFrame, outcomes: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Revenue per order month that is kept, lost or open at ``as_of``, and what the open part will probably lose.

    The older an open order is, the fewer ways it can still end, so its chance
    depends on its age. It is 0 where no order is old enough to learn from.
    """
    settled = materialize(settled_orders(enriched, outcomes, as_of), "settled-orders")
    # One row per day of age, SETTLING_DAYS + 1 at most.
    orders = settled.join(F.broadcast(chances_of_loss(settled)), "age", "left")
    is_open = F.col("fate") == "open"
    chance = F.when(is_open, F.coalesce("chance", F.lit(0.0))).otherwise(0.0)
    return (
        orders.groupBy("order_month")
        .agg(
            *(money_sum(F.when(F.col("fate") == fate, F.col("total_amount"))).alias(f"{fate}_revenue") for fate in ("kept", "lost", "open")),
            F.count_if(is_open).alias("open_orders"),
            F.sum(chance).alias("expected_lost_orders"),
            F.sum(chance * F.col("total_amount")).alias("expected_loss"),
        )
        .orderBy("order_month")
    )
