"""Changes of the current orders from day to day, for systems that keep a copy of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.operators.merge import merged_orders
from storewise.operators.orders import FIRST_ORDER, pick_one_per_key

#: When a record came in says nothing about the order itself.
DELIVERY = ("ingested_at", "ingest_seq")


def order_changes(raw: DataFrame) -> DataFrame:
    """One row per day and order whose current state that day's deliveries changed.

    The state after a day is the order's newest record so far, cleaned and
    enriched; an order whose newest record fails a cleaning rule is absent.
    ``change_type`` is insert, update or delete, and the other columns hold the
    new state, null for a delete. Records without ``ingested_at`` belong to no
    day. Each order is first reduced to one record per day, so an order
    delivered very often takes no more room than the calendar has days.
    """
    dated = raw.where("ingested_at IS NOT NULL").withColumn("change_date", F.to_date("ingested_at"))
    daily = pick_one_per_key(dated, ["order_id", "change_date"], [F.col(c).desc_nulls_last() for c in FIRST_ORDER])
    in_order = Window.partitionBy("order_id").orderBy("change_date")
    valid = merged_orders(daily.withColumn("until", F.lead("change_date").over(in_order)))
    state = [c for c in valid.columns if c not in ("order_id", "change_date", "until", *DELIVERY)]
    held = valid.select("order_id", "change_date", "until", F.struct(*state).alias("state")).withColumns(
        {"before": F.lag(F.struct("until", "state")).over(in_order), "next_date": F.lead("change_date").over(in_order)}
    )
    # The order was there until now only if no rejected record lies between.
    follows = F.col("before.until").eqNullSafe(F.col("change_date"))
    differs = ~F.col("before.state").eqNullSafe(F.col("state"))
    ends = F.col("until").isNotNull() & ~F.col("until").eqNullSafe(F.col("next_date"))

    def change(day: str, kind: str, new_state: Column) -> Column:
        return F.struct(F.col(day).alias("change_date"), F.lit(kind).alias("change_type"), new_state.alias("state"))

    no_state = F.when(F.lit(False), F.col("state"))
    arrived = F.when(~follows, change("change_date", "insert", F.col("state"))).when(differs, change("change_date", "update", F.col("state")))
    changes = F.array_compact(F.array(arrived, F.when(ends, change("until", "delete", no_state))))
    return held.select("order_id", F.explode(changes).alias("change")).select("change.change_date", "order_id", "change.change_type", "change.state.*")
