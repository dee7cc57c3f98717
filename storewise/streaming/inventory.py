"""Inventory snapshots as a stream: low-stock alerts raised as snapshots arrive.

The test is per row and the catalogue is a fixed table, so this is a
stateless stream-static left join: no state store, and the file sink's
commit log makes the alerts table exactly-once across restarts. The
catalogue side is broadcast only when its size is checked to be small;
otherwise each micro-batch shuffles against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.operators.sizing import broadcast_if_small
from storewise.operators.warehouse import ALERT_COLUMNS


def low_stock_alert_stream(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Each arriving snapshot below its reorder point, with its catalogue rows' attributes.

    A product listed twice in the catalogue pairs with each of its rows, and
    a snapshot without a catalogue match keeps null attributes, as in the
    batch alerts.
    """
    low = facts.where(F.col("stock_quantity") < F.col("reorder_point"))
    attrs = broadcast_if_small(products.select("product_id", "product_name", "category", "brand"))
    return low.join(attrs, on="product_id", how="left").select(*ALERT_COLUMNS)
