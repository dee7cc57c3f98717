"""Size-checked plans: broadcasting of small join sides, and tasks that don't grow with the table.

A side is broadcast only after counting that it has at most ``max_rows``
rows; beyond that the caller's regular shuffle join is used. The check runs
a bounded count on the small side (typically an aggregate of a handful of
rows); no row of it travels through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000
#: Rows that one task sorts at most on average, so that it needs a few hundred megabytes.
ROWS_PER_TASK = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() > max_rows:
        return df
    return F.broadcast(df)


def spread_by_key(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt by ``key`` over enough tasks for its size, for windows and groups of that key.

    A table that the session's shuffle partitions hold with at most
    ``rows_per_task`` rows each stays as it is. ``df`` is counted for this.
    """
    tasks = -(-df.count() // rows_per_task)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, key)
