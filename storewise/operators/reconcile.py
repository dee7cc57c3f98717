"""Two views of the business held against each other: first and current revenue, sales and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.functions.expressions import money_sum
from storewise.operators.orders import revenue_orders
from storewise.operators.warehouse import latest_inventory_position, products_latest


def revenue_restatement(first: DataFrame, current: DataFrame) -> DataFrame:
    """Revenue per month as first reported and as it stands, with the orders that left or joined the month.

    Both inputs are enriched orders with one row per ``order_id``. They are
    stacked and reduced per order, so neither side is joined to the other.
    """
    absent = F.lit(None).cast("double")

    def view(orders: DataFrame, is_first: bool) -> DataFrame:
        amount = F.col("total_amount")
        return revenue_orders(orders).select(
            "order_month",
            "order_id",
            (amount if is_first else absent).alias("before"),
            (absent if is_first else amount).alias("after"),
            F.lit(is_first).alias("was"),
            F.lit(not is_first).alias("is"),
        )

    orders = (
        view(first, True)
        .unionByName(view(current, False))
        .groupBy("order_month", "order_id")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"), F.max("was").alias("was"), F.max("is").alias("is"))
    )
    change = F.coalesce("after", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))
    months = orders.groupBy("order_month").agg(
        money_sum("before").alias("first_revenue"),
        money_sum("after").alias("current_revenue"),
        money_sum(change).alias("revenue_change"),
        F.count_if(~F.col("is")).alias("orders_removed"),
        F.count_if(~F.col("was")).alias("orders_added"),
    )
    return months.orderBy("order_month")


def sales_and_stock(enriched: DataFrame, products: DataFrame, facts: DataFrame) -> DataFrame:
    """Sales beside stock for every product name, each side summed per name before they meet."""
    sales = revenue_orders(enriched).where("product_name IS NOT NULL").groupBy("product_name")
    sales = sales.agg(F.count("*").alias("orders"), F.sum("quantity").alias("units_sold"), money_sum("total_amount").alias("revenue"))
    stock = latest_inventory_position(facts).groupBy("product_id").agg(F.sum("stock_quantity").alias("units"))
    named = products_latest(products).where("product_name IS NOT NULL").select("product_id", "product_name")
    catalogue = named.join(stock, "product_id", "left").groupBy("product_name")
    catalogue = catalogue.agg(F.count("*").alias("product_ids"), F.sum("units").alias("stock_units"))
    both = catalogue.join(sales, "product_name", "full_outer").fillna(0, ["product_ids", "orders", "units_sold", "revenue"])
    return both.select("product_name", "product_ids", "orders", "units_sold", "revenue", "stock_units")
