"""Declared schemas of the retail tables and of quality-check results."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_ORDERS = _struct(
    ("order_id", StringType()),
    ("order_date", StringType()),
    ("customer_id", StringType()),
    ("category", StringType()),
    ("product_name", StringType()),
    ("unit_price", DoubleType()),
    ("quantity", LongType()),
    ("payment_method", StringType()),
    ("status", StringType()),
    ("shipping_city", StringType()),
    ("ingested_at", TimestampNTZType()),
    ("ingest_seq", LongType()),
)

DIM_PRODUCTS = _struct(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("base_price", DoubleType()),
    ("weight_kg", DoubleType()),
    ("is_active", BooleanType()),
    ("created_date", StringType()),
    ("updated_at", TimestampNTZType()),
)

DIM_SUPPLIERS = _struct(
    ("supplier_id", StringType()),
    ("name", StringType()),
    ("country", StringType()),
    ("reliability_score", DoubleType()),
)

FACT_INVENTORY = _struct(
    ("snapshot_date", StringType()),
    ("product_id", StringType()),
    ("supplier_id", StringType()),
    ("stock_quantity", LongType()),
    ("reorder_point", LongType()),
    ("lead_time_days", LongType()),
    ("unit_cost", DoubleType()),
)

DQ_RULES = _struct(
    ("rule_id", LongType()),
    ("suite", StringType()),
    ("table_name", StringType()),
    ("check_type", StringType()),
    ("column_name", StringType()),
    ("min_val", DoubleType()),
    ("max_val", DoubleType()),
    ("threshold", DoubleType()),
    ("ref_table", StringType()),
    ("ref_column", StringType()),
    ("expected_columns", ArrayType(StringType())),
    ("max_age_days", IntegerType()),
)

TABLES = {
    "raw_orders": RAW_ORDERS,
    "dim_products": DIM_PRODUCTS,
    "dim_suppliers": DIM_SUPPLIERS,
    "fact_inventory": FACT_INVENTORY,
    "dq_rules": DQ_RULES,
}

# The seven fields every quality check reports, in order.
CHECK_RESULT = _struct(
    ("check_name", StringType()),
    ("table_name", StringType()),
    ("passed", BooleanType()),
    ("records_checked", LongType()),
    ("records_failed", LongType()),
    ("failure_rate", DoubleType()),
    ("details", StringType()),
)

# Values that break a quality rule, and how many records each one fails.
FAILING_VALUES = StructType(
    [
        *(DQ_RULES[name] for name in ("rule_id", "suite", "table_name", "check_type", "column_name")),
        StructField("text_value", StringType()),
        StructField("number_value", DoubleType()),
        StructField("records_failed", LongType()),
    ]
)

RAW_ORDER_COLUMNS = RAW_ORDERS.fieldNames()
FACT_COLUMNS = FACT_INVENTORY.fieldNames()
