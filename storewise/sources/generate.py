"""Reproducible table generation for load tests, learnt from an existing table.

A generator first profiles a source table with one Spark aggregation (value
shares of each categorical column, price bands per category, date ranges),
then draws any number of rows with ``spark.range``. Every random value is a
hash of ``(seed, field, row id)``, so a row's content never depends on the
partitioning or on how many rows are generated, and the work spreads over
every executor. Only the profile, which has one entry per distinct value of
a low-cardinality column, reaches the Spark driver, and its size is checked.

Defects are injected by :func:`inject_defects`, which works on any keyed
table: it nulls some values, negates some prices and appends copies of some
rows, each chosen by a hash draw of the row's key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storewise.functions.expressions import cents, iso_date, nan_to_null, numbered
from storewise.schemas import RAW_ORDER_COLUMNS

# A categorical column with more distinct values than this is not a domain
# to draw from; the profile refuses it instead of shipping it to the driver.
MAX_CHOICES = 10_000

_UNIT = float(1 << 53)


def draw(seed: int, field: str, row_id: str | Column) -> Column:
    """Uniform double in [0, 1) from a hash of the seed, the field name and the row id."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    h = F.xxhash64(F.lit(seed), F.lit(field), rid.cast("string"))
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def pick_weighted(u: Column, values: Column, cumulative: Column) -> Column:
    """The value whose cumulative-share interval holds ``u``.

    ``values`` and ``cumulative`` are array columns of equal length, with
    ``cumulative`` rising to 1; the pick stays inside generated code.
    """
    below = F.size(F.filter(cumulative, lambda c: c <= u))
    return F.element_at(values, F.least(below + 1, F.size(values)))


@dataclass(frozen=True)
class Choices:
    """A categorical domain: values and their cumulative shares."""

    values: list
    cumulative: list[float]

    def pick(self, u: Column) -> Column:
        return pick_weighted(u, F.array(*[F.lit(v) for v in self.values]), F.array(*[F.lit(c) for c in self.cumulative]))


def _cumulative(weights: Sequence[float]) -> list[float]:
    total = float(sum(weights))
    run, out = 0.0, []
    for w in weights:
        run += w
        out.append(run / total)
    out[-1] = 1.0
    return out


def value_shares(df: DataFrame, column: str | Column, name: str = "value") -> Choices:
    """Distinct non-null values of a column and their shares of rows, by value."""
    c = F.col(column) if isinstance(column, str) else column
    counts = df.select(c.alias(name)).where(F.col(name).isNotNull()).groupBy(name).count()
    rows = counts.orderBy(name).limit(MAX_CHOICES + 1).collect()
    if not rows:
        raise ValueError(f"no values to draw {name} from")
    if len(rows) > MAX_CHOICES:
        raise ValueError(f"{name} has more than {MAX_CHOICES} distinct values")
    return Choices([r[name] for r in rows], _cumulative([r["count"] for r in rows]))


@dataclass(frozen=True)
class CategoryProfile:
    """Per category: share of rows, price band and brands with their shares."""

    categories: Choices
    price_low: dict[str, float]
    price_high: dict[str, float]
    brands: dict[str, Choices]

    def price(self, category: Column, u: Column) -> Column:
        lo = F.element_at(F.create_map(*[x for k, v in self.price_low.items() for x in (F.lit(k), F.lit(v))]), category)
        hi = F.element_at(F.create_map(*[x for k, v in self.price_high.items() for x in (F.lit(k), F.lit(v))]), category)
        return cents(lo + u * (hi - lo))

    def brand(self, category: Column, u: Column) -> Column:
        def as_map(field):
            pairs = []
            for k, ch in self.brands.items():
                pairs += [F.lit(k), F.array(*[F.lit(x) for x in getattr(ch, field)])]
            return F.create_map(*pairs)

        return pick_weighted(u, F.element_at(as_map("values"), category), F.element_at(as_map("cumulative"), category))


def category_profile(df: DataFrame, price: str, brand: Column) -> CategoryProfile:
    """Category shares, price bands of valid positive prices, and brand shares per category."""
    valid_price = F.when(nan_to_null(price) > 0, nan_to_null(price))
    per_cat = (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("n"), F.min(valid_price).alias("lo"), F.max(valid_price).alias("hi"))
        .orderBy("category")
        .limit(MAX_CHOICES + 1)
        .collect()
    )
    if len(per_cat) > MAX_CHOICES:
        raise ValueError(f"category has more than {MAX_CHOICES} distinct values")
    per_brand = (
        df.where(F.col("category").isNotNull())
        .select("category", brand.alias("brand"))
        .where(F.col("brand").isNotNull())
        .groupBy("category", "brand")
        .count()
        .orderBy("category", "brand")
        .limit(MAX_CHOICES + 1)
        .collect()
    )
    if len(per_brand) > MAX_CHOICES:
        raise ValueError(f"(category, brand) has more than {MAX_CHOICES} distinct values")
    brands: dict[str, list] = {}
    for r in per_brand:
        brands.setdefault(r["category"], []).append((r["brand"], r["count"]))
    return CategoryProfile(
        categories=Choices([r["category"] for r in per_cat], _cumulative([r["n"] for r in per_cat])),
        price_low={r["category"]: float(r["lo"] or 1.0) for r in per_cat},
        price_high={r["category"]: float(r["hi"] or r["lo"] or 1.0) for r in per_cat},
        brands={k: Choices([b for b, _ in v], _cumulative([n for _, n in v])) for k, v in brands.items()},
    )


def singular(category: Column) -> Column:
    """Category name as used inside a product name: the trailing ``s`` dropped."""
    return F.regexp_replace(category, "s$", "")


def _day_span(df: DataFrame, column: Column) -> tuple:
    row = df.select(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError("no valid dates to draw from")
    return row["lo"], max((row["hi"] - row["lo"]).days, 0) + 1


@dataclass(frozen=True)
class OrderProfile:
    """What an order feed looks like: the domains the order generator draws from."""

    categories: CategoryProfile
    cities: Choices
    payments: Choices
    statuses: Choices
    quantities: Choices
    first_day: object
    days: int
    customers: int


def profile_orders(raw: DataFrame) -> OrderProfile:
    """Profile a raw order feed: categories, prices, brands, cities, methods, statuses, dates."""
    placed = iso_date("order_date")
    first_day, days = _day_span(raw, placed)
    customers = raw.select(F.approx_count_distinct("customer_id").alias("n")).first()["n"]
    return OrderProfile(
        categories=category_profile(raw, "unit_price", F.split("product_name", " ").getItem(0)),
        cities=value_shares(raw, F.trim("shipping_city"), "shipping_city"),
        payments=value_shares(raw, "payment_method", "payment_method"),
        statuses=value_shares(raw, F.lower(F.trim("status")), "status"),
        quantities=value_shares(raw.where((F.col("quantity") > 0) & (F.col("quantity") <= 100)), "quantity", "quantity"),
        first_day=first_day,
        days=days,
        customers=max(int(customers or 1), 1),
    )


def generate_orders(spark: SparkSession, profile: OrderProfile, n_orders: int, seed: int = 42) -> DataFrame:
    """``n_orders`` clean orders with the raw feed's schema, one record each.

    Customers are skewed (a power law over the profile's customer count);
    records land minutes to hours after their order day starts, and
    ``ingest_seq`` follows the row id.
    """
    if n_orders < 0:
        raise ValueError("n_orders must not be negative")
    ids = spark.range(n_orders).withColumnRenamed("id", "_id")

    def u(field):
        return draw(seed, field, "_id")

    cat = profile.categories
    category = cat.categories.pick(u("category"))
    day = F.date_add(F.lit(profile.first_day), F.floor(u("order_date") * profile.days).cast("int"))
    customer_no = F.floor(F.pow(u("customer"), F.lit(2.0)) * profile.customers).cast("long") + 1
    model = (F.floor(u("model") * 900) + 100).cast("long").cast("string")
    landed = F.timestamp_add("SECOND", F.floor(u("ingest_delay") * 86_400 / 2).cast("long"), day.cast("timestamp_ntz"))
    out = ids.withColumn("category", category).select(
        F.concat(F.lit("ORD-"), numbered((F.col("_id") + 1), 11)).alias("order_id"),
        F.date_format(day, "yyyy-MM-dd").alias("order_date"),
        F.concat(F.lit("CUST-"), numbered(customer_no, 9)).alias("customer_id"),
        F.col("category"),
        F.concat_ws(" ", cat.brand(F.col("category"), u("brand")), singular(F.col("category")), model).alias("product_name"),
        cat.price(F.col("category"), u("unit_price")).alias("unit_price"),
        profile.quantities.pick(u("quantity")).cast("long").alias("quantity"),
        profile.payments.pick(u("payment_method")).alias("payment_method"),
        profile.statuses.pick(u("status")).alias("status"),
        profile.cities.pick(u("shipping_city")).alias("shipping_city"),
        landed.alias("ingested_at"),
        (F.col("_id") + 1).alias("ingest_seq"),
    )
    return out.select(*RAW_ORDER_COLUMNS)


def inject_defects(
    df: DataFrame,
    key: str,
    seed: int = 42,
    null_columns: Sequence[str] = ("customer_id",),
    null_rate: float = 0.02,
    price_column: str | None = "unit_price",
    negate_rate: float = 0.01,
    copy_rate: float = 0.01,
) -> DataFrame:
    """A dirty copy of a keyed table.

    Each row's defects are decided by hash draws of its key: ``null_rate`` of
    rows lose each of ``null_columns``, ``negate_rate`` get a negated price,
    and ``copy_rate`` of the (defective) rows are appended once more as
    verbatim copies. The copies are a filter and a union, so they never
    gather in one task.
    """
    k = F.col(key)
    changes = {c: F.when(draw(seed, f"null:{c}", k) < null_rate, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in null_columns}
    if price_column:
        changes[price_column] = F.when(draw(seed, "negate", k) < negate_rate, -F.col(price_column)).otherwise(
            F.col(price_column)
        )
    dirty = df.withColumns(changes)
    copies = dirty.where(draw(seed, "copy", k) < copy_rate)
    return dirty.unionByName(copies)


def generate_raw_orders(spark: SparkSession, profile: OrderProfile, n_orders: int, seed: int = 42, **defects) -> DataFrame:
    """Generated orders with the feed's defects: missing customers, negative prices, re-deliveries."""
    return inject_defects(generate_orders(spark, profile, n_orders, seed), "order_id", seed, **defects)


@dataclass(frozen=True)
class ProductProfile:
    """What a product catalogue looks like."""

    categories: CategoryProfile
    active_share: float
    first_day: object
    days: int
    weight_low: float
    weight_high: float


def profile_products(products: DataFrame) -> ProductProfile:
    row = products.agg(
        F.avg(F.col("is_active").cast("double")).alias("active"),
        F.min(nan_to_null("weight_kg")).alias("wlo"),
        F.max(nan_to_null("weight_kg")).alias("whi"),
    ).first()
    first_day, days = _day_span(products, iso_date("created_date"))
    return ProductProfile(
        categories=category_profile(products, "base_price", F.col("brand")),
        active_share=float(row["active"] if row["active"] is not None else 0.9),
        first_day=first_day,
        days=days,
        weight_low=float(row["wlo"] if row["wlo"] is not None else 0.1),
        weight_high=float(row["whi"] if row["whi"] is not None else 30.0),
    )


def generate_products(spark: SparkSession, profile: ProductProfile, n_products: int, seed: int = 42) -> DataFrame:
    """``n_products`` catalogue rows: brand and price depend on the category."""
    ids = spark.range(n_products).withColumnRenamed("id", "_id")

    def u(field):
        return draw(seed, field, "_id")

    cat = profile.categories
    created = F.date_add(F.lit(profile.first_day), F.floor(u("created") * profile.days).cast("int"))
    model = (F.floor(u("model") * 900) + 100).cast("long").cast("string")
    return (
        ids.withColumn("category", cat.categories.pick(u("category")))
        .withColumn("brand", cat.brand(F.col("category"), u("brand")))
        .select(
            F.concat(F.lit("PROD-"), numbered((F.col("_id") + 1), 9)).alias("product_id"),
            F.concat_ws(" ", F.col("brand"), singular(F.col("category")), model).alias("product_name"),
            "category",
            "brand",
            cat.price(F.col("category"), u("base_price")).alias("base_price"),
            cents(F.lit(profile.weight_low) + u("weight") * (profile.weight_high - profile.weight_low)).alias("weight_kg"),
            (u("active") < profile.active_share).alias("is_active"),
            F.date_format(created, "yyyy-MM-dd").alias("created_date"),
            F.timestamp_add("SECOND", F.floor(u("updated") * 180 * 86_400).cast("long"), created.cast("timestamp_ntz")).alias(
                "updated_at"
            ),
        )
    )


def dense_keys(dim: DataFrame, key: str, buckets: int = 64) -> tuple[DataFrame, int]:
    """Distinct non-null keys of a dimension numbered 0..n-1, and n.

    Keys are hashed into ``buckets``, numbered by ``row_number`` inside each
    bucket and shifted by the running count of the buckets before it, so no
    global window funnels the dimension through one task.
    """
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sizes = keys.groupBy("_b").count().orderBy("_b").collect()
    offsets, run = [], 0
    for r in sizes:
        offsets.append((int(r["_b"]), run))
        run += int(r["count"])
    if run == 0:
        raise ValueError(f"no {key} values to draw from")
    offset_of = F.create_map(*[x for b, o in offsets for x in (F.lit(b), F.lit(o))])
    numbered = keys.withColumn(
        "_idx", F.element_at(offset_of, F.col("_b")) + F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1
    ).drop("_b")
    return numbered, run


def generate_inventory(
    spark: SparkSession,
    products: DataFrame,
    suppliers: DataFrame,
    n_records: int,
    seed: int = 42,
    first_day: str = "2025-07-01",
    days: int = 184,
) -> DataFrame:
    """``n_records`` snapshots whose keys are drawn uniformly, with replacement, from the dimensions.

    Each fact draws a dense index per dimension and equi-joins the numbered
    distinct keys, so sampling is a join that Spark distributes (a broadcast
    when the numbered keys are small, a shuffle join otherwise).
    """
    prod_keys, n_prod = dense_keys(products, "product_id")
    sup_keys, n_sup = dense_keys(suppliers, "supplier_id")
    ids = spark.range(n_records).withColumnRenamed("id", "_id")

    def u(field):
        return draw(seed, field, "_id")

    facts = ids.select(
        "_id",
        F.floor(u("product") * n_prod).cast("int").alias("_p"),
        F.floor(u("supplier") * n_sup).cast("int").alias("_s"),
        F.date_format(F.date_add(F.lit(first_day).cast("date"), F.floor(u("day") * days).cast("int")), "yyyy-MM-dd").alias(
            "snapshot_date"
        ),
        F.floor(u("stock") * 500).cast("long").alias("stock_quantity"),
        (F.floor(u("reorder") * 41) + 10).cast("long").alias("reorder_point"),
        (F.floor(u("lead") * 14) + 1).cast("long").alias("lead_time_days"),
        cents(F.lit(5.0) + u("cost") * 795.0).alias("unit_cost"),
    )
    joined = facts.join(prod_keys.withColumnRenamed("_idx", "_p"), "_p").join(sup_keys.withColumnRenamed("_idx", "_s"), "_s")
    return joined.select(
        "snapshot_date", "product_id", "supplier_id", "stock_quantity", "reorder_point", "lead_time_days", "unit_cost"
    )
