"""Product recommendations learned from who bought what.

Alternating least squares on purchase counts places customers and products in
one space of tastes, without ever pairing the products of a customer, so an
account with a tenth of all orders costs no more than its purchases. Customers
are then grouped by taste. Each group has a bounded list of the products that
suit its centre best, and each customer ranks that list by their own taste.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.operators.sizing import broadcast_if_small

RANK, ROUNDS, SEED = 16, 8, 42
TASTE_GROUPS, LISTED = 64, 300
#: Buckets in which values are numbered apart; the places where buckets start fit any task.
BUCKETS = 4096


def with_number(values: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct non-null values of ``column``, numbered from 0 without gaps; no task sees them all."""
    bucket = F.pmod(F.xxhash64(column), F.lit(BUCKETS)).alias("_bucket")
    found = materialize(values.select(column, bucket).where(F.col(column).isNotNull()).distinct(), "numbered-values")
    starts = found.groupBy("_bucket").agg(F.count("*").alias("_n"))
    starts = starts.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1
    return found.withColumn("_place", place).join(F.broadcast(starts), "_bucket").select(column, (F.col("_start") + F.col("_place")).cast("int").alias(name))


def _group_lists(products: DataFrame, centres: np.ndarray, listed: int) -> pd.DataFrame:
    """For each taste group, the ``listed`` products that suit its centre best, with their places in taste space."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = np.stack(batch["features"].to_numpy())
            scores = places @ centres.T
            top = np.argsort(-scores, axis=0, kind="stable")[:listed]
            for group in range(len(centres)):
                mine = top[:, group]
                yield pd.DataFrame({"taste": group, "id": batch["id"].to_numpy()[mine], "fit": scores[mine, group], "features": list(places[mine])})

    found = products.mapInPandas(best, "taste int, id int, fit double, features array<float>")
    order = Window.partitionBy("taste").orderBy(F.desc("fit"), "id")
    return found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= listed).drop("_n").toPandas()


def _personal_lists(customers: DataFrame, lists: pd.DataFrame, k: int) -> DataFrame:
    """Each customer's ``k`` best products of their group's list without those they ``owned``, in one row per customer."""
    by_group = {taste: (g["id"].to_numpy(), np.stack(g["features"].to_numpy())) for taste, g in lists.sort_values("id").groupby("taste")}
    shared = customers.sparkSession.sparkContext.broadcast(by_group)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for taste, mine in batch.groupby("taste"):
                ids, places = shared.value[taste]
                scores = np.stack(mine["features"].to_numpy()) @ places.T
                owned = np.concatenate(mine["owned"].to_list()).astype(int)
                rows, columns = np.repeat(np.arange(len(mine)), mine["owned"].map(len)), np.searchsorted(ids, owned).clip(max=len(ids) - 1)
                hit = ids[columns] == owned
                scores[rows[hit], columns[hit]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                fits = np.take_along_axis(scores, best, axis=1).astype(float)
                found = (fits > -np.inf).sum(axis=1)
                products, fits = ([row[:n] for row, n in zip(side, found, strict=True)] for side in (ids[best], fits.clip(min=-1.0)))
                yield pd.DataFrame({"customer_id": mine["customer_id"].to_numpy(), "customer": mine["customer"].to_numpy(), "products": products, "scores": fits})

    return customers.mapInPandas(rank, "customer_id string, customer int, products array<int>, scores array<double>")


def recommend_products(enriched: DataFrame, k: int = 5) -> DataFrame:
    """``k`` products for every customer with revenue orders that they haven't bought, best first.

    A customer who has bought all products of their group's list gets others
    in no special order, with a score of -2. Fewer than ``k`` come back only if
    fewer are left to buy. No orders give no rows.
    """
    bought = enriched.where("is_revenue AND customer_id IS NOT NULL AND product_name IS NOT NULL")
    bought = materialize(bought.groupBy("customer_id", "product_name").agg(F.count("*").cast("float").alias("times")), "purchases")
    if bought.isEmpty():
        return bought.select("customer_id", F.lit(0).alias("position"), "product_name", F.lit(0.0).alias("score"))
    names = materialize(with_number(bought, "product_name", "product"), "products")
    people = materialize(with_number(bought, "customer_id", "customer"), "customers")
    purchases = materialize(bought.join(names, "product_name").join(people, "customer_id").select("customer", "product", "times"), "purchases")

    learner = ALS(rank=RANK, maxIter=ROUNDS, seed=SEED, implicitPrefs=True, alpha=10.0, userCol="customer", itemCol="product", ratingCol="times")
    model = learner.fit(purchases)
    # Only the direction of a taste decides which products come first.
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x * x))
    direction = array_to_vector(F.transform("features", lambda x: x / F.greatest(length, F.lit(1e-9))))
    groups = KMeans(k=TASTE_GROUPS, seed=SEED, maxIter=5, solver="row", featuresCol="direction", predictionCol="taste").fit(model.userFactors.withColumn("direction", direction))
    lists = _group_lists(model.itemFactors, np.array(groups.clusterCenters()), LISTED)

    # At most LISTED products per group; what else a customer bought can't be recommended anyway.
    listed = F.broadcast(bought.sparkSession.createDataFrame(lists[["id"]].drop_duplicates().rename(columns={"id": "product"}), "product int"))
    owned = purchases.join(listed, "product", "left_semi").groupBy("customer").agg(F.collect_list("product").alias("owned"))
    customers = model.userFactors.withColumnRenamed("id", "customer").join(owned, "customer", "left").join(people, "customer")
    customers = groups.transform(customers.withColumn("direction", direction))
    suited = customers.select("customer_id", "customer", "taste", "features", F.coalesce("owned", F.array().cast("array<int>")).alias("owned"))
    suited = materialize(_personal_lists(suited, lists, k), "suited-products")
    fresh = suited.select("customer_id", F.posexplode(F.arrays_zip("products", "scores")).alias("place", "found"))
    fresh = fresh.select("customer_id", (F.col("place") + 1).alias("position"), F.col("found.products").alias("product"), F.col("found.scores").alias("score"))
    fresh = fresh.join(F.broadcast(names.join(listed, "product", "left_semi")), "product")

    # Any k + bought products hold k that are new to the customer, unless they bought nearly all.
    n_products = names.count()
    short = broadcast_if_small(suited.where(F.size("products") < k).drop("scores"))
    taken = purchases.join(short, "customer").select("customer_id", "customer", "product", "products")
    short = taken.groupBy("customer_id", "customer", "products").agg(F.count("*").alias("bought"))
    steps = F.sequence(F.lit(0), F.least(F.col("bought") + 2 * k, F.lit(n_products)) - 1)
    start = F.pmod(F.xxhash64("customer"), F.lit(n_products))
    others = short.select("customer_id", "customer", "products", F.explode(steps).alias("step"), start.alias("start"))
    others = others.withColumn("product", F.pmod(F.col("start") + F.col("step"), F.lit(n_products)).cast("int"))
    others = others.where(~F.array_contains("products", F.col("product"))).join(taken.select("customer", "product"), ["customer", "product"], "left_anti")
    place = F.size("products") + F.row_number().over(Window.partitionBy("customer").orderBy("step"))
    others = others.withColumn("position", place).where(F.col("position") <= k).withColumn("score", F.lit(-2.0)).join(names, "product")

    columns = ["customer_id", F.col("position").cast("int").alias("position"), "product_name", "score"]
    return fresh.select(columns).union(others.select(columns))
