"""Learned models over cleaned orders, trained and applied with Spark ML.

Training runs as distributed Spark ML jobs (k-means|| initialisation and
Lloyd iterations, L-BFGS logistic regression), each pass a map over the
partitions plus a small reduce of per-partition sums; no raw row leaves
its executor. Train and held-out rows are split by a hash of the order or
customer id, so the split is the same under any partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.functions.expressions import money_sum
from storewise.operators.approx import hash_uniform

# Statuses counted as a failed order for the return-risk model.
FAILED_STATUSES = ("returned", "cancelled")


# --- customer segments ---------------------------------------------------------

RFM_COLUMNS = ["recency_days", "frequency", "monetary"]


def customer_rfm(enriched: DataFrame) -> DataFrame:
    """Recency, frequency and spend per customer over revenue orders.

    Recency is days from the customer's last dated revenue order to the
    newest order date in the table; a customer without any dated revenue
    order counts as the oldest possible (the table's full date span).
    """
    rev = enriched.where(F.col("is_revenue"))
    per_customer = materialize(
        rev.groupBy("customer_id").agg(
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum("total_amount").alias("monetary"),
        ),
        "customer_rfm",
    )
    span = per_customer.agg(F.min("_first").alias("lo"), F.max("_last").alias("hi")).first()
    if span["hi"] is None:
        newest, oldest = F.lit(None).cast("date"), F.lit(None).cast("date")
    else:
        newest, oldest = F.lit(span["hi"].date()), F.lit(span["lo"].date())
    recency = F.datediff(newest, F.coalesce(F.to_date("_last"), oldest))
    return per_customer.select(
        "customer_id", F.coalesce(recency, F.lit(0)).alias("recency_days"), "frequency", "monetary"
    )


def segment_pipeline(k: int, seed: int) -> Pipeline:
    """log1p of each RFM measure, standardised, then k-means."""
    logs = [f"_log_{c}" for c in RFM_COLUMNS]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=logs, outputCol="_rfm"),
            StandardScaler(inputCol="_rfm", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=40, featuresCol="features", predictionCol="_cluster"),
        ]
    )


def with_log_rfm(rfm: DataFrame) -> DataFrame:
    return rfm.withColumns({f"_log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in RFM_COLUMNS})


def customer_segments(
    enriched: DataFrame, k: int = 4, seed: int = 7, partitions: int | None = None
) -> tuple[DataFrame, PipelineModel]:
    """Customers with their RFM measures and a segment from 0 (lowest spend) to k − 1.

    Segments are k-means clusters of the standardised log measures,
    numbered by their centre's spend so the labels are stable across runs.
    k-means|| samples its starting centres partition by partition, so the
    per-customer table is first hash-partitioned by customer id into a
    fixed number of partitions (default: the session's shuffle partitions)
    and sorted within them; the same seed then gives the same segments
    however the orders were partitioned.
    """
    spark = enriched.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rfm = (
        with_log_rfm(customer_rfm(enriched))
        .repartition(n, "customer_id")
        .sortWithinPartitions("customer_id")
    )
    model = segment_pipeline(k, seed).fit(rfm)
    centres = model.stages[-1].clusterCenters()
    by_spend = sorted(range(len(centres)), key=lambda i: float(centres[i][2]))
    relabel = F.create_map(*[x for rank, i in enumerate(by_spend) for x in (F.lit(i), F.lit(rank))])
    scored = model.transform(rfm)
    out = scored.select(
        "customer_id",
        *RFM_COLUMNS,
        relabel[F.col("_cluster")].alias("segment"),
    )
    return out, model


# --- return risk -----------------------------------------------------------------

RISK_CATEGORICAL = ["category", "payment_method", "shipping_city"]


@dataclass(frozen=True)
class RiskModel:
    model: PipelineModel
    scored: DataFrame


def risk_features(enriched: DataFrame, held_out: float, seed: int) -> DataFrame:
    """Model inputs and label per cleaned order, with a hash-drawn train/held-out split."""
    status = F.lower(F.trim("status"))
    failed = status.isin(*FAILED_STATUSES)
    return enriched.select(
        "order_id",
        *RISK_CATEGORICAL,
        "unit_price",
        "quantity",
        "status",
        # How a pending order ends is not known yet.
        F.when(status != "pending", failed.cast("double")).alias("label"),
        F.log1p(F.coalesce(F.col("unit_price"), F.lit(0.0))).alias("_log_price"),
        F.col("unit_price").isNull().cast("double").alias("_price_missing"),
        F.log1p(F.coalesce(F.col("quantity"), F.lit(0)).cast("double")).alias("_log_quantity"),
        F.when(hash_uniform(F.col("order_id"), seed) < held_out, "held_out").otherwise("train").alias("split"),
    )


def risk_pipeline(reg: float = 0.01) -> Pipeline:
    indexed = [f"_{c}_idx" for c in RISK_CATEGORICAL]
    encoded = [f"_{c}_vec" for c in RISK_CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=RISK_CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, "_log_price", "_price_missing", "_log_quantity"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )


def return_risk(enriched: DataFrame, held_out: float = 0.2, seed: int = 11) -> RiskModel:
    """Fit the chance that an order ends returned or cancelled, and score every cleaned order.

    Trained on the train split of orders with a known status; every order,
    held-out ones and those without status included, gets ``return_risk``.
    """
    data = materialize(risk_features(enriched, held_out, seed), "return_risk_features")
    model = risk_pipeline().fit(data.where((F.col("split") == "train") & F.col("label").isNotNull()))
    scored = model.transform(data).select(
        "order_id",
        *RISK_CATEGORICAL,
        "unit_price",
        "quantity",
        "status",
        F.col("label").cast("boolean").alias("returned_or_cancelled"),
        "split",
        vector_to_array("probability")[1].alias("return_risk"),
    )
    return RiskModel(model=model, scored=scored)
