"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.catalog import materialize, read_table
from storewise.llm import language_id, packing, repeated_passages, shingle_join, toxicity
from storewise.llm.queries import labelled_toxicity
from storewise.llm.tokens import tokenizer_path

#: Documents whose chance of being toxic reaches this are left out.
TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that resemble those labelled toxic."""
    index = labelled_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    scored = docs.withColumn("_toxicity", toxicity.toxicity_of("text", index, docs))
    return scored.where(F.col("_toxicity.score") < TOXIC_FROM).drop("_toxicity")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are in none of the known languages, or have no letters."""
    return language_id.identify_languages(docs, F.lit(True), docs.columns).where(~F.col("language.rejected")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = shingle_join.near_duplicate_texts(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents with nothing else left go."""
    found = repeated_passages.remove_repeated_passages(docs)
    cut = F.col("passages.n_removed") > 0
    text = F.when(cut, F.col("passages.kept")).otherwise(F.col("text"))
    changed = found.withColumns({"text": text, "n_chars": F.when(cut, F.length("passages.kept")).otherwise(F.col("n_chars")).cast("long")})
    return changed.where(~cut | (F.col("passages.kept") != "")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
