"""Queries of this subpackage over the tables under a root folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.catalog import read_table, scratch_dir
from storewise.llm import language_id, neighbour_graph, packing, prefix_bpe, prefix_forest, repeated_passages, shingle_join, token_files, toxicity, window_filling
from storewise.llm.tokens import tokenizer_path


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to packed token files, read them back and describe where each document lies."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return neighbour_graph.near_duplicate_vectors(read_table(spark, root, "embeddings"), 0.95)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0)


def filled_windows(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in windows of 1024 tokens without padding."""
    return window_filling.fill_windows(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0)


def _fold(folds: int) -> Column:
    """A number below ``folds`` that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(True))
    found = language_id.identify_languages(docs, ~held_out, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected")


def labelled_toxicity(docs: DataFrame, labels: DataFrame, learned: Column) -> toxicity.NearestExamples | None:
    """Learn toxicity from the labelled documents that ``learned`` selects."""
    return toxicity.learn_toxicity(labels.where(learned).select("doc_id", F.col("toxic").alias("label")), docs)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(_fold(4) == 2, F.lit(True))
    index = labelled_toxicity(docs, labels, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of("text", index, docs).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", "held_out", "found.score", (score >= 0.3).cast("int").alias("predicted"), "found.evidence")


def encoded_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document, with digests of its ids and of the decoded bytes."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = prefix_bpe.decode_documents(prefix_bpe.encode_documents(read_table(spark, root, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return prefix_forest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 35 words that occur elsewhere too."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"), 35)
    return found.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles have a similarity of 0.75 or more."""
    return shingle_join.near_duplicate_texts(read_table(spark, root, "documents"), words_each=5, percent=75)
