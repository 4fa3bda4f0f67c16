"""The operators applied to a folder of tables: ``job(spark, root)`` over ``root/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import backoff_model, byte_cnn, exact_whitening, gray_index, line_alignment, nn_descent, posting_lists, quality, rendezvous, soft_mixing, stream_bpe, token_files
from tessera.llm.storage import Workspace

SHARDS = 40
DOMAIN_SHARES = {"good": 0.9, "poor": 0.05, "toxic": 0.05}
"""Shares of all tokens after mixing."""


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _remainder(key: str, of: int) -> Column:
    """A fixed fold of a key, from the CRC-32 of its decimal digits."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % of


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    rows = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return posting_lists.nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0), 20)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same wording."""
    return gray_index.near_duplicates(_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors that point the same way."""
    return nn_descent.near_duplicate_vectors(_table(spark, root, "embeddings").select("vec_id", "embedding"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out from learning."""
    docs, labels = _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels")
    learned = labels.where(_remainder("doc_id", 3) != 1).select("doc_id", F.col("quality").alias("label"))
    scores = quality.quality_scores(docs, docs.join(learned, "doc_id"))
    return scores.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents written to files, and where each document lies in them."""
    path = Workspace(spark, "tokens").location("ids")
    token_files.write_tokens(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_files.token_offsets(spark, path)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_alignment.remove_repeated_lines(docs)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return stream_bpe.round_trip(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 40 equal shards, and their shard once there are 41."""
    return rendezvous.shard_documents(_table(spark, root, "documents"), [1.0] * SHARDS)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning. Without labels to learn from, all are ``und`` with score 0."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = byte_cnn.learn_languages(docs.where(_remainder("doc_id", 4) != 2))
    found = byte_cnn.identify_language(docs, model) if model else docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def domain_labels(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """(doc_id, text, label): the labelled documents with their domain."""
    label = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return docs.select("doc_id", "text").join(_table(spark, root, "labels").select("doc_id", label.alias("label")), "doc_id")


def domain_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should appear for good text to make up nine tenths of all tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return soft_mixing.mixing_rates(docs, domain_labels(spark, root, docs), DOMAIN_SHARES, "good")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All vectors on their eight strongest directions, scaled to unit variance."""
    found = exact_whitening.whiten(_table(spark, root, "embeddings").select("vec_id", "embedding"), 8)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from learning."""
    held_out = _remainder("doc_id", 7) == 2
    docs = _table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("learned"))
    return backoff_model.score_texts(docs).withColumn("held_out", held_out)
