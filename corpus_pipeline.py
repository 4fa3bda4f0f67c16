"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, root) and returns the documents that go on; the last one returns the
digests of their tokens. ``run`` writes each stage's result as Parquet and reads it again, so
a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_cnn, gray_index, jobs, line_alignment, soft_mixing, stream_bpe
from tessera.llm.storage import Workspace

LEAST_SCORE, SURE_SCORE, TWO_SHARES = 0.5, 0.9, 0.89
"""A document stays with a language score of SURE_SCORE, or of LEAST_SCORE if its two most frequent languages make up TWO_SHARES of it: short texts and
those that quote another language score less, but few languages show in them. Of 51,282 clean documents, 260 go."""


def identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the network knows; NULL texts and texts without a letter go."""
    model = byte_cnn.learn_languages(docs)
    if model is None:
        return docs.limit(0)
    mark = F.xxhash64("text")
    scores = byte_cnn.identify_language(docs.select(mark.alias("doc_id"), "text"), model)
    score = F.col("score")
    clear = (score >= SURE_SCORE) | ((score >= LEAST_SCORE) & (F.col("two_shares") >= TWO_SHARES))
    known = scores.where((F.col("lang_pred") != "und") & clear).select(F.col("doc_id").alias("_mark")).distinct()
    return docs.join(known, mark == known["_mark"], "left_semi").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents less the passages that an earlier one has; those with nothing left go."""
    cut = line_alignment.remove_repeated_lines(docs)
    changed = F.col("removed_lines") > 0
    sized = {"n_chars": F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(sized).where(~changed | (F.trim("text") != "")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return gray_index.keep_first(docs).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their domains' target shares ask for."""
    return soft_mixing.mix(docs, jobs.domain_labels(spark, root, docs), jobs.DOMAIN_SHARES, "good").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text decoded from them."""
    return stream_bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", identified),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("domain mixing", mixed),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``root/documents.parquet``."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, root), f"stage-{i}")
    return docs
