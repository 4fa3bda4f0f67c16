"""Quality scores of documents, learned from labelled ones with subword embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import labelled_texts
from tessera.llm.subword_model import class_probabilities, train_subword_model

SAMPLE = 3000
"""Labelled documents of each class that training sees at most."""


def quality_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) for every whole text of ``docs`` (doc_id, text).

    ``labelled`` (doc_id, text, label) has label 1 for good ones among ``docs`` and 0 for others. ``score`` is the
    probability of label 1 and ``predicted`` is 1 from 0.5 on. A NULL or empty text gets the score of a
    document without features. If only one label is known, all documents get it.
    """
    sample = labelled_texts(labelled.where(F.col("label").isin(0, 1)), SAMPLE, texts=docs)
    known = sorted({label for _, label in sample})
    if len(known) < 2:
        chance = F.lit(float(known[0]) if known else 0.5)
        scored = docs.select(F.col("doc_id").cast("long"), chance.alias("score"))
    else:
        scored = class_probabilities(docs, train_subword_model(sample)).select("doc_id", F.element_at("chances", 2).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
