"""Mixing documents so that the token totals of their domains meet targets.

No document belongs to one domain: a classifier learned from a table of labelled documents gives the
probability of each. Every document gets a rate, how often it should appear, such that the
expected tokens of each domain (rate x tokens x probability, summed) match the target. The rates are found by
projected gradient steps for the least squares of the mismatch, each one grouped sum over the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import labelled_texts
from tessera.llm.storage import Workspace
from tessera.llm.subword_model import class_probabilities, train_subword_model

SAMPLE = 1500
"""Labelled documents of each domain that the classifier sees at most."""
STEPS = 40
TOLERANCE = 1e-4


def rate_column(steps: list[np.ndarray]) -> Column:
    """The rate after some gradient steps from 1, kept from falling below 0 after each."""
    rate = F.lit(1.0)
    for step in steps:
        slope = sum((F.element_at("chances", k + 1) * float(g) for k, g in enumerate(step)), F.lit(0.0))
        rate = F.greatest(rate - slope, F.lit(0.0))
    return rate


def fit_rates(members: DataFrame, targets: np.ndarray) -> list[np.ndarray]:
    """Gradient steps that bring the domain totals of ``members`` (n_words, chances) to ``targets``.

    The steps are scaled by the overlap of the domains among documents whose rate is above 0. They end when
    every total is within TOLERANCE of its target, relative to the sum of targets, or after STEPS.
    A domain that no document belongs to can't be filled and stays short.
    """
    k = len(targets)
    steps: list[np.ndarray] = []
    chance = [F.element_at("chances", i + 1) for i in range(k)]
    while len(steps) < STEPS:
        weighted = members.select("n_words", "chances", rate_column(steps).alias("rate"))
        size = F.col("n_words").cast("double")
        sums = [F.sum(F.col("rate") * size * c) for c in chance]
        overlap = [F.sum(F.when(F.col("rate") > 0, size * chance[i] * chance[j])) for i in range(k) for j in range(i, k)]
        row = [float(x or 0) for x in weighted.agg(*sums, *overlap).first()]
        excess = np.array(row[:k]) - targets
        if np.abs(excess).max() <= TOLERANCE * targets.sum():
            break
        gram = np.zeros((k, k))
        gram[np.triu_indices(k)] = row[k:]
        gram = np.maximum(gram, gram.T) + np.eye(k) * (1e-6 * max(gram.max(), 1.0))
        steps.append(np.linalg.solve(gram, excess))
    return steps


def mixing_rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], whole: str, slack: float = 1.1) -> DataFrame:
    """How often each document (doc_id, text) should appear for domains to have ``shares`` of all tokens.

    ``labelled`` (doc_id, text, label) teaches the domains, which are the keys of ``shares``. The total is
    chosen so that the domain ``whole`` keeps ``slack`` times its tokens: its documents are not thinned out.

    Returns doc_id, n_words, domains (the labels), chances (their probabilities), rate, and copies: the rate
    rounded up or down by the hash of doc_id, so that copies average to the rate. A NULL or
    empty text has no words and does not count in the totals. Equal texts get equal rates. Without labelled documents
    of two domains every rate is 1.
    """
    work = Workspace(docs.sparkSession, "mixing")
    labelled = labelled.where(F.col("label").isin(list(shares)))
    sample = labelled_texts(labelled, SAMPLE, texts=docs)
    labels = sorted({label for _, label in sample})
    if len(labels) < 2 or whole not in labels:
        one = F.lit(1.0)
        words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != ""))
        return docs.select(F.col("doc_id").cast("long"), words.cast("long").alias("n_words"), F.array(F.lit(whole)).alias("domains"), F.array(one).alias("chances"), one.alias("rate"), F.lit(1).alias("copies"))
    model = train_subword_model(sample).expect({r[0]: r[1] for r in labelled.groupBy("label").count().collect()})
    members = work.save(class_probabilities(docs, model), "members")
    share = np.array([shares[label] for label in labels])
    share = share / share.sum()
    kept = members.agg(F.sum(F.col("n_words") * F.element_at("chances", labels.index(whole) + 1))).first()[0] or 0.0
    steps = fit_rates(members, share * slack * kept / share[labels.index(whole)])
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("copies")), 11) / 2.0**53
    rated = members.withColumn("rate", rate_column(steps))
    copies = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return rated.select("doc_id", "n_words", F.array(*map(F.lit, labels)).alias("domains"), "chances", "rate", copies.cast("int").alias("copies"))


def mix(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], whole: str) -> DataFrame:
    """The documents with their columns, each as often as ``mixing_rates`` says.

    Rows that share a doc_id, or have none, appear as often as the most frequent of them.
    """
    copies = mixing_rates(docs, labelled, shares, whole).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    often = docs.join(copies, docs["doc_id"].eqNullSafe(copies["id"])).where(copies["copies"] > 0)
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    return often.select(row, F.explode(F.sequence(F.lit(1), copies["copies"]))).select("row.*")
