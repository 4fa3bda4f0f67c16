"""Automaton scores against the n-gram formula, on texts that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import pytest

from tessera.llm import backoff_model


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", lowered), "<end>"]


def scores_by_formula(rows, order):
    """(number of tokens, known ones, base score, score) of each text by recursion over shorter histories."""
    counts = Counter()
    for _, text, learned in rows:
        words = tokens(text) if learned else []
        counts.update(tuple(words[i : i + k]) for k in range(1, order + 1) for i in range(len(words) - k + 1))
    single = {w[0]: c for w, c in counts.items() if len(w) == 1 and w != ("<start>",)}
    n, v = sum(single.values()), len(single)

    def chance(history, word):
        if not history:
            return single[word] / (n + v) if word in single else max(v, 1) / max(n + v, 1)
        if counts[history] == 0:
            return chance(history[1:], word)
        return backoff_model.KEPT * counts[(*history, word)] / counts[history] + (1 - backoff_model.KEPT) * chance(history[1:], word)

    found = []
    for _, text, _ in rows:
        words = tokens(text)
        base = sum(log10((single.get(w, 0) + 1) / (n + v + 1)) for w in words[1:])
        score = sum(log10(chance(tuple(words[max(0, i - order + 1) : i]), words[i])) for i in range(1, len(words)))
        found.append((len(words) - 1, sum(w in single for w in words[1:]), n, pytest.approx(base), pytest.approx(score)))
    return found


@pytest.mark.parametrize(("order", "bucket"), [(1, 50), (2, 4_000_000), (3, 50)])
def test_scores_equal_the_formula(spark, odd_texts, monkeypatch, order, bucket):
    monkeypatch.setattr(backoff_model, "BUCKET", bucket)
    rng = random.Random(order)
    texts = [*odd_texts, *[" ".join(rng.choices(["The", "the", "cat", "É", "é", "sat", "on", f"new{i}"], k=rng.randint(0, 30))) for i in range(60)]]
    rows = [(i, t, rng.random() < 0.7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, learned boolean, score int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in backoff_model.score_texts(docs, order).collect()}
    assert [found[i] for i in range(len(rows))] == scores_by_formula(rows, order)


def test_no_learned_texts_and_no_texts(spark):
    docs = spark.createDataFrame([(None, "a b", None), (1, None, False)], "doc_id long, text string, learned boolean")
    found = {r.doc_id: r for r in backoff_model.score_texts(docs).collect()}
    assert (found[None].n_tokens, found[1].n_tokens, found[1].train_tokens, found[1].n_known) == (3, 1, 0, 0)
    assert found[None].score == found[None].base_score == 0
    assert backoff_model.score_texts(docs.limit(0)).count() == 0
