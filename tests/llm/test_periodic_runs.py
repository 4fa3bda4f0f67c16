"""Periodic runs against a search over all periods, on texts that the tests make up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tessera.llm import periodic_runs


def runs_by_brute_force(words, least):
    """(start, length, period) of all runs of ``least`` words and three periods."""
    found = []
    for p in range(1, len(words) // 3 + 1):
        equal = [a == b for a, b in zip(words, words[p:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + p
                stretch = words[start : start + length]
                if length >= max(least, 3 * p) and all(stretch[q:] != stretch[:-q] for q in range(1, p)):
                    found.append((start, length, p))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_text(rng):
    words, kinds = [], rng.choice([1, 2, 3, 8])
    while len(words) < rng.randint(0, 200):
        block = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 20))]
        words += (block * rng.randint(1, 6))[: rng.randint(1, 100)]
        words += [f"v{rng.randrange(9)}" for _ in range(rng.randint(0, 4))]
    return "".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in words)


@pytest.mark.parametrize("least", [3, 24])
def test_runs_equal_brute_force(spark, odd_texts, least):
    rng = random.Random(7)
    texts = [*odd_texts, *[repetitive_text(rng) for _ in range(300)], "a b c " * 7 + "a b", "a b c " * 8 + "a b"]
    # The further column is named like one of the result's.
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "x " * 30, 0)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs.remove_runs(docs.repartition(3), least).collect()}
    assert len(found) == len(texts) + 1 and found[None].text == "x"
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_brute_force(words, least) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].n_words == len(words) and found[i].text == without_repeats(words, runs)


def test_no_documents(spark):
    assert periodic_runs.remove_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_grammar_derives_every_place_of_a_symbol():
    words = np.random.default_rng(1).integers(0, 3, 500)
    for symbol, start, middle, end in periodic_runs.re_pair(words):
        assert (start < middle).all() and (middle < end).all()
        for s in np.unique(symbol):
            assert len({words[a:b].tobytes() for a, b in zip(start[symbol == s], end[symbol == s])}) == 1
    assert (start[0], end[0]) == (0, len(words))
