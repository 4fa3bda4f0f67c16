"""Log-probabilities of texts under an n-gram model of all learned texts.

The model is an automaton: its states are the word sequences that learned texts have, an arc leads from each to every word that
followed it, and a failure arc leads to the sequence without its first word, at the price of a factor. The whole
automaton grows with the corpus, so no machine holds it. Texts are cut into blocks, the counts of all n-grams are summed
up in buckets, and each block gets back those of its own n-grams: the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import Workspace
from tessera.llm.words import split_words

ORDER = 2
"""Words in the longest n-gram."""
KEPT = 0.5
"""Share of the probability that a state gives to the words seen after it; the rest is left to the state its failure arc leads to."""
BUCKET = 2_000_000
"""Tokens for each bucket of n-grams."""
BLOCK = 1 << 20
"""Bytes of text in a block; a longer text is a block of its own."""

START, END = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9E3779B97F4A7C15)
"""Hashes that stand for the begin and the end of a text."""


def _pack(x: np.ndarray, kind: str = "<i8") -> bytes:
    """The lowest bytes of all numbers first, then the second ones, and so on: most of the later ones are zero and take no space."""
    return x.astype(kind).view(np.uint8).reshape(len(x), -1).T.tobytes()


def _unpack(data: pa.Scalar, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word codes, a block each row; the greatest code is the end of a text."""
    for batch in batches:
        for rows, codes, words, bounds in split_words(batch["text"], lower=True, size=BLOCK):
            hashes = np.r_[pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object)), END].view(np.int64)
            ends = bounds[1:] + np.arange(1, len(bounds))
            coded = _pack(np.insert(codes, bounds[1:], len(words)), "<i4")
            lists = [batch["doc_id"][rows], batch["learned"][rows], ends.astype(np.int32), hashes]
            columns = [pa.array([uuid.uuid4().int >> 65]), pa.array([coded])]
            columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x)) for x in lists]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "codes", "doc_id", "learned", "ends", "words"])


class _Grams:
    """The n-grams of a block: for each length the distinct ones, and which of them ends at each place.

    Every text begins with a place for its start, from which n-grams may begin; ``at`` is -1 where an n-gram would reach further back.
    Keys have 56 bits, of which the last two tell words from starts and longer n-grams.
    """

    def __init__(self, row: dict[str, pa.Scalar], order: int):
        self.ends, words = (row[k].values.to_numpy() for k in ("ends", "words"))
        codes = _unpack(row["codes"], "<i4")
        self.begins = np.r_[0, self.ends[:-1]]
        self.codes = np.insert(codes, self.begins, len(words))
        self.starts = self.begins + np.arange(len(self.begins))
        self.learned = np.repeat(np.array(row["learned"].as_py(), bool), self.ends - self.begins + 1)
        word = np.r_[words.view(np.uint64), START][self.codes]
        age = np.arange(len(word)) - np.repeat(self.starts, self.ends - self.begins + 1)
        key, self.keys, self.at, self.first = word, [], [], []
        for k in range(order):
            if k:
                key = np.r_[np.uint64(0), key[:-1]] * np.uint64(0xBF58476D1CE4E5B9) + word
                key = (key ^ (key >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                key ^= key >> np.uint64(29)
            places = np.flatnonzero(age >= k)
            distinct, first, at = np.unique(key[places] >> np.uint64(10), return_index=True, return_inverse=True)
            self.keys.append(distinct << np.uint64(2) | np.uint64(min(k, 1)))
            self.first.append(places[first])
            self.at.append(np.full(len(word), -1))
            self.at[k][places] = at
        self.keys[0][self.at[0][self.starts]] |= np.uint64(2)

    def by_bucket(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All keys, their ascending order, the buckets that have some, and where each of these begins in the order."""
        keys = np.concatenate(self.keys)
        order = np.argsort(keys, kind="stable")
        return keys, order, *np.unique((keys[order] >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(32), return_index=True)


def _total(group: pa.Table) -> pa.Table:
    """Sums the counts of equal keys in a bucket, and returns them in the order in which each block sent its keys."""
    keys, counts = [_unpack(k) for k in group["keys"]], np.concatenate([_unpack(c) for c in group["counts"]])
    distinct, at = np.unique(np.concatenate(keys).view(np.uint64), return_inverse=True)
    sums = np.bincount(at, counts, len(distinct)).astype(np.int64)
    words = sums[distinct & np.uint64(3) == 0]
    once = np.arange(len(group)) == 0
    totals = [_pack(x) for x in np.split(sums[at], np.cumsum([len(k) for k in keys])[:-1])]
    columns = [group["bucket"], group["block"], pa.array(totals), pa.array(once * (words > 0).sum()), pa.array(once * words.sum())]
    return pa.Table.from_arrays(columns, names=["bucket", "block", "totals", "words", "tokens"])


class Automaton:
    """The states and arcs that the texts of a block can reach.

    State 0 has no history; the others are numbered like the n-grams, from 1. ``weight`` and ``target`` belong to the arc that ends in an
    n-gram, whose word then is the last one read.
    """

    def __init__(self, grams: _Grams, counts: list[np.ndarray], tokens: int, words: int):
        self._codes = len(grams.keys[0]) + 1
        offset = np.cumsum([1, *map(len, counts)])
        chance = counts[0] / max(tokens + words, 1)
        weights, targets, failures, arcs = [], [], [np.zeros(1, np.int64)], {}
        for k, (count, first) in enumerate(zip(counts, grams.first, strict=True)):
            shorter = grams.at[k - 1][first] if k else None
            state = np.zeros(len(count), np.int64)
            if k:
                history = grams.at[k - 1][first - 1]
                state = offset[k - 1] + history
                chance = KEPT * count / np.maximum(counts[k - 1][history], 1) + (1 - KEPT) * chance[shorter]
            own = offset[k] + np.arange(len(count))
            longest = k == len(counts) - 1
            back = offset[k - 1] + shorter if k else np.zeros(len(count), np.int64)
            seen = np.flatnonzero(count > 0)
            arcs |= zip((state * self._codes + grams.codes[first])[seen].tolist(), own[seen].tolist(), strict=True)
            weights.append(np.log10(np.maximum(chance, 1e-300)))
            targets.append(back if longest else own)
            failures.append(back)
        self._arcs = arcs
        self._weight, self._target, self._failure = (memoryview(np.concatenate(x)) for x in ([[0.0], *weights], [[0], *targets], failures))
        self._unknown = float(np.log10(max(words, 1) / max(tokens + words, 1)))
        start = grams.at[0][grams.starts[0]]
        self.start = int(offset[0] + start) if len(counts) > 1 and counts[0][start] > 0 else 0

    def score(self, codes: list[int]) -> float:
        """Log10-probability of a text, read once from left to right."""
        arcs, weight, target, failure, size = self._arcs, self._weight, self._target, self._failure, self._codes
        price, total, state = float(np.log10(1 - KEPT)), 0.0, self.start
        for code in codes:
            arc = arcs.get(state * size + code)
            while arc is None and state:
                total += price
                state = failure[state]
                arc = arcs.get(state * size + code)
            if arc is None:
                total += self._unknown
            else:
                total += weight[arc]
                state = target[arc]
        return total


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Scores every whole text of ``docs`` (doc_id, text, learned) by n-grams of the texts that have ``learned`` true.

    Tokens are words between white space, with A-Z in lower case, and one end a text. Returns doc_id, n_tokens, n_known (tokens that a
    learned text has), train_tokens, base_score and score, both log10-probabilities: ``base_score`` counts single
    words, one added to each count; ``score`` follows the automaton, in which a word never seen has the chance that a learned token was new (Witten-Bell).
    A NULL text counts as empty, a NULL ``learned`` as false. Repeated rows are learned and returned as often as they come.
    """
    work = Workspace(docs.sparkSession, "language-model")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learned", F.lit(False)).alias("learned"))
    cut = "block long, codes binary, doc_id array<long>, learned array<boolean>, ends array<int>, words array<long>"
    blocks = work.save(rows.mapInArrow(_blocks, cut), "blocks")
    buckets = 1 + (blocks.agg(F.sum(F.array_max("ends"))).first()[0] or 0) // BUCKET

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                grams = _Grams({k: batch[k][i] for k in ("learned", "ends", "codes", "words")}, order)
                counts = np.concatenate([np.bincount(at[grams.learned & (at >= 0)], minlength=len(keys)) for at, keys in zip(grams.at, grams.keys, strict=True)])
                keys, by_bucket, used, begins = grams.by_bucket(buckets)
                packed = [pa.array([_pack(part) for part in np.split(x[by_bucket], begins[1:])]) for x in (keys, counts)]
                columns = [pa.array(used.astype(np.int64)), pa.array([batch["block"][i].as_py()] * len(used)), *packed]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "block", "keys", "counts"])

    sent = blocks.drop("doc_id").mapInArrow(count, "bucket long, block long, keys binary, counts binary")
    totals = work.save(sent.groupBy("bucket").applyInArrow(_total, "bucket long, block long, totals binary, words long, tokens long"), "totals")
    words, tokens = (x or 0 for x in totals.agg(F.sum("words"), F.sum("tokens")).first())

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = {k: block[k][0] for k in ("doc_id", "learned", "ends", "codes", "words")}
        grams = _Grams(row, order)
        keys, by_bucket, *_ = grams.by_bucket(buckets)
        found = np.zeros(len(keys), np.int64)
        found[by_bucket] = np.concatenate([_unpack(t) for t in answers.sort_by("bucket")["totals"]])
        counts = np.split(found, np.cumsum([len(k) for k in grams.keys])[:-1])
        automaton = Automaton(grams, counts, tokens, words)
        count = np.delete(counts[0][grams.at[0]], grams.starts)
        base = np.add.reduceat(np.log10((count + 1) / (tokens + words + 1)), grams.begins)
        scores = [automaton.score(grams.codes[a + 1 : a + 1 + n].tolist()) for a, n in zip(grams.starts, grams.ends - grams.begins, strict=True)]
        known = np.add.reduceat((count > 0).astype(np.int64), grams.begins)
        size = pa.array((grams.ends - grams.begins).astype(np.int64))
        columns = [row["doc_id"].values, size, pa.array(known), pa.array([tokens] * len(size), pa.int64()), pa.array(base), pa.array(scores)]
        return pa.Table.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    result = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(totals.select("block", "bucket", "totals").groupBy("block")).applyInArrow(score, result)
