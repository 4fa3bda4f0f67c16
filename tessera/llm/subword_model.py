"""Document classification with supervised subword embeddings.

A document is the mean of the learned vectors of its words, word pairs and character n-grams, each
hashed to a row of one table; a linear layer and a softmax give class probabilities.
Training runs in NumPy by stochastic gradient descent on a bounded labelled sample. As the
output is linear in the mean, scoring needs one number a feature and class: the product of
its vector and the output layer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
"""Features are hashed to 2**BITS vectors."""
SIZE = 8
"""Length of a vector."""
PIECE = 1 << 20
"""Bytes whose features are computed at once; longer texts are read in pieces of this size."""
NONE = 1 << BITS
"""Row of places at which no feature starts; its weight is zero."""


def _row(x: np.ndarray, kind: int) -> np.ndarray:
    """Hash 32-bit values to rows of the table; equal values of another kind go elsewhere."""
    return (((x ^ np.uint32(0x9E3779B9 * kind & 0xFFFFFFFF)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int32)


def text_features(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features of the texts buffer[start:end], which follow one another in ``buffer``.

    Yields for character trigrams, 4-grams, words and word pairs: table rows, and where each
    text's features start and end among them. A word is hashed by its length and its first, middle and last four bytes.
    """
    first, last = starts[0], ends[-1]
    x = np.zeros(last - first + 4, np.uint32)
    x[:-4] = buffer[first:last]
    starts, ends = starts - first, ends - first
    two = x[:-1] | (x[1:] << np.uint32(8))
    four = two[:-2] | (two[2:] << np.uint32(16))
    size = len(x) - 4
    for n, grams in ((3, four & np.uint32(0xFFFFFF)), (4, four)):
        rows = _row(grams[:size], n)
        for i in range(1, n):
            rows[np.maximum(ends - i, starts)[ends > starts]] = NONE
        yield rows, starts, ends
    letter = np.r_[False, x[:size] > 32, False]
    edge = np.zeros(size + 1, bool)
    edge[starts], edge[ends] = True, True
    begin = np.flatnonzero(letter[1:-1] & (~letter[:-2] | edge[:-1]))
    end = np.flatnonzero(letter[1:-1] & (~letter[2:] | edge[1:])) + 1
    length = end - begin
    mask = (np.uint64(1) << (8 * np.minimum(length, 4)).astype(np.uint64)) - np.uint64(1)
    part = lambda at: four[at] & mask.astype(np.uint32)
    word = (part(begin) * np.uint32(31) + part(begin + np.maximum(length // 2 - 2, 0))) * np.uint32(1000003) + part(np.maximum(end - 4, begin)) + length.astype(np.uint32)
    owned = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    yield _row(word, 5), *owned
    pairs = np.full(len(word), NONE, np.int32)
    pairs[:-1] = _row(word[:-1] * np.uint32(16777619) + word[1:], 6)
    pairs[(owned[1] - 1)[owned[1] > owned[0]]] = NONE
    yield pairs, *owned


class SubwordModel:
    """Softmax classifier over mean subword vectors; ``labels`` are the classes."""

    def __init__(self, labels: Sequence, seed: int = 0):
        self.labels = list(labels)
        self.vectors = np.random.default_rng(seed).uniform(-1 / SIZE, 1 / SIZE, (NONE + 1, SIZE)).astype(np.float32)
        self.out = np.zeros((SIZE, len(labels)), np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def fit(self, texts: Sequence[bytes], classes: np.ndarray, epochs: int = 8, rate: float = 0.6, seed: int = 0) -> SubwordModel:
        """Stochastic gradient descent on cross-entropy, one document a step, with steps scaled by past gradients.

        Classes count alike however many documents they have; ``expect`` gives them their shares.
        """
        rng = np.random.default_rng(seed)
        bags = []
        for text in texts:
            rows = np.concatenate([r for r, _, _ in text_features(np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]))])
            found, counts = np.unique(rows[rows != NONE], return_counts=True)
            bags.append((found, (counts / max(counts.sum(), 1)).astype(np.float32)))
        balance = len(classes) / np.maximum(np.bincount(classes, minlength=len(self.labels)), 1) / len(self.labels)
        past, past_out, past_bias = np.full(NONE + 1, 1e-8, np.float32), np.full_like(self.out, 1e-8), np.full_like(self.bias, 1e-8)
        for _ in range(epochs):
            for i in rng.permutation(len(bags)):
                found, share = bags[i]
                own = self.vectors[found]
                mean = share @ own
                score = mean @ self.out + self.bias
                error = np.exp(score - score.max())
                error /= error.sum()
                error[classes[i]] -= 1
                error *= balance[classes[i]]
                back = self.out @ error
                step = np.outer(mean, error)
                past_out += step * step
                past_bias += error * error
                scale = past[found] + share * share * float(back @ back / SIZE)
                past[found] = scale
                self.out -= rate * step / np.sqrt(past_out)
                self.bias -= rate * error / np.sqrt(past_bias)
                own -= np.outer(share / np.sqrt(scale), back * np.float32(rate / SIZE))
                self.vectors[found] = own
        return self

    def expect(self, counts: dict) -> SubwordModel:
        """Shift the probabilities from even classes to classes as frequent as ``counts`` says."""
        shares = np.array([counts[label] for label in self.labels], np.float64)
        self.bias += np.log(shares / shares.sum()).astype(np.float32)
        return self

    def feature_scores(self) -> np.ndarray:
        """(class, table row): what a feature adds to each class logit, less that of the first class."""
        scores = (self.vectors @ self.out).T
        scores = np.ascontiguousarray(scores - scores[0])
        scores[:, NONE] = 0
        return scores


def train_subword_model(sample: list[tuple[bytes, object]]) -> SubwordModel:
    """A model fitted to (text, label) pairs."""
    labels = sorted({label for _, label in sample})
    return SubwordModel(labels).fit([t for t, _ in sample], np.array([labels.index(v) for _, v in sample], int))


def class_probabilities(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """(doc_id, n_words, chances array<double>) for every whole text of ``docs`` (doc_id, text).

    ``chances`` follows ``model.labels``. A NULL, empty or blank text has no features and gets
    the chances of the model's bias alone; equal texts get equal chances.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.feature_scores(), model.bias - model.bias[0]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            text = batch["text"]
            offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
            buffer = np.frombuffer(text.buffers()[2] or b"", np.uint8)
            cuts = [np.r_[np.arange(a, b, PIECE), b] if b - a > PIECE else np.array([a, b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            owner = np.repeat(np.arange(len(cuts)), [len(c) - 1 for c in cuts])
            starts, ends = (np.concatenate([c[s] for c in cuts] or [offsets[:0]]) for s in (slice(None, -1), slice(1, None)))
            total, features, words = np.zeros((len(text), len(bias))), np.zeros(len(text)), np.zeros(len(text), np.int64)
            i = 0
            while i < len(starts):
                j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, "right")))
                for kind, (rows, a, b) in enumerate(text_features(buffer, starts[i:j], ends[i:j])):
                    for c in range(1, len(bias)):
                        run = np.r_[0.0, np.cumsum(weights[c][rows], dtype=np.float64)]
                        np.add.at(total[:, c], owner[i:j], run[b] - run[a])
                    np.add.at(features, owner[i:j], b - a - (0, 0, 0, 1)[kind] * (b > a))
                    if kind == 2:
                        np.add.at(words, owner[i:j], b - a)
                i = j
            score = total / np.maximum(features, 1)[:, None] + bias
            chance = np.exp(score - score.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * len(bias)), pa.array(chance.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words), lists], names=["doc_id", "n_words", "chances"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, n_words long, chances array<double>")
