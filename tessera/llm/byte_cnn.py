"""Language identification with a small convolutional network over bytes.

Texts are read in windows of fixed length. Filters of several widths slide over the byte
embeddings of a window, each keeps its largest response, and a softmax layer turns the responses
into language probabilities; a document gets the mean of its windows, weighted by length.

Training runs in NumPy on a bounded labelled sample. For scoring, embedding and filters are
folded into two tables indexed by byte pairs, which give the same responses with two look-ups a byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import labelled_sample

WINDOW = 256
FILTERS = {2: 8, 3: 12, 4: 12}
"""Number of filters of each width."""
EMBEDDING = 8
HALO = 3
"""Bytes after a window that its last filters still see."""
BLOCK = 64
"""Windows scored at once."""
SAMPLE = 1500
"""Training documents of each language at most."""


class ByteCnn:
    """Byte embedding, convolution, max pooling and softmax; ``labels`` are the classes."""

    def __init__(self, labels: Sequence[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = list(labels)
        total = sum(FILTERS.values())
        self.weights = {"embedding": rng.normal(0, 0.5, (256, EMBEDDING)), "bias": np.zeros(total), "out": rng.normal(0, 0.1, (total, len(labels))), "out_bias": np.zeros(len(labels))}
        self.weights |= {w: rng.normal(0, (w * EMBEDDING) ** -0.5, (w, EMBEDDING, n)) for w, n in FILTERS.items()}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to the first and to the second two bytes under them."""
        parts = []
        for j in range(4):
            empty = lambda n: np.zeros((256, n), np.float32)
            parts.append(np.hstack([self.weights["embedding"] @ self.weights[w][j] if j < w else empty(n) for w, n in FILTERS.items()]))
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(1 << 16, -1)
        return pair(parts[0], parts[1]), pair(parts[2], parts[3])

    def _pooled(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Responses (window, place, filter) and their maximum over places."""
        pairs = (windows[:, :-1].astype(np.int32) << 8) | windows[:, 1:]
        found = np.take(tables[0], pairs[:, :WINDOW], axis=0)
        found += np.take(tables[1], pairs[:, 2 : WINDOW + 2], axis=0)
        return found, found.max(axis=1)

    def logits(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Class logits of windows (n, WINDOW + HALO) of bytes."""
        _, top = self._pooled(windows, tables)
        return np.maximum(top + self.weights["bias"], 0) @ self.weights["out"] + self.weights["out_bias"]

    def fit(self, windows: np.ndarray, classes: np.ndarray, epochs: int = 3, batch: int = 64, rate: float = 0.01, seed: int = 0) -> ByteCnn:
        """Train by stochastic gradient descent with Adam steps on cross-entropy."""
        rng, w = np.random.default_rng(seed), self.weights
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                x, y = windows[order[i : i + batch]], classes[order[i : i + batch]]
                embedded = w["embedding"][x]
                rows, gradient, hidden, places = np.arange(len(x))[:, None], {"embedding": np.zeros_like(w["embedding"])}, [], []
                for width, n in FILTERS.items():
                    columns = np.concatenate([embedded[:, j : j + WINDOW] for j in range(width)], axis=2)
                    response = columns.reshape(-1, width * EMBEDDING) @ w[width].reshape(-1, n)
                    response = response.reshape(len(x), WINDOW, n)
                    places.append(response.argmax(axis=1))
                    hidden.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
                h = np.maximum(np.hstack(hidden) + w["bias"], 0)
                p = _softmax(h @ w["out"] + w["out_bias"])
                p[np.arange(len(y)), y] -= 1
                p /= len(y)
                gradient |= {"out": h.T @ p, "out_bias": p.sum(0)}
                back = (p @ w["out"].T) * (h > 0)
                gradient["bias"] = back.sum(0)
                at = 0
                for (width, n), place in zip(FILTERS.items(), places, strict=True):
                    own = back[:, at : at + n]
                    seen = x[rows[:, :, None], place[:, :, None] + np.arange(width)]
                    gradient[width] = np.einsum("bf,bfje->jef", own, w["embedding"][seen])
                    np.add.at(gradient["embedding"], seen, np.einsum("bf,jef->bfje", own, w[width]))
                    at += n
                step += 1
                for k, g in gradient.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows from each start, zero after each end."""
    place = starts[:, None] + np.arange(WINDOW + HALO)
    inside = place < ends[:, None]
    return np.where(inside, buffer[np.where(inside, place, 0)], 0).astype(np.uint8)


def train_language_model(sample: list[tuple[bytes, str]]) -> ByteCnn:
    """A network fitted to (text piece, language) pairs of up to WINDOW + HALO bytes each."""
    labels = sorted({label for _, label in sample})
    windows = np.zeros((len(sample), WINDOW + HALO), np.uint8)
    for row, (text, _) in zip(windows, sample, strict=True):
        row[: len(text)] = np.frombuffer(text, np.uint8)
    return ByteCnn(labels).fit(windows, np.array([labels.index(label) for _, label in sample], int))


def identify_language(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """(doc_id, lang_pred, score, two_shares) for every whole text of ``docs`` (doc_id, text).

    ``lang_pred`` is the most probable label, ``score`` its probability, and ``two_shares`` how much of the text its two most frequent languages make up, window by window. A text
    that is NULL or has no letter gets ``und`` and 0. Equal texts get equal answers,
    ties go to the label first in the alphabet, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model.tables()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, tables = shared.value
        for batch in batches:
            text = batch["text"]
            offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
            buffer = np.frombuffer(text.buffers()[2] or b"", np.uint8)
            sizes = np.diff(offsets)
            counts = -(-sizes // WINDOW)
            owner = np.repeat(np.arange(len(text)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts, ends = offsets[owner] + place * WINDOW, offsets[owner + 1]
            weight = np.minimum(ends - starts, WINDOW)[:, None] / np.maximum(sizes, 1)[owner][:, None]
            total, shares = np.zeros((2, len(text), len(net.labels)))
            for i in range(0, len(owner), BLOCK):
                block = slice(i, i + BLOCK)
                logits = net.logits(cut_windows(buffer, starts[block], ends[block]), tables)
                np.add.at(shares, owner[block], _softmax(logits) * weight[block])
                np.add.at(total, owner[block], logits * weight[block])
            chance = _softmax(total) if len(text) else total
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            best = chance.argmax(axis=1)
            names = np.where(letters, np.array(net.labels, object)[best], "und")
            score = np.where(letters, chance[np.arange(len(best)), best], 0.0)
            two = np.sort(shares, axis=1)[:, -2:].sum(axis=1) * letters
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(two)], names=["doc_id", "lang_pred", "score", "two_shares"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.rlike(r"\p{L}").alias("letters"), F.lower(text).cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, lang_pred string, score double, two_shares double")


def learn_languages(docs: DataFrame, per_label: int = SAMPLE) -> ByteCnn | None:
    """A model of the languages in ``docs`` (doc_id, text, lang), or None if no row has both text and lang.

    It sees at most ``per_label`` documents of each language, three windows of each.
    """
    rows = docs.select("doc_id", F.lower("text").alias("text"), F.col("lang").alias("label"))
    sample = labelled_sample(rows.where(F.col("text").rlike(r"\p{L}")), per_label, WINDOW + HALO, 3)
    return train_language_model(sample) if sample else None
