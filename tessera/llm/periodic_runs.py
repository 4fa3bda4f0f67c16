"""Finds stretches of text that repeat themselves, and removes the repeats.

A run is a stretch of words in which words a fixed distance apart are equal, for at least PERIODS times that
distance. Each text is compressed to a grammar by Re-Pair: the most frequent pair of neighbours becomes one
symbol, again and again. A run crosses the boundary between the two halves of the smallest symbol that covers it, so
it is enough to search each symbol once, around that boundary, and to carry what is found to all places that the symbol stands for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import split_words

PERIODS = 3
"""How often a period has to fit into a run."""
LEAST_LENGTH = 24
"""Words in the shortest run."""


def recurring_stretches(codes: np.ndarray, bounds: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches in which a run can lie.

    Every word of a run occurs PERIODS times in it. Words that are rarer in their text cut it, then those that
    are rarer in their piece, until little more goes.
    """
    at = np.arange(len(codes))
    piece = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while len(at):
        _, word, count = np.unique(piece * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        kept = count[word] >= PERIODS
        before, at, piece = len(at), at[kept], piece[kept]
        piece = np.cumsum(np.diff(at, prepend=-1) + np.diff(piece, prepend=-1) != 1)
        long = np.bincount(piece)[piece] >= least if len(at) else kept[:0]
        at, piece = at[long], piece[long]
        if len(at) > 0.9 * before:
            break
    first = np.flatnonzero(np.diff(piece, prepend=-1))
    last = np.flatnonzero(np.diff(piece, append=-1))
    return list(zip(at[first].tolist(), (at[last] + 1).tolist(), strict=True))


def re_pair(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The symbols that Re-Pair makes of a text, some at a time, as (symbol, start, middle, end) of every place they stand for.

    Pairs that are equally frequent and share no symbol are replaced together. Once no pair recurs,
    neighbours are joined two by two until one symbol is left.
    """
    symbol = np.unique(words, return_inverse=True)[1]
    start, made = np.arange(len(words) + 1), int(symbol.max()) + 1
    coins = np.random.default_rng(0)
    while len(symbol) > 1:
        left, right, place = symbol[:-1], symbol[1:], np.arange(len(symbol) - 1)
        same = left == right
        begin = np.maximum.accumulate(np.where(same & np.r_[True, ~same[:-1]], place, 0))
        apart = np.flatnonzero(~same | ((place - begin) % 2 == 0))
        pairs, pair, count = np.unique(left[apart] * made + right[apart], return_inverse=True, return_counts=True)
        if count.max() > 1:
            tied = count == count.max()
            side = coins.random(made) < 0.5
            chosen = tied & side[pairs // made] & ~side[pairs % made]
            if not chosen.any():
                chosen[np.argmax(tied)] = True
            taken = apart[chosen[pair]]
            new = (np.cumsum(chosen) - 1)[pair[chosen[pair]]]
        else:
            taken = place[::2]
            new = np.arange(len(taken))
        yield made + new, start[taken], start[taken + 1], start[taken + 2]
        symbol[taken] = made + new
        symbol, start = np.delete(symbol, taken + 1), np.delete(start, taken + 1)
        made += int(new.max()) + 1


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two equally long arrays agree."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(a)


def _runs_over(words: np.ndarray, grams: np.ndarray, low: int, middle: int, high: int, least: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of the runs in words[low:high] that cross ``middle`` and have at least half of their words after it.

    The words right after ``middle`` then recur one period later, which leaves few periods to try. A period found earlier rules out
    its multiples within its reach.
    """
    size = len(words) - len(grams) + 1
    last = min(high - size, middle + (high - low) // PERIODS)
    periods = np.flatnonzero(grams[middle + 1 : last + 1] == grams[middle]) + 1
    while len(periods):
        p = int(periods[0])
        end = middle + p + _agreeing(words[middle + p : high], words[middle : high - p])
        start = middle - _agreeing(words[low:middle][::-1], words[low + p : middle + p][::-1])
        if end - start >= max(least, PERIODS * p):
            yield start, end, p
        reach, rest = end - middle, periods[1:]
        periods = rest[(rest > reach) | ((rest % p > 0) & (rest + p > np.minimum(reach, PERIODS * rest / 2)))]


def find_runs(words: np.ndarray, least: int) -> np.ndarray:
    """(start, end, smallest period) of runs in a text; all maximal ones and perhaps parts of them."""
    n, size = len(words), max(1, least // 6)
    if n < least:
        return np.zeros((0, 3), np.int64)
    grams = np.unique(np.lib.stride_tricks.sliding_window_view(words, size), axis=0, return_inverse=True)[1].reshape(-1)
    order = np.argsort(grams, kind="stable")
    next_place, last_place = np.full(n + 1, 2 * n), np.full(n + 1, -1)
    equal = grams[order[1:]] == grams[order[:-1]]
    next_place[order[:-1][equal]], last_place[order[1:][equal]] = order[1:][equal], order[:-1][equal]
    found = []
    for symbol, start, middle, end in re_pair(words):
        _, first = np.unique(symbol, return_index=True)
        a, m, b = start[first], middle[first], end[first]
        recurs = (next_place[m] + size <= b) | ((m - size >= a) & (last_place[m - size] >= a))
        for i in np.flatnonzero((b - a >= least) & recurs):
            low, mid, high = int(a[i]), int(m[i]), int(b[i])
            runs = list(_runs_over(words, grams, low, mid, high, least)) if mid + size <= high else []
            if mid - size >= low:
                mirrored = _runs_over(words[::-1], grams[::-1], n - high, n - mid, n - low, least)
                runs += [(n - e, n - s, p) for s, e, p in mirrored]
            if runs:
                shifts = start[symbol == symbol[first[i]]] - low
                found.append((np.array(runs)[None] + np.stack([shifts, shifts, 0 * shifts], 1)[:, None]).reshape(-1, 3))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def maximal(runs: np.ndarray) -> np.ndarray:
    """The runs that are not part of another one with the same period, by start and period."""
    runs = runs[np.lexsort([-runs[:, 1], runs[:, 0], runs[:, 2]])]
    reach = runs[:, 2] * (int(runs[:, 1].max(initial=0)) + 1) + runs[:, 1]
    runs = runs[reach > np.r_[-1, np.maximum.accumulate(reach)[:-1]]] if len(runs) else runs
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def remove_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) without its repeats: doc_id, text, n_words and runs.

    ``runs`` lists start, length (both in words of the input, from 0) and smallest period of each run of at least ``least_length``
    words and PERIODS periods that can't be extended, by start and period. ``text`` has the words outside
    runs and those of each run's first period, joined by single spaces. A NULL text counts as empty; repeated rows
    are returned as often as they come.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, codes, words, bounds in split_words(batch["text"]):
                found = [find_runs(codes[a:b], least_length) + [a, a, 0] for a, b in recurring_stretches(codes, bounds, least_length)]
                runs = maximal(np.concatenate([np.zeros((0, 3), np.int64), *found]))
                change = np.zeros(len(codes) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 1], -1)
                kept = np.cumsum(change)[:-1] == 0
                ends = np.r_[0, np.cumsum(kept)][bounds].astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), words.take(pa.array(codes[kept]))), " ")
                owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
                parts = [runs[:, 0] - bounds[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
                entries = pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], bounds).astype(np.int32)), entries)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][rows], texts, pa.array(np.diff(bounds)), lists], names=["doc_id", "text", "n_words", "runs"])

    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return text.mapInArrow(scan, "doc_id long, text string, n_words long, runs array<struct<start: long, length: long, period: long>>")
