"""Removal of passages that a document shares with an earlier one, line by line.

Documents that share a rare line, or a whole run of lines, are aligned with patience diff: lines that occur once in either text anchor
the alignment, and the gaps between anchors are aligned in turn; a gap without anchors gets an ordinary diff.
Long passages that an alignment can't hold, as they are repeated or moved, are found as common blocks. Runs of
such lines that are long enough are deleted from the later document. Lines are compared by 64-bit hashes, so only small
integers travel until the final texts are written.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import Workspace

RARE = 8
"""Documents with a line, up to which it is rare and all of them are compared with one another."""
WORDS = 40
"""Words that a run of repeated lines needs to be deleted."""

BLANK = 0
"""Stands for the hash of a blank line."""
STEP = 256
"""Lines between the rows that a diff keeps; it computes those between again."""


def common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Positions (i, j) of a longest common subsequence, last ones first.

    A row of the usual table is one integer, whose bit j is 0 where the length grows at b[j].
    """
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    ones = (1 << len(b)) - 1

    def rows(row: int, lines: Sequence[int]) -> list[int]:
        out = [row]
        for x in lines:
            met = row & places.get(x, 0)
            row = (row + met | row - met) & ones
            out.append(row)
        return out

    starts = [ones]
    for at in range(0, len(a), STEP):
        starts.append(rows(starts[-1], a[at : at + STEP])[-1])
    out, i, j = [], len(a), len(b)
    for at in reversed(range(0, len(a), STEP)):
        table = rows(starts[at // STEP], a[at : at + STEP])
        while i > at and j:
            if table[i - at] >> (j - 1) & 1:
                j -= 1
            else:
                i -= 1
                if table[i - at] >> (j - 1) & 1:
                    j -= 1
                    out.append((i, j))
    return out


def common_blocks(a: Sequence[int], b: Sequence[int], words: Sequence[int], least: int) -> list[int]:
    """Positions in ``a`` of all blocks of ``least`` words or more that ``b`` has too, wherever and however often.

    ``words`` are those of the lines of ``a``; blank lines don't break a block. The lines of ``a`` run through the suffix automaton of ``b``,
    which tells the longest block that ends at each line.
    """
    steps: list[dict[int, int]] = [{}]
    link, size, last = [-1], [0], 0
    for x in b:
        if x == BLANK:
            continue
        new, p = len(steps), last
        steps.append({})
        link.append(0)
        size.append(size[last] + 1)
        while p >= 0 and x not in steps[p]:
            steps[p][x] = new
            p = link[p]
        if p >= 0:
            q = steps[p][x]
            if size[q] > size[p] + 1:
                twin = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                size.append(size[p] + 1)
                while p >= 0 and steps[p].get(x) == q:
                    steps[p][x] = twin
                    p = link[p]
                link[q] = q = twin
            link[new] = q
        last = new
    rows = [i for i, x in enumerate(a) if x != BLANK]
    before = [0, *accumulate(words[i] for i in rows)]
    out: list[int] = []
    state = length = done = 0
    for end, i in enumerate(rows, 1):
        while state and a[i] not in steps[state]:
            state = link[state]
            length = size[state]
        if a[i] in steps[state]:
            state, length = steps[state][a[i]], length + 1
        if length and before[end] - before[end - length] >= least:
            out += rows[max(done, end - length) : end]
            done = end
    return out


def patience_matches(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Positions (i, j), rising in both, of lines that patience diff aligns."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: j for j, x in enumerate(b[b0:b1], b0) if once_b[x] == 1}
        anchors = [(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if once_a[x] == 1 and x in place]
        tails: list[int] = []
        back: list[tuple[int, int, int]] = []  # (i, j, entry before)
        at: list[int] = []
        for i, j in anchors:
            k = bisect_left(tails, j)
            back.append((i, j, at[k - 1] if k else -1))
            tails[k : k + 1], at[k : k + 1] = [j], [len(back) - 1]
        k = at[-1] if at else -1
        end_a, end_b = a1, b1
        while k >= 0:
            i, j, k = back[k]
            out.append((i, j))
            todo.append((i + 1, end_a, j + 1, end_b))
            end_a, end_b = i, j
        if at:
            todo.append((a0, end_a, b0, end_b))
        elif both := once_a.keys() & once_b.keys():
            rows, columns = ([i for i in range(*ends) if x[i] in both] for x, ends in ((a, (a0, a1)), (b, (b0, b1))))
            out += [(rows[i], columns[j]) for i, j in common_subsequence([a[i] for i in rows], [b[j] for j in columns])]
    return sorted(out)


def shared_lines(a: Sequence[int], b: Sequence[int], words: Sequence[int], least: int) -> list[int]:
    """Positions of the lines of ``a`` that are aligned with ``b`` or lie in a common block of ``least`` words."""
    found, known = {i for i, _ in patience_matches(a, b)}, set(b)
    if any(x != BLANK and x in known and i not in found for i, x in enumerate(a)):
        found.update(common_blocks(a, b, words, least))
    return sorted(found)


def long_runs(lines: Sequence[int], words: Sequence[int], least: int) -> list[int]:
    """Those of the repeated ``lines`` that lie in runs of ``least`` words or more; blank lines don't break a run."""
    out: list[int] = []
    run: list[int] = []
    total = 0
    for i in [*sorted(set(lines)), len(words) + 1]:
        if run and any(words[k] for k in range(run[-1] + 1, min(i, len(words)))) or i > len(words):
            out += run if total >= least else []
            run, total = [], 0
        if i < len(words):
            run.append(i)
            total += words[i]
    return out


def run_keys(lines: pa.ListArray, words: pa.ListArray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the shortest runs of ``least`` words that start or end at each line; equal runs have equal keys.

    Any longer passage is made up of such runs, so two texts that share it share their keys.
    """
    size = words.flatten().to_numpy()
    kept = np.flatnonzero(size)
    row = np.repeat(np.arange(len(lines)), np.diff(lines.offsets.to_numpy()))[kept]
    line, before = lines.flatten().to_numpy()[kept].view(np.uint64), np.r_[0, np.cumsum(size[kept])]
    first, last = np.searchsorted(row, row), np.searchsorted(row, row, "right")
    at = np.arange(len(kept))
    end = np.searchsorted(before, before[at] + least)
    start = np.searchsorted(before, before[at + 1] - least, "right") - 1
    forward, back = end <= last, start >= first
    a, b = np.r_[at[forward], start[back]], np.r_[end[forward], at[back] + 1]
    base = 0x9E3779B97F4A7C15
    powers = lambda x: np.cumprod(np.r_[np.uint64(1), np.full(len(kept), x, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(line * powers(base)[:-1])]
    return row[a], ((sums[b] - sums[a]) * powers(pow(base, -1, 1 << 64))[a]).view(np.int64)


def repeated_lines(docs: DataFrame, least_words: int = WORDS) -> DataFrame:
    """(doc_id, mark, removed): positions of lines to delete from the documents that repeat earlier ones.

    ``mark`` is the hash of the text, which tells rows of equal doc_id apart.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    lines = F.split("text", "\n")
    size = lambda x: F.when(F.trim(x) == "", 0).otherwise(F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1)
    texts = docs.where(F.col("text").isNotNull()).select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark")).alias("doc"), lines.alias("x"))
    coded = work.save(texts.select("doc", F.transform("x", lambda x: F.when(F.trim(x) == "", BLANK).otherwise(F.xxhash64(F.trim(x)))).alias("lines"), F.transform("x", size).alias("words")), "lines")

    held = coded.select("doc", F.explode(F.array_distinct(F.expr("filter(lines, (x, i) -> words[i] > 0)"))).alias("line")).distinct()
    shared = held.groupBy("line").agg(F.count("*").alias("holders")).where("holders > 1")
    rare = held.join(shared.where(F.col("holders") <= RARE), "line").groupBy("line").agg(F.array_sort(F.collect_list("doc")).alias("docs"))
    rare = rare.select("docs", F.posexplode("docs").alias("n", "doc")).select("doc", F.explode(F.slice("docs", 1, F.col("n"))).alias("earlier"))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = run_keys(batch["lines"], batch["words"], least_words)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), batch["mark"].take(pa.array(rows)), pa.array(keys)], names=["doc_id", "mark", "key"])

    runs = coded.select("doc.*", "lines", "words").mapInArrow(key, "doc_id long, mark long, key long").select(F.struct("doc_id", "mark").alias("doc"), "key")
    first_runs = runs.groupBy("key").agg(F.min("doc").alias("earlier"), F.max("doc").alias("last")).where(F.col("earlier") < F.col("last"))
    pairs = runs.join(first_runs, "key").where(F.col("doc") > F.col("earlier")).select("doc", "earlier").union(rare).distinct()

    later = coded.select("doc", F.col("lines").alias("a"), "words")
    first = coded.select(F.col("doc").alias("earlier"), F.col("lines").alias("b"))
    distinct_first, distinct_later = first.dropDuplicates(["earlier"]), later.dropDuplicates(["doc"])
    meetings = pairs.join(distinct_first, "earlier").join(distinct_later, "doc")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b, words in zip(*(batch[c].to_pylist() for c in ("a", "b", "words")), strict=True):
                found.append(long_runs(shared_lines(a, b, words, least_words), words, least_words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["mark"], pa.array(found, pa.list_(pa.int32()))], names=["doc_id", "mark", "found"])

    aligned = meetings.select("doc.doc_id", "doc.mark", "a", "b", "words").mapInArrow(align, "doc_id long, mark long, found array<int>")
    found = aligned.where(F.size("found") > 0).groupBy("doc_id", "mark")
    return work.save(found.agg(F.array_distinct(F.flatten(F.collect_set("found"))).alias("removed")), "removed")


def remove_repeated_lines(docs: DataFrame, least_words: int = WORDS) -> DataFrame:
    """The documents with their columns, less the lines that repeat an earlier document, and ``removed_lines``.

    A run of lines goes if one earlier document has it and it has ``least_words`` words, so short lines that many texts
    happen to share stay. The document with the smallest doc_id keeps a passage. A text
    that is all repetition becomes empty; its row stays.

    NULL and empty texts stay as they are. Rows with the same doc_id and text count as one document and are treated alike;
    further columns pass through; an empty table gives no rows.
    """
    gone = repeated_lines(docs, least_words).select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), F.col("removed").alias("_removed"))
    joined = docs.join(gone.hint("merge"), (docs["doc_id"] == gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_mark"]), "left")
    removed = gone["_removed"]
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda x, i: ~F.array_contains(removed, i)), "\n")
    text = F.when(removed.isNull(), docs["text"]).otherwise(kept).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns if c != "removed_lines"], F.coalesce(F.size(removed), F.lit(0)).alias("removed_lines"))
