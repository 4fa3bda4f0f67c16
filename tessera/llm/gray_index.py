"""Near-duplicate documents by SimHash fingerprints, searched in a Gray-order hierarchical index.

Fingerprints in Gray order share many bits with their neighbours. The index cuts
that order into leaves and keeps for each group of fingerprints the bits on which all
its members agree (a mask and a pattern). Two groups whose shared
patterns already differ in too many bits are dropped as a whole; the others are followed
down to single fingerprints.

To find every close pair without comparing all groups, fingerprints enter the index once for
each choice of bit blocks that a close pair must agree on: of k blocks, at most
``distance`` can differ, so some choice of k - distance blocks is equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tessera.llm.components import connected_components, spanning_links
from tessera.llm.storage import Workspace

LEAF = 512
"""Fingerprints in a leaf of the index."""
FAN = 16
"""Children of an upper node."""
GROUP = 64
"""Aimed mean number of fingerprints that agree on a choice of blocks."""
HASHES = 1 << 16
"""Shingle hashes whose bits are counted at once, to bound memory for very long texts."""


def simhash(text: bytes | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, repeats included.

    A-Z is lower-cased, words are cut at ASCII white space. A bit is 1 if it is set in more
    than half of the shingles' XXH64 values. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    line = b" ".join((text or b"").lower().split())
    if not line:
        return 0
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces[shingle - 1 :].tolist(), len(line)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), HASHES):
        spans = zip(starts[i : i + HASHES], ends[i : i + HASHES], strict=False)
        digests = b"".join([xxh64_digest(line[s:e], seed) for s, e in spans])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, mark, code): the SimHash of every whole text as a signed 64-bit integer, and ``mark``, which equal texts share."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((simhash(t.as_py(), shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["mark"], pa.array(codes.view(np.int64))], names=["doc_id", "mark", "code"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, mark long, code long")


def gray_rank(code: Column) -> Column:
    """Position of an unsigned 64-bit code in Gray order, as a signed integer of the same order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


def block_masks(count: int, distance: int) -> list[int]:
    """Masks of all choices of blocks of which one is equal in any two codes within ``distance``.

    More blocks make more, longer masks; their number follows the ``count`` of codes, so
    that about GROUP codes agree on a mask whatever the size.
    """
    for blocks in range(distance + 1, 65):
        if count <= GROUP * 2.0 ** (64 * (blocks - distance) // blocks) or blocks == distance + 6:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(patterns, masks of shared bits) from the codes themselves up to at most FAN nodes."""
    low, high = codes, codes
    levels = [(codes, np.full(len(codes), 2**64 - 1, np.uint64))]
    while len(low) > FAN:
        cuts = np.arange(0, len(low), FAN)
        low, high = np.bitwise_and.reduceat(low, cuts), np.bitwise_or.reduceat(high, cuts)
        levels.append((low, ~(low ^ high)))
    return levels


def close_pairs(a: np.ndarray, b: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of codes of two leaves within ``distance`` bits, from the top nodes down."""
    up_a, up_b = _levels(a), _levels(b)
    depth = min(len(up_a), len(up_b))
    up_a, up_b = up_a[:depth], up_b[:depth]
    x, y = (v.ravel() for v in np.indices((len(up_a[-1][0]), len(up_b[-1][0]))))
    while True:
        (pa_, ma), (pb, mb) = up_a.pop(), up_b.pop()
        near = np.bitwise_count((pa_[x] ^ pb[y]) & ma[x] & mb[y]) <= distance
        x, y = x[near], y[near]
        if not up_a:
            return x, y
        child = np.arange(FAN)
        x, y = (v.ravel() for v in np.broadcast_arrays((x[:, None] * FAN + child)[:, :, None], (y[:, None] * FAN + child)[:, None, :]))
        inside = (x < len(up_a[-1][0])) & (y < len(up_b[-1][0]))
        x, y = x[inside], y[inside]


def _cut_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves of up to LEAF codes from rows (choice, part, rank, code) in that order."""
    for batch in batches:
        if not len(batch):
            continue
        choice, part, rank, code = (batch[c].to_numpy() for c in ("choice", "part", "rank", "code"))
        new = np.r_[True, (choice[1:] != choice[:-1]) | (part[1:] != part[:-1])]
        first = np.flatnonzero(new)
        place = np.arange(len(code)) - first[np.cumsum(new) - 1]
        cut = np.flatnonzero(place % LEAF == 0)
        offsets = pa.array(np.r_[cut, len(code)].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(choice[cut]), pa.array(part[cut]), pa.array(rank[cut]), pa.array(np.bitwise_and.reduceat(code, cut)),
             pa.array(np.bitwise_or.reduceat(code, cut)), pa.ListArray.from_arrays(offsets, pa.array(code))],
            names=["choice", "part", "first", "low", "high", "codes"],
        )


def close_links(codes: DataFrame, count: int, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``codes`` within ``distance`` bits of one another.

    Of a dense group the links form a tree and not all pairs.
    """
    choices = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("code").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m)).alias("part"))
        for i, m in enumerate(block_masks(count, distance))
    ])
    entries = codes.select("code", gray_rank(F.col("code")).alias("rank"), F.inline(choices)).select("choice", "part", "rank", "code")
    leaves = entries.orderBy("choice", "part", "rank").mapInArrow(_cut_leaves, "choice int, part long, first long, low long, high long, codes array<long>")
    a, b = leaves.alias("a"), leaves.alias("b")
    mixed = F.col("a.low").bitwiseXOR(F.col("a.high")).bitwiseOR(F.col("b.low").bitwiseXOR(F.col("b.high")))
    shared = F.bitwise_not(mixed)
    apart = F.bit_count(F.col("a.low").bitwiseXOR(F.col("b.low")).bitwiseAND(shared))
    pairs = a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.first") <= F.col("b.first")) & (apart <= distance))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for left, right in zip(batch["x"], batch["y"], strict=True):
                x, y = left.values.to_numpy().view(np.uint64), right.values.to_numpy().view(np.uint64)
                i, j = close_pairs(x, y, distance)
                apart = x[i] != y[j]
                if apart.any():
                    found.append(spanning_links(x[i[apart]].view(np.int64), y[j[apart]].view(np.int64)))
            if found:
                links = spanning_links(*(np.concatenate(v) for v in zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in links], names=["a", "b"])

    return pairs.select(F.col("a.codes").alias("x"), F.col("b.codes").alias("y")).mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, distance: int, work: Workspace) -> DataFrame:
    """(doc_id, mark, code, component_id, first_mark) for every document; ``first_mark`` is the mark of one text with that component_id."""
    marks = work.save(fingerprints(docs, shingle), "fingerprints")
    place = F.coalesce("doc_id", F.lit(2**63 - 1))
    codes = work.save(marks.groupBy("code").agg(F.min("doc_id").alias("first_id"), F.min_by("mark", place).alias("first_mark")), "codes")
    chained = connected_components(close_links(codes.select("code"), codes.count(), distance), work)
    rooted = codes.join(chained, codes["code"] == chained["node"], "left").select("code", "first_id", "first_mark", F.coalesce("component", "code").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.min_by("first_mark", F.coalesce("first_id", F.lit(2**63 - 1))).alias("first_mark"))
    groups = rooted.select("code", "root").join(lowest, "root").select("code", "component_id", "first_mark")
    return marks.join(groups, "code")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents (doc_id, text) whose SimHash fingerprints chain together within ``distance`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the group.
    Equal texts share a fingerprint and enter the index once, so a large group of
    copies costs no more than one document.

    A NULL, empty or blank text has fingerprint 0, linked like any other. Repeated rows
    are returned as often as they came; an empty table gives no rows; further columns are ignored. Documents without
    a doc_id are linked like any others; component_id is NULL if no member of the group has one.
    """
    found = _grouped(docs, shingle, distance, Workspace(docs.sparkSession, "near-duplicates"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: the one with the smallest doc_id.

    Of repeated rows one stays. A document without a doc_id stays only if no member of its group has one.
    """
    work = Workspace(docs.sparkSession, "first-documents")
    found = _grouped(docs, shingle, distance, work)
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("mark") == F.col("first_mark"))
    rows = work.save(found.groupBy("doc_id", "mark").agg(F.count("*").alias("rows"), F.first(first).alias("first")), "rows")

    def among(chosen: DataFrame, how: str) -> DataFrame:
        return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (F.xxhash64(docs["text"]) == chosen["mark"]), how)

    alone = among(rows.where("not first or rows > 1").select("doc_id", "mark"), "left_anti")
    repeated = rows.where("first and rows > 1").select("doc_id", "mark")
    return alone if repeated.isEmpty() else alone.union(among(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
