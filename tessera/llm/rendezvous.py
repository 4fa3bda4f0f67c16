"""Weighted rendezvous hashing of record keys over shards, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 1024
"""Hash buckets a shard is counted in, so that numbering its rows is split over many tasks."""


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 .. len(weights) - 1) of ``key``; shard i gets a share of weights[i] of the keys.

    Each shard draws an exponential time from the hash of (key, shard) at the rate
    of its weight, and the earliest wins. The draws do not depend on the other shards,
    so adding a shard moves rows only into it, removing one moves only its
    own rows, and a larger weight only attracts rows. A shard of weight 0 gets none.
    A NULL key is a key like any other.
    """
    draws = [
        F.struct((-F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + 0.5) / 2.0**53) / float(w)).alias("time"), F.lit(i).alias("shard"))
        for i, w in enumerate(weights)
        if w > 0
    ]
    if not draws:
        raise ValueError("at least one shard needs a weight above 0")
    return F.array_min(F.array(*draws))["shard"]


def with_slots(rows: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: numbers 0, 1, 2 ... without gaps within each shard.

    Rows are numbered inside hash buckets of their ``order`` columns and shifted by the
    sizes of the buckets before, so no task sees a whole shard.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)).cast("int"))
    sizes = rows.groupBy(shard, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("_s"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(*order))
    numbered = rows.withColumn("_row", inside)
    return (
        numbered.join(starts, (numbered[shard] == starts["_s"]) & (numbered["_bucket"] == starts["_b"]))
        .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long"))
        .drop("_s", "_b", "_start", "_row", "_bucket")
    )


def shard_documents(docs: DataFrame, weights: Sequence[float], grown_weight: float = 1.0) -> DataFrame:
    """Deal documents (doc_id, text) out to shards by their key.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law (``key``:
    doc_id and the shards alone decide), shard, slot (gapless within the shard)
    and grown_shard, the shard once one of ``grown_weight`` is added.

    A NULL text counts as empty; rows with equal doc_id share a shard and get slots
    of their own; an empty table gives no rows; further columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, grown_weight]).alias("grown_shard"),
    )
    return with_slots(rows, "shard", ["doc_id", "text_crc32"]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
