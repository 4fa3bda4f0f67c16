"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SLOTS = 16
"""Hash slots that the documents of a label are picked from, so that no task ranks a whole label."""
MOST_BYTES = 24 << 20
"""Bytes of all whole texts that a classifier is fitted on; fewer documents are taken where they are long."""


def _picked(docs: DataFrame, per_label: int) -> DataFrame:
    """(doc_id, label) of about ``per_label`` documents of each label at most, by the hash of their id."""
    slot = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOTS))
    order = Window.partitionBy("label", "_slot").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = docs.select("doc_id", "label", slot.alias("_slot")).withColumn("_n", F.row_number().over(order))
    return ranked.where(F.col("_n") <= -(-per_label // SLOTS)).select("doc_id", "label").distinct()


def labelled_sample(docs: DataFrame, per_label: int, piece: int, pieces: int = 1) -> list[tuple[bytes, object]]:
    """(piece of text, label) of about ``per_label`` documents of each label at most, for training on the driver.

    ``docs`` has doc_id, text and label. Documents are picked by the hash of their id, and
    each gives up to ``pieces`` pieces of ``piece`` bytes, evenly spaced over its whole text, so
    the sample is repeatable and its size is bounded whatever the table and the length of its texts.
    Rows with a NULL or empty text or a NULL label are left out.
    """
    size = F.octet_length("text")
    usable = docs.where(F.col("label").isNotNull() & (size > 0))
    rows = usable.join(F.broadcast(_picked(usable, per_label).select("doc_id").distinct()), "doc_id")
    gap = F.greatest(F.lit(piece), F.ceil(size / pieces)).cast("int")
    at = F.explode(F.expr(f"sequence(0, {pieces - 1})"))
    cut = rows.select("doc_id", "text", "label", gap.alias("gap"), at.alias("i")).where(F.col("i") * F.col("gap") < size)
    part = F.substring(F.col("text").cast("binary"), F.col("i") * F.col("gap") + 1, F.lit(piece))
    return [(bytes(r[1]), r[2]) for r in sorted(cut.select("doc_id", part, "label", "i").collect(), key=lambda r: (r[0], r[3]))]


def labelled_texts(docs: DataFrame, per_label: int, texts: DataFrame) -> list[tuple[bytes, object]]:
    """(whole text, label) of about ``per_label`` documents of each label at most, for training on the driver.

    ``docs`` has doc_id, text and label, ``texts`` doc_id and text. Documents are picked by the hash of their id. If their texts
    together exceed MOST_BYTES, a share of the documents is taken, long and short ones alike.
    Rows with a NULL or empty text or a NULL label are left out.
    """
    size = F.octet_length("text")
    picked = F.broadcast(_picked(docs.where(F.col("label").isNotNull() & (size > 0)), per_label))
    rows = texts.select("doc_id", "text").join(picked, "doc_id").where(size > 0)
    share = MOST_BYTES / max(rows.agg(F.sum(size)).first()[0] or 0, MOST_BYTES)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = chosen.select("doc_id", F.col("text").cast("binary"), "label").collect()
    return [(bytes(r[1]), r[2]) for r in sorted(found, key=lambda r: (r[0], r[1]))]
