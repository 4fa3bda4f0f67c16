"""Token ids of documents in ORC files.

Files hold documents in ascending id order, with their position and number of ids in columns of their own. ORC stores the ids run-length encoded in stripes that
tasks read in parallel, with a row index and Bloom filters on doc_id, so that a reader of
a few documents skips the stripes and row groups without them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import WordMemory, text_slices

END = 0
"""Id appended to every document."""
STRIPE = 16 << 20
INDEX_ROWS = 1000
JOINED = 500
"""Words encoded as one text."""


class WordTokens:
    """Encodes distinct words with the ``tokenizers`` library, many at once.

    Words that start with white space and end without are joined to one text, which the library splits between
    them again; the tokens' lengths in bytes tell which belong to a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        vocabulary = self._library.get_vocab(with_added_tokens=True)
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._sizes[i] = len(token)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers."""
        joined = [w[0] in " \t\n\r\v\f" and not w[-1].isspace() for w in words]
        alone = iter(self._library.encode_batch_fast([w for w, j in zip(words, joined, strict=True) if not j], add_special_tokens=False))
        together = [w for w, j in zip(words, joined, strict=True) if j]
        found: list[bytes] = []
        for i in range(0, len(together), JOINED):
            part = together[i : i + JOINED]
            ids = np.array(self._library.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, np.int32)
            ends = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([len(w.encode()) for w in part])) + 1
            data, bounds = ids.tobytes(), [0, *(4 * ends).tolist()]
            found += [data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        rest = iter(found)
        return [next(rest) if j else np.array(next(alone).ids, np.int32).tobytes() for j in joined]


@cache
def _word_memory(path: str) -> WordMemory:
    """One memory for all tasks of a worker process."""
    return WordMemory(WordTokens(path).encode)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of whole texts, encoded by the ``tokenizers`` library with the file ``tokenizer``, END last.

    The tokenizer has to split text before white space, as byte-level BPE does: each distinct word is
    encoded once. A NULL text counts as empty and has only the end id.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _word_memory(tokenizer)
        for batch in batches:
            for rows, codes, words, bounds in text_slices(batch["text"]):
                found = memory.look_up(words.to_pylist())
                sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
                flat = np.frombuffer(b"".join(found), np.int32)
                begin = np.cumsum(sizes) - sizes
                lengths = sizes[codes]
                total = np.r_[0, np.cumsum(lengths)]
                source = np.arange(total[-1]) + np.repeat(begin[codes] - total[:-1], lengths)
                ends = total[bounds]
                ids = np.insert(flat[source], ends[1:], END)
                offsets = ends + np.arange(len(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))], names=["doc_id", "ids"]
                )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(scan, "doc_id long, ids array<int>")


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write (doc_id, ids, n_tokens, position) to ORC files at the new folder ``path``.

    Ranges of doc_id go to one file each, in ascending order. Repeated rows are written as often as they come,
    and documents without an id come first. ``position`` rises from row to row and from file to file.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    options = {
        "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": str(INDEX_ROWS),
        "orc.stripe.size": str(STRIPE), "compression": "snappy",
    }
    encode_documents(ordered, tokenizer).select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.monotonically_increasing_id().alias("position")).write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """(doc_id, ids) from files of ``write_tokens``; with ``doc_ids``, only these, found by index and Bloom filter."""
    rows = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stream of all ids: doc_id, start, n_tokens and the ids' CRC-32.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers. Starts are summed up
    within each file and shifted by the totals of the files before, which need only the files' small columns.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            bounds, ids = lists.offsets.to_numpy(), np.ascontiguousarray(lists.values.to_numpy(), "<i4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["file"], batch["position"], batch["doc_id"], pa.array(np.diff(bounds).astype(np.int64)), pa.array(crc, pa.int64())], names=["file", "position", "doc_id", "n_tokens", "ids_crc32"])

    file = F.col("_metadata.file_name").alias("file")
    rows = spark.read.schema("doc_id long, ids array<int>, position long").orc(path).select(file, "position", "doc_id", "ids")
    rows = rows.mapInArrow(sums, "file string, position long, doc_id long, n_tokens long, ids_crc32 long")
    sizes = spark.read.schema("n_tokens int, position long").orc(path).select(file, "n_tokens", "position")
    files = sizes.groupBy("file").agg(F.min("position").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    shift = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return placed.join(shift, "file").select("doc_id", (F.col("shift") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
