"""Token files and the streaming encoder against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import stream_bpe, token_files
from tessera.llm.storage import Workspace


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i * 3, t, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_token_files_hold_the_library_ids_in_order(spark, docs, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    where = Workspace(spark, "tokens").location("ids")
    token_files.write_tokens(docs, path, where)
    found = {r.doc_id: r.ids for r in token_files.read_tokens(spark, where).collect()}
    expected = {i * 3: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(odd_texts)}
    assert found == expected
    start = 0
    for r in token_files.token_offsets(spark, where).orderBy("doc_id").collect():
        ids = expected[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_offsets_of_repeated_and_missing_ids_follow_the_file(spark, tokenizer_dir):
    rows = [(i, "word " * n) for i, n in [(5, 7), (5, 2), (5, 9), (5, 1), (5, 4), (None, 3), (None, 8), (1, 6), (9, 5)]]
    where = Workspace(spark, "tokens").location("ids")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), os.path.join(tokenizer_dir, "byte_bpe_50k.json"), where)
    stream = [i for r in spark.read.orc(where).orderBy("position").collect() for i in r.ids]
    found = token_files.token_offsets(spark, where).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, *[5] * 5, 9]
    assert all(zlib.crc32(np.array(stream[r.start : r.start + r.n_tokens], "<u4").tobytes()) == r.ids_crc32 for r in found)


def test_reading_some_documents_uses_the_file_index(spark, docs, tokenizer_dir):
    where = Workspace(spark, "tokens").location("ids")
    token_files.write_tokens(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), where)
    some = token_files.read_tokens(spark, where, [3, 15, 4])
    assert sorted(r.doc_id for r in some.collect()) == [3, 15]
    assert "PushedFilters: [In(doc_id" in some._jdf.queryExecution().toString()


@pytest.mark.parametrize("size", [16, 4 << 20])
def test_round_trip_equals_the_library(spark, docs, odd_texts, tokenizer_dir, size):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in stream_bpe.round_trip(docs, path, size).collect():
        ids = library.encode(odd_texts[r.doc_id // 3] or "", add_special_tokens=False).ids
        expected = len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == expected, odd_texts[r.doc_id // 3]


def test_a_very_long_text_takes_little_more_memory_than_its_own(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    line = "It's a line of some words, naïve ones too; 12345 of them!\n"
    text = np.frombuffer(line.encode() * 400_000, np.uint8)
    tracemalloc.start()
    count, ids, decoded = stream_bpe.long_digests(text, stream_bpe._word_memory(path), 1 << 20)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    one = Tokenizer.from_file(path).encode(line, add_special_tokens=False)
    repeated = lambda part: hashlib.sha256(" ".join([part] * 400_000).encode()).hexdigest()
    assert (count, ids, decoded) == (len(one.ids) * 400_000, repeated(" ".join(map(str, one.ids))), repeated(Tokenizer.from_file(path).decode(one.ids, skip_special_tokens=False)))
    assert most < 120 << 20


def test_empty_tables(spark, docs, tokenizer_dir):
    assert stream_bpe.round_trip(docs.limit(0), os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0
    where = Workspace(spark, "tokens").location("ids")
    token_files.write_tokens(docs.limit(0), os.path.join(tokenizer_dir, "byte_bpe_50k.json"), where)
    assert token_files.token_offsets(spark, where).count() == 0


def test_streams_give_the_same_ids_and_text_in_any_parts(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, vocabulary, rng = Tokenizer.from_file(path), stream_bpe.BpeVocabulary(path), random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("aabetthin oé日'!2\n 👍") for _ in range(rng.randint(0, 80)))
        encoder, decoder, readable = stream_bpe.StreamEncoder(vocabulary), stream_bpe.StreamDecoder(vocabulary), stream_bpe.StreamDecoder(vocabulary, readable=True)
        cuts = sorted(rng.choices(range(len(text) + 1), k=4))
        ids = [i for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True) for i in encoder.feed(text[a:b])] + encoder.finish()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(decoder.feed([i]) for i in ids) + decoder.finish() == library.decode(ids, skip_special_tokens=False)
        assert (readable.feed(ids) + readable.finish()).replace(" ", "") == "".join(text.split())


def test_long_words_are_encoded_in_constant_memory(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, vocabulary, rng = Tokenizer.from_file(path), stream_bpe.BpeVocabulary(path), random.Random(4)
    for letters in ("a", "ab", "thein", "etaoinshrdlu"):
        word = "".join(rng.choice(letters) for _ in range(4000))
        encoder = stream_bpe.WordEncoder(vocabulary)
        ids = []
        for i in range(0, len(word) - 1, 40):
            ids += encoder.push(word[i : min(i + 40, len(word) - 1)])
            assert len(encoder._text) < 8 * vocabulary.lookahead
        assert ids + encoder.finish(word[-1]) == library.encode(word, add_special_tokens=False).ids
