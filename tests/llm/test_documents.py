"""Near-duplicates, line alignment, sharding, scores and mixing on small rows that the tests make up."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from tessera.llm import byte_cnn, gray_index, jobs, line_alignment, quality, rendezvous, soft_mixing
from tessera.llm.components import connected_components
from tessera.llm.storage import Workspace

WORDS = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta", "zeta", "iota"]


def groups(pairs, nodes):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def table(spark, texts):
    """Documents with a further column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int").repartition(3)


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    pairs += pairs[:5]
    expected = {n: c for n, c in groups(pairs, {n for p in pairs for n in p}).items() if n != c}
    links = spark.createDataFrame([*pairs, (None, 3)], "a long, b long")
    found = connected_components(links, Workspace(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == expected
    assert connected_components(links.limit(0), Workspace(spark, "test")).count() == 0


def test_close_pairs_equal_brute_force():
    rng = np.random.default_rng(2)
    for n, m in ((1, 1), (5, 700), (300, 300)):
        base = rng.integers(0, 2**64, 20, np.uint64)
        noisy = lambda k: np.sort(base[rng.integers(0, 20, k)] ^ (np.uint64(1) << rng.integers(0, 64, k, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, k, np.uint64)))
        a, b = noisy(n), noisy(m)
        expected = np.argwhere(np.bitwise_count(a[:, None] ^ b) <= 3)
        assert sorted(zip(*gray_index.close_pairs(a, b, 3), strict=True)) == [tuple(p) for p in expected]


def test_fingerprints_of_odd_and_long_texts(monkeypatch):
    def plain(text, shingle):
        """The fingerprint by its definition."""
        words = (text or b"").lower().split()
        codes = [xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > len(codes))

    # Made-up texts with all kinds of white space, and long ones that are counted in parts.
    texts = [None, b"", b" \t\n", b"One", b" one\x0btwo\x0c three ", b"a b c d", b"A\r\nb  c d e\x1cf", "\u00c4\u00a0b \u0085 c".encode(), b"x y z " * 40]
    long = b"Some words " * 200_000
    tracemalloc.start()
    gray_index.simhash(long)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 170 * 400_000
    monkeypatch.setattr(gray_index, "HASHES", 16)
    assert [gray_index.simhash(t, k) for t in texts for k in (1, 2, 4)] == [plain(t, k) for t in texts for k in (1, 2, 4)]


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    rng = random.Random(5)
    texts = list(odd_texts)
    for _ in range(40):
        text = [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(80)]
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(80)] = "changed"
            texts.append("\t".join(text).upper())

    def fingerprint(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [fingerprint(t) for t in texts]
    expected = groups([(i, j) for i, a in enumerate(codes) for j, b in enumerate(codes) if i < j and (a ^ b).bit_count() <= 4], range(len(codes)))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in gray_index.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (f"{codes[i]:016x}", expected[i]) for i in range(len(codes))}
    assert len(set(expected.values())) < len(codes) - 20
    kept = gray_index.keep_first(table(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(expected.values()) and kept.columns == ["doc_id", "text", "component_id"]
    assert gray_index.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rng = random.Random(17)
    a, b, c, d = (" ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (4, d), (4, d.upper()), (4, b + " more")]
    # The further columns are named like those that the operator joins with.
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, mark int, first int").repartition(3)
    kept = gray_index.keep_first(docs)
    found = sorted(((r.doc_id, r.text.lower()) for r in kept.collect()), key=str)
    same = {r.component_id for r in gray_index.near_duplicates(docs).where("doc_id is null").collect()}
    assert found == sorted([(1, a), (3, c), (4, d), (4, b + " more")] + ([] if 4 in same else [(None, b)]), key=str)
    assert kept.columns == docs.columns


@pytest.mark.parametrize("blocks_for", [10, 10**6, 10**12])
def test_some_mask_is_equal_for_any_close_codes(blocks_for):
    rng, masks = random.Random(6), gray_index.block_masks(blocks_for, 4)
    for _ in range(500):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(flips & m == 0 for m in masks)


def test_patience_aligns_common_lines():
    assert line_alignment.patience_matches([1, 2, 3, 9, 4], [1, 2, 7, 3, 4]) == [(0, 0), (1, 1), (2, 3), (4, 4)]
    rng = random.Random(7)
    for _ in range(300):
        a, b = ([rng.randint(0, 12) for _ in range(rng.randint(0, 20))] for _ in range(2))
        found = line_alignment.patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:], strict=False))
    assert line_alignment.long_runs([0, 1, 3, 6], [10, 10, 0, 25, 9, 9, 30], 40) == [0, 1, 3]


def test_lines_without_anchors_get_a_longest_alignment(monkeypatch):
    monkeypatch.setattr(line_alignment, "STEP", 4)
    rng = random.Random(11)
    for _ in range(300):
        a, b = ([rng.randint(1, 4) for _ in range(rng.randint(0, 15))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = line_alignment.common_subsequence(a, b)[::-1]
        assert len(found) == best[-1][-1] and all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:], strict=False))
        words, blocks = [rng.randint(1, 9) for _ in a], set()
        for i in range(len(a)):
            for z in range(i + 1, len(a) + 1):
                if sum(words[i:z]) >= 12 and any(b[j : j + z - i] == a[i:z] for j in range(len(b))):
                    blocks.update(range(i, z))
        assert line_alignment.common_blocks(a, b, words, 12) == sorted(blocks)


def test_repeated_and_moved_passages_go_too(spark):
    rng = random.Random(12)
    line = lambda n: " ".join(rng.choice(WORDS) + str(rng.randint(0, 999)) for _ in range(n))
    one, two = [line(30), "", line(25)], [line(28), line(27)]
    own = [line(12) for _ in range(60)]
    first = [own[0], *one, own[1], *one, own[2], *two, own[3]]
    later = [[own[i], *two, own[i + 1], *one, own[i + 2], *one, own[i + 3]] for i in range(4, 56, 4)]
    found = {r.doc_id: r for r in line_alignment.remove_repeated_lines(table(spark, ["\n".join(x) for x in [first, *later]])).collect()}
    assert found[0].text == "\n".join(first)
    for i, lines in enumerate(later, 1):
        assert [x for x in found[i].text.split("\n") if x] == [x for x in lines if x in own]


def test_repeated_passages_go_from_later_documents_only(spark):
    rng = random.Random(8)
    line = lambda n: " ".join(rng.choice(WORDS) + str(rng.randint(0, 999)) for _ in range(n))
    passage, short = [line(30), line(25)], line(8)
    own = [[line(12), line(12)] for _ in range(30)]
    texts = ["\n".join([o[0], *passage, short, o[1]]) for o in own[:20]] + ["\n".join([o[0], short, o[1]]) for o in own[20:]] + [None, "", "\n\n", "\n".join(passage)]
    found = {r.doc_id: r for r in line_alignment.remove_repeated_lines(table(spark, texts)).collect()}
    assert len(found) == len(texts) and found[0].text == texts[0]
    for i in range(1, 20):
        assert own[i][0] in found[i].text and own[i][1] in found[i].text
        assert passage[0] not in found[i].text and passage[1] not in found[i].text
    assert all(found[i].text == texts[i] for i in range(20, 33))
    assert found[33].text == "" and found[33].removed_lines == 2


@pytest.mark.parametrize("copies", [3, 12])
def test_passages_of_known_lines_go_however_frequent(spark, copies):
    rng = random.Random(14)
    line = lambda n: " ".join(rng.choice(WORDS) + str(rng.randint(0, 999)) for _ in range(n))
    passage, own = [line(12) for _ in range(4)], [line(15) for _ in range(60)]
    # Earlier documents have the passage's lines one by one, in another order.
    single = ["\n".join([own[i], x, own[i + 10]]) for i, x in enumerate(reversed(passage))]
    texts = [*single, *["\n".join([own[20 + i], *passage, own[40 + i]]) for i in range(copies)]]
    found = {r.doc_id: r.text for r in line_alignment.remove_repeated_lines(table(spark, texts)).collect()}
    assert all(found[i] == texts[i] for i in range(5))
    assert all(found[5 + i] == f"{own[21 + i]}\n{own[41 + i]}" for i in range(copies - 1))


def test_lines_from_several_documents_stay(spark):
    rng = random.Random(15)
    lines = [" ".join(rng.choice(WORDS) + str(rng.randint(0, 999)) for _ in range(8)) for _ in range(6)]
    texts = [f"{x}\nown line {i}" for i, x in enumerate(lines)] + ["\n".join(lines)]
    # The table has a further column named like one that the operator joins with.
    docs = table(spark, texts).withColumn("_id", F.lit(1))
    found = {r.doc_id: r.text for r in line_alignment.remove_repeated_lines(docs).collect()}
    assert found == dict(enumerate(texts))


def test_run_keys_find_all_shared_passages():
    rng = random.Random(16)
    for _ in range(200):
        texts = [[rng.randint(1, 4) for _ in range(rng.randint(0, 12))] for _ in range(3)]
        words = [[x * 3 for x in t] for t in texts]
        rows, keys = line_alignment.run_keys(pa.array(texts, pa.list_(pa.int64())), pa.array(words, pa.list_(pa.int32())), 15)
        runs = lambda t: {tuple(t[i:j]) for i in range(len(t)) for j in range(i + 1, len(t) + 1) if 3 * sum(t[i:j]) >= 15}
        for i in range(3):
            for j in range(3):
                assert bool(runs(texts[i]) & runs(texts[j])) == bool(set(keys[rows == i]) & set(keys[rows == j]))


def test_shards_are_balanced_weighted_and_stable(spark, odd_texts):
    rows = rendezvous.shard_documents(table(spark, odd_texts * 300), [1.0, 1.0, 2.0, 0.0]).collect()
    counts = np.bincount([r.shard for r in rows], minlength=4)
    assert counts[3] == 0 and abs(counts[2] / len(rows) - 0.5) < 0.03
    assert all(r.grown_shard in (r.shard, 4) for r in rows) and any(r.grown_shard == 4 for r in rows)
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(counts[shard]))
    for r in rows:
        data = (odd_texts[r.doc_id % len(odd_texts)] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))


def test_languages_are_learned_from_bytes(spark, odd_texts):
    rng = random.Random(9)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["schl", "ung", "ei", "pf"], "zz": ["ção", "lh", "ões", "qu"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.choice([3, 200]))), lang) for i, lang in enumerate(sorted(syllables) * 60)]
    docs = spark.createDataFrame([*rows, *[(1000 + i, t, None) for i, t in enumerate(odd_texts)]], "doc_id long, text string, lang string")
    model = byte_cnn.learn_languages(docs.where("doc_id % 4 != 0"))
    found = {r.doc_id: r for r in byte_cnn.identify_language(docs, model).collect()}
    held = [(i, lang) for i, _, lang in rows if i % 4 == 0]
    assert np.mean([found[i].lang_pred == lang for i, lang in held]) > 0.95
    for i, text in enumerate(odd_texts):
        lettered = any(c.isalpha() for c in text or "")
        assert (found[1000 + i].lang_pred == "und") != lettered and 0 <= found[1000 + i].score <= 1
    assert byte_cnn.learn_languages(docs.where("lang is null")) is None


@pytest.mark.parametrize("rows", [[], [(1, "some text", None), (2, None, "en")]])
def test_languages_without_labels(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [(r.lang_pred, r.score) for r in jobs.document_languages(spark, str(tmp_path)).collect()] == [("und", 0.0)] * len(rows)


def test_texts_in_no_known_language_go(spark):
    rng = random.Random(13)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["schl", "ung", "ei", "pf"], "zz": ["ção", "lh", "ões", "qu"]}
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(100))
    rows = [(i, text(syllables[lang]), lang) for i, lang in enumerate(sorted(syllables) * 60)]
    mixed = [(1000 + i, " ".join(text(x)[:250] for x in syllables.values()), None) for i in range(20)]
    docs = spark.createDataFrame([*rows, *mixed, (2000, None, "xx"), (2001, "12 34", "xx"), (None, text(syllables["xx"]), None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()}
    assert kept == {None, *range(len(rows))}


def labelled_rows(n):
    """Made-up documents of three kinds: plain ones, shouting ones and ones with a marked word."""
    rng = random.Random(10)
    kinds = {"good": lambda w: w, "poor": lambda w: w.upper() + "!!", "toxic": lambda w: rng.choice([w, w, "grumble"])}
    return [(i, " ".join(kinds[k](rng.choice(WORDS)) for _ in range(60)), k) for i, k in enumerate(rng.choices(list(kinds), [6, 2, 2], k=n))]


def test_quality_is_learned_from_labels(spark, odd_texts):
    rows = labelled_rows(300)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000 + i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t, int(k != "poor")) for i, t, k in rows if i % 3], "doc_id long, text string, label int")
    found = {r.doc_id: r for r in quality.quality_scores(docs, labels).collect()}
    assert np.mean([found[i].predicted == (k != "poor") for i, _, k in rows if i % 3 == 0]) > 0.95
    assert len(found) == len(rows) + len(odd_texts) and all(0 <= r.score <= 1 for r in found.values())
    assert {r.score for r in quality.quality_scores(docs, labels.where("label = 1")).collect()} == {1.0}


def test_the_end_of_long_texts_teaches_too(spark):
    rng = random.Random(18)
    plain = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    # Made-up texts of about 18,000 bytes; the bad ones differ in their last tenth only.
    rows = [(i, plain(2700) + " " + (plain(300) if i % 2 else " ".join(["grumble"] * 300)), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = {r.doc_id: r.predicted for r in quality.quality_scores(docs.select("doc_id", "text"), docs.where("doc_id % 3 != 0")).collect()}
    assert np.mean([found[i] == i % 2 for i in range(0, 240, 3)]) >= 0.95


def test_mixing_meets_the_targets_and_keeps_good_documents(spark):
    rows = labelled_rows(600)
    docs = spark.createDataFrame([(*r, 0) for r in rows] + [(5000, None, None, 0), (5001, "", None, 0)], "doc_id long, text string, label string, rate int")
    shares = {"good": 0.85, "poor": 0.05, "toxic": 0.1}
    rates = soft_mixing.mixing_rates(docs, docs, shares, "good").cache()
    totals = [rates.agg(F.sum(F.col("rate") * F.col("n_words") * F.element_at("chances", k + 1))).first()[0] for k in range(3)]
    assert np.allclose(np.array(totals) / sum(totals), [0.85, 0.05, 0.1], atol=0.002)
    found = {r.doc_id: r for r in rates.collect()}
    assert len(found) == len(rows) + 2 and all(r.rate >= 0 for r in found.values())
    assert np.mean([found[i].copies >= 1 for i, _, k in rows if k == "good"]) > 0.98
    mixed = soft_mixing.mix(docs, docs, shares, "good")
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found.values())
    assert {r.rate for r in soft_mixing.mixing_rates(docs, docs.limit(0), shares, "good").collect()} == {1.0}
    # A good document without an id, in a table with further columns named like those that the operator joins with.
    more = docs.select("doc_id", "text", "label").union(docs.where("label = 'good'").limit(1).selectExpr("cast(null as long)", "text", "cast(null as string)"))
    found = soft_mixing.mix(more.selectExpr("*", "1 id", "2 copies", "3 _id"), docs, shares, "good")
    assert found.columns == ["doc_id", "text", "label", "id", "copies", "_id"] and found.where("doc_id is null").count() >= 1
