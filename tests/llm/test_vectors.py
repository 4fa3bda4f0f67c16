"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np

from tessera.llm import nn_descent, posting_lists, vectors

ODD = [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0, 2.0]]


def table(spark, x):
    """Vectors and some that can't be compared, with a further column whose name an operator also uses."""
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(len(x) + i, v, 0) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(4)


def test_nearest_neighbours_recall_scores_and_ties(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[100:400] = x[100]
    docs = table(spark, x)
    found = posting_lists.nearest_neighbours(docs, docs.where("vec_id % 20 = 0"), 20).toPandas().sort_values(["query_id", "rank"])
    products = x.astype(np.float64) @ x.astype(np.float64).T
    np.fill_diagonal(products, -np.inf)
    assert sorted(found.query_id.unique()) == list(range(0, 3000, 20)) and (found.groupby("query_id").size() == 20).all()
    assert np.allclose(products[found.query_id, found.vec_id], found.score, rtol=0, atol=1e-12)
    least = np.sort(products, axis=1)[:, -20]
    assert (found.score >= least[found.query_id] - 1e-12).mean() >= 0.9
    assert not found.duplicated(["query_id", "vec_id"]).any()
    copies = found[found.query_id == 200]
    same = copies[np.isclose(copies.score, products[100, 101])]
    assert same.vec_id.is_monotonic_increasing


def test_only_products_near_the_largest_are_computed_exactly(monkeypatch):
    computed = []
    monkeypatch.setattr(posting_lists, "products", lambda a, b: computed.append(len(a) * len(b)) or vectors.products(a, b))
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 16)).astype(np.float32)
    x[100:140], x[300] = x[100], x[7]
    ids = np.r_[rng.permutation(499) - 9, 0]
    ids[300] = ids[7]  # a repeated row
    queries, query_ids = x[90:120], ids[90:120]
    found = posting_lists.best_products(queries, query_ids, x, ids, 20).to_pylist()
    rows = {(i, v.tobytes()): at for at, (i, v) in enumerate(zip(ids.tolist(), x, strict=True))}
    exact = -vectors.products(queries, x)
    expected = [sorted((exact[q, at], i) for (i, _), at in rows.items() if i != query_ids[q])[:20] for q in range(30)]
    assert [[(one["less"], one["vec_id"]) for one in best] for best in found] == expected
    assert sum(computed) < 0.1 * exact.size
    assert posting_lists.best_products(queries[:1], query_ids[:1], queries[:1], query_ids[:1], 20).to_pylist() == [[]]


def test_lists_of_a_query_are_merged_in_order(spark):
    near = [(1, [(-3.0, 5), (-1.0, 2)]), (1, [(-3.0, 5), (-2.0, 9), (-2.0, 4)]), (1, []), (2, [])]
    merged = posting_lists._merge(spark.createDataFrame(near, "query_id long, best array<struct<less: double, vec_id: long>>"), 3)
    assert {r.query_id: [tuple(b) for b in r.best] for r in merged.collect()} == {1: [(-3.0, 5), (-2.0, 4), (-2.0, 9)], 2: []}
    # array_sort compares structs by an interpreted function, sort_array by compiled code.
    assert "array_sort(" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_few_vectors_are_all_returned(spark):
    docs = table(spark, np.eye(16, dtype=np.float32)[:5])
    found = posting_lists.nearest_neighbours(docs, docs, 20).collect()
    assert len(found) == 5 * 4 and {r.query_id for r in found} == set(range(5))
    assert posting_lists.nearest_neighbours(docs.limit(0), docs, 20).count() == 0


def test_vectors_without_ids_and_repeated_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(30, 16)).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(x)] + [(None, x[0]), *[(3, x[3])] * 40, (5, None), (None, None), (7, x[8])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = posting_lists.nearest_neighbours(docs, docs.where("vec_id % 10 = 0 or vec_id is null"), 20).toPandas()
    assert set(found.query_id) == {0, 10, 20} and (found.groupby("query_id").size() == 20).all() and found.vec_id.notna().all()
    linked = [tuple(r) for r in nn_descent.near_duplicate_vectors(docs).select("vec_id", "n_links", "component_id", "kept").collect()]
    expected = [(i, {0: 1, 3: 40, 8: 1}.get(i, 0), 7 if i == 8 else i, i != 8) for i in range(30)]
    expected += [(None, 1, 0, False), *[(3, 40, 3, True)] * 40, (5, 0, 5, True), (None, 0, None, True), (7, 1, 7, True)]
    assert sorted(linked, key=str) == sorted(expected, key=str)


def test_large_groups_are_compared_under_many_keys(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "BLOCK", 16)
    rng = np.random.default_rng(5)
    x = (rng.normal(size=16) + rng.normal(size=(300, 16)) * 0.22).astype(np.float32)
    groups = spark.createDataFrame([(0, i, 1 + i % 3, v.tolist()) for i, v in enumerate(x)], "component long, node long, copies long, vector array<float>")
    found = nn_descent.exact_links(groups, 0.95).groupBy("node").sum("copies").where("`sum(copies)` > 0").collect()
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    counts = linked @ (1 + np.arange(300) % 3)
    assert dict(map(tuple, found)) == {i: n for i, n in enumerate(counts.tolist()) if n} and 0 < linked.mean() < 0.99


def links_by_brute_force(x):
    """Number of links and smallest reachable vector of each vector."""
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(x))
    while True:
        new = np.minimum(lowest, np.where(linked, lowest, len(x)).min(axis=1))
        if (new == lowest).all():
            return linked.sum(axis=1).tolist(), lowest.tolist()
        lowest = new


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16))
    x[200:500] = x[200] + rng.normal(size=(300, 16)) * 0.12
    x[500:520] = x[500]
    x[520:560:2] = x[521:560:2] * 3
    x = x.astype(np.float32)
    n_links, lowest = links_by_brute_force(x)
    found = {r.vec_id: r for r in nn_descent.near_duplicate_vectors(table(spark, x)).collect()}
    assert len(found) == len(x) + len(ODD)
    assert [found[i].n_links for i in range(len(x))] == n_links
    assert [found[i].component_id for i in range(len(x))] == lowest
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(found[len(x) + i].n_links == 0 and found[len(x) + i].kept for i in range(len(ODD)))


def test_dense_groups_that_touch_are_one(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "AUDITED", 1)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16))
    for k in range(6):
        a, b = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
        for i, centre in enumerate((a, 0.945 * a + (1 - 0.945**2) ** 0.5 * b)):
            at = 200 * k + 100 * i
            x[at : at + 100] = centre + rng.normal(size=(100, 16)) * 0.01
    x = x.astype(np.float32)
    n_links, lowest = links_by_brute_force(x)
    assert all(lowest[200 * k + 199] == 200 * k for k in range(6))
    found = {r.vec_id: r for r in nn_descent.near_duplicate_vectors(table(spark, x)).collect()}
    assert [found[i].component_id for i in range(len(x))] == lowest
    assert [found[i].n_links for i in range(len(x))] == n_links


def test_no_vectors(spark):
    assert nn_descent.near_duplicate_vectors(table(spark, np.eye(16)[:1]).limit(0)).count() == 0
    assert nn_descent.near_duplicate_vectors(table(spark, np.eye(16)[:0])).count() == len(ODD)
