"""Near-duplicate embeddings found by NN-descent.

Every vector keeps a list of its nearest neighbours known so far. The lists start from random projections and
improve by comparing the neighbours of each vector with one another, as neighbours of neighbours are
likely neighbours. Linked vectors form groups. As a short list can't hold all links of a large group,
full lists are enlarged: the whole group of a vector belongs to its list, and as many places are free again for
vectors outside the group. This is repeated until the worst entry of every list is below the threshold. The members of a group
are compared exactly, block by block. A sample compared with all vectors audits how many links were found; descent goes on
until the audit is passed, and a search that never passes it raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, spanning_links
from tessera.llm.storage import Workspace
from tessera.llm.vectors import checked_vectors, cosines, matrix

NEIGHBOURS = 12
TREES = 4
"""Random projections that the first lists come from."""
LEAF = 64
"""Aimed vectors in a leaf of a projection, and most that are compared as one group."""
ROUNDS = 2
"""Descent rounds between audits."""
AUDITED = 1024
"""Vectors that an audit compares with all others."""
RECALL = 0.99
"""Share of the audited vectors with links that need to have all of them."""
AUDITS = 4
MARGIN = 0.005
"""Similarity below the threshold at which rounded vectors are still compared exactly."""
BLOCK = 512
"""Members of a group in a block of exact comparisons."""


def _halves(x: np.ndarray) -> pa.Array:
    """Unit vectors in half precision, as binary: enough to steer the search."""
    unit = (x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)).astype(np.float16)
    return pa.array([row.tobytes() for row in unit], pa.binary())


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbour candidates (node, other, near, own) within runs of equal ``team`` among rows (team, node, group, inner, outer, half).

    ``own`` tells whether both are of one group; ``inner`` and ``outer`` are what candidates of either kind have to exceed.
    """
    for batch in batches:
        if not len(batch):
            continue
        team, node, group, inner, outer = (batch[c].to_numpy() for c in ("team", "node", "group", "inner", "outer"))
        x = np.frombuffer(b"".join(batch["half"].to_pylist()), np.float16).reshape(len(node), -1).astype(np.float32)
        starts = np.r_[0, np.flatnonzero(team[1:] != team[:-1]) + 1, len(team)]
        out = []
        for a, z in zip(starts[:-1], starts[1:], strict=True):
            for i in range(a, z, LEAF):
                some = slice(i, min(i + LEAF, z))
                rows, all_near = node[some], x[some] @ x[some].T
                all_near[rows[:, None] == rows] = -2
                same = group[some, None] == group[some]
                for own, worst in ((True, inner), (False, outer)):
                    near = np.where(same == own, all_near, -2)
                    if len(rows) > NEIGHBOURS:
                        least = np.partition(near, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS, None]
                        near[near < least] = -2
                    p, q = np.nonzero(near > np.maximum(worst[some, None], -1.5))
                    out.append((rows[p], rows[q], near[p, q], np.full(len(p), own)))
        nodes, others, near, own = (np.concatenate(v) for v in zip(*out, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(others), pa.array(near.astype(np.float32)), pa.array(own)], names=["node", "other", "near", "own"])


def _candidates(teams: DataFrame) -> DataFrame:
    """Candidates from the members of each team; ``salt`` shuffles large teams into other groups each time."""
    dealt = teams.repartition("team").sortWithinPartitions("team", "salt").select("team", "node", "group", "inner", "outer", "half")
    return dealt.mapInArrow(_compare_groups, "node long, other long, near float, own boolean")


def _nearest(candidates: DataFrame) -> DataFrame:
    """The NEIGHBOURS best distinct candidates of each node within its group, and as many outside."""
    best = Window.partitionBy("node", "own").orderBy(F.desc("near"), "other")
    once = candidates.groupBy("node", "other", "own").agg(F.max("near").alias("near")).select("node", "other", "near", "own")
    return once.withColumn("place", F.row_number().over(best)).where(F.col("place") <= NEIGHBOURS).drop("place")


def first_lists(nodes: DataFrame, count: int, length: int, seed: int = 0) -> DataFrame:
    """Neighbour lists from vectors that fall on the same sides of random planes."""
    bits = max(0, ceil(log2(max(count, 1) / LEAF)))
    planes = np.random.default_rng(seed).normal(size=(TREES, length, bits)).astype(np.float32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["half"].to_pylist()), np.float16).reshape(len(batch), -1).astype(np.float32)
            for tree, plane in enumerate(planes):
                side = ((x @ plane) > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(x), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(side * TREES + tree), batch["node"], batch["group"], batch["half"]], names=["team", "node", "group", "half"])

    teams = nodes.select("node", "group", "half").mapInArrow(deal, "team long, node long, group long, half binary")
    return _nearest(_candidates(teams.withColumns({"inner": F.lit(-2.0).cast("float"), "outer": F.lit(-2.0).cast("float"), "salt": F.xxhash64("node", F.lit(seed))})))


def regroup(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """The lists with ``own`` according to the present groups of ``nodes`` (node, group)."""
    of = lambda c: nodes.select(F.col("node").alias(c), F.col("group").alias(f"of_{c}"))
    return lists.join(of("node"), "node").join(of("other"), "other").select("node", "other", "near", (F.col("of_node") == F.col("of_other")).alias("own"))


def descend(lists: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """One round: the neighbours of each vector, in either direction, are compared with one another."""
    team = lists.select(F.col("node").alias("team"), F.col("other").alias("member"))
    members = team.union(team.select("member", "team")).union(nodes.select("node", "node")).distinct()
    least = lambda own: F.when(F.count_if(own) == NEIGHBOURS, F.min(F.when(own, F.col("near"))))
    worst = lists.groupBy("node").agg(least(F.col("own")).alias("inner"), least(~F.col("own")).alias("outer"))
    known = nodes.select("node", "group", "half").join(worst, "node", "left").withColumns({c: F.coalesce(c, F.lit(-2.0).cast("float")) for c in ("inner", "outer")})
    teams = members.join(known, members["member"] == known["node"]).withColumn("salt", F.xxhash64("node", F.lit(turn)))
    return _nearest(lists.union(_candidates(teams.select("team", "node", "group", "inner", "outer", "half", "salt"))))


def audit(nodes: DataFrame, threshold: float) -> DataFrame:
    """(a, b): all links of a repeatable sample of AUDITED vectors, by comparing them with every vector."""
    sample = nodes.select("node", "vector").orderBy("mark", "mark2").limit(AUDITED).collect()
    ids, x = np.array([r[0] for r in sample], np.int64), np.array([r[1] for r in sample], np.float32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, y = batch["node"].to_numpy(), matrix(batch["vector"], len(batch))
            unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
            i, j = np.nonzero(unit(x) @ unit(y).T >= threshold)
            apart = ids[i] != node[j]
            yield pa.RecordBatch.from_arrays([pa.array(ids[i[apart]]), pa.array(node[j[apart]])], names=["a", "b"])

    return nodes.select("node", "vector").mapInArrow(compare, "a long, b long")


def exact_links(groups: DataFrame, threshold: float) -> DataFrame:
    """Compare all members of each group (component, node, copies, vector) exactly.

    Returns (node, other, copies): for each node how many rows it is linked to in a block, and one link to another node.
    Groups are split into blocks of about BLOCK members. Each pair of blocks is compared once, under a key of its own, so
    that many tasks share a large group.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    salted = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    blocks = salted.groupBy("component", "blocks", "block").agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows"))
    first = blocks.select("component", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"), F.col("rows").alias("a"))
    second = blocks.select("component", F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("i"), F.col("block").alias("j"), F.col("rows").alias("b"))
    pairs = first.join(second, ["component", "i", "j"]).select("a", "b", (F.col("i") == F.col("j")).alias("same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same in zip(batch["a"], batch["b"], batch["same"].to_pylist(), strict=True):
                a, b = left.values, right.values
                near = cosines(matrix(a.field("vector"), len(a)), matrix(b.field("vector"), len(b))) >= threshold
                own, other = a.field("node").to_numpy(), b.field("node").to_numpy()
                near &= own[:, None] != other
                i, j = np.nonzero(near)
                node, root = spanning_links(own[i], other[j])
                for ids, links, copies in [(own, near, b)] if same else [(own, near, b), (other, near.T, a)]:
                    counts = links @ copies.field("copies").to_numpy()
                    linked = counts > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.nulls(linked.sum(), pa.int64()), pa.array(counts[linked], pa.int64())], names=["node", "other", "copies"])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root), pa.nulls(len(node), pa.int64())], names=["node", "other", "copies"])

    return pairs.mapInArrow(compare, "node long, other long, copies long")


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine similarity is ``threshold`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable by links,
    itself included) and kept (whether it is that one). Equal vectors enter the search once.

    Vectors that are NULL, zero, of odd length, or hold NULL or non-finite components link with nothing. Further
    columns are ignored; an empty table gives no rows; a vec_id that comes twice counts as two vectors. Vectors without
    a vec_id are linked like any others, but give no group its component_id: it is NULL if no member has an id.
    Raises ``RuntimeError`` if the search misses links of more than one in a hundred audited vectors to the end.
    """
    work = Workspace(rows.sparkSession, "near-vectors")
    marks = F.xxhash64("vector").alias("mark"), F.hash("vector").alias("mark2")
    every = checked_vectors(rows)
    usable = work.save(every.where("vector is not null").select("vec_id", "vector", *marks), "usable")
    classes = usable.groupBy("mark", "mark2").agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"), F.first("vector").alias("vector"))

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*batch.columns, _halves(matrix(batch["vector"], len(batch)))], names=[*batch.schema.names, "half"])

    halved = classes.mapInArrow(halve, "mark long, mark2 int, lowest long, copies long, vector array<float>, half binary")
    nodes = work.save(halved.withColumn("node", F.monotonically_increasing_id()), "nodes")
    count, length = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    truth = work.save(audit(nodes, threshold), "audit")
    grouped = nodes.select("node", F.col("node").alias("group"), "half")
    lists = work.save(first_lists(grouped, count, length or 1), "lists-0")
    links, k, turn, failed = None, 0, 0, 0
    while True:
        for _ in range(ROUNDS):
            lists, k = work.save(descend(lists, grouped, k), f"lists-{k + 1}"), k + 1
            work.drop(f"lists-{k - 1}")
        close = lists.where(F.col("near") >= threshold - MARGIN)
        full = not close.where("not own").groupBy("node").count().where(F.col("count") >= NEIGHBOURS).isEmpty()
        close = close.select(F.col("node").alias("a"), F.col("other").alias("b"))
        groups = connected_components(close.union(links) if links else close, work, f"near-{turn}")
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        grouped = nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("group"), "half")
        if not full:
            of = lambda c: grouped.select(F.col("node").alias(c), F.col("group").alias(f"of_{c}"))
            found = truth.join(of("a"), "a").join(of("b"), "b").groupBy("a").agg(F.every(F.col("of_a") == F.col("of_b")).alias("whole"))
            audited, whole = found.agg(F.count("*"), F.count_if("whole")).first()
            if whole >= RECALL * audited:
                break
            failed += 1
            if failed == AUDITS:
                raise RuntimeError(f"only {whole} of {audited} audited vectors have all their links after {AUDITS} audits")
        turn += 1
        fresh = first_lists(grouped, count, length or 1, turn)
        lists, k = work.save(_nearest(regroup(lists, grouped).union(fresh)), f"lists-{k + 1}"), k + 1
        work.drop(f"lists-{k - 1}")
    groups = connected_components(links.union(truth), work, "near")
    members = groups.union(groups.select("component", "component").distinct()).join(nodes, "node")
    found = work.save(exact_links(members.select("component", "node", "copies", "vector"), threshold), "links")
    links = found.groupBy("node").agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("links"))
    chained = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")), work, "exact")
    of_class = nodes.select("mark", "mark2", "lowest", "node", "copies").join(links, "node", "left").join(chained, "node", "left")
    of_class = of_class.select("mark", "mark2", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root"))
    of_class = of_class.join(of_class.groupBy("root").agg(F.min("lowest").alias("component_id")), "root")
    linked = usable.select("vec_id", "mark", "mark2").join(of_class, ["mark", "mark2"]).select("vec_id", "n_links", "component_id")
    alone = every.where("vector is null").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
