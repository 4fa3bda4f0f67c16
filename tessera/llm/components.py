"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import Workspace


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component) that join the same nodes as the links (a, b).

    A task that finds all pairs of a dense group passes on one link per node.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        new = new[new]
        if np.array_equal(new, label):
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new


def connected_components(links: DataFrame, work: Workspace, name: str = "links") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not the smallest of its component.

    ``component`` is the smallest node reachable. Each pass hangs all larger
    neighbours of a node, then all smaller ones, on the smallest neighbour, until
    the links no longer change; all of it is grouped minima and equi-joins, whose
    hot keys are combined before the shuffle or split by adaptive execution.
    Self-links and NULLs are ignored; no links give an empty table.
    """
    a, b = F.col("a"), F.col("b")
    state = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("ok")).where("ok").drop("ok").distinct()
    previous, turn = None, 0
    while True:
        state = work.save(state, f"{name}-{turn}")
        if turn:
            work.drop(f"{name}-{turn - 1}")
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == previous or now[0] == 0:
            return state.select(a.alias("node"), b.alias("component"))
        previous, turn = now, turn + 1
        both = state.union(state.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        wide = both.join(low, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b")).where(a != b).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(low, "a").select(b.alias("a"), F.col("low").alias("b")).where(a != b)
        state = narrow.union(low.select("a", F.col("low").alias("b"))).distinct()
