"""Strongly connected parts of a directed graph: sets of nodes that all reach each other.

The graph is cut into blocks of neighbours.  Each block finds the parts that its
own arcs make, and shrinks each to one node.  Of these, only nodes that lie on a
way through the block, from an arc that enters it to one that leaves it, can
belong to a larger part; all others are settled.  What is left is a much smaller
graph, whose blocks cover more land, and so on until nothing is left.

Some graphs don't shrink that way.  Then the least node that reaches each node
is carried along the arcs, and back from that node, which settles a part for
each such least node.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netloom.operators.graph import BLOCK_VERTICES, groups_in_order, on_curve
from netloom.sources.store import stored

#: Blocks no longer shrink a graph that keeps more than this share of its nodes.
STALLED = 0.9


def _neighbours(src: np.ndarray, dst: np.ndarray, n: int) -> tuple[list[int], list[int]]:
    """Where each node's successors begin in the second list, and these."""
    order = np.argsort(src, kind="stable")
    return np.searchsorted(src[order], np.arange(n + 1)).tolist(), dst[order].tolist()


def parts_of(src: np.ndarray, dst: np.ndarray, n: int) -> np.ndarray:
    """The least node of each node's part, for nodes 0 to ``n`` - 1, by one depth-first search."""
    begins, after = _neighbours(src, dst, n)
    found, low, part = [-1] * n, [0] * n, [-1] * n
    count, waiting = 0, []
    for root in range(n):
        if found[root] >= 0:
            continue
        path = [(root, begins[root])]
        found[root] = low[root] = count
        count += 1
        waiting.append(root)
        while path:
            node, at = path.pop()
            if at < begins[node + 1]:
                path.append((node, at + 1))
                other = after[at]
                if found[other] < 0:
                    found[other] = low[other] = count
                    count += 1
                    waiting.append(other)
                    path.append((other, begins[other]))
                elif part[other] < 0:
                    low[node] = min(low[node], found[other])
                continue
            if path:
                low[path[-1][0]] = min(low[path[-1][0]], low[node])
            if low[node] == found[node]:
                start = len(waiting) - 1
                while waiting[start] != node:
                    start -= 1
                own = waiting[start:]
                del waiting[start:]
                least = min(own)
                for member in own:
                    part[member] = least
    return np.array(part, np.int64)


def reached(starts: np.ndarray, src: np.ndarray, dst: np.ndarray, n: int) -> np.ndarray:
    """Whether each node can be reached from ``starts``."""
    begins, after = _neighbours(src, dst, n)
    seen, open_ = np.zeros(n, bool), np.unique(starts).tolist()
    seen[open_] = True
    while open_:
        node = open_.pop()
        for other in after[begins[node]:begins[node + 1]]:
            if not seen[other]:
                seen[other] = True
                open_.append(other)
    return seen


def _shrink(arcs: pd.DataFrame) -> pd.DataFrame:
    """``node``, ``root``, ``open`` for the nodes of a block, from all arcs that touch it.

    ``inside`` says whether an arc's source and target are in the block (1, 2, or 3 for both).
    """
    src, dst, inside = (arcs[c].to_numpy() for c in ("src", "dst", "inside"))
    nodes = np.unique(np.concatenate([src[inside & 1 > 0], dst[inside & 2 > 0]]))
    within = inside == 3
    a, b = np.searchsorted(nodes, src[within]), np.searchsorted(nodes, dst[within])
    part = parts_of(a, b, len(nodes))
    a, b = part[a], part[b]
    entered = part[np.searchsorted(nodes, dst[inside == 2])]
    left = part[np.searchsorted(nodes, src[inside == 1])]
    between = reached(entered, a, b, len(nodes)) & reached(left, b, a, len(nodes))
    return pd.DataFrame({"node": nodes, "root": nodes[part], "open": between[part]})


def _block_round(arcs: DataFrame, places: DataFrame, size: int) -> DataFrame:
    blocks = stored(groups_in_order(places, ["curve", "node"], size, "block").select("node", "block"), "blocks")
    both = (arcs.join(blocks.toDF("src", "src_block"), "src").join(blocks.toDF("dst", "dst_block"), "dst"))
    same = F.col("src_block") == F.col("dst_block")
    sides = F.when(same, F.array(F.struct(F.col("src_block").alias("block"), F.lit(3).alias("inside")))).otherwise(
        F.array(F.struct(F.col("src_block").alias("block"), F.lit(1).alias("inside")),
                F.struct(F.col("dst_block").alias("block"), F.lit(2).alias("inside"))))
    return stored(both.select("src", "dst", F.inline(sides)).groupBy("block")
                  .applyInPandas(_shrink, "node long, root long, open boolean"), "parts")


def _carried(values: DataFrame, arcs: DataFrame) -> DataFrame:
    """``(node, value)`` carried along ``arcs`` until each node has the least value that reaches it."""
    while True:
        sent = arcs.join(values.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "value", F.lit(1).alias("new"))
        new = stored(values.withColumn("new", F.lit(0)).union(sent).groupBy("node").agg(
            F.min(F.struct("value", "new")).alias("best")).select("node", "best.*"), "marks")
        values = new.select("node", "value")
        if new.filter("new = 1").isEmpty():
            return values


def _marking_round(arcs: DataFrame, places: DataFrame) -> DataFrame:
    """The part of the least node that reaches each node, found forward and back; other nodes stay open."""
    marks = _carried(places.select("node", F.col("node").alias("value")), arcs)
    of = lambda name: marks.toDF(name, f"{name}_mark")
    own = stored(arcs.join(of("src"), "src").join(of("dst"), "dst").filter("src_mark = dst_mark")
                 .select(F.col("dst").alias("src"), F.col("src").alias("dst")), "arcs")
    back = _carried(marks.filter("node = value"), own).withColumnRenamed("value", "root")
    return stored(places.select("node").join(back, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), F.col("root").isNull().alias("open")), "parts")


def strong_components(arcs: DataFrame, positions: DataFrame, size: int = BLOCK_VERTICES) -> DataFrame:
    """``(node, root)``: the least node among those that a node reaches and that reach it.

    ``arcs`` has ``src`` and ``dst``, ``positions`` ``node``, ``lon`` and ``lat`` of every
    node.  A node without arcs has itself as root.
    """
    arcs = stored(arcs.select("src", "dst").filter("src <> dst").distinct(), "arcs")
    nodes = stored(on_curve(positions), "places")
    places, rounds, left, marking = nodes, [], None, False
    while not arcs.isEmpty():
        found = _marking_round(arcs, places) if marking else _block_round(arcs, places, size)
        rounds.append(found)
        live = found.filter("open")
        arcs = stored(arcs.join(live.toDF("src", "a", "_"), "src").join(live.toDF("dst", "b", "__"), "dst")
                      .select(F.col("a").alias("src"), F.col("b").alias("dst")).filter("src <> dst").distinct(), "arcs")
        places = stored(places.join(live.select(F.col("root").alias("node")).distinct(), "node"), "places")
        before, left = left, places.count()
        marking = not marking and before is not None and left > STALLED * before
    roots = None
    for found in reversed(rounds):
        if roots is not None:
            last = roots.toDF("root", "last")
            found = found.join(last, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
        roots = found.select("node", "root")
    if roots is None:
        return nodes.select("node", F.col("node").alias("root"))
    return nodes.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
