"""Cheapest costs from many starts to many ends of a graph in blocks.

Long paths cross many blocks, and most of the work is the same for every start:
how to get from where an arc enters a block to where others leave it.  These
border costs are worked out once for a graph.  A table of costs then only adds
the ways from its starts to the borders of their blocks, and from borders to
its ends, and searches the small graph that these make up.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netloom.operators.graph import ROOTS_PER_TASK, BlockedGraph, blocked_graph, fresh, search, search_kernel
from netloom.session import checkpointed


def _block_costs(graph: BlockedGraph, sources: DataFrame, goals: DataFrame | None = None) -> DataFrame:
    """``(src, dst, cost)`` inside the blocks of ``sources`` ``(node)``: to each node that an arc enters from
    there in another block, or to ``goals`` ``(node)`` of the same block."""
    search_block, crossing = search_kernel(None), goals is None

    def run(key, seeds: pd.DataFrame, arcs: pd.DataFrame) -> pd.DataFrame:
        wanted = set(seeds["node"][seeds["goal"]])
        found = search_block(key, seeds[~seeds["goal"]], arcs)
        own = found[found["crossing"] if crossing else found["node"].isin(wanted) & ~found["crossing"]]
        return own[["root", "node", "dist"]].set_axis(["src", "dst", "cost"], axis=1)

    starts = fresh(sources.select("node").distinct()).join(fresh(graph.blocks), "node")
    # Few sources share a task, so that it never holds a block's labels for all of them.
    batch = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / ROOTS_PER_TASK)).alias("batch")
    counts = starts.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    seeds = starts.join(counts, "block").select("block", batch, "node", F.lit(False).alias("goal"))
    groups = checkpointed(seeds.select("block", "batch").distinct())
    if goals is not None:
        own = fresh(goals.select("node").distinct()).join(fresh(graph.blocks), "node")
        seeds = seeds.union(own.join(fresh(groups), "block").select("block", "batch", "node", F.lit(True)))
    seeds = seeds.select("block", "batch", F.col("node").alias("root"), "node", F.lit(0.0).alias("dist"), F.lit(0).alias("hops"),
                         F.lit(-1).alias("edge"), F.lit(-1).alias("pred"), F.lit(0.0).alias("cost"), "goal")
    live = fresh(graph.arcs).join(fresh(groups), "block")
    return seeds.groupBy("block", "batch").cogroup(live.groupBy("block", "batch")).applyInPandas(run, "src long, dst long, cost double")


def border_costs(graph: BlockedGraph) -> DataFrame:
    """``(src, dst, cost)`` between nodes that arcs enter from other blocks: the cheapest way through one block."""
    return _block_costs(graph, graph.portals)


def cost_table(graph: BlockedGraph, borders: DataFrame, positions: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """``(from_node, to_node, cost)`` for each of ``starts`` and ``ends`` ``(node)`` that differ and are connected.

    ``borders`` are the graph's ``border_costs``, ``positions`` ``(node, lon, lat)`` of its vertices.
    """
    starts, ends = (checkpointed(t.select("node").distinct().join(graph.blocks, "node", "left_semi")) for t in (starts, ends))
    entries = starts.union(graph.portals).distinct()
    arcs = borders.union(_block_costs(graph, starts)).union(_block_costs(graph, entries, ends)).filter("src <> dst")
    arcs = checkpointed(arcs.groupBy("src", "dst").agg(F.min("cost").alias("cost")).withColumn("edge", F.lit(0).cast("long")))
    nodes = entries.union(ends).distinct()
    small = blocked_graph(arcs, positions.join(nodes, "node", "left_semi"))
    found = search(small, starts.select(F.col("node").alias("root")))
    return (found.join(ends, "node", "left_semi").filter("root <> node")
            .select(F.col("root").alias("from_node"), F.col("node").alias("to_node"), F.col("dist").alias("cost")))
