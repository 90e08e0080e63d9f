"""Cheapest-path searches over arc tables, as block-synchronous Spark jobs.

A graph is an arc table ``(edge, src, dst, cost)`` with non-negative costs,
plus vertex positions used to cut the graph into spatial blocks of equal size.

Search (many roots at once) runs in rounds.  Each round, the new labels
("seeds") are cogrouped with the arcs of their block, and every block runs an
exact Dijkstra per root from its seeds (``applyInPandas``).  Labels of nodes
inside the block are final for that round; labels that cross into another
block become candidates, and those that improve on what that node has seen
become the next round's seeds.  The number of rounds follows the number of
block crossings of the cheapest paths rather than their hop count, the graph
stays partitioned by block on the executors, and only seeds and boundary
labels move between rounds.  Labels compare by (cost, hops, edge), which makes
ties deterministic and keeps zero-cost arcs from forming predecessor cycles.

Path tracing walks the predecessor chain of each requested (root, target)
inside the blocks it crosses, again one round per block crossing.
"""

from __future__ import annotations

import heapq
import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from netloom.session import checkpointed, shuffle_partitions
from netloom.sources.store import stored

_log = logging.getLogger(__name__)

#: Vertices of a block, whatever the size of the graph: one block's search stays a modest task.
BLOCK_VERTICES = 20_000
#: A connected part of up to so many blocks' vertices isn't cut, as no search in it then needs a second round.
WHOLE_PART_BLOCKS = 3
#: Roots searched together by one task; a block's roots are spread over
#: several tasks so that one block never runs all requests in one place.
ROOTS_PER_TASK = 16
LABELS = T.StructType([
    T.StructField("root", T.LongType()), T.StructField("node", T.LongType()),
    T.StructField("block", T.LongType()), T.StructField("dist", T.DoubleType()),
    T.StructField("hops", T.IntegerType()), T.StructField("edge", T.LongType()),
    T.StructField("pred", T.LongType()), T.StructField("cost", T.DoubleType()),
    T.StructField("crossing", T.BooleanType()),
])
_LABEL_COLS = [f.name for f in LABELS.fields]
_KEY = ["dist", "hops", "edge", "pred", "cost", "block"]


def arcs_from_edges(edges: DataFrame, id_col: str, source: str, target: str,
                    cost: str, reverse_cost: str | None = None, reverse: bool = False) -> DataFrame:
    """Directed arcs ``(edge, src, dst, cost, direction)`` of an edge table.

    The forward arc runs source to target at ``cost``; with ``reverse_cost``
    a backward arc runs target to source.  A negative or missing cost closes
    that direction.  ``reverse=True`` swaps the ends of every arc (upstream
    searches on a drawn-downstream network).
    """
    fwd = F.struct(F.lit("forward").alias("direction"), F.col(source).alias("src"),
                   F.col(target).alias("dst"), F.col(cost).cast("double").alias("cost"))
    parts = [fwd]
    if reverse_cost is not None:
        parts.append(F.struct(F.lit("backward").alias("direction"), F.col(target).alias("src"),
                              F.col(source).alias("dst"), F.col(reverse_cost).cast("double").alias("cost")))
    arcs = edges.select(F.col(id_col).alias("edge"), F.inline(F.array(*parts)))
    arcs = arcs.filter(F.col("cost").isNotNull() & (F.col("cost") >= 0))
    if reverse:
        arcs = arcs.select("edge", "direction", F.col("dst").alias("src"), F.col("src").alias("dst"), "cost")
    return arcs.select("edge", "src", "dst", "cost", "direction")


def groups_in_order(rows: DataFrame, order: list[str], size: int, name: str) -> DataFrame:
    """``rows`` with column ``name``: up to ``size`` rows that follow each other in ``order`` share a value.

    Rows are dealt by ranges of ``order``, whose values should be unique.
    Store the result before reading it twice.
    """
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()))
    return placed.withColumn(name, F.col("_place") - F.col("_place") % size).drop("_place")


def _spread(x: Column) -> Column:
    """The low 32 bits of ``x``, with a zero between any two."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def place_on_curve(lon: Column, lat: Column) -> Column:
    """Place of a point in degrees along a Z-shaped curve over the globe, which keeps neighbours close."""
    most = float((1 << 31) - 1)
    x, y = (_spread((c / span * most).cast("long")) for c, span in ((lon + 180.0, 360.0), (lat + 90.0, 180.0)))
    return x.bitwiseOR(F.shiftleft(y, 1))


def on_curve(positions: DataFrame) -> DataFrame:
    """``(node, curve)`` from ``(node, lon, lat)``: see ``place_on_curve``."""
    return positions.select("node", place_on_curve(F.col("lon"), F.col("lat")).alias("curve"))


def node_blocks(positions: DataFrame, size: int = BLOCK_VERTICES, parts: DataFrame | None = None) -> DataFrame:
    """``(node, block)`` from ``(node, lon, lat)`` in degrees.

    Each ``size`` vertices that follow each other on the curve form a block.  So
    dense areas get small blocks and sparse areas large ones, and vertices at
    one point are split by their ids.

    With ``parts`` ``(node, part)``, the connected parts of the graph, vertices
    of one part follow each other, and a part that isn't much larger than a
    block lies in the block where it begins, whole.
    """
    if parts is None:
        return groups_in_order(on_curve(positions), ["curve", "node"], size, "block").select("node", "block")
    placed = on_curve(positions).join(fresh(parts).dropDuplicates(["node"]), "node", "left").withColumn("part", F.coalesce("part", "node"))
    rows = stored(groups_in_order(placed, ["part", "curve", "node"], size, "block").select("node", "part", "block"), "blocks")
    part = Window.partitionBy("part")
    # One row for each part and block, so that a part with most vertices of the graph is still a small group.
    shares = rows.groupBy("part", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "part", "block", F.when(F.sum("n").over(part) <= WHOLE_PART_BLOCKS * size, F.min("block").over(part)).otherwise(F.col("block")).alias("own"))
    return rows.join(fresh(shares), ["part", "block"]).select("node", F.col("own").alias("block"))


def _fallback_block(node_col: str, block_col: str) -> Column:
    """Nodes without a position get a hashed block of their own range."""
    return F.coalesce(F.col(block_col), -1 - F.pmod(F.xxhash64(F.col(node_col)), F.lit(4096)))


def block_graph(arcs: DataFrame, blocks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Arcs tagged with the block of each end, hash-partitioned by the source block."""
    n = partitions or shuffle_partitions(arcs.sparkSession)
    src_b = blocks.select(F.col("node").alias("src"), F.col("block").alias("_sb"))
    dst_b = blocks.select(F.col("node").alias("dst"), F.col("block").alias("_db"))
    g = (arcs.select("edge", "src", "dst", "cost").join(src_b, "src", "left").join(dst_b, "dst", "left")
         .select(_fallback_block("src", "_sb").alias("block"), "src", "dst", "cost", "edge",
                 _fallback_block("dst", "_db").alias("dst_block")))
    return checkpointed(g.repartition(n, "block"))


def _empty_labels() -> pd.DataFrame:
    return pd.DataFrame({f.name: pd.Series(dtype=_PD_TYPES[f.name]) for f in LABELS.fields})


_PD_TYPES = {"root": "int64", "node": "int64", "block": "int64", "dist": "float64", "hops": "int32",
             "edge": "int64", "pred": "int64", "cost": "float64", "crossing": "bool"}


def search_kernel(limit: float | None):
    """Per-block multi-root Dijkstra.  Runs inside a Python worker."""
    lim = float("inf") if limit is None else float(limit)

    def kernel(key, seeds: pd.DataFrame, arcs: pd.DataFrame) -> pd.DataFrame:
        if seeds.empty:
            return _empty_labels()
        block = int(key[0])
        if arcs.empty:
            adj, dst_l, cost_l, edge_l, dblk_l = {}, [], [], [], []
        else:
            arcs = arcs.sort_values("src", kind="stable")
            src = arcs["src"].to_numpy()
            uniq, start = np.unique(src, return_index=True)
            end = np.append(start[1:], len(src))
            adj = dict(zip(uniq.tolist(), zip(start.tolist(), end.tolist())))
            dst_l = arcs["dst"].tolist()
            cost_l = arcs["cost"].tolist()
            edge_l = arcs["edge"].tolist()
            dblk_l = arcs["dst_block"].tolist()
        out = {c: [] for c in _LABEL_COLS}
        found = []

        def emit(root, node, blk, d, h, e, p, c, crossing):
            out["root"].append(root); out["node"].append(node); out["block"].append(blk)
            out["dist"].append(d); out["hops"].append(h); out["edge"].append(e)
            out["pred"].append(p); out["cost"].append(c); out["crossing"].append(crossing)

        has_bound = "bound" in seeds.columns
        has_goals = "goals" in seeds.columns
        for root, grp in seeds.groupby("root", sort=False):
            bound = lim
            if has_bound:
                b = grp["bound"].min()
                if pd.notna(b):
                    bound = min(bound, float(b))
            heap = list(zip(grp["dist"].tolist(), grp["hops"].tolist(), grp["edge"].tolist(),
                            grp["node"].tolist(), grp["pred"].tolist(), grp["cost"].tolist()))
            heapq.heapify(heap)
            settled = set()
            crossing = {}
            goals = set(grp["goals"].iloc[0]) if has_goals and grp["goals"].iloc[0] is not None else set()
            root = int(root)
            while heap:
                d, h, e, n, p, c = heapq.heappop(heap)
                if d > bound:
                    break
                if n in settled:
                    continue
                settled.add(n)
                if n in goals:
                    goals.discard(n)
                    if not goals:
                        bound = min(bound, d)  # nothing dearer can lie on a path to a target
                emit(root, n, block, d, h, e, p, c, False)
                rng = adj.get(n)
                if rng is None:
                    continue
                for j in range(rng[0], rng[1]):
                    nd = d + cost_l[j]
                    if nd > bound:
                        continue
                    t = dst_l[j]
                    if dblk_l[j] != block:
                        cand = (nd, h + 1, edge_l[j])
                        prev = crossing.get(t)
                        if prev is None or cand < prev[:3]:
                            crossing[t] = (nd, h + 1, edge_l[j], n, cost_l[j], dblk_l[j])
                    elif t not in settled:
                        heapq.heappush(heap, (nd, h + 1, edge_l[j], t, n, cost_l[j]))
            for t, (d, h, e, p, c, blk) in crossing.items():
                emit(root, t, blk, d, h, e, p, c, True)
            if out["root"]:  # lists of Python numbers take far more memory than columns, so they hold one root's labels only
                found.append(pd.DataFrame(out).astype(_PD_TYPES))
                for values in out.values():
                    values.clear()
        return pd.concat(found, ignore_index=True) if found else _empty_labels()

    return kernel


def fresh(df: DataFrame) -> DataFrame:
    """The same rows under new column ids, so joins with the tables they came
    from are not mistaken for ambiguous self-joins."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _min_label(df: DataFrame) -> DataFrame:
    best = df.groupBy("root", "node").agg(F.min(F.struct(*_KEY)).alias("k"))
    return best.select("root", "node", *[F.col(f"k.{c}").alias(c) for c in _KEY])


@dataclass
class BlockedGraph:
    """A graph cut into blocks, ready for any number of searches."""

    blocks: DataFrame   # (node, block)
    arcs: DataFrame     # (block, src, dst, cost, edge, dst_block), partitioned by block
    portals: DataFrame  # (node) entered by an arc from another block


def blocked_graph(arcs: DataFrame, positions: DataFrame, block_vertices: int = BLOCK_VERTICES,
                  parts: DataFrame | None = None) -> BlockedGraph:
    """Cut a graph into blocks.  ``arcs``: ``(edge, src, dst, cost)``; ``positions``: ``(node, lon, lat)`` of its vertices;
    ``parts``: ``(node, part)``, its connected parts if they are known, which are then kept whole where they aren't too large."""
    blocks = checkpointed(node_blocks(positions, block_vertices, parts))
    graph = block_graph(arcs, blocks)
    portals = graph.filter(F.col("block") != F.col("dst_block")).select(F.col("dst").alias("node")).distinct()
    return BlockedGraph(blocks, graph, checkpointed(portals))


def search(graph: BlockedGraph, roots: DataFrame, limit: float | None = None,
           targets: DataFrame | None = None) -> DataFrame:
    """Cheapest-path labels from every root.

    ``roots``: ``(root)``.  Roots that are not
    vertices give no labels.  With a column ``node`` too, a root is only the
    name of a search that starts at each of its nodes, and costs are those from
    the nearest of them.  With ``limit``, only nodes whose cheapest cost
    is at most ``limit`` are labelled.  With ``targets`` ``(root, node)``, a
    root stops growing beyond the cost of its dearest target once all its
    targets are labelled, inside a block too (labels of other nodes may then be incomplete).

    Returns ``(root, node, block, dist, hops, edge, pred, cost)``: the cheapest
    cost, hop count, last edge and its cost, and the predecessor node (the
    root itself has edge -1, pred -1, dist 0).

    State between rounds stays small: ``seen`` holds the best label known at
    each portal node (a node entered by an arc from another block), which
    filters the next round's seeds, and ``reached`` the best cost of each
    target.  Both are compacted and stored every round, so neither the plans
    nor the lineage grow with the number of rounds.  They are stored as tables,
    not as checkpoints: a checkpoint keeps Spark's size estimate of the plan
    behind it, and as each round joins the last one's rows twice, that number's
    digits would double every round until they fill the driver's memory.
    """
    spark = roots.sparkSession
    # Fresh column ids: searches of one graph may meet in one plan.
    blocks, arcs, portals = (fresh(t) for t in (graph.blocks, graph.arcs, graph.portals))
    kernel = search_kernel(limit)
    starts = (roots.select("root", F.col("node" if "node" in roots.columns else "root").alias("node"))
              .filter("root is not null and node is not null").distinct().join(blocks, "node"))
    # Roots of one block are searched together, so that they share its arcs.
    batches = stored(groups_in_order(starts.groupBy("root").agg(F.min("block").alias("block")), ["block", "root"],
                                     ROOTS_PER_TASK, "batch").select("root", "batch"), "batches")
    seeds = (starts.join(fresh(batches), "root")
             .select("root", "batch", "node", "block", F.lit(0.0).alias("dist"),
                     F.lit(0).cast("int").alias("hops"), F.lit(-1).cast("long").alias("edge"),
                     F.lit(-1).cast("long").alias("pred"), F.lit(0.0).alias("cost")))
    reached = None
    if targets is not None:
        targets = stored(targets.select("root", "node").distinct(), "targets")
        goals = stored(targets.groupBy("root").agg(F.collect_set("node").alias("goals")), "goals")
        seeds = seeds.withColumn("bound", F.lit(None).cast("double")).join(goals, "root", "left")
    seeds = stored(seeds, "seeds")
    settled_parts: list[DataFrame] = []
    seen: DataFrame | None = None
    rounds = 0
    while not seeds.isEmpty():
        rounds += 1
        active = fresh(seeds.select("block", "batch").distinct())
        live = arcs.join(active, "block")
        out = stored(seeds.groupBy("block", "batch").cogroup(live.groupBy("block", "batch"))
                     .applyInPandas(kernel, LABELS), "labels")
        settled = out.filter(~F.col("crossing")).drop("crossing")
        settled_parts.append(settled)
        known = settled.join(portals, "node", "left_semi").select(*_SEEN)
        known = known if seen is None else seen.unionByName(known)
        cand = _min_label(out.filter(F.col("crossing")))
        cand = cand.join(known.select(*[F.col(c).alias(f"s_{c}") for c in _SEEN]),
                         _not_worse(cand, "s_"), "left_anti")
        if targets is not None:
            hit = settled.join(targets, ["root", "node"], "left_semi").select("root", "node", "dist")
            reached = _compact_dist(hit if reached is None else reached.unionByName(hit))
            cand = cand.join(_bounds(reached, targets), "root", "left").join(goals, "root", "left")
        seeds = stored(cand.join(fresh(batches), "root"), "seeds")
        seen = _compact(known.unionByName(seeds.select(*_SEEN)))
        _log.info("search round %d done", rounds)
    if not settled_parts:
        return spark.createDataFrame([], "root long, node long, block long, dist double, hops int, "
                                         "edge long, pred long, cost double")
    if rounds == 1:
        return settled_parts[0].select("root", "node", "block", "dist", "hops", "edge", "pred", "cost")
    labelled = settled_parts[0]
    for part in settled_parts[1:]:
        labelled = labelled.unionByName(part)
    return _min_label(labelled).select("root", "node", "block", "dist", "hops", "edge", "pred", "cost")


_SEEN = ["root", "node", "dist", "hops", "edge"]


def _not_worse(cand: DataFrame, prefix: str):
    """Join condition: a known label at the same (root, node) is at least as good."""
    d, h, e = F.col(f"{prefix}dist"), F.col(f"{prefix}hops"), F.col(f"{prefix}edge")
    better = (d < cand.dist) | ((d == cand.dist) & ((h < cand.hops) | ((h == cand.hops) & (e <= cand.edge))))
    return (cand.root == F.col(f"{prefix}root")) & (cand.node == F.col(f"{prefix}node")) & better


def _compact(df: DataFrame) -> DataFrame:
    """Best (dist, hops, edge) per (root, node), stored."""
    best = df.groupBy("root", "node").agg(F.min(F.struct("dist", "hops", "edge")).alias("k"))
    return stored(best.select("root", "node", "k.dist", "k.hops", "k.edge"), "seen")


def _compact_dist(df: DataFrame) -> DataFrame:
    return stored(df.groupBy("root", "node").agg(F.min("dist").alias("dist")), "reached")


def _bounds(reached: DataFrame, targets: DataFrame) -> DataFrame:
    """``(root, bound)``: cost of the dearest target once every target is labelled."""
    per_root = targets.join(reached, ["root", "node"], "left").groupBy("root").agg(
        F.max("dist").alias("far"), F.count(F.lit(1)).alias("n"), F.count("dist").alias("hit"))
    return per_root.select("root", F.when(F.col("n") == F.col("hit"), F.col("far")).alias("bound"))


_TRACE = "request long, root long, node long, step int, edge long, cost double, dist double, next_node long"
_TRACE_TYPES = {"request": "int64", "root": "int64", "node": "int64", "step": "int32", "edge": "int64",
                "cost": "float64", "dist": "float64", "next_node": "int64"}


def _trace_kernel(key, frontier: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
    """Walk predecessor chains inside one (root, block) group, counting steps from the target."""
    info = dict(zip(labels["node"].tolist(), zip(labels["edge"].tolist(), labels["cost"].tolist(),
                                                 labels["dist"].tolist(), labels["pred"].tolist())))
    rows = []
    for request, node, step in zip(frontier["request"].tolist(), frontier["node"].tolist(), frontier["step"].tolist()):
        while node in info:
            edge, cost, dist, pred = info[node]
            outside = pred != -1 and pred not in info
            rows.append((request, int(key[0]), node, step, edge, cost, dist, pred if outside else -1))
            node, step = pred, step + 1
    return pd.DataFrame(rows, columns=list(_TRACE_TYPES)).astype(_TRACE_TYPES)


def trace_paths(labels: DataFrame, requests: DataFrame) -> DataFrame:
    """Ordered path rows for each request ``(request, root, target)``.

    Returns ``(request, path_seq, node, edge, cost, agg_cost)``: from the root
    (path_seq 1, agg_cost 0) to the target, where ``edge`` and ``cost`` are
    those of the arc leaving ``node`` and the last row has edge -1 and cost 0.
    Requests whose target has no label give no rows.
    """
    n = shuffle_partitions(labels.sparkSession)
    lab = labels.select("root", "node", "block", "edge", "cost", "dist", "pred")
    lab = lab.repartition(n, "root", "block").checkpoint(eager=True)
    where = lab.select("root", "node", "block")
    frontier = stored(requests.select("request", "root", F.col("target").alias("node"), F.lit(0).alias("step"))
                      .join(where, ["root", "node"]), "frontier")
    parts = []
    while not frontier.isEmpty():
        # Fresh column ids: the frontier's columns come from the labels themselves.
        frontier = fresh(frontier)
        active = fresh(frontier.select("root", "block").distinct())
        live = lab.join(active, ["root", "block"], "left_semi")
        out = stored(frontier.groupBy("root", "block").cogroup(live.groupBy("root", "block"))
                     .applyInPandas(_trace_kernel, _TRACE), "steps")
        parts.append(out.drop("next_node"))
        nxt = out.filter(F.col("next_node") != -1).select("request", "root", F.col("next_node").alias("node"),
                                                          (F.col("step") + 1).alias("step"))
        frontier = stored(nxt.join(where, ["root", "node"]), "frontier")
    if not parts:
        return labels.sparkSession.createDataFrame(
            [], "request long, path_seq int, node long, edge long, cost double, agg_cost double")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    w = Window.partitionBy("request").orderBy(F.desc("step"))
    return rows.select(
        "request", F.row_number().over(w).alias("path_seq"), "node",
        F.coalesce(F.lead("edge").over(w), F.lit(-1).cast("long")).alias("edge"),
        F.coalesce(F.lead("cost").over(w), F.lit(0.0)).alias("cost"),
        F.col("dist").alias("agg_cost"))


def path_edges(paths: DataFrame) -> DataFrame:
    """``(request, path_seq, edge)`` of the edges a path traverses (edge -1 dropped)."""
    return paths.filter(F.col("edge") != -1).select("request", "path_seq", "edge")


def edges_in(edges: DataFrame, result: DataFrame, id_col: str, result_col: str = "edge") -> DataFrame:
    """Full edge rows whose id appears in a search result, each once."""
    ids = result.select(F.col(result_col).alias(id_col)).filter(F.col(id_col) != -1)
    return edges.join(ids, id_col, "left_semi")
