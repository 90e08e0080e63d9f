"""Stream order: how large a river is, counted from its springs down.

Every place of an acyclic flow passes on an order and an origin.  A spring
passes on order 1 and itself.  Where water comes together, the highest order
goes on; it rises by one if it arrives from two origins or more, and the place
becomes the origin.  So arms of one river that part and meet again don't raise it.

The places are cut into blocks of neighbours.  Each block works out all that
depends on no water from outside, and shrinks stretches that only pass such
water on to the place where they begin.  What is left is a smaller flow, whose
blocks cover more land, and so on until nothing is left.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netloom.operators.components import components
from netloom.operators.graph import BLOCK_VERTICES, groups_in_order, on_curve
from netloom.operators.strong import strong_components
from netloom.sources.store import stored

FOUND = "node long, root long, stream_order int, origin long"


def joined_order(brought: set[tuple[int, int]], place: int) -> tuple[int, int]:
    """Order and origin that ``place`` passes on, given those that reach it."""
    highest = max(brought)[0]
    origins = {origin for order, origin in brought if order == highest}
    return (highest, origins.pop()) if len(origins) == 1 else (highest + 1, place)


def _settle(inflows: pd.DataFrame) -> pd.DataFrame:
    """Order and origin of each place in a block, or the place that passes on the same if these aren't known yet.

    Order 0 stands for one that isn't known, here and in the result.
    """
    brought, sources, after = defaultdict(set), defaultdict(set), defaultdict(list)
    places = set(inflows["node"].tolist())
    for node, src, order, origin in zip(*(inflows[c].tolist() for c in ("node", "src", "stream_order", "origin"))):
        if order:
            brought[node].add((order, origin))
        else:
            sources[node].add(src)
            if src in places:
                after[src].append(node)
    missing = {node: len(sources[node] & places) for node in places}
    ready, found = [node for node in places if not missing[node]], {}
    while ready:
        node = ready.pop()
        same = set()
        for src in sources[node]:
            root, order, origin = found.get(src, (None, 0, 0))
            if order:
                brought[node].add((order, origin))
            else:
                same.add(root)  # None for water from outside
        if not same:
            found[node] = node, *joined_order(brought[node], node)
        elif brought[node] or len(same) > 1 or None in same:
            found[node] = node, 0, 0
        else:
            found[node] = same.pop(), 0, 0
        for other in after[node]:
            missing[other] -= 1
            if not missing[other]:
                ready.append(other)
    return pd.DataFrame([(node, *rest) for node, rest in found.items()], columns=["node", "root", "stream_order", "origin"])


def _left_over(inflows: DataFrame, found: DataFrame) -> DataFrame:
    """Inflows of places that are still open, after the places in ``found`` were settled or shrunk."""
    done = found.filter("stream_order > 0 or root <> node").select("node")
    of_source = found.toDF("src", "root", "new_order", "new_origin")
    left = stored(inflows.join(done, "node", "left_anti").join(of_source, "src", "left").select(
        "node", F.when(F.col("stream_order") > 0, F.struct("src", "stream_order", "origin"))
        .otherwise(F.struct(F.coalesce("root", "src").alias("src"), F.coalesce("new_order", F.lit(0)).alias("stream_order"),
                            F.coalesce("new_origin", F.lit(0).cast("long")).alias("origin"))).alias("inflow")
    ).select("node", "inflow.*"), "inflows")
    # Of known orders only the highest counts, and whether it has more than one origin.
    ends = left.filter("stream_order > 0").groupBy("node").agg(
        F.max(F.struct("stream_order", "origin")).alias("last"),
        F.max(F.struct("stream_order", (-F.col("origin")).alias("origin"))).alias("first"))
    known = ends.select("node", F.col("last.stream_order").alias("stream_order"), F.explode(F.array_distinct(
        F.array("last.origin", -F.col("first.origin")))).alias("origin"))
    return stored(left.filter("stream_order = 0").distinct().unionByName(
        known.select("node", F.col("origin").alias("src"), "stream_order", "origin")), "inflows")


def place_orders(arcs: DataFrame, positions: DataFrame, size: int = BLOCK_VERTICES) -> DataFrame:
    """``(node, stream_order, origin)`` of every node of an acyclic flow.

    ``arcs`` has ``src`` and ``dst``, ``positions`` ``node``, ``lon`` and ``lat`` of every node.
    """
    inflows = stored(arcs.filter("src <> dst").select(
        F.col("dst").alias("node"), "src", F.lit(0).alias("stream_order"), F.lit(0).cast("long").alias("origin")).distinct(), "inflows")
    places = stored(on_curve(positions), "places")
    springs = places.join(inflows, "node", "left_anti").select(
        "node", F.col("node").alias("root"), F.lit(1).alias("stream_order"), F.col("node").alias("origin"))
    rounds = [stored(springs, "orders")]
    while True:
        inflows = _left_over(inflows, rounds[-1])
        if inflows.isEmpty():
            break
        places = stored(places.join(inflows, "node", "left_semi"), "places")
        blocks = stored(groups_in_order(places, ["curve", "node"], size, "block").select("node", "block"), "blocks")
        rounds.append(stored(inflows.join(blocks, "node").groupBy("block").applyInPandas(_settle, FOUND), "orders"))
    values = rounds[-1].select("node", "stream_order", "origin")
    for found in reversed(rounds[:-1]):
        shrunk = found.filter("stream_order = 0 and root <> node").select("node", "root").join(
            values.withColumnRenamed("node", "root"), "root").select("node", "stream_order", "origin")
        settled = found.filter("stream_order > 0").select("node", "stream_order", "origin")
        values = stored(values.union(shrunk).union(settled), "orders")
    return values


def merged_ends(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(node, place)``: vertices that stand at the same end of one piece of a waterway share a place."""
    pieces = edges.groupBy("osm_id", "geom").agg(*[F.collect_set(c).alias(c) for c in ("source_node_id", "target_node_id")])
    ends = pieces.select(F.explode(F.array("source_node_id", "target_node_id")).alias("twins")).filter(F.size("twins") > 1)
    twins = components(ends.select(F.array_min("twins").alias("a"), F.explode("twins").alias("b")))
    return vertices.select(F.col("id").alias("node")).join(twins, "node", "left").select(
        "node", F.coalesce("root", "node").alias("place"))


def edge_orders(vertices: DataFrame, edges: DataFrame, size: int = BLOCK_VERTICES) -> DataFrame:
    """``(id, stream_order)`` of each edge of a waterway network that is drawn downstream.

    Places that can reach each other along the flow count as one.
    """
    places = stored(merged_ends(edges, vertices), "places")
    positions = vertices.select(F.col("id").alias("node"), "lon", "lat").join(
        places.filter("node = place").select("node"), "node", "left_semi")
    flow = edges.select(F.col("source_node_id").alias("src"), F.col("target_node_id").alias("dst"))

    def between(arcs: DataFrame, of: DataFrame) -> DataFrame:
        return arcs.join(of.toDF("src", "a"), "src").join(of.toDF("dst", "b"), "dst").select(
            F.col("a").alias("src"), F.col("b").alias("dst"))

    arcs = stored(between(flow, places).filter("src <> dst").distinct(), "flow")
    rings = stored(strong_components(arcs, positions, size), "rings")
    orders = place_orders(between(arcs, rings), positions.join(rings.filter("node = root").select("node"), "node", "left_semi"), size)
    own = (places.join(rings.toDF("place", "root"), "place")
           .join(orders.select(F.col("node").alias("root"), "stream_order"), "root")
           .select(F.col("node").alias("source_node_id"), "stream_order"))
    return edges.select("id", "source_node_id").join(own, "source_node_id").select("id", "stream_order")
