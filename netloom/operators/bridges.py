"""Bridges of a graph: edges whose closure cuts part of it off, and how much each cuts off.

The graph is cut into blocks of neighbours.  In each block, edges on a round trip
are no bridges, and the places they join shrink to one.  That leaves trees.  A
branch that no edge from outside meets consists of bridges; its places are added
to the one it hangs from.  A stretch between two forks becomes one edge, since
its edges are either all bridges or none.  What is left is a much smaller graph,
whose blocks cover more land, and so on until nothing is left.  Then the weights
found for shortened stretches are handed back to the edges in them.

A block of a street map keeps little but what its border needs.  Should a graph
not shrink that way, its blocks grow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netloom.operators.graph import BLOCK_VERTICES, groups_in_order, on_curve
from netloom.operators.streams import merged_ends
from netloom.operators.strong import STALLED
from netloom.sources.store import stored

#: Parts of the graph with at least one place in this many are broadcast; there can't be more of them than this.
LARGE_PARTS = 1_000

#: What a block finds out.  ``place``: place ``id`` is now part of place ``to``, which has ``size`` vertices.
#: ``edge``: edge ``id`` from ``src`` to ``dst`` is left.  ``bridge``: ``size`` vertices lie on the source's side of edge ``id``.
#: ``part``: edge ``id`` is a bridge if edge ``to`` is, with ``size`` fewer vertices on the side of that edge's source;
#: ``against`` says that the two edges point in opposite directions.
FOUND = "kind string, id long, to long, src long, dst long, size long, total long, against boolean"


def _tree(links: list[list[tuple[int, int]]]) -> tuple[list[int], list[int], list[int], list[bool]]:
    """Depth-first order, the parent of each node, the edge to it, and whether that edge is a bridge."""
    n = len(links)
    order, parent, via, found, low = [], [-1] * n, [-1] * n, [-1] * n, [0] * n
    for root in range(n):
        if found[root] >= 0:
            continue
        path = [(root, iter(links[root]))]
        found[root] = low[root] = len(order)
        order.append(root)
        while path:
            node, rest = path[-1]
            for edge, other in rest:
                if edge == via[node]:
                    continue
                if found[other] < 0:
                    parent[other], via[other] = node, edge
                    found[other] = low[other] = len(order)
                    order.append(other)
                    path.append((other, iter(links[other])))
                    break
                low[node] = min(low[node], found[other])
            else:
                path.pop()
                if path:
                    low[path[-1][0]] = min(low[path[-1][0]], low[node])
    return order, parent, via, [via[node] >= 0 and low[node] == found[node] for node in range(n)]


def _reduce(edges: pd.DataFrame) -> pd.DataFrame:
    """What a block finds out from all edges that touch it: see ``FOUND``.

    ``inside`` says whether an edge's source and target are in the block (1, 2, or 3 for both).
    """
    src, dst, inside = (edges[c].to_numpy() for c in ("src", "dst", "inside"))
    names, first = np.unique(np.concatenate([src[inside & 1 > 0], dst[inside & 2 > 0]]), return_index=True)
    size = np.concatenate([edges["src_size"].to_numpy()[inside & 1 > 0], edges["dst_size"].to_numpy()[inside & 2 > 0]])[first].tolist()
    n, rows = len(names), []
    outside = np.zeros(n, bool)
    outside[np.searchsorted(names, np.concatenate([src[inside == 1], dst[inside == 2]]))] = True
    own = edges[inside == 3]
    ids, totals = own["id"].tolist(), own["total"].tolist()
    a, b = (np.searchsorted(names, own[c].to_numpy()).tolist() for c in ("src", "dst"))
    links = [[] for _ in range(n)]
    for edge, (x, y) in enumerate(zip(a, b)):
        links[x].append((edge, y))
        links[y].append((edge, x))
    order, parent, via, bridge = _tree(links)

    # Places on round trips shrink to the first of them, the head; bridges link heads to trees.
    head, root = list(range(n)), list(range(n))
    exits = outside.astype(int).tolist()
    for node in order:
        if via[node] >= 0:
            root[node] = root[parent[node]]
            if not bridge[node]:
                head[node] = head[parent[node]]
                size[head[node]] += size[node]
                exits[head[node]] += exits[node]
    heads = [node for node in order if head[node] == node]
    above = {node: head[parent[node]] for node in heads if via[node] >= 0}
    below, ways_out = list(size), list(exits)
    for node in reversed(heads):
        if node in above:
            below[above[node]] += below[node]
            ways_out[above[node]] += ways_out[node]

    # Bridges with all ways out on one side are settled, and the closed side joins the other.
    kept = {}
    for node in reversed(heads):
        if node not in above:
            continue
        edge, top = via[node], root[node]
        lower = ids[edge], head[a[edge]] == node
        if ways_out[node] == 0:
            side = below[node]
            size[above[node]] += size[node]
        elif ways_out[node] == ways_out[top]:
            side = totals[edge] - (below[top] - below[node])
        else:
            kept[node] = above[node]
            continue
        rows.append(("bridge", lower[0], None, None, None, side if lower[1] else totals[edge] - side, totals[edge], None))
    for node in heads:
        if node in above and ways_out[node] == ways_out[root[node]] > 0:
            size[node] += size[above[node]]

    # Stretches between forks, ways out and the top of a tree become one edge each, from its lower end up.
    branches = dict.fromkeys(kept.values(), 0)
    for upper in kept.values():
        branches[upper] += 1
    live = set(kept) | set(branches) | {head[node] for node in np.flatnonzero(outside).tolist()}
    fixed = {node for node in live if exits[node] or node not in kept or branches.get(node, 0) != 1}
    for node in fixed & set(kept):
        stretch = [node]
        while kept[stretch[-1]] not in fixed:
            stretch.append(kept[stretch[-1]])
        name, beyond = ids[via[node]], 0
        for lower in reversed(stretch):
            edge = via[lower]
            rows.append(("part", ids[edge], name, None, None, beyond, None, head[a[edge]] != lower))
            beyond += size[lower] if lower != node else 0
        rows.append(("edge", name, None, int(names[node]), int(names[kept[stretch[-1]]]), None, totals[via[node]], None))
        size[node] += beyond
    for node in fixed | set(np.flatnonzero(outside).tolist()):
        rows.append(("place", int(names[node]), int(names[head[node]]), None, None, size[node], None, None))
    leaving = edges[inside == 1]
    for edge, x, y, total in zip(*(leaving[c].tolist() for c in ("id", "src", "dst", "total"))):
        rows.append(("part", edge, edge, None, None, 0, None, False))
        rows.append(("edge", edge, None, x, y, None, total, None))
    found = pd.DataFrame(rows, columns=["kind", "id", "to", "src", "dst", "size", "total", "against"])
    return found.astype({**dict.fromkeys(["id", "to", "src", "dst", "size", "total"], "Int64"), "against": "boolean"})


def _two_of_each(edges: DataFrame) -> DataFrame:
    """At most two of the edges between the same two places: with a second one, none of them is a bridge."""
    row = F.struct("id", "src", "dst", "total")
    return (edges.filter("src <> dst").groupBy(F.least("src", "dst"), F.greatest("src", "dst"))
            .agg(F.array_distinct(F.array(F.min(row), F.max(row))).alias("rows")).select(F.inline("rows")))


def _with_totals(edges: DataFrame, places: DataFrame) -> DataFrame:
    """``edges`` with the number of vertices in their part of the graph as ``total``."""
    totals = stored(places.groupBy("part").agg(F.sum("size").alias("total")), "totals")
    every = totals.agg(F.sum("total")).first()[0] or 0
    large = F.broadcast(totals.filter(F.col("total") * LARGE_PARTS >= every))
    parts = edges.join(places.select(F.col("node").alias("src"), "part"), "src")
    few = parts.join(large, "part", "left_anti").join(totals.filter(F.col("total") * LARGE_PARTS < every), "part")
    return parts.join(large, "part").unionByName(few).select("id", "src", "dst", "total")


def bridges(edges: DataFrame, places: DataFrame, size: int = BLOCK_VERTICES) -> DataFrame:
    """``(id, cut_off)`` of each edge whose closure parts its ends: the vertices on the side that has fewer.

    ``edges`` has ``id``, ``src`` and ``dst``; ids are unique.  ``places`` has ``node``,
    ``lon``, ``lat``, ``size`` (how many vertices the place stands for) and ``part`` (the
    same for all places that edges link) of every place.
    """
    edges = stored(_two_of_each(_with_totals(edges, places)), "edges")
    curve = stored(places.select("node", "size").join(on_curve(places), "node"), "places")
    rounds, before = [], None
    while not edges.isEmpty():
        blocks = stored(groups_in_order(curve, ["curve", "node"], size, "block").select("node", "block", "size"), "blocks")
        both = edges.join(blocks.toDF("src", "src_block", "src_size"), "src").join(blocks.toDF("dst", "dst_block", "dst_size"), "dst")
        sides = F.when(F.col("src_block") == F.col("dst_block"), F.array(F.struct(F.col("src_block").alias("block"), F.lit(3).alias("inside")))
                       ).otherwise(F.array(F.struct(F.col("src_block").alias("block"), F.lit(1).alias("inside")),
                                           F.struct(F.col("dst_block").alias("block"), F.lit(2).alias("inside"))))
        found = stored(both.select("id", "src", "dst", "total", "src_size", "dst_size", F.inline(sides))
                       .groupBy("block").applyInPandas(_reduce, FOUND), "reduced")
        rounds.append(found)
        now = found.filter("kind = 'place'").select("id", "to", "size")
        edges = stored(_two_of_each(
            found.filter("kind = 'edge'").select("id", "src", "dst", "total")
            .join(now.select(F.col("id").alias("src"), F.col("to").alias("a")), "src")
            .join(now.select(F.col("id").alias("dst"), F.col("to").alias("b")), "dst")
            .select("id", F.col("a").alias("src"), F.col("b").alias("dst"), "total")), "edges")
        curve = stored(curve.select("node", "curve").join(now.filter("id = to").select(F.col("id").alias("node"), "size"), "node"), "places")
        left = curve.count()
        if before is not None and left > STALLED * before:
            size *= 2
        before = left
    sides = None
    for found in reversed(rounds):
        settled = found.filter("kind = 'bridge'").select("id", F.col("size").alias("side"), "total")
        if sides is not None:
            lower = F.col("side") - F.col("size")
            settled = settled.union(found.filter("kind = 'part'").select("id", "to", "size", "against")
                                    .join(sides.toDF("to", "side", "total"), "to")
                                    .select("id", F.when(F.col("against"), F.col("total") - lower).otherwise(lower).alias("side"), "total"))
        sides = stored(settled, "bridges")
    if sides is None:
        return edges.select("id", F.col("total").alias("cut_off"))
    return sides.select("id", F.least("side", F.col("total") - F.col("side")).alias("cut_off"))


def critical_edges(vertices: DataFrame, edges: DataFrame, parts: DataFrame, size: int = BLOCK_VERTICES) -> DataFrame:
    """``(id, cut_off)`` of each piece of a network whose closure cuts vertices off, by the least id of its edges.

    ``edges`` has ``id``, ``osm_id``, ``source_node_id``, ``target_node_id`` and ``geom``.
    Vertices at the same end of a piece count as one place.  ``parts`` has the
    connected ``part`` of each ``node``.
    """
    place_of = stored(merged_ends(edges, vertices), "places")
    places = (place_of.groupBy(F.col("place").alias("node")).agg(F.count(F.lit(1)).alias("size"))
              .join(vertices.select(F.col("id").alias("node"), "lon", "lat"), "node").join(parts.select("node", "part"), "node"))
    pieces = edges.groupBy("osm_id", "geom").agg(*[F.min(c).alias(c) for c in ("id", "source_node_id", "target_node_id")])
    between = (pieces.join(place_of.toDF("source_node_id", "src"), "source_node_id")
               .join(place_of.toDF("target_node_id", "dst"), "target_node_id").select("id", "src", "dst"))
    return bridges(between, stored(places, "places"), size)
