"""Edges of another network matched to the edges of ours that run along the same stretch of the same way.

Places along a way are ``(segment, offset)`` in whole numbers, so stretches that
meet in a single point never count as overlapping.  All work on a way happens in
one row, which holds its points, its edges and the edges to be matched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import hypot

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netloom.operators.lines import node_refs, placed_nodes
from netloom.session import shuffle_partitions

Point = tuple[int, int]
Place = tuple[int, int]

#: Lengths in degrees that differ by less than one in this digit are equal.
DIGITS = 12


def _on_segment(a: Point, b: Point, p: Point) -> bool:
    return (min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])
            and (b[0] - a[0]) * (p[1] - a[1]) == (b[1] - a[1]) * (p[0] - a[0]))


def places_of(piece: list[Point], line: list[Point], at: dict[Point, list[int]]) -> list[tuple[Place, Place]]:
    """Where ``piece`` runs along ``line``; ``at`` has the positions of each of the line's points.

    A line is cut wherever it passes a vertex, and its own ends are vertices.  So
    a piece that fits a place is one of the pieces there.
    """
    def offset(i: int, p: Point) -> int:
        return abs(p[0] - line[i][0]) + abs(p[1] - line[i][1])

    first, second, last = piece[0], piece[1], piece[-1]
    if second in at:
        segments = [i - 1 for i in at[second] if i]
    elif first in at:
        segments = [i for i in at[first] if i < len(line) - 1]
    else:
        segments = range(len(line) - 1)
    found = []
    for i in segments:
        end = i + len(piece) - 2
        if (end < len(line) - 1 and line[i + 1:end + 1] == piece[1:-1]
                and _on_segment(line[i], line[i + 1], first) and _on_segment(line[end], line[end + 1], last)
                and first != line[i + 1] and (end > i or offset(i, first) < offset(i, last))):
            found.append(((i, offset(i, first)), (end + 1, 0) if last == line[end + 1] else (end, offset(end, last))))
    return found


def match_way(nodes: list[int], points: list[Point], pieces: list[tuple[int, list[Point]]],
              wanted: list[tuple[int, int, int, float]]) -> Iterator[tuple[int, list[int], str | None]]:
    """``(edge, own edges, reason)`` of each ``(edge, source, target, cost)`` in ``wanted``.

    ``nodes`` and ``points`` are those that the way lists, ``pieces`` its own edges with their lines.
    """
    line, listed, at = [], {}, {}
    for node, point in zip(nodes, points):
        if not line or line[-1] != point:
            at.setdefault(point, []).append(len(line))
            line.append(point)
        here = listed.setdefault(node, [])
        if not here or here[-1] != len(line) - 1:
            here.append(len(line) - 1)
    along = [0.0]
    for (ax, ay), (bx, by) in zip(line, line[1:]):
        along.append(along[-1] + hypot(bx - ax, by - ay) / 1e7)
    placed = sorted((*place, gid) for gid, piece in pieces for place in places_of(piece, line, at))
    for edge, source, target, cost in wanted:
        stretches = [(round(abs(abs(along[b] - along[a]) - abs(cost)), DIGITS), min(a, b), max(a, b), a > b and source != target)
                     for a, b in product(listed.get(source, []), listed.get(target, [])) if a != b]
        if not stretches:
            yield edge, [], "no_stretch"
            continue
        _, first, last, backward = min(stretches)
        own = [gid for start, end, gid in placed if start < (last, 0) and end > (first, 0)]
        own = list(dict.fromkeys(reversed(own) if backward else own))
        yield edge, own, None if own else "no_edge"


def _match_ways(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ways in batches:
        rows = []
        for way in ways.itertuples():
            points = list(zip(way.lon.tolist(), way.lat.tolist()))
            pieces = [(gid, list(zip(x.tolist(), y.tolist()))) for gid, x, y in zip(way.own.tolist(), way.own_lon, way.own_lat)]
            rows += match_way(way.nodes.tolist(), points, pieces, list(zip(*(c.tolist() for c in (way.edge, way.source, way.target, way.cost)))))
        yield pd.DataFrame(rows, columns=["gid", "gids", "reason"])


def match_edges(ref_edges: DataFrame, ref_vertices: DataFrame, edges: DataFrame, ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(gid, gids, reason)`` of each edge in ``ref_edges``: our edges that it runs along, from its source to its target.

    It stands for the stretch of its way between its two nodes whose length is
    nearest to its cost.  ``reason`` says why there are no edges: ``no_vertex``
    (an end isn't in ``ref_vertices``), ``no_way`` (its way doesn't exist),
    ``no_stretch`` (the way doesn't link the nodes) or ``no_edge``.  Of our edges
    that differ in ends only, the one with the least ``gid`` is given.
    """
    of = lambda end: ref_vertices.select(F.col("id").alias(end), F.col("osm_id").alias(f"{end}_node"))
    wanted = (ref_edges.select("gid", "osm_id", "source", "target", "cost").join(of("source"), "source", "left")
              .join(of("target"), "target", "left").join(ways.select(F.col("id").alias("osm_id"), F.lit(True).alias("known")), "osm_id", "left"))
    reason = (F.when(F.col("source_node").isNull() | F.col("target_node").isNull(), "no_vertex")
              .when(F.col("known").isNull(), "no_way"))
    wanted = wanted.withColumn("reason", reason)
    per_way = wanted.filter("reason is null").groupBy("osm_id").agg(
        F.collect_list(F.struct("gid", "source_node", "target_node", "cost")).alias("w"))
    asked = per_way.select(F.col("osm_id").alias("id"))
    lists = (node_refs(ways.join(asked, "id", "left_semi")).join(placed_nodes(nodes), "node_id").groupBy(F.col("way_id").alias("osm_id"))
             .agg(F.array_sort(F.collect_list(F.struct("pos", "node_id", "pt"))).alias("p")))
    own = (edges.join(asked.toDF("osm_id"), "osm_id", "left_semi").groupBy("osm_id", "the_geom").agg(F.min("gid").alias("gid"))
           .groupBy("osm_id").agg(F.collect_list(F.struct("gid", "the_geom")).alias("e")))
    whole = per_way.join(lists, "osm_id", "left").join(own, "osm_id", "left")
    none = F.array().cast("array<long>")
    columns = {"nodes": "p.node_id", "lon": "p.pt.lon_e7", "lat": "p.pt.lat_e7", "own": "e.gid",
               "edge": "w.gid", "source": "w.source_node", "target": "w.target_node"}
    own_lines = lambda c: F.coalesce(F.transform("e", lambda e: e["the_geom"][c]), F.array().cast("array<array<long>>"))
    rows = whole.select(*[F.coalesce(F.col(c), none).alias(name) for name, c in columns.items()], F.col("w.cost").alias("cost"),
                        own_lines("lon_e7").alias("own_lon"), own_lines("lat_e7").alias("own_lat"))
    matched = rows.repartition(shuffle_partitions(rows.sparkSession)).mapInPandas(_match_ways, "gid long, gids array<long>, reason string")
    return matched.unionByName(wanted.filter("reason is not null").select("gid", none.alias("gids"), "reason"))
