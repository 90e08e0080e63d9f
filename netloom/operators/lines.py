"""Resolving ways into lines of points, and the way-level staging columns.

``assemble_lines`` is the node lookup of a network build: one exploded row per
node reference, an equi-join to the placed nodes on node id (a shuffle join
that AQE can split when one node is referenced very often), and a regroup by
way id that restores listed order from the reference position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netloom.functions.geometry import point


def placed_nodes(nodes: DataFrame) -> DataFrame:
    """``(node_id, pt)`` of nodes having both coordinates."""
    return (nodes.filter(F.col("lon_e7").isNotNull() & F.col("lat_e7").isNotNull())
            .select(F.col("id").alias("node_id"), point("lon_e7", "lat_e7").alias("pt")))


def node_refs(ways: DataFrame, way_col: str = "id") -> DataFrame:
    """``(way_id, pos, node_id)``: one row per listed node reference."""
    return ways.select(F.col(way_col).alias("way_id"),
                       F.posexplode("node_ids").alias("pos", "node_id"))


def drop_repeats(line: Column) -> Column:
    """Drop each point equal to the point before it, in one pass over pairs of neighbours."""
    before = F.slice(F.concat(F.array(F.lit(None)), line), 1, F.size(line))
    pairs = F.zip_with(line, before, lambda p, q: F.struct(p.alias("pt"), (q.isNull() | (p != q)).alias("new")))
    return F.transform(F.filter(pairs, lambda x: x["new"]), lambda x: x["pt"])


def resolve_lines(ways: DataFrame, nodes: DataFrame, way_col: str = "id") -> DataFrame:
    """``(way_id, geom)`` for every way with at least one placed node.

    Unplaced references (unknown ids, null coordinates) are skipped and
    consecutive equal points merged; the line may be shorter than two points.
    """
    placed = node_refs(ways, way_col).join(placed_nodes(nodes), "node_id")
    grouped = placed.groupBy("way_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "pt"))).alias("_seq"))
    return grouped.select("way_id", drop_repeats(F.col("_seq.pt")).alias("geom"))


def assemble_lines(ways: DataFrame, nodes: DataFrame, way_col: str = "id") -> DataFrame:
    """``(id, geom, points)``: ways that resolve to a line of at least two points.

    A closed way keeps its repeated last point.
    """
    lines = resolve_lines(ways, nodes, way_col)
    return (lines.filter(F.size("geom") >= 2)
            .select(F.col("way_id").alias("id"), "geom", F.size("geom").alias("points")))


def unusable_ways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(way_id, listed, points)``: ways left with fewer than two points."""
    lines = resolve_lines(ways, nodes)
    return (ways.select(F.col("id").alias("way_id"), F.size("node_ids").alias("listed"))
            .join(lines, "way_id", "left")
            .select("way_id", F.coalesce("listed", F.lit(0)).cast("int").alias("listed"),
                    F.coalesce(F.size("geom"), F.lit(0)).cast("int").alias("points"))
            .filter(F.col("points") < 2))


def missing_node_refs(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(way_id, node_id, refs)``: listed node ids that no placed node matches."""
    refs = node_refs(ways).join(placed_nodes(nodes).select("node_id"), "node_id", "left_anti")
    return refs.groupBy("way_id", "node_id").agg(F.count(F.lit(1)).alias("refs"))


def way_endpoints(ways: DataFrame) -> DataFrame:
    """``(id, first_node, last_node)`` as listed; null for an empty list."""
    return ways.select("id",
                       F.try_element_at("node_ids", F.lit(1)).alias("first_node"),
                       F.try_element_at("node_ids", F.lit(-1)).alias("last_node"))


def interior_ids(node_ids: Column) -> Column:
    """Node ids between the first and the last, in listed order."""
    return F.slice(node_ids, 2, F.greatest(F.size(node_ids) - 2, F.lit(0)))


def interior_nodes(ways: DataFrame) -> DataFrame:
    """``(id, interior, interior_text)``, the text joined by ',' ('' when empty)."""
    interior = interior_ids(F.col("node_ids"))
    return ways.select(
        "id", interior.alias("interior"),
        F.array_join(F.transform(interior, lambda x: x.cast("string")), ",").alias("interior_text"))


def with_endpoints(ways: DataFrame) -> DataFrame:
    """Add ``original_source_node_id`` and ``original_target_node_id``: first and last listed ids."""
    return ways.withColumns({"original_source_node_id": F.try_element_at("node_ids", F.lit(1)),
                             "original_target_node_id": F.try_element_at("node_ids", F.lit(-1))})


def with_interior_nodes(ways: DataFrame) -> DataFrame:
    """Add ``internal_node_ids`` (array) and ``internal_node_ids_text`` (comma-joined)."""
    interior = interior_ids(F.col("node_ids"))
    return ways.withColumns({"internal_node_ids": interior,
                             "internal_node_ids_text": F.array_join(
                                 F.transform(interior, lambda x: x.cast("string")), ",")})
