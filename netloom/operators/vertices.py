"""Vertex ids of a network and the vertex tables built from them.

Two rules pick vertices among the node ids of the selected, assembled ways:
``endpoints`` keeps the first and last listed id of each way; ``junctions``
adds interior ids listed more than once across all interiors, so ways that
cross at a shared interior node become connected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netloom.functions.geometry import degrees, point
from netloom.operators.lines import interior_ids

RULES = ("endpoints", "junctions")


def endpoint_ids(ways: DataFrame) -> DataFrame:
    """``(id)``: distinct first and last listed node ids of the ways."""
    ends = ways.select(F.explode(F.array(
        F.try_element_at("node_ids", F.lit(1)), F.try_element_at("node_ids", F.lit(-1)))).alias("id"))
    return ends.filter(F.col("id").isNotNull()).distinct()


def shared_interior_ids(ways: DataFrame) -> DataFrame:
    """``(id, occurrences)``: interior ids counted more than once over all ways.

    A way listing an id twice in its interior counts twice.  The count is a
    partial aggregate, so a very common id is pre-counted in every task.
    """
    interior = ways.select(F.explode(interior_ids(F.col("node_ids"))).alias("id"))
    counts = interior.groupBy("id").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1)


def vertex_ids(ways: DataFrame, rule: str = "endpoints") -> DataFrame:
    """``(id)`` of the vertices chosen by ``rule``."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    ends = endpoint_ids(ways)
    if rule == "endpoints":
        return ends
    return ends.unionByName(shared_interior_ids(ways).select("id")).distinct()


def _nonempty(tags):
    return F.when(F.size(tags) > 0, tags)


def vertex_table(ids: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(id, lon, lat, tags)`` for every id, all null where no placed node matches."""
    placed = nodes.filter(F.col("lon_e7").isNotNull() & F.col("lat_e7").isNotNull()).select(
        "id", degrees(F.col("lon_e7")).alias("lon"), degrees(F.col("lat_e7")).alias("lat"),
        _nonempty(F.col("tags")).alias("tags"))
    return ids.select("id").join(placed, "id", "left")


def network_vertices(ids: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(id, lon_e7, lat_e7, tags)``: vertex ids that have a placed node."""
    placed = nodes.filter(F.col("lon_e7").isNotNull() & F.col("lat_e7").isNotNull()).select(
        "id", "lon_e7", "lat_e7", _nonempty(F.col("tags")).alias("tags"))
    return ids.select("id").join(placed, "id")


def generic_vertex_layout(vertices: DataFrame) -> DataFrame:
    """Generic vertex table ``(id, lon, lat, tags)`` from integer vertices."""
    return vertices.select("id", degrees(F.col("lon_e7")).alias("lon"),
                           degrees(F.col("lat_e7")).alias("lat"), "tags")


def routing_vertex_layout(vertices: DataFrame) -> DataFrame:
    """Routing vertex table: ``id``, ``osm_id``, lon, lat, four legacy null
    counters and the point as integers."""
    null_int = F.lit(None).cast("int")
    return vertices.select(
        "id", F.col("id").alias("osm_id"),
        degrees(F.col("lon_e7")).alias("lon"), degrees(F.col("lat_e7")).alias("lat"),
        null_int.alias("eout"), null_int.alias("cnt"), null_int.alias("chk"), null_int.alias("ein"),
        point("lon_e7", "lat_e7").alias("the_geom"))


def node_points(nodes: DataFrame) -> DataFrame:
    """``(id, lon, lat, pt)``: degrees from the scaled integers."""
    return nodes.select("id", degrees(F.col("lon_e7")).alias("lon"),
                        degrees(F.col("lat_e7")).alias("lat"),
                        point("lon_e7", "lat_e7").alias("pt"))


def tagged_nodes(nodes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Nodes whose tag map has at least one entry.

    With ``keys``, one column per key holds that tag's value instead of the map
    (the road build keeps only ``junction``).
    """
    tagged = nodes.filter(F.size("tags") > 0)
    if keys is None:
        return tagged.select("id", "tags")
    return tagged.select("id", *[F.col("tags").getItem(k).alias(k) for k in keys])
