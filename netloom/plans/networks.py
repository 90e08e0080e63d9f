"""Whole network builds: from current nodes and ways to vertex and edge tables.

A build runs from the scans to the numbered edges.  Its shuffles are the node
lookup (refs joined to nodes by node id), the regroup of points by way, the
vertex id aggregation, the two cell joins, the joins of pieces to their ends
and ways, and the numbering's window by way.  Tables read by several later
steps (lines, vertices, pieces, their ends) are checkpointed to the shared folder once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.operators import costs, lines as L, topology as T, vertices as V
from netloom.operators.history import current_versions
from netloom.operators.profiles import PEDESTRIAN, POWER, WATERWAYS, Profile, roads, select_ways
from netloom.session import checkpointed
from netloom.sources.pbf import read_osm_pbf
from netloom.sources.store import save_network


@dataclass
class Stages:
    """Intermediate tables of one build, exposed for inspection and tests."""

    selected: DataFrame   # current ways passing the profile, with profile attributes
    lines: DataFrame      # (id, geom, points) of selected ways that assemble
    used: DataFrame       # selected ways whose line assembles
    vertex_ids: DataFrame  # (id) by the vertex rule, including ids without a node
    vertices: DataFrame   # (id, lon_e7, lat_e7, tags) of vertex ids with a placed node
    near: DataFrame       # near_pairs of vertices and lines
    cuts: DataFrame       # (way_id, cuts, n)
    pieces: DataFrame     # (way_id, piece, geom)
    ends: DataFrame       # (way_id, piece, source, target)


@dataclass
class Network:
    """A built network: vertex and edge tables in the profile's layout."""

    name: str
    vertices: DataFrame
    edges: DataFrame
    stages: Stages


def network_stages(nodes: DataFrame, ways: DataFrame, profile: Profile, rule: str = "endpoints",
                   tol: int = T.DEFAULT_TOL, cell: int = T.DEFAULT_CELL,
                   match: str = "all", materialize: bool = True) -> Stages:
    """All stages of a build.  ``nodes`` and ``ways`` are current rows.

    With ``materialize`` the tables read more than once downstream (lines,
    vertices, pieces, their ends) are checkpointed to the shared folder, which cuts their
    lineage and keeps the node lookup from running once per consumer.
    """
    def keep(df: DataFrame) -> DataFrame:
        return checkpointed(df) if materialize else df

    selected = select_ways(ways, profile)
    lines = keep(L.assemble_lines(selected.select("id", "node_ids"), nodes))
    used = selected.join(lines.select("id"), "id", "left_semi")
    ids = V.vertex_ids(used, rule)
    verts = keep(V.network_vertices(ids, nodes))
    near = T.near_pairs(verts, lines, tol, cell)
    cuts = T.cuts_per_way(T.snapped_points(near))
    pieces = keep(T.split_lines(lines, cuts))
    ends = keep(T.piece_endpoints(pieces, verts, tol, cell, match))
    return Stages(selected, lines, used, ids, verts, near, cuts, pieces, ends)


def _edge_rows(stages: Stages, extra: list[str], id_col: str) -> DataFrame:
    """Ends numbered 1..N in order of way, piece, source and target; then lines and tags are added."""
    numbered = T.number_rows(stages.ends, ["way_id", "piece", "source", "target"], id_col)
    ways = stages.used.select(F.col("id").alias("way_id"), "tags", *extra)
    return (numbered.join(stages.pieces, ["way_id", "piece"]).join(ways, "way_id")
            .withColumnRenamed("way_id", "osm_id"))


def build_network(nodes: DataFrame, ways: DataFrame, profile: Profile, rule: str = "endpoints",
                  tol: int = T.DEFAULT_TOL, cell: int = T.DEFAULT_CELL,
                  match: str = "all", attributes: bool = False) -> Network:
    """Generic network: ``osm_edges``-style edges and ``osm_nodes``-style vertices.

    Edges ``(id, osm_id, source_node_id, target_node_id, tags, geom)`` are
    numbered 1..N in order of (osm_id, piece, source, target).  With
    ``attributes`` the profile's own columns follow.
    """
    st = network_stages(nodes, ways, profile, rule, tol, cell, match)
    own = list(profile.attrs) if attributes else []
    edges = _edge_rows(st, own, "id").select(
        "id", "osm_id", F.col("source").alias("source_node_id"),
        F.col("target").alias("target_node_id"), "tags", "geom", *own)
    return Network(profile.name, V.generic_vertex_layout(st.vertices), edges, st)


ROUTING_COLUMNS = ["gid", "osm_id", "tag_id", "length", "length_m", "name", "source", "target",
                   "source_osm", "target_osm", "cost", "reverse_cost", "cost_s", "reverse_cost_s",
                   "rule", "one_way", "oneway", "x1", "y1", "x2", "y2", "maxspeed_forward",
                   "maxspeed_backward", "priority", "tags", "the_geom"]

_ROAD_ATTRS = ["tag_id", "name", "one_way", "oneway", "maxspeed_forward", "maxspeed_backward", "priority"]


def routing_edges(rows: DataFrame) -> DataFrame:
    """The 26-column routing edge table from numbered road piece rows."""
    geom = F.col("the_geom")
    with_len = rows.withColumns({"length": costs.planar_length(geom),
                                 "length_m": costs.geodesic_length(geom)})
    cost_s, reverse_cost_s = costs.layout_travel_times(
        F.col("length_m"), F.col("one_way"), F.col("maxspeed_forward"), F.col("maxspeed_backward"))
    out = with_len.withColumns({
        "source_osm": F.col("source"), "target_osm": F.col("target"),
        "cost": F.col("length"), "reverse_cost": F.col("length"),
        "cost_s": cost_s, "reverse_cost_s": reverse_cost_s,
        "rule": F.lit(None).cast("string"), **costs.end_coordinates(geom)})
    return out.select(*ROUTING_COLUMNS)


def build_routing_network(nodes: DataFrame, ways: DataFrame, tol: int = T.DEFAULT_TOL,
                          cell: int = T.DEFAULT_CELL, track_grades: bool = False,
                          match: str = "all") -> Network:
    """Road network in the routing layout (junction vertex rule)."""
    st = network_stages(nodes, ways, roads(track_grades), "junctions", tol, cell, match)
    numbered = _edge_rows(st, _ROAD_ATTRS, "gid").withColumnRenamed("geom", "the_geom")
    return Network("road", V.routing_vertex_layout(st.vertices), routing_edges(numbered), st)


def network_from_extract(spark: SparkSession, source: str, target: str, profile: Profile = PEDESTRIAN,
                         rule: str = "endpoints") -> None:
    """Build a network from a PBF file or a folder of them, and store it in ``target``, replacing what is there.

    Regional files may overlap and differ in age: of each node and way, the
    highest version in any file counts.
    """
    nodes, ways = (checkpointed(current_versions(t)) for t in read_osm_pbf(spark, source))
    net = build_network(nodes, ways, profile, rule)
    save_network(net.vertices, net.edges, target)


#: The four standard builds and their vertex rules.
STANDARD_PROFILES = {"pedestrian": (PEDESTRIAN, "endpoints"), "waterway": (WATERWAYS, "endpoints"),
                     "power": (POWER, "endpoints")}


def standard_network(nodes: DataFrame, ways: DataFrame, name: str, **options) -> Network:
    """One of 'pedestrian', 'waterway', 'power' (endpoints rule) or 'road'."""
    if name == "road":
        return build_routing_network(nodes, ways, **options)
    profile, rule = STANDARD_PROFILES[name]
    return build_network(nodes, ways, profile, options.pop("rule", rule), **options)
