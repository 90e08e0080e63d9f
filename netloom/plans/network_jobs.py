"""Jobs that build, inspect and store the four standard networks.

Builds: pedestrian, waterway and power networks use the endpoints vertex rule,
the road network the junction rule and the 26-column routing layout.  Stage
jobs expose the steps of the pedestrian build (vertex ids, distance join,
snapping, cuts, pieces, piece ends, numbering) on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.operators import costs, topology as T, vertices as V
from netloom.operators.profiles import CYCLE_ROUTES, PEDESTRIAN, POWER, ROADS, WATERWAYS, Profile
from netloom.plans.catalog import (EDGE_KEYS, check_network, current_tables, network_folder, network_parts, result_path,
                                   store_network, stored_network)
from netloom.plans.networks import build_network, network_stages
from netloom.sources.store import load_network, save_network, save_spatial_layout
from netloom.sources.tables import current_nodes, current_ways

PROFILES = {"pedestrian": PEDESTRIAN, "waterway": WATERWAYS, "power": POWER, "road": ROADS}


def _edges(spark, folder, name, **options) -> DataFrame:
    return stored_network(spark, folder, name, **options)[1]


def _vertices(spark, folder, name, **options) -> DataFrame:
    return stored_network(spark, folder, name, **options)[0]


def pedestrian_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Walkable network edges, endpoints rule."""
    return _edges(spark, folder, "pedestrian")


def pedestrian_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Walkable network vertices: end nodes of selected ways with points and tags."""
    return _vertices(spark, folder, "pedestrian")


def custom_profile_edges(spark: SparkSession, folder: str, profile: Profile = CYCLE_ROUTES) -> DataFrame:
    """Edges of a network from a user-written profile, with its attributes; by default cycle routes.

    Builds anew on every call, stores the edge and vertex tables and checks their keys.
    """
    net = build_network(*current_tables(spark, folder), profile, attributes=True)
    return load_network(spark, store_network(spark, folder, f"profile-{profile.name}", net, EDGE_KEYS["pedestrian"]))[1]


def pedestrian_junction_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Walkable network edges, junction rule (crossings at shared interior nodes connect)."""
    return _edges(spark, folder, "pedestrian", rule="junctions")


def pedestrian_nearest_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Walkable network edges tied only to the nearest vertex at each piece end."""
    return _edges(spark, folder, "pedestrian", match="nearest")


def waterway_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Waterway network edges, pieces kept in drawing (downstream) direction."""
    return _edges(spark, folder, "waterway")


def waterway_junction_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Waterway network edges, later surveyed canals included, junction rule (tributaries cut the river they join)."""
    return _edges(spark, folder, "waterway", rule="junctions", canals=True)


def waterway_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Connected river systems, canals included: pieces, length in metres, and the mouths where water leaves.

    Edges that tie one piece of a way to several vertices count as one piece.
    A mouth is a vertex that edges run into and none leaves.
    """
    vertices, edges = stored_network(spark, folder, "waterway", rule="junctions", canals=True)
    parts = network_parts(spark, folder, "waterway-systems", vertices, edges, "source_node_id", "target_node_id")
    own = (edges.join(parts.select(F.col("node").alias("source_node_id"), "part"), "source_node_id", "left")
           .withColumn("system", F.coalesce("part", "source_node_id")))
    sizes = (own.select("system", "osm_id", "geom").distinct().groupBy("system")
             .agg(F.count(F.lit(1)).alias("pieces"), F.sum(costs.geodesic_length(F.col("geom"))).alias("length_m")))
    ends = own.select("system", F.inline(F.array(
        F.struct(F.col("source_node_id").alias("node"), F.lit(True).alias("leaves")),
        F.struct(F.col("target_node_id").alias("node"), F.lit(False).alias("leaves")))))
    mouths = (ends.groupBy("system", "node").agg(F.max("leaves").alias("leaves")).filter(~F.col("leaves"))
              .groupBy("system").agg(F.sort_array(F.collect_list("node")).alias("mouths")))
    return sizes.join(mouths, "system", "left").select(
        "system", "pieces", "length_m", F.coalesce("mouths", F.array().cast("array<bigint>")).alias("mouths"))


def waterway_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Waterway network vertices: end nodes with points and tags."""
    return _vertices(spark, folder, "waterway")


def power_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Power-line network edges (line, minor line and cable ways)."""
    return _edges(spark, folder, "power")


def power_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Power-line network vertices: end nodes with points and tags."""
    return _vertices(spark, folder, "power")


def road_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Routing edge table (26 columns)."""
    return _edges(spark, folder, "road")


def road_nearest_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Routing edge table with each piece tied only to the nearest vertex at each end."""
    return _edges(spark, folder, "road", match="nearest")


def network_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per road class code: edges, length in metres, and mean travel time over the directions that are open."""
    open_times = F.filter(F.array("cost_s", "reverse_cost_s"), lambda t: t >= 0)
    timed = _edges(spark, folder, "road").select("tag_id", "length_m", open_times.alias("times"))
    total = F.sum(F.aggregate("times", F.lit(0.0), lambda a, t: a + t))
    return timed.groupBy("tag_id").agg(
        F.count(F.lit(1)).alias("edges"), F.sum("length_m").alias("length_m"),
        F.try_divide(total, F.sum(F.size("times"))).alias("mean_time_s"))


def road_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Routing vertex table (9 columns)."""
    return _vertices(spark, folder, "road")


# Stages of the pedestrian build.

def _stages(spark: SparkSession, folder: str, profile=PEDESTRIAN, rule: str = "endpoints"):
    """Lazy stages: each inspection job computes only what its output needs."""
    return network_stages(current_nodes(spark, folder), current_ways(spark, folder), profile, rule,
                          materialize=False)


def endpoint_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint vertex ids of the pedestrian network (ids may lack a node)."""
    return _stages(spark, folder).vertex_ids


def shared_interior_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Interior ids shared within the road network, with their occurrence counts."""
    return V.shared_interior_ids(_stages(spark, folder, ROADS, "junctions").used)


def junction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Road vertex ids by the junction rule (ids may lack a node)."""
    return _stages(spark, folder, ROADS, "junctions").vertex_ids


def vertex_table(spark: SparkSession, folder: str) -> DataFrame:
    """Pedestrian endpoint ids with point and tags, null where no placed node matches."""
    return V.vertex_table(_stages(spark, folder).vertex_ids, current_nodes(spark, folder))


def points_near_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every (line, vertex) pair of the pedestrian build within the tolerance, with its distance."""
    return T.points_near_lines(_stages(spark, folder).near)


def snapped_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each nearby vertex moved onto the nearest shape point within tolerance, else left in place."""
    return T.snapped_points(_stages(spark, folder).near)


def cuts_per_way(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct snapped points per pedestrian line, sorted, that may cut it."""
    return _stages(spark, folder).cuts


def split_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pedestrian lines cut at their cut points into pieces, in way order."""
    return _stages(spark, folder).pieces


def piece_endpoints_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex within tolerance of each piece start (source) and end (target)."""
    return _stages(spark, folder).ends


def piece_endpoints_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Only the nearest vertex at each end of each piece (ties to the smaller id)."""
    st = _stages(spark, folder)
    return T.piece_endpoints(st.pieces, st.vertices, match="nearest")


def edge_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids 1..N over the pedestrian piece ends in (way, piece, source, target) order."""
    ends = _stages(spark, folder).ends
    return T.number_rows(ends, ["way_id", "piece", "source", "target"]).select(
        "id", "way_id", "piece", "source", "target")


# Summaries and storage.

def network_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Selected ways, vertices and edges of the four standard builds."""
    rows = []
    for name in PROFILES:
        vertices, edges = stored_network(spark, folder, name)
        used = spark.read.parquet(f"{network_folder(spark, folder, name)}/ways")
        rows.append((name, used.count(), vertices.count(), edges.count()))
    return spark.createDataFrame(rows, "profile string, ways long, vertices long, edges long")


class IntegrityError(RuntimeError):
    """A built network failed an integrity check."""


def network_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen (network, check, violations) rows; raises when any count is not 0."""
    rows = []
    for name in PROFILES:
        vertices, edges = stored_network(spark, folder, name)
        id_col, src, dst = EDGE_KEYS[name]
        counts = check_network(vertices, edges, id_col, src, dst)
        rows += [(name, check, n) for check, n in counts.items()]
    result = spark.createDataFrame(rows, "network string, check string, violations long")
    bad = [r for r in rows if r[2]]
    if bad:
        raise IntegrityError(f"network integrity violations: {bad}")
    return result


def saved_network_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pedestrian network with JSON tags under one folder and read it back."""
    vertices, edges = stored_network(spark, folder, "pedestrian")
    out = result_path(spark, folder, "exports", "pedestrian")
    save_network(vertices, edges, out, tags_as_json=True)
    _, reloaded = load_network(spark, out, json_tags=("tags",))
    return reloaded


def spatial_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the road edges clustered by 0.1-degree cell, with bounding boxes."""
    edges = _edges(spark, folder, "road")
    return save_spatial_layout(edges, result_path(spark, folder, "layouts", "road_edges"), "the_geom")


# Road edge columns.

def edge_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Planar length in degrees of each road edge."""
    return _edges(spark, folder, "road").select("gid", "length")


def edge_lengths_m(spark: SparkSession, folder: str) -> DataFrame:
    """Length in metres on the WGS84 ellipsoid of each road edge."""
    return _edges(spark, folder, "road").select("gid", "length_m")


def travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Travel times per direction exactly as the routing layout defines them."""
    return _edges(spark, folder, "road").select("gid", "cost_s", "reverse_cost_s")


def directional_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Travel times using the speed of the direction travelled (speed 0 gives null)."""
    e = _edges(spark, folder, "road")
    cost_s, reverse_cost_s = costs.directional_travel_times(
        F.col("length_m"), F.col("one_way"), F.col("maxspeed_forward"), F.col("maxspeed_backward"))
    return e.select("gid", cost_s.alias("cost_s"), reverse_cost_s.alias("reverse_cost_s"))


def end_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Degrees of each road edge's own first and last point."""
    return _edges(spark, folder, "road").select("gid", "x1", "y1", "x2", "y2")
