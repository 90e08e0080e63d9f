"""Graph queries over stored networks: reach, watersheds and cheapest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.operators import graph as G
from netloom.operators import windows
from netloom.operators.bridges import critical_edges
from netloom.operators.costs import geodesic_length, planar_length
from netloom.operators.outlines import outlines
from netloom.operators.streams import edge_orders
from netloom.operators.strong import strong_components
from netloom.operators.topology import dead_ends, gaps_to_other_lines, nearest_vertices
from netloom.plans.catalog import current_tables, network_parts, result_path, search_graph, stored_network, stored_once
from netloom.session import checkpointed
from netloom.sources.store import save_table
from netloom.sources.tables import read_table

#: Cost limit of the planar driving-distance query, in degrees.
DRIVING_DISTANCE_LIMIT = 0.01
#: Travel-time limit of the reach query, in seconds.
DRIVE_TIME_LIMIT = 300.0
#: Watershed limit (effectively unbounded) and the limited variant, in degrees.
WATERSHED_LIMIT = 99999999.0
WATERSHED_NEAR_LIMIT = 0.05
#: How far a window reaches from its middle, in 1e-7 degrees.
WINDOW_REACH = 100_000
#: Side of the cells that outlines of reach follow, in 1e-7 degrees.
OUTLINE_CELL = 25_000
#: Facilities that walking distances lead to: tag and value.
FACILITY = ("amenity", "pharmacy")
#: A dead end this close to another street, in 1e-7 degrees, may be a gap in the map.
GAP = 5_000


def _positions(vertices: DataFrame) -> DataFrame:
    return vertices.select(F.col("id").alias("node"), "lon", "lat")


def road_length_arcs(edges: DataFrame) -> DataFrame:
    """Every road edge both ways at its planar length (one-way tags ignored)."""
    return G.arcs_from_edges(edges, "gid", "source", "target", "cost", "reverse_cost")


def road_time_arcs(edges: DataFrame) -> DataFrame:
    """Road arcs on the layout's travel times; negative or null closes a direction."""
    return G.arcs_from_edges(edges, "gid", "source", "target", "cost_s", "reverse_cost_s")


def road_graph(spark: SparkSession, folder: str, by: str) -> G.BlockedGraph:
    """The road network, ready for searches by ``length`` or ``time``."""
    vertices, edges = stored_network(spark, folder, "road")
    parts = network_parts(spark, folder, "road", vertices, edges, "source", "target")
    return search_graph(spark, folder, f"road-{by}", vertices, {"length": road_length_arcs, "time": road_time_arcs}[by](edges), parts)


def directed_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """``(edge_id, direction, src, dst, cost)`` of the road network on travel times."""
    _, edges = stored_network(spark, folder, "road")
    return road_time_arcs(edges).select(F.col("edge").alias("edge_id"), "direction", "src", "dst", "cost")


def road_components(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, component, strong_component)`` of each road vertex.

    ``component`` is the least vertex that road edges link it to, in whatever
    direction; ``strong_component`` the least one that can be driven to and
    back from.  Requests between two components find no route at all, and
    requests between strong components may find one in one direction only.
    """
    vertices, edges = stored_network(spark, folder, "road")
    parts = network_parts(spark, folder, "road", vertices, edges, "source", "target")
    strong = road_strong_parts(spark, folder)
    return vertices.select("id").join(parts.toDF("id", "component"), "id").join(strong.toDF("id", "strong_component"), "id")


def road_strong_parts(spark: SparkSession, folder: str) -> DataFrame:
    """``(node, root)``: road vertices from which one can drive to ``root`` and back."""
    vertices, edges = stored_network(spark, folder, "road")
    return stored_once(spark, folder, "road-strong-parts", lambda: strong_components(road_time_arcs(edges), _positions(vertices)))


def _pair_roots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "route_pairs").select(F.col("from_node").alias("root")) \
        .filter(F.col("root").isNotNull()).distinct()


def driving_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Road nodes within 0.01 degree of planar length from each requested start."""
    labels = G.search(road_graph(spark, folder, "length"), _pair_roots(spark, folder), limit=DRIVING_DISTANCE_LIMIT)
    return labels.select("root", "node", "edge", "cost", F.col("dist").alias("agg_cost"))


def edges_in_result(spark: SparkSession, folder: str) -> DataFrame:
    """Road edge rows that the driving-distance search reached, each once."""
    _, edges = stored_network(spark, folder, "road")
    reached = driving_distance(spark, folder)
    return G.edges_in(edges, reached, "gid").select("gid", "osm_id", "source", "target", "length")


def drive_time_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Road nodes within five minutes of driving (one-way streets honoured)."""
    labels = G.search(road_graph(spark, folder, "time"), _pair_roots(spark, folder), limit=DRIVE_TIME_LIMIT)
    return labels.select("root", "node", F.col("dist").alias("agg_cost"))


def _grid_points(vertices: DataFrame) -> DataFrame:
    return vertices.select("id", *[F.round(F.col(c) * 1e7).cast("long").alias(f"{c}_e7") for c in ("lon", "lat")])


def reach_outlines(spark: SparkSession, folder: str, cell: int = OUTLINE_CELL) -> DataFrame:
    """``(root, ring_no, ring)``: border lines of the area within five minutes of driving from each requested start."""
    vertices, _ = stored_network(spark, folder, "road")
    reached = drive_time_reach(spark, folder).select("root", F.col("node").alias("id"))
    return outlines(reached.join(_grid_points(vertices), "id"), cell)


def critical_streets(spark: SparkSession, folder: str) -> DataFrame:
    """``(gid, cut_off)``: road edges whose closure cuts part of the network off, and how many vertices that part has."""
    vertices, roads = stored_network(spark, folder, "road")
    edges = roads.select(F.col("gid").alias("id"), "osm_id", F.col("source").alias("source_node_id"),
                         F.col("target").alias("target_node_id"), F.col("the_geom").alias("geom"))
    parts = network_parts(spark, folder, "road", vertices, roads, "source", "target")
    return critical_edges(vertices, edges, parts).withColumnRenamed("id", "gid")


def walking_access(spark: SparkSession, folder: str, facility: tuple[str, str] = FACILITY) -> DataFrame:
    """``(id, dist_m)``: metres on foot from each vertex of the walkable network to the nearest facility.

    Facilities are nodes with the given tag.  Each is entered at its nearest
    vertex.  ``dist_m`` is null where no facility can be reached.
    """
    key, value = facility
    vertices, edges = stored_network(spark, folder, "pedestrian", rule="junctions")
    facilities = current_tables(spark, folder)[0].filter(F.col("tags")[key] == value)
    entries = nearest_vertices(facilities, _grid_points(vertices)).select(F.lit(0).cast("long").alias("root"),
                                                                         F.col("vertex_id").alias("node"))
    arcs = G.arcs_from_edges(edges.withColumn("length_m", geodesic_length(F.col("geom"))),
                             "id", "source_node_id", "target_node_id", "length_m", "length_m")
    parts = network_parts(spark, folder, "pedestrian-junctions", vertices, edges, "source_node_id", "target_node_id")
    graph = search_graph(spark, folder, "pedestrian-junctions-metres", vertices, arcs, parts)
    reached = G.search(graph, entries).select(F.col("node").alias("id"), F.col("dist").alias("dist_m"))
    return vertices.select("id").join(reached, "id", "left")


def road_dead_ends(spark: SparkSession, folder: str, most: int = GAP) -> DataFrame:
    """``(id, lon, lat, gap, near_gid)``: dead ends of the road network, and the other street they almost touch.

    ``gap`` is the distance in degrees to the nearest edge that isn't joined to
    the dead end's own, null beyond ``most`` units of 1e-7 degree.
    """
    vertices, roads = stored_network(spark, folder, "road")
    edges = roads.select(F.col("gid").alias("id"), "osm_id", "source", "target", F.col("the_geom").alias("geom"))
    ends = checkpointed(vertices.select("id", "lon", "lat").join(dead_ends(edges), "id", "left_semi"))
    gaps = gaps_to_other_lines(_grid_points(ends), edges, most)
    return ends.join(gaps, "id", "left").select("id", "lon", "lat", (F.sqrt("d2") / 1e7).alias("gap"),
                                                F.col("edge").alias("near_gid"))


def edges_in_windows(spark: SparkSession, folder: str, reach: int = WINDOW_REACH) -> DataFrame:
    """``(from_node, gid)``: road edges that touch the square around each requested start, read from a layout by place."""
    path = result_path(spark, folder, "roads-by-place")
    _, edges = stored_network(spark, folder, "road")
    windows.save_by_place(edges.select("gid", "the_geom"), path, "the_geom")
    starts = _pair_roots(spark, folder).withColumnRenamed("root", "id")
    around = (current_tables(spark, folder)[0].select("id", "lon_e7", "lat_e7").join(starts, "id", "left_semi")
              .filter("lon_e7 is not null and lat_e7 is not null")
              .select(F.col("id").alias("from_node"), (F.col("lon_e7") - reach).alias("x0"), (F.col("lon_e7") + reach).alias("x1"),
                      (F.col("lat_e7") - reach).alias("y0"), (F.col("lat_e7") + reach).alias("y1")))
    return windows.lines_in_windows(spark, path, "the_geom", checkpointed(around)).select("from_node", "gid")


# Watersheds: searches upstream from outlets on the waterway network.

def _outlets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outlets").select("root").filter(F.col("root").isNotNull()).distinct()


_WATERSHED_COLS = ["root", "id", "osm_id", "source_node_id", "target_node_id", "length"]


def with_upstream_arcs(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Waterway edges with their planar ``length``, and an arc from each edge's target to its source."""
    lengths = edges.withColumn("length", planar_length(F.col("geom")))
    return lengths, G.arcs_from_edges(lengths, "id", "source_node_id", "target_node_id", "length", reverse=True)


def upstream_search(vertices: DataFrame, edges: DataFrame, outlets: DataFrame, limit: float = WATERSHED_LIMIT,
                    graph: G.BlockedGraph | None = None) -> tuple[DataFrame, DataFrame]:
    """Search upstream from each outlet over a drawn-downstream network.

    Each edge gives one arc from its target to its source at its planar
    length.  Returns ``(labels, edges_with_length)``; outlets that are not
    vertices give no labels.  ``graph`` may hold these arcs in blocks already.
    """
    lengths, arcs = with_upstream_arcs(edges)
    roots = outlets.select("root").filter(F.col("root").isNotNull()).distinct()
    return G.search(graph or G.blocked_graph(arcs, _positions(vertices)), roots, limit=limit), lengths


def upstream_edges(vertices: DataFrame, edges: DataFrame, outlets: DataFrame,
                   limit: float = WATERSHED_LIMIT, edges_kept: str = "tree", graph: G.BlockedGraph | None = None) -> DataFrame:
    """``(root, id, osm_id, source_node_id, target_node_id, length)`` upstream of each outlet.

    ``edges_kept='tree'``: the edges of one cheapest-path tree (the longer arm
    of a braid is left out).  ``'all'``: every edge whose downstream end is
    reached.
    """
    labels, lengths = upstream_search(vertices, edges, outlets, limit, graph)
    if edges_kept == "tree":
        tree = labels.filter(F.col("edge") != -1).select("root", F.col("edge").alias("id"))
        return tree.join(lengths, "id").select(*_WATERSHED_COLS)
    if edges_kept != "all":
        raise ValueError("edges_kept must be 'tree' or 'all'")
    reached = labels.select("root", F.col("node").alias("target_node_id"))
    return reached.join(lengths, "target_node_id").select(*_WATERSHED_COLS)


def upstream_nodes(vertices: DataFrame, edges: DataFrame, outlets: DataFrame,
                   limit: float = WATERSHED_NEAR_LIMIT, graph: G.BlockedGraph | None = None) -> DataFrame:
    """``(root, node, agg_cost)`` of nodes within ``limit`` upstream of each outlet."""
    labels, _ = upstream_search(vertices, edges, outlets, limit, graph)
    return labels.select("root", "node", F.col("dist").alias("agg_cost"))


def _store_result(spark: SparkSession, folder: str, df: DataFrame, name: str) -> DataFrame:
    path = result_path(spark, folder, name)
    save_table(df, path)
    return spark.read.parquet(path)


def _waterways(spark: SparkSession, folder: str) -> dict:
    vertices, edges = stored_network(spark, folder, "waterway")
    return {"vertices": vertices, "edges": edges, "outlets": _outlets(spark, folder),
            "graph": search_graph(spark, folder, "waterway-upstream", vertices, with_upstream_arcs(edges)[1])}


def watershed(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream waterway edges of each outlet as a cheapest-path tree; stored."""
    return _store_result(spark, folder, upstream_edges(**_waterways(spark, folder)), "watershed")


def watershed_all_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every waterway edge draining into a node reached upstream of each outlet; stored."""
    out = upstream_edges(**_waterways(spark, folder), edges_kept="all")
    return _store_result(spark, folder, out, "watershed_all_edges")


def watershed_within_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Waterway nodes within 0.05 degree upstream of each outlet, with their distance."""
    return upstream_nodes(**_waterways(spark, folder), limit=WATERSHED_NEAR_LIMIT)


def watershed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet: edges, planar length and geodesic length of its whole upstream area."""
    area = watershed_all_edges(spark, folder)
    _, edges = stored_network(spark, folder, "waterway")
    metres = edges.select("id", geodesic_length(F.col("geom")).alias("length_m"))
    return (area.join(metres, "id").groupBy("root")
            .agg(F.count(F.lit(1)).alias("edges"), F.sum("length").alias("length"),
                 F.sum("length_m").alias("length_m")))


def stream_order(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, stream_order)`` of each waterway edge, canals included: 1 from a spring on, and higher below each meeting of equals."""
    return edge_orders(*stored_network(spark, folder, "waterway", rule="junctions", canals=True))
