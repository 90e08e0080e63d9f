"""Route benchmark jobs: route many pairs on our road network and on a second,
externally built network, store the routes, and compare them trial by trial."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.operators import graph as G
from netloom.operators import routes as R
from netloom.operators.cost_tables import border_costs, cost_table
from netloom.operators.costs import planar_length
from netloom.operators.matching import match_edges
from netloom.operators.shapes import compare_lines, path_lines
from netloom.plans.catalog import current_tables, network_parts, result_path, search_graph, stored_network, stored_once
from netloom.plans.graph_jobs import road_graph, road_strong_parts, road_time_arcs
from netloom.schemas import ROUTE_ROWS
from netloom.session import checkpointed
from netloom.sources.store import RunTable, save_table
from netloom.sources.tables import read_table

#: Pairs drawn by the sampling job, and its default seed.
SAMPLE_SIZE = 1000
SAMPLE_SEED = 20240601


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "route_pairs")


def _road_routes(spark: SparkSession, folder: str, by: str) -> R.PairRoutes:
    parts = network_parts(spark, folder, "road", *stored_network(spark, folder, "road"), "source", "target")
    return R.route_pairs(road_graph(spark, folder, by), _pairs(spark, folder), parts)


def _with_paths(spark: SparkSession, folder: str, name: str, routes: R.PairRoutes) -> tuple[DataFrame, DataFrame]:
    """Costs and path rows of one search, after the path rows are stored under ``name``."""
    path = result_path(spark, folder, "paths", name)
    save_table(routes.paths(), path)
    return routes.costs, spark.read.parquet(path)


def own_pair_routes(spark: SparkSession, folder: str) -> R.PairRoutes:
    """Pairs routed on our road network at planar length, both ways."""
    return _road_routes(spark, folder, "length")


def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest planar-length cost of every answerable requested pair; stores the paths' rows too."""
    return _with_paths(spark, folder, "length", own_pair_routes(spark, folder))[0]


def shortest_path_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen paths as ordered ``(trial, path_seq, node, edge, cost, agg_cost)`` rows."""
    return _with_paths(spark, folder, "length", own_pair_routes(spark, folder))[1]


def timed_pair_routes(spark: SparkSession, folder: str) -> R.PairRoutes:
    """Pairs routed on travel times, one-way streets honoured."""
    return _road_routes(spark, folder, "time")


def timed_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Quickest travel time of every answerable pair, one-way streets honoured; stores the paths' rows too."""
    return _with_paths(spark, folder, "time", timed_pair_routes(spark, folder))[0]


def timed_shortest_path_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quickest paths as ordered (trial, path_seq, node, edge, cost, agg_cost) rows."""
    return _with_paths(spark, folder, "time", timed_pair_routes(spark, folder))[1]


def travel_time_table(spark: SparkSession, folder: str) -> DataFrame:
    """``(from_node, to_node, agg_cost)``: driving seconds from every requested start to every requested end it can reach."""
    vertices, _ = stored_network(spark, folder, "road")
    graph, pairs = road_graph(spark, folder, "time"), _pairs(spark, folder)
    borders = stored_once(spark, folder, "road-time-borders", lambda: border_costs(graph))
    return cost_table(graph, borders, vertices.select(F.col("id").alias("node"), "lon", "lat"),
                      pairs.select(F.col("from_node").alias("node")), pairs.select(F.col("to_node").alias("node"))
                      ).withColumnRenamed("cost", "agg_cost")


def route_failures(spark: SparkSession, folder: str) -> DataFrame:
    """``(trial, reason, wrong_way)``: why each request finds no drivable path, null where it finds one.

    ``wrong_way`` is the least number of edges to be driven against a closed
    direction on the way.  Areas within which one can drive from anywhere to
    anywhere count as one place, so only arcs between such areas are searched.
    """
    vertices, edges = stored_network(spark, folder, "road")
    pairs = _pairs(spark, folder).select("trial", "from_node", "to_node")
    parts = network_parts(spark, folder, "road", vertices, edges, "source", "target").toDF("node", "part")
    places = parts.join(road_strong_parts(spark, folder).toDF("node", "place"), "node")
    known = current_tables(spark, folder)[0].select(F.col("id").alias("node"))
    ends = (pairs.select(F.explode(F.array("from_node", "to_node")).alias("node")).distinct()
            .join(known.withColumn("known", F.lit(True)), "node", "left").join(places, "node", "left"))
    of = lambda end: ends.select(F.col("node").alias(f"{end}_node"), *[F.col(c).alias(f"{end}_{c}") for c in ("known", "part", "place")])
    rows = pairs.join(of("from"), "from_node", "left").join(of("to"), "to_node", "left")
    reason = (F.when(F.col("to_node").isNull(), "no_end")
              .when(F.col("from_known").isNull() | F.col("to_known").isNull(), "unknown_node")
              .when(F.col("from_place").isNull() | F.col("to_place").isNull(), "off_road")
              .when(F.col("from_node") == F.col("to_node"), "same_node")
              .when(F.col("from_part") != F.col("to_part"), "separate"))
    rows = checkpointed(rows.select("trial", "from_place", "to_place", reason.alias("reason")))
    # Costs 0 along an arc, and 1 against the only direction of an edge.
    cost = lambda c: F.when(F.col(c) >= 0, 0).otherwise(1)
    arcs = G.arcs_from_edges(edges.select("gid", "source", "target", cost("cost_s").alias("there"), cost("reverse_cost_s").alias("back")),
                             "gid", "source", "target", "there", "back")
    place = lambda end: places.select(F.col("node").alias(end), F.col("place").alias(f"{end}_place"))
    between = (arcs.join(place("src"), "src").join(place("dst"), "dst").filter("src_place <> dst_place")
               .groupBy(F.col("src_place").alias("src"), F.col("dst_place").alias("dst"))
               .agg(F.min("cost").alias("cost"), F.min("edge").alias("edge")))
    areas = vertices.join(places.select(F.col("place").alias("id")).distinct(), "id", "left_semi")
    wanted = rows.filter("reason is null").select(F.col("from_place").alias("root"), F.col("to_place").alias("node"))
    found = G.search(search_graph(spark, folder, "road-wrong-way", areas, between, parts), wanted.select("root"), targets=wanted)
    ways = found.select(F.col("root").alias("from_place"), F.col("node").alias("to_place"), F.col("dist").cast("long").alias("wrong_way"))
    return rows.join(ways, ["from_place", "to_place"], "left").select(
        "trial", F.coalesce("reason", F.when(F.col("wrong_way") > 0, "closed_direction")).alias("reason"),
        F.when(F.col("reason").isNull(), F.col("wrong_way")).alias("wrong_way"))


def _store_routes(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace the route table by this run's rows (one committed run) and read it."""
    table = RunTable(spark, result_path(spark, folder, "routes", name), ROUTE_ROWS)
    table.write_run(rows)
    return table.read()


def own_route_rows(spark: SparkSession, folder: str, routes: R.PairRoutes | None = None) -> DataFrame:
    """Edge rows of each chosen route on our road network, stamped with its trial."""
    _, edges = stored_network(spark, folder, "road")
    paths = (routes or own_pair_routes(spark, folder)).paths()
    return R.route_edge_rows(paths, edges, "gid", "source", "target", "cost")


def own_routes(spark: SparkSession, folder: str, routes: R.PairRoutes | None = None) -> DataFrame:
    """Edge rows of every route on our road network, stored as one run."""
    return _store_routes(spark, folder, "own", own_route_rows(spark, folder, routes))


def _ref_graph(spark: SparkSession, folder: str):
    ref_vertices = read_table(spark, folder, "ref_vertices")
    ref_edges = read_table(spark, folder, "ref_edges")
    arcs = G.arcs_from_edges(ref_edges, "gid", "source", "target", "cost", "reverse_cost")
    return ref_vertices, ref_edges, arcs


def ref_pair_routes(spark: SparkSession, folder: str) -> R.PairRoutes:
    """Pairs routed on the second network, ends translated to its vertex ids."""
    ref_vertices, ref_edges, arcs = _ref_graph(spark, folder)
    pairs = R.translate_pairs(_pairs(spark, folder), ref_vertices).select(
        "trial", F.col("ref_from").alias("from_node"), F.col("ref_to").alias("to_node"))
    parts = network_parts(spark, folder, "second", ref_vertices, ref_edges, "source", "target")
    return R.route_pairs(search_graph(spark, folder, "second", ref_vertices, arcs, parts), pairs, parts)


def ref_route_rows(spark: SparkSession, folder: str, routes: R.PairRoutes | None = None) -> DataFrame:
    """Edge rows of each chosen route on the second network, stamped with its trial."""
    _, ref_edges, _ = _ref_graph(spark, folder)
    paths = (routes or ref_pair_routes(spark, folder)).paths()
    return R.route_edge_rows(paths, ref_edges, "gid", "source", "target", "cost")


def ref_routes(spark: SparkSession, folder: str, routes: R.PairRoutes | None = None) -> DataFrame:
    """Edge rows of every route on the second network, stored as one run."""
    return _store_routes(spark, folder, "ref", ref_route_rows(spark, folder, routes))


def translated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested pair's node ids mapped to the second network's vertex ids."""
    return R.translate_pairs(_pairs(spark, folder), read_table(spark, folder, "ref_vertices"))


def sampled_pairs(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Random start and end road vertices for a routing benchmark."""
    vertices, _ = stored_network(spark, folder, "road")
    return R.sample_pairs(vertices, n, seed)


def route_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Trial-by-trial comparison of our routes with the second network's."""
    own = own_pair_routes(spark, folder)
    ref = ref_pair_routes(spark, folder)
    own_rows = own_routes(spark, folder, own)
    ref_rows = ref_routes(spark, folder, ref)
    trials = _pairs(spark, folder).select(F.col("trial").alias("trial_no"))
    return R.compare_routes(
        trials, own_rows, own.costs.select(F.col("trial").alias("trial_no"), F.col("agg_cost").alias("cost")),
        ref_rows, ref.costs.select(F.col("trial").alias("trial_no"), F.col("agg_cost").alias("cost")),
        read_table(spark, folder, "ref_vertices"))


def route_agreement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per verdict, how many trials and their mean share of common edges."""
    return R.agreement_summary(route_comparison(spark, folder))


def route_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """``(trial_no, own_line, ref_line, dist)``: the lines that the two networks' routes follow, and how far they lie apart.

    ``dist`` is the Fréchet distance in degrees, so it doesn't matter where a network cuts its edges.
    """
    _, roads = stored_network(spark, folder, "road")
    _, ref_edges, _ = _ref_graph(spark, folder)
    drawn = ref_edges.select("gid", "source").join(read_table(spark, folder, "ref_lines"), "gid")
    own = path_lines(own_pair_routes(spark, folder).paths(), roads.select(F.col("gid").alias("edge"), "source", F.col("the_geom").alias("line")))
    ref = path_lines(ref_pair_routes(spark, folder).paths(), drawn.select(F.col("gid").alias("edge"), "source", "line"))
    return compare_lines(own, ref).withColumnRenamed("trial", "trial_no")


def ref_edge_matches(spark: SparkSession, folder: str) -> DataFrame:
    """``(gid, gids, reason)``: the road edges that each edge of the second network runs along, or why there are none."""
    nodes, ways = current_tables(spark, folder)
    _, roads = stored_network(spark, folder, "road")
    return match_edges(read_table(spark, folder, "ref_edges"), read_table(spark, folder, "ref_vertices"), roads, ways, nodes)


def rule_route_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Route costs on the walkable network with endpoint vs junction vertices."""
    pairs = _pairs(spark, folder)
    found = []
    for label, options in (("endpoints", {}), ("junctions", {"rule": "junctions"})):
        vertices, edges = stored_network(spark, folder, "pedestrian", **options)
        lengths = edges.withColumn("length", planar_length(F.col("geom")))
        arcs = G.arcs_from_edges(lengths, "id", "source_node_id", "target_node_id", "length", "length")
        name = f"pedestrian-{label}"
        parts = network_parts(spark, folder, name, vertices, edges, "source_node_id", "target_node_id")
        costs = R.route_pairs(search_graph(spark, folder, name, vertices, arcs, parts), pairs, parts).costs
        found.append(costs.select("trial", F.col("agg_cost").alias(f"cost_{label}")))
    out = pairs.select("trial").join(found[0], "trial", "left").join(found[1], "trial", "left")
    return out.select("trial", F.col("cost_endpoints").isNotNull().alias("found_endpoints"),
                      F.col("cost_junctions").isNotNull().alias("found_junctions"),
                      "cost_endpoints", "cost_junctions")
