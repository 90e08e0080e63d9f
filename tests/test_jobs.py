"""Jobs over a small extract, compared with plain Python over the stored networks."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from netloom.operators import lines as lines_of
from netloom.operators.profiles import select_ways
from netloom.plans import catalog, network_jobs as N
from netloom.session import scratch_path


def test_summary_by_class(spark, small):
    expected = defaultdict(lambda: [0, 0.0, []])
    for r in N.road_edges(spark, small).collect():
        own = expected[r.tag_id]
        own[0] += 1
        own[1] += r.length_m
        own[2] += [t for t in (r.cost_s, r.reverse_cost_s) if t is not None and t >= 0]
    got = {r.tag_id: r for r in N.network_summary_by_class(spark, small).collect()}
    assert set(got) == set(expected)
    for k, (edges, length, times) in expected.items():
        assert (got[k].edges, got[k].length_m) == (edges, pytest.approx(length))
        assert got[k].mean_time_s == (pytest.approx(sum(times) / len(times)) if times else None)


def test_counts_need_no_second_build(spark, small, monkeypatch):
    nodes, ways = catalog.current_tables(spark, small)
    expected = {}
    for name, profile in N.PROFILES.items():
        vertices, edges = catalog.stored_network(spark, small, name)
        lines = lines_of.assemble_lines(select_ways(ways, profile), nodes)
        expected[name] = (lines.count(), vertices.count(), edges.count())
    monkeypatch.setattr(lines_of, "assemble_lines", None)
    assert {r[0]: tuple(r[1:]) for r in N.network_counts(spark, small).collect()} == expected


def test_waterway_systems(spark, small):
    edges = N.waterway_junction_edges(spark, small).collect()
    root = {}

    def find(v):
        while root.setdefault(v, v) != v:
            v = root[v]
        return v

    for e in edges:
        a, b = sorted((find(e.source_node_id), find(e.target_node_id)))
        root[b] = a
    pieces, leaves, enters = defaultdict(set), defaultdict(set), defaultdict(set)
    for e in edges:
        own = find(e.source_node_id)
        pieces[own].add((e.osm_id, tuple(map(tuple, e.geom))))
        leaves[own].add(e.source_node_id)
        enters[own].add(e.target_node_id)
    got = {r.system: (r.pieces, r.mouths) for r in N.waterway_systems(spark, small).collect()}
    assert got == {k: (len(p), sorted(enters[k] - leaves[k])) for k, p in pieces.items()}


def test_nearest_road_edges_are_road_edges(spark, small):
    every, nearest = N.road_edges(spark, small), N.road_nearest_edges(spark, small)
    key = ["osm_id", "source", "target", "the_geom"]
    assert nearest.join(every, key, "left_anti").count() == 0
    assert nearest.select("osm_id", "the_geom").distinct().count() == every.select("osm_id", "the_geom").distinct().count()


def test_changed_extract_is_built_again(spark, small):
    folder = scratch_path(spark, "extract-test")
    nodes, ways = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("nodes", "ways"))
    nodes.write.parquet(f"{folder}/nodes.parquet")
    ways.write.parquet(f"{folder}/ways.parquet")
    before = N.power_edges(spark, folder).count()
    assert before > 0 and catalog.network_folder(spark, folder, "power") == catalog.network_folder(spark, folder, "power")
    ways.filter(F.lit(False)).write.mode("overwrite").parquet(f"{folder}/ways.parquet")
    assert N.power_edges(spark, folder).count() == 0


def test_broken_network_is_reported(spark):
    vertices = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, None)], "id long, lon double, lat double")
    edges = spark.createDataFrame([(1, 1, 1), (1, 1, 9)], "id long, source_node_id long, target_node_id long")
    assert catalog.check_network(vertices, edges, "id", "source_node_id", "target_node_id") == {
        "edge_id_repeated": 2, "vertex_id_repeated": 2, "edge_end_not_vertex": 1, "vertex_without_point": 1}
