"""Walking distances and dead ends, compared with plain Python over the stored networks."""

import heapq
import math
from collections import defaultdict

import pytest

from netloom.operators.costs import geodesic_length
from netloom.operators.topology import nearest_vertices
from netloom.plans import catalog, graph_jobs as G
from netloom.plans.network_jobs import pedestrian_junction_edges


def test_nearest_vertex_however_far(spark):
    vertices = spark.createDataFrame([(3, 0, 0), (2, 0, 0), (5, 50_000, 0), (7, 1_700_000_000, 800_000_000), (8, None, 0)],
                                     "id long, lon_e7 long, lat_e7 long")
    points = spark.createDataFrame([(0, 0), (0, 0), (30_000, 0), (25_000, 0), (-900_000_000, 0), (1_600_000_000, 0), (None, 1)],
                                   "lon_e7 long, lat_e7 long")
    got = {(r.lon_e7, r.lat_e7): r.vertex_id for r in nearest_vertices(points, vertices).collect()}
    assert got == {(0, 0): 2, (30_000, 0): 5, (25_000, 0): 2, (-900_000_000, 0): 2, (1_600_000_000, 0): 7}
    assert nearest_vertices(points, vertices.limit(0)).count() == 0


def test_walking_access(spark, small):
    vertices, _ = catalog.stored_network(spark, small, "pedestrian", rule="junctions")
    places = {r.id: (round(r.lon * 1e7), round(r.lat * 1e7)) for r in vertices.collect()}
    ways = defaultdict(list)
    for r in pedestrian_junction_edges(spark, small).withColumn("m", geodesic_length("geom")).collect():
        ways[r.source_node_id].append((r.target_node_id, r.m))
        ways[r.target_node_id].append((r.source_node_id, r.m))
    facility = ("highway", "crossing")
    nodes = catalog.current_tables(spark, small)[0].collect()
    shops = [(n.lon_e7, n.lat_e7) for n in nodes if n.lon_e7 is not None and (n.tags or {}).get(facility[0]) == facility[1]]
    assert shops
    heap = [(0.0, min(places, key=lambda v: (math.dist(places[v], s), v))) for s in set(shops)]
    heapq.heapify(heap)
    expected = dict.fromkeys(places)
    while heap:
        d, v = heapq.heappop(heap)
        if expected[v] is None:
            expected[v] = d
            for w, m in ways[v]:
                heapq.heappush(heap, (d + m, w))
    got = {r.id: r.dist_m for r in G.walking_access(spark, small, facility).collect()}
    assert set(got) == set(expected)
    for v, d in expected.items():
        assert got[v] == (d if d is None else pytest.approx(d, rel=1e-9))


def _distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / ((dx * dx + dy * dy) or 1)
    t = min(max(t, 0), 1)
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def test_road_dead_ends(spark, small):
    vertices, edges = catalog.stored_network(spark, small, "road")
    places = {r.id: (round(r.lon * 1e7), round(r.lat * 1e7)) for r in vertices.collect()}
    edges = edges.collect()
    own_columns = {"gid", "source", "target", "source_osm", "target_osm"}
    uses, at = defaultdict(set), defaultdict(list)
    for e in edges:
        piece = repr([v for c, v in e.asDict().items() if c not in own_columns])
        for v, role in ((e.source, "starts"), (e.target, "ends")):
            uses[v].add((piece, role))
            at[v].append(e)
    expected = {}
    for v in (v for v, own in uses.items() if len(own) == 1):
        joined = {x for e in at[v] for x in (e.source, e.target)}
        gaps = [min(_distance(places[v], a, b) for a, b in zip(e.the_geom, e.the_geom[1:]))
                for e in edges if e.source not in joined and e.target not in joined]
        expected[v] = min(gaps, default=math.inf)
    got = {r.id: r for r in G.road_dead_ends(spark, small).collect()}
    assert set(got) == set(expected) and got
    assert any(r.gap is not None for r in got.values())
    for v, gap in expected.items():
        assert got[v].gap == (pytest.approx(gap / 1e7, abs=1e-12) if gap <= G.GAP else None)
        assert (got[v].near_gid is None) == (got[v].gap is None)
