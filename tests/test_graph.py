"""Searches: watersheds, routes, and the block search against a plain Dijkstra."""

import heapq
import random

import pytest

from netloom.operators import graph as G
from netloom.operators.profiles import WATERWAYS
from netloom.plans.graph_jobs import  upstream_edges, upstream_nodes
from netloom.plans.networks import build_network, build_routing_network
from tests.helpers import nodes_df, ways_df

# Waterways drawn downstream: A [4,2], B [1,2], C [2,3] and the braid D [1,5,2].
RIVERS = [[4, 2], [1, 2], [2, 3], [1, 5, 2]]


@pytest.fixture(scope="module")
def rivers(spark):
    net = build_network(nodes_df(spark), ways_df(spark, RIVERS, {"waterway": "river"}), WATERWAYS)
    return net.vertices.checkpoint(), net.edges.checkpoint()


def _outlets(spark, *roots):
    return spark.createDataFrame([(r,) for r in roots], "root long")


def _ways_of(rows):
    return sorted(r.osm_id - 10 for r in rows)


def test_watershed_tree(spark, rivers):
    rows = upstream_edges(*rivers, _outlets(spark, 3)).collect()
    assert _ways_of(rows) == [0, 1, 2]


def test_watershed_all_edges(spark, rivers):
    rows = upstream_edges(*rivers, _outlets(spark, 3), edges_kept="all").collect()
    assert _ways_of(rows) == [0, 1, 2, 3]


def test_watershed_limit(spark, rivers):
    rows = upstream_edges(*rivers, _outlets(spark, 3), limit=0.0015).collect()
    assert _ways_of(rows) == [2]
    nodes = {r.node: r.agg_cost for r in upstream_nodes(*rivers, _outlets(spark, 3), limit=1.0).collect()}
    assert nodes[3] == 0.0
    assert nodes[2] == pytest.approx(0.001)
    assert nodes[1] == pytest.approx(0.002)
    assert nodes[4] == pytest.approx(0.002)


def test_watershed_of_source_or_unknown_is_empty(spark, rivers):
    assert upstream_edges(*rivers, _outlets(spark, 1, 99)).count() == 0


@pytest.fixture(scope="module")
def tee_roads(spark):
    tags = [{"highway": "residential"}, {"highway": "residential", "oneway": "yes"}]
    net = build_routing_network(nodes_df(spark), ways_df(spark, [[1, 2, 3], [4, 2]], tags))
    return net.vertices.checkpoint(), net.edges.checkpoint()


def _dijkstra(adj, root):
    dist = {root: 0.0}
    heap = [(0.0, root)]
    while heap:
        d, n = heapq.heappop(heap)
        if d > dist[n]:
            continue
        for c, t in adj.get(n, []):
            if d + c < dist.get(t, float("inf")):
                dist[t] = d + c
                heapq.heappush(heap, (d + c, t))
    return dist


@pytest.mark.parametrize("seed,blocks", [(1, {"block_vertices": 7}), (2, {"block_vertices": 30}),
                                         (3, {"block_vertices": 10})])
def test_block_search_matches_dijkstra(spark, seed, blocks):
    rng = random.Random(seed)
    n = 120
    pos = [(i, rng.uniform(0, 1), rng.uniform(0, 1)) for i in range(n)]
    arcs = []
    for e in range(400):
        a, b = rng.randrange(n), rng.randrange(n)
        arcs.append((e, a, b, round(rng.uniform(0, 1), 3)))
    arcs.append((400, 5, 5, 0.0))
    arcs.append((401, 7, 8, 0.0))
    arcs_df = spark.createDataFrame(arcs, "edge long, src long, dst long, cost double")
    pos_df = spark.createDataFrame(pos, "node long, lon double, lat double")
    roots = list(range(0, n, 3))  # 40 roots: several root batches per block
    labels = G.search(G.blocked_graph(arcs_df, pos_df, **blocks),
                      spark.createDataFrame([(r,) for r in roots], "root long")).collect()
    adj = {}
    for _e, a, b, c in arcs:
        adj.setdefault(a, []).append((c, b))
    for r in roots:
        exp = _dijkstra(adj, r)
        got = {x.node: x.dist for x in labels if x.root == r}
        assert set(got) == set(exp)
        for k, v in exp.items():
            assert got[k] == pytest.approx(v, abs=1e-9)
    by = {(x.root, x.node): x for x in labels}
    for x in labels:
        if x.pred != -1:
            p = by[(x.root, x.pred)]
            assert x.dist == pytest.approx(p.dist + x.cost, abs=1e-9)
            assert x.hops == p.hops + 1


def test_blocks_bound_their_size(spark):
    rng = random.Random(5)
    # A dense cluster holding most vertices, and a sparse spread elsewhere.
    pts = [(i, 0.5 + rng.uniform(0, 0.01), 0.5 + rng.uniform(0, 0.01)) for i in range(300)]
    pts += [(300 + i, rng.uniform(0, 4), rng.uniform(0, 4)) for i in range(100)]
    pts += [(400 + i, 0.5, 0.5) for i in range(100)]  # one point shared by more vertices than a block holds
    blocks = G.node_blocks(spark.createDataFrame(pts, "node long, lon double, lat double"), 40)
    sizes = [r["count"] for r in blocks.groupBy("block").count().collect()]
    assert sum(sizes) == 500 and max(sizes) <= 40


def test_blocks_keep_connected_parts_whole(spark):
    # Nodes of three parts lie between each other; the third is far larger than a block, and node 99 is in none.
    part = lambda i: 0 if i % 10 == 0 else 1 if i % 10 == 1 else 2
    positions = spark.createDataFrame([(i, i * 0.001, 0.0) for i in range(100)], "node long, lon double, lat double")
    parts = spark.createDataFrame([(i, part(i)) for i in range(99)], "node long, part long")
    blocks = {r.node: r.block for r in G.node_blocks(positions, 8, parts).collect()}
    assert len(blocks) == 100
    of = [[blocks[i] for i in range(99) if part(i) == p] for p in range(3)]
    assert len(set(of[0])) == len(set(of[1])) == 1
    assert len(set(of[2])) > 8 and max(map(of[2].count, of[2])) <= 8


def test_limit_and_unknown_root(spark):
    arcs = spark.createDataFrame([(1, 1, 2, 1.0), (2, 2, 3, 1.0), (3, 3, 4, 1.0)],
                                 "edge long, src long, dst long, cost double")
    pos = spark.createDataFrame([(i, float(i), 0.0) for i in range(1, 5)], "node long, lon double, lat double")
    labels = G.search(G.blocked_graph(arcs, pos, 1), spark.createDataFrame([(1,), (42,)], "root long"), limit=2.0)
    got = {(r.root, r.node): (r.dist, r.edge) for r in labels.collect()}
    assert got == {(1, 1): (0.0, -1), (1, 2): (1.0, 1), (1, 3): (2.0, 2)}


def test_search_for_a_neighbour_stays_near(spark):
    n = 2000
    arcs = spark.range(n - 1).selectExpr("id as edge", "id as src", "id + 1 as dst", "1.0D as cost")
    pos = spark.range(n).selectExpr("id as node", "id * 1e-4 as lon", "0.0D as lat")
    pairs = spark.createDataFrame([(5, 6), (5, 8)], "root long, node long")
    labels = G.search(G.blocked_graph(arcs, pos), pairs.select("root"), targets=pairs).collect()
    assert {x.node: x.dist for x in labels} == {5: 0.0, 6: 1.0, 7: 2.0, 8: 3.0}


def test_paths_over_many_blocks_chain_and_sum(spark):
    rng = random.Random(9)
    pos = [(i, i * 0.01, 0.0) for i in range(60)]
    starts = [rng.randrange(57) for _ in range(200)]
    arcs = [(e, a, a + rng.randrange(1, 4), rng.choice([0.0, 0.1, 0.2, 0.3])) for e, a in enumerate(starts)]
    pairs = [(t, rng.randrange(60), rng.randrange(60)) for t in range(12)]
    arcs_df = spark.createDataFrame(arcs, "edge long, src long, dst long, cost double")
    requests = spark.createDataFrame(pairs, "request long, root long, target long")
    graph = G.blocked_graph(arcs_df, spark.createDataFrame(pos, "node long, lon double, lat double"), 20)
    labels = G.search(graph, requests.select("root")).checkpoint()
    rows = {}
    for r in G.trace_paths(labels, requests).orderBy("request", "path_seq").collect():
        rows.setdefault(r.request, []).append(r)
    ends, dist = {a[0]: a for a in arcs}, {(x.root, x.node): x.dist for x in labels.collect()}
    assert set(rows) == {t for t, a, b in pairs if (a, b) in dist}
    for t, a, b in pairs:
        if t in rows:
            path = rows[t]
            assert [r.path_seq for r in path] == list(range(1, len(path) + 1))
            assert (path[0].node, path[-1].node, path[-1].edge) == (a, b, -1)
            assert all(ends[r.edge][1:3] == (r.node, after.node) for r, after in zip(path, path[1:]))
            assert sum(r.cost for r in path) == pytest.approx(dist[a, b])


def test_search_through_many_blocks_keeps_plans_small(spark):
    """A street of 12 nodes in blocks of two; Spark's size estimates mustn't grow with the rounds."""
    positions = spark.createDataFrame([(i, i * 0.001, 0.0) for i in range(12)], "node long, lon double, lat double")
    arcs = spark.createDataFrame([(i, i, i + 1, 1.0) for i in range(11)], "edge long, src long, dst long, cost double")
    labels = G.search(G.blocked_graph(arcs, positions, 2), spark.createDataFrame([(0,)], "root long"))
    assert {r.node: r.dist for r in labels.collect()} == {i: float(i) for i in range(12)}
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 63
