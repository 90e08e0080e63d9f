import random

import pytest

from netloom.operators.streams import edge_orders

EDGE = ("id long, osm_id long, source_node_id long, target_node_id long, geom array<struct<lon_e7:long,lat_e7:long>>")


def run(spark, flow, size=20_000, pieces=None):
    """Orders by edge number; ``pieces`` says which edges are the same piece of a way."""
    nodes = sorted({n for edge in flow for n in edge})
    vertices = spark.createDataFrame([(n, (n * 37 % 100) / 100, (n * 17 % 90) / 100) for n in nodes], "id long, lon double, lat double")
    pieces = pieces or range(len(flow))
    edges = spark.createDataFrame([(i, p, a, b, [(p, 0), (p, 1)]) for i, ((a, b), p) in enumerate(zip(flow, pieces))], EDGE)
    rows = edge_orders(vertices, edges, size).collect()
    assert len(rows) == len(flow)
    return [r["stream_order"] for r in sorted(rows, key=lambda r: r["id"])]


def plain(flow):
    """The same for a flow in which water runs to higher numbers only."""
    passed = {}
    for n in sorted({n for edge in flow for n in edge}):
        brought = {passed[a] for a, b in flow if b == n and a != n}
        top = max((order for order, _ in brought), default=0)
        origins = {origin for order, origin in brought if order == top}
        passed[n] = (top, *origins) if len(origins) == 1 else (top + 1, n)
    return [passed[a][0] for a, _ in flow]


def test_meetings_braids_and_rings(spark):
    rivers = [(1, 3), (2, 3), (3, 4),              # two springs meet
              (4, 5), (4, 6), (5, 7), (6, 7), (7, 8),  # arms that part and meet again
              (9, 8), (8, 10),                     # a brook joins
              (21, 22), (22, 23), (23, 22), (24, 23), (23, 25)]  # two springs run into a ring
    assert run(spark, rivers) == [1, 1, 2, 2, 2, 2, 2, 2, 1, 2, 1, 2, 2, 1, 2]


def test_edges_of_one_piece_bring_their_water_once(spark):
    # The first piece is tied to both 1 and 2, which stand at the same point.
    assert run(spark, [(1, 3), (2, 3), (3, 4)], pieces=[7, 7, 8]) == [1, 1, 1]


@pytest.mark.parametrize("size, edges", [(20_000, 130), (9, 130), (3, 75)])
def test_random_flows_match_plain_search(spark, size, edges):
    pick = random.Random(edges + size)
    flow = [tuple(sorted(pick.sample(range(70), 2))) for _ in range(edges)]
    assert run(spark, flow, size) == plain(flow)
