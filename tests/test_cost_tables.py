import random

import pytest

from netloom.operators import graph as G
from netloom.operators.cost_tables import border_costs, cost_table
from tests.test_graph import _dijkstra


@pytest.mark.parametrize("size", [8, 1000])
def test_costs_match_dijkstra_over_many_blocks(spark, size):
    pick = random.Random(size)
    n = 90
    places = [(i, pick.random(), pick.random()) for i in range(n)]
    arcs = [(e, pick.randrange(n), pick.randrange(n), round(pick.random(), 3)) for e in range(230)]
    positions = spark.createDataFrame(places, "node long, lon double, lat double")
    graph = G.blocked_graph(spark.createDataFrame(arcs, "edge long, src long, dst long, cost double"), positions, size)
    starts, ends = [pick.randrange(n) for _ in range(25)] + [999], [pick.randrange(n) for _ in range(25)] + [None]
    found = cost_table(graph, border_costs(graph), positions, spark.createDataFrame([(s,) for s in starts], "node long"),
                       spark.createDataFrame([(e,) for e in ends], "node long")).collect()
    after = {}
    for _, a, b, c in arcs:
        after.setdefault(a, []).append((c, b))
    want = {(s, e): d for s in set(starts) if s < n for e, d in _dijkstra(after, s).items() if e in ends and e != s}
    assert {(r.from_node, r.to_node): pytest.approx(r.cost) for r in found} == want
    assert len(found) == len(want)
