import random

import pytest

from netloom.operators.strong import strong_components


def plain(nodes, arcs):
    """Least node that each node reaches and that reaches it, by a search from every node."""
    after = {n: [] for n in nodes}
    for a, b in arcs:
        after[a].append(b)
    seen = {}
    for n in nodes:
        seen[n], open_ = {n}, [n]
        while open_:
            for m in after[open_.pop()]:
                if m not in seen[n]:
                    seen[n].add(m)
                    open_.append(m)
    return {n: min(m for m in seen[n] if n in seen[m]) for n in nodes}


def run(spark, nodes, arcs, size):
    places = spark.createDataFrame([(n, (n * 37 % 100) / 100, (n * 17 % 90) / 100) for n in nodes], "node long, lon double, lat double")
    rows = strong_components(spark.createDataFrame(arcs, "src long, dst long"), places, size).collect()
    assert len(rows) == len(nodes)
    return {r["node"]: r["root"] for r in rows}


@pytest.mark.parametrize("size, n_arcs", [(20_000, 90), (12, 90), (12, 60)])
def test_random_graphs_match_plain_search(spark, size, n_arcs):
    pick = random.Random(n_arcs + size)
    nodes = list(range(70))
    arcs = [(pick.choice(nodes), pick.choice(nodes)) for _ in range(n_arcs)]
    arcs += arcs[:5]
    assert run(spark, nodes, arcs, size) == plain(nodes, arcs)


def test_ring_that_no_block_shrinks(spark):
    # Every block holds one node, so only marking settles the ring and the way out of it.
    ring = [(i, (i + 1) % 6) for i in range(6)] + [(3, 7), (7, 8)]
    assert run(spark, range(10), ring, 1) == {**dict.fromkeys(range(6), 0), 7: 7, 8: 8, 6: 6, 9: 9}


def test_no_arcs(spark):
    assert run(spark, [4, 5], [(4, 4)], 10) == {4: 4, 5: 5}
