import random
from collections import Counter

import pytest

from netloom.operators.bridges import bridges


def reach(start, edges):
    """Places that ``edges`` link to ``start``."""
    seen, open_ = {start}, [start]
    while open_:
        node = open_.pop()
        for a, b in edges:
            for x, y in ((a, b), (b, a)):
                if x == node and y not in seen:
                    seen.add(y)
                    open_.append(y)
    return seen


def plain(edges, sizes):
    """Bridges by removing each edge in turn."""
    found = {}
    for i, (a, b) in enumerate(edges):
        rest = edges[:i] + edges[i + 1:]
        side = reach(a, rest)
        if b not in side:
            found[i] = min(sum(sizes[n] for n in s) for s in (side, reach(b, rest)))
    return found


def run(spark, edges, sizes, block):
    places = [(n, (n * 37 % 100) / 100, (n * 17 % 90) / 100, size, min(reach(n, edges))) for n, size in sizes.items()]
    rows = bridges(spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(edges)], "id long, src long, dst long"),
                   spark.createDataFrame(places, "node long, lon double, lat double, size long, part long"), block).collect()
    assert max(Counter(r["id"] for r in rows).values(), default=1) == 1
    return {r["id"]: r["cut_off"] for r in rows}


@pytest.mark.parametrize("block, count", [(20_000, 75), (15, 75), (15, 55), (4, 65)])
def test_random_graphs_match_removing_each_edge(spark, block, count):
    pick = random.Random(block + count)
    edges = [(pick.randrange(70), pick.randrange(70)) for _ in range(count)]
    edges += [edges[0], edges[1][::-1]]
    sizes = {n: pick.choice([1, 1, 1, 3]) for n in range(70)}
    assert run(spark, edges, sizes, block) == plain(edges, sizes)


def test_long_street_across_blocks(spark):
    # A street of 40 places with a ring at one end and a side street in the middle.
    edges = [(i, i + 1) if i % 3 else (i + 1, i) for i in range(40)] + [(0, 50), (50, 51), (51, 0), (20, 60)]
    sizes = dict.fromkeys([*range(41), 50, 51, 60], 1)
    found = run(spark, edges, sizes, 7)
    assert found == plain(edges, sizes)
    assert found[43] == 1 and not {40, 41, 42} & set(found)


def test_no_edges(spark):
    assert run(spark, [(3, 3)], {3: 1, 4: 1}, 10) == {}
