import random

import pytest

from netloom.operators.matching import match_edges, match_way

LINE = "array<struct<lon_e7:long,lat_e7:long>>"


@pytest.mark.parametrize("seed", range(40))
def test_random_walks_match_known_places(seed):
    """Ways that run to and fro over a small grid, cut at some of its points wherever they pass them."""
    pick = random.Random(seed)
    walk = [(0, 0)]
    for _ in range(14):
        x, y = walk[-1]
        walk.append(pick.choice([(a, b) for a, b in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)) if 0 <= a < 3 and 0 <= b < 3]))
    # Halfway between two listed points there may be a cut.
    points = [(30 * x, 30 * y) for x, y in walk]
    fine = [points[0]]
    for (ax, ay), (bx, by) in zip(points, points[1:]):
        fine += [((ax + bx) // 2, (ay + by) // 2), (bx, by)]
    inner = {p for p in fine if p not in points and pick.random() < 0.5}
    cuts = {p for p in points if pick.random() < 0.4} | inner | {points[0], points[-1]}
    bounds = [0, *[i for i in range(1, len(fine) - 1) if fine[i] in cuts], len(fine) - 1]
    pieces, spans = {}, []
    for a, b in zip(bounds, bounds[1:]):
        shape = tuple(p for i, p in enumerate(fine[a:b + 1], a) if i % 2 == 0 or i in (a, b))
        spans.append((a, b, pieces.setdefault(shape, len(pieces))))
    wanted = [(i, *pick.sample(range(len(walk)), 2)) for i in range(8)]
    names = {p: 100 + i for i, p in enumerate(dict.fromkeys(walk))}
    asked = [(i, names[walk[a]], names[walk[b]], abs(b - a) * 30 / 1e7) for i, a, b in wanted]
    found = {edge: (own, reason) for edge, own, reason in match_way([names[p] for p in walk], points, [(g, list(s)) for s, g in pieces.items()], asked)}
    for i, source, target, cost in asked:
        places = [(abs(abs(a - b) * 30 / 1e7 - cost) > 1e-12, min(a, b), max(a, b), a > b and source != target)
                  for a in range(len(walk)) for b in range(len(walk))
                  if a != b and names[walk[a]] == source and names[walk[b]] == target]
        if not places:
            assert found[i] == ([], "no_stretch")
            continue
        _, first, last, backward = min(places)
        own = [g for a, b, g in spans if a < 2 * last and b > 2 * first]
        assert found[i] == (list(dict.fromkeys(own[::-1] if backward else own)), None)


def test_edges_and_reasons(spark):
    nodes = spark.createDataFrame([(i, 100 * i, 0) for i in range(1, 6)], "id long, lon_e7 long, lat_e7 long")
    ways = spark.createDataFrame([(10, [1, 2, 3, 4, 99]), (11, [4, 5]), (12, [])], "id long, node_ids array<long>")
    own = spark.createDataFrame([(1, 10, [(100, 0), (200, 0)]), (2, 10, [(200, 0), (300, 0), (400, 0)]), (3, 10, [(200, 0), (300, 0), (400, 0)])],
                                f"gid long, osm_id long, the_geom {LINE}")
    ref_vertices = spark.createDataFrame([(i, i) for i in range(1, 6)], "id long, osm_id long")
    ref_edges = spark.createDataFrame([(1, 10, 3, 1, 2e-5), (2, 10, 2, 3, -1e-5), (3, 10, 1, 7, 1.0), (4, 77, 1, 2, 1.0),
                                       (5, 10, 1, 5, 1.0), (6, 11, 4, 5, 1e-5), (7, 12, 1, 2, 1.0), (8, 10, 2, 2, 0.0)],
                                      "gid long, osm_id long, source long, target long, cost double")
    rows = match_edges(ref_edges, ref_vertices, own, ways, nodes).collect()
    assert len(rows) == 8
    assert {r["gid"]: r["reason"] or r["gids"] for r in rows} == {
        1: [2, 1], 2: [2], 3: "no_vertex", 4: "no_way", 5: "no_stretch", 6: "no_edge", 7: "no_stretch", 8: "no_stretch"}
    assert all(r["gids"] == [] for r in rows if r["reason"])
