"""Network builds on hand-drawn inputs: cutting, snapping and tying pieces to vertices."""

import random

import pytest

from netloom.operators.profiles import PEDESTRIAN, Profile
from netloom.operators.topology import split_lines
from netloom.plans.networks import build_network
from tests.helpers import edge_set, nodes_df, ways_df

CASES = [
    ("tee", [[1, 2, 3], [4, 2]], "endpoints", {"1>2", "2>3", "4>2"}),
    ("cross", [[1, 2, 3], [4, 2, 5]], "endpoints", {"1>3", "4>5"}),
    ("cross_junctions", [[1, 2, 3], [4, 2, 5]], "junctions", {"1>2", "2>3", "4>2", "2>5"}),
    ("bridge_junctions", [[1, 3], [4, 5]], "junctions", {"1>3", "4>5"}),
    ("on_segment", [[1, 3], [4, 2]], "endpoints", {"1>2", "2>3", "4>2"}),
    ("near_miss", [[1, 3], [4, 6]], "endpoints", {"1>3", "4>6"}),
    ("snap", [[1, 2, 3], [4, 6]], "endpoints", {"1>6", "6>3", "4>6"}),
    ("twins", [[1, 2], [6, 4]], "endpoints", {"1>2", "1>6", "2>4", "6>4"}),
    ("ring", [[1, 2, 4, 1]], "endpoints", {"1>1"}),
    ("lollipop", [[1, 2, 3, 4, 2]], "endpoints", {"1>2", "2>2"}),
    ("missing_end", [[1, 2, 99]], "endpoints", set()),
    ("too_short", [[1, 99]], "endpoints", set()),
]


@pytest.mark.parametrize("name,lines,rule,expected", CASES, ids=[c[0] for c in CASES])
def test_hand_cases(spark, name, lines, rule, expected):
    net = build_network(nodes_df(spark), ways_df(spark, lines), PEDESTRIAN, rule)
    assert edge_set(net.edges) == expected


def test_twins_nearest(spark):
    net = build_network(nodes_df(spark), ways_df(spark, [[1, 2], [6, 4]]), PEDESTRIAN, match="nearest")
    assert edge_set(net.edges) == {"1>2", "6>4"}


def test_ids_dense_in_key_order(spark):
    net = build_network(nodes_df(spark), ways_df(spark, [[1, 2, 3], [4, 2, 5], [1, 3]]), PEDESTRIAN, "junctions")
    rows = sorted(net.edges.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.osm_id, r.source_node_id, r.target_node_id) for r in rows]
    # Way order first, then piece order along each way.
    assert keys == [(10, 1, 2), (10, 2, 3), (11, 4, 2), (11, 2, 5), (12, 1, 2), (12, 2, 3)]


def test_piece_geometry_keeps_direction(spark):
    net = build_network(nodes_df(spark), ways_df(spark, [[3, 2, 1], [4, 2]]), PEDESTRIAN)
    pieces = {(r.source_node_id, r.target_node_id): [(p.lon_e7, p.lat_e7) for p in r.geom]
              for r in net.edges.collect()}
    assert pieces[(3, 2)] == [(20000, 0), (10000, 0)]
    assert pieces[(2, 1)] == [(10000, 0), (0, 0)]


def test_inserted_cut_point(spark):
    # Node 2 lies on segment 1-3 without being listed by that way.
    net = build_network(nodes_df(spark), ways_df(spark, [[1, 3], [4, 2]]), PEDESTRIAN)
    pieces = {(r.source_node_id, r.target_node_id): [(p.lon_e7, p.lat_e7) for p in r.geom]
              for r in net.edges.collect()}
    assert pieces[(1, 2)] == [(0, 0), (10000, 0)]
    assert pieces[(2, 3)] == [(10000, 0), (20000, 0)]


def test_partitioning_does_not_change_output(spark):
    lines = [[1, 2, 3], [4, 2, 5], [6, 4], [1, 3]]
    a = build_network(nodes_df(spark), ways_df(spark, lines), PEDESTRIAN, "junctions").edges
    b = build_network(nodes_df(spark).repartition(5), ways_df(spark, lines).repartition(3),
                      PEDESTRIAN, "junctions").edges
    assert sorted(map(tuple, a.drop("tags").collect())) == sorted(map(tuple, b.drop("tags").collect()))


def test_number_rows_matches_sorted_rank(spark):
    import random

    from netloom.operators.topology import number_rows
    rng = random.Random(3)
    rows = list({(rng.randrange(50), rng.randrange(20), rng.randrange(5)) for _ in range(3000)})
    df = spark.createDataFrame(rows, "a long, b int, c long").repartition(7)
    got = number_rows(df, ["a", "b", "c"], partitions=5).collect()
    rank = {r: i + 1 for i, r in enumerate(sorted(rows))}
    assert len(got) == len(rows)
    assert all(rank[(g.a, g.b, g.c)] == g.id for g in got)


def test_network_of_a_written_profile_carries_its_attributes(spark):
    profile = Profile("tracks", lambda t: t["highway"] == "track", {"surface": lambda t: t["surface"]})
    ways = ways_df(spark, [[1, 2, 2, 3], [4, 5]], [{"highway": "track", "surface": "gravel"}, {"highway": "residential"}])
    edges = build_network(nodes_df(spark), ways, profile, attributes=True).edges.collect()
    assert {(e["source_node_id"], e["target_node_id"], e["surface"], len(e["geom"])) for e in edges} == {(1, 3, "gravel", 3)}


def plain_pieces(line, cuts):
    """``line`` cut at each point of ``cuts`` that it passes, segment by segment."""
    pieces, piece = [], [line[0]]
    for i, ((ax, ay), (bx, by)) in enumerate(zip(line, line[1:])):
        on = [c for c in cuts if c not in ((ax, ay), (bx, by)) and (bx - ax) * (c[1] - ay) == (by - ay) * (c[0] - ax)
              and min(ax, bx) <= c[0] <= max(ax, bx) and min(ay, by) <= c[1] <= max(ay, by)]
        on.sort(key=lambda c: abs(c[0] - ax) + abs(c[1] - ay))
        for point in [*on, (bx, by)]:
            piece.append(point)
            if point in cuts and not (point == (bx, by) and i == len(line) - 2):
                pieces.append(piece)
                piece = [point]
    return [*pieces, piece]


@pytest.mark.parametrize("length", [2, 3, 10, 300])
def test_lines_that_cross_themselves_are_cut_at_every_pass(spark, length):
    pick = random.Random(length)
    line = [(0, 0)]
    while len(line) < length:
        x, y = line[-1]
        line.append((x + pick.choice([-4, 2, 4]), y + pick.choice([-2, 0, 4])))
    cuts = {*pick.sample(line, length // 2), *((pick.randint(-9, 60), pick.randint(-9, 60)) for _ in range(200))}
    points = "array<struct<lon_e7:long,lat_e7:long>>"
    rows = split_lines(spark.createDataFrame([(1, line)], f"id long, geom {points}"),
                       spark.createDataFrame([(1, sorted(cuts))], f"way_id long, cuts {points}")).orderBy("piece").collect()
    assert [[tuple(p) for p in r["geom"]] for r in rows] == plain_pieces(line, cuts)
