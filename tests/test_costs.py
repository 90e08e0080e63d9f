"""Lengths, geodesic lengths and travel times of road edges."""

import pytest
from pyspark.sql import functions as F

from netloom.functions.geometry import geodesic_length, planar_length
from netloom.plans.networks import build_routing_network
from tests.helpers import nodes_df, ways_df


def _line(spark, pts):
    return spark.createDataFrame([([{"lon_e7": x, "lat_e7": y} for x, y in pts],)],
                                 "g array<struct<lon_e7:long,lat_e7:long>>")


@pytest.mark.parametrize("pts,metres", [
    ([(0, 0), (0, 10000)], 110.574276),
    ([(15000000, 425000000), (15010000, 425000000)], 82.199012),
    ([(15000000, 425000000), (15000000, 425010000)], 111.083011),
    ([(0, 0), (10000000, 0)], 111319.490793),
])
def test_geodesic_length(spark, pts, metres):
    got = _line(spark, pts).select(geodesic_length(F.col("g"))).first()[0]
    assert got == pytest.approx(metres, rel=1e-6)


def test_planar_length_sums_segments(spark):
    got = _line(spark, [(0, 0), (30000, 40000), (30000, 0)]).select(planar_length(F.col("g"))).first()[0]
    assert got == pytest.approx(0.005 + 0.004)


@pytest.mark.parametrize("extra,one_way,fwd,bwd,cost_s,reverse_cost_s", [
    ({}, 0, 50, 50, 8.015003, 8.015003),
    ({"oneway": "YES"}, 1, 50, 50, 8.015003, -8.015003),
    ({"oneway": "no"}, 2, 50, 50, 8.015003, 8.015003),
    ({"oneway": "-1"}, 0, 50, 50, 8.015003, 8.015003),
    ({"maxspeed": "49.5", "maxspeed:forward": "70"}, 0, 50, 50, 8.015003, 8.015003),
    ({"maxspeed:forward": "70", "maxspeed:backward": "40"}, 0, 70, 40, 10.018754, 10.018754),
    ({"maxspeed:forward": "70", "maxspeed:backward": "40", "oneway": "reversed"}, -1, 70, 40, -5.725002, 10.018754),
    ({"maxspeed": "30 mph"}, 0, -9999, -9999, -0.040079, -0.040079),
    ({"maxspeed": "30 mph", "oneway": "yes"}, 1, -9999, -9999, -0.040079, 0.040079),
    ({"maxspeed": "0"}, 0, 0, 0, None, None),
])
def test_routing_layout_costs(spark, extra, one_way, fwd, bwd, cost_s, reverse_cost_s):
    ways = ways_df(spark, [[1, 2]], {"highway": "residential", **extra})
    e = build_routing_network(nodes_df(spark), ways).edges.first()
    assert (e.one_way, e.maxspeed_forward, e.maxspeed_backward, e.tag_id) == (one_way, fwd, bwd, 110)
    assert e.length == pytest.approx(0.001)
    assert e.length_m == pytest.approx(111.319491, rel=1e-6)
    for got, exp in ((e.cost_s, cost_s), (e.reverse_cost_s, reverse_cost_s)):
        assert (got is None and exp is None) or got == pytest.approx(exp, abs=1e-6)
    assert (e.source_osm, e.target_osm, e.cost, e.reverse_cost, e.rule, e.priority) == \
        (e.source, e.target, e.length, e.length, None, 0)
    assert (e.x1, e.y1, e.x2, e.y2) == (0.0, 0.0, 0.001, 0.0)


def test_named_operators(spark):
    from netloom.operators import costs as C
    from netloom.operators.lines import with_endpoints, with_interior_nodes
    from netloom.operators.profiles import classify_ways, with_maxspeed, with_oneway

    ways = spark.createDataFrame(
        [(1, [5, 6, 7, 8], {"highway": "service", "oneway": "-1", "maxspeed:backward": "30"})],
        "id long, node_ids array<long>, tags map<string,string>")
    w = with_interior_nodes(with_endpoints(with_maxspeed(with_oneway(classify_ways(ways))))).first()
    assert (w.tag_id, w.one_way, w.oneway, w.maxspeed_forward, w.maxspeed_backward) == (112, 0, "UNKNOWN", 50, 30)
    assert (w.original_source_node_id, w.original_target_node_id) == (5, 8)
    assert (w.internal_node_ids, w.internal_node_ids_text) == ([6, 7], "6,7")
    edges = _line(spark, [(0, 0), (10000, 0)]).withColumnRenamed("g", "geom").withColumns(
        {"one_way": F.lit(1), "maxspeed_forward": F.lit(70), "maxspeed_backward": F.lit(40)})
    e = C.with_end_coordinates(C.with_travel_time(C.with_length_m(C.with_length(edges)), directional=True)).first()
    assert e.length == pytest.approx(0.001) and e.length_m == pytest.approx(111.319491, rel=1e-6)
    assert e.cost_s == pytest.approx(5.725002, abs=1e-6) and e.reverse_cost_s == pytest.approx(-10.018754, abs=1e-6)
    assert (e.x1, e.y1, e.x2, e.y2) == (0.0, 0.0, 0.001, 0.0)


def test_geodesic_length_of_long_segments(spark):
    # Vincenty's inverse formula, from latitude 45 N: 0.3 and 1 degree north-east.
    for d, metres in ((3_000_000, 40_843.256959), (10_000_000, 135_869.091247)):
        got = _line(spark, [(0, 450_000_000), (d, 450_000_000 + d)]).select(geodesic_length(F.col("g"))).first()[0]
        assert abs(got / metres - 1) < 1e-7
