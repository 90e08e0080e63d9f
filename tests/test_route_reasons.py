"""Laws that tie the route jobs of one extract together."""

from netloom.plans import graph_jobs, route_jobs


def test_parts_times_and_reasons_agree(spark, small):
    pairs = {r.trial: (r.from_node, r.to_node) for r in spark.read.parquet(f"{small}/route_pairs.parquet").collect()}
    parts = {r.id: (r.component, r.strong_component) for r in graph_jobs.road_components(spark, small).collect()}
    vertices = {r.id for r in graph_jobs.stored_network(spark, small, "road")[0].collect()}
    assert set(parts) == vertices
    timed = {r.trial: r.agg_cost for r in route_jobs.timed_shortest_paths(spark, small).collect()}
    planar = {r.trial for r in route_jobs.shortest_paths(spark, small).collect()}
    table = {(r.from_node, r.to_node): r.agg_cost for r in route_jobs.travel_time_table(spark, small).collect()}
    reasons = {r.trial: (r.reason, r.wrong_way) for r in route_jobs.route_failures(spark, small).collect()}
    assert set(reasons) == set(pairs) and timed
    for trial, (a, b) in pairs.items():
        on_road = a in parts and b in parts and a != b
        assert (trial in planar) == (on_road and parts[a][0] == parts[b][0])
        reason, wrong_way = reasons[trial]
        assert (reason is None) == (trial in timed)
        if trial in timed:
            assert wrong_way == 0 and abs(table[a, b] - timed[trial]) <= 1e-6 * timed[trial]
        elif trial in planar:
            assert reason == "closed_direction" and wrong_way >= 1 and parts[a][1] != parts[b][1]
        else:
            assert wrong_way is None
            assert reason == ("no_end" if b is None else "separate" if on_road else "same_node" if a == b and a in parts else reason)
            assert on_road or reason in ("no_end", "unknown_node", "off_road", "same_node")
