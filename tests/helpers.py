"""Small hand-built inputs shared by the tests."""

NODE_SCHEMA = "id long, lon_e7 long, lat_e7 long, tags map<string,string>"
WAY_SCHEMA = "id long, node_ids array<long>, tags map<string,string>"

# Node 6 lies 50 units (within the 100-unit tolerance) from node 2; node 99 does not exist.
POINTS = {1: (0, 0), 2: (10000, 0), 3: (20000, 0), 4: (10000, 10000), 5: (10000, -10000), 6: (10000, 50)}


def nodes_df(spark, points=POINTS, tags=None):
    tags = tags or {}
    return spark.createDataFrame([(i, x, y, tags.get(i)) for i, (x, y) in points.items()], NODE_SCHEMA)


def ways_df(spark, lines, tags=None):
    tags = tags or {"highway": "residential"}
    rows = []
    for i, line in enumerate(lines):
        t = tags[i] if isinstance(tags, list) else tags
        rows.append((10 + i, line, t))
    return spark.createDataFrame(rows, WAY_SCHEMA)


def edge_set(edges, src="source_node_id", dst="target_node_id"):
    return {f"{r[src]}>{r[dst]}" for r in edges.collect()}
