"""Reference SQL (DuckDB dialect) for the extract, profile and vertex jobs.

Each constant states, over the raw tables registered as views (``nodes``,
``ways``, ``route_pairs``, ``ref_vertices``), what the job of the same name
returns.  Tests run both and compare; the SQL is a specification, not the
implementation, so it favours plainness over speed.
"""

# Current versions of nodes and ways: the highest version per id.
_CURRENT = """
cn AS (SELECT id, version, ts, changeset, uid, "user", lon_e7, lat_e7, tags FROM (
         SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM nodes) WHERE rn = 1),
cw AS (SELECT id, version, ts, changeset, uid, "user", node_ids, tags FROM (
         SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM ways) WHERE rn = 1)"""

# Resolved lines of every current way: placed points in listed order,
# consecutive repeats merged.
_LINES = _CURRENT + """,
refs AS (SELECT id AS way_id, unnest(node_ids) AS node_id,
                unnest(generate_series(1, len(node_ids))) AS pos FROM cw),
pts AS (SELECT r.way_id, r.pos, {'lon_e7': n.lon_e7, 'lat_e7': n.lat_e7} AS pt
        FROM refs r JOIN cn n ON n.id = r.node_id
        WHERE n.lon_e7 IS NOT NULL AND n.lat_e7 IS NOT NULL),
lagged AS (SELECT *, lag(pt) OVER (PARTITION BY way_id ORDER BY pos) AS prev FROM pts),
resolved AS (SELECT way_id, list(pt ORDER BY pos) AS geom FROM lagged
             WHERE prev IS NULL OR prev <> pt GROUP BY way_id)"""

CURRENT_NODES = f"WITH {_CURRENT} SELECT * FROM cn"
CURRENT_WAYS = f"WITH {_CURRENT} SELECT * FROM cw"

NODE_KEY_VIOLATIONS = """
SELECT id, count(*) AS rows FROM nodes GROUP BY id HAVING id IS NULL OR count(*) > 1"""
WAY_KEY_VIOLATIONS = """
SELECT id, count(*) AS rows FROM ways GROUP BY id HAVING id IS NULL OR count(*) > 1"""

MISSING_NODE_REFS = f"""
WITH {_CURRENT},
refs AS (SELECT id AS way_id, unnest(node_ids) AS node_id FROM cw)
SELECT way_id, node_id, count(*) AS refs FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM cn WHERE cn.id = r.node_id
                  AND cn.lon_e7 IS NOT NULL AND cn.lat_e7 IS NOT NULL)
GROUP BY way_id, node_id"""

ASSEMBLED_LINES = f"""
WITH {_LINES}
SELECT way_id AS id, geom, len(geom)::INTEGER AS points FROM resolved WHERE len(geom) >= 2"""

UNUSABLE_WAYS = f"""
WITH {_LINES}
SELECT cw.id AS way_id, len(cw.node_ids)::INTEGER AS listed,
       coalesce(len(r.geom), 0)::INTEGER AS points
FROM cw LEFT JOIN resolved r ON r.way_id = cw.id
WHERE coalesce(len(r.geom), 0) < 2"""

WAY_ENDPOINTS = f"""
WITH {_CURRENT} SELECT id, node_ids[1] AS first_node, node_ids[-1] AS last_node FROM cw"""

INTERIOR_NODES = f"""
WITH {_CURRENT},
i AS (SELECT id, list_slice(node_ids, 2, len(node_ids) - 1) AS interior FROM cw)
SELECT id, interior, array_to_string(interior, ',') AS interior_text FROM i"""

TAGGED_NODES = f"WITH {_CURRENT} SELECT id, tags FROM cn WHERE cardinality(tags) > 0"
JUNCTION_TAGS = f"WITH {_CURRENT} SELECT id, tags['junction'] AS junction FROM cn WHERE cardinality(tags) > 0"

NODE_POINTS = f"""
WITH {_CURRENT}
SELECT id, lon_e7 / 1e7 AS lon, lat_e7 / 1e7 AS lat,
       CASE WHEN lon_e7 IS NOT NULL AND lat_e7 IS NOT NULL
            THEN {{'lon_e7': lon_e7, 'lat_e7': lat_e7}} END AS pt
FROM cn"""

# Tag predicates of the profiles.
_NOT_AREA = "(tags['area'] IS NULL OR tags['area'] <> 'yes')"
_PEDESTRIAN = ("tags['highway'] IN ('residential', 'service', 'road', 'footway', 'path', 'pedestrian', "
               "'sidewalk', 'crossing', 'steps', 'track', 'living_street', 'bridleway') AND " + _NOT_AREA)
_WATERWAY = "tags['waterway'] IS NOT NULL AND " + _NOT_AREA
_POWER = "tags['power'] IN ('line', 'minor_line', 'cable') AND " + _NOT_AREA
_HIGHWAY_CODES = """MAP {'road': 100, 'motorway': 101, 'motorway_link': 102, 'motorway_junction': 103,
 'trunk': 104, 'trunk_link': 105, 'primary': 106, 'primary_link': 107, 'secondary': 108,
 'tertiary': 109, 'residential': 110, 'living_street': 111, 'service': 112, 'track': 113,
 'pedestrian': 114, 'services': 115, 'bus_guideway': 116, 'path': 117, 'cycleway': 118,
 'footway': 119, 'bridleway': 120, 'byway': 121, 'steps': 122, 'unclassified': 123,
 'secondary_link': 124, 'tertiary_link': 125}"""
_CYCLEWAY_CODES = "MAP {'lane': 201, 'track': 202, 'opposite_lane': 203, 'opposite': 204}"
_TRACK_CODES = "MAP {'grade1': 301, 'grade2': 302, 'grade3': 303, 'grade4': 304, 'grade5': 305}"
_ROAD = (f"(({_HIGHWAY_CODES})[tags['highway']] IS NOT NULL OR ({_CYCLEWAY_CODES})[tags['cycleway']] IS NOT NULL"
         f" OR tags['tracktype'] IN ('lane', 'track', 'opposite_lane', 'opposite'))")
_ROAD_GRADES = (f"(({_HIGHWAY_CODES})[tags['highway']] IS NOT NULL OR ({_CYCLEWAY_CODES})[tags['cycleway']] IS NOT NULL"
                f" OR ({_TRACK_CODES})[tags['tracktype']] IS NOT NULL)")
_TAG_ID = f"coalesce(({_HIGHWAY_CODES})[tags['highway']], ({_CYCLEWAY_CODES})[tags['cycleway']])::INTEGER"

PEDESTRIAN_WAYS = f"WITH {_CURRENT} SELECT id FROM cw WHERE {_PEDESTRIAN}"
WATERWAY_WAYS = f"WITH {_CURRENT} SELECT id FROM cw WHERE {_WATERWAY}"
POWER_WAYS = f"WITH {_CURRENT} SELECT id FROM cw WHERE {_POWER}"
ROAD_WAYS = f"WITH {_CURRENT} SELECT id FROM cw WHERE {_ROAD}"
ROAD_WAYS_TRACK_GRADES = f"""
WITH {_CURRENT}
SELECT id, coalesce(({_HIGHWAY_CODES})[tags['highway']], ({_CYCLEWAY_CODES})[tags['cycleway']],
                    ({_TRACK_CODES})[tags['tracktype']])::INTEGER AS tag_id
FROM cw WHERE {_ROAD_GRADES}"""
ROAD_CLASS_CODES = f"WITH {_CURRENT} SELECT id, {_TAG_ID} AS tag_id FROM cw WHERE {_ROAD}"

ONEWAY_CODES = f"""
WITH {_CURRENT}
SELECT id,
  (CASE lower(tags['oneway']) WHEN 'yes' THEN 1 WHEN 'no' THEN 2 WHEN 'reversed' THEN -1 ELSE 0 END)::INTEGER AS one_way,
  CASE lower(tags['oneway']) WHEN 'yes' THEN 'YES' WHEN 'no' THEN 'NO' WHEN 'reversed' THEN 'REVERSED'
       ELSE 'UNKNOWN' END AS oneway
FROM cw WHERE {_ROAD}"""


def _parse(x: str) -> str:
    num = (f"floor(try_cast(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) + 0.5)")
    ok = f"regexp_full_match({x}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')"
    return (f"(CASE WHEN {ok} AND {num} BETWEEN -2147483648 AND 2147483647 "
            f"THEN {num}::INTEGER ELSE -9999 END)")


MAXSPEEDS = f"""
WITH {_CURRENT}
SELECT id,
  CASE WHEN tags['maxspeed'] IS NOT NULL THEN {_parse("tags['maxspeed']")}
       WHEN tags['maxspeed:forward'] IS NOT NULL THEN {_parse("tags['maxspeed:forward']")}
       ELSE 50 END::INTEGER AS maxspeed_forward,
  CASE WHEN tags['maxspeed'] IS NOT NULL THEN {_parse("tags['maxspeed']")}
       WHEN tags['maxspeed:backward'] IS NOT NULL THEN {_parse("tags['maxspeed:backward']")}
       ELSE 50 END::INTEGER AS maxspeed_backward
FROM cw WHERE {_ROAD}"""

CUSTOM_PROFILE_WAYS = f"""
WITH {_CURRENT}
SELECT id, tags['surface'] AS surface FROM cw
WHERE (tags['highway'] IN ('cycleway', 'path', 'track') OR tags['cycleway'] IN ('lane', 'track'))
  AND {_NOT_AREA}"""


def _network_ids(predicate: str, junctions: bool) -> str:
    """CTEs ``sel`` (assembled selected ways) and ``vid`` (vertex ids)."""
    shared = """
UNION
SELECT id FROM (SELECT unnest(list_slice(node_ids, 2, len(node_ids) - 1)) AS id FROM sel)
GROUP BY id HAVING count(*) > 1""" if junctions else ""
    return f"""{_LINES},
sel AS (SELECT cw.* FROM cw JOIN resolved r ON r.way_id = cw.id
        WHERE len(r.geom) >= 2 AND {predicate}),
vid AS (SELECT node_ids[1] AS id FROM sel UNION SELECT node_ids[-1] FROM sel{shared})"""


ENDPOINT_IDS = f"WITH {_network_ids(_PEDESTRIAN, False)} SELECT id FROM vid"
JUNCTION_IDS = f"WITH {_network_ids(_ROAD, True)} SELECT id FROM vid"
SHARED_INTERIOR_IDS = f"""
WITH {_network_ids(_ROAD, False)}
SELECT id, count(*) AS occurrences
FROM (SELECT unnest(list_slice(node_ids, 2, len(node_ids) - 1)) AS id FROM sel)
GROUP BY id HAVING count(*) > 1"""

VERTEX_TABLE = f"""
WITH {_network_ids(_PEDESTRIAN, False)}
SELECT v.id, n.lon_e7 / 1e7 AS lon, n.lat_e7 / 1e7 AS lat,
       CASE WHEN cardinality(n.tags) > 0 THEN n.tags END AS tags
FROM vid v LEFT JOIN (SELECT * FROM cn WHERE lon_e7 IS NOT NULL AND lat_e7 IS NOT NULL) n ON n.id = v.id"""


def _vertices(predicate: str, junctions: bool) -> str:
    return f"""
WITH {_network_ids(predicate, junctions)}
SELECT v.id, n.lon_e7 / 1e7 AS lon, n.lat_e7 / 1e7 AS lat,
       CASE WHEN cardinality(n.tags) > 0 THEN n.tags END AS tags
FROM vid v JOIN cn n ON n.id = v.id WHERE n.lon_e7 IS NOT NULL AND n.lat_e7 IS NOT NULL"""


PEDESTRIAN_VERTICES = _vertices(_PEDESTRIAN, False)
WATERWAY_VERTICES = _vertices(_WATERWAY, False)
POWER_VERTICES = _vertices(_POWER, False)

ROAD_VERTICES = f"""
WITH {_network_ids(_ROAD, True)}
SELECT v.id, v.id AS osm_id, n.lon_e7 / 1e7 AS lon, n.lat_e7 / 1e7 AS lat,
       NULL::INTEGER AS eout, NULL::INTEGER AS cnt, NULL::INTEGER AS chk, NULL::INTEGER AS ein,
       {{'lon_e7': n.lon_e7, 'lat_e7': n.lat_e7}} AS the_geom
FROM vid v JOIN cn n ON n.id = v.id WHERE n.lon_e7 IS NOT NULL AND n.lat_e7 IS NOT NULL"""

TRANSLATED_PAIRS = """
WITH ids AS (SELECT osm_id, min(id) AS ref FROM ref_vertices GROUP BY osm_id)
SELECT p.trial, p.from_node, p.to_node, f.ref AS ref_from, t.ref AS ref_to
FROM route_pairs p LEFT JOIN ids f ON f.osm_id = p.from_node LEFT JOIN ids t ON t.osm_id = p.to_node"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "current_nodes": CURRENT_NODES, "current_ways": CURRENT_WAYS,
    "node_key_violations": NODE_KEY_VIOLATIONS, "way_key_violations": WAY_KEY_VIOLATIONS,
    "missing_node_refs": MISSING_NODE_REFS, "assembled_lines": ASSEMBLED_LINES,
    "unusable_ways": UNUSABLE_WAYS, "way_endpoints": WAY_ENDPOINTS, "interior_nodes": INTERIOR_NODES,
    "tagged_nodes": TAGGED_NODES, "junction_tags": JUNCTION_TAGS, "node_points": NODE_POINTS,
    "pedestrian_ways": PEDESTRIAN_WAYS, "waterway_ways": WATERWAY_WAYS, "power_ways": POWER_WAYS,
    "road_ways": ROAD_WAYS, "road_ways_track_grades": ROAD_WAYS_TRACK_GRADES,
    "road_class_codes": ROAD_CLASS_CODES, "oneway_codes": ONEWAY_CODES, "maxspeeds": MAXSPEEDS,
    "custom_profile_ways": CUSTOM_PROFILE_WAYS, "endpoint_ids": ENDPOINT_IDS,
    "junction_ids": JUNCTION_IDS, "shared_interior_ids": SHARED_INTERIOR_IDS,
    "vertex_table": VERTEX_TABLE, "pedestrian_vertices": PEDESTRIAN_VERTICES,
    "waterway_vertices": WATERWAY_VERTICES, "power_vertices": POWER_VERTICES,
    "road_vertices": ROAD_VERTICES, "translated_pairs": TRANSLATED_PAIRS,
}
