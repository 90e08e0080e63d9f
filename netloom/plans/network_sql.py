"""Reference SQL (DuckDB dialect) for the distance-join stages of the pedestrian build.

These state the results by brute force: every segment against every vertex,
every shape point against every vertex.  That is quadratic and only fit for
small test extracts, which is the point: the Spark jobs use a grid join and
must return the same pairs.
"""

from netloom.plans.extract_sql import _PEDESTRIAN, _network_ids

# Lines and vertices of the pedestrian build (endpoints rule), on the integer grid.
_STAGE = _network_ids(_PEDESTRIAN, False) + """,
lines AS (SELECT r.way_id, r.geom FROM resolved r JOIN sel ON sel.id = r.way_id),
verts AS (SELECT v.id, n.lon_e7 AS x, n.lat_e7 AS y FROM vid v JOIN cn n ON n.id = v.id
          WHERE n.lon_e7 IS NOT NULL AND n.lat_e7 IS NOT NULL),
segs AS (SELECT way_id, geom[i].lon_e7 AS sx, geom[i].lat_e7 AS sy,
                geom[i + 1].lon_e7 AS ex, geom[i + 1].lat_e7 AS ey
         FROM (SELECT way_id, geom, unnest(generate_series(1, len(geom) - 1)) AS i FROM lines)),
seg_dist AS (
  SELECT way_id, v.id AS vertex_id,
    CASE WHEN (ex - sx)::DOUBLE * (ex - sx) + (ey - sy)::DOUBLE * (ey - sy) = 0
              OR (v.x - sx)::DOUBLE * (ex - sx) + (v.y - sy)::DOUBLE * (ey - sy) <= 0
           THEN (v.x - sx)::DOUBLE * (v.x - sx) + (v.y - sy)::DOUBLE * (v.y - sy)
         WHEN (v.x - sx)::DOUBLE * (ex - sx) + (v.y - sy)::DOUBLE * (ey - sy)
              >= (ex - sx)::DOUBLE * (ex - sx) + (ey - sy)::DOUBLE * (ey - sy)
           THEN (v.x - ex)::DOUBLE * (v.x - ex) + (v.y - ey)::DOUBLE * (v.y - ey)
         ELSE power((v.x - sx)::DOUBLE * (ey - sy) - (v.y - sy)::DOUBLE * (ex - sx), 2)
              / ((ex - sx)::DOUBLE * (ex - sx) + (ey - sy)::DOUBLE * (ey - sy)) END AS d2
  FROM segs, verts v),
near AS (SELECT way_id, vertex_id, min(d2) AS d2 FROM seg_dist WHERE d2 <= 10000 GROUP BY way_id, vertex_id),
shape AS (SELECT way_id, pos, geom[pos] AS pt
          FROM (SELECT way_id, geom, unnest(generate_series(1, len(geom))) AS pos FROM lines)),
shape_near AS (
  SELECT n.way_id, n.vertex_id,
         arg_min(s.pt, ((s.pt.lon_e7 - v.x)::DOUBLE * (s.pt.lon_e7 - v.x)
                        + (s.pt.lat_e7 - v.y)::DOUBLE * (s.pt.lat_e7 - v.y)) * 1e6 + s.pos) AS pt
  FROM near n JOIN verts v ON v.id = n.vertex_id JOIN shape s ON s.way_id = n.way_id
  WHERE (s.pt.lon_e7 - v.x)::DOUBLE * (s.pt.lon_e7 - v.x) + (s.pt.lat_e7 - v.y)::DOUBLE * (s.pt.lat_e7 - v.y) <= 10000
  GROUP BY n.way_id, n.vertex_id),
snapped AS (
  SELECT n.way_id, n.vertex_id, coalesce(sn.pt.lon_e7, v.x) AS lon_e7, coalesce(sn.pt.lat_e7, v.y) AS lat_e7,
         coalesce(sn.pt.lon_e7, v.x) <> v.x OR coalesce(sn.pt.lat_e7, v.y) <> v.y AS moved
  FROM near n JOIN verts v ON v.id = n.vertex_id
  LEFT JOIN shape_near sn ON sn.way_id = n.way_id AND sn.vertex_id = n.vertex_id)"""

POINTS_NEAR_LINES = f"WITH {_STAGE} SELECT way_id, vertex_id, sqrt(d2) AS dist FROM near"
SNAPPED_POINTS = f"WITH {_STAGE} SELECT way_id, vertex_id, lon_e7, lat_e7, moved FROM snapped"
CUTS_PER_WAY = f"""
WITH {_STAGE},
c AS (SELECT way_id, list_sort(list(DISTINCT {{'lon_e7': lon_e7, 'lat_e7': lat_e7}})) AS cuts
      FROM snapped GROUP BY way_id)
SELECT way_id, cuts, len(cuts)::INTEGER AS n FROM c"""

REFERENCE_SQL = {
    "points_near_lines": POINTS_NEAR_LINES,
    "snapped_points": SNAPPED_POINTS,
    "cuts_per_way": CUTS_PER_WAY,
}
