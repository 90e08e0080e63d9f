"""Cutting lines into edges at network vertices.

The distance join between vertices and lines is written as a grid equi-join:
every segment is covered by the square cells its span touches (a long segment
is walked in cell-sized spans, so the number of cells grows with its length,
not its bounding box), every vertex is copied into the cells its tolerance box
touches, and the exact point-to-segment distance filters the candidates.  The
join key is the cell, so Spark shuffles both sides by cell and AQE can split a
dense cell; no nested-loop or Cartesian join appears in the plan.

Coordinates are the extract's integer grid; ``tol`` and ``cell`` are in the
same 1e-7 degree units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from netloom.functions.geometry import grid_cell, point_segment_sq_distance, squared_distance
from netloom.session import checkpointed, shuffle_partitions

#: Snapping tolerance: 100 units of 1e-7 degree (0.00001 degree, about 1.1 m).
DEFAULT_TOL = 100
#: Grid cell size of the distance joins: 0.002 degree.
DEFAULT_CELL = 20_000
#: Once around the earth.
WORLD = 3_600_000_000


def segments(lines: DataFrame, id_col: str = "id") -> DataFrame:
    """``(way_id, seg, ax, ay, bx, by)``: one row per segment, seg from 0."""
    geom = F.col("geom")
    segs = F.transform(F.sequence(F.lit(0), F.size(geom) - 2),
                       lambda i: F.struct(i.alias("seg"), geom[i].alias("a"), geom[i + 1].alias("b")))
    return (lines.filter(F.size(geom) >= 2)
            .select(F.col(id_col).alias("way_id"), F.explode(segs).alias("s"))
            .select("way_id", F.col("s.seg").alias("seg"),
                    F.col("s.a.lon_e7").alias("ax"), F.col("s.a.lat_e7").alias("ay"),
                    F.col("s.b.lon_e7").alias("bx"), F.col("s.b.lat_e7").alias("by")))


def _segment_cells(ax: Column, ay: Column, bx: Column, by: Column, cell: int) -> Column:
    """Distinct ``struct(cx, cy)`` of the cells a segment passes through.

    The segment is walked in ``k`` spans no longer than one cell; each span's
    bounding box (widened by one unit against rounding) touches at most 2 x 2
    cells.
    """
    dx = (bx - ax).cast("double")
    dy = (by - ay).cast("double")
    span = F.greatest(F.abs(dx), F.abs(dy))
    k = F.greatest(F.lit(1), F.ceil(span / F.lit(float(cell)))).cast("int")
    c = float(cell)

    def span_cells(s):
        x0 = ax + dx * s / k
        x1 = ax + dx * (s + 1) / k
        y0 = ay + dy * s / k
        y1 = ay + dy * (s + 1) / k
        cx0 = F.floor((F.least(x0, x1) - 1) / c)
        cx1 = F.floor((F.greatest(x0, x1) + 1) / c)
        cy0 = F.floor((F.least(y0, y1) - 1) / c)
        cy1 = F.floor((F.greatest(y0, y1) + 1) / c)
        return F.flatten(F.transform(
            F.sequence(cx0, cx1),
            lambda cx: F.transform(F.sequence(cy0, cy1),
                                   lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), k - 1), span_cells)))


def vertex_cells(vertices: DataFrame, tol: int, cell: int) -> DataFrame:
    """``(vertex_id, vx, vy, cx, cy)``: each vertex once per cell its tolerance box touches."""
    x, y = F.col("lon_e7"), F.col("lat_e7")
    return (vertices.select(F.col("id").alias("vertex_id"), x.alias("vx"), y.alias("vy"),
                            F.explode(F.sequence(grid_cell(x - tol, cell), grid_cell(x + tol, cell))).alias("cx"),
                            F.sequence(grid_cell(y - tol, cell), grid_cell(y + tol, cell)).alias("_cys"))
            .select("vertex_id", "vx", "vy", "cx", F.explode("_cys").alias("cy")))


def near_pairs(vertices: DataFrame, lines: DataFrame, tol: int = DEFAULT_TOL,
               cell: int = DEFAULT_CELL, id_col: str = "id") -> DataFrame:
    """Every (line, vertex) pair within ``tol``, with what snapping needs.

    Returns ``(way_id, vertex_id, vx, vy, d2, shape)`` where ``d2`` is the
    squared distance from the vertex to the line and ``shape`` the nearest shape
    point of the line within ``tol`` as ``struct(d2, pos, lon_e7, lat_e7)``
    (earliest position on ties), or null.  Shape points within ``tol`` always
    end a matching segment, so the segment rows already carry them.
    """
    tol2 = float(tol) * float(tol)
    segs = segments(lines, id_col)
    seg_cells = segs.select("*", F.explode(_segment_cells(
        F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), cell)).alias("c")) \
        .select("way_id", "seg", "ax", "ay", "bx", "by",
                F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))
    cand = seg_cells.join(vertex_cells(vertices, tol, cell), ["cx", "cy"])
    d2 = point_segment_sq_distance(F.col("vx"), F.col("vy"), F.col("ax"), F.col("ay"),
                                   F.col("bx"), F.col("by"))
    cand = cand.withColumn("d2", d2).filter(F.col("d2") <= tol2)
    ends = F.array(
        F.struct(squared_distance(F.col("vx"), F.col("vy"), F.col("ax"), F.col("ay")).alias("d2"),
                 F.col("seg").alias("pos"), F.col("ax").alias("lon_e7"), F.col("ay").alias("lat_e7")),
        F.struct(squared_distance(F.col("vx"), F.col("vy"), F.col("bx"), F.col("by")).alias("d2"),
                 (F.col("seg") + 1).alias("pos"), F.col("bx").alias("lon_e7"), F.col("by").alias("lat_e7")))
    shape = F.array_min(F.filter(ends, lambda e: e["d2"] <= tol2))
    return (cand.groupBy("way_id", "vertex_id")
            .agg(F.min("vx").alias("vx"), F.min("vy").alias("vy"),
                 F.min("d2").alias("d2"), F.min(shape).alias("shape")))


def points_near_lines(near: DataFrame) -> DataFrame:
    """``(way_id, vertex_id, dist)`` from ``near_pairs``."""
    return near.select("way_id", "vertex_id", F.sqrt("d2").alias("dist"))


def snapped_points(near: DataFrame) -> DataFrame:
    """``(way_id, vertex_id, lon_e7, lat_e7, moved)``: each vertex moved onto the
    nearest shape point within tolerance, else left in place."""
    lon = F.coalesce(F.col("shape.lon_e7"), F.col("vx"))
    lat = F.coalesce(F.col("shape.lat_e7"), F.col("vy"))
    return near.select("way_id", "vertex_id", lon.alias("lon_e7"), lat.alias("lat_e7"),
                       ((lon != F.col("vx")) | (lat != F.col("vy"))).alias("moved"))


def cuts_per_way(snapped: DataFrame) -> DataFrame:
    """``(way_id, cuts, n)``: distinct snapped points per line, sorted by lon then lat."""
    pts = F.struct(F.col("lon_e7"), F.col("lat_e7"))
    return (snapped.groupBy("way_id").agg(F.array_sort(F.collect_set(pts)).alias("cuts"))
            .select("way_id", "cuts", F.size("cuts").alias("n")))


def _inside(a: Column, b: Column, c: Column) -> Column:
    """c lies strictly inside segment [a, b]: exact integer collinearity.

    The bounding-box test gates the products, which then stay below 2^63 for
    any valid coordinates.
    """
    ax, ay, bx, by = a["lon_e7"], a["lat_e7"], b["lon_e7"], b["lat_e7"]
    cx, cy = c["lon_e7"], c["lat_e7"]
    boxed = ((c != a) & (c != b)
             & cx.between(F.least(ax, bx), F.greatest(ax, bx))
             & cy.between(F.least(ay, by), F.greatest(ay, by)))
    return F.when(boxed, (bx - ax) * (cy - ay) == (by - ay) * (cx - ax)).otherwise(F.lit(False))


def _stretches(geom: Column, cuts: Column) -> Column:
    """``struct(first, last, cuts)`` for runs of segments of ``geom``, with the cut points in the box around each.

    A line of n segments has about sqrt(n) runs, so a segment is compared with the
    few cuts around it and not with those of the whole line.
    """
    segs = F.size(geom) - 1
    run = F.ceil(F.sqrt(segs)).cast("int")

    def boxed(first):
        last = F.least(first + run, segs)
        points = F.slice(geom, first + 1, last - first + 1)
        sides = [side(F.transform(points, lambda p: p[c])).alias(f"{name}_{c}")
                 for c in ("lon_e7", "lat_e7") for name, side in (("min", F.array_min), ("max", F.array_max))]
        return F.struct(first.alias("first"), last.alias("last"), *sides)

    def with_cuts(box):
        inside = lambda c: (c["lon_e7"].between(box["min_lon_e7"], box["max_lon_e7"])
                            & c["lat_e7"].between(box["min_lat_e7"], box["max_lat_e7"]))
        return F.struct(box["first"].alias("first"), box["last"].alias("last"), F.filter(cuts, inside).alias("cuts"))

    return F.transform(F.transform(F.sequence(F.lit(0), segs - 1, run), boxed), with_cuts)


def _with_cut_flags(geom: Column, cuts: Column) -> Column:
    """``geom`` as ``struct(pt, cut)`` with cut points inserted and flagged.

    A cut point cuts at every interior position whose shape point equals it,
    and is inserted into every segment it lies strictly inside.
    """
    def seg_points(i, near):
        a, b = geom[i], geom[i + 1]
        head = F.array(F.struct(a.alias("pt"), ((i > 0) & F.array_contains(near, a)).alias("cut")))
        inner = F.array_sort(F.transform(
            F.filter(near, lambda c: _inside(a, b, c)),
            lambda c: F.struct((F.abs(c["lon_e7"] - a["lon_e7"]) + F.abs(c["lat_e7"] - a["lat_e7"])).alias("k"),
                               c.alias("pt"))))
        return F.concat(head, F.transform(inner, lambda x: F.struct(x["pt"].alias("pt"),
                                                                     F.lit(True).alias("cut"))))

    points = F.transform(_stretches(geom, cuts), lambda s: F.flatten(F.transform(
        F.sequence(s["first"], s["last"] - 1), lambda i: seg_points(i, s["cuts"]))))
    end = F.array(F.struct(F.element_at(geom, -1).alias("pt"), F.lit(False).alias("cut")))
    return F.concat(F.flatten(points), end)


def split_lines(lines: DataFrame, cuts: DataFrame, id_col: str = "id") -> DataFrame:
    """``(way_id, piece, geom)``: lines cut at their cut points, in way order.

    Lines without a row in ``cuts`` give no rows; a line with no effective cut
    gives one piece equal to itself.  All work is per row, on arrays.
    """
    joined = (lines.select(F.col(id_col).alias("way_id"), "geom").filter(F.size("geom") >= 2)
              .join(cuts.select("way_id", "cuts"), "way_id"))
    aug = _with_cut_flags(F.col("geom"), F.col("cuts"))
    staged = joined.select("way_id", aug.alias("aug"))
    m = F.size("aug")
    aug_col = F.col("aug")
    cut_pos = F.filter(F.sequence(F.lit(0), m - 1), lambda j: aug_col[j]["cut"])
    # A column of its own, or each piece would work out all bounds again.
    staged = staged.withColumn("bounds", F.concat(F.array(F.lit(0)), cut_pos, F.array(m - 1)))
    bounds = F.col("bounds")
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(bounds) - 2),
        lambda k: F.transform(F.slice(aug_col, bounds[k] + 1, bounds[k + 1] - bounds[k] + 1),
                              lambda x: x["pt"]))
    return (staged.select("way_id", F.posexplode(pieces).alias("piece", "geom"))
            .select("way_id", F.col("piece").cast("int").alias("piece"), "geom"))


def _end_matches(pieces: DataFrame, vertices: DataFrame, tol: int, cell: int) -> DataFrame:
    """``(way_id, piece, end, vertex_id, d2)``: vertices within ``tol`` of a piece end
    (end 0 = first point, 1 = last point)."""
    tol2 = float(tol) * float(tol)
    ends = pieces.select("way_id", "piece", F.explode(F.array(
        F.struct(F.lit(0).alias("end"), F.col("geom")[0].alias("pt")),
        F.struct(F.lit(1).alias("end"), F.element_at("geom", -1).alias("pt")))).alias("e"))
    ends = ends.select("way_id", "piece", F.col("e.end").alias("end"),
                       F.col("e.pt.lon_e7").alias("px"), F.col("e.pt.lat_e7").alias("py"))
    ends = ends.withColumns({"cx": grid_cell(F.col("px"), cell), "cy": grid_cell(F.col("py"), cell)})
    m = ends.join(vertex_cells(vertices, tol, cell), ["cx", "cy"])
    d2 = squared_distance(F.col("px"), F.col("py"), F.col("vx"), F.col("vy"))
    return (m.withColumn("d2", d2).filter(F.col("d2") <= tol2)
            .select("way_id", "piece", "end", "vertex_id", "d2"))


def piece_endpoints(pieces: DataFrame, vertices: DataFrame, tol: int = DEFAULT_TOL,
                    cell: int = DEFAULT_CELL, match: str = "all") -> DataFrame:
    """``(way_id, piece, source, target)`` for each piece.

    ``match='all'``: one row per (source, target) combination of vertices
    within ``tol`` of the piece's first and last point, so nearby twin
    vertices multiply a piece.  ``match='nearest'``: only the nearest vertex
    at each end (ties to the smaller id).  A piece lacking either end gives no
    row.
    """
    if match not in ("all", "nearest"):
        raise ValueError("match must be 'all' or 'nearest'")
    m = _end_matches(pieces, vertices, tol, cell)
    if match == "nearest":
        m = (m.groupBy("way_id", "piece", "end")
             .agg(F.min(F.struct("d2", "vertex_id")).alias("best"))
             .select("way_id", "piece", "end", F.col("best.vertex_id").alias("vertex_id")))
    src = m.filter(F.col("end") == 0).select("way_id", "piece", F.col("vertex_id").alias("source"))
    tgt = m.filter(F.col("end") == 1).select("way_id", "piece", F.col("vertex_id").alias("target"))
    return src.join(tgt, ["way_id", "piece"])


def nearest_vertices(points: DataFrame, vertices: DataFrame, cell: int = DEFAULT_CELL) -> DataFrame:
    """``(lon_e7, lat_e7, vertex_id)``: the vertex nearest to each distinct point, however far, ties to the smaller id.

    Points look for vertices in their own grid cell and the eight around it.
    What is found within a cell's width is the nearest; points without such a
    vertex look again in larger cells.
    """
    spots = ["lon_e7", "lat_e7"]
    left = checkpointed(points.select(*spots).dropna().distinct())
    placed = vertices.select(F.col("id").alias("vertex_id"), F.col("lon_e7").alias("vx"), F.col("lat_e7").alias("vy")).dropna()
    found = None
    while True:
        around = left.select(*spots, F.explode(F.sequence(*(grid_cell(F.col("lon_e7"), cell) + i for i in (-1, 1)))).alias("cx"),
                             F.sequence(*(grid_cell(F.col("lat_e7"), cell) + i for i in (-1, 1))).alias("cys"))
        near = around.select(*spots, "cx", F.explode("cys").alias("cy")).join(
            placed.withColumns({"cx": grid_cell(F.col("vx"), cell), "cy": grid_cell(F.col("vy"), cell)}), ["cx", "cy"])
        d2 = squared_distance(F.col("lon_e7"), F.col("lat_e7"), F.col("vx"), F.col("vy"))
        best = near.groupBy(*spots).agg(F.min(F.struct(d2.alias("d2"), "vertex_id")).alias("best"))
        if cell < WORLD:
            best = best.filter(F.col("best.d2") <= float(cell) ** 2)
        best = checkpointed(best.select(*spots, "best.vertex_id"))
        found = best if found is None else found.union(best)
        left = checkpointed(left.join(best, spots, "left_anti"))
        if cell >= WORLD or left.isEmpty():
            return found
        cell *= 4


def dead_ends(edges: DataFrame) -> DataFrame:
    """``(id)`` of the vertices where a single piece starts or ends, and does only one of the two.

    ``edges`` has ``osm_id``, ``geom``, ``source`` and ``target``.  Edges of one
    way with the same line are one piece, tied to several vertices.
    """
    ends = edges.select(F.struct("osm_id", "geom").alias("piece"), F.inline(F.array(
        F.struct(F.col("source").alias("id"), F.lit(True).alias("starts")),
        F.struct(F.col("target").alias("id"), F.lit(False).alias("starts")))))
    return (ends.groupBy("id").agg((F.min("piece") == F.max("piece")).alias("one_piece"),
                                   (F.min("starts") == F.max("starts")).alias("one_way"))
            .filter("one_piece and one_way").select("id"))


def gaps_to_other_lines(points: DataFrame, edges: DataFrame, most: int) -> DataFrame:
    """``(id, d2, edge)``: the nearest edge within ``most`` units of each vertex that isn't joined to an edge there.

    ``points`` are vertices with ``id``, ``lon_e7``, ``lat_e7``; ``edges`` has
    ``id``, ``geom``, ``source`` and ``target``.  Edges that share an end with
    any edge at the vertex don't count; neither does ``d2``, the squared
    distance, beyond ``most``.
    """
    ends = edges.select(F.col("id").alias("edge"), F.explode(F.array("source", "target")).alias("end"))
    at = ends.join(points.select(F.col("id").alias("end"), F.col("id").alias("point")), "end").select("edge", "point")
    joined = at.join(ends, "edge").select("point", "end").distinct()
    near = near_pairs(points, edges, most).select(F.col("way_id").alias("edge"), F.col("vertex_id").alias("point"), "d2")
    own = near.join(ends, "edge").join(joined, ["point", "end"], "left_semi").select("edge", "point").distinct()
    return (near.join(own, ["edge", "point"], "left_anti").groupBy(F.col("point").alias("id"))
            .agg(F.min(F.struct("d2", "edge")).alias("best")).select("id", "best.d2", "best.edge"))


def number_rows(df: DataFrame, order_cols: list[str], id_col: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..N in order of ``order_cols`` (which must be unique).

    Two levels, so the large table is shuffled once and never range-sampled:

    1. each row's rank within its leading key (one way's pieces) comes from a
       window partitioned by that key;
    2. the per-key row counts, a table with one row per key, get their global
       offsets: range-partitioned and sorted by key, summed cumulatively
       within each partition, and shifted by the totals of earlier
       partitions (one number per partition, collected and broadcast back).

    The offsets table is checkpointed so every pass sees the same partitions.
    No step runs in a single task unless one key alone holds that many rows.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    lead, rest = order_cols[0], order_cols[1:]
    cols = [c for c in df.columns if c != id_col]
    within = Window.partitionBy(lead).orderBy(*rest) if rest else Window.partitionBy(lead).orderBy(lead)
    ranked = df.withColumn("_rank", F.row_number().over(within))
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("_n"))
    ordered = (counts.repartitionByRange(n_parts, lead)
               .withColumn("_pid", F.spark_partition_id()))
    running = Window.partitionBy("_pid").orderBy(lead).rowsBetween(Window.unboundedPreceding, 0)
    keyed = checkpointed(ordered.withColumn("_cum", F.sum("_n").over(running)))
    totals = sorted((r["_pid"], r["_total"]) for r in
                    keyed.groupBy("_pid").agg(F.sum("_n").alias("_total")).collect())
    offsets, total = [], 0
    for pid, cnt in totals:
        offsets.append((pid, total))
        total += cnt
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    starts = (keyed.join(F.broadcast(offset_df), "_pid")
              .select(lead, (F.col("_offset") + F.col("_cum") - F.col("_n")).alias("_start")))
    numbered = ranked.join(starts, lead)
    return numbered.select((F.col("_start") + F.col("_rank")).alias(id_col), *cols)
