"""Lines inside many windows, read from a table that is stored by place.

Rows are sorted along a curve that keeps neighbours close and dealt to files of
equal size, so a dense spot spreads over many small-area files.  The bounds of
each file are kept beside the table.  A search reads only files whose bounds
meet a window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.operators.graph import place_on_curve

BOUNDS = ["min_x", "max_x", "min_y", "max_y"]
#: Rows of a file, about.
ROWS_PER_FILE = 100_000
#: Side of the cells in which lines and windows meet, in 1e-7 degrees.
CELL = 200_000


def save_by_place(lines: DataFrame, path: str, geom: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store ``lines`` by the place of their first point, with the bounds of each line and file, replacing what is there."""
    of = lambda axis: F.transform(geom, lambda p: p[axis])
    files = lines.count() // rows_per_file + 1
    first = F.col(geom)[0]
    laid = lines.withColumns({"min_x": F.array_min(of("lon_e7")), "max_x": F.array_max(of("lon_e7")),
                              "min_y": F.array_min(of("lat_e7")), "max_y": F.array_max(of("lat_e7")),
                              "_curve": place_on_curve(first["lon_e7"] / 1e7, first["lat_e7"] / 1e7),
                              # Lines that start at one point may still go to several files.
                              "_spread": F.xxhash64(*lines.columns[:1])})
    (laid.repartitionByRange(files, "_curve", "_spread").sortWithinPartitions("_curve").drop("_curve", "_spread")
     .write.mode("overwrite").parquet(path))
    per_file = lines.sparkSession.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[(F.min if b.startswith("min") else F.max)(b).alias(b) for b in BOUNDS])
    per_file.coalesce(1).write.mode("overwrite").parquet(f"{path}/_bounds")


def files_in_windows(spark: SparkSession, path: str, windows: DataFrame) -> list[str]:
    """Files of a stored table whose bounds meet any of ``windows`` (``x0``, ``x1``, ``y0``, ``y1``)."""
    files = spark.read.parquet(f"{path}/_bounds").toPandas()  # one row for each file

    def touched(batches):
        seen = np.zeros(len(files), bool)
        for own in batches:
            for x0, x1, y0, y1 in own.itertuples(index=False):
                seen |= ((files["min_x"] <= x1) & (files["max_x"] >= x0) & (files["min_y"] <= y1) & (files["max_y"] >= y0)).to_numpy()
        yield pd.DataFrame({"file": files["file"][seen]})

    found = windows.select("x0", "x1", "y0", "y1").mapInPandas(touched, "file string").distinct().collect()
    return sorted(r["file"] for r in found)


def touches(geom: Column, x0: Column, x1: Column, y0: Column, y1: Column) -> Column:
    """Whether a line has a point in common with a window, borders included, in whole numbers throughout."""
    def segment(i: Column) -> Column:
        a, b = geom[i - 1], geom[i]
        ax, ay, bx, by = a["lon_e7"], a["lat_e7"], b["lon_e7"], b["lat_e7"]
        near = (F.least(ax, bx) <= x1) & (F.greatest(ax, bx) >= x0) & (F.least(ay, by) <= y1) & (F.greatest(ay, by) >= y0)
        # The window lies on one side of the segment's line if all its corners do.
        sides = [((bx - ax) * (y - ay), (by - ay) * (x - ax)) for x in (x0, x1) for y in (y0, y1)]
        above, below = F.lit(True), F.lit(True)
        for left, right in sides:
            above, below = above & (left > right), below & (left < right)
        return near & ~above & ~below

    return F.exists(F.sequence(F.lit(1), F.size(geom) - 1), segment)


def lines_in_windows(spark: SparkSession, path: str, geom: str, windows: DataFrame) -> DataFrame:
    """Rows of ``windows``, each with every line of the table at ``path`` (see ``save_by_place``) that touches it."""
    files = files_in_windows(spark, path, windows)
    table = spark.read.parquet(path)
    lines = spark.read.schema(table.schema).parquet(*files) if files else table.limit(0)

    def in_cells(rows: DataFrame, x0: str, x1: str, y0: str, y1: str) -> DataFrame:
        span = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / CELL), F.floor(F.col(high) / CELL)))
        return rows.withColumn("_cx", span(x0, x1)).withColumn("_cy", span(y0, y1))

    both = in_cells(lines, *BOUNDS).join(in_cells(windows, "x0", "x1", "y0", "y1"), ["_cx", "_cy"])
    # A pair may meet in several cells; the one with the least corner of what they share counts.
    once = ((F.floor(F.greatest("min_x", "x0") / CELL) == F.col("_cx")) & (F.floor(F.greatest("min_y", "y0") / CELL) == F.col("_cy")))
    return both.filter(once & touches(F.col(geom), *map(F.col, ("x0", "x1", "y0", "y1")))).drop("_cx", "_cy", *BOUNDS)
