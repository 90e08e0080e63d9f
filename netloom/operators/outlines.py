"""Outlines of areas: the border lines around the grid cells that hold an area's points.

Every cell of an area has four sides with the cell on their left.  A side that
two cells share cancels out in an aggregation, so only the border is left, and
only its corners are put in order.  The border of one area goes to one task; it
is what the area's rows consist of.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netloom.functions.geometry import grid_cell

#: Steps from one corner to the next: east, north, west, south.
STEPS = ((1, 0), (0, 1), (-1, 0), (0, -1))


def border_sides(cells: DataFrame) -> DataFrame:
    """``(root, x, y, heading)``: where each border side begins, and its heading as a place in ``STEPS``.

    ``cells`` has ``root``, ``x`` and ``y``, each cell once.
    """
    def side(dx: int, dy: int, upright: bool, along: int):
        return F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y"), F.lit(upright).alias("upright"), F.lit(along).alias("along"))

    # A side is named by its lower or left end; ``along`` is 1 if it begins there, -1 if it ends there.
    sides = cells.select("root", F.inline(F.array(side(0, 0, False, 1), side(1, 0, True, 1), side(0, 1, False, -1), side(0, 0, True, -1))))
    border = sides.groupBy("root", "x", "y", "upright").agg(F.sum("along").alias("along")).filter("along <> 0")
    back = (F.col("along") < 0).cast("int")
    up = F.col("upright").cast("int")
    return border.select("root", (F.col("x") + back * (1 - up)).alias("x"), (F.col("y") + back * up).alias("y"),
                         (up + 2 * back).alias("heading"))


def closed_lines(sides: list[tuple[int, int, int]]) -> list[list[tuple[int, int]]]:
    """The turning corners of each closed line that ``sides`` (x, y, heading) make, the first one repeated at the end.

    Where two lines could meet at a corner, each turns left and so stays with its
    cell.  A line starts at its least corner, and lines come in order of these.
    """
    leaving: dict[tuple[int, int], set[int]] = {}
    for x, y, heading in sides:
        leaving.setdefault((x, y), set()).add(heading)
    lines = []
    # From a line's least corner one side leads up or east, and the line arrives by the other.
    for start in sorted(leaving):
        while leaving[start]:
            at, heading = start, min(leaving[start])
            steps = []
            while heading in leaving[at]:
                leaving[at].remove(heading)
                steps.append((at, heading))
                at = at[0] + STEPS[heading][0], at[1] + STEPS[heading][1]
                heading = next((turn % 4 for turn in (heading + 1, heading, heading + 3) if turn % 4 in leaving[at]), heading)
            corners = [corner for i, (corner, heading) in enumerate(steps) if steps[i - 1][1] != heading]
            lines.append([*corners, corners[0]])
    return lines


def outlines(points: DataFrame, cell: int) -> DataFrame:
    """``(root, ring_no, ring)``: the border lines of each root's area, those around holes included.

    ``points`` has ``root``, ``lon_e7`` and ``lat_e7``.  The area consists of the
    square cells, with sides of ``cell`` units of 1e-7 degree, that hold a point; it
    lies on the left of each line.  Points without a coordinate are left out.
    """
    cells = (points.filter("lon_e7 is not null and lat_e7 is not null")
             .select("root", grid_cell(F.col("lon_e7"), cell).alias("x"), grid_cell(F.col("lat_e7"), cell).alias("y")).distinct())

    def rings(border: pd.DataFrame) -> pd.DataFrame:
        lines = closed_lines(list(zip(*(border[c].tolist() for c in ("x", "y", "heading")))))
        return pd.DataFrame({"root": border["root"].iloc[0], "ring_no": range(1, len(lines) + 1),
                             "ring": [[{"lon_e7": x * cell, "lat_e7": y * cell} for x, y in line] for line in lines]})

    return border_sides(cells).groupBy("root").applyInPandas(
        rings, "root long, ring_no int, ring array<struct<lon_e7:long,lat_e7:long>>")
