"""Lengths, costs and travel times of edges, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netloom.functions.geometry import degrees, first_point, geodesic_length, last_point, planar_length

__all__ = ["planar_length", "geodesic_length", "travel_time", "layout_travel_times",
           "directional_travel_times", "end_coordinates"]


def travel_time(length_m: Column, speed_kmh: Column) -> Column:
    """Seconds to cover ``length_m`` at ``speed_kmh``; null when the speed is 0."""
    return F.try_divide(length_m, speed_kmh.cast("double") * F.lit(5.0) / F.lit(18.0))


def layout_travel_times(length_m: Column, one_way: Column, fwd: Column, bwd: Column) -> tuple[Column, Column]:
    """``(cost_s, reverse_cost_s)`` exactly as the routing layout defines them.

    The forward time uses the backward speed except on reversed one-way
    streets, and an unparsable speed (-9999) makes both times negative.
    """
    t_fwd, t_bwd = travel_time(length_m, fwd), travel_time(length_m, bwd)
    cost_s = F.when(one_way == -1, -t_fwd).otherwise(t_bwd)
    reverse_cost_s = F.when(one_way == 1, -t_bwd).otherwise(t_bwd)
    return cost_s, reverse_cost_s


def directional_travel_times(length_m: Column, one_way: Column, fwd: Column, bwd: Column) -> tuple[Column, Column]:
    """``(cost_s, reverse_cost_s)`` using the speed of the direction travelled.

    The direction against a one-way street is negated (closed for routing); a
    speed of 0 or below gives null.
    """
    t_fwd = F.when(fwd > 0, travel_time(length_m, fwd))
    t_bwd = F.when(bwd > 0, travel_time(length_m, bwd))
    return (F.when(one_way == -1, -t_fwd).otherwise(t_fwd),
            F.when(one_way == 1, -t_bwd).otherwise(t_bwd))


def end_coordinates(line: Column) -> dict[str, Column]:
    """``x1, y1, x2, y2`` in degrees from a line's own first and last point."""
    a, b = first_point(line), last_point(line)
    return {"x1": degrees(a["lon_e7"]), "y1": degrees(a["lat_e7"]),
            "x2": degrees(b["lon_e7"]), "y2": degrees(b["lat_e7"])}


def line_lengths(line: Column) -> dict[str, Column]:
    return {"length": planar_length(line), "length_m": geodesic_length(line)}


def with_length(edges, geom: str = "geom"):
    """Add ``length``: planar length in degrees."""
    return edges.withColumn("length", planar_length(F.col(geom)))


def with_length_m(edges, geom: str = "geom"):
    """Add ``length_m``: length in metres on the WGS84 ellipsoid."""
    return edges.withColumn("length_m", geodesic_length(F.col(geom)))


def with_travel_time(edges, directional: bool = False):
    """Add ``cost_s`` and ``reverse_cost_s`` from ``length_m``, ``one_way`` and the two speeds.

    ``directional=False`` reproduces the routing layout's definition (forward
    time from the backward speed, sign quirks included); ``True`` uses the
    speed of the direction travelled and gives null for speeds of 0 or below.
    """
    fn = directional_travel_times if directional else layout_travel_times
    cost_s, reverse_cost_s = fn(F.col("length_m"), F.col("one_way"),
                                F.col("maxspeed_forward"), F.col("maxspeed_backward"))
    return edges.withColumns({"cost_s": cost_s, "reverse_cost_s": reverse_cost_s})


def with_end_coordinates(edges, geom: str = "geom"):
    """Add ``x1, y1, x2, y2``: the line's own first and last point in degrees."""
    return edges.withColumns(end_coordinates(F.col(geom)))
