"""Jobs over the raw extract: current versions, key checks, tags, way staging.

Every job takes ``(spark, folder)`` where ``folder`` holds the extract's
Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netloom.operators import lines as L, vertices as V
from netloom.operators.history import key_violations
from netloom.operators.profiles import (CYCLE_ROUTES, PEDESTRIAN, POWER, ROADS, WATERWAYS, roads,
                                        select_ways)
from netloom.plans.catalog import result_path
from netloom.sources.store import save_table
from netloom.sources.tables import current_nodes, current_ways, read_table


def _stored(spark: SparkSession, folder: str, df: DataFrame, name: str) -> DataFrame:
    path = result_path(spark, folder, "tables", name)
    save_table(df, path)
    return spark.read.parquet(path)


def current_nodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the merged node table: one current row per node id."""
    return _stored(spark, folder, current_nodes(spark, folder), "current_nodes")


def current_ways_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the merged way table: one current row per way id."""
    return _stored(spark, folder, current_ways(spark, folder), "current_ways")


def node_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Node ids that are null or carried by more than one extract row."""
    return key_violations(read_table(spark, folder, "nodes").select("id"))


def way_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Way ids that are null or carried by more than one extract row."""
    return key_violations(read_table(spark, folder, "ways").select("id"))


def missing_node_refs(spark: SparkSession, folder: str) -> DataFrame:
    """(way, node) references that no placed current node resolves."""
    return L.missing_node_refs(current_ways(spark, folder), current_nodes(spark, folder))


def unusable_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Current ways that cannot form a line of two points."""
    return L.unusable_ways(current_ways(spark, folder), current_nodes(spark, folder))


def assembled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every current way resolved to its line of points."""
    return L.assemble_lines(current_ways(spark, folder), current_nodes(spark, folder))


def way_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """First and last listed node id of every current way."""
    return L.way_endpoints(current_ways(spark, folder))


def interior_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Interior node ids of every current way, as array and as text."""
    return L.interior_nodes(current_ways(spark, folder))


def tagged_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Tags of every current node that has at least one."""
    return V.tagged_nodes(current_nodes(spark, folder))


def junction_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The junction tag of every tagged current node (the road build's node table)."""
    return V.tagged_nodes(current_nodes(spark, folder), ["junction"])


def node_points(spark: SparkSession, folder: str) -> DataFrame:
    """Degrees and integer point of every current node."""
    return V.node_points(current_nodes(spark, folder))


def _way_ids(spark: SparkSession, folder: str, profile) -> DataFrame:
    return select_ways(current_ways(spark, folder).select("id", "tags"), profile).select("id")


def pedestrian_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of current ways passing the pedestrian profile."""
    return _way_ids(spark, folder, PEDESTRIAN)


def waterway_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of current ways passing the waterway profile (any waterway value, not an area)."""
    return _way_ids(spark, folder, WATERWAYS)


def power_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of current ways passing the power-line profile (line, minor_line, cable)."""
    return _way_ids(spark, folder, POWER)


def road_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of current ways passing the road profile, tracktype quirk included."""
    return _way_ids(spark, folder, ROADS)


def _road_attrs(spark: SparkSession, folder: str, profile, cols: list[str]) -> DataFrame:
    return select_ways(current_ways(spark, folder).select("id", "tags"), profile).select("id", *cols)


def road_ways_track_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Road ways with tracktype tested against grade1..grade5, with class codes."""
    return _road_attrs(spark, folder, roads(track_grades=True), ["tag_id"])


def road_class_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Class code (tag_id) of each road way: highway first, then cycleway."""
    return _road_attrs(spark, folder, ROADS, ["tag_id"])


def oneway_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric and text one-way codes of each road way."""
    return _road_attrs(spark, folder, ROADS, ["one_way", "oneway"])


def maxspeeds(spark: SparkSession, folder: str) -> DataFrame:
    """Forward and backward speed limits (km/h) of each road way."""
    return _road_attrs(spark, folder, ROADS, ["maxspeed_forward", "maxspeed_backward"])


def custom_profile_ways(spark: SparkSession, folder: str, profile=CYCLE_ROUTES) -> DataFrame:
    """Ways of a user-written profile; by default cycle routes with their surface."""
    return select_ways(current_ways(spark, folder).select("id", "tags"), profile).select(
        "id", *profile.attrs.keys())

