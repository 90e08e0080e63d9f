"""Reading the extract tables and their current versions.

An extract folder holds one Parquet table per name: ``nodes`` and ``ways``
(versioned map objects), and the side inputs of the network jobs
(``outlets``, ``route_pairs``, ``ref_vertices``, ``ref_edges``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netloom.operators.history import current_versions


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an extract folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def current_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per node id: its highest version."""
    return current_versions(read_table(spark, folder, "nodes"))


def current_ways(spark: SparkSession, folder: str) -> DataFrame:
    """One row per way id: its highest version."""
    return current_versions(read_table(spark, folder, "ways"))
