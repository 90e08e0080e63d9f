"""Converting extracts between formats as a parallel Spark job."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from netloom.sources.osmxml import read_osm_xml, write_osm_xml
from netloom.sources.pbf import read_osm_pbf


def read_extract(spark: SparkSession, path: str, fmt: str | None = None):
    """``(nodes, ways)`` of a PBF file, an XML extract or a Parquet extract folder."""
    fmt = fmt or ("pbf" if path.endswith(".pbf") else "xml" if path.endswith((".osm", ".xml")) else "parquet")
    if fmt == "pbf":
        return read_osm_pbf(spark, path)
    if fmt == "xml":
        return read_osm_xml(spark, path)
    return (spark.read.parquet(f"{path}/nodes.parquet"), spark.read.parquet(f"{path}/ways.parquet"))


def convert_extract(spark: SparkSession, src: str, dst: str, fmt: str = "parquet",
                    files: int | None = None, src_format: str | None = None) -> None:
    """Rewrite an extract as sharded Parquet or XML under ``dst``, replacing earlier output.

    ``files`` sets the number of output shards per table (default: the
    session's parallelism); rows are hash-distributed by id, so no shard
    depends on the order of the input.
    """
    nodes, ways = read_extract(spark, src, src_format)
    n = files or spark.sparkContext.defaultParallelism
    if fmt == "xml":
        write_osm_xml(nodes, ways, dst, n)
        return
    if fmt != "parquet":
        raise ValueError("fmt must be 'parquet' or 'xml'")
    for df, name in ((nodes, "nodes"), (ways, "ways")):
        df.repartition(n, F.col("id")).write.mode("overwrite").parquet(f"{dst}/{name}.parquet")
