"""Reading and writing XML map extracts with Spark's built-in XML source.

Node and way elements are read with ``rowTag`` ``node`` and ``way`` against
explicit schemas.  Coordinates are parsed as ``decimal(12,7)`` so the integer
grid is recovered exactly; ``nd`` children keep their document order, which is
the way's node order.  Spark splits XML input per file, so large extracts
should be stored as many files (``write_osm_xml`` bounds the size of each).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TAG = T.ArrayType(T.StructType([T.StructField("_k", T.StringType()), T.StructField("_v", T.StringType())]))
_META = [T.StructField("_id", T.LongType()), T.StructField("_version", T.IntegerType()),
         T.StructField("_timestamp", T.StringType()), T.StructField("_changeset", T.LongType()),
         T.StructField("_uid", T.LongType()), T.StructField("_user", T.StringType())]
XML_NODE = T.StructType(_META + [T.StructField("_lat", T.DecimalType(12, 7)),
                                 T.StructField("_lon", T.DecimalType(12, 7)),
                                 T.StructField("tag", _TAG)])
XML_WAY = T.StructType(_META + [
    T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.LongType())]))),
    T.StructField("tag", _TAG)])

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
_E7 = 10_000_000
#: Most elements of a file that is written: one task reads a whole file.
FILE_ELEMENTS = 200_000


def _tags(col: str = "tag"):
    return F.map_from_entries(F.coalesce(
        F.transform(F.col(col), lambda t: F.struct(t["_k"], t["_v"])),
        F.array().cast(T.ArrayType(T.StructType([T.StructField("_k", T.StringType()),
                                                 T.StructField("_v", T.StringType())])))))


def _meta():
    return [F.col("_id").alias("id"), F.col("_version").alias("version"),
            F.to_timestamp(F.col("_timestamp"), _TS_FORMAT).alias("ts"),
            F.col("_changeset").alias("changeset"), F.col("_uid").alias("uid"), F.col("_user").alias("user")]


def read_osm_xml(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(nodes, ways)`` of an XML extract (one file or a folder of shards)."""
    # Tag values keep their surrounding spaces: 'residential ' is not 'residential'.
    reader = spark.read.format("xml").option("ignoreSurroundingSpaces", "false")
    raw_nodes = reader.option("rowTag", "node").schema(XML_NODE).load(path)
    raw_ways = spark.read.format("xml").option("ignoreSurroundingSpaces", "false") \
        .option("rowTag", "way").schema(XML_WAY).load(path)
    nodes = raw_nodes.select(*_meta(),
                             (F.col("_lon") * _E7).cast("long").alias("lon_e7"),
                             (F.col("_lat") * _E7).cast("long").alias("lat_e7"),
                             _tags().alias("tags"))
    ways = raw_ways.select(*_meta(),
                           F.coalesce(F.transform("nd", lambda n: n["_ref"]),
                                      F.array().cast("array<bigint>")).alias("node_ids"),
                           _tags().alias("tags"))
    return nodes, ways


def _utc_text(ts: Column) -> Column:
    """UTC time as text, from epoch seconds: session wall time skips and repeats hours."""
    seconds = F.unix_seconds(ts)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))
    clock = [F.lpad(F.floor(part).cast("string"), 2, "0") for part in (of_day / 3600, of_day % 3600 / 60, of_day % 60)]
    return F.concat(day.cast("string"), F.lit("T"), F.concat_ws(":", *clock), F.lit("Z"))


def _xml_meta():
    return [F.col("id").alias("_id"), F.col("version").alias("_version"), _utc_text(F.col("ts")).alias("_timestamp"),
            F.col("changeset").alias("_changeset"), F.col("uid").alias("_uid"), F.col("user").alias("_user")]


def _xml_tags():
    return F.transform(F.map_entries(F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>"))),
                       lambda e: F.struct(e["key"].alias("_k"), e["value"].alias("_v"))).alias("tag")


def write_osm_xml(nodes: DataFrame | None, ways: DataFrame | None, folder: str,
                  files: int | None = None) -> None:
    """Write nodes and/or ways as sharded XML extracts under ``folder``.

    Each table goes to its own subfolder (``nodes``, ``ways``), replacing
    earlier output.  Rows are dealt to ``files`` tasks, or stay in their
    partitions; a task starts a new file after ``FILE_ELEMENTS`` elements.
    Nodes without both coordinates cannot be written and are left out.
    Coordinates are written as exact 7-decimal text.
    """
    parts = []
    if nodes is not None:
        placed = nodes.filter(F.col("lon_e7").isNotNull() & F.col("lat_e7").isNotNull())
        parts.append((placed.select(
            *_xml_meta(),
            (F.col("lat_e7").cast("decimal(20,0)") / _E7).cast("decimal(12,7)").alias("_lat"),
            (F.col("lon_e7").cast("decimal(20,0)") / _E7).cast("decimal(12,7)").alias("_lon"),
            _xml_tags()), "node", "nodes"))
    if ways is not None:
        parts.append((ways.select(*_xml_meta(),
                                  F.transform("node_ids", lambda r: F.struct(r.alias("_ref"))).alias("nd"),
                                  _xml_tags()), "way", "ways"))
    for df, tag, sub in parts:
        if files:
            df = df.repartition(files, "_id")
        # Null attributes are left out of the element, and read back as null.
        (df.write.mode("overwrite").format("xml").option("rootTag", "osm").option("rowTag", tag)
         .option("maxRecordsPerFile", FILE_ELEMENTS).save(f"{folder}/{sub}"))
