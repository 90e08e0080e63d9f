"""Stored builds shared by the jobs of one extract folder.

Most queries run over a built network.  ``network_folder`` builds a network
once per process and state of the extract, stores its edge and vertex tables
under the shared work folder, checks their keys, and returns the folder; later
jobs read the stored tables instead of rebuilding.  Each build has a folder of
its own, so a stopped one is never read.  ``forget_builds`` drops the memo so
the next job rebuilds from the extract.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.operators.graph import BlockedGraph, blocked_graph
from netloom.operators.history import current_versions
from netloom.operators.strong import strong_components
from netloom.plans.networks import Network, standard_network
from netloom.session import work_path
from netloom.sources.store import load_network, save_network, save_table, stored
from netloom.sources.tables import current_nodes, current_ways, read_table

_BUILT: dict[tuple, str] = {}
_TABLES: dict[tuple, DataFrame] = {}
_GRAPHS: dict[tuple, BlockedGraph] = {}


def result_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """Where a job over the extract in ``folder`` stores a result table."""
    return work_path(spark, "results", _digest(os.path.abspath(folder)), *parts)


def forget_builds() -> None:
    _BUILT.clear()
    _TABLES.clear()
    _GRAPHS.clear()


def _state(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    """Names one state of an extract in this session: the folder, with names, sizes and times of its files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = fs.listStatus(path)
    listed = [tables, *(fs.listStatus(t.getPath()) for t in tables if t.isDirectory())]
    files = [re.sub(r"access_time=\d+", "", str(f)) for x in listed for f in x]
    return spark.sparkContext.applicationId, os.path.abspath(folder), _digest(files)


def stored_once(spark: SparkSession, folder: str, name: str, make) -> DataFrame:
    """The table that ``make`` returns, stored once for each state of the extract."""
    key = (*_state(spark, folder), name)
    if key not in _TABLES:
        _TABLES[key] = stored(make(), name)
    return _TABLES[key]


def current_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Current nodes ``(id, lon_e7, lat_e7, tags)`` and ways ``(id, node_ids, tags)`` of an extract, merged once.

    Columns on who edited an object, and when, play no part in a network but are
    most of an extract's bytes, so they are neither shuffled nor stored.
    """
    return (stored_once(spark, folder, "current-nodes", lambda: current_nodes(spark, folder).select("id", "lon_e7", "lat_e7", "tags")),
            stored_once(spark, folder, "current-ways", lambda: current_ways(spark, folder).select("id", "node_ids", "tags")))


def with_canals(spark: SparkSession, folder: str, ways: DataFrame) -> DataFrame:
    """``ways`` and the later surveyed canals; a canal whose id is among the ways is left out."""
    canals = current_versions(read_table(spark, folder, "canal_ways"))
    return ways.unionByName(canals.join(ways.select("id"), "id", "left_anti").select(*ways.columns))


def search_graph(spark: SparkSession, folder: str, name: str, vertices: DataFrame, arcs: DataFrame,
                 parts: DataFrame | None = None) -> BlockedGraph:
    """The graph of ``arcs`` over ``vertices`` (``id``, ``lon``, ``lat``) in blocks, cut once for all searches that give it ``name``.

    ``parts`` are its ``network_parts``, if known.
    """
    key = (*_state(spark, folder), name)
    if key not in _GRAPHS:
        _GRAPHS[key] = blocked_graph(arcs, vertices.select(F.col("id").alias("node"), "lon", "lat"), parts=parts)
    return _GRAPHS[key]


def network_parts(spark: SparkSession, folder: str, name: str, vertices: DataFrame, edges: DataFrame, source: str, target: str,
                  ) -> DataFrame:
    """``(node, part)``: the least vertex that each vertex of a network is linked to, whatever the direction."""
    ends = F.array(F.struct(F.col(source).alias("src"), F.col(target).alias("dst")),
                   F.struct(F.col(target).alias("src"), F.col(source).alias("dst")))
    return stored_once(spark, folder, f"{name}-parts", lambda: strong_components(
        edges.select(F.inline(ends)), vertices.select(F.col("id").alias("node"), "lon", "lat")).withColumnRenamed("root", "part"))


def _digest(*parts) -> str:
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:12]


class KeyViolation(RuntimeError):
    """A stored table has null or repeated ids, or edge ends that are not vertices."""


def check_network(vertices: DataFrame, edges: DataFrame, edge_id: str, source: str, target: str) -> dict:
    """Counts of the four integrity checks of a network (all 0 when valid).

    The four one-row aggregates run as one action; the result is four numbers.
    """
    parts = [df.select(F.lit(name).alias("check"), F.col(df.columns[0]).alias("n"))
             for name, df in integrity_counts(vertices, edges, edge_id, source, target).items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["check"]: int(r["n"]) for r in union.collect()}


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """One-row count of rows whose key is null or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))),
                                  F.lit(0)).cast("long"))


def integrity_counts(vertices: DataFrame, edges: DataFrame, edge_id: str, source: str,
                     target: str) -> dict[str, DataFrame]:
    """One-row DataFrames counting violations of each integrity check."""
    ids = vertices.select(F.col("id").alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    ends = (edges.select(edge_id, source, target)
            .join(ids.withColumnRenamed("_v", source).withColumn("_s", F.lit(1)), source, "left")
            .join(ids.withColumnRenamed("_v", target).withColumn("_t", F.lit(1)), target, "left")
            .agg(F.count(F.when(F.col("_s").isNull() | F.col("_t").isNull(), 1)).cast("long")))
    no_pt = vertices.agg(F.count(F.when(F.col("lon").isNull() | F.col("lat").isNull(), 1)).cast("long"))
    return {"edge_id_repeated": _repeated_rows(edges, edge_id),
            "vertex_id_repeated": _repeated_rows(vertices, "id"),
            "edge_end_not_vertex": ends, "vertex_without_point": no_pt}


#: (edge id, source, target) columns of each standard network's edge table.
EDGE_KEYS = {"pedestrian": ("id", "source_node_id", "target_node_id"),
             "waterway": ("id", "source_node_id", "target_node_id"),
             "power": ("id", "source_node_id", "target_node_id"),
             "road": ("gid", "source", "target")}


def store_network(spark: SparkSession, folder: str, label: str, net: Network, keys: tuple[str, str, str]) -> str:
    """Store a built network in a folder of its own, with the ids of its ways, check its keys, and return the folder."""
    out = work_path(spark, "networks", _digest(os.path.abspath(folder)), label, uuid.uuid4().hex[:12])
    save_network(net.vertices, net.edges, out)
    save_table(net.stages.used.select("id"), f"{out}/ways")
    counts = check_network(*load_network(spark, out), *keys)
    bad = {k: v for k, v in counts.items() if k != "vertex_without_point" and v}
    if bad:
        raise KeyViolation(f"{label} network at {out}: {bad}")
    return out


def network_folder(spark: SparkSession, folder: str, name: str, canals: bool = False, **options) -> str:
    """Folder of the stored network ``name`` built from the extract in ``folder``."""
    key = (*_state(spark, folder), name, canals, tuple(sorted(options.items())))
    if key not in _BUILT:
        nodes, ways = current_tables(spark, folder)
        if canals:
            ways = with_canals(spark, folder, ways)
        label = "-".join([name, *(["canals"] if canals else []), *(str(v) for _, v in sorted(options.items()))])
        _BUILT[key] = store_network(spark, folder, label, standard_network(nodes, ways, name, **options),
                                    EDGE_KEYS.get(name, EDGE_KEYS["pedestrian"]))
    return _BUILT[key]


def stored_network(spark: SparkSession, folder: str, name: str, **options) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` of a stored standard network."""
    return load_network(spark, network_folder(spark, folder, name, **options))
