"""Storing result tables and networks.

Tables are Parquet folders.  ``save_table`` replaces or appends; a network is
one folder holding ``edges`` and ``vertices``.  ``RunTable`` gives a table
all-or-nothing runs: each run writes a folder of its own and becomes visible
only when its commit marker is created, so a stopped run leaves nothing a
reader can see and a rerun never duplicates rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netloom.functions.geometry import grid_cell
from netloom.session import scratch_path


def save_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing (``overwrite``) or adding to (``append``) it."""
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: cuts the lineage,
    and later steps do not compute it again or depend on one executor."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _tag_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def tags_to_json(df: DataFrame) -> DataFrame:
    """Map columns as JSON text (null stays null)."""
    return df.withColumns({c: F.to_json(c) for c in _tag_columns(df)})


def tags_from_json(df: DataFrame, columns: list[str]) -> DataFrame:
    schema = T.MapType(T.StringType(), T.StringType())
    return df.withColumns({c: F.from_json(c, schema) for c in columns})


def save_network(vertices: DataFrame, edges: DataFrame, folder: str, tags_as_json: bool = False) -> None:
    """Write a network's ``edges`` and ``vertices`` under one folder, replacing it.

    With ``tags_as_json`` the tag maps are stored as JSON text, which any
    reader (and other engines) can load.
    """
    if tags_as_json:
        vertices, edges = tags_to_json(vertices), tags_to_json(edges)
    save_table(edges, f"{folder}/edges")
    save_table(vertices, f"{folder}/vertices")


def load_network(spark: SparkSession, folder: str, json_tags: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` of a stored network; ``json_tags`` columns are parsed back to maps."""
    vertices = spark.read.parquet(f"{folder}/vertices")
    edges = spark.read.parquet(f"{folder}/edges")
    if json_tags:
        vertices = tags_from_json(vertices, [c for c in json_tags if c in vertices.columns])
        edges = tags_from_json(edges, [c for c in json_tags if c in edges.columns])
    return vertices, edges


def with_spatial_cell(df: DataFrame, geom_col: str, cell_e7: int) -> DataFrame:
    """Add bounding-box columns and the grid cell of each line's first point."""
    pts = F.col(geom_col)
    lons = F.transform(pts, lambda p: p["lon_e7"])
    lats = F.transform(pts, lambda p: p["lat_e7"])
    first = F.col(geom_col)[0]
    return df.withColumns({
        "min_lon_e7": F.array_min(lons), "max_lon_e7": F.array_max(lons),
        "min_lat_e7": F.array_min(lats), "max_lat_e7": F.array_max(lats),
        "cell_x": grid_cell(first["lon_e7"], cell_e7), "cell_y": grid_cell(first["lat_e7"], cell_e7),
    })


def save_spatial_layout(df: DataFrame, path: str, geom_col: str = "geom", cell_e7: int = 1_000_000,
                        files: int | None = None) -> DataFrame:
    """Store rows clustered by spatial cell so spatial filters skip files.

    Rows are range-partitioned by (cell_x, cell_y) and sorted within each file,
    and each row carries its bounding box; Parquet keeps min/max statistics per
    row group, so a filter on the box columns reads only the files and row
    groups whose cells it touches.
    """
    laid = with_spatial_cell(df, geom_col, cell_e7)
    n = files or df.sparkSession.sparkContext.defaultParallelism
    laid = laid.repartitionByRange(n, "cell_x", "cell_y").sortWithinPartitions(
        "cell_x", "cell_y", "min_lon_e7", "min_lat_e7")
    laid.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class RunTable:
    """A result table that changes only by whole committed runs.

    Layout: ``<path>/runs/<run_id>/`` holds each run's rows and
    ``<path>/commits/<run_id>`` marks a finished run.  Readers see the rows of
    the latest run, once it is committed.  Starting a run drops earlier results
    from sight at once; a run stopped before its commit is never visible, so a
    restart begins from scratch without repeats.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def begin(self) -> str:
        """Start a run and return its id; from now on, earlier results aren't visible."""
        runs = self._names("runs")
        run_id = f"{int(runs[-1].split('-')[0]) + 1 if runs else 1:012d}-{uuid.uuid4().hex[:8]}"
        jvm, fs = self._fs()
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{self.path}/runs/{run_id}"))
        return run_id

    def append(self, run_id: str, rows: DataFrame) -> None:
        """Add rows to an open run (rows of an empty result add nothing)."""
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("append").parquet(f"{self.path}/runs/{run_id}")

    def commit(self, run_id: str) -> None:
        jvm, fs = self._fs()
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits/{run_id}")
        fs.create(marker, False).close()

    def _names(self, kind: str) -> list[str]:
        jvm, fs = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def read(self) -> DataFrame:
        runs = self._names("runs")
        if not runs or runs[-1] not in self._names("commits"):
            return self.spark.createDataFrame([], self.schema)
        latest = runs[-1]
        jvm, fs = self._fs()
        run_dir = jvm.org.apache.hadoop.fs.Path(f"{self.path}/runs/{latest}")
        has_rows = any(s.getPath().getName().endswith(".parquet") for s in fs.listStatus(run_dir))
        if not has_rows:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/runs/{latest}")

    def write_run(self, rows: DataFrame) -> str:
        """Write one complete run and commit it."""
        run_id = self.begin()
        self.append(run_id, rows)
        self.commit(run_id)
        return run_id
