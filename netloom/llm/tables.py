"""Shared steps of the text operators: columns, Arrow batches, stored tables."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows handled at once inside a task, so that memory follows the text of a few rows.
ROWS_AT_ONCE = 200


def column(name: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only the columns an operator reads, so that the scan skips the others."""
    return docs.select(*[column(c) for c in ("doc_id", "text", *more)])


def set_aside(docs: DataFrame, *read: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with new names for all columns but ``read``, so that none is replaced by a computed one, and the old columns."""
    names = {c: c if c in read else f"_own_{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*[column(c).alias(n) for c, n in names.items()]), [column(n).alias(c) for c, n in names.items()]


def kept_by_worker(key: tuple, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in each Python worker and used by all its tasks.

    Each task gets its own copy of this package's functions and globals, so the
    object is held by a module that belongs to the process.
    """
    held = vars(sys.modules.setdefault("netloom_worker", ModuleType("netloom_worker")))
    if key not in held:
        held[key] = make()
    return held[key]


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    return [t or "" for t in batch.column(batch.schema.get_field_index(name)).to_pylist()]


def with_computed_columns(rows: DataFrame, schema: str,
                          start: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """``rows`` with columns computed from batches of them.

    ``schema`` names the new columns.  ``start`` runs once in each task and
    returns the function that turns a batch into one list or array of values
    per new column.  Input columns named like a new one are replaced.
    """
    added = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in added}
    kept = [f for f in rows.schema if f.name.lower() not in names]

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        types, compute = [to_arrow_type(f.dataType) for f in added], None
        for batch in slices(batches):
            compute = compute or start()
            values = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
                + [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types, strict=True)],
                names=[f.name for f in kept] + [f.name for f in added])

    return rows.mapInArrow(run, T.StructType([*kept, *added]))


def with_text_columns(docs: DataFrame, schema: str, start: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """``docs`` with columns computed from lists of its texts (see ``with_computed_columns``)."""
    def begin():
        compute = start()
        return lambda batch: compute(texts(batch))

    return with_computed_columns(docs, schema, begin)
