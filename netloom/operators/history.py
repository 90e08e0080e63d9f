"""Merging versioned extract rows and checking table keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_versions(df: DataFrame, key: str = "id", version: str = "version") -> DataFrame:
    """One row per ``key``: the row with the highest ``version``.

    Rows sharing key and version are identical, so exact repeats collapse to
    one, and taking ``max_by`` column by column picks values of one and the
    same row.  Per-column aggregates let Catalyst drop the columns a job does
    not read (a node lookup keeps only ids and coordinates, so its merge runs
    as a hash aggregate on fixed-width values).  ``max_by`` is a partial
    aggregate: each task keeps one row per key before the shuffle, so a key
    holding many rows cannot overload one task.  Column order and values are
    kept unchanged; the job is idempotent.
    """
    others = [c for c in df.columns if c != key]
    merged = df.groupBy(key).agg(*[
        (F.max(version) if c == version else F.max_by(c, version)).alias(c) for c in others])
    return merged.select(key, *others)


def key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values that are null or carried by more than one row, with row counts.

    All null keys together form one row with a null key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col(key).isNull() | (F.col("rows") > 1))
