"""Fixity audit of replicated web archives (WARC files) by hash trees.

Each replica has a tree of digests: one for every record, one for every range
of offsets in an archive, over the digests of its records in order, and so on
up to a root.  Two replicas agree if their roots do.  Where roots differ, only
the branches that differ are followed down, to the damaged records.  Trees are
small tables, so replicas at different sites are compared without their data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netloom.sources.store import stored

#: Bytes of an archive under one lowest range, and ranges under one node above.
RANGE_BYTES = 1 << 16
CHILDREN = 256
#: Level 0 has the records, level 1 the lowest ranges; a root covers a terabyte of an archive.
TOP = 4


def _width(level: int) -> int:
    return RANGE_BYTES if level == 1 else CHILDREN


def _above(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of ``level`` over those one level below."""
    own = F.array_sort(F.collect_list(F.struct("slot", "digest")))
    return (nodes.groupBy("archive", F.floor(F.col("slot") / _width(level)).alias("slot"))
            .agg(F.sha2(F.to_json(own), 256).alias("digest"))
            .select("archive", F.lit(level).alias("level"), "slot", "digest"))


def hash_tree(records: DataFrame) -> DataFrame:
    """``archive``, ``level``, ``slot``, ``digest`` for every node over ``records``.

    ``records`` has ``archive``, ``position`` (the record's offset there) and
    ``record`` (its bytes).  At level 0, ``slot`` is the position.  A null
    record counts as damaged beyond reading and has a digest of its own, and a
    null archive name or position is a place like any other.  Records that are
    repeated at one place all count.
    """
    leaves = stored(records.select(
        "archive", F.lit(0).alias("level"), F.col("position").cast("long").alias("slot"),
        F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("unreadable")).alias("digest")), "record-digests")
    ranges = stored(_above(leaves, 1), "range-digests")
    above = [_above(ranges, 2)]
    for k in range(3, TOP + 1):
        above.append(_above(above[-1], k))
    return leaves.union(ranges).union(stored(reduce(DataFrame.union, above), "tree-digests"))


def damaged_records(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive``, ``position``, ``status``, ``expected``, ``found`` for records that differ between two trees.

    ``status`` is ``missing`` if only ``tree`` has a record at that place,
    ``extra`` if only ``replica`` has, and else ``changed``.  Each place is
    compared by all records that stand there.
    """
    suspect = None
    for level in range(TOP, -1, -1):
        sides = []
        for side, name in ((tree, "expected"), (replica, "found")):
            nodes = side.filter(F.col("level") == level)
            if suspect is not None:
                parent = F.floor(nodes["slot"] / _width(level + 1))
                nodes = nodes.join(suspect, nodes["archive"].eqNullSafe(suspect["of"]) & parent.eqNullSafe(suspect["under"]), "left_semi")
            sides.append(nodes.groupBy("archive", "slot").agg(F.concat_ws(" ", F.sort_array(F.collect_list("digest"))).alias(name)))
        a, b = (s.select(F.struct("archive", "slot").alias("at"), s.columns[2]) for s in sides)
        differ = stored(a.join(b, "at", "full").filter(~F.col("expected").eqNullSafe(F.col("found"))), "differing-digests")
        suspect = differ.select(F.col("at.archive").alias("of"), F.col("at.slot").alias("under"))
    return differ.select(F.col("at.archive").alias("archive"), F.col("at.slot").alias("position"),
                         F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra")
                         .otherwise("changed").alias("status"), "expected", "found")
