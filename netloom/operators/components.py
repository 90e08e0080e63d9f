"""Connected components of a table of links, by repeated re-linking to minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netloom.sources.store import stored


def _to_minimum(links: DataFrame, label: str) -> DataFrame:
    """One round: every node's neighbours are tied to the least of them instead."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    # Larger neighbours move to the least node around; then each node passes its own links on in the same way.
    large = both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.filter("a <> b").distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a").select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
        F.struct(F.col("a"), F.col("low").alias("b")))).alias("l")).select("l.*")
    return stored(small.filter("a <> b").distinct(), label)


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``, longs).

    ``root`` is the least node that can be reached.  A node that is linked to
    nothing but itself has no row.  Rounds grow with the logarithm of the number
    of nodes, and each is written to the shared folder.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    digest = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == digest:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        digest = now
        links = _to_minimum(links, "links")
