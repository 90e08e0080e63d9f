"""Exact ranked search of documents by the words of a text.

A score is an inner product: a query has a weight for each of its terms, and a
document a number that grows with the term's occurrences and falls with its
length.  Documents of a block stand in a ball tree.  No document of a ball can
score more than its centre does, plus the query's length times the ball's
radius, so the search opens balls from the highest bound on and stops when no
bound reaches the scores it has.  Bounds are rounded up; scores of the documents
in a leaf are whole numbers and exact.

Only terms of the queries matter to an inner product, so documents keep no other.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from netloom.llm.tables import id_and_text, read_table, slices
from netloom.sources.store import stored

#: Documents listed for each query.
BEST = 10
#: Queries searched together, documents in a tree, documents in a leaf.
QUERIES_AT_ONCE = 1_000
DOCS_AT_ONCE = 2_048
LEAF = 32
#: Dimensions of the balls.  Terms beyond so many share some, which can only raise a bound.
DIMENSIONS = 2_048
#: How much of a document's weight depends on its length, in hundredths.
LENGTH_SHARE = 75
NO_ID = -(1 << 63)


def _term_bytes() -> bytes:
    """ASCII letters in lower case, digits and all bytes beyond ASCII; a space for any other byte."""
    return bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


TERM_BYTES = _term_bytes()


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Queries:
    """Some queries: ids, and the terms of each with their number in ``numbers`` and occurrences."""

    ids: list
    numbers: dict[bytes, int]
    counts: list[dict[int, int]]


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """Distinct ``item_id``, ``text`` rows, up to ``QUERIES_AT_ONCE`` at a time."""
    block = Queries([], {}, [])
    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator():
        block.ids.append(row["item_id"])
        block.counts.append(Counter(block.numbers.setdefault(t, len(block.numbers)) for t in terms(row["text"])))
        if len(block.ids) == QUERIES_AT_ONCE:
            yield block
            block = Queries([], {}, [])
    if block.ids:
        yield block


#: Documents of a block: how many have a term, how many terms these have; then for each document with a term of the
#: queries its id, its number of terms and of different query terms; then these terms' numbers and occurrences.
COUNTED = {"n_docs": pa.int64(), "n_terms": pa.int64(), "ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
           "sizes": pa.list_(pa.int32()), "terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
COUNTED_DDL = ("n_docs long, n_terms long, ids array<long>, lengths array<long>, sizes array<int>, terms array<int>, "
               "counts array<int>")


def counted_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Blocks of ``docs`` with their counts of the given terms (see ``COUNTED``)."""
    def run(batches):
        for batch in slices(batches, DOCS_AT_ONCE):
            n_docs, n_terms, ids, lengths, sizes, found, counts = 0, 0, [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = terms(text)
                n_docs, n_terms = n_docs + bool(own), n_terms + len(own)
                known = Counter(map(numbers.get, own))
                known.pop(None, None)
                if known:
                    ids.append(NO_ID if doc_id is None else doc_id)
                    lengths.append(len(own))
                    sizes.append(len(known))
                    found.extend(known)
                    counts.extend(known.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip((n_docs, n_terms, ids, lengths, sizes, found, counts), COUNTED.values())],
                names=list(COUNTED))

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, COUNTED_DDL)


def term_weights(counted: DataFrame, n_docs: int, n_numbers: int) -> np.ndarray:
    """A weight for each term, which falls with the number of documents that hold it."""
    def run(batches):
        total = np.zeros(n_numbers, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_numbers)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], names=["term", "n"])

    held = np.zeros(n_numbers, np.int64)
    for row in counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row["term"]] = row["n"]
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


class BallTree:
    """Balls around ever smaller halves of some vectors, the rows of ``x``."""

    def __init__(self, x: np.ndarray):
        self.order = np.arange(len(x))
        self.spans: list[tuple[int, int]] = []
        self.parts: list[tuple[int, int] | None] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self._add(x, 0, len(x))

    def _add(self, x: np.ndarray, start: int, end: int) -> int:
        own, node = x[self.order[start:end]], len(self.spans)
        centre = own.mean(0)
        off = ((own - centre) ** 2).sum(1)
        self.spans.append((start, end))
        self.centres.append(centre)
        self.radii.append(math.sqrt(off.max()))
        self.parts.append(None)
        if end - start > LEAF:
            # Halves along the line from a far vector to the one farthest from it.
            one = own[off.argmax()]
            other = own[((own - one) ** 2).sum(1).argmax()]
            half = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own @ (other - one), half)]
            del own, off
            self.parts[node] = self._add(x, start, start + half), self._add(x, start + half, end)
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ball, a number that no inner product with a vector in the ball exceeds."""
        length = np.sqrt((queries ** 2).sum(1))
        # Far more than the rounding errors of sums of so many products.
        return (queries @ np.array(self.centres).T + np.outer(length, self.radii)) * (1 + 1e-9) + 1


class Block:
    """The documents of one row of ``counted_terms``, in a ball tree."""

    def __init__(self, row: dict, n_docs: int, n_terms: int, weights: np.ndarray):
        ids, lengths, sizes, found, counts = (np.array(row[c], np.int64) for c in list(COUNTED)[2:])
        long = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // n_terms
        values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(long, sizes))
        x = np.zeros((len(ids), min(DIMENSIONS, len(weights))))
        np.add.at(x, (np.repeat(np.arange(len(ids)), sizes), found % DIMENSIONS), np.sqrt(weights[found]) * values)
        self.tree = BallTree(x)
        order = self.tree.order
        # Terms and values of each document, in the order of the tree.
        begins = np.cumsum(sizes) - sizes
        self.ids, self.sizes = ids[order], sizes[order]
        self.begins = np.append(0, np.cumsum(self.sizes))
        moved = np.arange(len(found)) + np.repeat(begins[order] - self.begins[:-1], self.sizes)
        self.found, self.values = found[moved], values[moved]

    def search(self, weights: np.ndarray, bounds: list[float], best: list[tuple[int, int]]) -> None:
        """Put documents that belong there into ``best``, a heap of ``BEST`` pairs of score and negative id."""
        tree = self.tree
        open_ = [(-bounds[0], 0)]
        while open_:
            bound, node = heapq.heappop(open_)
            if len(best) == BEST and -bound < best[0][0]:
                return
            if tree.parts[node]:
                for part in tree.parts[node]:
                    heapq.heappush(open_, (-bounds[part], part))
                continue
            start, end = tree.spans[node]
            a, b = self.begins[start], self.begins[end]
            scores = np.add.reduceat(weights[self.found[a:b]] * self.values[a:b], self.begins[start:end] - a)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == BEST else 1)).tolist():
                pair = int(scores[i]), -int(self.ids[start + i])
                if len(best) < BEST:
                    heapq.heappush(best, pair)
                elif pair > best[0]:
                    heapq.heapreplace(best, pair)


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``BEST`` documents for each row of ``items`` (``item_id``, ``text``).

    Only scores above 0 count; equal scores rank by ``doc_id``, a null one
    first.  Repeated rows of ``items`` count once, repeated documents each.
    All queries of a block are searched in one pass over the documents.
    """
    id_type = items.schema["item_id"].dataType
    parts = [_best_for(docs, queries, id_type) for queries in query_blocks(items)]
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def _best_for(docs: DataFrame, queries: Queries, id_type: T.DataType) -> DataFrame:
    counted = stored(counted_terms(docs, queries.numbers), "terms")
    totals = counted.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 0
    weights = term_weights(counted, n_docs, len(queries.numbers))
    counts = queries.counts

    def run(batches):
        own = np.zeros((len(counts), len(weights)), np.int64)
        for i, row in enumerate(counts):
            own[i, list(row)] = list(row.values())
        folded = np.zeros((len(counts), min(DIMENSIONS, len(weights))))
        for start in range(0, len(weights), DIMENSIONS):
            part = own[:, start:start + DIMENSIONS] * np.sqrt(weights[start:start + DIMENSIONS])
            folded[:, :part.shape[1]] += part
        own *= weights
        best = [[] for _ in counts]
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["ids"]:
                    block = Block(row, n_docs, n_terms, weights)
                    for query, bounds, found in zip(own, block.tree.bounds(folded).tolist(), best):
                        block.search(query, bounds, found)
        rows = [(i, -neg, score) for i, found in enumerate(best) for score, neg in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)],
                                         names=["item", "doc_id", "score"])

    found = counted.mapInArrow(run, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ids = F.array(*map(F.lit, queries.ids)).cast(T.ArrayType(id_type))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= BEST)
            .select(F.get(ids, F.col("item").cast("int")).alias("item_id"), "rank",
                    F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return best_documents(id_and_text(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
