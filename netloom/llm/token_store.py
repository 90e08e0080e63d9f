"""Token ids in packed blocks, in document order.

A store is a Parquet folder with one row per block.  A block holds whole
documents: their token ids, one after the other, each in as few bits as the
vocabulary needs, with the documents' ids and the places where they end.  Any
stretch of a block is unpacked with a few numpy steps and without the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.bpe import worker_encoder
from netloom.llm.tables import id_and_text, read_table, slices, texts
from netloom.session import scratch_path

END_OF_DOCUMENT = 2
#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 18
BLOCKS = "shard int, first long, n_ids long, bits int, doc_ids array<long>, ends array<long>, packed binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    each = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return each[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(each, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, reading only the bytes they lie in."""
    first = start * bits // 8
    if bits % 8 == 0:
        each = np.zeros((stop - start, 4), np.uint8)
        each[:, :bits // 8] = np.frombuffer(packed, np.uint8, each.shape[0] * bits // 8, first).reshape(-1, bits // 8)
        return each.view("<u4").ravel()
    own = np.unpackbits(np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first), bitorder="little")
    skip = start * bits - first * 8
    own = own[skip:skip + (stop - start) * bits].reshape(-1, bits)
    whole = np.zeros((stop - start, 32), np.uint8)
    whole[:, :bits] = own
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode documents (``doc_id``, ``text``) and write their ids in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text has only that.
    Null ids come first.  Documents with equal ids stay neighbours.
    """
    def run(batches):
        shard, first, encoder = TaskContext.get().partitionId(), 0, None
        doc_ids, parts, size = [], [], 0

        def block():
            bits = max(1, (len(encoder.tokens) - 1).bit_length(), int(end_id).bit_length())
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in
                 ((shard, pa.int32()), (first, pa.int64()), (size, pa.int64()), (bits, pa.int32()),
                  (doc_ids, pa.list_(pa.int64())), (np.cumsum([len(p) for p in parts]), pa.list_(pa.int64())),
                  (b"".join(packed_parts(parts, bits)), pa.binary()))],
                names=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in slices(batches):
            encoder = encoder or worker_encoder(tokenizer_file)
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch)):
                ids = np.append(encoder.encode(text), np.uint32(end_id))
                doc_ids.append(doc_id)
                parts.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    first, doc_ids, parts, size = first + size, [], [], 0
        if parts:
            yield block()

    (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, BLOCKS).write.parquet(path))


def packed_parts(parts: list[np.ndarray], bits: int):
    """The packed bytes of ``parts`` end to end, made from multiples of eight ids at a time."""
    ids = np.concatenate(parts)
    for lo in range(0, len(ids), BLOCK_IDS):
        yield pack_ids(ids[lo:lo + BLOCK_IDS], bits)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` as little-endian 32-bit integers."""
    blocks = spark.read.parquet(path)
    # One row for each task that wrote, whatever the number of documents.
    before, shards = 0, []
    for r in blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect():
        shards.append((r["shard"], before))
        before += r["n"]
    placed = blocks.join(F.broadcast(spark.createDataFrame(shards, "shard int, before long")), "shard")

    def run(batches):
        for batch in slices(batches, 1):
            block = batch.to_pylist()[0]
            starts = [0, *block["ends"][:-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()),
                 pa.array([block["before"] + block["first"] + s for s in starts], pa.int64()),
                 pa.array([e - s for s, e in zip(starts, block["ends"])], pa.int64()),
                 pa.array([unpack_ids(block["packed"], block["bits"], s, e).tobytes()
                           for s, e in zip(starts, block["ends"])], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read them back, and give each
    document's place in the store and a checksum of its ids."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
