"""Training sequences that never cross a document.

Each document's token ids are cut into pieces whose lengths are powers of two:
as many of the full sequence length as fit, then one piece for each binary
digit of what is left.  Every piece is a training sequence of its own, so none
needs padding and no token attends to another document.  Pieces of one length
form a bucket; a training job draws each batch from a single bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.bpe import worker_encoder
from netloom.llm.tables import id_and_text, read_table, slices, texts

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
PIECES = ("doc_id long, start long, length long, doc_tokens long, bucket int, sequence_id long, "
          "offset long, ids binary")


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, none over ``longest``, largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, longest: int = SEQUENCE_LENGTH,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row for each piece of each document (``doc_id``, ``text``).

    ``ids`` holds the piece's token ids as little-endian 32-bit integers, and
    ``start`` its place in the document, whose ``doc_tokens`` include the end
    id.  ``bucket`` is the power of two of its length.  ``sequence_id`` is
    unique, and ascending ids go through one bucket after the other.  A null or
    empty text gives one piece with the end id only.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")

    def run(batches):
        encoder, made = None, 0
        task = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            encoder = encoder or worker_encoder(tokenizer_file)
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch)):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4").tobytes()
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, longest):
                    bucket = length.bit_length() - 1
                    rows.append((doc_id, start, length, total, bucket, bucket << 59 | task | made, 0,
                                 ids[4 * start:4 * (start + length)]))
                    start += length
                    made += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.int32()] + [pa.int64()] * 2 + [pa.binary()])],
                names=[c.split()[0] for c in PIECES.split(", ")])

    return id_and_text(docs).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return with_checksums(pack_documents(read_table(spark, folder, "documents")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket")
