"""Removal of passages that stand in an earlier document.

A suffix tree over all texts would show every repeated passage as an inner node
that is deep enough: the suffixes below it start with the same words.  Such a
tree fits in no memory, so suffixes are split by their first words, and each
group builds its part of the tree alone.  Where many suffixes start alike, the
group takes more words into account, until it is small enough.  Only nodes at
the depth of a passage matter here, so a group orders its suffixes by the hash
of that many words, and equal neighbours are the suffixes of one node.

Each node keeps the passage in the document with the least id.  Consecutive
windows that are removed make up a maximal repeat.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.tables import column, id_and_text, read_table, slices, texts, with_computed_columns

#: Words that make a passage.
PASSAGE_WORDS = 13
#: Suffixes that a group should have at most, and words that a task takes in before it sends them on.
GROUP_SUFFIXES = 1_000_000
WORDS_AT_ONCE = 1_000_000
#: First words are counted in so many classes, by their hash.
CLASS_BITS = 12
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
KEY_BYTES = 7
NO_ID = -(1 << 63)
WORD = re.compile(rb"[^\x20\x09-\x0d]+")
#: Places of windows, compressed: for each of ``docs`` documents its id, a checksum of its text and its number of
#: places, then the steps from each of ``places`` places to the next.
PLACES = "docs int, places int, packed binary"


def prefix_lengths(words: int) -> list[int]:
    """1, 2, 4 ... and ``words`` itself."""
    return [1 << b for b in range(words.bit_length()) if 1 << b < words] + [words]


def prefix_hashes(hashes: np.ndarray, words: int) -> dict[int, np.ndarray]:
    """Hashes of the first 1, 2, 4 ... ``words`` words from each place on, from those of single words."""
    n = len(hashes)
    power = lambda k: np.uint64(pow(BASE, k, 1 << 64))
    longest = {1: np.append(hashes, np.zeros(words, np.uint64))}
    for k in prefix_lengths(words)[1:-1]:
        half = longest[k // 2]
        longest[k] = half[:-k // 2] * power(k // 2) + half[k // 2:]
    out, whole, at = {k: h[:n] for k, h in longest.items()}, np.zeros(n, np.uint64), 0
    for k in sorted(longest, reverse=True):
        while at + k <= words:
            whole = whole * power(k) + longest[k][at:at + n]
            at += k
    return out | {words: whole}


def classes(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * MIX) >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


class Block:
    """The suffixes of some documents, with at least ``words`` words each."""

    def __init__(self, ids: list, checks: list[int], hashes: list[np.ndarray], words: int):
        self.ids = np.array([NO_ID if i is None else i for i in ids], np.int64)
        self.checks = np.array(checks, np.int32)
        lengths = np.fromiter(map(len, hashes), np.int64, len(hashes))
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        own = np.flatnonzero(place + words <= np.repeat(lengths, lengths))
        self.prefixes = {k: h[own] for k, h in prefix_hashes(np.concatenate(hashes), words).items()}
        self.doc = np.repeat(np.arange(len(hashes)), lengths)[own]
        self.place = place[own]


def blocks(batches, words: int):
    """Documents of a task in blocks that fit in memory."""
    import xxhash

    ids, checks, hashes, size = [], [], [], 0
    for batch in slices(batches):
        check = batch.column(2).to_pylist()
        for doc_id, c, text in zip(batch.column(0).to_pylist(), check, texts(batch)):
            own = text.encode().split()
            if len(own) < words:
                continue
            ids.append(doc_id)
            checks.append(c)
            hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)))
            size += len(own)
            if size >= WORDS_AT_ONCE:
                yield Block(ids, checks, hashes, words)
                ids, checks, hashes, size = [], [], [], 0
    if ids:
        yield Block(ids, checks, hashes, words)


def is_later(nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id shares the node, for each suffix."""
    order = np.argsort(nodes, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(nodes[order]) != 0)[:len(nodes)])
    later = np.zeros(len(nodes), bool)
    if len(first):
        own = ids[order]
        later[order] = own > np.repeat(np.minimum.reduceat(own, first), np.diff(first, append=len(own)))
    return later


def pack_places(ids: np.ndarray, checks: np.ndarray, places: np.ndarray) -> list:
    """One row of ``PLACES`` from the id, checksum and place of each window, ordered by document."""
    first = np.flatnonzero(np.append(True, (np.diff(ids) != 0) | (np.diff(checks) != 0)))
    parts = (np.diff(ids[first], prepend=0).astype("<i8"), checks[first].astype("<i4"),
             np.diff(first, append=len(ids)).astype("<i4"), np.diff(places, prepend=0).astype("<i4"))
    return [len(first), len(ids), pa.compress(b"".join(p.tobytes() for p in parts), codec="zstd", asbytes=True)]


def unpack_places(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id, checksum and place of each window in rows of ``PLACES``."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))]
    for row in rows:
        n, m = row["docs"], row["places"]
        packed = pa.decompress(row["packed"], 16 * n + 4 * m, codec="zstd", asbytes=True)
        counts = np.frombuffer(packed, "<i4", n, 12 * n)
        parts.append((np.repeat(np.cumsum(np.frombuffer(packed, "<i8", n)), counts),
                      np.repeat(np.frombuffer(packed, "<i4", n, 8 * n), counts),
                      np.cumsum(np.frombuffer(packed, "<i4", m, 16 * n), dtype=np.int64)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def dealt_by_document(ids: np.ndarray, checks: np.ndarray, places: np.ndarray, groups: int) -> list[list]:
    """Windows in rows of a group's number and ``PLACES``; a hash of the document's id picks the group."""
    part = (ids.view(np.uint64) * MIX >> np.uint64(20)) % np.uint64(groups)
    order = np.lexsort((places, checks, ids, part))
    return [[int(part[own[0]]), *pack_places(ids[own], checks[own], places[own])]
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(own)]


def _table(rows: list, **types: pa.DataType) -> dict:
    return {"arrays": [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types.values())],
            "names": list(types)}


PLACE_TYPES = {"docs": pa.int32(), "places": pa.int32(), "packed": pa.binary()}


def count_prefixes(docs: DataFrame, words: int) -> tuple[int, dict[int, np.ndarray]]:
    """Number of suffixes, and for each prefix length which classes of first words are too many for one group."""
    lengths = prefix_lengths(words)[:-1]

    def run(batches):
        counts = {k: np.zeros(1 << CLASS_BITS, np.int64) for k in lengths}
        for block in blocks(batches, words):
            for k in lengths:
                counts[k] += np.bincount(classes(block.prefixes[k]), minlength=1 << CLASS_BITS)
        for k, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(**_table(list(zip([k] * len(used), used, own[used])),
                                                      k=pa.int32(), c=pa.int32(), n=pa.int64()))

    total, full = 0, {k: np.zeros(1 << CLASS_BITS, bool) for k in lengths}
    for r in docs.mapInArrow(run, "k int, c int, n long").groupBy("k", "c").agg(F.sum("n").alias("n")).collect():
        total += r["n"] * (r["k"] == 1)
        full[r["k"]][r["c"]] = r["n"] > GROUP_SUFFIXES / 16
    return total, full


def repeated_windows(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``id``, ``check``, ``places array<int>``: where windows of ``words`` words start that also stand
    in a document with a smaller id.  ``docs`` has ``doc_id``, ``text`` and an integer ``check`` of the text."""
    total, full = count_prefixes(docs, words)
    groups = total // GROUP_SUFFIXES + 1

    def route(batches):
        for block in blocks(batches, words):
            node, ids, checks = block.prefixes[words], block.ids[block.doc], block.checks[block.doc]
            later = is_later(node, ids)
            # Settled here: a smaller document of this block has the same words.  So a passage in
            # very many documents reaches its group once from each block.
            rows = [[*row, None] for row in dealt_by_document(ids[later], checks[later], block.place[later], groups)]
            left = np.flatnonzero(~later)
            start = node[left]
            for k in reversed(prefix_lengths(words)[:-1]):
                prefix = block.prefixes[k][left]
                start = np.where(full[k][classes(prefix)], start, prefix)
            group = ((start * MIX >> np.uint64(20)) % np.uint64(groups)).astype(np.uint16 if groups < 1 << 16 else np.int64)
            order = np.argsort(group, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                if len(own):
                    of = left[own]
                    keys = np.ascontiguousarray(node[of].astype("<u8").view(np.uint8).reshape(-1, 8)[:, -KEY_BYTES:])
                    rows.append([int(group[own[0]]), *pack_places(ids[of], checks[of], block.place[of]), keys.tobytes()])
            yield pa.RecordBatch.from_arrays(**_table(rows, part=pa.int32(), **PLACE_TYPES, keys=pa.binary()))

    def settle(table):
        rows = table.to_pylist()
        ids, checks, places = unpack_places([r for r in rows if r["keys"] is not None])
        keys = np.zeros((len(ids), 8), np.uint8)
        keys[:, -KEY_BYTES:] = np.frombuffer(b"".join(r["keys"] or b"" for r in rows), np.uint8).reshape(-1, KEY_BYTES)
        later = is_later(keys.view("<u8").ravel(), ids)
        known = unpack_places([r for r in rows if r["keys"] is None])
        ids, checks, places = (np.append(a[later], b) for a, b in zip((ids, checks, places), known))
        return pa.Table.from_arrays(**_table(dealt_by_document(ids, checks, places, groups), part=pa.int32(), **PLACE_TYPES))

    def gather(table):
        ids, checks, places = unpack_places(table.to_pylist())
        order = np.lexsort((places, checks, ids))
        ids, checks, places = ids[order], checks[order], places[order].astype(np.int32)
        first = np.flatnonzero(np.append(True, (np.diff(ids) != 0) | (np.diff(checks) != 0))[:len(ids)])
        return pa.Table.from_arrays(
            [pa.array(ids[first]), pa.array(checks[first]),
             pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)), pa.array(places))],
            names=["id", "check", "places"])

    return (docs.mapInArrow(route, f"part int, {PLACES}, keys binary").groupBy("part").applyInArrow(settle, f"part int, {PLACES}")
            .groupBy("part").applyInArrow(gather, "id long, check int, places array<int>"))


def cut(data: bytes, places: np.ndarray, words: int) -> tuple[bytes, int, int]:
    """``data`` without the windows that start at ``places``, the number of its words, and of those cut.

    What is left keeps its white space, up to the next word that stays.
    """
    spans = [m.span() for m in WORD.finditer(data)]
    steps = np.zeros(len(spans) + 1, np.int64)
    np.add.at(steps, places, 1)
    np.add.at(steps, places + words, -1)
    gone = np.cumsum(steps) > 0
    gone[-1] = False
    turns = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
    starts = [s for s, _ in spans] + [len(data)]
    kept, at = [], 0
    for i, j in zip(turns[::2], turns[1::2]):
        kept.append(data[at:starts[i]])
        at = starts[j]
    return b"".join([*kept, data[at:]]), len(spans), int(gone.sum())


def without_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with each repeated passage cut from ``text``, and ``n_words``, ``n_removed``.

    A passage is a run of ``words`` or more words (not ASCII white space) that
    also stands in a document with a smaller ``doc_id``, in the texts as they
    were given.  A document stays even if nothing of its text is left.  Rows
    that share an id aren't earlier than each other.
    """
    key, check, places = "_passage_id", "_passage_check", "_passage_places"
    text = F.coalesce("text", F.lit(""))
    found = repeated_windows(docs.select("doc_id", "text", F.hash(text).alias("check")), words).toDF(key, check, places)
    rows = docs.select(*[column(c) for c in docs.columns], F.coalesce("doc_id", F.lit(NO_ID)).alias(key), F.hash(text).alias(check))

    def start():
        def run(batch):
            given = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("text", places))
            out = []
            for text, own in zip(*given):
                if own:
                    left, n, gone = cut(text.encode(), np.array(own), words)
                    out.append((left.decode(), n, gone))
                else:
                    out.append((text, len((text or "").encode().split()), 0))
            return list(zip(*out)) or [[], [], []]

        return run

    cleaned = with_computed_columns(rows.join(found, [key, check], "left"), "text string, n_words long, n_removed long", start)
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    return cleaned.select(*[column(c) for c in kept], "n_words", "n_removed")


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many were cut, and a digest of those that stay."""
    cleaned = without_repeated_passages(id_and_text(read_table(spark, folder, "documents")))
    one_space = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(one_space, 256).alias("kept_sha256"))
