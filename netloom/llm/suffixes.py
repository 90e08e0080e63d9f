"""Removal of text that repeats earlier text byte for byte, found with suffix arrays.

A window is a run of ``depth`` bytes.  Equal windows stand next to each other in
a suffix array.  One array over all texts would fit in no memory, so windows are
dealt to groups by content: of the shorter strings inside a window, the one with
the least hash picks the group.  Equal windows contain the same shorter strings
and so meet in one group.  Neighbouring windows mostly share that string, and
travel together as one stretch of text.

Most stretches share their string with no other, so only hashes are sent at
first, and text follows where two meet.  Each group sorts its stretches by
two-stage sorting (``sorted_suffixes``) and reads repeats from the common
prefixes of neighbours.  A shorter string that very many different stretches
contain, such as a stock phrase, would crowd a group; its windows are dealt out
one by one, by a hash of the whole window.  Hashes only pick groups: bytes
decide what is equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netloom.llm.tables import id_and_text, read_table, slices
from netloom.sources.store import stored

#: Bytes that make a repeat.
REPEAT_BYTES = 100
#: Text of the documents that are stored and handled together, and text of stretches and hashes that a group has on average.
BLOCK_BYTES = 3_000_000
GROUP_BYTES = 12_000_000
GROUP_HASHES = 2_000_000
#: Around more different stretches with one shorter string than this, windows are dealt out one by one.
CROWD = 20_000
#: Low bits of a string's hash that give way to its place in a block of text.
PLACE_BITS = 24
#: Around so many different stretches with one shorter string, windows are dealt out one by one.  Up to ``FEW`` in a
#: task don't count.
CROWD, FEW = 20_000, 15
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
HASH_BYTES = 5
NO_ID = -(1 << 63)


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), in order of their first ``depth`` bytes at least.

    Only suffixes smaller than the one that starts a byte later are sorted by
    comparing text.  Each other suffix is its first byte and a smaller suffix,
    so one scan over the array from its least entry on finds them in order: a
    bucket for each first byte is filled from the front as its entries turn up.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    turns = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rising = np.append(text[turns[:-1]] < text[turns[:-1] + 1], False)
    smaller = np.repeat(rising, np.diff(turns, prepend=-1))
    out = np.zeros(n, np.int64)
    ends = np.cumsum(np.bincount(text, minlength=256))
    starts = np.append(0, ends[:-1])
    direct = _sorted_directly(text, np.flatnonzero(smaller), depth)
    own = np.bincount(text[direct], minlength=256)
    out[np.arange(len(direct)) + np.repeat(ends - np.cumsum(own), own)] = direct
    filled = starts.copy()

    def put(byte: int, found: np.ndarray) -> None:
        out[filled[byte]:filled[byte] + len(found)] = found
        filled[byte] += len(found)

    put(text[-1], np.array([n - 1]))
    for byte in range(256):
        seen = starts[byte]
        while seen < filled[byte]:
            new = out[seen:filled[byte]]
            seen = filled[byte]
            before = new[new > 0] - 1
            put(byte, before[text[before] == byte])
        bucket = out[starts[byte]:ends[byte]]
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        sizes = np.bincount(first, minlength=256)
        at = np.cumsum(sizes) - sizes
        for other in np.flatnonzero(sizes):
            put(other, before[at[other]:at[other] + sizes[other]])
    return out


def eights(text: np.ndarray, more: int = 0) -> np.ndarray:
    """The eight bytes from each place on as a number that sorts like them; zeros follow the text."""
    out = np.concatenate([text, np.zeros(more + 8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out


def _sorted_directly(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in order of the ``depth`` bytes or more from there on, eight at a time."""
    words = eights(text, depth + 8)
    order = places[np.argsort(words[places], kind="stable")]
    new = np.append(True, np.diff(words[order]) != 0)[:len(order)]
    for skip in range(8, depth, 8):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        group, word = np.cumsum(new)[tied], words[order[tied] + skip]
        own = np.lexsort((word, group))
        order[tied], word = order[tied][own], word[own]
        new[tied] |= np.append(True, np.diff(word) != 0)
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, each suffix in ``order`` shares with the one before it (0 for the first)."""
    words = eights(text, depth + 8)
    shared = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for skip in range(0, depth, 8):
        off = words[order[open_] + skip] ^ words[order[open_ - 1] + skip]
        shared[open_] += sum((off < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        open_ = open_[off == 0]
    return np.minimum(shared, depth)


def string_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on; ``width`` is a power of two."""
    out, size = (text.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while size < width:
        out = out[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + out[size:]
        size *= 2
    out ^= out >> np.uint64(29)
    return out * MIX


def string_bytes(depth: int) -> int:
    """Length of the shorter strings.  Longer ones are rarer, but fewer windows in a row share one."""
    return 1 << (max(depth // 4, 1).bit_length() - 1)


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


class Stretches:
    """Stretches of text, with whole numbers for each (``FIELDS``) and its place in ``text``.

    A document is told by its id, its block and its number there, and documents are in this order.
    """

    FIELDS = ["id", "block", "doc", "start", "windows", "hash"]

    def __init__(self, text: bytes, at: np.ndarray, fields: np.ndarray):
        self.text, self.at, self.fields = text, at, fields

    def take(self, own: np.ndarray) -> Stretches:
        return Stretches(self.text, self.at[own], self.fields[:, own])

    def strings(self, depth: int) -> list[bytes]:
        text = self.text
        return [text[a:b] for a, b in zip(self.at.tolist(), (self.at + self.fields[4] + (depth - 1)).tolist())]

    def split_copies(self, depth: int) -> tuple[Stretches, Stretches]:
        """The first of each set of equal stretches, by document and place, and all others."""
        ordered = self.take(np.lexsort(self.fields[3::-1]))
        seen = set()
        new = np.fromiter((not (s in seen or seen.add(s)) for s in ordered.strings(depth)), bool, len(self.at))
        return ordered.take(new), ordered.take(~new)

    def spans(self) -> np.ndarray:
        """Block, document, start and number of windows, where stretches that follow each other are one."""
        block, doc, start, windows = own = self.fields[1:5, np.lexsort(self.fields[3:0:-1])]
        new = np.append(True, (np.diff(block) != 0) | (np.diff(doc) != 0) | (start[1:] != (start + windows)[:-1]))[:len(doc)]
        out = own[:, new]
        if len(doc):
            out[3] = np.add.reduceat(windows, np.flatnonzero(new))
        return out

    def parts(self, groups: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The groups that the hashes pick, and which stretches go to each."""
        part = ((self.fields[5].view(np.uint64) * MIX >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        own = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
        return part[[o[0] for o in own]] if own else part, own

    def packed(self, depth: int) -> bytes:
        """All of it in few bytes; see ``unpacked``."""
        steps = np.diff(self.fields, axis=1, prepend=0)
        steps[5] = self.fields[5]
        data = np.int64(len(self.at)).tobytes() + steps.tobytes() + b"".join(self.strings(depth))
        return np.int64(len(data)).tobytes() + pa.Codec("zstd", 5).compress(data, asbytes=True)


def unpacked(rows: list[bytes], depth: int) -> Stretches:
    """The stretches of several ``packed`` rows."""
    texts, fields = [], [np.zeros((6, 0), np.int64)]
    for row in rows:
        data = pa.decompress(row[8:], int.from_bytes(row[:8], "little"), codec="zstd", asbytes=True)
        n = int.from_bytes(data[:8], "little")
        steps = np.frombuffer(data, np.int64, 6 * n, 8).reshape(6, n)
        fields.append(np.vstack([np.cumsum(steps[:5], axis=1), steps[5:]]))
        texts.append(data[8 + 48 * n:])
    own = np.hstack(fields)
    lengths = own[4] + (depth - 1)
    return Stretches(b"".join(texts), np.cumsum(lengths) - lengths, own)


def stretches_of(texts: list[tuple[int, int, int, bytes]], block: int, depth: int) -> Stretches:
    """All windows of some texts, each with its document's id and number and the bytes that stand before it there."""
    width = string_bytes(depth)
    ids, docs, skipped = (np.array(c, np.int64) for c in list(zip(*texts))[:3])
    text = b"".join(t[3] for t in texts)
    lengths = np.fromiter((len(t[3]) for t in texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    hashes = string_hashes(np.frombuffer(text, np.uint8), width) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
    least = least_of_each(hashes | np.arange(len(hashes), dtype=np.uint64), depth - width + 1)
    counts = lengths - (depth - 1)
    own = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    least = least[begins[own] + place]
    # The first of equal strings counts, so no window of a stretch equals another one of it.
    first = np.flatnonzero(np.append(True, np.diff(least) != 0) | (place == 0))
    of, start = own[first], place[first]
    return Stretches(text, begins[of] + start, np.array([
        ids[of], np.full(len(of), block), docs[of], start + skipped[of], np.diff(first, append=len(least)),
        (least[first] >> np.uint64(PLACE_BITS)).astype(np.int64)]))


def rows_of(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def texts_of(rows: pa.Table) -> list[bytes]:
    return [t or b"" for t in rows["text"].cast(pa.binary()).to_pylist()]


def block_stretches(block: int, data: bytes, depth: int) -> tuple[Stretches, Stretches]:
    """``split_copies`` of a block's documents; very long texts are taken in parts, to limit memory."""
    rows, parts, held, size = rows_of(data), [], [], 0
    for number, (doc_id, text) in enumerate(zip(rows["doc_id"].to_pylist(), texts_of(rows))):
        for skip in range(0, len(text) - depth + 1, BLOCK_BYTES):
            held.append((NO_ID if doc_id is None else doc_id, number, skip, text[skip:skip + BLOCK_BYTES + depth - 1]))
            size += len(held[-1][3])
            if size > BLOCK_BYTES:
                parts.append(stretches_of(held, block, depth))
                held, size = [], 0
    if held:
        parts.append(stretches_of(held, block, depth))
    before = np.cumsum([0, *(len(p.text) for p in parts)])
    return Stretches(b"".join(p.text for p in parts), np.concatenate([np.zeros(0, np.int64), *(p.at + b for p, b in zip(parts, before))]),
                     np.hstack([np.zeros((6, 0), np.int64), *(p.fields for p in parts)])).split_copies(depth)


def stored_blocks(docs: DataFrame) -> DataFrame:
    """``block``, ``n_bytes`` and ``data``: rows of ``docs`` that are near each other, compressed."""
    def pack(held, size):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, held[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as stream:
            stream.write_table(pa.Table.from_batches(held).combine_chunks())
        return pa.RecordBatch.from_pydict({"n_bytes": [size], "data": [out.getvalue().to_pybytes()]})

    def run(batches):
        held, size = [], 0
        for batch in slices(batches):
            held.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield pack(held, size)
                held, size = [], 0
        if held:
            yield pack(held, size)

    packed = docs.mapInArrow(run, "n_bytes long, data binary")
    return stored(packed.select(F.monotonically_increasing_id().alias("block"), "n_bytes", "data"), "blocks")


def shared_strings(blocks: DataFrame, depth: int) -> DataFrame:
    """``block``, ``part``, ``codes``, ``n``: of each stretch that a block sent to a group, whether its shorter string is
    in no other (0), in others (1) or in a crowd of others (2), and how many aren't 0."""
    stretches = (blocks.agg(F.sum("n_bytes")).first()[0] or 0) * 2 // (depth - string_bytes(depth) + 2)
    groups = int(stretches // GROUP_HASHES) + 1

    def send(batches):
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, _ = block_stretches(block, data, depth)
                part, own = first.parts(groups)
                hashes = first.fields[5].astype("<i8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                yield pa.RecordBatch.from_pydict({"block": pa.array([block] * len(own), pa.int64()), "part": pa.array(part),
                                                  "hashes": pa.array([hashes[o].tobytes() for o in own], pa.binary())})

    def meet(table):
        rows = table["hashes"].to_pylist()
        hashes = np.zeros((sum(map(len, rows)) // HASH_BYTES, 8), np.uint8)
        hashes[:, :HASH_BYTES] = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, HASH_BYTES)
        _, which, counts = np.unique(hashes.view("<i8").ravel(), return_inverse=True, return_counts=True)
        codes = ((counts > 1) + (counts > CROWD).astype(np.uint8)).astype(np.uint8)[which]
        own = np.split(codes, np.cumsum([len(r) // HASH_BYTES for r in rows])[:-1])
        return pa.table({"block": table["block"], "part": table["part"],
                         "codes": pa.array([pa.compress(c.tobytes(), codec="zstd", asbytes=True) for c in own], pa.binary()),
                         "size": pa.array([len(c) for c in own], pa.int64()), "n": pa.array([int((c > 0).sum()) for c in own], pa.int64()),
                         "groups": pa.array([groups] * len(own), pa.int64())})

    return stored(blocks.select("block", "data").mapInArrow(send, "block long, part long, hashes binary").groupBy("part")
                  .applyInArrow(meet, "block long, part long, codes binary, size long, n long, groups long"), "shared")


def one_by_one(own: Stretches, depth: int) -> Stretches:
    """A stretch for each window, with a hash of the whole window."""
    import xxhash

    windows = own.fields[4]
    of = np.repeat(np.arange(len(windows)), windows)
    step = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    out = Stretches(own.text, own.at[of] + step, own.fields[:, of])
    out.fields[3] += step
    out.fields[4] = 1
    out.fields[5] = np.array([xxhash.xxh64_intdigest(s) for s in out.strings(depth)], np.uint64).view(np.int64)
    return out


SPANS = "block long, doc long, start long, windows long"


def _span_table(*spans: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(("block", "doc", "start", "windows"), np.hstack(spans))))


def repeated_spans(blocks: DataFrame, depth: int = REPEAT_BYTES) -> DataFrame:
    """``block``, ``doc``, ``start``, ``windows``: windows that also start earlier, as runs of such starts."""
    shared = shared_strings(blocks, depth)
    total = (shared.agg(F.sum("n")).first()[0] or 0) * (depth + (depth - string_bytes(depth)) // 2)
    groups = int(total // GROUP_BYTES) + 1

    def send(block, codes):
        first, copies = block_stretches(block["block"][0].as_py(), block["data"][0].as_py(), depth)
        rows = codes.sort_by("part").select(["codes", "size"]).to_pylist()
        code = np.frombuffer(b"".join(pa.decompress(r["codes"], r["size"], codec="zstd", asbytes=True) for r in rows), np.uint8)
        # The codes came back in the order in which the hashes went out.
        order = np.concatenate([np.zeros(0, np.int64), *first.parts(int(codes["groups"][0].as_py()) if len(codes) else 1)[1]])
        alone, several = first.take(np.sort(order[code == 2])), first.take(np.sort(order[code == 1]))
        rows = [(int(p), sent.take(o).packed(depth)) for sent in (several, one_by_one(alone, depth))
                for p, o in zip(*sent.parts(groups))]
        settled = copies.spans()
        # What a block settles by itself travels with one of its rows.
        return pa.table({"part": pa.array([p for p, _ in rows] + [block["block"][0].as_py() % groups], pa.int64()),
                         "packed": pa.array([d for _, d in rows] + [None], pa.binary()),
                         "settled": pa.array([None] * len(rows) + [settled.tobytes()], pa.binary())})

    def settle(table):
        own = shared_hashes(unpacked([r for r in table["packed"].to_pylist() if r is not None], depth))
        first, copies = own.split_copies(depth)
        later = later_windows(shared_hashes(first), depth)
        known = [np.frombuffer(s, np.int64).reshape(4, -1) for s in table["settled"].to_pylist() if s is not None]
        return _span_table(copies.spans(), later.spans(), *known)

    return (blocks.select("block", "data").groupBy("block").cogroup(shared.groupBy("block"))
            .applyInArrow(send, "part long, packed binary, settled binary").groupBy("part").applyInArrow(settle, SPANS))


def shared_hashes(own: Stretches) -> Stretches:
    """Stretches whose hash others have too; any other has no window in common with them."""
    _, which, counts = np.unique(own.fields[5], return_inverse=True, return_counts=True)
    return own.take(counts[which] > 1)


def later_windows(own: Stretches, depth: int) -> Stretches:
    """Every window that an earlier one equals, as a stretch of its own."""
    text = np.frombuffer(b"".join(own.strings(depth)), np.uint8)
    windows = own.fields[4]
    lengths = windows + (depth - 1)
    stretch = np.repeat(np.arange(len(windows)), lengths)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = sorted_suffixes(text, depth)
    order = order[offset[order] < windows[stretch[order]]]
    node = np.cumsum(common_prefixes(text, order, depth) < depth)
    found = own.fields[:, stretch[order]]
    found[3] += offset[order]
    found[4] = 1
    by_age = np.lexsort((*found[3::-1], node))
    later = by_age[np.append(False, np.diff(node[by_age]) == 0)[:len(by_age)]]
    return Stretches(b"", order[later], found[:, later])


def cut_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the ranges in ``spans``, and the number of separate runs cut."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def without_repeated_bytes(docs: DataFrame, depth: int = REPEAT_BYTES) -> DataFrame:
    """``docs`` with ``kept binary``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is the text in UTF-8 without every byte that lies in a run of
    ``depth`` bytes which also starts earlier: in a document with a smaller
    ``doc_id``, or further ahead in the same one.  A cut may fall inside a
    character.  Of rows that share an id, one counts as earlier.
    """
    added = T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    docs = docs.drop(*added.names)
    blocks = stored_blocks(docs)

    def clean(block, spans):
        rows, of_doc = rows_of(block["data"][0].as_py()), {}
        for doc, start, windows in zip(*(spans[c].to_pylist() for c in ("doc", "start", "windows"))):
            of_doc.setdefault(doc, []).append((start, start + windows + depth - 1))
        out = []
        for i, data in enumerate(texts_of(rows)):
            left, runs = cut_spans(data, of_doc[i]) if i in of_doc else (data, 0)
            out.append((left, len(data), len(data) - len(left), runs))
        for name, values, kind in zip(added.names, zip(*out), (pa.binary(), *[pa.int64()] * 3)):
            rows = rows.append_column(name, pa.array(values, kind))
        return rows

    return (blocks.select("block", "data").groupBy("block").cogroup(repeated_spans(blocks, depth).groupBy("block"))
            .applyInArrow(clean, T.StructType([*docs.schema, *added])))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document, how many were cut in how many runs, and a digest of those that stay."""
    cleaned = without_repeated_bytes(id_and_text(read_table(spark, folder, "documents")))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
