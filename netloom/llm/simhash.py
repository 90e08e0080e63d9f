"""Near-duplicate groups by the bits of word-shingle fingerprints.

A fingerprint has one bit for the majority of its shingles' hashes, so similar
texts differ in few bits.  Pairs within a bit distance are found by the general
pigeonhole principle.  The 64 bits are dealt into parts, and each part gets an
allowance; if the allowances add up to one more than the distance, every
close pair differs in fewer bits than allowed in at least one part.  Bits that
go together are put in one part, which leaves the others more selective.  The
allowances, and the number of parts, are those with the least estimated work.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.tables import column, id_and_text, read_table, slices, with_text_columns
from netloom.operators.components import components
from netloom.sources.store import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64
#: Work of a probing row, in comparisons of two fingerprints.
ROW_COST = 200
#: Larger buckets are split again on the bits that their key left free.
MAX_BUCKET = 20_000
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """Bit ``i`` is 1 if it is set in over half of the shingles' hashes.

    A-Z are lower-cased, and words are runs of characters other than ASCII
    white space.  A text with fewer words has one shingle; one without: 0.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.append(0, ends[:-1] + 1)[:max(1, len(words) - shingle + 1)]
    last = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(BITS, np.int64)
    for lo in range(0, len(first), SHINGLES_AT_ONCE):
        part = slice(lo, lo + SHINGLES_AT_ONCE)
        shingles = [joined[i:j] for i, j in zip(first[part].tolist(), last[part].tolist())]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``bits long``, the fingerprint of each whole text as a signed number."""
    return with_text_columns(docs, "bits long", lambda: lambda texts: [
        np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)])


def _bits(numbers: np.ndarray) -> np.ndarray:
    return np.unpackbits(numbers.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bits, for each pair of bits."""
    def run(batches):
        n, both = 0, np.zeros((BITS, BITS), np.int64)
        for batch in slices(batches, SHINGLES_AT_ONCE):
            ones = _bits(batch.column(0).to_numpy()).astype(np.float32)
            both += (ones.T @ ones).astype(np.int64)
            n += batch.num_rows
        pairs = np.flatnonzero(both.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, pairs), pa.int32()),
                                          pa.array(np.append(n, both.ravel()[pairs]), pa.int64())], names=["pair", "n"])

    sums = {r["pair"]: r["n"] for r in prints.select("bits").mapInArrow(run, "pair int, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    counts = np.zeros(BITS * BITS)
    for pair, n in sums.items():
        if pair >= 0:
            counts[pair] = n
    return sums.get(-1, 0), counts.reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of like size; each takes in the bits that go most with its own."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for k in range(parts):
        own = [left.pop(0)]
        while len(own) < (BITS + parts - 1 - k) // parts:
            own.append(left.pop(int(np.argmax(related[np.ix_(left, own)].sum(1)))))
        out.append(sorted(own))
    return out


def within(p: np.ndarray, most: int) -> np.ndarray:
    """Estimated share of pairs that differ in at most 0, 1 ... ``most`` of bits set with chances ``p``."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for q in 2 * p * (1 - p):
        chance = chance * (1 - q) + np.append(0, chance[:-1]) * q
    return np.cumsum(chance)


def allowances(n: int, p: np.ndarray, parts: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """The cheapest allowance of each part, with its cost, by dynamic programming.

    A part with allowance ``a`` finds pairs that differ there in fewer than
    ``a`` bits, at the cost of its probing rows and of the pairs they bring
    together; with 0 it isn't probed.  Allowances add up to ``max_bits + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        close, now = within(p[part], max_bits), {}
        for used, (cost, own) in best.items():
            for a in range(min(len(part), max_bits + 1 - used) + 1):
                rows = math.comb(len(part), a - 1) if a else 0
                total = cost + rows * n * ROW_COST + (n * n / 2 * close[a - 1] if a else 0)
                if total < now.get(used + a, (math.inf,))[0]:
                    now[used + a] = (total, [*own, a])
        best = now
    return best.get(max_bits + 1, (math.inf, []))


def probing_masks(n: int, both: np.ndarray, max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree on one of them.

    A part with allowance ``a`` has one mask for each way to leave out
    ``a - 1`` of its bits.
    """
    p, n = np.diag(both) / max(n, 1), max(n, 2)
    plans = []
    for k in range(1, max_bits + 2):
        parts = correlated_parts(n, both, k)
        plans.append((*allowances(n, p, parts, max_bits), parts))
    _, allowed, parts = min(plans, key=lambda x: x[0])
    return [sum(1 << b for b in part if b not in left_out)
            for part, a in zip(parts, allowed) if a for left_out in combinations(part, a - 1)]


def star_links(prints: np.ndarray, max_bits: int, free: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` that are within ``max_bits``, directly or over others among them.

    A group's members are each tied to the one it was entered by, so there are
    fewer links than fingerprints however dense the group is.  ``free`` masks
    the bits that may differ; a large set is first split on those.
    """
    if len(prints) > MAX_BUCKET:
        open_bits = [b for b in range(BITS) if free >> b & 1]
        masks = [sum(1 << b for b in open_bits[i::max_bits + 1]) for i in range(max_bits + 1)]
        out, tied = [], False
        for mask in masks:
            keys = prints & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            edges = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]], append=~keys[order[-1:]]))
            if len(edges) == 2:
                tied = True
                break
            for i, j in zip(edges, edges[1:]):
                if j - i > 1:
                    out += star_links(prints[order[i:j]], max_bits, free & ~mask)
        if not tied:
            return out
    out, left = [], prints
    while len(left) > 1:
        entered, left = [left[0]], left[1:]
        root = entered[0]
        while entered and len(left):
            close = np.bitwise_count(left ^ entered.pop()) <= max_bits
            if close.any():
                found, left = left[close], left[~close]
                out.append((np.full(len(found), root), found))
                entered.extend(found)
    return out


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``bits``, which connect all pairs within ``max_bits``."""
    n, both = bit_counts(prints)
    masks = probing_masks(n, both, max_bits)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    probes = prints.select("bits", F.posexplode(F.array(*map(F.lit, signed))).alias("mask", "key")).select(
        "mask", F.col("key").bitwiseAND(F.col("bits")).alias("key"), "bits")

    def run(batches):
        held, last = [], None

        def links(values, mask):
            return star_links(np.concatenate(values).view(np.uint64), max_bits, ~masks[mask] & ((1 << BITS) - 1))

        def batch_of(found):
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[i] for f in found]).view(np.int64)) for i in (0, 1)],
                                              names=["a", "b"])

        for batch in slices(batches, SHINGLES_AT_ONCE):
            mask, key, bits = (batch.column(i).to_numpy() for i in range(3))
            ends = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
            found = []
            for i, j in zip([0, *ends.tolist()], [*ends.tolist(), len(bits)]):
                if last != (now := (int(mask[i]), int(key[i]))):
                    if last and sum(map(len, held)) > 1:
                        found += links(held, last[0])
                    held, last = [], now
                held.append(bits[i:j])
            if found:
                yield batch_of(found)
        if last and sum(map(len, held)) > 1 and (found := links(held, last[0])):
            yield batch_of(found)

    return probes.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(run, "a long, b long")


def linked_fingerprints(own: DataFrame, value: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """``bits``, ``least``, ``root``: each fingerprint of ``own`` once, with the least ``value`` of its rows and its group."""
    distinct = stored(own.groupBy("bits").agg(F.min(value).alias("least")), "distinct-fingerprints")
    groups = components(close_links(distinct, max_bits))
    return distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits``, ``component_id`` for each document.

    Two documents are linked if their fingerprints differ in ``max_bits`` or
    fewer bits, whatever their length; ``component_id`` is the least
    ``doc_id`` reachable over links.  Texts without words share fingerprint 0.
    """
    own = stored(fingerprints(id_and_text(docs), shingle).drop("text"), "fingerprints")
    roots = linked_fingerprints(own, F.col("doc_id"), max_bits)
    least = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(roots.join(least, "root").select("bits", "component_id"), "groups")
    return own.join(named, "bits").select("doc_id", "bits", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` from each near-duplicate group: that with the least ``doc_id``, null before all others.

    Rows may share an id, so each is numbered first.  The numbers are stored,
    as they could come out differently if they were computed again.
    """
    number = "_row_number"
    rows = stored(docs.select(*[column(c) for c in docs.columns], F.monotonically_increasing_id().alias(number)), "numbered")
    own = stored(fingerprints(id_and_text(rows, number), shingle).drop("text"), "fingerprints")
    kept = linked_fingerprints(own, F.struct("doc_id", number), max_bits).groupBy("root").agg(F.min("least").alias("least"))
    return rows.join(kept.select(f"least.{number}"), number, "left_semi").select(*[column(c) for c in docs.columns])
