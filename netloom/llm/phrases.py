"""Fingerprints of documents from the phrases of a Lempel-Ziv parse.

A compressor that builds a dictionary while it reads makes a new phrase
whenever it meets characters that it hasn't seen together.  Texts that would
help to compress each other share many phrases.  The fingerprint is a
minimum-hash signature of a text's phrase set, so two fingerprints tell how
alike the sets are without the texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from netloom.llm.tables import with_computed_columns

#: Signature values; each is the least hash of the phrases that fall to it.
VALUES = 128
EMPTY = 0xFFFF


def phrases(text: str) -> set[str]:
    """The dictionary after one pass: each phrase is the shortest not seen before.

    All beginnings of a phrase are phrases too, so the longest one grows only
    with the square root of the text, and looking it up whole stays cheap.
    """
    seen, phrase = set(), ""
    for c in text:
        phrase += c
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def fingerprint(text: str) -> str:
    """Signature of a text's phrases as hexadecimal digits, four for each value."""
    import xxhash

    own = phrases(text)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, own), np.uint32, len(own))
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    np.minimum.at(least, hashes % VALUES, hashes // VALUES)
    short = np.where(least == 0xFFFFFFFF, EMPTY, np.minimum(least & 0xFFFF, EMPTY - 1))
    return short.astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of common phrases, 0 to 1; two texts without phrases are alike (1)."""
    x, y = (np.frombuffer(bytes.fromhex(f), ">u2") for f in (a, b))
    used = (x != EMPTY) | (y != EMPTY)
    return float(np.mean((x == y)[used])) if used.any() else 1.0


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with a fingerprint for each text column: ``{text column: new column}``.

    A null text has the fingerprint of the empty text.
    """
    def start():
        # Copies, and texts that stand in two columns of neighbouring rows, are parsed once.
        once = lru_cache(2 * len(columns))(fingerprint)

        def run(batch):
            given = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in columns]
            return list(zip(*([once(t or "") for t in row] for row in zip(*given))))

        return run

    return with_computed_columns(rows, ", ".join(f"`{c}` string" for c in columns.values()), start)


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with the likeness of pairs of fingerprint columns: ``{new column: (one, other)}``."""
    def start():
        def run(batch):
            get = lambda c: batch.column(batch.schema.get_field_index(c)).to_pylist()
            return [[likeness(a, b) for a, b in zip(get(one), get(other))] for one, other in pairs.values()]

        return run

    return with_computed_columns(rows, ", ".join(f"`{c}` double" for c in pairs), start)
