"""Byte-pair encoding and decoding of whole documents.

The tokenizers library is exact but slow on running text, because it splits and
merges each word anew.  Here a text is first cut where a token can never reach
across: between two bytes that stand side by side in no token of the
vocabulary.  Merges never cross such a cut, so each fragment is encoded on its
own, once, and the ids of a text are those of its fragments in order.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.tables import id_and_text, kept_by_worker, read_table, with_computed_columns, with_text_columns

#: Fragments remembered by a worker, and the longest of them in bytes.
MAX_FRAGMENTS = 1_000_000
MAX_FRAGMENT_BYTES = 64
#: Fragments handled at once within one text.
FRAGMENTS_AT_ONCE = 100_000
#: White space outside ASCII, where the library's word pattern looks ahead.
WIDE_SPACES = [c for c in map(chr, range(0x80, 0x3001)) if c.isspace()]


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: the
    printable Latin-1 characters for themselves, then 256 and up for the rest."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes (first * 256 + second), whether a text may be cut
    between them.

    That holds for pairs inside no token.  Three kinds of pair are left whole
    although no token has them, as the library's word pattern or the text
    encoding depends on both sides: after white space, before an apostrophe,
    and inside a character.
    """
    joined = np.frombuffer(b"".join(tokens), np.uint8)
    inside = np.ones(len(joined), bool)
    inside[np.cumsum([len(t) for t in tokens if t]) - 1] = False
    cuts = np.ones((256, 256), bool)
    cuts[joined[:-1][inside[:-1]], joined[1:][inside[:-1]]] = False
    cuts[[b for b in range(128) if chr(b).isspace()], :] = False
    cuts[:, ord("'")] = False
    cuts[:, 0x80:0xC0] = False
    return cuts.ravel()


class FragmentIds(dict):
    """Token ids (as 4-byte integers) of each fragment, encoded when first met."""

    def __init__(self, tokenizer, letters: dict[str, int]):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = {b: ord(c) for c, b in letters.items()}

    def __missing__(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if text.removeprefix(" ").isalpha():
            # A single word to the library's pattern, so its merges are all there is to do.
            own = [t.id for t in self.model.tokenize(fragment.decode("latin-1").translate(self.letters))]
        else:
            own = self.tokenizer.encode(text, add_special_tokens=False).ids
        ids = array("I", own).tobytes()
        if len(fragment) <= MAX_FRAGMENT_BYTES:
            if len(self) >= MAX_FRAGMENTS:
                self.clear()
            self[fragment] = ids
        return ids


class FragmentEncoder:
    """Encodes and decodes texts with a byte-level tokenizer file."""

    def __init__(self, path: str | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        letters, vocabulary = byte_letters(), tokenizer.get_vocab(with_added_tokens=True)
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        self.cuts = certain_cuts(self.tokens)
        self.ids_of = FragmentIds(tokenizer, letters)

    def _ends(self, text: str, data: bytes) -> np.ndarray:
        """Where the fragments of a text end."""
        each = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero(self.cuts[(each[:-1].astype(np.uint16) << 8) | each[1:]]) + 1
        if not text.isascii() and any(c in text for c in WIDE_SPACES):
            ends = np.array([e for e in ends.tolist() if not data[max(0, e - 3):e].decode(errors="ignore")[-1:].isspace()],
                            np.int64)
        return np.append(ends, len(data))

    def encode(self, text: str) -> np.ndarray:
        data = text.encode()
        if not data:
            return np.zeros(0, np.uint32)
        ends, parts, start = self._ends(text, data), [], 0
        for lo in range(0, len(ends), FRAGMENTS_AT_ONCE):
            own = ends[lo:lo + FRAGMENTS_AT_ONCE].tolist()
            fragments = [data[i:j] for i, j in zip([start, *own], own)]
            parts.append(b"".join(map(self.ids_of.__getitem__, fragments)))
            start = own[-1]
        return np.frombuffer(b"".join(parts), np.uint32)

    def decode(self, ids) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode(errors="replace")


def worker_encoder(path: str | None = None) -> FragmentEncoder:
    """The encoder that the tasks of a Python worker share, with the fragments it has met."""
    return kept_by_worker(("encoder", path), lambda: FragmentEncoder(path))


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with ``ids array<int>``, the token ids of each whole text.

    A null or empty text has no ids.  Special tokens written out in a text get
    their own id, as the library gives them, and none are added.
    """
    def start():
        encoder = worker_encoder(tokenizer_file)

        def run(texts):
            ids = [encoder.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))]

        return run

    return with_text_columns(docs, "ids array<int>", start)


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids`` (null ids: empty)."""
    def start():
        encoder = worker_encoder(tokenizer_file)

        def run(batch):
            ids = batch.column(batch.schema.get_field_index("ids"))
            ends = np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())]).tolist()
            flat = ids.flatten().to_pylist()
            return [[encoder.decode(flat[i:j]) for i, j in zip(ends, ends[1:])]]

        return run

    return with_computed_columns(encoded, "decoded string", start)


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; count and digest of both results."""
    docs = id_and_text(read_table(spark, folder, "documents"))
    both = decode_documents(encode_documents(docs).drop("text"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
