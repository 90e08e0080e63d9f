import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netloom.llm import bpe, packing, token_store


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_path())


def test_fragments_encode_as_the_library_does(library):
    encoder, pick = bpe.FragmentEncoder(), random.Random(7)
    letters = "ab' \n\t\r\x0b\x85\xa0 　é漢🙂'srtldmve,.!1 2%\x1c\x00́"
    for _ in range(4000):
        text = "".join(pick.choice(letters) for _ in range(pick.randint(0, 16))) + pick.choice(["", "", "<|endoftext|>", "<|end"])
        text += pick.choice(letters)
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_round_trip_of_odd_rows(odd, empty):
    rows = bpe.decode_documents(bpe.encode_documents(odd)).collect()
    assert len(rows) == odd.count()
    assert all(r["decoded"] == (r["text"] or "") and r["n_words"] == "own" for r in rows)
    assert bpe.decode_documents(bpe.encode_documents(empty)).collect() == []


def test_packed_ids_unpack_at_any_place():
    for bits in (1, 5, 16, 17, 31, 32):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 999).astype(np.uint32)
        packed = token_store.pack_ids(ids, bits)
        assert len(packed) == -(-999 * bits // 8)
        for i, j in ((0, 999), (0, 0), (3, 4), (123, 777), (998, 999)):
            assert token_store.unpack_ids(packed, bits, i, j).tolist() == ids[i:j].tolist()


def test_store_keeps_documents_in_order(spark, odd, empty, library, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 16)
    token_store.write_tokens(odd, str(tmp_path / "ids"))
    rows = sorted(token_store.read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 4, 4, 5, 6, 7, 8]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    for r in rows:
        if r["doc_id"] != 4:
            ids = np.frombuffer(r["ids"], "<u4").tolist()
            assert ids == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2]
    token_store.write_tokens(empty, str(tmp_path / "none"))
    assert token_store.read_tokens(spark, str(tmp_path / "none")).collect() == []


def test_pieces_are_powers_of_two_and_make_up_the_document(odd, empty, library):
    pieces = packing.pack_documents(odd, longest=64).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] == 1 << p["bucket"] <= 64 and p["offset"] == 0 for p in pieces)
    whole = b"".join(p["ids"] for p in sorted((p for p in pieces if p["doc_id"] == 8), key=lambda p: p["start"]))
    assert np.frombuffer(whole, "<u4").tolist() == library.encode("la " * 3000, add_special_tokens=False).ids + [1]
    assert sorted(p["sequence_id"] for p in pieces) == [p["sequence_id"] for p in sorted(pieces, key=lambda p: (p["bucket"], p["sequence_id"]))]
    assert packing.pack_documents(empty).collect() == []
    assert packing.binary_lengths(13, 4) == [4, 4, 4, 1]
    checked = packing.with_checksums(packing.pack_documents(odd.filter(F.col("doc_id") == 1))).first()
    assert (checked["length"], checked["ids_crc32"]) == (1, zlib.crc32(b"\1\0\0\0"))
