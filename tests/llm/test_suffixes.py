import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from netloom.llm import suffixes


def left_over(rows, depth):
    """Brute force: each text without the bytes of strings that also start earlier, and the number of runs cut."""
    seen, out = set(), []
    for doc_id, data in sorted(rows):
        gone = set()
        for i in range(len(data) - depth + 1):
            if data[i:i + depth] in seen:
                gone |= set(range(i, i + depth))
            seen.add(data[i:i + depth])
        out.append((doc_id, bytes(b for j, b in enumerate(data) if j not in gone), len(data), len(gone),
                    sum(j - 1 not in gone for j in gone)))
    return out


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\xff", b"abcdefghijklmnopqrstuvwxyz "])
def test_suffixes_are_sorted_and_prefixes_counted(alphabet):
    pick = random.Random(4)
    for n in (0, 1, 2, 30, 400):
        data = bytes(pick.choice(alphabet) for _ in range(n // 2)) * 2
        text = np.frombuffer(data, np.uint8)
        order = suffixes.sorted_suffixes(text, 24)
        padded = data + bytes(40)
        assert sorted(order.tolist()) == list(range(len(data)))
        heads = [padded[i:i + 24] for i in order]
        assert heads == sorted(heads)
        shared = suffixes.common_prefixes(text, order, 24)
        for a, b, n_shared in zip(heads, heads[1:], shared[1:]):
            assert n_shared == next((k for k in range(24) if a[k] != b[k]), 24)


@pytest.mark.parametrize("limits", [{}, {"GROUP_BYTES": 3000, "BLOCK_BYTES": 700}, {"CROWD": 3, "GROUP_HASHES": 400, "BLOCK_BYTES": 2000}])
def test_repeats_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(suffixes, name, value)
    pick = random.Random(7)
    shared = ["".join(pick.choice("abcde é") for _ in range(pick.randint(10, 60))) for _ in range(15)] + ["x" * 70, "la " * 30]
    rows = [(i, "".join(pick.choice(shared) + pick.choice(["", "b", "漢", str(i)]) for _ in range(pick.randint(0, 7)))) for i in range(120)]
    found = suffixes.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 24)
    got = sorted((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found.collect())
    assert got == left_over([(i, t.encode()) for i, t in rows], 24)
    assert sum(r[3] for r in got) > 1000


def test_repeated_rows_keep_one_copy(spark):
    text = "0123456789abcdefghijklmnopqrstuvwxyz"
    rows = spark.createDataFrame([(1, text), (1, text), (None, text + "!")], "doc_id long, text string").repartition(2)
    found = suffixes.without_repeated_bytes(rows, 24).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["kept"])) for r in found) == [(0, text.encode() + b"!"), (1, b""), (1, b"")]


def test_repeats_of_odd_rows(odd, empty):
    named = odd.withColumn("kept", F.lit("own"))
    rows = suffixes.without_repeated_bytes(named, 24).collect()
    assert len(rows) == odd.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["text"] is None and by_id[1]["kept"] == b"" and by_id[2]["n_bytes"] == 0
    assert by_id[6]["kept"] == b"before it, . After" and by_id[6]["n_spans"] == 1
    # The first 27 bytes of the repeated syllable hold every string of 24 bytes in it, but one period stays.
    assert by_id[8]["n_bytes"] == 9000 and by_id[8]["kept"] == b"la "
    assert by_id[None]["kept"] == b"no id here"
    assert suffixes.without_repeated_bytes(empty).collect() == []


def test_query_on_whole_documents(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    want = {r[0]: r[1:] for r in left_over([(r["doc_id"], (r["text"] or "").encode()) for r in rows], 100)}
    got = suffixes.documents_without_repeats(spark, small)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert {tuple(r) for r in got.collect()} == {
        (i, n, gone, runs, hashlib.sha256(kept).hexdigest()) for i, (kept, n, gone, runs) in want.items()}
