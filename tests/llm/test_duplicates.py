import random

import numpy as np
import pytest

from netloom.llm import passages, phrases, simhash
from netloom.operators.components import components


def words_left(rows, words=13):
    """Brute force: kept words of each row, by looking every window up in all documents with a smaller id."""
    first = {}
    for doc_id, text in rows:
        own = (text or "").encode().split()
        for i in range(len(own) - words + 1):
            key = tuple(own[i:i + words])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        own = (text or "").encode().split()
        gone = {j for i in range(len(own) - words + 1) if first[tuple(own[i:i + words])] < doc_id for j in range(i, i + words)}
        out.append((doc_id, [w for j, w in enumerate(own) if j not in gone], len(own), len(gone)))
    return out


@pytest.mark.parametrize("group", [1_000_000, 300])
def test_repeated_passages_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(passages, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(passages, "WORDS_AT_ONCE", 500)
    pick = random.Random(3)
    shared = [" ".join(pick.choice("abcdefgh") for _ in range(pick.randint(10, 40))) for _ in range(12)]
    rows = [(i, "  ".join(pick.choice(shared + ["x\ny z", "the the the"]) for _ in range(pick.randint(0, 6)))) for i in range(150)]
    rows += [(7, rows[3][1]), (3, rows[7][1]), (3, rows[7][1])]
    found = passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r["doc_id"], r["text"].encode().split(), r["n_words"], r["n_removed"]) for r in found)
    assert got == sorted(words_left(rows))


def test_copies_are_spread_over_all_groups(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_SUFFIXES", 1000)
    unpack = passages.unpack_places

    def bounded(rows):
        found = unpack(rows)
        assert len(found[0]) < 4000, "a group has too many windows"
        return found

    monkeypatch.setattr(passages, "unpack_places", bounded)
    text = " ".join(map(str, range(112)))
    copies = spark.range(200, numPartitions=2).selectExpr("id AS doc_id", f"'{text}' AS text")
    assert passages.without_repeated_passages(copies).filter("n_removed = 112").count() == 199


def test_passages_of_odd_rows(odd, empty):
    found = passages.without_repeated_passages(odd)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == odd.count()
    assert rows[1]["text"] is None and rows[2]["text"] == ""
    assert rows[6]["text"] == "before it, end. After" and rows[6]["n_removed"] == 17
    assert rows[8]["n_removed"] == 0
    assert passages.without_repeated_passages(empty).collect() == []


def test_components_reach_the_least_node(spark):
    pick = random.Random(5)
    links = [(pick.randrange(-200, 200), pick.randrange(-200, 200)) for _ in range(180)] + [(i, i + 1) for i in range(300, 340)]
    root = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in links:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == root and len(found) == len(root)


@pytest.mark.parametrize("bucket", [20_000, 40])
def test_close_fingerprints_are_connected(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "MAX_BUCKET", bucket)
    random_ = np.random.default_rng(1)
    base = random_.integers(0, 1 << 63, 60, np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in random_.choice(64, random_.integers(0, 6), False))) for b in base for _ in range(8)]
    prints = np.unique(np.append(base, np.array(near, np.uint64)))
    links = simhash.close_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "bits long"))
    found = {r["node"]: r["root"] for r in components(links).collect()}
    group = {}
    for start in sorted(prints.view(np.int64).tolist()):
        todo = [] if start in group else [start]
        while todo:
            if (at := todo.pop()) not in group:
                group[at] = start
                todo += prints[np.bitwise_count(prints ^ np.int64(at).view(np.uint64)) <= 4].view(np.int64).tolist()
    assert {p: found.get(p, p) for p in group} == group


def test_near_duplicates_of_odd_rows(odd, empty):
    groups = simhash.near_duplicate_groups(odd).collect()
    assert len(groups) == odd.count()
    assert {r["component_id"] for r in groups if r["doc_id"] in (1, 2, 3)} == {1}
    kept = simhash.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    left = [(r["doc_id"], r["text"]) for r in kept.collect()]
    texts = {(r["doc_id"], r["text"]) for r in odd.collect()}
    assert len(left) == len(set(left)) and set(left) == texts - {(2, ""), (3, " \t\n ")}
    assert simhash.near_duplicate_groups(empty).collect() == []


def test_rows_that_share_an_id_are_kept_or_dropped_alone(spark):
    # Made up: ids that repeat or are missing, with texts that copy each other.
    rows = [(2, "red fox"), (2, "blue whale"), (1, "red fox"), (3, "blue whale"), (None, "grey owl"), (None, "grey owl"),
            (1, "grey owl"), (None, "green frog")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in (
        (1, "red fox"), (2, "blue whale"), (None, "grey owl"), (None, "green frog")))


def test_phrases_tell_edited_from_other_texts(odd):
    pick = random.Random(2)
    a, b = (" ".join("".join(pick.choices("etaoinshr", k=pick.randint(2, 9))) for _ in range(400)) for _ in range(2))
    one, edited, other = map(phrases.fingerprint, (a, a[:len(a) // 2] + b[:len(a) // 2], b))
    assert phrases.likeness(one, one) == 1 and phrases.likeness(one, edited) > phrases.likeness(one, other) + 0.1
    assert phrases.phrases("aabab") == {"a", "ab"}
    assert phrases.phrases("a" * 5050) == {"a" * n for n in range(1, 101)}
    assert phrases.likeness(*(phrases.fingerprint("la " * n) for n in (3000, 100_000))) < 0.5
    assert phrases.likeness(phrases.fingerprint(""), phrases.fingerprint("")) == 1
    rows = phrases.with_likeness(phrases.with_fingerprints(odd, {"text": "print"}), {"same": ("print", "print")}).collect()
    assert len(rows) == odd.count() and all(r["same"] == 1 for r in rows)
