import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from netloom.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]


def ranked(docs, items):
    """Brute force: the ten best documents of each item, every pair scored term by term."""
    own = [(i, Counter(terms(t))) for i, t in docs]
    own = [(i, c, sum(c.values())) for i, c in own if c]
    held, n_docs, n_terms = Counter(t for _, c, _ in own for t in c), len(own), sum(n for *_, n in own)
    out = []
    for item, text in items:
        scores = []
        for i, counts, n in own:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if t in counts)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10])]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"DOCS_AT_ONCE": 50, "LEAF": 4, "QUERIES_AT_ONCE": 7, "DIMENSIONS": 16}])
def test_ranks_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    pick = random.Random(1)
    vocabulary = ["Élan", "x1", "THE", "the", "漢字", "don't", "a_b"] + [f"w{i}" for i in range(60)]
    text = lambda most: " ".join(pick.choice(vocabulary[:pick.randint(3, 67)]) for _ in range(pick.randint(0, most)))
    docs = [(i, text(90)) for i in range(300)] + [(400 + i, "the w1 w2 x1") for i in range(40)]
    items = [(i, text(12)) for i in range(18)] + [(50, "w1 w1 w2"), (51, "none of these"), (52, "")]
    found = lexical_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                          spark.createDataFrame(items + items[:2], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == ranked(docs, items)


def test_odd_rows(spark, odd, empty):
    items = spark.createDataFrame([(1, "passage of words"), (2, None), (None, "no id")], "item_id long, text string")
    rows = lexical_search.best_documents(odd, items).collect()
    assert {(r["item_id"], r["doc_id"]) for r in rows} == {(1, 5), (1, 6), (None, None)}
    assert lexical_search.best_documents(empty, items).collect() == []
    none = lexical_search.best_documents(odd, items.limit(0))
    assert none.collect() == [] and none.columns == ["item_id", "rank", "doc_id", "score"]


def test_no_vector_exceeds_its_bound():
    random_ = np.random.default_rng(0)
    x, queries = random_.exponential(1e6, (500, 30)), random_.exponential(100, (20, 30))
    tree = lexical_search.BallTree(x)
    bounds = tree.bounds(queries)
    for node, (start, end) in enumerate(tree.spans):
        assert ((queries @ x[tree.order[start:end]].T).max(1) <= bounds[:, node]).all()


def test_query_on_whole_documents(spark, small):
    rows = [[tuple(r) for r in spark.read.parquet(f"{small}/{name}.parquet").select(key, "text").collect()]
            for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    found = lexical_search.documents_for_benchmark(spark, small)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(*rows)
