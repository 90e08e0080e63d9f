import random
from math import comb

import numpy as np
from pyspark.sql import functions as F

from netloom.llm import fixity, quality_model, quality_rules, toxicity


def test_repeated_words_match_brute_force():
    pick = random.Random(4)
    for _ in range(300):
        own = [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randint(0, 25))]
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        assert quality_rules.repeated_words(own) == len(covered)


def test_counts_of_a_text():
    text = "One # two\n\none two\nOne # two\n"
    assert quality_rules.statistics_of(text) == (8, 20, 2, 1, 6, 3, 2)
    assert quality_rules.statistics_of("") == (0,) * 7


def test_binomial_tail_is_exact():
    for n, k, p in ((10, 2, 0.5), (40, 0, 0.1), (300, 4, 0.05)):
        assert np.isclose(quality_rules.at_most(n, k, p), sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_spare_good_documents(spark, odd, empty):
    # Made up: one good document in 1000 is full of symbols, and a stratum has too few labels.
    rows = [(i, "en" if i < 6000 else "de", 100, 100 if i % 1000 == 0 else 3, 0, 0, 400, 5, 4) for i in range(6020)]
    statistics = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, n_symbols long, n_dup_lines long, "
                                             "n_repeat_words long, word_chars long, n_lines long, n_capitals long")
    labels = spark.range(6020).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    cutoffs = quality_rules.learn_cutoffs(statistics, labels)
    assert list(cutoffs) == ["en"] and cutoffs["en"]["symbols"] == 0.1
    judged = quality_rules.apply_cutoffs(statistics, cutoffs)
    assert judged.filter("not kept").count() == 6
    assert quality_rules.keep_good_documents(odd, labels).columns == odd.columns
    assert quality_rules.keep_good_documents(empty, labels.limit(0)).collect() == []


def test_small_and_missing_languages_are_judged_together(spark):
    # Made up: two languages and the texts without one have too few labels each; the last text of each kind is full of symbols.
    sizes = [("en", 6000), ("de", 507), ("fr", 300), (None, 300), ("it", 0)]
    rows = [(i, lang, 100, 90 * (i == n), 0, 0, 400, 5, 4) for lang, n in sizes for i in range(n + 1)]
    rows = [(k, *row[1:]) for k, row in enumerate(rows)]
    statistics = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, n_symbols long, n_dup_lines long, "
                                             "n_repeat_words long, word_chars long, n_lines long, n_capitals long")
    labels = statistics.select("doc_id", (F.col("n_symbols") == 0).cast("int").alias("quality"))
    cutoffs = quality_rules.learn_cutoffs(statistics, labels)
    assert set(cutoffs) == {"en", None}
    judged = quality_rules.apply_cutoffs(statistics, cutoffs)
    assert judged.filter("kept = (n_symbols > 0)").count() == 0


def test_pairs_add_up_in_linear_time():
    random_ = np.random.default_rng(0)
    model = quality_model.FactorisationMachine(np.ones(1), random_.normal(size=9), random_.normal(size=(9, 4)))
    own = np.array([1, 4, 7, 8])
    pairs = sum(model.vectors[i] @ model.vectors[j] for i in own for j in own if i < j)
    assert np.isclose(model.margin(own), 1 + model.weights[own].sum() + pairs)


def test_quality_is_learned(spark, odd, empty):
    pick = random.Random(1)
    # Made-up texts: shouted ones are labelled bad.
    rows = [(i, " ".join(pick.choices(["tree", "house", "river", "cloud", "of"], k=80))) for i in range(400)]
    docs = spark.createDataFrame([(i, t.upper() if i % 3 == 0 else t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i, _ in rows], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels)
    scores = quality_model.with_quality(docs, model).collect()
    assert all((r["score"] > 0.7) == (r["doc_id"] % 3 != 0) for r in scores)
    assert all(0 <= r["score"] <= 1 for r in quality_model.with_quality(odd, model).collect())
    nothing = quality_model.learn_quality(empty, labels)
    assert quality_model.with_quality(empty, nothing).collect() == []


def test_toxicity_is_learned_without_harmless_labels(spark, odd, empty):
    pick = random.Random(1)
    common = ["tree", "house", "river", "cloud", "of", "and", "green"]
    # Made-up insults mark toxic texts; one in five unlabelled texts is toxic too.
    text = lambda toxic: " ".join(pick.choices(common, k=30) + [pick.choice(["blorgish", "blorgful"])] * toxic)
    rows = [(i, text(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert all((r["score"] > 0.3) == (r["doc_id"] % 5 == 0) for r in toxicity.with_toxicity(docs, model).collect())
    assert toxicity.keep_harmless_documents(odd, labels).columns == odd.columns
    assert toxicity.keep_harmless_documents(empty, labels.limit(0)).collect() == []


def test_toxicity_is_learned_where_all_texts_have_labels(spark):
    pick = random.Random(1)
    # Made-up insults mark toxic texts.
    text = lambda toxic: " ".join(pick.choices(["tree", "house", "river", "cloud", "of"], k=30) + ["blorgish"] * toxic)
    docs = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(1500)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels)
    assert all((r["score"] > 0.3) == (r["doc_id"] % 5 == 0) for r in toxicity.with_toxicity(docs, model).collect())


def test_audit_finds_what_differs(spark):
    rows = [(f"a{i % 3}", 70_000 * i, f"record {i}".encode()) for i in range(300)] + [(None, None, None), ("a0", 0, b"again")]
    schema = "archive string, position long, record binary"
    other = [r for r in rows if r[1] != 70_000] + [("a9", 5, b"new")]
    other[5] = (*other[5][:2], b"flipped")
    trees = [fixity.hash_tree(spark.createDataFrame(r, schema)) for r in (rows, other)]
    found = {(r["archive"], r["position"], r["status"]) for r in fixity.damaged_records(*trees).collect()}
    assert found == {("a1", 70_000, "missing"), ("a9", 5, "extra"), (*other[5][:2], "changed")}
    assert fixity.damaged_records(trees[0], trees[0]).collect() == []
