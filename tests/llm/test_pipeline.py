import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from netloom.llm import bpe, quality_model, quality_rules, toxicity


def test_sequences_decode_to_the_documents_that_stages_keep(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    want = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    pieces = {}
    for p in corpus_pipeline.run(spark, small).orderBy("doc_id", "start").collect():
        pieces.setdefault(p["doc_id"], []).append(p["ids"])
    library = Tokenizer.from_file(bpe.tokenizer_path())
    ids = {i: np.frombuffer(b"".join(own), "<u4").tolist() for i, own in pieces.items()}
    assert {i: library.decode(own[:-1], skip_special_tokens=False) for i, own in ids.items()} == want


def test_filters_leave_own_columns_alone(spark, odd):
    long = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(i, f"{long} {i}", "en", 400, "mine", True, 0.5) for i in range(4)],
                                 "doc_id long, text string, lang string, n_chars long, n_words string, kept boolean, score double")
    labels = spark.createDataFrame([(0, 1, 1), (1, 1, 1)], "doc_id long, quality int, toxic int")
    for keep in (quality_rules.keep_good_documents, toxicity.keep_harmless_documents):
        assert sorted(map(tuple, keep(docs, labels).collect())) == sorted(map(tuple, docs.collect()))


def test_learning_moves_no_text_and_takes_clashing_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("quality", F.lit("own")).withColumn("toxic", F.lit("own"))
    labels = spark.read.parquet(f"{small}/labels.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = quality_model.joined_to_few(docs.select("doc_id", "text"), labels.select("doc_id").limit(9))
        plan = few._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert quality_model.learn_quality(docs, labels).weights.any()
        toxicity.learn_toxicity(docs, labels)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
