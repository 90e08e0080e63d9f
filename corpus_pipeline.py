"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.packing import pack_documents
from netloom.llm.passages import without_repeated_passages
from netloom.llm.quality_rules import keep_good_documents
from netloom.llm.simhash import keep_one_of_each_group
from netloom.llm.tables import read_table
from netloom.llm.toxicity import keep_harmless_documents
from netloom.sources.store import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic."""
    return keep_harmless_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one."""
    cleaned = without_repeated_passages(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the token ids of each piece of each document, and where it lies there.

    A document of which nothing is left gives a sequence with the end id only.
    """
    return pack_documents(docs)


STAGES = [("quality rules", quality_rules), ("toxicity", toxicity), ("near duplicates", near_duplicates),
          ("repeated passages", repeated_passages), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
