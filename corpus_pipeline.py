"""From raw documents to training batches.

Each stage takes the documents that the one before it left and returns those that go on:

1. language: texts that are in no language, for want of letters, go;
2. near_duplicates: of every group of nearly equal documents, the one with the smallest id stays;
3. repeats: passages of 250 bytes and more, about 50 words, that occur more than once are cut out of the texts;
4. decontamination: documents that hold an item of the benchmark go;
5. packing: what is left is put into batches of texts of similar length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlyframe.llm.decontaminate import benchmark_matches
from hourlyframe.llm.landing import landed
from hourlyframe.llm.language import UNKNOWN, with_language
from hourlyframe.llm.packing import pack
from hourlyframe.llm.repeats import cut_repeats
from hourlyframe.llm.simhash import one_of_each_group


#: Bytes of a passage that may not occur twice; nearly all runs of 50 words have as many.
PASSAGE = 250


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; learns from the documents' own labels.

    Null texts and those without a letter go.  Where no document is labelled, all others stay.
    """
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return with_language(rows, "text", docs, "lang").where(~F.col("lang_pred").eqNullSafe(UNKNOWN)).select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that three-word fingerprints two bits apart or less link.

    It is the one with the smallest id; documents without an id come last.  Of equal rows one stays.
    """
    return one_of_each_group(docs, "doc_id", "text", width=3, distance=2)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their texts without passages that occur more than once.

    A text that consists of such passages is left empty and a null one null; n_chars is that of the new text.
    """
    cut = cut_repeats(docs, "text", PASSAGE)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark table; null and empty texts hold none."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(benchmark_matches(F.col("text"), items, "item_id", "text")) == 0)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their batches, for a model that reads bytes; a null text has none."""
    return pack(docs, "doc_id", F.octet_length("text"))


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("repeats", repeats),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
