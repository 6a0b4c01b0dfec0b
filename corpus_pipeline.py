"""Preparing a corpus for training: from raw documents to packed sequences.

Every stage takes all documents that the one before it kept and returns them with the columns of
``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.decontaminate import contaminated
from changeflow.llm.frames import saved, table
from changeflow.llm.language import UNKNOWN, identify, learn_languages, vocabulary
from changeflow.llm.line_dedup import drop_repeated_lines
from changeflow.llm.near_duplicates import near_duplicate_groups
from changeflow.llm.packing import pack_documents
from changeflow.llm.tokens import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language, with a missing ``lang`` filled in; texts that are null or have no
    letter go. Without a single labelled document there is nothing to learn from, and ``lang`` stays as it is."""
    model = learn_languages(docs, vocabulary())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of lines that an earlier document has are cut; a document that held nothing else goes."""
    cut = drop_repeated_lines(docs)
    text = F.col("text")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_lines_removed") > 0, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.where((F.col("_lines_removed") == 0) | text.rlike(r"\S")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    found = contaminated(docs, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("_found"), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
