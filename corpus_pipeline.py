"""Prepares a corpus for training: documents in, token ids out.

Each stage takes what the one before it kept, as a Parquet table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm import bpe, decontaminate, language, pii, simhash
from tagweave.llm.tables import read_corpus_table, stored
from tagweave.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language that the corpus names."""
    return language.keep_identified(docs, language.fit_on_documents(docs))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, stored with them, as ids may repeat or be missing."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id, or without any if none has one."""
    rows = _numbered(docs)
    ranked = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    copies = (simhash.near_duplicates(rows.select(ranked.alias("doc_id"), "text"))
              .where("doc_id._row <> component_id._row").select("doc_id._row"))
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows without a passage of the benchmark, also those without an id."""
    rows = _numbered(docs)
    leaks = decontaminate.find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), read_corpus_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data. The key is the setting ``spark.tagweave.surrogateKey``."""
    return pii.replace_personal_data(docs, pii.surrogate_key(spark))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document, in the byte-level vocabulary of ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    return bpe.encode_texts(docs, vocabulary)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
