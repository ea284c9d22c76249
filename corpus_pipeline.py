"""From raw documents to token counts: known languages, one of each group of near copies, no benchmark text, no secrets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabaudit.llm import bpe, decontaminate, jaccard, language, secret_scan
from tabaudit.session import run_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language is rejected."""
    return language.keep_known_languages(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard.keep_one_of_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops contaminated documents and cuts shorter benchmark passages out of the others."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return secret_scan.redact_secrets(docs, f"{run_dir(spark, 'secrets')}/ledger")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts that are left."""
    return bpe.token_digests(docs, bpe.default_tokenizer())


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("BPE encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``, each to the written result of the one before."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
