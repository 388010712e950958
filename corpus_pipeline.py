"""Training sequences from raw documents, in five stages.

Each stage takes the documents that the one before it kept, writes its own and
hands them on, so a failed run loses one stage at most.  The first four return
the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import decontamination, language, near_duplicates, packing, secret_scan
from voltlake.llm.queries import language_network, secret_models, vocabulary
from voltlake.llm.tables import find_package, read_table, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    return language.in_known_language(docs, language_network(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def secrets_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and correct the lengths."""
    clean = secret_scan.redact(docs, secret_models(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark", no_benchmark_items),
    ("secrets", secrets_removed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` of a folder."""
    find_package(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
