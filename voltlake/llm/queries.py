"""The corpus operators applied to whole tables of a folder.

Each function takes the session and the folder with the tables ``documents``,
``pages``, ``benchmark`` and ``labels``, and returns every result row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import anomalies, decontamination, language, near_duplicates, packing, passages, repeated_bytes, secret_scan, token_lengths, web_archive
from voltlake.llm.tables import even_sample, read_table, written
from voltlake.session import new_work_dir

# Documents from which labelled strings are taken for the secret models.
SECRET_SAMPLE = 20_000


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share, also if some words differ."""
    return passages.find_passages(read_table(spark, folder, "documents"))


def secret_models(docs: DataFrame) -> secret_scan.MarkovModels:
    return secret_scan.train(written(secret_scan.labelled_strings(even_sample(docs, "doc_id", SECRET_SAMPLE)), "secret-strings"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, with a digest of those found by fixed patterns."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.scan(docs, secret_models(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of each document and which one to keep."""
    return near_duplicates.find_groups(read_table(spark, folder, "documents"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents that the language network never learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def language_network(docs: DataFrame) -> language.ByteNetwork:
    return language.train(docs.where(~held_out()))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a network trained on two thirds of them."""
    docs = read_table(spark, folder, "documents")
    return language.identify(docs, language_network(docs)).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers or names."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without byte strings that occur elsewhere, and how many bytes that is."""
    left = repeated_bytes.remove_repeats(read_table(spark, folder, "documents"))
    return left.withColumn("n_kept", F.col("n_bytes") - F.col("n_removed"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary())


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the documents for every possible context limit."""
    return token_lengths.count_tokens(read_table(spark, folder, "documents"), vocabulary())


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of each document and whether to keep it."""
    stats = written(anomalies.statistics(read_table(spark, folder, "documents")), "document-statistics")
    failed = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").cast("bigint"), "quality").where("quality is not null")
    labelled = written(stats.where(f"not ({failed})").join(labels, "doc_id"), "labelled-statistics")
    forest = anomalies.grow_forest(stats, anomalies.usual_range(labelled.where("quality = 1")))
    limit = anomalies.calibrate(anomalies.scored(labelled, forest))
    out = anomalies.scored(stats, forest).withColumn("base_failed", F.expr(failed))
    return out.select("doc_id", *anomalies.COUNTS, "base_failed", (~F.col("base_failed") & (F.col("anomaly") < limit)).alias("kept"), "anomaly")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    target = new_work_dir(spark, "archives")
    manifest = web_archive.write_archives(read_table(spark, folder, "pages"), target)
    return web_archive.read_archives(manifest, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
