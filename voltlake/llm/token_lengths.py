"""Token totals of a corpus from an exact histogram of document lengths.

Documents are counted by their encoded length, first within each task.  Sums
over the longer lengths then give, for every possible context limit, how many
documents exceed it and how many tokens remain if each is cut there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.tables import written
from voltlake.llm.text_blocks import blocks
from voltlake.llm.tokens import encoder

# Lengths summed by one task; sums of whole ranges are few.
RANGE = 4096


def _histogram(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            lengths, documents = np.unique(encoder(path).counts(block), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(documents.astype(np.int64))], names=["tokens", "documents"])


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of documents of each encoded length (``tokens``, ``documents``)."""
    return (docs.select(F.col("text").cast("string")).mapInArrow(partial(_histogram, path=vocabulary), "tokens bigint, documents bigint")
            .groupBy("tokens").agg(F.sum("documents").alias("documents")))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals for every length that occurs, read as a context limit.

    Columns: ``tokens`` (the limit), ``documents`` of exactly that length,
    ``documents_longer`` and ``tokens_longer`` beyond it, ``tokens_kept`` if
    every document is cut at the limit, ``tokens_total``, and ``quantile``, the
    share of documents that are no longer than the limit.
    """
    rows = histogram.select("tokens", "documents", (F.col("tokens") * F.col("documents")).alias("sum"), F.floor(F.col("tokens") / RANGE).alias("range"))
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    ranges = rows.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("sum").alias("s")).select(
        "range", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_d"), F.coalesce(F.sum("s").over(later), F.lit(0)).alias("later_s"),
        F.sum("d").over(whole).alias("all_d"), F.sum("s").over(whole).alias("tokens_total"))
    longer = Window.partitionBy("range").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("d", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("s", F.coalesce(F.sum("sum").over(longer), F.lit(0))).join(ranges, "range")
            .withColumn("documents_longer", F.col("d") + F.col("later_d")).withColumn("tokens_longer", F.col("s") + F.col("later_s")))
    return rows.select(
        "tokens", "documents", "documents_longer", "tokens_longer",
        (F.col("tokens_total") - F.col("tokens_longer") + F.col("documents_longer") * F.col("tokens")).alias("tokens_kept"),
        "tokens_total", (1 - F.col("documents_longer") / F.col("all_d")).alias("quantile"))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Totals for every context limit over whole documents.

    Only ``text`` is read.  A null or empty text has length 0 and is counted;
    repeated rows count each time; an empty table gives no rows.
    """
    # Written once, as the totals read it twice and encoding is the costly part.
    return context_totals(written(length_histogram(docs, vocabulary), "token-lengths"))
