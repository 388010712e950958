"""Small helpers for the tables that pass between the steps of an operator."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back.

    Later steps then read files, so a lost executor costs its own tasks and
    never the whole chain before them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def even_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, picked evenly by a hash of ``key``.

    The rows stay in their partitions.  Of a table that is larger, rows without
    a key are left out.
    """
    total = df.select(key).count()
    if total <= rows:
        return df
    parts = 1_000_000_000
    return df.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(parts)) < F.lit(int(parts * rows / total) + 1)))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, picked evenly by a hash of ``key``."""
    total = df.select(key).count()
    if total > rows:
        parts = 1_000_000
        df = df.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(parts))
                      < F.lit(int(parts * rows / total) + 1))
    return df.limit(rows)


def find_package(spark: SparkSession) -> None:
    """Let the workers of a local session import this package from where it lies.

    On a cluster the package is installed or sent with ``--py-files``.
    """
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    known = context.environment.get("PYTHONPATH", "")
    if context.master.startswith("local") and root not in known.split(os.pathsep):
        context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    find_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
