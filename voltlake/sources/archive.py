"""Moving old partitions from a hot table to cold storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.sources.published import PublishedTable


def cold_table(spark: SparkSession, path: str) -> PublishedTable:
    return PublishedTable(spark, path, ("dt", "hr"))


def archive_cold(spark: SparkSession, hot_table: str, cold_path: str, run_date: str,
                 keep_days: int = 365) -> list[str]:
    """Move partitions older than ``keep_days`` from a hot table to cold storage.

    Rows join those already archived for their day, so one that arrives after
    its day was moved is kept beside the others.  Only if every day then has its
    count of rows are the partitions dropped from the hot table.  A run that
    stopped before the drop has noted the files it copied; the next one doesn't
    copy them again.  The hot table is a managed one with partitions ``dt`` and
    ``hr``; the catalog removes the files of a dropped partition.  Returns the
    moved dates.
    """
    cutoff = (dt.date.fromisoformat(run_date) - dt.timedelta(days=keep_days)).isoformat()
    hot = spark.table(hot_table)
    old = hot.where(F.col("dt") < cutoff).withColumn("_file", F.col("_metadata.file_path"))

    def counts(rows: DataFrame | None) -> dict[str, int]:
        return {r["dt"]: r["count"] for r in rows.groupBy("dt").count().collect()} if rows is not None else {}

    files = {(r["dt"], r["_file"]): r["count"] for r in old.groupBy("dt", "_file").count().collect()}
    if not files:
        return []
    days = sorted({day for day, _ in files})
    cold = cold_table(spark, cold_path)
    archived = lambda: counts(cold.read().where(F.col("dt").isin(days))) if cold.number else {}
    known = set(cold.notes.get("copied", []))
    expected = archived()
    for (day, file), count in files.items():
        if file not in known:
            expected[day] = expected.get(day, 0) + count
    fresh = [file for _, file in files if file not in known]
    if fresh:
        cold.publish(old.where(F.col("_file").isin(fresh)).select(hot.columns), add=True,
                     notes={"copied": [file for _, file in files]})
    if (copied := archived()) != expected:
        raise RuntimeError(f"archive of {hot_table}: copied {copied}, expected {expected}")
    specs = [dict(part.split("=", 1) for part in r["partition"].split("/"))
             for r in spark.sql(f"SHOW PARTITIONS {hot_table}").collect()]
    drops = ", ".join("PARTITION (" + ", ".join(f"{k}='{v}'" for k, v in spec.items()) + ")"
                      for spec in specs if spec["dt"] in days)
    spark.sql(f"ALTER TABLE {hot_table} DROP {drops}")
    if not spark.table(hot_table).where(F.col("dt") < cutoff).isEmpty():
        raise RuntimeError(f"archive: cold rows are still in {hot_table}")
    return days
