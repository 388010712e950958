"""Writers: partition overwrite, bucketed fact tables, report export over JDBC
and snapshot import."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str] = ("dt",), *,
                     fmt: str = "parquet", compression: str = "snappy") -> None:
    """Overwrite only the partitions ``df`` produces; others are kept.

    Rows are clustered by partition value with a rebalance, not a plain
    repartition: adaptive execution splits a partition value larger than the
    advisory size over several tasks (one day of a large fleet is far more
    than one task should write) and merges small ones, so files stay near the
    advisory size whatever the skew between days.
    """
    cols = list(partition_cols)
    (df.hint("rebalance", *cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression).partitionBy(*cols).format(fmt).save(path))


def write_bucketed(df: DataFrame, table: str, buckets: int, *, key: str = "vin",
                   sort_by: Sequence[str] = ("vin", "collect_time"),
                   partition_cols: Sequence[str] = ("dt",), path: str | None = None,
                   fmt: str = "parquet") -> None:
    """Save a fact as a catalog table bucketed by ``key`` and sorted in files.

    Later joins and windows on ``key`` read the buckets without a shuffle.
    If the table exists, only the partitions that ``df`` produces are replaced.
    Rows are dealt out by partition and bucket first, so that a task does not
    write a file for every bucket; a very full bucket is split over several.
    """
    spark = df.sparkSession
    dealt = (df.withColumn("_bucket", F.pmod(F.hash(key), F.lit(buckets)))
             .hint("rebalance", *partition_cols, "_bucket").drop("_bucket"))
    if spark.catalog.tableExists(table):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        dealt.select(spark.table(table).columns).write.mode("overwrite").insertInto(table)
        return
    w = (dealt.write.mode("overwrite").format(fmt).bucketBy(buckets, key)
         .sortBy(*sort_by).partitionBy(*partition_cols))
    if path:
        w = w.option("path", path)
    w.saveAsTable(table)


def export_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "overwrite",
                driver: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Sync a small report table to a relational database."""
    w = df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
    if driver:
        w = w.option("driver", driver)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def export_text(df: DataFrame, path: str, *, sep: str = "\t") -> None:
    """Write a report as delimited text files with a header."""
    df.write.mode("overwrite").option("sep", sep).option("header", "true").csv(path)


def import_jdbc(spark: SparkSession, url: str, table: str, *, driver: str | None = None,
                partition_column: str | None = None, lower: int | None = None,
                upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a relational table, in parallel ranges when a numeric column is given."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if driver:
        r = r.option("driver", driver)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", num_partitions))
    return r.load()


def import_snapshot(spark: SparkSession, url: str, table: str, target: str, day: str, *,
                    driver: str | None = None) -> DataFrame:
    """Copy a relational master table into the ``dt=day`` snapshot partition."""
    snap = import_jdbc(spark, url, table, driver=driver).withColumn("dt", F.lit(day))
    write_partitions(snap, target, ("dt",))
    return spark.read.parquet(target).where(F.col("dt") == day)
