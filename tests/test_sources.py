"""Partition writers and day registration on small tables built here."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from voltlake.sources import logs, sinks


def _rows(spark, spec):
    """``spec`` is a list of (dt, hr, n): n rows of one made-up vehicle each."""
    data = [(f"V{dt}{hr}{i:04d}", dt, hr) for dt, hr, n in spec for i in range(n)]
    return spark.createDataFrame(data, "vin string, dt string, hr string")


def test_partition_overwrite_keeps_other_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    sinks.write_partitions(_rows(spark, [("2026-03-01", "00", 3), ("2026-03-02", "00", 2)]), path)
    sinks.write_partitions(_rows(spark, [("2026-03-02", "05", 7)]), path)
    got = {(r["dt"], r["n"]) for r in spark.read.parquet(path).groupBy("dt")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {("2026-03-01", 3), ("2026-03-02", 7)}


def test_hot_partition_is_written_by_several_tasks(spark, scratch_dir):
    path = f"{scratch_dir}/hot"
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        df = (spark.range(0, 400000, numPartitions=8)
              .select(F.sha2(F.col("id").cast("string"), 256).alias("vin"),
                      F.lit("2026-03-01").alias("dt")))
        sinks.write_partitions(df, path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    files = [f for f in os.listdir(f"{path}/dt=2026-03-01") if f.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(path).count() == 400000


def test_register_day_skips_missing_hours_and_is_idempotent(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    spec = [("2026-03-01", "00", 2), ("2026-03-01", "03", 4), ("2026-03-02", "03", 1)]
    (_rows(spark, spec).write.partitionBy("dt", "hr").parquet(root))
    table = "landing_" + uuid.uuid4().hex[:8]
    ddl = "vin string"
    first = logs.register_day(spark, table, root, "2026-03-01", ["00", "01", "03"], ddl=ddl)
    again = logs.register_day(spark, table, root, "2026-03-01", ["00", "01", "03"], ddl=ddl)
    assert first == again == [("2026-03-01", "00"), ("2026-03-01", "03")]
    assert logs.register_day(spark, table, root, "2026-03-05", ddl=ddl) == []
    got = sorted((r["dt"], r["hr"], r["n"]) for r in spark.table(table)
                 .groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("n")).collect())
    assert got == [("2026-03-01", "00", 2), ("2026-03-01", "03", 4)]
    assert dict(spark.table(table).dtypes)["hr"] == "string"


def test_event_logs_keep_text_and_tolerate_no_broken_line(spark, scratch_dir):
    text = 'said "no"\n\t\\ 刹车 🚗 '
    empty = {log: spark.createDataFrame([("{}", "2026-03-01")], "value string, dt string") for log in logs.EVENT_LOG_DDL}
    good = spark.createDataFrame([(json.dumps({"vin": "V", "submit_time": 1500, "content": text}), "2026-03-02")], "value string, dt string")
    for log, rows in (empty | {"app_feedback": good}).items():
        rows.write.partitionBy("dt").option("compression", "gzip").text(f"{scratch_dir}/{log}")
    got = {r["log"]: r for r in logs.read_event_logs(spark, scratch_dir).collect()}
    assert got["app_feedback"]["detail"] == text and got["app_feedback"]["vin"] == "V" and len(got) == 4
    assert got["vehicle_sys"]["vin"] is None and got["vehicle_sys"]["dt"] == "2026-03-01"
    cut = spark.createDataFrame([('{"vin": "V', "2026-03-03")], "value string, dt string")
    cut.write.mode("append").partitionBy("dt").text(f"{scratch_dir}/safety_risk")
    with pytest.raises(Exception, match="(?i)malformed"):
        logs.read_event_logs(spark, scratch_dir).collect()
