"""Published tables keep their old state until the new one is complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltlake.session import new_work_dir
from voltlake.sources.published import PublishedTable


def rows(spark, *values):
    return spark.createDataFrame(list(values), "vin string, km int, dt string")


def read(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_whole_table_is_replaced_while_it_is_read(spark):
    table = PublishedTable(spark, new_work_dir(spark, "published"))
    assert table.read() is None
    table.publish(rows(spark, ("a", 1, "x")))
    table.publish(table.read().withColumn("km", F.col("km") + 1))
    assert read(table) == [("a", 2, "x")]


def test_stop_before_publishing_leaves_the_old_state(spark, monkeypatch):
    path = new_work_dir(spark, "published")
    table = PublishedTable(spark, path, ["dt"])
    table.publish(rows(spark, ("a", 1, "x"), ("b", 2, "y")), notes={"loaded": ["1"]})
    before = table.read()

    def stop(state):
        raise KeyboardInterrupt

    monkeypatch.setattr(table, "_switch", stop)
    with pytest.raises(KeyboardInterrupt):
        table.publish(rows(spark, ("a", 9, "x")), replaced=["y"], notes={"loaded": ["1", "2"]})
    again = PublishedTable(spark, path, ["dt"])
    assert read(again) == sorted(map(tuple, before.collect())) == [("a", 1, "x"), ("b", 2, "y")]
    assert again.notes == {"loaded": ["1"]}


def test_partitions_are_replaced_emptied_and_added_to(spark):
    table = PublishedTable(spark, new_work_dir(spark, "published"), ["dt"])
    table.publish(rows(spark, ("a", 1, "x"), ("b", 2, "y"), ("c", 3, None)))
    table.publish(rows(spark, ("a", 5, "x")), replaced=["y"])
    assert read(table) == [("a", 5, "x"), ("c", 3, None)]
    table.publish(rows(spark, ("d", 6, "x")), add=True)
    table.publish(rows(spark), replaced=[None])
    assert read(table) == [("a", 5, "x"), ("d", 6, "x")]
    table.publish(rows(spark), replaced=["x"])
    assert read(table) == []


def test_second_of_two_writers_fails(spark):
    path = new_work_dir(spark, "published")
    one, two = PublishedTable(spark, path), PublishedTable(spark, path)
    one.publish(rows(spark, ("a", 1, "x")))
    with pytest.raises(RuntimeError, match="another job"):
        two.publish(rows(spark, ("b", 1, "x")))
    assert read(PublishedTable(spark, path)) == [("a", 1, "x")]


def test_buckets_spare_the_shuffle(spark):
    table = PublishedTable(spark, new_work_dir(spark, "published"), ["dt"], buckets=4, order=["vin", "km"])
    table.publish(rows(spark, *((f"v{i % 9}", i, f"d{i % 3}") for i in range(60))))
    table.publish(rows(spark, ("v1", 100, "d1"), ("v2", 7, "d1")), replaced=[])
    days = table.read(by_bucket=True)
    per_vin = days.groupBy("vin").agg(F.sum("km").alias("km"), F.count("*").alias("n"))
    joined = per_vin.join(days.select("vin", "km"), "vin")
    for query in (per_vin, joined):
        query.collect()
        assert "Exchange" not in query._jdf.queryExecution().executedPlan().toString()
    assert {r["vin"]: r["n"] for r in per_vin.collect()}["v1"] == sum(i % 9 == 1 and i % 3 != 1 for i in range(60)) + 1
