"""Jobs that run day after day, move partitions or split time at midnight."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voltlake.plans import facts, pipeline
from voltlake.plans.dimensions import vehicle_dimension
from voltlake.session import new_work_dir
from voltlake.sources import archive, sinks
from voltlake.sources.published import PublishedTable
from voltlake.sources.tables import Tables


# Made-up rows: event day, arrival day; two of them arrive late.
ARRIVALS = [("a", "2026-03-01", "2026-03-01"), ("b", "2026-03-01", "2026-03-02"),
            ("c", "2026-03-02", "2026-03-02"), ("d", "2026-03-01", "2026-03-03")]


@pytest.mark.parametrize("days", ["1223", "132", "321", "13213"])
def test_arrivals_merge_into_their_event_days(spark, days):
    arrivals = spark.createDataFrame(ARRIVALS, "id string, event string, dt string")
    fact = PublishedTable(spark, new_work_dir(spark, "merge"), ["dt"])
    build = lambda x: x.select("id", F.col("event").alias("dt"), "load_dt")
    for day in days:
        rows, touched = pipeline.merge_arrivals(fact, arrivals, f"2026-03-0{day}", build)
    assert touched[0] == "2026-03-01"
    assert sorted(map(tuple, rows.select("id", "dt", "load_dt").collect())) == ARRIVALS


def test_loading_by_day_equals_one_load(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    dim, work = vehicle_dimension(t), new_work_dir(spark, "loads")
    build = lambda rows: facts.fact_running(rows, dim)
    load = lambda name, day: pipeline.merge_arrivals(PublishedTable(spark, f"{work}/{name}", ["dt"]), t.vehicle_track, day, build)[0]
    for day in ("2026-03-05", "2026-03-06", "2026-03-08"):
        by_day = load("by_day", day)
    at_once = load("at_once", day)
    count = lambda d: sorted(map(tuple, d.groupBy("dt").agg(F.count("*"), F.count_distinct("vin", "collect_time")).collect()))
    assert count(by_day) == count(at_once)


@pytest.fixture()
def hot_table(spark):
    rows = [(k, f"2026-03-0{d}", f"0{h}") for k, (d, h) in enumerate([(1, 0), (1, 1), (2, 0), (3, 5)])]
    table = "hot_" + uuid.uuid4().hex[:8]
    spark.createDataFrame(rows, "id int, dt string, hr string").write.partitionBy("dt", "hr").saveAsTable(table)
    return table


def archived(spark, cold):
    return sorted(r["id"] for r in archive.cold_table(spark, cold).read().collect())


def test_archive_moves_each_cold_day_once(spark, hot_table):
    folder = spark.sql(f"DESCRIBE EXTENDED {hot_table}").where("col_name = 'Location'").first()["data_type"]
    cold = new_work_dir(spark, "cold") + "/track"
    assert archive.archive_cold(spark, hot_table, cold, "2026-03-05", 2) == ["2026-03-01", "2026-03-02"]
    assert archive.archive_cold(spark, hot_table, cold, "2026-03-05", 2) == []
    assert [r["id"] for r in spark.table(hot_table).collect()] == [3]
    assert archived(spark, cold) == [0, 1, 2]
    assert [r["id"] for r in spark.read.parquet(folder).collect()] == [3]


def test_late_row_joins_its_archived_day(spark, hot_table):
    cold = new_work_dir(spark, "cold") + "/track"
    archive.archive_cold(spark, hot_table, cold, "2026-03-05", 2)
    late = spark.createDataFrame([(9, "2026-03-01", "00")], "id int, dt string, hr string")
    late.write.insertInto(hot_table)
    assert archive.archive_cold(spark, hot_table, cold, "2026-03-05", 2) == ["2026-03-01"]
    assert archived(spark, cold) == [0, 1, 2, 9] and spark.table(hot_table).count() == 1


def test_archive_stopped_before_the_drop_copies_nothing_twice(spark, hot_table, monkeypatch):
    cold = new_work_dir(spark, "cold") + "/track"
    run, stopped = spark.sql, []

    def sql(text, *args, **kwargs):
        if "DROP" in text and not stopped:
            stopped.append(text)
            raise KeyboardInterrupt
        return run(text, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", sql)
    with pytest.raises(KeyboardInterrupt):
        archive.archive_cold(spark, hot_table, cold, "2026-03-05", 2)
    spark.createDataFrame([(9, "2026-03-02", "00")], "id int, dt string, hr string").write.insertInto(hot_table)
    assert archive.archive_cold(spark, hot_table, cold, "2026-03-05", 2) == ["2026-03-01", "2026-03-02"]
    assert archived(spark, cold) == [0, 1, 2, 9] and spark.table(hot_table).count() == 1


def test_bucketed_write_keeps_other_days(spark):
    table = "fact_" + uuid.uuid4().hex[:8]
    rows = [("v1", dt.datetime(2026, 3, 5, 1), "2026-03-05"), ("v2", dt.datetime(2026, 3, 6, 1), "2026-03-06")]
    for row in [*rows, rows[1]]:
        sinks.write_bucketed(spark.createDataFrame([row], "vin string, collect_time timestamp, dt string"), table, 4)
    assert sorted(r["vin"] for r in spark.table(table).collect()) == ["v1", "v2"]


def test_online_time_is_split_at_midnight(spark):
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour)
    rows = [("v", at(1, 18), "LOGIN", None), ("v", at(3, 6), "LOGOUT", 36 * 3600), ("v", at(3, 6), "LOGOUT", 36 * 3600),
            ("v", at(3, 8), "LOGIN", None), ("v", at(3, 9), "LOGOUT", None), ("v", at(3, 9), "ERROR", None)]
    events = spark.createDataFrame(rows, "vin string, event_time timestamp, event_type string, duration int")
    out = {r["stat_date"][-2:]: (r["login_cnt"], r["logout_cnt"], r["error_cnt"], r["online_minutes"], r["online_rate"])
           for r in pipeline.terminal_online_rate(events).collect()}
    assert out == {"01": (1, 0, 0, 360.0, 25.0), "02": (0, 0, 0, 1440.0, 100.0), "03": (1, 2, 1, 420.0, 420 / 14.4)}


def test_overlapping_connections_count_once(spark):
    """Connections inside, across and after others, over many hours, against the set of minutes that they cover."""
    rng, begin = random.Random(7), dt.datetime(2026, 3, 1)
    rows, covered = [], set()
    for _ in range(120):
        vin, end, minutes = rng.choice("vw"), rng.randint(700, 9000), rng.choice([3, 20, 90, 650])
        rows.append((vin, begin + dt.timedelta(minutes=end), "LOGOUT", minutes * 60))
        covered |= {(vin, m // 1440 + 1, m) for m in range(end - minutes, end)}
    events = spark.createDataFrame(rows, "vin string, event_time timestamp, event_type string, duration int")
    found = {(r["vin"], int(r["stat_date"][-2:])): round(r["online_minutes"]) for r in pipeline.terminal_online_rate(events).collect() if r["online_minutes"]}
    assert found == Counter((vin, day) for vin, day, _ in covered)


def test_newest_repair_order_counts(spark):
    def order(ts, kind, key, end, parts, cost):
        data = (f'{{"order_id": "{key}", "vin": "v", "repair_start_time": 1772400000, "repair_end_time": {end}, '
                f'"repair_parts_list": {parts}, "cost": {cost}}}')
        return "db", "maintenance_order", kind, ts, data, "2026-03-02"
    rows = [order(1, "insert", "a", "null", "null", 5), order(2, "update", "a", 1772407200, '"pad; disc ;;pad"', 80.5),
            order(2, "update", "a", 1772407200, '"pad; disc ;;pad"', 80.5), order(1, "insert", "b", "null", "null", "null"), order(9, "delete", "a", "null", "null", 0)]
    feed = spark.createDataFrame(rows, "database string, table string, type string, ts bigint, data string, dt string")
    assert [tuple(r) for r in pipeline.maintenance_summary(feed).collect()] == [("v", "2026-03", 2, 1, 2.0, 80.5, 3, ["disc", "pad"])]
