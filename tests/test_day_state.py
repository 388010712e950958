"""Newest-version state carried from day to day equals a full rebuild.

The day runner keeps the newest raw version of every charging session and
ticket between days and folds in only each day's changes; the facts shaped
from that state must equal the facts rebuilt from every change.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import norm
from voltlake.plans import dimensions, facts
from voltlake.plans.dimensions import vehicle_dimension
from voltlake.plans.pipeline import advance_fact
from voltlake.sources import changes
from voltlake.sources.published import PublishedTable
from voltlake.sources.tables import Tables

TICKETS = (("alarm_workorder", changes.WORKORDER_DDL, facts.fact_workorder),
           ("safety_complaint", changes.COMPLAINT_DDL, facts.fact_complaint))


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_advanced_day_by_day_equal_full_rebuild(spark, data_dir, scratch_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    dim = vehicle_dimension(t)
    days = [f"2026-03-{d:02d}" for d in (5, 6, 12, 9, 15)]
    opened = lambda field: F.timestamp_seconds(F.get_json_object("data", f"$.{field}").cast("bigint"))
    jobs = {"sessions": (t.charge_sessions, "session_id", facts.session_version_order(), F.col("plug_in_time"),
                         lambda x: facts.shape_sessions(x.drop("first_dt"), dim))}
    for (table, ddl, fact), field in zip(TICKETS, ("create_time", "submit_time")):
        jobs[table] = (facts.ticket_versions(t.biz_changes, table, ddl), "_key", changes.latest_change_order(), opened(field),
                       lambda x, fact=fact: fact(x, dim))
    got = {}
    for name, job in jobs.items():
        for day in days:
            fact = PublishedTable(spark, f"{scratch_dir}/{name}/fact", ["dt"])
            state = PublishedTable(spark, f"{scratch_dir}/{name}/state", ["first_dt"])
            got[name], touched = advance_fact(fact, state, job[0], day, *job[1:])
            assert len(fact.folders) >= len(set(touched) - {None}) or day == days[0]

    full_sessions = facts.fact_charge_session(t.charge_sessions.where(F.col("dt") <= days[-1]), dim)
    assert _rows(got["sessions"]) == _rows(full_sessions)
    feed = t.biz_changes.where(F.col("dt") <= days[-1])
    for table, _, fact in TICKETS:
        assert _rows(got[table]) == _rows(fact(feed, dim)), table


def test_row_moves_when_its_event_day_changes(spark, scratch_dir):
    # Made-up versions of two records: the second version of "a" corrects its day.
    rows = [("a", "2026-03-01", "2026-03-01"), ("b", "2026-03-02", "2026-03-01"), ("a", "2026-02-27", "2026-03-03"), ("c", None, "2026-03-03")]
    versions = spark.createDataFrame(rows, "id string, event string, dt string")
    fact, state = PublishedTable(spark, f"{scratch_dir}/fact", ["dt"]), PublishedTable(spark, f"{scratch_dir}/state", ["first_dt"])
    advance = lambda day: advance_fact(fact, state, versions, day, "id", [F.col("dt")], F.to_timestamp("event"),
                                       lambda x: x.select("id", F.col("event").alias("dt")))
    advance("2026-03-01")
    untouched = fact.folders["dt=2026-03-02"]
    rows, touched = advance("2026-03-03")
    assert sorted(map(tuple, rows.collect())) == [("a", "2026-02-27"), ("b", "2026-03-02"), ("c", None)]
    assert set(touched) == {"2026-02-27", "2026-03-01", None} and fact.folders["dt=2026-03-02"] == untouched


def test_published_dimensions_equal_their_history(spark, data_dir, scratch_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    first, users = dimensions.first_snapshot_day(t.vehicle_master), t.app_users
    vehicles, people = PublishedTable(spark, f"{scratch_dir}/vehicles"), PublishedTable(spark, f"{scratch_dir}/users")
    for day in (first + dt.timedelta(days=k) for k in (0, 1, 2, 2)):
        cars = dimensions.publish_vehicle_day(vehicles, t, day)
        persons = dimensions.publish_user_day(people, users, day)
    upto = F.col("dt") <= day.isoformat()
    history = dimensions.dim_vehicle_history(t.vehicle_master.where(upto), t.vehicle_models, t.owner_links)
    attributes = [c for c in history.columns if c not in ("region_code", "model_id", "model_name", "series_name", "battery_type", "battery_capacity")]
    assert _rows(cars.select(attributes)) == _rows(history.select(attributes))
    assert _rows(persons) == _rows(dimensions.dim_user_history(users.where(upto)))
