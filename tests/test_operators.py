"""Edge cases of the operators and jobs on small frames built here.

Vehicle ids, times and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake import config
from voltlake.operators import sequences
from voltlake.operators.ordered import rank_desc, running_sum, time_split, with_neighbour
from voltlake.operators.temporal import join_point_in_time, merge_latest, scd2_replay, scd2_step
from voltlake.plans import dimensions, facts, summaries
from voltlake.plans.dimensions import VEHICLE_COLUMNS
from voltlake.sources import sinks
from voltlake.sources.logs import TRACK_DDL

VIN = "VINTEST0000000001"   # 17 characters
VIN2 = "VINTEST0000000002"
T0 = dt.datetime(2026, 3, 5, 8, 0, 0)


def track_rows(spark, rows):
    """A telemetry frame; unspecified fields are null."""
    schema = StructType.fromDDL(TRACK_DDL + ", dt string, hr string")
    names = schema.fieldNames()
    full = []
    for r in rows:
        r = dict(r)
        when = r.get("collect_time")
        r.setdefault("dt", when.strftime("%Y-%m-%d") if when else "2026-03-05")
        r.setdefault("hr", "08")
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, schema)


def vehicle_dim(spark, rows=None):
    rows = rows or [("sk1", VIN, "P1", "M1", "Model", "Series", "LFP", 60.0, "U1", "110101",
                     "Passenger Car", dt.date(2020, 1, 1), config.OPEN_END)]
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(VEHICLE_COLUMNS, ["string"] * 7 + ["double"] + ["string"] * 3
                                   + ["date", "date"])))


# ------------------------------------------------------------ decoding

def test_decoding_units(spark):
    df = track_rows(spark, [dict(vin=VIN, collect_time=T0, total_voltage=3505, total_current=10000,
                                 soc=500, odometer=1000, lat=30000000, lon=120000000),
                            dict(vin=VIN, collect_time=T0 + dt.timedelta(seconds=30),
                                 total_voltage=3505, total_current=8000)])
    out = facts.fact_running(df, vehicle_dim(spark)).orderBy("collect_time").collect()
    assert out[0]["total_voltage"] == 350.5
    assert out[0]["total_current"] == 0.0
    assert out[1]["total_current"] == -200.0
    assert out[0]["lat"] == 30.0 and out[0]["odometer_km"] == 100.0


def test_cell_and_probe_decoding(spark):
    df = track_rows(spark, [dict(vin=VIN, collect_time=T0, cell_volt_list=[3650, 3650],
                                 probe_temp_list=[40, 40])])
    row = facts.fact_battery_cell(df, vehicle_dim(spark)).first()
    assert row["cell_voltages"] == [3.65, 3.65]
    assert row["probe_temps"] == [0.0, 0.0]


def test_running_drops_short_vin_and_handles_empty_motors(spark):
    df = track_rows(spark, [dict(vin=VIN[:16], collect_time=T0),
                            dict(vin=VIN, collect_time=T0, motors=[]),
                            dict(vin=VIN + " ", collect_time=T0),
                            dict(vin=VIN, collect_time=None)])
    out = facts.fact_running(df, vehicle_dim(spark)).collect()
    assert len(out) == 1
    assert out[0]["motor_speed"] is None and out[0]["motor_temp"] is None


def test_gps_quality_flags(spark):
    df = track_rows(spark, [
        dict(vin=VIN, collect_time=T0, lat=30000000, lon=181000000, total_voltage=1, soc=1),
        dict(vin=VIN, collect_time=T0 + dt.timedelta(seconds=1), total_voltage=1, soc=1),
        dict(vin=VIN, collect_time=T0 + dt.timedelta(seconds=2), lat=0, lon=1, total_voltage=1),
        dict(vin=VIN, collect_time=T0 + dt.timedelta(seconds=3), lat=1, lon=1, soc=1)])
    out = facts.fact_running(df, vehicle_dim(spark)).orderBy("collect_time").collect()
    assert (out[0]["is_valid_gps"], out[0]["data_quality_flag"]) == (0, "NORMAL")
    assert (out[1]["is_valid_gps"], out[1]["data_quality_flag"]) == (1, "NORMAL")
    assert (out[2]["is_valid_gps"], out[2]["data_quality_flag"]) == (0, "GPS_DRIFT")
    assert out[3]["data_quality_flag"] == "CRITICAL_FIELD_NULL"


# ------------------------------------------------------------- behaviour

def risk_frame(spark, rows):
    schema = ("vin string, user_id string, event_time timestamp, risk_type string, duration int, "
              "start_speed double, end_speed double, max_speed double, turn_angle double, "
              "g_value double, lat bigint, lon bigint, province string, city string, "
              "weather string, road_type string, dt string")
    return spark.createDataFrame(rows, schema)


def test_risk_levels_and_acceleration(spark):
    base = (VIN, "U1")
    rows = []
    for i, (g, dur, kind) in enumerate([(0.39, 2, "HARD_BRAKE"), (0.4, 2, "RAPID_ACCEL"),
                                        (0.6, 2, "NO_SEATBELT"), (None, 0, "odd_type")]):
        rows.append(base + (T0 + dt.timedelta(minutes=i), kind, dur, 50.0, 40.0, 60.0, 0.0, g,
                            None, None, None, None, None, None, "2026-03-05"))
    out = facts.fact_behavior(risk_frame(spark, rows), vehicle_dim(spark)).orderBy("event_time").collect()
    assert [r["risk_level"] for r in out] == ["LOW", "MEDIUM", "HIGH", "LOW"]
    assert [r["risk_type"] for r in out] == ["HARD_BRAKE", "HARD_ACCEL", "UNBUCKLED", "odd_type"]
    assert out[3]["risk_label"] == "odd_type" and out[3]["acceleration_g"] is None
    assert out[0]["acceleration_g"] == pytest.approx(10 / 2 * 3.6)
    assert out[0]["acceleration_mps2"] == pytest.approx(10 / 3.6 / 2)


def test_driving_score_of_one_event_each(spark):
    kinds = ["HARD_BRAKE", "HARD_ACCEL", "SHARP_TURN", "SPEEDING", "FATIGUE", "UNBUCKLED"]
    rows = [(VIN, "U1", T0 + dt.timedelta(minutes=i), k, 1, 1.0, 2.0, 3.0, 0.0, 0.1, None, None,
             None, None, None, None, "2026-03-05") for i, k in enumerate(kinds)]
    b = facts.fact_behavior(risk_frame(spark, rows), vehicle_dim(spark))
    r1 = spark.createDataFrame([(VIN, "2026-03-05", 0.0)], "vin string, stat_date string, "
                               "total_mileage double")
    row = summaries.vehicle_behavior_1d(b, r1).first()
    assert row["driving_score"] == 87.5
    assert row["risk_event_per_100km"] is None


# --------------------------------------------------------------- battery

def test_voltage_spread_threshold_in_whole_millivolts(spark):
    df = track_rows(spark, [dict(vin=VIN, collect_time=T0, cell_volt_list=[3300, 3400]),
                            dict(vin=VIN, collect_time=T0 + dt.timedelta(seconds=30),
                                 cell_volt_list=[3300, 3401]),
                            dict(vin=VIN, collect_time=T0 + dt.timedelta(seconds=60),
                                 cell_volt_list=[])])
    out = facts.fact_battery_cell(df, vehicle_dim(spark)).orderBy("collect_time").collect()
    assert [r["is_voltage_abnormal"] for r in out] == [0, 1]
    assert out[0]["voltage_diff_mv"] == 100


def test_probe_temperature_thresholds_across_facts(spark):
    rows = []
    for i, celsius in enumerate([50, 51, 56, 61]):
        code = celsius + 40
        rows.append(dict(vin=VIN, collect_time=T0 + dt.timedelta(seconds=30 * i),
                         cell_volt_list=[3300, 3300], probe_temp_list=[code, code],
                         max_voltage_value=3300, min_voltage_value=3300,
                         max_temp_value=code, min_temp_value=code, charge_status=1,
                         charger_id="PILE1", total_voltage=4000, total_current=10000))
    df = track_rows(spark, rows)
    dim = vehicle_dim(spark)
    cell = [r["is_temp_abnormal"] for r in facts.fact_battery_cell(df, dim).orderBy("collect_time").collect()]
    ext = [r["is_thermal_risk"] for r in facts.fact_battery_extreme(df, dim).orderBy("collect_time").collect()]
    mon = [r["is_over_temp"] for r in facts.fact_charge_monitor(df, dim).orderBy("collect_time").collect()]
    assert mon == [0, 1, 1, 1]
    assert cell == [0, 0, 1, 1]
    assert ext == [0, 0, 0, 1]


def test_consistency_score(spark):
    cells = spark.createDataFrame(
        [(VIN, T0, "sk1", 100, 40.0, 10.0, 0, 0, 350.0, 50.0, 90.0, "2026-03-05")],
        "vin string, collect_time timestamp, vehicle_sk string, voltage_diff_mv int, "
        "max_temp double, temp_diff double, is_voltage_abnormal int, is_temp_abnormal int, "
        "pack_voltage double, soc double, soh double, dt string")
    ext = spark.createDataFrame([], "vin string, collect_time timestamp, is_thermal_risk int, "
                                    "is_consistency_risk int")
    row = summaries.battery_health_1d(cells, ext, vehicle_dim(spark)).first()
    assert row["consistency_score"] == pytest.approx(75.0)
    assert row["is_thermal_risk"] == 0


# ------------------------------------------------------------- sessions

SESSION_DDL = ("session_id string, vin string, user_id string, pile_id string, station_id string, "
               "plug_in_time timestamp, start_charge_time timestamp, end_charge_time timestamp, "
               "pull_out_time timestamp, start_soc int, end_soc int, charged_energy bigint, "
               "charged_amount bigint, session_status int, stop_reason string, dt string")


def test_session_minutes_and_power(spark):
    s = T0
    rows = [("S1", VIN, "U", "P", "ST", s, s + dt.timedelta(seconds=10),
             s + dt.timedelta(seconds=129), s + dt.timedelta(seconds=200), 200, 300, 3000, 100, 2,
             "1", "2026-03-05"),
            ("S2", VIN, "U", "P", "ST", s, s, s, s, 200, 300, 3000, 100, 3, "3", "2026-03-05")]
    out = {r["session_id"]: r for r in facts.fact_charge_session(
        spark.createDataFrame(rows, SESSION_DDL), vehicle_dim(spark)).collect()}
    assert out["S1"]["charge_min"] == 1 and out["S1"]["wait_min"] == 0
    assert out["S2"]["avg_power_kw"] is None and out["S2"]["is_abnormal_stop"] == 1
    assert out["S1"]["session_status"] == "COMPLETED" and out["S1"]["energy_kwh"] == 30.0


def test_session_latest_version_wins(spark):
    s = T0
    rows = [("S1", VIN, "U", "P", "ST", s, s, None, None, 200, None, None, None, 1, None, "2026-03-05"),
            ("S1", VIN, "U", "P", "ST", s, s, s + dt.timedelta(hours=1), None, 200, 800, 3000, 100, 2,
             "1", "2026-03-05"),
            ("S1", VIN, "U", "P", "ST", s, s, s + dt.timedelta(hours=1), s + dt.timedelta(hours=2),
             200, 800, 3000, 100, 4, "1", "2026-03-06")]
    df = spark.createDataFrame(rows, SESSION_DDL)
    out = facts.fact_charge_session(df, vehicle_dim(spark)).collect()
    assert len(out) == 1 and out[0]["session_status"] == "PAID"


def test_one_session_with_three_samples_counts_once(spark):
    s = T0
    sessions = facts.fact_charge_session(spark.createDataFrame(
        [("S1", VIN, "U", "P", "ST", s, s, s + dt.timedelta(hours=1), s + dt.timedelta(hours=1),
          200, 800, 3000, 100, 2, "1", "2026-03-05")], SESSION_DDL), vehicle_dim(spark))
    track = track_rows(spark, [dict(vin=VIN, collect_time=s + dt.timedelta(minutes=m),
                                    charge_status=1, charger_id="P", total_voltage=4000,
                                    total_current=11000, probe_temp_list=[80])
                               for m in (1, 2, 3)] +
                       [dict(vin=VIN, collect_time=s + dt.timedelta(hours=1), charge_status=1,
                             charger_id="P", total_voltage=4000, total_current=11000)])
    samples = facts.fact_charge_monitor(track, vehicle_dim(spark))
    links = facts.link_session_samples(samples, sessions)
    row = links.first()
    assert row["sample_cnt"] == 3 and row["max_probe_temp"] == 40.0
    day = summaries.vehicle_charging_1d(sessions, links).first()
    assert day["charge_session_cnt"] == 1 and day["total_charged_energy"] == 30.0


def test_sample_assignment_matches_brute_force(spark):
    rng = random.Random(7)
    sess, samp = [], []
    for v in (VIN, VIN2):
        start = T0
        for i in range(12):
            start = start + dt.timedelta(minutes=rng.randint(20, 300))
            end = None if i == 11 else start + dt.timedelta(minutes=rng.randint(5, 200))
            sess.append((f"{v}-{i:02d}", v, start, end))
        for j in range(200):
            samp.append((v, T0 + dt.timedelta(minutes=rng.randint(0, 4000)), 1.0, 20.0, 0, 0))
    sessions = spark.createDataFrame(sess, "session_id string, vin string, "
                                     "start_charge_time timestamp, end_charge_time timestamp")
    samples = spark.createDataFrame(samp, "vin string, collect_time timestamp, power_kw double, "
                                    "max_probe_temp double, is_over_temp int, is_over_current int")
    got = {(r["vin"], r["collect_time"]): r["session_id"]
           for r in facts.label_samples(samples, sessions).collect() if r["session_id"]}
    want = {}
    for v, t, *_ in samp:
        best = None
        for sid, sv, st, en in sess:
            if sv == v and st <= t and (en is None or t < en):
                if best is None or (st, sid) > (best[1], best[0]):
                    best = (sid, st)
        if best:
            want[(v, t)] = best[0]
    assert got == want


def test_sample_belongs_to_the_innermost_open_session(spark):
    hour = lambda h: T0 + dt.timedelta(hours=h)
    # Made-up sessions: "year" was never closed; the others begin and end while it is open.
    spans = {"year": (-9000, None), "early": (0, 2), "outer": (3, 9), "inner": (4, 6), "twin": (4, 6), "empty": (7, 7), "late": (20, 21)}
    sessions = spark.createDataFrame([(k, VIN, hour(a), None if b is None else hour(b)) for k, (a, b) in spans.items()],
                                     "session_id string, vin string, start_charge_time timestamp, end_charge_time timestamp")
    want = {-1: "year", 0: "early", 2: "year", 3: "outer", 4: "twin", 6: "outer", 7: "outer", 9: "year", 20.5: "late", 21: "year", -9001: None}
    samples = spark.createDataFrame([(v, hour(h)) for h in want for v in (VIN, None)], "vin string, collect_time timestamp")
    got = facts.label_samples(samples, sessions).collect()
    assert {(r["vin"], r["collect_time"]): r["session_id"] for r in got} == {
        (v, hour(h)): s if v else None for h, s in want.items() for v in (VIN, None)}


# ----------------------------------------------------------------- alarms

def test_alarm_rows_per_code(spark):
    df = track_rows(spark, [dict(vin=VIN, collect_time=T0, alarm_level=2,
                                 fault_codes=["P1", "ZZZ", "P1"]),
                            dict(vin=VIN, collect_time=T0, fault_codes=[]),
                            dict(vin=VIN, collect_time=T0, fault_codes=None)])
    faults = spark.createDataFrame([("P1", "电池绝缘故障", None, "BMS", 3)],
                                   "dtc_code string, description string, solution_guide string, "
                                   "system_module string, risk_level int")
    out = facts.fact_alarm(df, vehicle_dim(spark), faults).collect()
    assert len(out) == 3
    names = sorted((r["fault_code"], r["fault_name"] or "", r["category"]) for r in out)
    assert names[-1] == ("ZZZ", "", "其他")
    assert {r["fault_level"] for r in out} == {2}


# -------------------------------------------------------------- versions

def test_point_in_time_join_uses_closing_version(spark):
    dim = vehicle_dim(spark, [
        ("a", VIN, "P1", None, None, None, None, None, None, None, None,
         dt.date(2020, 1, 1), dt.date(2026, 3, 4)),
        ("b", VIN, "P2", None, None, None, None, None, None, None, None,
         dt.date(2026, 3, 5), config.OPEN_END)])
    fact = spark.createDataFrame([(VIN, dt.date(2026, 3, 4)), (VIN, dt.date(2026, 3, 5)),
                                  ("UNKNOWNVIN000000X", dt.date(2026, 3, 5))],
                                 "vin string, d date")
    out = sorted((r["vin"], r["d"], r["vehicle_sk"]) for r in
                 join_point_in_time(fact, dim, "vin", "d").collect())
    assert [x[2] for x in out] == ["-1", "a", "b"]


def _today(spark, day, rows):
    return spark.createDataFrame(
        [(day, v, plate, "M1", "110101", owner) for v, plate, owner in rows],
        "dt string, vin string, plate_no string, model_id string, region_code string, "
        "owner_id string").select(
        "dt", "vin", "plate_no", "model_id", F.lit(None).cast("string").alias("model_name"),
        F.lit(None).cast("string").alias("series_name"),
        F.lit(None).cast("string").alias("battery_type"),
        F.lit(None).cast("double").alias("battery_capacity"), "owner_id", "region_code",
        F.lit("Passenger Car").alias("vehicle_type"), F.to_date("dt").alias("snap_date"))


def _tracked(prefix=""):
    return [F.coalesce(F.col(f"{prefix}plate_no"), F.lit("")),
            F.coalesce(F.col(f"{prefix}owner_id"), F.lit(""))]


def _sk(k, s):
    return F.md5(F.concat(k, F.date_format(s, "yyyy-MM-dd")))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*VEHICLE_COLUMNS).collect())


def test_scd2_step_matches_replay_and_rerun(spark):
    days = {
        "2026-03-01": [("V1", "A", "U1"), ("V2", "B", None), ("V3", None, "U3"), ("V4", "D", "U4")],
        "2026-03-02": [("V1", "A2", "U1"), ("V2", "B", ""), ("V3", "", "U3"), ("V5", "E", "U5")],
        "2026-03-03": [("V1", "A2", "U9"), ("V4", "D", "U4"), ("V5", "E", "U5")],
    }
    d0 = dt.date(2026, 3, 1)
    first = _today(spark, "2026-03-01", days["2026-03-01"])
    dim = (first.withColumn("start_date", F.lit(config.VEHICLE_INITIAL_START))
           .withColumn("end_date", F.lit(config.OPEN_END))
           .withColumn("vehicle_sk", _sk(F.col("vin"), F.lit(config.VEHICLE_INITIAL_START)))
           .select(*VEHICLE_COLUMNS))
    for day in ("2026-03-02", "2026-03-03"):
        today = _today(spark, day, days[day])
        d = dt.date.fromisoformat(day)
        step = scd2_step(dim, today, "vin", d, _tracked, make_sk=_sk, sk="vehicle_sk",
                         columns=VEHICLE_COLUMNS)
        step = spark.createDataFrame(step.collect(), step.schema)
        again = scd2_step(step, today, "vin", d, _tracked, make_sk=_sk, sk="vehicle_sk",
                          columns=VEHICLE_COLUMNS)
        assert _rows(again) == _rows(step)
        dim = step
    all_days = first
    for day in ("2026-03-02", "2026-03-03"):
        all_days = all_days.unionByName(_today(spark, day, days[day]))
    replay = scd2_replay(all_days, "vin", "snap_date", _tracked(), first_day=d0,
                         initial_start=config.VEHICLE_INITIAL_START, make_sk=_sk,
                         sk="vehicle_sk", columns=VEHICLE_COLUMNS)
    assert _rows(replay) == _rows(dim)
    rows = _rows(dim)
    by_vin = {}
    for r in rows:
        by_vin.setdefault(r[1], []).append(r)
    assert set(by_vin) == {"V1", "V2", "V3", "V4", "V5"}
    for versions in by_vin.values():
        versions.sort(key=lambda r: r[11])
        assert sum(1 for r in versions if r[12] == config.OPEN_END) == 1
        for a, b in zip(versions, versions[1:]):
            assert a[12] == b[11] - dt.timedelta(days=1)
    assert len(by_vin["V1"]) == 3 and len(by_vin["V2"]) == 1 and len(by_vin["V4"]) == 1


def test_replay_laws_on_tables(spark, sf001):
    dim = dimensions.run_dim_vehicle_replay(spark, sf001)
    rows = dim.collect()
    seen = {}
    for r in rows:
        seen.setdefault(r["vin"], []).append((r["start_date"], r["end_date"]))
    for spans in seen.values():
        spans.sort()
        assert sum(1 for s in spans if s[1] == config.OPEN_END) == 1
        for a, b in zip(spans, spans[1:]):
            assert a[1] + dt.timedelta(days=1) == b[0]
    masters = {r["vin"] for r in spark.read.parquet(f"{sf001}/vehicle_master.parquet")
               .select("vin").distinct().collect()}
    assert masters == set(seen)


def test_region_leaves(spark):
    regions = spark.createDataFrame(
        [("100000", "Lone", 1, "0"), ("200000", "Prov", 1, "0"), ("200100", " City", 2, "200000"),
         ("200101", "D1", 3, "200100"), ("200102", "D2", 3, "200100")],
        "id string, name string, level int, parent_id string")
    out = {r["region_id"]: r for r in dimensions.dim_region(regions).collect()}
    assert set(out) == {"100000", "200101", "200102"}
    assert out["100000"]["city_id"] == "-1" and out["100000"]["city_name"] == "N/A"
    assert out["200101"]["full_name"] == "Prov CityD1"


def test_merge_latest_prefers_order(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("k", 2, "c"), ("j", 1, "d")],
                               "k string, ts int, v string")
    out = {r["k"]: r["v"] for r in merge_latest(df, "k", [F.col("ts")]).collect()}
    assert out == {"k": "b", "j": "d"}


# ---------------------------------------------------------------- running

def test_running_day_mileage_speed_and_minutes(spark):
    rows = [dict(vin=VIN, collect_time=T0 + dt.timedelta(seconds=30 * i), odometer=o * 10,
                 speed=s, vehicle_status=1, run_mode=1, total_voltage=3500, total_current=10000,
                 soc=500) for i, (o, s) in enumerate([(100, 10.0), (101, 20.0), (103, 0.0),
                                                       (104, 30.0)])]
    dim = vehicle_dim(spark)
    running = facts.fact_running(track_rows(spark, rows), dim)
    cells = facts.fact_battery_cell(track_rows(spark, rows), dim)
    row = summaries.vehicle_running_1d(running, cells, dim).first()
    assert row["total_mileage"] == pytest.approx(2.0)
    assert row["avg_speed"] == pytest.approx(20.0)
    assert row["online_duration_min"] == 2
    assert row["trip_count"] == 1


def test_rolling_window_holds_31_days(spark):
    r1 = spark.createDataFrame(
        [(VIN, d, "sk", "M", 1.0, 10, 1.0) for d in ("2026-02-01", "2026-02-02", "2026-03-04")],
        "vin string, stat_date string, vehicle_sk string, model_name string, "
        "total_mileage double, driving_duration_min bigint, energy_consumption_kwh double")
    empty_b = spark.createDataFrame([], "vin string, stat_date string, "
                                        "total_risk_event_cnt bigint, driving_score double")
    empty_h = spark.createDataFrame([], "vin string, stat_date string, avg_soh double")
    out = {r["stat_date"]: r for r in summaries.vehicle_running_30d(r1, empty_b, empty_h).collect()}
    assert out["2026-03-04"]["active_days"] == 2
    assert out["2026-03-04"]["avg_driving_score_30d"] == 100.0


def test_alarm_response_sla_and_median(spark):
    rows = []
    for i, lag in enumerate((300, 301)):
        create = dt.datetime(2026, 3, 2, 10, 0, 0)
        rows.append((f"W{i}", create - dt.timedelta(seconds=lag), create, None, lag, "HIGH",
                     None, None, None))
    wo = spark.createDataFrame(rows, "workorder_id string, alarm_trigger_time timestamp, "
                               "create_time timestamp, close_time timestamp, "
                               "response_lag_sec bigint, priority string, handle_duration_hour double, "
                               "is_resolved int, handle_result string").withColumn(
        "feedback_score", F.lit(None).cast("int"))
    out = {r["stat_date"]: r for r in
           summaries.alarm_response_1d(spark, wo, start="2026-03-01", end="2026-03-03").collect()}
    assert out["2026-03-01"]["total_workorder_cnt"] == 0
    d = out["2026-03-02"]
    assert d["response_sla_rate"] == 50.0 and d["median_response_lag_sec"] == 300.5
    assert d["new_workorder_cnt"] == 2 and d["pending_workorder_cnt"] == 2
    assert out["2026-03-03"]["total_workorder_cnt"] == 2


def test_running_summary_splits_a_busy_vehicle_without_broadcast(spark, capsys):
    track = track_rows(spark, [dict(vin=VIN, collect_time=T0)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        summaries.vehicle_running_1d(facts.fact_running(track, None), facts.cell_temperatures(track),
                                     vehicle_dim(spark)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(vin#" in (plan := capsys.readouterr().out)
    # The reports are dealt out by vehicle, day and hour before the window.
    dealt = re.findall(r"Exchange hashpartitioning\(vin#\d+, (\w+)#\d+, (\w+)#", plan)
    assert ("dt", "_split") in dealt


# --------------------------------------------------------------- windows

def test_peak_concurrency_counts_open_visits(spark):
    def at(hour, minute=0):
        return dt.datetime(2026, 3, 2, hour, minute)
    rows = [("S1", at(8), at(9, 30)), ("S1", at(9), at(9, 45)), ("S1", at(9, 15), None)]
    df = spark.createDataFrame(rows, "station string, plug timestamp, pull timestamp")
    out = sequences.peak_concurrency(df, "station", "plug", "pull").collect()
    assert [(r["peak_cnt"], r["peak_minutes"]) for r in out] == [(3, 15.0)]


def test_peak_concurrency_nets_equal_instants(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    rows = [("S", t, t + dt.timedelta(minutes=10)),
            ("S", t + dt.timedelta(minutes=10), t + dt.timedelta(minutes=20))]
    df = spark.createDataFrame(rows, "g string, a timestamp, b timestamp")
    out = sequences.peak_concurrency(df, "g", "a", "b").orderBy("peak_start").collect()
    assert [r["peak_cnt"] for r in out] == [1]
    assert out[0]["peak_minutes"] == 20.0


def test_rising_streak_of_daily_charge(spark):
    soc = {"V1": [50.0, 55.0, 61.0, 64.0, 30.0], "V2": [80.0, 70.0, 75.0, 60.0, 60.0]}
    rows = [(k, dt.date(2026, 3, 1 + i), v) for k, vs in soc.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, day date, v double")
    out = {r["k"]: r["longest_streak"] for r in
           sequences.longest_rising_streak(df, "k", "day", "v").collect()}
    assert out == {"V1": 3, "V2": 1}


def test_trimmed_mean(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 30.0), ("a", 100.0),
                                ("b", 1.0), ("b", 2.0)], "g string, v double")
    out = {r["g"]: r["trimmed_mean"] for r in sequences.trimmed_mean(df, "g", "v").collect()}
    assert out == {"a": 25.0}


def test_active_streak_allows_one_missed_day(spark):
    df = spark.createDataFrame([("u", dt.date(2024, 1, d)) for d in (1, 3, 4, 7)],
                               "k string, day date")
    row = sequences.longest_active_streak(df, "k", "day").first()
    assert row["longest_span_days"] == 4 and row["span_start"] == "2024-01-01"


# ------------------------------------------- split windows equal plain windows

def _random_events(spark, n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rng.random() < 0.4 else f"K{rng.randint(0, 20)}"
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 3 * 86400))
        rows.append((key, ts, rng.randint(-3, 5), rng.random() * 100))
    return spark.createDataFrame(rows, "k string, ts timestamp, d int, v double").dropDuplicates(
        ["k", "ts"])


def test_split_neighbours_equal_plain_window(spark):
    df = _random_events(spark)
    split = time_split(F.col("ts"), 3600)
    got = with_neighbour(df, ["k"], ["ts"], ["v", "ts"], split, direction="prev", prefix="p_")
    got = with_neighbour(got, ["k"], ["ts"], ["v"], split, direction="next", prefix="n_")
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", F.lag("v").over(w).alias("p_v"), F.lead("v").over(w).alias("n_v"))
    a = sorted((r["k"], r["ts"], r["p_v"], r["n_v"]) for r in got.collect())
    b = sorted((r["k"], r["ts"], r["p_v"], r["n_v"]) for r in want.collect())
    assert a == b


def test_split_running_sum_equals_plain_window(spark):
    df = _random_events(spark)
    got = running_sum(df, ["k"], ["ts"], "d", time_split(F.col("ts"), 7200), "s")
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "ts", F.sum("d").over(w).alias("s"))
    assert sorted((r["k"], r["ts"], r["s"]) for r in got.collect()) == \
        sorted((r["k"], r["ts"], r["s"]) for r in want.collect())


def test_distributed_rank_equals_sql_rank(spark):
    rng = random.Random(11)
    rows = [(f"w{rng.randint(0, 2)}", f"v{i}", float(rng.choice([0, 1, 2, 5, 5, 10, 50, 51])))
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id string, m double")
    bucket = -F.signum(F.col("m")) * F.floor(F.log2(F.abs(F.col("m")) + 1) * 16)
    got = rank_desc(df, ["g"], "m", "r", bucket)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.desc("m"))))
    assert sorted((r["id"], r["r"]) for r in got.collect()) == \
        sorted((r["id"], r["r"]) for r in want.collect())


def test_abnormal_runs_break_on_gap_and_normal(spark):
    times = [0, 30, 60, 90, 120, 600, 630]
    flags = [1, 1, 0, 1, 1, 1, 1]
    rows = [dict(vin=VIN, collect_time=T0 + dt.timedelta(seconds=s),
                 cell_volt_list=[3300, 3500 if f else 3300], probe_temp_list=[60, 60])
            for s, f in zip(times, flags)]
    df = track_rows(spark, rows)
    dim = vehicle_dim(spark)
    cells = facts.fact_battery_cell(df, dim)
    ext = facts.fact_battery_extreme(df, dim)
    alarms = spark.createDataFrame([], "vin string, dt string, fault_name string, category string")
    row = summaries.battery_abnormal_1d(cells, ext, alarms).first()
    assert row["voltage_abnormal_cnt"] == 6
    assert row["max_continuous_abnormal_min"] == 1
    assert row["total_abnormal_duration_min"] == 3
    assert row["max_voltage_diff_value"] == 200


# ------------------------------------------------- folding load days

def _fold_days(spark, path, days, versions_of_day, merge):
    """Fold load days one by one; each day overwrites the partitions it returns."""
    kept = None
    for day in days:
        rows = versions_of_day(day)
        if kept is None:
            kept = rows.limit(0).withColumn("first_dt", F.lit(None).cast("string"))
        touched = merge(kept, rows, day)
        sinks.write_partitions(touched, path, ("first_dt",))
        kept = spark.read.schema(touched.schema).parquet(path)
    return kept


def test_session_fold_equals_newest_over_all_versions(spark, scratch_dir):
    schema = StructType.fromDDL(
        "session_id string, vin string, user_id string, pile_id string, station_id string, "
        "plug_in_time timestamp, start_charge_time timestamp, end_charge_time timestamp, "
        "pull_out_time timestamp, start_soc int, end_soc int, charged_energy bigint, "
        "charged_amount bigint, session_status int, stop_reason string, dt string")
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, 9)
    days = [f"2026-03-{d:02d}" for d in range(1, 9)]
    rows = []
    for i in range(40):
        plug = base + dt.timedelta(days=rng.randrange(0, 4), minutes=rng.randrange(0, 600))
        load_days = sorted(rng.sample(range(len(days)), rng.randrange(1, 4)))
        for n, d in enumerate(load_days):
            end = plug + dt.timedelta(minutes=30 + 10 * n)
            rows.append((f"S{i:03d}", VIN, "U1", "P1", "ST1",
                         None if i == 5 else plug, plug, end, end, 200, 800 + n,
                         1000 * (n + 1), 500, 2 if n + 1 < len(load_days) else 1, None,
                         days[d]))
    rows.append(rows[0])                                # an exact repeat of one version
    rows.append(("S900", VIN, "U1", "P1", "ST1", base - dt.timedelta(days=20), None, None,
                 None, None, None, None, None, 0, None, days[-1]))   # very late first version
    versions = spark.createDataFrame(rows, schema)

    kept = _fold_days(spark, f"{scratch_dir}/sessions", days,
                      lambda d: versions.where(F.col("dt") == d), facts.merge_session_day)
    want = {r["session_id"]: r.asDict()
            for r in facts.latest_session_versions(versions).collect()}
    got = kept.collect()
    assert len(got) == len(want)
    firsts = {r["session_id"]: r["first_dt"] for r in
              versions.groupBy("session_id").agg(F.min("dt").alias("first_dt")).collect()}
    for r in got:
        d = r.asDict()
        assert d.pop("first_dt") == firsts[r["session_id"]]
        assert d == want[r["session_id"]]


def test_ticket_fold_keeps_every_partition_and_prefers_the_day_on_ties(spark, scratch_dir):
    schema = "workorder_id string, status int, update_time timestamp, dt string"
    t = dt.datetime(2026, 3, 1, 12)
    rows = [
        ("W1", 1, t, "2026-03-01"), ("W2", 1, t, "2026-03-01"),
        ("W3", 1, t, "2026-03-02"),
        ("W1", 2, t + dt.timedelta(days=2), "2026-03-03"),     # update of an old ticket
        ("W2", 3, t, "2026-03-03"),                            # same time as the kept row
        ("W4", 1, None, "2026-03-03"),                         # no update time
    ]
    feed = spark.createDataFrame(rows, schema)
    kept = _fold_days(spark, f"{scratch_dir}/workorders",
                      ["2026-03-01", "2026-03-02", "2026-03-03"],
                      lambda d: feed.where(F.col("dt") == d),
                      lambda k, r, d: facts.merge_ticket_day(k, r, "workorder_id", d))
    got = {r["workorder_id"]: (r["status"], r["first_dt"]) for r in kept.collect()}
    assert got == {"W1": (2, "2026-03-01"), "W2": (3, "2026-03-01"),
                   "W3": (1, "2026-03-02"), "W4": (1, "2026-03-03")}
