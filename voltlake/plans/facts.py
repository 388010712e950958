"""Fact jobs: one row per report, event, fault, session or ticket.

Telemetry facts keep every report (re-sent copies included) and place it on
its UTC event date, whatever day it arrived.  Every fact carries the vehicle
version valid on its event date (``vehicle_sk``, ``'-1'`` when unknown).
Accumulating facts (sessions, work orders, complaints, accidents) keep the
newest state of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake import config
from voltlake.functions import labels, units
from voltlake.functions.keys import (MICROS_FMT, MILLIS_FMT, date_text, md5_key,
                                     seconds_between, whole_minutes)
from voltlake.operators.ordered import time_split, with_latest, with_neighbour
from voltlake.operators.temporal import fold_day_into_latest, join_point_in_time, merge_latest
from voltlake.plans.dimensions import vehicle_dimension
from voltlake.session import stored
from voltlake.sources import changes
from voltlake.sources.tables import Tables


def _flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (a null input gives 0)."""
    return F.when(cond, 1).otherwise(0)


def place_on_vehicle(df: DataFrame, dim: DataFrame | None,
                     date_col: str = "event_date") -> DataFrame:
    """Attach the vehicle version valid on ``date_col``; without ``dim``, nothing.

    Summaries per vehicle and day leave it out and attach the version to their
    few rows: joining a large dimension here would deal all reports out by
    ``vin`` alone, and a vehicle that reports very often would fill one task.
    """
    return df if dim is None else join_point_in_time(df, dim, "vin", date_col, sk="vehicle_sk")


def _version(dim: DataFrame | None) -> list[str]:
    return [] if dim is None else ["vehicle_sk"]


def _arrival(df: DataFrame) -> list[str]:
    """The arrival day, where a caller gave one to keep with each row."""
    return ["load_dt"] if "load_dt" in df.columns else []


def _telemetry(track: DataFrame) -> DataFrame:
    """Reports with a vin and a time, with their UTC event date."""
    return (track.where(F.col("vin").isNotNull() & F.col("collect_time").isNotNull())
            .withColumn("event_date", F.to_date("collect_time"))
            .withColumn("dt", date_text(F.col("event_date"))))


# --------------------------------------------------------------- driving

RUNNING_COLUMNS = [
    "vin", "collect_time", "vehicle_sk", "vehicle_status", "charge_status", "run_mode",
    "speed", "odometer_km", "total_voltage", "total_current", "soc", "motor_speed",
    "motor_temp", "lat", "lon", "is_valid_gps", "data_quality_flag", "dt",
]


def gps_valid(lat: Column, lon: Column, gps_status: Column) -> Column:
    """0 for a zero or out-of-range coordinate or a bad GPS status, else 1.

    Coordinates are compared in their coded integer form (millionths of a
    degree), so the limits are exact.  Null coordinates count as valid.
    """
    bad = ((lat == 0) | (lon == 0) | (F.abs(lat) > 90000000) | (F.abs(lon) > 180000000)
           | (gps_status == 1))
    return F.when(bad, 0).otherwise(1)


def quality_flag(lat: Column, lon: Column, voltage: Column, soc: Column) -> Column:
    return (F.when((lat == 0) | (lon == 0) | (F.abs(lat) > 90000000), "GPS_DRIFT")
            .when(voltage.isNull() | soc.isNull(), "CRITICAL_FIELD_NULL")
            .otherwise("NORMAL"))


def fact_running(track: DataFrame, dim: DataFrame | None) -> DataFrame:
    """One row per valid report (17-character vin, a time), in physical units."""
    t = _telemetry(track).where(F.length("vin") == 17)
    t = place_on_vehicle(t, dim)
    main = F.get(F.col("motors"), 0)
    return t.select(
        "vin", "collect_time", *_version(dim), "vehicle_status", "charge_status", "run_mode",
        "speed",
        units.tenths("odometer").alias("odometer_km"),
        units.tenths("total_voltage").alias("total_voltage"),
        units.current_amps("total_current").alias("total_current"),
        units.tenths("soc").alias("soc"),
        main["motor_speed"].alias("motor_speed"),
        main["motor_temp"].alias("motor_temp"),
        units.degrees("lat").alias("lat"),
        units.degrees("lon").alias("lon"),
        gps_valid(F.col("lat"), F.col("lon"), F.col("gps_status")).alias("is_valid_gps"),
        quality_flag(F.col("lat"), F.col("lon"), F.col("total_voltage"),
                     F.col("soc")).alias("data_quality_flag"),
        "dt", *_arrival(track))


BEHAVIOR_COLUMNS = [
    "event_id", "vin", "user_id", "vehicle_sk", "event_time", "risk_type", "risk_label",
    "risk_level", "g_value", "acceleration_g", "acceleration_mps2", "duration",
    "max_speed", "dt",
]


def fact_behavior(risk: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per risky-driving event with label, level and acceleration."""
    r = (risk.where(F.col("vin").isNotNull() & F.col("event_time").isNotNull())
         .withColumn("event_date", F.to_date("event_time"))
         .withColumn("dt", date_text(F.col("event_date")))
         .withColumn("risk_type", labels.normalise_risk_type(F.col("risk_type"))))
    r = place_on_vehicle(r, dim)
    g = F.col("g_value")
    dv = F.abs(F.col("end_speed") - F.col("start_speed"))
    dur = F.col("duration")
    ok = dur.isNotNull() & (dur != 0)
    return r.select(
        md5_key(F.col("vin"), F.date_format("event_time", MILLIS_FMT),
                F.col("risk_type")).alias("event_id"),
        "vin", "user_id", "vehicle_sk", "event_time", "risk_type",
        labels.risk_label(F.col("risk_type")).alias("risk_label"),
        F.when(g >= config.RISK_HIGH_G, "HIGH").when(g >= config.RISK_MEDIUM_G, "MEDIUM")
        .otherwise("LOW").alias("risk_level"),
        "g_value",
        F.when(ok, dv / dur * 3.6).alias("acceleration_g"),
        F.when(ok, dv / 3.6 / dur).alias("acceleration_mps2"),
        "duration", "max_speed", "dt", *_arrival(risk))


# --------------------------------------------------------------- battery

def _array_mean(arr: Column, zero: Column) -> Column:
    total = F.aggregate(arr, zero, lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def cell_temperatures(track: DataFrame) -> DataFrame:
    """Per report: decoded probe maximum and mean, for summaries that need
    only temperatures (no vehicle version)."""
    t = _telemetry(track).where(F.size("cell_volt_list") > 0)
    probes = F.col("probe_temp_list")
    return t.select("vin", "dt", (F.array_max(probes) - 40).cast("double").alias("max_temp"),
                    (_array_mean(probes, F.lit(0).cast("bigint")) - 40).alias("avg_temp"))


def fact_battery_cell(track: DataFrame, dim: DataFrame | None) -> DataFrame:
    """Per report: decoded cell and probe arrays, their statistics and flags.

    Arrays stay arrays (one row per report); statistics use array functions,
    so no explode multiplies the rows by the cell count.  The voltage spread
    is taken in whole millivolts from the coded integers, so a spread of
    exactly 100 mV is never misread through floating point.
    """
    t = _telemetry(track).where(F.size("cell_volt_list") > 0)
    t = place_on_vehicle(t, dim)
    cells, probes = F.col("cell_volt_list"), F.col("probe_temp_list")
    max_t = (F.array_max(probes) - 40).cast("double")
    min_t = (F.array_min(probes) - 40).cast("double")
    return t.select(
        "vin", "collect_time", *_version(dim),
        units.cell_volts_list("cell_volt_list").alias("cell_voltages"),
        units.probe_list("probe_temp_list").alias("probe_temps"),
        (F.array_max(cells) / 1000).alias("max_cell_voltage"),
        (F.array_min(cells) / 1000).alias("min_cell_voltage"),
        (_array_mean(cells, F.lit(0).cast("bigint")) / 1000).alias("avg_cell_voltage"),
        (F.array_max(cells) - F.array_min(cells)).alias("voltage_diff_mv"),
        max_t.alias("max_temp"), min_t.alias("min_temp"),
        (_array_mean(probes, F.lit(0).cast("bigint")) - 40).alias("avg_temp"),
        (max_t - min_t).alias("temp_diff"),
        _flag((F.array_max(cells) - F.array_min(cells)) > config.CELL_VOLTAGE_SPREAD_MV)
        .alias("is_voltage_abnormal"),
        _flag((max_t > config.CELL_TEMP_MAX) | ((max_t - min_t) > config.CELL_TEMP_SPREAD))
        .alias("is_temp_abnormal"),
        units.tenths("pack_voltage").alias("pack_voltage"),
        units.current_amps("pack_current").alias("pack_current"),
        units.tenths("soc").alias("soc"),
        units.tenths("soh").alias("soh"),
        "dt", *_arrival(track))


def fact_battery_extreme(track: DataFrame, dim: DataFrame | None) -> DataFrame:
    """Per report: the reported extreme cell and probe with risk flags."""
    t = _telemetry(track).where(F.col("max_voltage_value").isNotNull())
    t = place_on_vehicle(t, dim)
    max_t = (F.col("max_temp_value") - 40).cast("double")
    min_t = (F.col("min_temp_value") - 40).cast("double")
    diff_mv = F.col("max_voltage_value") - F.col("min_voltage_value")
    return t.select(
        "vin", "collect_time", *_version(dim),
        "max_voltage_system_no", "max_voltage_cell_no",
        (F.col("max_voltage_value") / 1000).alias("max_voltage"),
        "min_voltage_system_no", "min_voltage_cell_no",
        (F.col("min_voltage_value") / 1000).alias("min_voltage"),
        diff_mv.alias("voltage_diff_mv"),
        max_t.alias("max_temp"), min_t.alias("min_temp"), (max_t - min_t).alias("temp_diff"),
        _flag((max_t > config.THERMAL_TEMP_MAX) | ((max_t - min_t) > config.THERMAL_TEMP_SPREAD))
        .alias("is_thermal_risk"),
        _flag(diff_mv > config.CONSISTENCY_SPREAD_MV).alias("is_consistency_risk"),
        "dt", *_arrival(track))


# -------------------------------------------------------------- charging

def fact_charge_monitor(track: DataFrame, dim: DataFrame) -> DataFrame:
    """Reports taken while charging at a pile, with power and overload flags."""
    t = _telemetry(track).where(F.col("charge_status").isin(1, 2)
                                & F.col("charger_id").isNotNull())
    t = place_on_vehicle(t, dim)
    volts = units.tenths("total_voltage")
    amps = units.current_amps("total_current")
    max_probe = (F.array_max("probe_temp_list") - 40).cast("double")
    return t.select(
        "vin", "collect_time", "vehicle_sk", "charger_id", "station_id", "charge_status",
        volts.alias("voltage"), amps.alias("current"),
        (volts * F.abs(amps) / 1000).alias("power_kw"),
        units.tenths("soc").alias("soc"),
        max_probe.alias("max_probe_temp"),
        _flag(max_probe > config.CHARGE_OVER_TEMP).alias("is_over_temp"),
        _flag(F.abs(amps) > config.CHARGE_OVER_CURRENT).alias("is_over_current"),
        "dt", *_arrival(track))


SESSION_COLUMNS = [
    "session_id", "vin", "user_id", "vehicle_sk", "pile_id", "station_id", "plug_in_time",
    "start_charge_time", "end_charge_time", "pull_out_time", "wait_min", "charge_min",
    "total_min", "start_soc", "end_soc", "soc_gain", "energy_kwh", "amount",
    "avg_power_kw", "session_status", "stop_reason", "is_abnormal_stop", "dt",
]
_MILESTONES = ("plug_in_time", "start_charge_time", "end_charge_time", "pull_out_time")


def session_version_order() -> list[Column]:
    """Newest session version: latest load day, latest milestone, larger status."""
    return [F.col("dt"), F.greatest(*[F.col(c) for c in _MILESTONES]),
            F.col("session_status")]


def latest_session_versions(versions: DataFrame) -> DataFrame:
    """The newest raw version of each session."""
    return merge_latest(versions, "session_id", session_version_order())


def shape_sessions(latest: DataFrame, dim: DataFrame) -> DataFrame:
    """Milestones, durations, energy, power and status of raw session rows."""
    s = (latest.withColumnRenamed("dt", "load_dt")
         .withColumn("event_date", F.to_date("plug_in_time")))
    s = place_on_vehicle(s, dim)
    charge_sec = seconds_between(F.col("end_charge_time"), F.col("start_charge_time"))
    energy = units.hundredths("charged_energy")
    start_soc, end_soc = units.tenths("start_soc"), units.tenths("end_soc")
    return s.select(
        "session_id", "vin", "user_id", "vehicle_sk", "pile_id", "station_id", *_MILESTONES,
        whole_minutes(F.col("start_charge_time"), F.col("plug_in_time")).alias("wait_min"),
        whole_minutes(F.col("end_charge_time"), F.col("start_charge_time")).alias("charge_min"),
        whole_minutes(F.col("pull_out_time"), F.col("plug_in_time")).alias("total_min"),
        start_soc.alias("start_soc"), end_soc.alias("end_soc"),
        (end_soc - start_soc).alias("soc_gain"),
        energy.alias("energy_kwh"),
        units.hundredths("charged_amount").alias("amount"),
        F.when(charge_sec > 0, energy / (charge_sec / 3600)).alias("avg_power_kw"),
        labels.session_status_label(F.col("session_status")).alias("session_status"),
        "stop_reason",
        _flag(F.col("session_status") == 3).alias("is_abnormal_stop"),
        date_text(F.col("event_date")).alias("dt"))


def fact_charge_session(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Newest state of every session over all of its versions."""
    return shape_sessions(latest_session_versions(sessions), dim)


def merge_session_day(kept_raw: DataFrame, day_versions: DataFrame, day: str) -> DataFrame:
    """Fold one load day's raw session versions into the kept newest versions.

    ``kept_raw`` is one raw row per session with a ``first_dt`` partition
    column (the load day the session was first seen).  Sessions updated long
    after they were plugged in are merged by key, so no version is lost,
    however late it comes.  Returns the rows of every touched ``first_dt``
    partition; write them with ``sinks.write_partitions(..., ("first_dt",))``.
    """
    return fold_day_into_latest(kept_raw, day_versions, "session_id",
                                session_version_order(), day)


# ----------------------------------------------------------------- alarms

ALARM_COLUMNS = [
    "alarm_record_id", "vin", "collect_time", "vehicle_sk", "fault_code", "fault_level",
    "fault_name", "system_module", "dict_risk_level", "category", "speed", "soc",
    "odometer_km", "dt",
]


def fact_alarm(track: DataFrame, dim: DataFrame, faults: DataFrame) -> DataFrame:
    """One row per fault code raised in a report, with its dictionary text.

    Reports without codes are dropped before the joins; the vehicle join runs
    on reports, and only then are the code arrays exploded.
    """
    t = _telemetry(track).where(F.size("fault_codes") > 0)
    t = place_on_vehicle(t, dim)
    e = t.select("vin", "collect_time", "vehicle_sk", "alarm_level", "speed", "soc",
                 "odometer", "dt", *_arrival(track), F.explode("fault_codes").alias("fault_code"))
    d = faults.select(F.col("dtc_code"), F.col("description").alias("fault_name"),
                      "system_module", F.col("risk_level").alias("dict_risk_level"))
    j = e.join(d, e["fault_code"] == d["dtc_code"], "left")
    return j.select(
        md5_key(F.col("vin"), F.date_format("collect_time", MICROS_FMT),
                F.col("fault_code")).alias("alarm_record_id"),
        "vin", "collect_time", "vehicle_sk", "fault_code",
        F.col("alarm_level").alias("fault_level"), "fault_name", "system_module",
        "dict_risk_level", labels.category_label(F.col("system_module")).alias("category"),
        "speed", units.tenths("soc").alias("soc"),
        units.tenths("odometer").alias("odometer_km"), "dt", *_arrival(track))


# --------------------------------------------------------------- tickets

def _ts(c: str) -> Column:
    return F.timestamp_seconds(F.col(f"p.{c}"))


def latest_tickets(feed: DataFrame, table: str, ddl: str) -> DataFrame:
    """Newest insert or update envelope per record of one source table."""
    key = changes.RECORD_KEYS[table]
    ch = changes.extract_changes(feed, table, ddl).withColumn("_key", F.col(f"p.{key}"))
    return merge_latest(ch, "_key", changes.latest_change_order())


def ticket_versions(feed: DataFrame, table: str, ddl: str) -> DataFrame:
    """Insert and update envelopes of one source table, with their load day
    ``dt`` and record key ``_key``; the rows ``latest_tickets`` chooses from."""
    key = changes.RECORD_KEYS[table]
    payload = F.from_json("data", StructType.fromDDL(ddl))
    return (feed.where((F.col("table") == table) & F.col("type").isin("insert", "update"))
            .select(*changes.ENVELOPE_COLUMNS, "dt", payload[key].alias("_key")))


WORKORDER_COLUMNS = [
    "workorder_id", "vin", "vehicle_sk", "alarm_record_id", "user_id", "alarm_trigger_time",
    "create_time", "assign_time", "contact_user_time", "rescue_arrive_time", "close_time",
    "response_lag_sec", "handle_duration_hour", "workorder_status", "priority",
    "handle_result", "feedback_score", "is_resolved", "operator_id", "rescue_team_id",
    "lat", "lon", "update_time", "dt",
]


def fact_workorder(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Newest state of each alarm work order with response and handling time."""
    w = latest_tickets(feed, "alarm_workorder", changes.WORKORDER_DDL)
    w = w.select(
        F.col("p.workorder_id").alias("workorder_id"), F.col("p.vin").alias("vin"),
        F.col("p.alarm_record_id").alias("alarm_record_id"),
        F.col("p.user_id").alias("user_id"),
        *[_ts(c).alias(c) for c in ("alarm_trigger_time", "create_time", "assign_time",
                                    "contact_user_time", "rescue_arrive_time", "close_time")],
        (F.col("p.create_time") - F.col("p.alarm_trigger_time")).alias("response_lag_sec"),
        ((F.col("p.close_time") - F.col("p.create_time")) / 3600).alias("handle_duration_hour"),
        F.col("p.status").alias("workorder_status"),
        *[F.col(f"p.{c}").alias(c) for c in ("priority", "handle_result", "feedback_score",
                                             "is_resolved", "operator_id", "rescue_team_id",
                                             "lat", "lon")],
        F.timestamp_millis("ts").alias("update_time"))
    w = w.withColumn("event_date", F.to_date("create_time"))
    w = place_on_vehicle(w, dim).withColumn("dt", date_text(F.col("event_date")))
    return w.select(*WORKORDER_COLUMNS)


COMPLAINT_COLUMNS = [
    "complaint_id", "user_id", "vin", "vehicle_sk", "complaint_type", "complaint_channel",
    "severity_level", "submit_time", "accept_time", "verify_time", "resolve_time",
    "close_time", "callback_time", "response_lag_hour", "handle_duration_day",
    "complaint_status", "is_quality_issue", "resolution_type", "compensation",
    "user_satisfaction", "is_escalated", "province", "city", "update_time", "dt",
]


def fact_complaint(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Newest state of each safety complaint, with response and handling time."""
    c = latest_tickets(feed, "safety_complaint", changes.COMPLAINT_DDL)
    c = c.select(
        *[F.col(f"p.{x}").alias(x) for x in ("complaint_id", "user_id", "vin",
                                             "complaint_type", "complaint_channel",
                                             "severity_level")],
        *[_ts(x).alias(x) for x in ("submit_time", "accept_time", "verify_time",
                                    "resolve_time", "close_time", "callback_time")],
        ((F.col("p.accept_time") - F.col("p.submit_time")) / 3600).alias("response_lag_hour"),
        ((F.col("p.close_time") - F.col("p.submit_time")) / 86400).alias("handle_duration_day"),
        F.col("p.status").alias("complaint_status"),
        F.col("p.is_quality_issue").alias("is_quality_issue"),
        F.col("p.resolution_type").alias("resolution_type"),
        (F.col("p.compensation_amount") / 100).alias("compensation"),
        F.col("p.user_satisfaction").alias("user_satisfaction"),
        F.col("p.is_escalated").alias("is_escalated"),
        F.col("p.province").alias("province"), F.col("p.city").alias("city"),
        F.timestamp_millis("ts").alias("update_time"))
    c = c.withColumn("event_date", F.to_date("submit_time"))
    c = place_on_vehicle(c, dim).withColumn("dt", date_text(F.col("event_date")))
    return c.select(*COMPLAINT_COLUMNS)


ACCIDENT_COLUMNS = [
    "report_id", "vin", "vehicle_sk", "accident_time", "accident_level", "road_condition",
    "weather", "is_fire", "casualties", "update_time", "dt",
]


def accident_latest(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Current state of every accident report, on its vehicle version."""
    a = latest_tickets(feed, "accident_report", changes.ACCIDENT_DDL)
    a = a.select(
        F.col("p.report_id").alias("report_id"), F.col("p.vin").alias("vin"),
        _ts("accident_time").alias("accident_time"),
        *[F.col(f"p.{x}").alias(x) for x in ("accident_level", "road_condition", "weather",
                                             "is_fire", "casualties")],
        F.timestamp_millis("ts").alias("update_time"))
    a = a.withColumn("event_date", F.to_date("accident_time"))
    a = place_on_vehicle(a, dim).withColumn("dt", date_text(F.col("event_date")))
    return a.select(*ACCIDENT_COLUMNS)


def merge_ticket_day(kept: DataFrame, day_rows: DataFrame, key: str, day: str) -> DataFrame:
    """Fold a day's shaped ticket rows into the kept rows, newest per key.

    ``kept`` is one row per ticket with a ``first_dt`` partition column.  An
    update to a ticket of any age restates its one row (newest
    ``update_time`` wins, the day's row on a tie) instead of adding a second
    row.  Returns the rows of every touched ``first_dt`` partition.
    """
    return fold_day_into_latest(kept, day_rows, key, [F.col("update_time")], day)


# ---------------------------------------------------------- history rows

HISTORY_COLUMNS = ["source_table", "record_id", "change_type", "valid_from", "valid_to",
                   "is_current", "is_deleted", "data"]


def change_history(feed: DataFrame) -> DataFrame:
    """Every business-row change with the interval during which it held."""
    tables = list(changes.RECORD_KEYS)
    f = (feed.where(F.col("table").isin(*tables)).select(*changes.ENVELOPE_COLUMNS)
         .dropDuplicates(changes.ENVELOPE_COLUMNS))
    key = None
    for table, field in changes.RECORD_KEYS.items():
        expr = F.get_json_object("data", f"$.{field}")
        key = (F.when(F.col("table") == table, expr) if key is None
               else key.when(F.col("table") == table, expr))
    f = f.withColumn("record_id", key)
    w = Window.partitionBy("table", "record_id").orderBy(
        "ts", changes.change_rank(F.col("type")), "data")
    valid_from = F.timestamp_millis("ts")
    nxt = F.lead(valid_from).over(w)
    deleted = F.col("type") == "delete"
    return f.select(
        F.col("table").alias("source_table"), "record_id",
        F.col("type").alias("change_type"), valid_from.alias("valid_from"),
        nxt.alias("valid_to"),
        _flag(nxt.isNull() & ~deleted).alias("is_current"),
        _flag(deleted).alias("is_deleted"), "data")


# ------------------------------------------------ samples within sessions

LINK_COLUMNS = ["session_id", "vin", "sample_cnt", "max_power_kw", "max_probe_temp",
                "over_temp_cnt", "over_current_cnt"]


def session_layers(sessions: DataFrame) -> list[DataFrame]:
    """Sessions in layers for looking up the one that a moment belongs to.

    That is the last one started of the first layer in which it has not ended.
    All sessions are in the first layer; the next one keeps those that outlast
    the session started after them.  Sessions of a vehicle seldom overlap, so
    there are one or two layers.
    """
    endless = F.lit(2 ** 62)
    layer = (sessions.select("vin", "session_id", "start_charge_time",
                             F.coalesce(F.unix_micros("end_charge_time"), endless).alias("until"))
             .where(F.unix_micros("start_charge_time") < F.col("until")))
    layers = []
    while not (layer := stored(layer, "session-layer")).isEmpty():
        layers.append(layer)
        after = with_neighbour(layer, ["vin"], ["start_charge_time", "session_id"], ["until"],
                               time_split(F.col("start_charge_time"), 86400), direction="next")
        layer = after.where(F.col("until") > F.col("next_until")).select(layer.columns)
    return layers


def label_samples(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """The monitor samples with the ``session_id`` they belong to, null if none.

    A sample belongs to the session of its vin with start <= t < end, without
    an end to any later one; if several match, the latest start, then the
    greater id.
    """
    out, found = samples, [F.lit(None).cast("string")]
    for i, layer in enumerate(session_layers(sessions)):
        out = with_latest(out, layer, "vin", "collect_time", ["start_charge_time", "session_id"], ["until"], f"_layer{i}")
        last = F.col(f"_layer{i}")
        found.append(F.when(F.unix_micros("collect_time") < last["until"], last["session_id"]))
    return out.select(*samples.columns, F.coalesce(*found).alias("session_id"))


def session_totals(labelled: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session: its sample count, peak power and temperature, flag counts."""
    per_session = labelled.where("session_id is not null").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("sample_cnt"), F.max("power_kw").alias("max_power_kw"),
        F.max("max_probe_temp").alias("max_probe_temp"),
        F.sum("is_over_temp").alias("over_temp_cnt"),
        F.sum("is_over_current").alias("over_current_cnt"))
    out = sessions.select("session_id", "vin").join(per_session, "session_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select("session_id", "vin", count("sample_cnt"), "max_power_kw", "max_probe_temp",
                      count("over_temp_cnt"), count("over_current_cnt"))


def link_session_samples(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    return session_totals(label_samples(samples, sessions), sessions)


def with_peaks(sessions: DataFrame, totals: DataFrame) -> DataFrame:
    """The session fact with the peak power and temperature of its samples."""
    return sessions.join(totals.select("session_id", F.col("max_power_kw").alias("peak_power_kw"),
                                       F.col("max_probe_temp").alias("peak_temp")), "session_id", "left")


# -------------------------------------------------------- past ticket states

def restore_tickets(feed: DataFrame, moment: str = "2026-03-08 00:00:00") -> DataFrame:
    """Every ticket as it stood at ``moment`` (UTC), from its last change up to then.

    Deleted tickets are left out until they are inserted again.
    """
    kinds = ("insert", "update", "delete", "bootstrap-insert")
    record = F.coalesce(*(F.when(F.col("table") == table, F.get_json_object("data", f"$.{field}"))
                          for table, field in changes.RECORD_KEYS.items()))
    upto = F.unix_millis(F.lit(moment).cast("timestamp"))
    last = (feed.where(F.col("type").isin(*kinds) & (F.col("ts") <= upto))
            .select(F.col("table").alias("source_table"), record.alias("record_id"),
                    F.struct("ts", changes.change_rank(F.col("type")).alias("rank"), "data").alias("e"))
            .where("record_id is not null")
            .groupBy("source_table", "record_id").agg(F.max("e").alias("e"))
            .where("e.rank < 2"))
    field = lambda name: F.get_json_object("e.data", f"$.{name}").alias(name)
    return last.select("source_table", "record_id", field("vin"), field("status"),
                       F.timestamp_millis("e.ts").alias("changed_at"), F.col("e.data").alias("data"))


# ------------------------------------------------- (spark, root) entry points

class FactInputs:
    """The tables and the vehicle dimension a fact job reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.t = Tables(spark, root)
        self.dim = vehicle_dimension(self.t)


def run_fact_running(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return fact_running(x.t.vehicle_track, x.dim)


def run_fact_behavior(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return fact_behavior(x.t.risk_events, x.dim)


def run_fact_battery_cell(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return fact_battery_cell(x.t.vehicle_track, x.dim)


def run_fact_battery_extreme(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return fact_battery_extreme(x.t.vehicle_track, x.dim)


def run_fact_charge_monitor(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return fact_charge_monitor(x.t.vehicle_track, x.dim)


def run_fact_charge_session(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return fact_charge_session(x.t.charge_sessions, x.dim)


def run_fact_alarm(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return fact_alarm(x.t.vehicle_track, x.dim, x.t.fault_codes)


def run_fact_workorder(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return fact_workorder(x.t.biz_changes, x.dim)


def run_fact_complaint(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return fact_complaint(x.t.biz_changes, x.dim)


def run_accident_latest(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    return accident_latest(x.t.biz_changes, x.dim)


def run_restore_tickets(spark: SparkSession, root: str) -> DataFrame:
    return restore_tickets(Tables(spark, root).biz_changes)


def run_change_history(spark: SparkSession, root: str) -> DataFrame:
    return change_history(Tables(spark, root).biz_changes)


def run_link_session_samples(spark: SparkSession, root: str) -> DataFrame:
    x = FactInputs(spark, root)
    samples = fact_charge_monitor(x.t.vehicle_track, x.dim)
    sessions = stored(fact_charge_session(x.t.charge_sessions, x.dim), "charge-sessions")
    labelled = stored(label_samples(samples, sessions), "charge-samples")
    totals = stored(session_totals(labelled, sessions), "session-totals")
    stored(with_peaks(sessions, totals), "charge-sessions-with-peaks")
    return totals
