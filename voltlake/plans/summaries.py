"""Daily summaries per vehicle, station, city and day."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake import config
from voltlake.functions.keys import date_text
from voltlake.functions import labels
from voltlake.operators.ordered import running_sum, time_split, with_neighbour
from voltlake.operators.temporal import join_point_in_time
from voltlake.plans import facts
from voltlake.plans.dimensions import vehicle_dimension
from voltlake.sources.tables import Tables


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _pct(num: Column, den: Column) -> Column:
    """num / den * 100, null when den is 0 or null."""
    return F.when(den != 0, num / den * 100)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _minutes(samples: Column, interval_sec: int) -> Column:
    """Whole minutes covered by ``samples`` reports of ``interval_sec`` each."""
    return F.floor(samples * interval_sec / 60).cast("bigint")


def _on_version(df: DataFrame, dim: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Descriptive columns of the vehicle version valid on ``stat_date``."""
    d = df.withColumn("_d", F.to_date("stat_date"))
    return join_point_in_time(d, dim, "vin", "_d", sk="vehicle_sk", carry=carry).drop("_d")


# ------------------------------------------------------------ running

RUNNING_1D_COLUMNS = [
    "vin", "stat_date", "vehicle_sk", "model_name", "battery_type", "province_code",
    "city_code", "total_mileage", "pure_electric_mileage", "hybrid_mileage", "fuel_mileage",
    "driving_duration_min", "online_duration_min", "trip_count", "avg_speed", "max_speed",
    "energy_consumption_kwh", "avg_energy_per_100km", "avg_soc", "soc_consumption",
    "avg_voltage", "avg_current", "max_battery_temp", "avg_battery_temp", "max_motor_temp",
    "valid_record_cnt", "invalid_gps_cnt", "data_quality_score",
]


def running_steps(running: DataFrame, *, max_gap_sec: int = config.MAX_GAP_SEC,
                  split_sec: int = 3600) -> DataFrame:
    """Each report with its odometer step and whether it starts a trip.

    The previous report of the same vin-day comes from an ordered window split
    by hour (see :mod:`voltlake.operators.ordered`), so a vehicle reporting at
    a very high rate does not land in a single task.
    """
    order = ["collect_time", "odometer_km", "vehicle_status", "speed", "run_mode"]
    r = with_neighbour(running, ["vin", "dt"], order,
                       ["odometer_km", "vehicle_status", "collect_time"],
                       time_split(F.col("collect_time"), split_sec),
                       direction="prev", prefix="prev_", flag="has_prev")
    gap = F.unix_micros(F.col("collect_time")) - F.unix_micros(F.col("prev_collect_time"))
    step = F.when(F.col("has_prev") == 1,
                  F.col("odometer_km") - F.col("prev_odometer_km")).otherwise(F.lit(0.0))
    trip = ((F.col("vehicle_status") == 1)
            & ((F.col("has_prev") == 0) | ~F.col("prev_vehicle_status").eqNullSafe(F.lit(1))
               | (gap > max_gap_sec * 1000000)))
    return r.withColumn("step", step).withColumn("trip_start", trip)


def vehicle_running_1d(running: DataFrame, cells: DataFrame, dim: DataFrame, *,
                       interval_sec: int = config.INTERVAL_SEC,
                       max_gap_sec: int = config.MAX_GAP_SEC) -> DataFrame:
    """Per vehicle-day driving summary from the driving and battery-cell facts.

    The day's vehicle version is joined after the aggregation, once per
    vehicle-day.
    """
    s = running_steps(running, max_gap_sec=max_gap_sec)
    moving = F.col("speed") > 0
    mode = F.col("run_mode")
    volts, amps = F.col("total_voltage"), F.col("total_current")
    energy = F.sum(F.abs(amps) * volts / 1000 * interval_sec / 3600)
    g = s.groupBy("vin", F.col("dt").alias("stat_date")).agg(
        F.sum(F.when(moving, F.col("step"))).alias("total_mileage"),
        F.sum(F.when(moving & (mode == 1), F.col("step"))).alias("pure_electric_mileage"),
        F.sum(F.when(moving & (mode == 2), F.col("step"))).alias("hybrid_mileage"),
        F.sum(F.when(moving & (mode == 3), F.col("step"))).alias("fuel_mileage"),
        _count_if(F.col("vehicle_status") == 1).alias("_drive_n"),
        F.count(F.lit(1)).alias("valid_record_cnt"),
        _count_if(F.col("trip_start")).alias("trip_count"),
        F.avg(F.when(moving, F.col("speed"))).alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        energy.alias("energy_consumption_kwh"),
        F.avg("soc").alias("avg_soc"),
        (F.max("soc") - F.min("soc")).alias("soc_consumption"),
        F.avg(volts).alias("avg_voltage"), F.avg(amps).alias("avg_current"),
        F.max("motor_temp").alias("max_motor_temp"),
        _count_if(F.col("is_valid_gps") == 0).alias("invalid_gps_cnt"))
    temps = (cells.groupBy("vin", F.col("dt").alias("stat_date"))
             .agg(F.max("max_temp").alias("max_battery_temp"),
                  F.avg("avg_temp").alias("avg_battery_temp")))
    g = g.join(temps, ["vin", "stat_date"], "left")
    g = _on_version(g, dim, ("model_name", "battery_type", "region_code"))
    return g.select(
        "vin", "stat_date", "vehicle_sk", "model_name", "battery_type",
        F.substring("region_code", 1, 2).alias("province_code"),
        F.substring("region_code", 1, 4).alias("city_code"),
        F.coalesce("total_mileage", F.lit(0.0)).alias("total_mileage"),
        F.coalesce("pure_electric_mileage", F.lit(0.0)).alias("pure_electric_mileage"),
        F.coalesce("hybrid_mileage", F.lit(0.0)).alias("hybrid_mileage"),
        F.coalesce("fuel_mileage", F.lit(0.0)).alias("fuel_mileage"),
        _minutes(F.col("_drive_n"), interval_sec).alias("driving_duration_min"),
        _minutes(F.col("valid_record_cnt"), interval_sec).alias("online_duration_min"),
        "trip_count", "avg_speed", "max_speed", "energy_consumption_kwh",
        F.when(F.col("total_mileage") != 0, F.col("energy_consumption_kwh")
               / F.col("total_mileage") * 100).alias("avg_energy_per_100km"),
        "avg_soc", "soc_consumption", "avg_voltage", "avg_current",
        "max_battery_temp", "avg_battery_temp", "max_motor_temp",
        "valid_record_cnt", "invalid_gps_cnt",
        ((1 - F.col("invalid_gps_cnt") / F.col("valid_record_cnt")) * 100)
        .alias("data_quality_score"))


# ----------------------------------------------------------- behaviour

BEHAVIOR_TYPES = ("HARD_BRAKE", "HARD_ACCEL", "SHARP_TURN", "SPEEDING", "FATIGUE",
                  "UNBUCKLED")


def driving_score(counts: dict[str, Column]) -> Column:
    """100 minus the weighted event counts; sharp turns cost nothing."""
    penalty = None
    for kind, weight in config.SCORE_WEIGHTS.items():
        term = counts[kind] * weight
        penalty = term if penalty is None else penalty + term
    return F.lit(100.0) - penalty


def vehicle_behavior_1d(behavior: DataFrame, running_1d: DataFrame) -> DataFrame:
    """Per vehicle-day risk events by type and level, extremes and driving score."""
    t = F.col("risk_type")
    lvl = F.col("risk_level")
    g = behavior.groupBy("vin", F.col("dt").alias("stat_date")).agg(
        F.max("vehicle_sk").alias("vehicle_sk"),
        F.count(F.lit(1)).alias("total_risk_event_cnt"),
        *[_count_if(t == k).alias(k) for k in BEHAVIOR_TYPES],
        _count_if(lvl == "HIGH").alias("high_risk_cnt"),
        _count_if(lvl == "MEDIUM").alias("medium_risk_cnt"),
        _count_if(lvl == "LOW").alias("low_risk_cnt"),
        F.max("g_value").alias("max_g_value"),
        F.max("acceleration_g").alias("max_acceleration"),
        F.max("max_speed").alias("max_speed_value"))
    miles = running_1d.select("vin", "stat_date", "total_mileage")
    g = g.join(miles, ["vin", "stat_date"], "left")
    m = F.col("total_mileage")
    return g.select(
        "vin", "stat_date", "vehicle_sk", "total_risk_event_cnt",
        F.col("HARD_BRAKE").alias("hard_brake_cnt"), F.col("HARD_ACCEL").alias("hard_accel_cnt"),
        F.col("SHARP_TURN").alias("sharp_turn_cnt"), F.col("SPEEDING").alias("speeding_cnt"),
        F.col("FATIGUE").alias("fatigue_driving_cnt"), F.col("UNBUCKLED").alias("unbuckled_cnt"),
        "high_risk_cnt", "medium_risk_cnt", "low_risk_cnt", "max_g_value", "max_acceleration",
        "max_speed_value",
        driving_score({k: F.col(k) for k in BEHAVIOR_TYPES}).alias("driving_score"),
        F.when(m.isNotNull() & (m != 0), F.col("total_risk_event_cnt") / m * 100)
        .alias("risk_event_per_100km"))


# --------------------------------------------------------- rolling 30 days

def vehicle_running_30d(running_1d: DataFrame, behavior_1d: DataFrame,
                        health_1d: DataFrame, *, lookback_days: int = 30) -> DataFrame:
    """Rolling per-vehicle totals over the running days in [D - lookback, D].

    A range window per vin over the day number: each vin has one row per
    running day, so a window partition is bounded by the history length.
    """
    b = behavior_1d.select("vin", "stat_date", "total_risk_event_cnt", "driving_score")
    h = health_1d.select("vin", "stat_date", "avg_soh")
    d = (running_1d.select("vin", "stat_date", "vehicle_sk", "model_name", "total_mileage",
                           "driving_duration_min", "energy_consumption_kwh")
         .join(b, ["vin", "stat_date"], "left").join(h, ["vin", "stat_date"], "left")
         .withColumn("_day", F.datediff(F.to_date("stat_date"), F.lit("1970-01-01"))))
    w = Window.partitionBy("vin").orderBy("_day").rangeBetween(-lookback_days, 0)
    soh = F.when(F.col("avg_soh").isNotNull(), F.struct(F.col("_day"), F.col("avg_soh")))
    r = d.select(
        "vin", "stat_date", "vehicle_sk", "model_name",
        F.sum("total_mileage").over(w).alias("total_mileage_30d"),
        F.sum("driving_duration_min").over(w).alias("total_driving_duration_min"),
        F.count(F.lit(1)).over(w).alias("active_days"),
        F.sum("energy_consumption_kwh").over(w).alias("total_energy_consumption"),
        F.sum(F.coalesce("total_risk_event_cnt", F.lit(0))).over(w)
        .alias("total_risk_event_cnt_30d"),
        F.avg(F.coalesce("driving_score", F.lit(100.0))).over(w).alias("avg_driving_score_30d"),
        F.min(soh).over(w).alias("_first"), F.max(soh).over(w).alias("_last"))
    m = F.col("total_mileage_30d")
    return r.select(
        "vin", "stat_date", "vehicle_sk", "model_name", "total_mileage_30d",
        F.col("total_driving_duration_min").cast("bigint").alias("total_driving_duration_min"),
        "active_days",
        (m / F.col("active_days")).alias("avg_daily_mileage"),
        "total_energy_consumption",
        F.when(m != 0, F.col("total_energy_consumption") / m * 100).alias("avg_energy_per_100km"),
        F.col("total_risk_event_cnt_30d").cast("bigint").alias("total_risk_event_cnt_30d"),
        "avg_driving_score_30d",
        F.col("_first.avg_soh").alias("soh_start"), F.col("_last.avg_soh").alias("soh_end"),
        (F.col("_last.avg_soh") - F.col("_first.avg_soh")).alias("soh_degradation"))


# --------------------------------------------------------------- battery

def _extreme_flags_per_instant(extremes: DataFrame) -> DataFrame:
    return (extremes.groupBy("vin", "collect_time")
            .agg(F.max("is_thermal_risk").alias("is_thermal_risk"),
                 F.max("is_consistency_risk").alias("is_consistency_risk")))


def battery_health_1d(cells: DataFrame, extremes: DataFrame, dim: DataFrame, *,
                      interval_sec: int = config.INTERVAL_SEC) -> DataFrame:
    """Per vehicle-day voltage and temperature spreads, SOC, SOH and risk flags."""
    vd = F.col("voltage_diff_mv") / 1000
    soh = F.when(F.col("soh").isNotNull(), F.struct("collect_time", "soh"))
    g = cells.groupBy("vin", F.col("dt").alias("stat_date")).agg(
        F.avg("pack_voltage").alias("avg_pack_voltage"),
        F.avg(vd).alias("avg_voltage_diff"), F.max(vd).alias("max_voltage_diff"),
        F.sum("is_voltage_abnormal").alias("voltage_abnormal_cnt"),
        F.avg("max_temp").alias("avg_max_temp"), F.max("max_temp").alias("max_temp_value"),
        F.avg("temp_diff").alias("avg_temp_diff"), F.max("temp_diff").alias("max_temp_diff"),
        F.sum("is_temp_abnormal").alias("temp_abnormal_cnt"),
        _count_if(F.col("max_temp") > config.CELL_TEMP_MAX).alias("over_temp_cnt"),
        F.avg("soc").alias("avg_soc"), F.min("soc").alias("min_soc"),
        F.avg("soh").alias("avg_soh"),
        F.min(soh).alias("_first"), F.max(soh).alias("_last"),
        F.count(F.lit(1)).alias("sample_cnt"))
    inst = cells.select("vin", "collect_time", "dt").distinct()
    risk = (inst.join(_extreme_flags_per_instant(extremes), ["vin", "collect_time"], "inner")
            .groupBy("vin", F.col("dt").alias("stat_date"))
            .agg(F.max("is_thermal_risk").alias("is_thermal_risk"),
                 F.max("is_consistency_risk").alias("is_consistency_risk")))
    g = g.join(risk, ["vin", "stat_date"], "left")
    g = _on_version(g, dim, ("battery_type",))
    avd, atd = F.col("avg_voltage_diff"), F.col("avg_temp_diff")
    return g.select(
        "vin", "stat_date", "vehicle_sk", "battery_type", "avg_pack_voltage",
        "avg_voltage_diff", "max_voltage_diff",
        F.col("voltage_abnormal_cnt").cast("bigint").alias("voltage_abnormal_cnt"),
        _minutes(F.col("voltage_abnormal_cnt"), interval_sec).alias("voltage_abnormal_duration_min"),
        "avg_max_temp", "max_temp_value", "avg_temp_diff", "max_temp_diff",
        F.col("temp_abnormal_cnt").cast("bigint").alias("temp_abnormal_cnt"),
        "over_temp_cnt", "avg_soc", "min_soc", "avg_soh",
        ((F.col("_first.soh") - F.col("_last.soh")) * 1000).alias("soh_degradation_rate"),
        (F.lit(100.0) - (avd / 0.2 * 30 + atd / 20 * 20)).alias("consistency_score"),
        F.coalesce("is_thermal_risk", F.lit(0)).alias("is_thermal_risk"),
        F.coalesce("is_consistency_risk", F.lit(0)).alias("is_consistency_risk"),
        "sample_cnt")


def battery_samples(cells: DataFrame, extremes: DataFrame) -> DataFrame:
    """One row per battery instant (vin, collect_time) with its four flags."""
    c = cells.groupBy("vin", "collect_time", "dt").agg(
        F.max("is_voltage_abnormal").alias("v"), F.max("is_temp_abnormal").alias("t"),
        F.max("voltage_diff_mv").alias("diff_mv"), F.max("max_temp").alias("max_temp"))
    e = _extreme_flags_per_instant(extremes)
    s = c.join(e, ["vin", "collect_time"], "left").select(
        "vin", "collect_time", "dt", "diff_mv", "max_temp",
        F.col("v").alias("f_voltage"), F.col("t").alias("f_temp"),
        F.coalesce("is_thermal_risk", F.lit(0)).alias("f_thermal"),
        F.coalesce("is_consistency_risk", F.lit(0)).alias("f_consistency"))
    any_flag = ((F.col("f_voltage") == 1) | (F.col("f_temp") == 1) | (F.col("f_thermal") == 1)
                | (F.col("f_consistency") == 1))
    return s.withColumn("abnormal", F.when(any_flag, 1).otherwise(0))


def battery_abnormal_1d(cells: DataFrame, extremes: DataFrame, alarms: DataFrame, *,
                        interval_sec: int = config.INTERVAL_SEC,
                        max_gap_sec: int = config.MAX_GAP_SEC) -> DataFrame:
    """Per vehicle-day abnormal counts, total and longest abnormal run, alarms.

    Runs are gaps-and-islands over the instants of a vin-day: a run starts at
    an abnormal instant whose previous instant is absent, normal or more than
    ``max_gap_sec`` older; the running count of starts numbers the runs.  Both
    the neighbour and the running count use hour-split windows.
    """
    s = battery_samples(cells, extremes)
    split = time_split(F.col("collect_time"))
    s = with_neighbour(s, ["vin", "dt"], ["collect_time"], ["abnormal", "collect_time"],
                       split, direction="prev", prefix="p_", flag="has_prev")
    gap = F.unix_micros(F.col("collect_time")) - F.unix_micros(F.col("p_collect_time"))
    start = ((F.col("abnormal") == 1)
             & ((F.col("has_prev") == 0) | (F.col("p_abnormal") == 0)
                | (gap > max_gap_sec * 1000000)))
    s = s.withColumn("run_start", F.when(start, 1).otherwise(0))
    s = running_sum(s, ["vin", "dt"], ["collect_time"], "run_start", time_split(F.col("collect_time")),
                    "run_id")
    runs = (s.where(F.col("abnormal") == 1).groupBy("vin", "dt", "run_id")
            .agg(F.count(F.lit(1)).alias("len"))
            .groupBy("vin", "dt").agg(F.max("len").alias("longest")))
    ab = F.col("abnormal") == 1
    g = s.groupBy("vin", "dt").agg(
        _count_if(F.col("f_voltage") == 1).alias("voltage_abnormal_cnt"),
        _count_if(F.col("f_temp") == 1).alias("temp_abnormal_cnt"),
        _count_if(F.col("f_thermal") == 1).alias("thermal_risk_cnt"),
        _count_if(F.col("f_consistency") == 1).alias("consistency_risk_cnt"),
        _count_if(ab).alias("_ab_n"),
        F.max(F.when(ab, F.col("diff_mv"))).alias("max_voltage_diff_value"),
        F.max(F.when(ab, F.col("max_temp"))).alias("max_temp_value"))
    al = alarms.groupBy("vin", "dt").agg(
        _count_if(F.col("fault_name").contains(labels.INSULATION_WORD)).alias("insulation_fault_cnt"),
        F.max(F.when(F.col("category") == labels.CATEGORY_LABELS["BMS"], 1).otherwise(0))
        .alias("is_alarm_triggered"))
    g = g.join(runs, ["vin", "dt"], "left").join(al, ["vin", "dt"], "left")
    return g.select(
        "vin", F.col("dt").alias("stat_date"), "voltage_abnormal_cnt", "temp_abnormal_cnt",
        "thermal_risk_cnt", "consistency_risk_cnt",
        F.coalesce("insulation_fault_cnt", F.lit(0)).cast("bigint").alias("insulation_fault_cnt"),
        _minutes(F.col("_ab_n"), interval_sec).alias("total_abnormal_duration_min"),
        F.coalesce(_minutes(F.col("longest"), interval_sec), F.lit(0)).cast("bigint")
        .alias("max_continuous_abnormal_min"),
        F.col("max_voltage_diff_value").cast("int").alias("max_voltage_diff_value"),
        "max_temp_value",
        F.coalesce("is_alarm_triggered", F.lit(0)).alias("is_alarm_triggered"))


# -------------------------------------------------------------- charging

def vehicle_charging_1d(sessions: DataFrame, links: DataFrame) -> DataFrame:
    """Per vehicle and plug-in day: sessions, rates, energy, power, temperature.

    Sample peaks are joined per session (one row each), so a session with many
    samples is still counted once.
    """
    l = links.select("session_id", "max_power_kw", "max_probe_temp", "over_temp_cnt",
                     "over_current_cnt")
    s = sessions.join(l, "session_id", "left")
    p = F.col("avg_power_kw")
    n = F.count(F.lit(1))
    g = s.groupBy("vin", F.col("dt").alias("stat_date")).agg(
        F.max("vehicle_sk").alias("vehicle_sk"),
        n.alias("charge_session_cnt"),
        _count_if(F.col("session_status") == "COMPLETED").alias("completed_session_cnt"),
        F.sum("is_abnormal_stop").cast("bigint").alias("abnormal_session_cnt"),
        F.sum("energy_kwh").alias("total_charged_energy"),
        F.sum("charge_min").cast("bigint").alias("total_charge_duration_min"),
        F.avg("energy_kwh").alias("avg_charged_energy"),
        F.avg("charge_min").alias("avg_charge_duration_min"),
        F.avg("soc_gain").alias("avg_soc_gain"),
        F.avg(p).alias("avg_charging_power"),
        F.max("max_power_kw").alias("max_charging_power"),
        F.sum("over_temp_cnt").cast("bigint").alias("over_temp_cnt"),
        F.sum("over_current_cnt").cast("bigint").alias("over_current_cnt"),
        F.max("max_probe_temp").alias("max_temp_during_charge"),
        _count_if(p > config.FAST_CHARGE_KW).alias("fast_charge_cnt"),
        _count_if(p <= config.FAST_CHARGE_KW).alias("slow_charge_cnt"))
    return g.select(
        "vin", "stat_date", "vehicle_sk", "charge_session_cnt", "completed_session_cnt",
        "abnormal_session_cnt",
        _pct(F.col("abnormal_session_cnt"), F.col("charge_session_cnt")).alias("abnormal_rate"),
        "total_charged_energy", "total_charge_duration_min", "avg_charged_energy",
        "avg_charge_duration_min", "avg_soc_gain", "avg_charging_power", "max_charging_power",
        "over_temp_cnt", "over_current_cnt", "max_temp_during_charge", "fast_charge_cnt",
        "slow_charge_cnt",
        _pct(F.col("fast_charge_cnt"), F.col("charge_session_cnt")).alias("fast_charge_ratio"))


def station_operation_1d(sessions: DataFrame, stations: DataFrame,
                         piles: DataFrame) -> DataFrame:
    """Per station and plug-in day: sessions, vehicles, revenue and utilisation.

    The busiest clock hour comes from spreading each session's charging
    interval over the hours of its plug-in day it overlaps (at most 24 rows
    per session), then summing seconds per station-hour.
    """
    n = F.count(F.lit(1))
    g = sessions.groupBy("station_id", F.col("dt").alias("stat_date")).agg(
        F.countDistinct("vin").alias("service_vehicle_cnt"),
        n.alias("total_session_cnt"),
        _count_if(F.col("session_status") == "COMPLETED").alias("completed_session_cnt"),
        F.sum("is_abnormal_stop").cast("bigint").alias("abnormal_session_cnt"),
        F.sum("energy_kwh").alias("total_charged_energy"),
        F.sum("amount").alias("total_revenue"),
        (F.sum("charge_min") / 60).alias("total_charge_duration_hour"),
        F.avg("avg_power_kw").alias("avg_charging_power"))
    day0 = F.to_timestamp(F.col("dt"))
    us = F.unix_micros
    lo = F.greatest(us(F.col("start_charge_time")), us(day0))
    hi = F.least(us(F.col("end_charge_time")), us(day0) + 86400 * 1000000)
    h = (sessions.where(F.col("start_charge_time").isNotNull()
                        & F.col("end_charge_time").isNotNull() & F.col("dt").isNotNull())
         .select("station_id", "dt", lo.alias("lo"), hi.alias("hi"), us(day0).alias("d0"))
         .where(F.col("hi") > F.col("lo"))
         .withColumn("hour", F.explode(F.sequence(
             F.floor((F.col("lo") - F.col("d0")) / 3600000000),
             F.floor((F.col("hi") - 1 - F.col("d0")) / 3600000000))))
         .withColumn("h_lo", F.col("d0") + F.col("hour") * 3600000000)
         .withColumn("sec", (F.least(F.col("hi"), F.col("h_lo") + 3600000000)
                             - F.greatest(F.col("lo"), F.col("h_lo"))) / 1000000)
         .groupBy("station_id", "dt", "hour").agg(F.sum("sec").alias("sec"))
         .groupBy("station_id", F.col("dt").alias("stat_date"))
         .agg(F.max("sec").alias("peak_sec")))
    st = stations.select("station_id", F.col("dt").alias("stat_date"), "station_name",
                         "region_code")
    pl = piles.groupBy("station_id", F.col("dt").alias("stat_date")).agg(
        F.countDistinct("pile_id").alias("pile_count"),
        F.countDistinct(F.when(F.col("status") == 3, F.col("pile_id"))).alias("fault_pile_cnt"))
    j = (g.join(st, ["station_id", "stat_date"], "left")
         .join(pl, ["station_id", "stat_date"], "left")
         .join(h, ["station_id", "stat_date"], "left"))
    pc = F.coalesce(F.col("pile_count"), F.lit(0))
    return j.select(
        "station_id", "stat_date", "station_name",
        F.substring("region_code", 1, 2).alias("province"),
        F.substring("region_code", 1, 4).alias("city"),
        "service_vehicle_cnt", "total_session_cnt", "completed_session_cnt",
        "abnormal_session_cnt", "total_charged_energy", "total_revenue",
        (F.col("total_revenue") / F.col("total_session_cnt")).alias("avg_revenue_per_session"),
        pc.alias("pile_count"), "total_charge_duration_hour",
        F.when(pc != 0, F.col("total_charge_duration_hour") / (24 * pc) * 100)
        .alias("avg_pile_utilization"),
        F.when(pc != 0, F.coalesce(F.col("peak_sec"), F.lit(0.0)) / (3600 * pc) * 100)
        .alias("peak_hour_utilization"),
        _pct(F.col("abnormal_session_cnt"), F.col("total_session_cnt")).alias("abnormal_rate"),
        F.coalesce("fault_pile_cnt", F.lit(0)).alias("fault_pile_cnt"),
        "avg_charging_power")


# --------------------------------------------------------------- regions

def region_running_1d(running: DataFrame, running_1d: DataFrame, behavior_1d: DataFrame,
                      accidents: DataFrame, dim: DataFrame, regions: DataFrame) -> DataFrame:
    """Per province, city and day: vehicles, mileage, risk, score and accidents."""
    def place(df: DataFrame) -> DataFrame:
        p = _on_version(df, dim, ("region_code",))
        rc = F.col("region_code")
        return (p.withColumn("province_code", F.coalesce(F.substring(rc, 1, 2), F.lit("-1")))
                .withColumn("city_code", F.coalesce(F.substring(rc, 1, 4), F.lit("-1")))
                .drop("region_code", "vehicle_sk"))

    vd = (running.groupBy("vin", F.col("dt").alias("stat_date"))
          .agg(F.max(F.when(F.col("vehicle_status") == 1, 1).otherwise(0)).alias("active")))
    r1 = running_1d.select("vin", "stat_date", "total_mileage", "driving_duration_min")
    b1 = behavior_1d.select("vin", "stat_date", "total_risk_event_cnt", "driving_score")
    v = place(vd.join(r1, ["vin", "stat_date"], "left").join(b1, ["vin", "stat_date"], "left"))
    keys = ["province_code", "city_code", "stat_date"]
    online = v.groupBy(*keys).agg(
        F.sum("active").cast("bigint").alias("active_vehicle_cnt"),
        F.count(F.lit(1)).alias("online_vehicle_cnt"),
        F.sum("total_mileage").alias("total_mileage"),
        (F.sum("driving_duration_min") / 60).alias("total_driving_duration_hour"),
        F.avg(F.coalesce("driving_score", F.lit(100.0))).alias("avg_driving_score"))
    risk = place(b1).groupBy(*keys).agg(
        F.sum("total_risk_event_cnt").alias("total_risk_event_cnt"),
        F.countDistinct("vin").alias("risk_vehicle_cnt"))
    acc = place(accidents.select("vin", F.col("dt").alias("stat_date"), "report_id")
                .where(F.col("stat_date").isNotNull()))
    acc = acc.groupBy(*keys).agg(F.count(F.lit(1)).alias("accident_cnt"),
                                 F.countDistinct("vin").alias("accident_vehicle_cnt"))
    base = online.join(acc, keys, "full_outer").join(risk, keys, "left")
    names = regions.select("id", "name")
    pn = names.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"))
    cn = names.select(F.col("id").alias("_cid"), F.col("name").alias("city_name"))
    base = (base.join(pn, F.concat(F.col("province_code"), F.lit("0000")) == F.col("_pid"), "left")
            .join(cn, F.concat(F.col("city_code"), F.lit("00")) == F.col("_cid"), "left"))
    act = F.coalesce(F.col("active_vehicle_cnt"), F.lit(0))
    return base.select(
        *keys, "province_name", "city_name",
        act.alias("active_vehicle_cnt"),
        F.coalesce("online_vehicle_cnt", F.lit(0)).alias("online_vehicle_cnt"),
        F.coalesce("total_mileage", F.lit(0.0)).alias("total_mileage"),
        F.when(act != 0, F.col("total_mileage") / act).alias("avg_mileage_per_vehicle"),
        F.coalesce("total_driving_duration_hour", F.lit(0.0)).alias("total_driving_duration_hour"),
        F.coalesce("total_risk_event_cnt", F.lit(0)).cast("bigint").alias("total_risk_event_cnt"),
        F.coalesce("risk_vehicle_cnt", F.lit(0)).alias("risk_vehicle_cnt"),
        "avg_driving_score",
        F.coalesce("accident_cnt", F.lit(0)).alias("accident_cnt"),
        F.coalesce("accident_vehicle_cnt", F.lit(0)).alias("accident_vehicle_cnt"))


# ---------------------------------------------------------------- alarms

def vehicle_alarm_1d(alarms: DataFrame, workorders: DataFrame, dim: DataFrame, *,
                     interval_sec: int = config.INTERVAL_SEC) -> DataFrame:
    """Per vehicle-day alarms by level and category, and work orders created."""
    cat = F.col("category")
    lv = F.col("fault_level")
    a = alarms.groupBy("vin", F.col("dt").alias("stat_date")).agg(
        F.count(F.lit(1)).alias("total_alarm_cnt"),
        _count_if(lv == 1).alias("level_1_alarm_cnt"),
        _count_if(lv == 2).alias("level_2_alarm_cnt"),
        _count_if(lv == 3).alias("level_3_alarm_cnt"),
        _count_if(F.col("dict_risk_level") >= 2).alias("safety_related_alarm_cnt"),
        _count_if(cat == labels.CATEGORY_LABELS["BMS"]).alias("battery_fault_cnt"),
        _count_if(cat == labels.CATEGORY_LABELS["MCU"]).alias("motor_fault_cnt"),
        _count_if(cat == labels.CATEGORY_LABELS["VCU"]).alias("vehicle_fault_cnt"),
        _count_if(cat == labels.CATEGORY_OTHER).alias("other_fault_cnt"),
        F.countDistinct("fault_code").alias("unique_fault_code_cnt"),
        F.countDistinct("collect_time").alias("_times"),
        F.min("collect_time").alias("first_alarm_time"),
        F.max("collect_time").alias("last_alarm_time"))
    w = (workorders.groupBy("vin", F.col("dt").alias("stat_date"))
         .agg(F.count(F.lit(1)).alias("workorder_created_cnt")))
    j = a.join(w, ["vin", "stat_date"], "full_outer")
    j = _on_version(j, dim, ("model_name",))
    counts = ["total_alarm_cnt", "level_1_alarm_cnt", "level_2_alarm_cnt", "level_3_alarm_cnt",
              "safety_related_alarm_cnt", "battery_fault_cnt", "motor_fault_cnt",
              "vehicle_fault_cnt", "other_fault_cnt", "unique_fault_code_cnt"]
    return j.select(
        "vin", "stat_date", "vehicle_sk", "model_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce(_minutes(F.col("_times"), interval_sec), F.lit(0)).alias("alarm_duration_min"),
        "first_alarm_time", "last_alarm_time",
        F.coalesce("workorder_created_cnt", F.lit(0)).alias("workorder_created_cnt"))


# ------------------------------------------------------ ticket backlogs

def report_days(spark: SparkSession, start: str, end: str) -> DataFrame:
    """The calendar days of a report window, one row each."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))


def open_ticket_days(tickets: DataFrame, opened: str, closed: str, start: str,
                     end: str) -> DataFrame:
    """Each ticket once per window day on which it is open at some time.

    A ticket is open on D when it was created by the end of D and not closed
    before D starts.  Spreading tickets over their open days (bounded by the
    window) replaces a range join between tickets and the calendar.
    """
    first = F.greatest(F.to_date(F.col(opened)), F.to_date(F.lit(start)))
    last = F.least(F.coalesce(F.to_date(F.col(closed)), F.to_date(F.lit(end))),
                   F.to_date(F.lit(end)))
    t = tickets.where(F.col(opened).isNotNull())
    t = t.withColumn("day", F.explode(
        F.when(last >= first, F.sequence(first, last)).otherwise(F.array())))
    return t.withColumn("eod", F.to_timestamp(F.date_add(F.col("day"), 1)))


def _reached(c: str) -> Column:
    """The milestone happened by the end of the report day."""
    return F.col(c).isNotNull() & (F.col(c) < F.col("eod"))


def alarm_response_1d(spark: SparkSession, workorders: DataFrame, *,
                      start: str = config.REPORT_START, end: str = config.REPORT_END,
                      response_sla_sec: int = config.ALARM_RESPONSE_SLA_SEC,
                      handle_sla_hour: float = config.ALARM_HANDLE_SLA_HOUR) -> DataFrame:
    """Per day: work-order backlog, response and handling, service levels."""
    t = open_ticket_days(workorders, "create_time", "close_time", start, end)
    closed_by = _reached("close_time")
    open_sec = (F.unix_micros(F.coalesce(F.when(closed_by, F.col("close_time")), F.col("eod")))
                - F.unix_micros(F.col("create_time"))) / 1000000
    g = t.groupBy("day").agg(
        F.count(F.lit(1)).alias("total_workorder_cnt"),
        _count_if(F.to_date("create_time") == F.col("day")).alias("new_workorder_cnt"),
        _count_if(closed_by & (F.to_date("close_time") == F.col("day"))).alias("closed_workorder_cnt"),
        _count_if(~closed_by).alias("pending_workorder_cnt"),
        _count_if(F.col("priority") == "HIGH").alias("high_priority_cnt"),
        F.avg("response_lag_sec").alias("avg_response_lag_sec"),
        F.median("response_lag_sec").alias("median_response_lag_sec"),
        _count_if(F.col("response_lag_sec") <= response_sla_sec).alias("response_sla_compliance_cnt"),
        F.avg(F.when(closed_by, F.col("handle_duration_hour"))).alias("avg_handle_duration_hour"),
        _count_if(closed_by & (F.col("handle_duration_hour") < handle_sla_hour))
        .alias("handle_sla_compliance_cnt"),
        _count_if(open_sec >= 24 * 3600).alias("timeout_cnt"),
        _count_if(closed_by & (F.col("is_resolved") == 1)).alias("resolved_cnt"),
        _count_if(closed_by & (F.col("handle_result") == labels.RESULT_FALSE_ALARM))
        .alias("false_alarm_cnt"),
        _count_if(closed_by & (F.col("handle_result") == labels.RESULT_REMOTE_GUIDE))
        .alias("remote_guide_cnt"),
        _count_if(closed_by & (F.col("handle_result") == labels.RESULT_ONSITE_RESCUE))
        .alias("onsite_rescue_cnt"),
        F.avg(F.when(closed_by, F.col("feedback_score"))).alias("avg_feedback_score"),
        _count_if(closed_by & (F.col("feedback_score") >= config.HIGH_SCORE)).alias("high_score_cnt"),
        _count_if(closed_by & F.col("feedback_score").isNotNull()).alias("_rated"))
    days = report_days(spark, start, end)
    j = days.join(g, "day", "left")
    tot = F.coalesce(F.col("total_workorder_cnt"), F.lit(0))
    counts = ["new_workorder_cnt", "closed_workorder_cnt", "pending_workorder_cnt",
              "high_priority_cnt"]

    def c(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    return j.select(
        date_text(F.col("day")).alias("stat_date"), tot.alias("total_workorder_cnt"),
        *[c(x).alias(x) for x in counts],
        "avg_response_lag_sec", F.col("median_response_lag_sec").cast("double")
        .alias("median_response_lag_sec"),
        c("response_sla_compliance_cnt").alias("response_sla_compliance_cnt"),
        _pct(c("response_sla_compliance_cnt"), tot).alias("response_sla_rate"),
        "avg_handle_duration_hour",
        c("handle_sla_compliance_cnt").alias("handle_sla_compliance_cnt"),
        _pct(c("handle_sla_compliance_cnt"), tot).alias("handle_sla_rate"),
        c("timeout_cnt").alias("timeout_cnt"), c("resolved_cnt").alias("resolved_cnt"),
        _pct(c("resolved_cnt"), tot).alias("resolve_rate"),
        c("false_alarm_cnt").alias("false_alarm_cnt"),
        _pct(c("false_alarm_cnt"), tot).alias("false_alarm_rate"),
        c("remote_guide_cnt").alias("remote_guide_cnt"),
        c("onsite_rescue_cnt").alias("onsite_rescue_cnt"), "avg_feedback_score",
        c("high_score_cnt").alias("high_score_cnt"),
        _pct(c("high_score_cnt"), c("_rated")).alias("satisfaction_rate"))


def complaint_1d(spark: SparkSession, complaints: DataFrame, *,
                 start: str = config.REPORT_START, end: str = config.REPORT_END,
                 response_sla_hour: float = config.COMPLAINT_RESPONSE_SLA_HOUR,
                 handle_sla_day: float = config.COMPLAINT_HANDLE_SLA_DAY) -> DataFrame:
    """Per day: complaint backlog, mix, quality, service levels and compensation."""
    t = open_ticket_days(complaints, "submit_time", "close_time", start, end)
    closed_by = _reached("close_time")
    accepted = _reached("accept_time")
    verified = _reached("verify_time")
    resolved = _reached("resolve_time")
    ty = F.col("complaint_type")
    known = list(labels.COMPLAINT_TYPES.values())
    sev = F.col("severity_level")
    g = t.groupBy("day").agg(
        F.count(F.lit(1)).alias("total_complaint_cnt"),
        _count_if(F.to_date("submit_time") == F.col("day")).alias("new_complaint_cnt"),
        _count_if(closed_by & (F.to_date("close_time") == F.col("day"))).alias("closed_complaint_cnt"),
        _count_if(~closed_by).alias("pending_complaint_cnt"),
        *[_count_if(ty == v).alias(f"{k}_cnt") for k, v in labels.COMPLAINT_TYPES.items()],
        _count_if(ty.isNull() | ~ty.isin(*known)).alias("other_cnt"),
        _count_if(sev == "HIGH").alias("high_severity_cnt"),
        _count_if(sev == "MEDIUM").alias("medium_severity_cnt"),
        _count_if(sev == "LOW").alias("low_severity_cnt"),
        _count_if(verified & (F.col("is_quality_issue") == 1)).alias("quality_issue_confirm_cnt"),
        F.avg(F.when(accepted, F.col("response_lag_hour"))).alias("avg_response_lag_hour"),
        _count_if(accepted & (F.col("response_lag_hour") <= response_sla_hour))
        .alias("response_sla_compliance_cnt"),
        F.avg(F.when(closed_by, F.col("handle_duration_day"))).alias("avg_handle_duration_day"),
        _count_if(closed_by & (F.col("handle_duration_day") < handle_sla_day))
        .alias("handle_sla_compliance_cnt"),
        F.avg(F.when(closed_by, F.col("user_satisfaction"))).alias("avg_satisfaction_score"),
        _count_if(closed_by & (F.col("user_satisfaction") >= config.HIGH_SCORE))
        .alias("high_satisfaction_cnt"),
        _count_if(closed_by & F.col("user_satisfaction").isNotNull()).alias("_rated"),
        _count_if(verified & (F.col("is_escalated") == 1)).alias("escalated_cnt"),
        _count_if(resolved & (F.col("compensation") > 0)).alias("compensation_cnt"),
        F.sum(F.when(resolved & (F.col("compensation") > 0), F.col("compensation")))
        .alias("total_compensation_amount"))
    j = report_days(spark, start, end).join(g, "day", "left")
    tot = F.coalesce(F.col("total_complaint_cnt"), F.lit(0))

    def c(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    return j.select(
        date_text(F.col("day")).alias("stat_date"), tot.alias("total_complaint_cnt"),
        *[c(x).alias(x) for x in ("new_complaint_cnt", "closed_complaint_cnt",
                                  "pending_complaint_cnt", "brake_fail_cnt", "fire_cnt",
                                  "noise_cnt", "battery_decay_cnt", "other_cnt",
                                  "high_severity_cnt", "medium_severity_cnt",
                                  "low_severity_cnt", "quality_issue_confirm_cnt")],
        _pct(c("quality_issue_confirm_cnt"), tot).alias("quality_issue_rate"),
        "avg_response_lag_hour",
        c("response_sla_compliance_cnt").alias("response_sla_compliance_cnt"),
        _pct(c("response_sla_compliance_cnt"), tot).alias("response_sla_rate"),
        "avg_handle_duration_day",
        c("handle_sla_compliance_cnt").alias("handle_sla_compliance_cnt"),
        _pct(c("handle_sla_compliance_cnt"), tot).alias("handle_sla_rate"),
        "avg_satisfaction_score", c("high_satisfaction_cnt").alias("high_satisfaction_cnt"),
        _pct(c("high_satisfaction_cnt"), c("_rated")).alias("satisfaction_rate"),
        c("escalated_cnt").alias("escalated_cnt"),
        _pct(c("escalated_cnt"), tot).alias("escalation_rate"),
        c("compensation_cnt").alias("compensation_cnt"),
        F.coalesce("total_compensation_amount", F.lit(0.0)).alias("total_compensation_amount"))


# ------------------------------------------------------------ the report

AREAS = ("alarm", "battery", "charging", "complaint", "driving")


def daily_safety_report(running_1d: DataFrame, behavior_1d: DataFrame, health_1d: DataFrame,
                        abnormal_1d: DataFrame, charging_1d: DataFrame, alarm_1d: DataFrame,
                        response_1d: DataFrame, complaints_1d: DataFrame, *,
                        start: str = config.REPORT_START, end: str = config.REPORT_END,
                        high_below: float = config.RISK_HIGH_BELOW,
                        medium_below: float = config.RISK_MEDIUM_BELOW) -> DataFrame:
    """One row per day over the five areas with an overall score and risk list.

    Every input is already one row per vehicle-day (or per day), so each area
    is a small aggregate by day; rates are recomputed from sums.
    """
    in_window = (F.col("stat_date") >= start) & (F.col("stat_date") <= end)
    b = behavior_1d.select("vin", "stat_date", "total_risk_event_cnt", "driving_score")
    drv = (running_1d.where(in_window)
           .select("vin", "stat_date", "total_mileage", "driving_duration_min")
           .join(b, ["vin", "stat_date"], "left")
           .groupBy("stat_date").agg(
               _count_if(F.col("driving_duration_min") > 0).alias("driving_active_vehicle_cnt"),
               F.sum("total_mileage").alias("driving_total_mileage"),
               F.avg(F.coalesce("driving_score", F.lit(100.0))).alias("_score")))
    ev = (behavior_1d.where(in_window).groupBy("stat_date")
          .agg(F.sum("total_risk_event_cnt").alias("driving_total_risk_event_cnt")))
    mon = (health_1d.groupBy("stat_date")
           .agg(F.countDistinct("vin").alias("battery_monitored_vehicle_cnt")))
    flagged = ((F.col("voltage_abnormal_cnt") > 0) | (F.col("temp_abnormal_cnt") > 0)
               | (F.col("thermal_risk_cnt") > 0) | (F.col("consistency_risk_cnt") > 0))
    abn = (abnormal_1d.where(flagged).groupBy("stat_date")
           .agg(F.countDistinct("vin").alias("battery_abnormal_vehicle_cnt")))
    chg = (charging_1d.groupBy("stat_date")
           .agg(F.sum("charge_session_cnt").alias("charging_total_session_cnt"),
                F.sum("abnormal_session_cnt").alias("_abn_sessions")))
    alm = alarm_1d.groupBy("stat_date").agg(F.sum("total_alarm_cnt").alias("alarm_total_cnt"))
    rsp = response_1d.select("stat_date",
                             F.col("response_sla_rate").alias("alarm_response_sla_rate"))
    cmp = complaints_1d.select("stat_date", F.col("new_complaint_cnt").alias("complaint_new_cnt"),
                               F.col("response_sla_rate").alias("complaint_response_sla_rate"))
    j = drv
    for other in (ev, mon, abn, chg, alm, rsp, cmp):
        j = j.join(other, "stat_date", "left")
    miles = F.col("driving_total_mileage")
    events = F.coalesce(F.col("driving_total_risk_event_cnt"), F.lit(0)).cast("bigint")
    monitored = F.coalesce(F.col("battery_monitored_vehicle_cnt"), F.lit(0))
    abnormal = F.coalesce(F.col("battery_abnormal_vehicle_cnt"), F.lit(0))
    sessions = F.coalesce(F.col("charging_total_session_cnt"), F.lit(0)).cast("bigint")
    charge_rate = _pct(F.col("_abn_sessions"), sessions)
    scores = {
        "driving": F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("_score"))),
        "battery": F.when(monitored != 0, (1 - abnormal / monitored) * 100),
        "charging": F.lit(100.0) - charge_rate,
        "alarm": F.col("alarm_response_sla_rate"),
        "complaint": F.col("complaint_response_sla_rate"),
    }
    j = j.select("*", *[v.alias(f"_s_{k}") for k, v in scores.items()])
    present = [F.when(F.col(f"_s_{k}").isNotNull(), 1).otherwise(0) for k in scores]
    total = [F.coalesce(F.col(f"_s_{k}"), F.lit(0.0)) for k in scores]
    n_present = present[0]
    for p in present[1:]:
        n_present = n_present + p
    s_total = total[0]
    for t in total[1:]:
        s_total = s_total + t
    overall = F.when(n_present > 0, s_total / n_present)
    items = F.array_compact(F.array(*[
        F.when(F.col(f"_s_{k}") < medium_below, F.lit(k)) for k in sorted(AREAS)]))
    return j.select(
        "stat_date", "driving_active_vehicle_cnt", "driving_total_mileage",
        events.alias("driving_total_risk_event_cnt"),
        F.when(miles != 0, events / miles * 10000).alias("driving_risk_event_per_10k_km"),
        F.col("_s_driving").alias("driving_score_area"),
        monitored.alias("battery_monitored_vehicle_cnt"),
        abnormal.alias("battery_abnormal_vehicle_cnt"),
        F.col("_s_battery").alias("battery_score_area"),
        sessions.alias("charging_total_session_cnt"),
        charge_rate.alias("charging_abnormal_rate"),
        F.col("_s_charging").alias("charging_score_area"),
        F.coalesce(F.col("alarm_total_cnt"), F.lit(0)).cast("bigint").alias("alarm_total_cnt"),
        "alarm_response_sla_rate",
        F.coalesce(F.col("complaint_new_cnt"), F.lit(0)).cast("bigint").alias("complaint_new_cnt"),
        "complaint_response_sla_rate",
        overall.alias("overall_safety_score"),
        F.when(overall < high_below, "HIGH").when(overall < medium_below, "MEDIUM")
        .when(overall.isNotNull(), "LOW").alias("risk_level"),
        F.to_json(items).alias("key_risk_items"))


# ------------------------------------------------- (spark, root) entry points

def _built_once(method: Callable[[SummaryInputs], DataFrame]) -> Callable[[SummaryInputs], DataFrame]:
    """Keep the plan an accessor builds, so later callers get the same one."""
    @functools.wraps(method)
    def shared(self: SummaryInputs) -> DataFrame:
        if method.__name__ not in self._built:
            self._built[method.__name__] = method(self)
        return self._built[method.__name__]
    return shared


class SummaryInputs:
    """Tables, the vehicle dimension, facts and summaries of one input folder.

    Each accessor builds a lazy plan once per instance; jobs that need the
    same fact or summary twice share that plan, and Spark reuses identical
    exchanges within one query.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.t = Tables(spark, root)
        self.dim = vehicle_dimension(self.t)
        self._built: dict[str, DataFrame] = {}

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let later callers of an accessor get these rows."""
        self._built[name] = rows

    @_built_once
    def running(self) -> DataFrame:
        return facts.fact_running(self.t.vehicle_track, self.dim)

    @_built_once
    def cells(self) -> DataFrame:
        return facts.fact_battery_cell(self.t.vehicle_track, self.dim)

    @_built_once
    def reports(self) -> DataFrame:
        """Driving reports without their vehicle version."""
        return facts.fact_running(self.t.vehicle_track, None)

    @_built_once
    def battery_reports(self) -> DataFrame:
        """Battery-cell reports without their vehicle version."""
        return facts.fact_battery_cell(self.t.vehicle_track, None)

    @_built_once
    def extremes(self) -> DataFrame:
        return facts.fact_battery_extreme(self.t.vehicle_track, None)

    @_built_once
    def behavior(self) -> DataFrame:
        return facts.fact_behavior(self.t.risk_events, self.dim)

    @_built_once
    def alarms(self) -> DataFrame:
        return facts.fact_alarm(self.t.vehicle_track, self.dim, self.t.fault_codes)

    @_built_once
    def sessions(self) -> DataFrame:
        return facts.fact_charge_session(self.t.charge_sessions, self.dim)

    @_built_once
    def monitor(self) -> DataFrame:
        return facts.fact_charge_monitor(self.t.vehicle_track, self.dim)

    @_built_once
    def links(self) -> DataFrame:
        return facts.link_session_samples(self.monitor(), self.sessions())

    @_built_once
    def workorders(self) -> DataFrame:
        return facts.fact_workorder(self.t.biz_changes, self.dim)

    @_built_once
    def complaints(self) -> DataFrame:
        return facts.fact_complaint(self.t.biz_changes, self.dim)

    @_built_once
    def accidents(self) -> DataFrame:
        return facts.accident_latest(self.t.biz_changes, self.dim)

    @_built_once
    def running_1d(self) -> DataFrame:
        temps = facts.cell_temperatures(self.t.vehicle_track)
        return vehicle_running_1d(self.reports(), temps, self.dim)

    @_built_once
    def behavior_1d(self) -> DataFrame:
        return vehicle_behavior_1d(self.behavior(), self.running_1d())

    @_built_once
    def health_1d(self) -> DataFrame:
        return battery_health_1d(self.battery_reports(), self.extremes(), self.dim)

    @_built_once
    def abnormal_1d(self) -> DataFrame:
        return battery_abnormal_1d(self.battery_reports(), self.extremes(), self.alarms())

    @_built_once
    def charging_1d(self) -> DataFrame:
        return vehicle_charging_1d(self.sessions(), self.links())

    @_built_once
    def alarm_1d(self) -> DataFrame:
        return vehicle_alarm_1d(self.alarms(), self.workorders(), self.dim)

    @_built_once
    def response_1d(self) -> DataFrame:
        return alarm_response_1d(self.spark, self.workorders())

    @_built_once
    def complaint_1d(self) -> DataFrame:
        return complaint_1d(self.spark, self.complaints())


def run_vehicle_running_1d(spark: SparkSession, root: str) -> DataFrame:
    return SummaryInputs(spark, root).running_1d()


def run_vehicle_behavior_1d(spark: SparkSession, root: str) -> DataFrame:
    return SummaryInputs(spark, root).behavior_1d()


def run_vehicle_running_30d(spark: SparkSession, root: str) -> DataFrame:
    x = SummaryInputs(spark, root)
    return vehicle_running_30d(x.running_1d(), x.behavior_1d(), x.health_1d())


def run_battery_health_1d(spark: SparkSession, root: str) -> DataFrame:
    return SummaryInputs(spark, root).health_1d()


def run_battery_abnormal_1d(spark: SparkSession, root: str) -> DataFrame:
    return SummaryInputs(spark, root).abnormal_1d()


def run_vehicle_charging_1d(spark: SparkSession, root: str) -> DataFrame:
    return SummaryInputs(spark, root).charging_1d()


def run_station_operation_1d(spark: SparkSession, root: str) -> DataFrame:
    x = SummaryInputs(spark, root)
    return station_operation_1d(x.sessions(), x.t.charge_stations, x.t.charge_piles)


def run_region_running_1d(spark: SparkSession, root: str) -> DataFrame:
    x = SummaryInputs(spark, root)
    return region_running_1d(x.running(), x.running_1d(), x.behavior_1d(), x.accidents(),
                             x.dim, x.t.region_tree)


def run_vehicle_alarm_1d(spark: SparkSession, root: str) -> DataFrame:
    return SummaryInputs(spark, root).alarm_1d()


def run_alarm_response_1d(spark: SparkSession, root: str) -> DataFrame:
    return SummaryInputs(spark, root).response_1d()


def run_complaint_1d(spark: SparkSession, root: str) -> DataFrame:
    return SummaryInputs(spark, root).complaint_1d()


def run_daily_safety_report(spark: SparkSession, root: str) -> DataFrame:
    x = SummaryInputs(spark, root)
    return daily_safety_report(x.running_1d(), x.behavior_1d(), x.health_1d(),
                               x.abnormal_1d(), x.charging_1d(), x.alarm_1d(),
                               x.response_1d(), x.complaint_1d())
