"""Raw log landing: JSON lines with a fixed schema, and day/hour partitions.

Logs land as JSON lines in ``dt=yyyy-MM-dd/hr=HH`` folders.  They are read
with the declared schema (nothing is inferred); malformed telemetry lines are
dropped and counted rather than failing the load.  Partition columns are
declared as strings, so ``hr=03`` stays ``'03'``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The flat telemetry report as vehicles send it (integer-coded sensors).
TRACK_DDL = (
    "vin string, collect_time timestamp, vehicle_status int, charge_status int, "
    "run_mode int, speed double, odometer bigint, total_voltage int, total_current int, "
    "soc int, soh int, dc_status int, gear_position int, insulation_res int, "
    "accelerator_pedal int, brake_pedal_status int, "
    "motors array<struct<motor_seq:int, motor_status:tinyint, controller_temp:double, "
    "motor_speed:int, motor_torque:double, motor_temp:double, input_voltage:double, "
    "dc_bus_current:double>>, "
    "lat bigint, lon bigint, gps_status int, pack_voltage int, pack_current int, "
    "cell_volt_list array<int>, probe_temp_list array<int>, "
    "max_voltage_system_no int, max_voltage_cell_no int, max_voltage_value int, "
    "min_voltage_system_no int, min_voltage_cell_no int, min_voltage_value int, "
    "max_temp_system_no int, max_temp_probe_no int, max_temp_value int, "
    "min_temp_system_no int, min_temp_probe_no int, min_temp_value int, "
    "charger_id string, station_id string, bms_charge_status int, alarm_level int, "
    "fault_codes array<string>")

# The other logs as terminals, chargers and the app send them (times in epoch ms).
EVENT_LOG_DDL = {
    "vehicle_sys": (
        "common struct<vin:string, ts:bigint, msg_id:string>, event_type string, "
        "login struct<iccid:string, proto_ver:string, sys_code:string, soft_ver:string>, "
        "logout struct<serial_no:int, duration:int>, "
        "error struct<err_code:int, err_msg:string, raw_log:string>"),
    "safety_risk": (
        "vin string, event_time bigint, risk_source string, risk_type string, "
        "metrics struct<start_speed:double, end_speed:double, g_value:double, duration_ms:int, confidence:double>, "
        "location struct<lat:double, lon:double, road_type:string>"),
    "charging_session": (
        "vin string, session_id string, station_id string, start_time bigint, end_time bigint, "
        "start_soc double, end_soc double, energy_charged double, stop_reason int, "
        "max_temp_during double, avg_curr double"),
    "app_feedback": (
        "user_id string, vin string, submit_time bigint, app_ver string, phone_model string, "
        "feedback_type string, content string, media_urls array<string>, "
        "geo_info struct<lat:double, lon:double, city:string>"),
}

# Where each of them has the vehicle, the time, what happened and a detail.
_EVENT_FIELDS = {
    "vehicle_sys": ("common.vin", "common.ts", "event_type", "login.soft_ver"),
    "safety_risk": ("vin", "event_time", "risk_type", "location.road_type"),
    "charging_session": ("vin", "start_time", "session_id", "station_id"),
    "app_feedback": ("vin", "submit_time", "feedback_type", "content"),
}

PARTITION_DDL = "dt string, hr string"
CORRUPT = "_corrupt_record"


def read_json_logs(spark: SparkSession, path: str, ddl: str, *,
                   tolerate_malformed: bool = True, hourly: bool = True) -> DataFrame:
    """JSON lines under ``path`` with the declared schema and partition columns.

    Lines are read as text (partition folders become ``dt``/``hr`` string
    columns) and parsed with one ``from_json`` against the fixed schema.  With
    ``tolerate_malformed`` a line that is not valid JSON keeps its text in
    ``_corrupt_record`` instead of failing the load; :func:`malformed_counts`
    counts those lines.
    """
    parts = ["dt", "hr"] if hourly else ["dt"]
    schema = StructType.fromDDL(ddl)
    if tolerate_malformed:
        schema = schema.add(CORRUPT, "string")
        opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    else:
        opts = {"mode": "FAILFAST"}
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    parsed = lines.select(F.from_json("value", schema, opts).alias("_r"), *parts)
    return parsed.select("_r.*", *parts)


def malformed_counts(raw: DataFrame) -> DataFrame:
    """Rows read and malformed lines dropped per (dt, hr) partition."""
    bad = F.col(CORRUPT).isNotNull()
    return raw.groupBy("dt", "hr").agg(
        F.count(F.when(~bad, F.lit(1))).alias("rows_read"),
        F.count(F.when(bad, F.lit(1))).alias("malformed_dropped"))


def read_event_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of the event logs under ``root``, a folder per log and ``dt``.

    Every log is read with its declared schema.  Unlike telemetry, of which a
    report more or less hardly matters, these logs must be complete: a malformed
    line ends the load with an error.
    """
    parts = []
    for log, (vin, time, label, detail) in _EVENT_FIELDS.items():
        rows = read_json_logs(spark, f"{root}/{log}", EVENT_LOG_DDL[log], tolerate_malformed=False, hourly=False)
        parts.append(rows.select(F.lit(log).alias("log"), F.col(vin).alias("vin"), F.timestamp_millis(time).alias("event_time"),
                                 F.col(label).alias("label"), F.col(detail).alias("detail"), "dt"))
    return reduce(DataFrame.unionByName, parts)


def load_partitions(spark: SparkSession, root: str, day: str,
                    hours: Iterable[str] | None = None, *, fmt: str = "parquet",
                    schema: StructType | str | None = None) -> DataFrame | None:
    """One arrival day, or some of its hours, of a ``dt=/hr=`` landing folder.

    Missing hour folders are skipped; ``None`` means nothing landed that day.
    The hour list becomes a path glob, so only the wanted folders are listed.
    """
    hour_glob = "*" if hours is None else "{" + ",".join(sorted(hours)) + "}"
    path = f"{root.rstrip('/')}/dt={day}/hr={hour_glob}"
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


_PART_RE = re.compile(r"/dt=([^/]+)/hr=([^/]+)/[^/]*$")


def _partition_of(path: str) -> tuple[str, str] | None:
    """The ``(dt, hr)`` of a data file from its folder names."""
    m = _PART_RE.search(path)
    return (unquote(m.group(1)), unquote(m.group(2))) if m else None


def register_day(spark: SparkSession, table: str, root: str, day: str,
                 hours: Iterable[str] | None = None, *, fmt: str = "parquet",
                 ddl: str = TRACK_DDL) -> list[tuple[str, str]]:
    """Register the hour partitions of ``day`` that exist on storage.

    Creates the partitioned external table over ``root`` if needed, then adds
    each found ``(dt, hr)`` with ``IF NOT EXISTS``, so running it twice
    changes nothing.  The partitions come from the file listing of the day,
    so no data file is read.  Returns the partitions found.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, {PARTITION_DDL}) "
              f"USING {fmt} PARTITIONED BY (dt, hr) LOCATION '{root}'")
    found = load_partitions(spark, root, day, hours, fmt=fmt,
                            schema=StructType.fromDDL(f"{ddl}, {PARTITION_DDL}"))
    if found is None:
        return []
    pairs = sorted({_partition_of(f) for f in found.inputFiles()} - {None})
    if pairs:
        specs = " ".join(f"PARTITION (dt='{dt}', hr='{hr}')" for dt, hr in pairs)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    return pairs
