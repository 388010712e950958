"""What happened to a vehicle and when: battery alerts, trips, and the time
around accidents and repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import config
from voltlake.functions.keys import date_text
from voltlake.operators.ordered import time_split, with_latest
from voltlake.operators.sequences import spells
from voltlake.plans import facts
from voltlake.session import new_work_dir
from voltlake.sources import changes
from voltlake.sources.published import PublishedTable
from voltlake.sources.tables import Tables


# ---------------------------------------------------------- battery alerts

def fact_battery_alert(track: DataFrame, faults: DataFrame, max_gap_sec: int = config.MAX_GAP_SEC) -> DataFrame:
    """One row per alert of the battery system, however many reports repeat it.

    A report at most ``max_gap_sec`` after the one before goes on with the alert.
    Alerts are found from the reports' own times, so late and re-sent ones extend,
    join or leave them as if they had come in order, over midnight too.
    """
    battery = faults.where("system_module = 'BMS'").select(F.col("dtc_code").alias("fault_code"), F.col("description").alias("fault_name"))
    raised = (track.where("vin is not null and collect_time is not null and size(fault_codes) > 0")
              .select("vin", "collect_time", "alarm_level", "max_temp_value", F.explode(F.array_distinct("fault_codes")).alias("fault_code"))
              .join(battery.select("fault_code"), "fault_code", "left_semi")
              .groupBy("vin", "fault_code", "collect_time")
              .agg(F.max("alarm_level").alias("max_level"), (F.max("max_temp_value") - 40).alias("max_temp"), F.lit(1).cast("bigint").alias("report_cnt")))
    alerts = spells(raised, ["vin", "fault_code"], "collect_time", max_gap_sec, {"report_cnt": F.sum, "max_level": F.max, "max_temp": F.max})
    return alerts.join(battery, "fault_code", "left").select(
        "vin", "fault_code", F.col("start").alias("start_time"), F.col("end").alias("end_time"),
        ((F.unix_micros("end") - F.unix_micros("start")) / 1000000).alias("duration_sec"), "report_cnt", "max_level",
        F.col("max_temp").cast("int").alias("max_temp"), "fault_name", date_text(F.to_date("start")).alias("dt"))


# ------------------------------------------------------------------- trips

def vehicle_trips(track: DataFrame, risks: DataFrame, max_gap_sec: int = config.MAX_GAP_SEC) -> DataFrame:
    """Every trip of every vehicle with times, distance, top speed, risky driving and route.

    A trip is an unbroken run of moments in which the vehicle is on, each at most
    ``max_gap_sec`` after the one before.
    """
    valid = (facts.gps_valid(F.col("lat"), F.col("lon"), F.col("gps_status")) == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    spot = F.when(valid, F.struct("lat", "lon"))
    moments = (track.where("length(vin) = 17 and collect_time is not null").groupBy("vin", "collect_time").agg(
        F.max(F.coalesce(F.col("vehicle_status") == 1, F.lit(False))).alias("driving"),
        F.max("odometer").alias("most"), F.min("odometer").alias("least"), F.max("speed").alias("max_speed"), F.max(spot).alias("spot"),
        F.lit(1).cast("bigint").alias("moment_cnt"))
        .withColumn("route", F.when(F.col("spot").isNotNull(), F.array(F.struct("collect_time", "spot"))).otherwise(F.array())))
    joined = lambda c: F.flatten(F.collect_list(c))
    trips = spells(moments, ["vin"], "collect_time", max_gap_sec, {
        "moment_cnt": F.sum, "most": F.max, "least": F.min, "max_speed": F.max, "route": joined}, same=["driving"]).where("driving")
    events = risks.where("vin is not null and event_time is not null").distinct().select("vin", "event_time")
    counted = (with_latest(events, trips.select("vin", "start", "end"), "vin", "event_time", ["start"], ["end"], "trip")
               .where("event_time <= trip.end").groupBy("vin", F.col("trip.start").alias("start")).agg(F.count("*").alias("risk_event_cnt")))
    degrees = lambda step: F.struct((step["spot"]["lat"] / 1000000).alias("lat"), (step["spot"]["lon"] / 1000000).alias("lon"))
    return trips.join(counted, ["vin", "start"], "left").select(
        "vin", F.col("start").alias("start_time"), F.col("end").alias("end_time"), "moment_cnt", ((F.col("most") - F.col("least")) / 10).alias("distance_km"),
        "max_speed", F.coalesce("risk_event_cnt", F.lit(0)).alias("risk_event_cnt"), F.transform(F.array_sort("route"), degrees).alias("route"))


# --------------------------------------------------------------- accidents

def current_accidents(feed: DataFrame) -> DataFrame:
    """Newest state of every accident report: id, vehicle, time and level."""
    return facts.latest_tickets(feed, "accident_report", changes.ACCIDENT_DDL).select(
        "p.report_id", "p.vin", F.timestamp_seconds("p.accident_time").alias("accident_time"), "p.accident_level")


def _hours_between(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(time_split(start), time_split(end)))


def accident_context(feed: DataFrame, track: DataFrame, risks: DataFrame, hours: int = 24) -> DataFrame:
    """Each accident with its vehicle's reports, faults and risky driving in the hours before.

    The time before an accident is spread over its hours and joined to reports
    of the same vehicle and hour, so a vehicle that reports very often is shared
    by many tasks.
    """
    accidents = current_accidents(feed)
    begin = F.col("accident_time") - F.expr(f"interval {hours} hours")
    spread = (accidents.where("vin is not null and accident_time is not null")
              .select("report_id", "vin", "accident_time", begin.alias("begin"), _hours_between(begin, F.col("accident_time")).alias("hour")))

    def before(rows: DataFrame, time: str) -> DataFrame:
        return (rows.withColumn("hour", time_split(F.col(time))).join(spread, ["vin", "hour"])
                .where((F.col(time) >= F.col("begin")) & (F.col(time) <= F.col("accident_time"))))

    moments = (before(track.select("vin", "collect_time", "speed", "soc", "lat", "lon", "fault_codes"), "collect_time")
               .groupBy("report_id", "collect_time").agg(
                   F.max(F.struct("collect_time", "speed", "soc", "lat", "lon")).alias("last"), F.max("speed").alias("max_speed"),
                   F.array_distinct(F.flatten(F.collect_set("fault_codes"))).alias("codes")))
    reports = moments.groupBy("report_id").agg(
        F.count("*").alias("report_cnt"), F.max("last").alias("last"), F.max("max_speed").alias("max_speed"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set("codes"))))).alias("fault_codes"))
    events = before(risks.distinct(), "event_time").groupBy("report_id").agg(F.count("*").alias("risk_event_cnt"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return accidents.join(reports, "report_id", "left").join(events, "report_id", "left").select(
        "report_id", "accident_time", "accident_level", none("report_cnt"), F.col("last.collect_time").alias("last_report_time"), "last.speed",
        (F.col("last.soc") / 10).alias("soc"), *((F.col(f"last.{c}") / 1000000).alias(c) for c in ("lat", "lon")), "max_speed",
        F.coalesce("fault_codes", F.array().cast("array<string>")).alias("fault_codes"), none("risk_event_cnt"))


def safety_heatmap(feed: DataFrame, track: DataFrame, risks: DataFrame) -> DataFrame:
    """Accidents, risky driving and traffic per map cell of a tenth of a degree.

    An accident counts where its vehicle last reported a valid position, however
    long before.  What has no valid position is in the cell of nulls.
    """
    lat, lon = F.col("lat"), F.col("lon")
    placed = (lat != 0) & (lon != 0) & (F.abs(lat) <= 90000000) & (F.abs(lon) <= 180000000)

    def cells(valid: Column) -> list[Column]:
        return [F.when(valid, F.floor(c / 100000)).cast("int").alias(f"{n}_cell") for n, c in (("lat", lat), ("lon", lon))]

    sound = placed & F.coalesce(F.col("gps_status") != 1, F.lit(True))
    reports = track.where("vin is not null and collect_time is not null")
    # A vehicle's moments are counted first, so a busy one is not gathered in its cell.
    moments = reports.select(*cells(sound), "vin", "collect_time").distinct().groupBy("lat_cell", "lon_cell", "vin").agg(F.count("*").alias("n"))
    traffic = moments.groupBy("lat_cell", "lon_cell").agg(F.sum("n").alias("report_cnt"), F.count("*").alias("vehicle_cnt"))
    events = risks.distinct().groupBy(*cells(placed)).agg(F.count("*").alias("risk_event_cnt"))
    found = with_latest(current_accidents(feed), reports.where(sound), "vin", "accident_time", ["collect_time", "lat", "lon"], [], "place")
    accidents = (found.select(F.col("place.lat").alias("lat"), F.col("place.lon").alias("lon")).groupBy(*cells(placed))
                 .agg(F.count("*").alias("accident_cnt")))
    counts = ("report_cnt", "vehicle_cnt", "risk_event_cnt", "accident_cnt")
    every = traffic.unionByName(events, True).unionByName(accidents, True)
    return every.groupBy("lat_cell", "lon_cell").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))


# ----------------------------------------------------------------- repairs

def repair_recurrence(feed: DataFrame, track: DataFrame, faults: DataFrame, days: int = 30) -> DataFrame:
    """Per finished repair, the vehicle systems that reported faults before it and again after it.

    Faults are reduced to one row per vehicle, system and day before they meet
    the repairs, so re-sent and frequent reports cost little.
    """
    orders = (facts.latest_tickets(feed, "maintenance_order", changes.MAINTENANCE_DDL).select("p.*")
              .where("order_id is not null and vin is not null and repair_start_time is not null and repair_end_time is not null")
              .select("order_id", "vin", "dealer_id", *(F.timestamp_seconds(c).alias(c) for c in ("repair_start_time", "repair_end_time"))))
    modules = faults.select(F.col("dtc_code").alias("code"), "system_module")
    raised = (track.where("vin is not null and collect_time is not null and size(fault_codes) > 0")
              .select("vin", "collect_time", F.explode(F.array_distinct("fault_codes")).alias("code")).where("code is not null")
              .join(modules, "code", "left")
              .select("vin", "collect_time", F.coalesce("system_module", F.lit("Unknown")).alias("module")))
    span = F.expr(f"interval {days} days")
    start, end = F.col("repair_start_time"), F.col("repair_end_time")
    sides = {"before": (start - span, start), "after": (end, end + span)}
    day = lambda c: F.floor(F.unix_seconds(c) / 86400)
    # Repair times cut days in two: such days keep their moments, others one row.
    spread = orders.select("order_id", "vin", F.inline(F.array(*(
        F.struct(F.lit(side).alias("side"), a.alias("since"), b.alias("until")) for side, (a, b) in sides.items()))))
    spread = spread.select("*", F.explode(F.sequence(day(F.col("since")), day(F.col("until")))).alias("day"))
    time = F.col("collect_time")
    inside = (time >= F.col("since")) & F.when(F.col("side") == "before", time < F.col("until")).otherwise(time <= F.col("until"))
    seen = (raised.withColumn("day", day(time)).join(spread, ["vin", "day"]).where(inside)
            .groupBy("order_id", "module").agg(F.max(F.col("side") == "before").alias("was"), F.min(F.when(F.col("side") == "after", time)).alias("again")))
    listed = lambda when: F.array_sort(F.collect_set(F.when(when, F.col("module"))))
    back = F.col("was") & F.col("again").isNotNull()
    result = seen.groupBy("order_id").agg(listed(F.col("was")).alias("modules_before"), listed(F.col("again").isNotNull()).alias("modules_after"),
                                          listed(back).alias("returned_modules"), F.min(F.when(back, F.col("again"))).alias("first_return_time"))
    lists = ("modules_before", "modules_after", "returned_modules")
    return orders.join(result, "order_id", "left").select(
        *orders.columns, *(F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in lists), "first_return_time")


# ------------------------------------------------- (spark, root) entry points

def run_fact_battery_alert(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    table = PublishedTable(spark, new_work_dir(spark, "battery-alerts"), ["dt"])
    return table.publish(fact_battery_alert(t.vehicle_track, t.fault_codes))


def run_vehicle_trips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vehicle_trips(t.vehicle_track, t.risk_events)


def run_accident_context(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accident_context(t.biz_changes, t.vehicle_track, t.risk_events)


def run_safety_heatmap(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return safety_heatmap(t.biz_changes, t.vehicle_track, t.risk_events)


def run_repair_recurrence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return repair_recurrence(t.biz_changes, t.vehicle_track, t.fault_codes)
