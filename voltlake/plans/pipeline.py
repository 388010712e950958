"""Batch pipeline: nested-log flattening, late-data restatement, the report
export, the day runner, and the battery-pack and terminal-status jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.ordered import max_before, time_split, with_neighbour
from voltlake.operators.temporal import fold_day_into_latest, merge_latest
from voltlake.plans import facts, summaries
from voltlake.sources import changes
from voltlake.plans.dimensions import vehicle_dimension
from voltlake.session import new_work_dir
from voltlake.sources import sinks
from voltlake.sources.published import PublishedTable
from voltlake.sources.tables import Tables

# --------------------------------------------------------- nested logs

FLAT_COLUMNS = ["vin", "collect_time", "speed", "odometer_km", "total_voltage",
                "total_current", "soc", "soh", "lat", "lon", "cell_voltages", "probe_temps",
                "alarm_level", "fault_codes"]


def flatten_track(nested: DataFrame) -> DataFrame:
    """The nested raw telemetry shape as the flat physical-unit frame.

    Nested values are already physical, so nothing is decoded again; cell and
    probe lists of all sub-systems are concatenated in sub-system order.
    """
    def joined(arr: str, field: str) -> Column:
        ordered = F.array_sort(F.col(arr), lambda a, b: (
            F.when(a["sys_seq"] < b["sys_seq"], -1).when(a["sys_seq"] > b["sys_seq"], 1)
            .otherwise(0)))
        return F.flatten(F.transform(ordered, lambda s: s[field]))

    return nested.select(
        F.col("common.vin").alias("vin"),
        F.timestamp_millis(F.col("common.collect_time")).alias("collect_time"),
        F.col("vehicle.speed").alias("speed"),
        F.col("vehicle.odometer").alias("odometer_km"),
        F.col("vehicle.total_voltage").alias("total_voltage"),
        F.col("vehicle.total_current").alias("total_current"),
        F.col("vehicle.soc").alias("soc"),
        F.col("bms.sxh").alias("soh"),
        F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"),
        joined("cells", "vol_list").alias("cell_voltages"),
        joined("temps", "probe_list").alias("probe_temps"),
        F.col("alarm.max_level").alias("alarm_level"),
        F.col("alarm.fault_codes").alias("fault_codes"))


# ---------------------------------------------------- late-data restatement

def restate_arrivals(spark: SparkSession, track: DataFrame, dim: DataFrame, work: str,
                     days: list[str] | None = None) -> DataFrame:
    """Load arrival days in order; late rows restate their event days.

    Each arrival day's rows join the driving fact under their event dates, and
    the daily summary is made anew for exactly the event dates they touch.
    Both tables live under ``work``; every day reads them back from storage, so
    the lineage never grows.  Returns the summary.
    """
    dim = PublishedTable(spark, f"{work}/dim_vehicle").publish(dim)
    fact = PublishedTable(spark, f"{work}/fact_running", ["dt"])
    summary = PublishedTable(spark, f"{work}/vehicle_running_1d", ["dt"])
    if days is None:
        days = sorted(r["dt"] for r in track.select("dt").distinct().collect())
    no_cells = spark.createDataFrame([], "vin string, dt string, max_temp double, avg_temp double")
    for day in days:
        rows, touched = merge_arrivals(fact, track.where(F.col("dt") == day), day, lambda x: facts.fact_running(x, dim))
        rows = rows.where(F.col("dt").isin(touched))
        loads = (rows.groupBy("vin", F.col("dt").alias("stat_date"))
                 .agg(F.max("load_dt").alias("last_load_dt")))
        daily = summaries.vehicle_running_1d(rows.drop("load_dt"), no_cells, dim)
        summary.publish(daily.join(loads, ["vin", "stat_date"], "left").withColumn("dt", F.col("stat_date")), replaced=touched)
    return summary.read()


def late_data_restatement(spark: SparkSession, track: DataFrame, dim: DataFrame,
                          work: str) -> DataFrame:
    return restate_arrivals(spark, track, dim, work).select(
        "vin", "stat_date", "valid_record_cnt", "total_mileage", "last_load_dt")


# --------------------------------------------------------- report export

def export_daily_report(report: DataFrame, text_path: str, jdbc_url: str,
                        table: str = "ads_safe_daily_report", *,
                        driver: str | None = None) -> None:
    """Write the report as tab-separated text and sync it to a database table."""
    sinks.export_text(report.coalesce(1), text_path)
    sinks.export_jdbc(report, jdbc_url, table, driver=driver)


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def embedded_database_url(work: str, name: str) -> str:
    """An in-process Derby database (no server, no port) for local runs.

    Its files go under ``work`` when that is a local folder; otherwise the
    database lives in the memory of this JVM.  A cluster deployment passes the
    URL of its reporting database instead.
    """
    local = work[len("file:"):] if work.startswith("file:") else work
    if "://" in local:
        return f"jdbc:derby:memory:{name}-{abs(hash(work))};create=true"
    return f"jdbc:derby:{local}/{name};create=true"


# ----------------------------------------------------------- battery packs

CHEMISTRIES = ("LFP", "NCM", "NCA", "LTO", "LMO")


def dim_battery_pack(packs: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Battery packs by snapshot day, with supplier name, chemistry and production date.

    A supplier's name is its newest known one.  The chemistry is the one that
    the cell model names; a model that names none or several has none.  A batch
    that does not begin with a real date has no production date.
    """
    names = (suppliers.where("supplier_name is not null").groupBy("supplier_id")
             .agg(F.max_by("supplier_name", "dt").alias("supplier_name")))
    model = F.upper("cell_model")
    named = F.filter(F.array(*(F.when(model.contains(c), c) for c in CHEMISTRIES)),
                     lambda c: c.isNotNull())
    made = F.try_to_timestamp(F.substring("production_batch", 1, 8), F.lit("yyyyMMdd"))
    return packs.dropDuplicates(["dt", "pack_code", "vin"]).join(names, "supplier_id", "left").select(
        "dt", "pack_code", "vin", "supplier_id", "supplier_name", "cell_model",
        F.when(F.size(named) == 1, named[0]).alias("chemistry"), "cell_count", "group_count",
        "rated_voltage", F.to_date(made).alias("production_date"))


# ------------------------------------------------------- terminal status

def terminal_connections(events: DataFrame) -> DataFrame:
    """``vin``, ``start`` and ``end`` of each connection that a logout ends.

    It began its duration before the logout or, without one, at the login just
    before.  Where two overlap, the time counts once.
    """
    edges = (events.where("event_type in ('LOGIN', 'LOGOUT') and vin is not null and event_time is not null")
             .select("vin", "event_time", "event_type", "duration").distinct())
    edges = with_neighbour(edges, ["vin"], ["event_time", "event_type"], ["event_time", "event_type"], time_split(F.col("event_time")))
    login = F.when(F.col("prev_event_type") == "LOGIN", F.col("prev_event_time"))
    known = F.col("event_time") - F.make_dt_interval(secs=F.col("duration"))
    spans = (edges.withColumn("start", F.when(F.col("duration") > 0, known).otherwise(login))
             .where("event_type = 'LOGOUT' and start is not null")
             .select("vin", "start", F.col("event_time").alias("end")))
    spans = max_before(spans, ["vin"], ["start", "end"], "end", time_split(F.col("start")), "covered")
    return spans.select("vin", F.greatest("start", "covered").alias("start"), "end").where("start < end")


def terminal_online_rate(events: DataFrame) -> DataFrame:
    """Per vehicle-day terminal logins, logouts, errors, online minutes and share of the day.

    A connection over midnight counts on each day for the time it has there.
    """
    day = F.explode(F.sequence(F.to_date("start"), F.to_date("end")))
    begin = F.greatest("start", F.col("day").cast("timestamp"))
    until = F.least("end", F.date_add("day", 1).cast("timestamp"))
    online = (terminal_connections(events).withColumn("day", day)
              .groupBy("vin", F.date_format("day", "yyyy-MM-dd").alias("stat_date"))
              .agg((F.sum(F.unix_micros(until) - F.unix_micros(begin)) / 60000000).alias("online_minutes")))
    # Re-sent copies of an event count once; the first step of the count is within tasks.
    ev = (events.where("vin is not null and event_time is not null").drop("dt").distinct()
          .groupBy("vin", F.date_format("event_time", "yyyy-MM-dd").alias("stat_date")))
    counts = ev.agg(*(F.count_if(F.col("event_type") == kind).alias(f"{kind.lower()}_cnt")
                      for kind in ("LOGIN", "LOGOUT", "ERROR")))
    zero = lambda c, z: F.coalesce(F.col(c), F.lit(z)).alias(c)
    return (counts.join(online, ["vin", "stat_date"], "full")
            .select("vin", "stat_date", zero("login_cnt", 0), zero("logout_cnt", 0), zero("error_cnt", 0),
                    zero("online_minutes", 0.0))
            .withColumn("online_rate", F.col("online_minutes") / 14.4))


# ------------------------------------------------------------ maintenance

def maintenance_summary(feed: DataFrame) -> DataFrame:
    """Repair orders per vehicle and month of their start: hours, cost and parts.

    Only the newest envelope of an order counts, so repeated or late ones change
    nothing.
    """
    versions = facts.ticket_versions(feed, "maintenance_order", changes.MAINTENANCE_DDL)
    newest = (versions.groupBy("_key").agg(F.max(F.struct("ts", changes.change_rank(F.col("type")).alias("rank"), "data")).alias("e"))
              .select(F.from_json("e.data", changes.MAINTENANCE_DDL).alias("p")).select("p.*")
              .where("order_id is not null and vin is not null and repair_start_time is not null"))
    parts = F.filter(F.transform(F.split("repair_parts_list", ";"), lambda x: F.trim(x)), lambda x: x != "")
    hours = (F.col("repair_end_time") - F.col("repair_start_time")) / 3600
    month = F.date_format(F.timestamp_seconds("repair_start_time"), "yyyy-MM").alias("month")
    return (newest.withColumn("names", F.coalesce(parts, F.array().cast("array<string>"))).groupBy("vin", month).agg(
        F.count("*").alias("order_cnt"), F.count_if(F.col("repair_end_time").isNull()).alias("open_cnt"),
        F.coalesce(F.sum(hours), F.lit(0.0)).alias("repair_hours"), F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_cost"),
        F.sum(F.size("names")).cast("bigint").alias("part_cnt"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("parts")))


# ------------------------------------------------------------- one day

def days_to_load(table: PublishedTable, rows: DataFrame, day: str) -> list[str]:
    """Arrival days up to ``day`` that ``table`` lacks, and ``day`` itself."""
    arrived = {r["dt"] for r in rows.where(F.col("dt") <= day).select("dt").distinct().collect()}
    return sorted(arrived - set(table.notes.get("loaded", [])) | {day})


def loaded_with(table: PublishedTable, days: list[str]) -> dict[str, list[str]]:
    return {"loaded": sorted({*table.notes.get("loaded", []), *days})}


def advance_latest(table: PublishedTable, versions: DataFrame, day: str,
                   key: str, order: list[Column]) -> DataFrame:
    """Bring a table of the newest row per key up to load day ``day``.

    ``versions`` are all versions with their load day ``dt``; ``table`` is
    partitioned by ``first_dt``.  The first load reduces every version up to
    ``day`` to its newest row, each key placed in the partition of the day it
    was first seen.  After that, only versions of days not yet loaded are read
    and folded in, rewriting just the partitions they touch.
    """
    days = days_to_load(table, versions, day)
    due = versions.where(F.col("dt").isin(days))
    kept = table.read()
    if kept is None:
        firsts = due.groupBy(F.col(key).alias("_first_key")).agg(
            F.min("dt").alias("first_dt"))
        newest = merge_latest(due, key, order)
        touched = (newest.join(firsts, F.col(key).eqNullSafe(F.col("_first_key")))
                   .drop("_first_key"))
    else:
        touched = fold_day_into_latest(kept, due, key, order, day)
    return table.publish(touched, replaced=[], notes=loaded_with(table, days))


def advance_fact(fact: PublishedTable, state: PublishedTable, versions: DataFrame, day: str, key: str, order: list[Column],
                 event_time: Column, shape: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[str | None]]:
    """Bring an accumulating fact up to load day ``day``.

    ``fact`` has one row per key, partitioned by the day of its ``event_time``,
    which a later version may change.  ``state`` keeps the newest raw version of
    each key.  It tells where a key's row was and where it belongs now; only
    these event days are made anew from it.  Returns the fact and those days.
    """
    event_day = F.date_format(event_time, "yyyy-MM-dd")
    due = versions.where(F.col("dt").isin(days_to_load(state, versions, day))).select(F.col(key).alias("_due")).distinct()
    before = state.read()
    now = advance_latest(state, versions, day, key, order)
    if before is None or fact.read() is None:
        return fact.publish(shape(now)), [r[0] for r in now.select(event_day).distinct().collect()]
    spots = before.select(key, event_day.alias("spot")).unionByName(now.select(key, event_day.alias("spot")))
    touched = [r[0] for r in spots.join(due, F.col(key).eqNullSafe(F.col("_due")), "left_semi").select("spot").distinct().collect()]
    here = F.coalesce(event_day, F.lit("")).isin([spot or "" for spot in touched])
    return fact.publish(shape(now.where(here)), replaced=touched), touched


def merge_arrivals(table: PublishedTable, rows: DataFrame, day: str,
                   build: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[str]]:
    """Add the rows that arrived up to load day ``day`` to a fact.

    ``build`` makes the fact's rows from arrivals and keeps their arrival day
    ``load_dt``.  Days loaded before are left alone, in whatever order they
    came, but for ``day`` itself, whose rows are replaced.  Event days that are
    touched keep their rows from other loads.  Returns the fact and those days.
    """
    days = days_to_load(table, rows, day)
    staged = f"{table.path}/arrivals/{uuid.uuid4().hex}"
    new = build(rows.where(F.col("dt").isin(days)).withColumn("load_dt", F.col("dt")))
    new.write.parquet(staged)
    new = table.spark.read.schema(new.schema).parquet(staged)
    old = table.read()
    pool, touched = new, new.select("dt")
    if old is not None:
        if day in table.notes["loaded"]:
            touched = touched.unionByName(old.where(F.col("load_dt") == day).select("dt"))
        pool = old.where(~F.col("load_dt").isin(days)).join(touched.distinct(), "dt", "left_semi").unionByName(new)
    event_days = sorted(r["dt"] for r in touched.distinct().collect())
    return table.publish(pool, replaced=event_days, notes=loaded_with(table, days)), event_days


def run_day(spark: SparkSession, root: str, day: str, work: str,
            state: str | None = None, database: str | None = None,
            driver: str | None = None) -> DataFrame:
    """Run one business day end to end and return a row count per step.

    Dimensions are rebuilt from the snapshots; the day's arrivals are merged
    into the facts; the summaries, the report and its export follow.  Every
    table is published under ``work`` in one step, so later steps read
    storage, not a growing plan, and a run that stops halfway leaves each table
    as it was before or after its step.  Running the day again completes it.

    ``state`` keeps the newest raw version of every charging session and
    ticket between days (default: under ``work``).  Run day after day with
    the same ``state``, a day reads only its own session and ticket changes;
    the first run loads every change up to ``day``.  Run with the same ``work``,
    late rows join the event days they belong to, and every summary from the
    first touched day on is made anew.  Days may be run in any order.  The report
    is written as text and, if the URL of a ``database`` is given, to a table there.
    """
    t = Tables(spark, root)
    state = state or f"{work}/state"
    log = []

    def save(name: str, df: DataFrame) -> DataFrame:
        out = PublishedTable(spark, f"{work}/{name}").publish(df)
        log.append((name, out.count()))
        return out

    first_days = []

    def merge(name: str, rows: DataFrame, build: Callable[[DataFrame], DataFrame], buckets: int = 0) -> DataFrame:
        fact, touched = merge_arrivals(PublishedTable(spark, f"{work}/{name}", ["dt"], buckets=buckets), rows, day, build)
        first_days.extend(touched[:1])
        log.append((name, fact.count()))
        return fact.drop("load_dt")

    dim = save("dim_vehicle", vehicle_dimension(t))
    track = t.vehicle_track
    running = merge("fact_running", track, lambda x: facts.fact_running(x, dim), buckets=32)
    cells = merge("fact_battery_cell", track, lambda x: facts.fact_battery_cell(x, dim), buckets=16)
    extremes = merge("fact_battery_extreme", track, lambda x: facts.fact_battery_extreme(x, dim))
    alarms = merge("fact_alarm", track, lambda x: facts.fact_alarm(x, dim, t.fault_codes))
    behavior = merge("fact_behavior", t.risk_events, lambda x: facts.fact_behavior(x, dim))
    monitor = merge("fact_charge_monitor", track, lambda x: facts.fact_charge_monitor(x, dim))
    since = min(first_days, default=day)
    fresh = lambda fact: fact.where(F.col("dt") >= since)

    def save_days(name: str, df: DataFrame) -> DataFrame:
        """Replace the days from ``since`` on and return the whole summary."""
        out = df.where(F.col("stat_date") >= since).withColumn("dt", F.col("stat_date"))
        whole = PublishedTable(spark, f"{work}/{name}", ["dt"]).publish(out, replaced=[]).drop("dt")
        log.append((name, whole.count()))
        return whole

    def accumulate(name: str, versions: DataFrame, key: str, order: list[Column], event_time: Column,
                   shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
        fact, _ = advance_fact(PublishedTable(spark, f"{work}/{name}", ["dt"]), PublishedTable(spark, f"{state}/{name}_versions", ["first_dt"]),
                               versions, day, key, order, event_time, shape)
        log.append((name, fact.count()))
        return fact

    sessions = accumulate("fact_charge_session", t.charge_sessions, "session_id", facts.session_version_order(),
                          F.col("plug_in_time"), lambda x: facts.shape_sessions(x.drop("first_dt"), dim))
    opened = lambda field: F.timestamp_seconds(F.get_json_object("data", f"$.{field}").cast("bigint"))
    workorders = accumulate("fact_workorder", facts.ticket_versions(t.biz_changes, "alarm_workorder", changes.WORKORDER_DDL), "_key",
                            changes.latest_change_order(), opened("create_time"), lambda x: facts.fact_workorder(x, dim))
    complaints = accumulate("fact_complaint", facts.ticket_versions(t.biz_changes, "safety_complaint", changes.COMPLAINT_DDL), "_key",
                            changes.latest_change_order(), opened("submit_time"), lambda x: facts.fact_complaint(x, dim))
    samples = save("charge_samples_of_sessions", facts.label_samples(monitor, sessions))
    links = save("link_session_samples", facts.session_totals(samples, sessions))
    save("charge_sessions_with_peaks", facts.with_peaks(sessions, links))
    r1 = save_days("vehicle_running_1d", summaries.vehicle_running_1d(fresh(running), fresh(cells), dim))
    b1 = save_days("vehicle_behavior_1d", summaries.vehicle_behavior_1d(fresh(behavior), r1))
    h1 = save_days("battery_health_1d", summaries.battery_health_1d(fresh(cells), fresh(extremes), dim))
    a1 = save_days("battery_abnormal_1d", summaries.battery_abnormal_1d(fresh(cells), fresh(extremes), fresh(alarms)))
    c1 = save("vehicle_charging_1d", summaries.vehicle_charging_1d(sessions, links))
    v1 = save_days("vehicle_alarm_1d", summaries.vehicle_alarm_1d(fresh(alarms), workorders, dim))
    resp = save("alarm_response_1d", summaries.alarm_response_1d(spark, workorders,
                                                                 start=day, end=day))
    comp = save("complaint_1d", summaries.complaint_1d(spark, complaints, start=day, end=day))
    report = save("daily_safety_report", summaries.daily_safety_report(
        r1, b1, h1, a1, c1, v1, resp, comp, start=day, end=day))
    sinks.export_text(report.coalesce(1), f"{work}/report_text")
    if database:
        sinks.export_jdbc(report, database, "ads_safe_daily_report", driver=driver)
    log.append(("export", report.count()))
    return spark.createDataFrame(log, "step string, row_cnt bigint")


# ------------------------------------------------- (spark, root) entry points

def run_late_data_restatement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_data_restatement(spark, t.vehicle_track, vehicle_dimension(t),
                                 new_work_dir(spark, "restatement"))


def run_daily_batch_run(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    day = t.vehicle_master.agg(F.max("dt")).first()[0]
    work = new_work_dir(spark, "day-run")
    return run_day(spark, root, day, work, database=embedded_database_url(work, "reportdb"), driver=DERBY_DRIVER)


def run_export_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Export the report as text and to an in-process database, then read the
    database table back."""
    work = new_work_dir(spark, "export")
    summaries.run_daily_safety_report(spark, root).write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    url = embedded_database_url(work, "reportdb")
    export_daily_report(report, f"{work}/report_text", url, driver=DERBY_DRIVER)
    return (spark.read.format("jdbc").option("url", url).option("driver", DERBY_DRIVER)
            .option("dbtable", "ads_safe_daily_report").load())


def run_dim_battery_pack(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dim_battery_pack(t.battery_pack, t.supplier_info)


def run_terminal_online_rate(spark: SparkSession, root: str) -> DataFrame:
    return terminal_online_rate(Tables(spark, root).vehicle_sys)


def run_maintenance_summary(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_summary(Tables(spark, root).biz_changes)
