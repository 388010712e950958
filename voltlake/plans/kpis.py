"""Fleet indicators over months, quarters, weeks and rolling periods, and the
window-operator reports built on the facts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import config
from voltlake.functions.keys import month_text
from voltlake.operators import sequences
from voltlake.operators.ordered import rank_desc
from voltlake.operators.temporal import join_point_in_time
from voltlake.plans.dimensions import dim_user_history
from voltlake.plans.summaries import SummaryInputs, _count_if, _pct
from voltlake.session import stored


def _month_of(c: str) -> Column:
    return month_text(F.to_date(F.col(c)))


def _months_between(first: str, last: str) -> list[str]:
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def valid_by_month(dim: DataFrame, months: list[str], latest_snapshot: str) -> DataFrame:
    """Versions of a dimension with each ``month`` on whose reference day they are valid.

    The reference day is the month's last day, or the latest snapshot day if
    that is earlier.  The month list is a calendar range (bounded by the span
    of the data, not its volume); each version is matched to the reference
    days inside its validity interval with an array filter, so no join or
    broadcast of the dimension is needed.
    """
    refs = []
    for m in months:
        y, mo = int(m[:4]), int(m[5:7])
        nxt = _dt.date(y + (mo == 12), mo % 12 + 1, 1)
        ref = min(nxt - _dt.timedelta(days=1), _dt.date.fromisoformat(latest_snapshot))
        refs.append(F.struct(F.lit(m).alias("month"), F.lit(ref).alias("ref")))
    if not refs:
        return dim.withColumn("month", F.lit("")).limit(0)
    hits = F.filter(F.array(*refs), lambda r: (r["ref"] >= F.col("start_date"))
                    & (r["ref"] <= F.col("end_date")))
    return dim.select("*", F.explode(hits).alias("_r")).withColumn("month", F.col("_r.month")).drop("_r")


def fleet_size_by_month(dim: DataFrame, months: list[str], latest_snapshot: str) -> DataFrame:
    return (valid_by_month(dim, months, latest_snapshot).groupBy("month")
            .agg(F.countDistinct("vin").alias("fleet_size")))


def _data_months(running_1d: DataFrame) -> list[str]:
    row = running_1d.agg(F.min("stat_date"), F.max("stat_date")).first()
    if row[0] is None:
        return []
    return _months_between(row[0][:7], row[1][:7])


def fleet_kpis(x: SummaryInputs) -> DataFrame:
    """Monthly fleet indicators over the facts and daily summaries."""
    r1 = x.running_1d()
    months = _data_months(r1)
    latest = x.t.vehicle_master.agg(F.max("dt")).first()[0]
    fleet = fleet_size_by_month(x.dim, months, latest)
    base = r1.groupBy(F.substring("stat_date", 1, 7).alias("month")).agg(
        F.sum("total_mileage").alias("total_mileage"))
    active = (x.reports().where(F.col("vehicle_status") == 1)
              .groupBy(F.substring("dt", 1, 7).alias("month"))
              .agg(F.countDistinct("vin").alias("active_vehicle_cnt")))
    events = (x.behavior().groupBy(F.substring("dt", 1, 7).alias("month"))
              .agg(F.count(F.lit(1)).alias("_events")))
    st = F.col("session_status")
    sess = (x.sessions().groupBy(_month_of("plug_in_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("session_cnt"),
                 F.countDistinct("vin").alias("_charging_vins"),
                 _count_if(st.isin("COMPLETED", "PAID")).alias("_ok")))
    cells = (x.battery_reports().groupBy(F.substring("dt", 1, 7).alias("month"))
             .agg(_count_if(F.col("max_temp") > config.CELL_TEMP_MAX).alias("_hot"),
                  F.count(F.lit(1)).alias("_cells")))
    alarms = (x.alarms().groupBy(F.substring("dt", 1, 7).alias("month"))
              .agg(F.countDistinct("vin").alias("_alarm_vins")))
    compl = (x.complaints().groupBy(_month_of("submit_time").alias("month"))
             .agg(F.count(F.lit(1)).alias("_complaints")))
    j = base
    for other in (fleet, active, events, sess, cells, alarms, compl):
        j = j.join(other, "month", "left")
    fs = F.col("fleet_size")
    miles = F.col("total_mileage")
    act = F.coalesce(F.col("active_vehicle_cnt"), F.lit(0))
    n_sess = F.coalesce(F.col("session_cnt"), F.lit(0))
    return j.select(
        "month", F.coalesce(fs, F.lit(0)).alias("fleet_size"), act.alias("active_vehicle_cnt"),
        "total_mileage",
        F.when(act != 0, miles / act).alias("km_per_active_vehicle"),
        F.when(miles != 0, F.coalesce(F.col("_events"), F.lit(0)) / miles * 10000)
        .alias("risk_events_per_10k_km"),
        n_sess.alias("session_cnt"),
        F.when(F.col("_charging_vins") > 0, n_sess / F.col("_charging_vins"))
        .alias("sessions_per_charging_vehicle"),
        _pct(F.col("_ok"), n_sess).alias("charge_success_rate"),
        _pct(F.col("_hot"), F.col("_cells")).alias("over_temp_time_share"),
        _pct(F.coalesce(F.col("_alarm_vins"), F.lit(0)), fs).alias("alarm_vehicle_rate"),
        F.when(fs != 0, F.coalesce(F.col("_complaints"), F.lit(0)) / fs * 1000)
        .alias("complaints_per_1000_vehicles"))


def accident_rates(x: SummaryInputs) -> DataFrame:
    """Monthly accidents by severity (and in all), per fleet size and distance."""
    acc = x.accidents().where(F.col("accident_time").isNotNull()).withColumn(
        "month", _month_of("accident_time"))
    by_level = acc.groupBy("month", "accident_level").agg(F.count(F.lit(1)).alias("accident_cnt"))
    total = acc.groupBy("month").agg(F.count(F.lit(1)).alias("accident_cnt")).select(
        "month", F.lit("ALL").alias("accident_level"), "accident_cnt")
    counts = by_level.unionByName(total)
    r1 = x.running_1d()
    acc_months = [r[0] for r in acc.select("month").distinct().collect()]
    latest = x.t.vehicle_master.agg(F.max("dt")).first()[0]
    fleet = fleet_size_by_month(x.dim, sorted(acc_months), latest)
    miles = r1.groupBy(F.substring("stat_date", 1, 7).alias("month")).agg(
        F.sum("total_mileage").alias("_miles"))
    j = counts.join(fleet, "month", "left").join(miles, "month", "left")
    return j.select(
        "month", "accident_level", "accident_cnt",
        F.when(F.col("fleet_size") != 0, F.col("accident_cnt") / F.col("fleet_size") * 10000)
        .alias("per_10k_vehicles"),
        F.when(F.col("_miles") != 0, F.col("accident_cnt") / F.col("_miles") * 1000000)
        .alias("per_million_km"))


def soh_trend(cells: DataFrame) -> DataFrame:
    """Per vehicle-month mean SOH and its change from the previous month."""
    m = (cells.where(F.col("soh").isNotNull())
         .groupBy("vin", F.substring("dt", 1, 7).alias("month"))
         .agg(F.avg("soh").alias("avg_soh")))
    prev = m.select("vin", month_text(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1))
                    .alias("month"), F.col("avg_soh").alias("prev_month_avg_soh"))
    j = m.join(prev, ["vin", "month"], "left")
    p = F.col("prev_month_avg_soh")
    return j.select("vin", "month", "avg_soh", "prev_month_avg_soh",
                    F.when(p != 0, (F.col("avg_soh") - p) / p).alias("soh_change_rate"))


def soh_distribution(cells: DataFrame, dim: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate SOH percentiles per vehicle model and month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a model with most of the fleet never gathers its samples
    in one place; ``accuracy`` 10000 bounds the rank error at 1/10000.
    """
    models = dim.select("vehicle_sk", "model_id")
    c = (cells.where(F.col("soh").isNotNull()).select("vehicle_sk", "dt", "soh")
         .join(models, "vehicle_sk", "left"))
    q = F.percentile_approx("soh", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    g = c.groupBy("model_id", F.substring("dt", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("sample_cnt"), q.alias("q"))
    return g.select("model_id", "month", "sample_cnt",
                    *[F.col("q")[i].alias(n) for i, n in
                      enumerate(("p10", "p25", "p50", "p75", "p90"))])


def vehicle_safety_wide_1d(x: SummaryInputs) -> DataFrame:
    """One wide row per vehicle-day from the driving, battery and alarm summaries."""
    keys = ["vin", "stat_date"]
    r = x.running_1d().select(*keys, "total_mileage", "driving_duration_min")
    b = x.behavior_1d().select(*keys, "total_risk_event_cnt", "driving_score")
    h = x.health_1d().select(*keys, "avg_soh", "max_temp_value", "voltage_abnormal_cnt")
    a = x.alarm_1d().select(*keys, "total_alarm_cnt")
    acc = (x.accidents().where(F.col("vin").isNotNull() & F.col("dt").isNotNull())
           .groupBy("vin", F.col("dt").alias("stat_date"))
           .agg(F.count(F.lit(1)).alias("accident_cnt")))
    j = r
    for other in (b, acc, h, a):
        j = j.join(other, keys, "full_outer")
    return j.select(
        *keys, "total_mileage", "driving_duration_min",
        F.coalesce("total_risk_event_cnt", F.lit(0)).alias("total_risk_event_cnt"),
        "driving_score", F.coalesce("accident_cnt", F.lit(0)).alias("accident_cnt"),
        "avg_soh", "max_temp_value", "voltage_abnormal_cnt",
        F.coalesce("total_alarm_cnt", F.lit(0)).alias("total_alarm_cnt"))


def charging_monthly(sessions: DataFrame, links: DataFrame) -> DataFrame:
    """Sessions, abnormal rate, duration, energy and peak temperature per
    vehicle-month and per station-month."""
    s = (sessions.join(links.select("session_id", "max_probe_temp"), "session_id", "left")
         .withColumn("month", _month_of("plug_in_time")))

    def by(kind: str, col: str) -> DataFrame:
        g = s.groupBy(F.col(col).alias("group_id"), "month").agg(
            F.count(F.lit(1)).alias("session_cnt"),
            F.sum("is_abnormal_stop").cast("bigint").alias("abnormal_cnt"),
            F.avg("charge_min").alias("avg_charge_min"),
            F.sum("energy_kwh").alias("total_energy_kwh"),
            F.max("max_probe_temp").alias("max_temp"))
        return g.select(F.lit(kind).alias("group_type"), "group_id", "month", "session_cnt",
                        "abnormal_cnt",
                        _pct(F.col("abnormal_cnt"), F.col("session_cnt")).alias("abnormal_rate"),
                        "avg_charge_min", "total_energy_kwh", "max_temp")

    return by("vin", "vin").unionByName(by("station", "station_id"))


def complaint_monthly(complaints: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly complaints by vehicle model, province and type."""
    models = dim.select("vehicle_sk", "model_name")
    c = (complaints.where(F.col("submit_time").isNotNull())
         .join(models, "vehicle_sk", "left")
         .withColumn("month", _month_of("submit_time")))
    month_end = F.to_timestamp(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1))
    closed = F.col("close_time").isNotNull() & (F.col("close_time") < month_end)
    fast = (F.unix_micros(F.col("accept_time")) - F.unix_micros(F.col("submit_time"))
            <= 48 * 3600 * 1000000)

    def by(kind: str, col: str) -> DataFrame:
        g = c.groupBy(F.coalesce(F.col(col), F.lit("Unknown")).alias("group_value"), "month").agg(
            F.count(F.lit(1)).alias("new_cnt"),
            _count_if(~closed).alias("unresolved_cnt"),
            F.avg(F.when(closed, F.col("handle_duration_day"))).alias("avg_handle_day"),
            _count_if(F.col("accept_time").isNotNull() & fast).alias("_fast"))
        return g.select(F.lit(kind).alias("group_type"), "group_value", "month", "new_cnt",
                        "unresolved_cnt", "avg_handle_day",
                        _pct(F.col("_fast"), F.col("new_cnt")).alias("handled_48h_share"))

    return (by("model", "model_name").unionByName(by("province", "province"))
            .unionByName(by("type", "complaint_type")))


def team_response_quarterly(workorders: DataFrame) -> DataFrame:
    """Per rescue team and quarter: volume, response, timeouts and rescue arrival."""
    w = workorders.where(F.col("create_time").isNotNull())
    quarter = F.concat(F.year("create_time").cast("string"), F.lit("-Q"),
                       F.quarter("create_time").cast("string"))
    arrive_min = (F.unix_micros(F.col("rescue_arrive_time"))
                  - F.unix_micros(F.col("create_time"))) / 60000000
    g = w.groupBy(F.coalesce("rescue_team_id", F.lit("Unknown")).alias("team_id"),
                  quarter.alias("quarter")).agg(
        F.count(F.lit(1)).alias("workorder_cnt"),
        F.avg("response_lag_sec").alias("avg_response_lag_sec"),
        _count_if(F.col("response_lag_sec") > config.ALARM_RESPONSE_SLA_SEC).alias("timeout_cnt"),
        F.avg(arrive_min).alias("avg_rescue_arrival_min"),
        _count_if(arrive_min > 30).alias("_late"),
        F.count(arrive_min).alias("_arrivals"))
    return g.select("team_id", "quarter", "workorder_cnt", "avg_response_lag_sec",
                    "timeout_cnt", "avg_rescue_arrival_min",
                    _pct(F.col("_late"), F.col("_arrivals")).alias("rescue_over_30min_share"))


def period_rollup(running_1d: DataFrame) -> DataFrame:
    """Per vehicle totals by week, month, quarter, the last 7 days and to date."""
    last = running_1d.agg(F.max("stat_date")).first()[0]
    d = running_1d.withColumn("_d", F.to_date("stat_date"))
    sums = [F.sum("total_mileage").alias("total_mileage"),
            F.sum("driving_duration_min").cast("bigint").alias("driving_duration_min"),
            F.sum("energy_consumption_kwh").alias("energy_kwh"),
            F.countDistinct("_d").alias("active_days")]
    cols = ["vin", "period_type", "period_start", "total_mileage", "driving_duration_min",
            "energy_kwh", "active_days"]
    parts = []
    for kind, unit in (("week", "week"), ("month", "month"), ("quarter", "quarter")):
        start = F.date_format(F.date_trunc(unit, F.col("_d")), "yyyy-MM-dd")
        parts.append(d.groupBy("vin", start.alias("period_start")).agg(*sums)
                     .withColumn("period_type", F.lit(kind)).select(*cols))
    if last is not None:
        e = F.to_date(F.lit(last))
        recent = d.where((F.col("_d") >= F.date_sub(e, 6)) & (F.col("_d") <= e))
        parts.append(recent.groupBy("vin").agg(*sums)
                     .withColumn("period_start", F.date_format(F.date_sub(e, 6), "yyyy-MM-dd"))
                     .withColumn("period_type", F.lit("last_7d")).select(*cols))
        to_date = d.where(F.col("_d") <= e)
        parts.append(to_date.groupBy("vin").agg(*sums, F.min("stat_date").alias("period_start"))
                     .withColumn("period_type", F.lit("to_date")).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_period_totals(running_1d: DataFrame) -> DataFrame:
    """Totals by province, city and vehicle model over weeks, months, quarters, the last 7 days and to date.

    Each vehicle-day is listed once for each of its groups and periods and added
    up per vehicle first, so that vehicles are counted without gathering a group.
    """
    day, last = F.to_date("stat_date"), running_1d.agg(F.max("stat_date")).first()[0]
    recent = F.date_sub(F.to_date(F.lit(last)), 6)
    known = lambda c: F.when(F.col(c) != "-1", F.col(c)).otherwise("Unknown")
    groups = F.array(*(F.struct(F.lit(kind).alias("group_type"), known(c).alias("group_value"))
                       for kind, c in (("province", "province_code"), ("city", "city_code"), ("model", "model_name"))))
    start = {unit: F.trunc(day, unit) for unit in ("week", "month", "quarter")} | {
        "last_7d": F.when(day >= recent, recent), "to_date": F.to_date(F.lit("0001-01-01"))}
    periods = F.filter(F.array(*(F.struct(F.lit(kind).alias("period_type"), s.alias("start")) for kind, s in start.items())),
                       lambda p: p["start"].isNotNull())
    by = ["group_type", "group_value", "period_type", "start"]
    sums = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("total_mileage", "driving_duration_min", "energy_consumption_kwh")]
    first = F.min("stat_date").alias("stat_date")
    each = (running_1d.select("*", F.inline(groups)).select("*", F.inline(periods))
            .groupBy(*by, "vin").agg(*sums, first))
    return each.groupBy(*by).agg(F.count("*").alias("vehicle_cnt"), *sums, first).select(
        *by[:3], F.when(F.col("period_type") == "to_date", F.col("stat_date")).otherwise(F.date_format("start", "yyyy-MM-dd")).alias("period_start"),
        "vehicle_cnt", "total_mileage", F.col("driving_duration_min").cast("bigint").alias("driving_duration_min"),
        F.col("energy_consumption_kwh").alias("energy_kwh"))


def user_group_safety(behavior: DataFrame, complaints: DataFrame, users: DataFrame, latest_snapshot: str) -> DataFrame:
    """Monthly risky driving, warnings and complaints per 100 users, by gender and age band.

    Events are counted per user and day before they meet the user's version of
    that day.
    """
    warning = F.col("risk_type").isin("FATIGUE", "UNBUCKLED")
    events = behavior.distinct().groupBy("user_id", "dt").agg(F.count("*").alias("risk_event_cnt"), F.count_if(warning).alias("warning_cnt"))
    cases = complaints.groupBy("user_id", "dt").agg(F.count("*").alias("complaint_cnt"))
    both = events.unionByName(cases, allowMissingColumns=True).where("dt is not null").withColumn("day", F.to_date("dt"))
    group = ["month", "gender", "age_group"]
    placed = join_point_in_time(both, users, "user_id", "day", sk="user_sk", carry=["gender", "age_group"])
    counts = stored(placed.groupBy(F.substring("dt", 1, 7).alias("month"), F.coalesce("gender", F.lit("未知")).alias("gender"),
                                   F.coalesce("age_group", F.lit("Unknown")).alias("age_group"))
                    .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("risk_event_cnt", "warning_cnt", "complaint_cnt"))), "user-groups")
    months = sorted(r["month"] for r in counts.select("month").distinct().collect())
    size = valid_by_month(users, months, latest_snapshot).groupBy(*group).agg(F.countDistinct("user_id").alias("user_cnt"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    rate = lambda c: F.when(F.col("user_cnt") > 0, F.col(c) / F.col("user_cnt") * 100).alias(c.replace("risk_event_cnt", "events").replace("complaint_cnt", "complaints") + "_per_100_users")
    return (size.join(counts, group, "full").select(*group, *map(none, ("user_cnt", "risk_event_cnt", "warning_cnt", "complaint_cnt")))
            .select("*", rate("risk_event_cnt"), rate("complaint_cnt")))


def battery_batch_quality(abnormal_1d: DataFrame, health_1d: DataFrame, packs: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Abnormal days, alarm days and state of health by battery supplier and production batch."""
    fitted = (packs.where("vin is not null").groupBy("vin", F.col("dt").alias("stat_date"))
              .agg(F.max(F.struct("pack_code", "supplier_id", "production_batch")).alias("pack")))
    days = (abnormal_1d.join(health_1d.select("vin", "stat_date", "avg_soh"), ["vin", "stat_date"], "left")
            .join(fitted, ["vin", "stat_date"]))
    abnormal = F.greatest("voltage_abnormal_cnt", "temp_abnormal_cnt", "thermal_risk_cnt", "consistency_risk_cnt") > 0
    batches = days.groupBy("pack.supplier_id", "pack.production_batch").agg(
        F.countDistinct("pack.pack_code").alias("pack_cnt"), F.count("*").alias("vehicle_day_cnt"), F.count_if(abnormal).alias("abnormal_day_cnt"),
        F.count_if(F.col("is_alarm_triggered") == 1).alias("alarm_day_cnt"), F.avg("avg_soh").alias("avg_soh"))
    names = suppliers.groupBy("supplier_id").agg(F.max(F.struct("dt", "supplier_name")).alias("s")).select("supplier_id", "s.supplier_name")
    return batches.join(names, "supplier_id", "left").select(
        "supplier_id", "production_batch", F.coalesce("supplier_name", F.lit("Unknown")).alias("supplier_name"), "pack_cnt", "vehicle_day_cnt",
        "abnormal_day_cnt", "alarm_day_cnt", (F.col("abnormal_day_cnt") / F.col("vehicle_day_cnt") * 100).alias("abnormal_day_rate"), "avg_soh")


def period_compare(running_1d: DataFrame) -> DataFrame:
    """Weekly mileage per vehicle with week-on-week and year-on-year change and rank."""
    wk = (running_1d.groupBy("vin", F.date_trunc("week", F.to_date("stat_date")).alias("_w"))
          # Exact sums: the rank below joins on them, whatever the order of adding.
          .agg(F.sum(F.col("total_mileage").cast("decimal(24,6)")).cast("double").alias("total_mileage"))
          .withColumn("_w", F.to_date("_w")))
    prev = wk.select("vin", F.date_add("_w", 7).alias("_w"),
                     F.col("total_mileage").alias("prev_week_mileage"))
    yoy = wk.select("vin", F.date_add("_w", 364).alias("_w"),
                    F.col("total_mileage").alias("_ly"))
    j = wk.join(prev, ["vin", "_w"], "left").join(yoy, ["vin", "_w"], "left")
    m = F.col("total_mileage")
    bucket = -F.signum(m) * F.floor(F.log2(F.abs(m) + 1) * 16)
    j = rank_desc(j, ["_w"], "total_mileage", "mileage_rank", bucket)
    p, ly = F.col("prev_week_mileage"), F.col("_ly")
    return j.select(
        "vin", F.date_format("_w", "yyyy-MM-dd").alias("week_start"), "total_mileage",
        "prev_week_mileage", F.when(p != 0, (m - p) / p).alias("wow_change_rate"),
        F.when(ly != 0, (m - ly) / ly).alias("yoy_change_rate"),
        F.col("mileage_rank").cast("int").alias("mileage_rank"))


# ----------------------------------------------------- window reports

def peak_station_concurrency(sessions: DataFrame) -> DataFrame:
    return sequences.peak_concurrency(sessions, "station_id", "plug_in_time", "pull_out_time")


def daily_closing_soc(running: DataFrame) -> DataFrame:
    """Each vin's state of charge at its latest report of each day."""
    r = running.where(F.col("soc").isNotNull())
    return (r.groupBy("vin", "dt")
            .agg(F.max(F.struct("collect_time", "soc")).alias("c"))
            .select("vin", F.to_date("dt").alias("day"), F.col("c.soc").alias("soc")))


def trimmed_mean_energy(sessions: DataFrame) -> DataFrame:
    return (sequences.trimmed_mean(sessions, "station_id", "energy_kwh")
            .withColumnRenamed("trimmed_mean", "trimmed_mean_kwh"))


# ------------------------------------------------- (spark, root) entry points

def _stored_running(x: SummaryInputs) -> SummaryInputs:
    """The daily summary is written once where a job reads it several times."""
    x.replace("running_1d", stored(x.running_1d(), "vehicle-days"))
    return x


def run_fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    return fleet_kpis(_stored_running(SummaryInputs(spark, root)))


def run_accident_rates(spark: SparkSession, root: str) -> DataFrame:
    return accident_rates(SummaryInputs(spark, root))


def run_soh_trend(spark: SparkSession, root: str) -> DataFrame:
    return soh_trend(SummaryInputs(spark, root).battery_reports())


def run_soh_distribution(spark: SparkSession, root: str) -> DataFrame:
    x = SummaryInputs(spark, root)
    return soh_distribution(x.cells(), x.dim)


def run_vehicle_safety_wide_1d(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_safety_wide_1d(SummaryInputs(spark, root))


def run_charging_monthly(spark: SparkSession, root: str) -> DataFrame:
    x = SummaryInputs(spark, root)
    return charging_monthly(x.sessions(), x.links())


def run_complaint_monthly(spark: SparkSession, root: str) -> DataFrame:
    x = SummaryInputs(spark, root)
    return complaint_monthly(x.complaints(), x.dim)


def run_team_response_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return team_response_quarterly(SummaryInputs(spark, root).workorders())


def run_period_rollup(spark: SparkSession, root: str) -> DataFrame:
    return period_rollup(_stored_running(SummaryInputs(spark, root)).running_1d())


def run_period_compare(spark: SparkSession, root: str) -> DataFrame:
    return period_compare(_stored_running(SummaryInputs(spark, root)).running_1d())


def run_group_period_totals(spark: SparkSession, root: str) -> DataFrame:
    return group_period_totals(_stored_running(SummaryInputs(spark, root)).running_1d())


def run_user_group_safety(spark: SparkSession, root: str) -> DataFrame:
    x = SummaryInputs(spark, root)
    latest = x.t.app_users.agg(F.max("dt")).first()[0]
    return user_group_safety(x.behavior(), x.complaints(), stored(dim_user_history(x.t.app_users), "users"), latest)


def run_battery_batch_quality(spark: SparkSession, root: str) -> DataFrame:
    x = SummaryInputs(spark, root)
    return battery_batch_quality(x.abnormal_1d(), x.health_1d(), x.t.battery_pack, x.t.supplier_info)


def run_peak_station_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return peak_station_concurrency(SummaryInputs(spark, root).sessions())


def run_longest_rising_streak(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_closing_soc(SummaryInputs(spark, root).reports())
    return sequences.longest_rising_streak(daily, "vin", "day", "soc")


def run_trimmed_mean_energy(spark: SparkSession, root: str) -> DataFrame:
    return trimmed_mean_energy(SummaryInputs(spark, root).sessions())


def run_longest_active_streak(spark: SparkSession, root: str) -> DataFrame:
    running = SummaryInputs(spark, root).reports()
    return sequences.longest_active_streak(
        running.select("vin", F.to_date("dt").alias("day")), "vin", "day")
