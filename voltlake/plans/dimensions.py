"""Dimension jobs: vehicles and users (type 2), packs, piles, faults, regions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import config
from voltlake.functions import labels
from voltlake.functions.keys import date_text, md5_key
from voltlake.operators.temporal import join_point_in_time, scd2_as_of, scd2_replay, scd2_step
from voltlake.session import new_work_dir
from voltlake.sources.published import PublishedTable
from voltlake.sources.tables import Tables

VEHICLE_COLUMNS = [
    "vehicle_sk", "vin", "plate_no", "model_id", "model_name", "series_name",
    "battery_type", "battery_capacity", "owner_id", "region_code", "vehicle_type",
    "start_date", "end_date",
]
USER_COLUMNS = [
    "user_sk", "user_id", "user_name_mask", "gender", "age", "age_group",
    "license_level", "register_city", "start_date", "end_date",
]


def first_snapshot_day(snapshot: DataFrame) -> _dt.date:
    """Earliest ``dt`` of a daily snapshot table (one scalar to the driver)."""
    value = snapshot.agg(F.min("dt")).first()[0]
    if value is None:
        raise ValueError("the snapshot table is empty")
    return _dt.date.fromisoformat(value)


def _sk(key: Column, start: Column) -> Column:
    return md5_key(key, date_text(start))


# ---------------------------------------------------------------- vehicles

def vehicle_today(master: DataFrame, models: DataFrame, owners: DataFrame,
                  day: str | None = None) -> DataFrame:
    """One denormalised row per (dt, vin): vehicle, model and current owner.

    The owner is the valid owner link (relation 1, valid 1) with the latest
    bind time, ties to the larger link id.  It is picked with a ``max_by``
    aggregate, so the owner table is pre-aggregated before the join.
    """
    if day is not None:
        master = master.where(F.col("dt") == day)
        owners = owners.where(F.col("dt") == day)
    m = (master.select("dt", "vin", "plate_no", "model_id", "region_code")
         .dropDuplicates(["dt", "vin"]))
    o = (owners.where((F.col("relation_type") == 1) & (F.col("is_valid") == 1))
         .groupBy("dt", "vin")
         .agg(F.max_by("user_id", F.struct("bind_time", "id")).alias("owner_id")))
    md = models.select("model_id", "model_name", "series_name", "battery_type",
                       "battery_capacity")
    return (m.join(o, ["dt", "vin"], "left")
            .join(md, "model_id", "left")
            .withColumn("vehicle_type", F.lit("Passenger Car"))
            .withColumn("snap_date", F.to_date("dt")))


def _vehicle_tracked(prefix: str = "") -> list[Column]:
    return [F.coalesce(F.col(f"{prefix}plate_no"), F.lit("")),
            F.coalesce(F.col(f"{prefix}owner_id"), F.lit(""))]


def dim_vehicle_initial(master: DataFrame, models: DataFrame, owners: DataFrame,
                        first_day: _dt.date) -> DataFrame:
    """First load: every vehicle of ``first_day``, valid 2020-01-01 to 9999-12-31."""
    today = vehicle_today(master, models, owners, first_day.isoformat())
    start = F.lit(config.VEHICLE_INITIAL_START)
    return (today.withColumn("start_date", start)
            .withColumn("end_date", F.lit(config.OPEN_END))
            .withColumn("vehicle_sk", _sk(F.col("vin"), start))
            .select(*VEHICLE_COLUMNS))


def dim_vehicle_daily(dim: DataFrame, master: DataFrame, models: DataFrame,
                      owners: DataFrame, day: _dt.date, *,
                      close_missing: bool = False) -> DataFrame:
    """One type-2 step for snapshot ``day``; plate and owner open versions."""
    today = vehicle_today(master, models, owners, day.isoformat())
    return scd2_step(dim, today, "vin", day, _vehicle_tracked, make_sk=_sk,
                     sk="vehicle_sk", columns=VEHICLE_COLUMNS,
                     close_missing=close_missing)


def dim_vehicle_history(master: DataFrame, models: DataFrame, owners: DataFrame,
                        first_day: _dt.date | None = None) -> DataFrame:
    """The whole version history: initial load, then every later snapshot day."""
    if first_day is None:
        first_day = first_snapshot_day(master)
    today = vehicle_today(master, models, owners)
    return scd2_replay(today, "vin", "snap_date", _vehicle_tracked(),
                       first_day=first_day, initial_start=config.VEHICLE_INITIAL_START,
                       make_sk=_sk, sk="vehicle_sk", columns=VEHICLE_COLUMNS)


def publish_vehicle_day(table: PublishedTable, tables: Tables, day: _dt.date) -> DataFrame:
    """Bring the published vehicle dimension up to snapshot ``day`` in one step.

    The first day loads every vehicle; later ones close and open versions.
    Readers see the dimension before the day or after it, and running the day
    again gives the same table.
    """
    sources = tables.vehicle_master, tables.vehicle_models, tables.owner_links
    dim = table.read()
    return table.publish(dim_vehicle_initial(*sources, day) if dim is None else dim_vehicle_daily(dim, *sources, day))


def vehicle_dimension(tables: Tables) -> DataFrame:
    """The vehicle dimension every fact is placed on."""
    return dim_vehicle_history(tables.vehicle_master, tables.vehicle_models,
                               tables.owner_links)


# --------------------------------------------------------------- SIM cards

def vehicle_sim_history(cards: DataFrame, terminal: DataFrame) -> DataFrame:
    """Type-2 history of each vehicle's SIM card, with the terminal logins of its time.

    A vehicle with several cards on a day has the one activated last.  Logins
    with another card than the one on record point to a swapped or stolen card.
    """
    today = (cards.where("vin is not null").groupBy("vin", "dt")
             .agg(F.max(F.struct("active_date", "iccid", F.col("operator").alias("sim_operator"))).alias("card"))
             .select("vin", F.to_date("dt").alias("snap_date"), "card.iccid", "card.sim_operator"))
    versions = scd2_replay(today, "vin", "snap_date", [F.col("iccid")], first_day=first_snapshot_day(cards),
                           initial_start=config.VEHICLE_INITIAL_START, make_sk=_sk, sk="version",
                           columns=["version", "vin", "iccid", "sim_operator", "start_date", "end_date"])
    # Logins are counted by day and card before they meet the versions.
    logins = (terminal.where("event_type = 'LOGIN' and vin is not null and event_time is not null and iccid is not null")
              .select("vin", "event_time", F.col("iccid").alias("used")).distinct()
              .groupBy("vin", "used", F.to_date("event_time").alias("day")).agg(F.count("*").alias("n")))
    placed = join_point_in_time(logins, versions, "vin", "day", sk="version", carry=["iccid"])
    counts = placed.groupBy("version").agg(F.sum("n").alias("login_cnt"), F.sum(F.when(F.col("used") != F.col("iccid"), F.col("n"))).alias("other_card_cnt"))
    return versions.join(counts, "version", "left").na.fill(0, ["login_cnt", "other_card_cnt"]).drop("version")


# ------------------------------------------------------------------- users

def user_today(users: DataFrame, day: str | None = None) -> DataFrame:
    """One cleaned row per (dt, user_id): masked name, labels and defaults."""
    if day is not None:
        users = users.where(F.col("dt") == day)
    u = users.dropDuplicates(["dt", "user_id"])
    name = F.col("user_name")
    mask = (F.when(name.isNull(), "Unknown")
            .when(F.length(name) <= 1, F.concat(name, F.lit("*")))
            .otherwise(F.concat(F.substring(name, 1, 1), F.lit("**"))))
    age = F.col("age")
    return u.select(
        "dt", "user_id",
        mask.alias("user_name_mask"),
        labels.gender_label(F.col("gender")).alias("gender"),
        F.coalesce(age, F.lit(-1)).alias("age"),
        labels.age_group(age).alias("age_group"),
        F.coalesce(F.col("license_level"), F.lit("Unknown")).alias("license_level"),
        F.coalesce(F.col("register_city"), F.lit("Unknown")).alias("register_city"),
        F.to_date("dt").alias("snap_date"))


def _user_tracked(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}{c}") for c in ("gender", "age", "license_level", "register_city")]


def dim_user_initial(users: DataFrame, first_day: _dt.date) -> DataFrame:
    """First load: every user of ``first_day``, valid from that day."""
    start = F.lit(first_day)
    return (user_today(users, first_day.isoformat())
            .withColumn("start_date", start)
            .withColumn("end_date", F.lit(config.OPEN_END))
            .withColumn("user_sk", _sk(F.col("user_id"), start))
            .select(*USER_COLUMNS))


def dim_user_daily(dim: DataFrame, users: DataFrame, day: _dt.date) -> DataFrame:
    """One type-2 step; gender, age, licence and city open versions."""
    return scd2_step(dim, user_today(users, day.isoformat()), "user_id", day,
                     _user_tracked, make_sk=_sk, sk="user_sk", columns=USER_COLUMNS)


def dim_user_history(users: DataFrame, first_day: _dt.date | None = None) -> DataFrame:
    """Initial load then every later snapshot day, in one pass."""
    if first_day is None:
        first_day = first_snapshot_day(users)
    return scd2_replay(user_today(users), "user_id", "snap_date", _user_tracked(),
                       first_day=first_day, initial_start=None, make_sk=_sk,
                       sk="user_sk", columns=USER_COLUMNS)


def publish_user_day(table: PublishedTable, users: DataFrame, day: _dt.date) -> DataFrame:
    """Bring the published user dimension up to snapshot ``day`` in one step.

    A first run takes in the whole history before ``day`` at once.
    """
    dim = table.read()
    if dim is None:
        past = users.where(F.col("dt") < day.isoformat())
        if past.isEmpty():
            return table.publish(dim_user_initial(users, day))
        dim = table.publish(dim_user_history(past))
    return table.publish(dim_user_daily(dim, users, day))


# ------------------------------------------------------- small dimensions

def dim_fault_code(faults: DataFrame) -> DataFrame:
    """Fault dictionary with severity label, category and safety flag."""
    return faults.select(
        F.col("dtc_code").alias("fault_sk"), "dtc_code",
        F.col("description").alias("fault_name"), "risk_level",
        labels.fault_level_label(F.col("risk_level")).alias("fault_level_name"),
        labels.category_label(F.col("system_module")).alias("category"),
        F.when(F.col("risk_level") >= 2, 1).otherwise(0).alias("is_safety_related"))


def dim_charging_pile(piles: DataFrame, stations: DataFrame) -> DataFrame:
    """Each day's piles with their station folded in; unknown stations drop out."""
    p = piles.dropDuplicates(["dt", "pile_id"])
    s = stations.dropDuplicates(["dt", "station_id"]).select(
        "dt", "station_id", "station_name", "operator_id", "region_code", "lat", "lon")
    j = p.join(s, ["dt", "station_id"], "inner")
    return j.select(
        "pile_id", "dt", F.col("pile_id").alias("pile_name"), "station_id", "station_name",
        labels.lookup(F.col("operator_id"), labels.OPERATOR_LABELS,
                      labels.OPERATOR_OTHER).alias("operator_name"),
        labels.lookup(F.col("connector_type"), labels.CONNECTOR_LABELS,
                      "Unknown").alias("connector"),
        "power_rating", "status",
        F.substring("region_code", 1, 2).alias("province_code"),
        F.substring("region_code", 1, 4).alias("city_code"),
        F.concat(F.col("lon").cast("string"), F.lit(","),
                 F.col("lat").cast("string")).alias("geo_location"))


def dim_region(regions: DataFrame) -> DataFrame:
    """One row per leaf region with its province, city and district.

    The tree has a fixed depth of three, so two self-joins up the parent links
    give every ancestor; no recursion is needed.
    """
    r = regions.select("id", "name", "level", "parent_id")
    parents = r.select(F.col("parent_id").alias("pid")).distinct()
    leaves = r.join(parents, r["id"] == parents["pid"], "left_anti")
    p1 = r.select(F.col("id").alias("p1_id"), F.col("name").alias("p1_name"),
                  F.col("level").alias("p1_level"), F.col("parent_id").alias("p1_parent"))
    p2 = r.select(F.col("id").alias("p2_id"), F.col("name").alias("p2_name"),
                  F.col("level").alias("p2_level"))
    j = (leaves.join(p1, leaves["parent_id"] == p1["p1_id"], "left")
         .join(p2, F.col("p1_parent") == p2["p2_id"], "left"))
    chain = [("id", "name", "level"), ("p1_id", "p1_name", "p1_level"),
             ("p2_id", "p2_name", "p2_level")]

    def at_level(lv: int, part: int) -> Column:
        expr = None
        for ids in chain:
            cond = F.col(ids[2]) == lv
            val = F.col(ids[part])
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        return expr

    cols = {}
    for lv, nm in ((1, "province"), (2, "city"), (3, "district")):
        cols[f"{nm}_id"] = F.coalesce(at_level(lv, 0), F.lit("-1"))
        cols[f"{nm}_name"] = F.coalesce(at_level(lv, 1), F.lit("N/A"))
    full = F.concat_ws("", at_level(1, 1), at_level(2, 1), at_level(3, 1))
    return j.select(
        F.col("id").alias("region_id"), F.col("name").alias("region_name"),
        F.col("level").alias("region_level"),
        *[v.alias(k) for k, v in cols.items()], full.alias("full_name"))


# ------------------------------------------------- (spark, root) entry points

def run_dim_vehicle_initial(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    table = PublishedTable(spark, new_work_dir(spark, "dim-vehicle"))
    return publish_vehicle_day(table, t, first_snapshot_day(t.vehicle_master))


def run_dim_vehicle_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    table = PublishedTable(spark, new_work_dir(spark, "dim-vehicle"))
    first = first_snapshot_day(t.vehicle_master)
    publish_vehicle_day(table, t, first)
    return publish_vehicle_day(table, t, first + _dt.timedelta(days=1))


def run_dim_vehicle_replay(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_dimension(Tables(spark, root))


def run_dim_vehicle_as_of(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    return scd2_as_of(vehicle_dimension(Tables(spark, root)), date)


def run_dim_user_initial(spark: SparkSession, root: str) -> DataFrame:
    users = Tables(spark, root).app_users
    return publish_user_day(PublishedTable(spark, new_work_dir(spark, "dim-user")), users, first_snapshot_day(users))


def run_dim_user_daily(spark: SparkSession, root: str) -> DataFrame:
    users = Tables(spark, root).app_users
    last = _dt.date.fromisoformat(users.agg(F.max("dt")).first()[0])
    return publish_user_day(PublishedTable(spark, new_work_dir(spark, "dim-user")), users, last)


def run_vehicle_sim_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    table = PublishedTable(spark, new_work_dir(spark, "sim-history"))
    return table.publish(vehicle_sim_history(t.sim_card, t.vehicle_sys))


def run_dim_fault_code(spark: SparkSession, root: str) -> DataFrame:
    return dim_fault_code(Tables(spark, root).fault_codes)


def run_dim_charging_pile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dim_charging_pile(t.charge_piles, t.charge_stations)


def run_dim_region(spark: SparkSession, root: str) -> DataFrame:
    return dim_region(Tables(spark, root).region_tree)
