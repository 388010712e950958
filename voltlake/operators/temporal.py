"""Versioned data: point-in-time joins, type-2 dimensions, latest-row merges and
change histories.

A type-2 dimension holds versions valid on the closed interval
``[start_date, end_date]``; the current version ends on 9999-12-31.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake import config


def join_point_in_time(fact: DataFrame, dim: DataFrame, key: str, date_col: str,
                       *, sk: str = "vehicle_sk", carry: Sequence[str] = (),
                       start: str = "start_date", end: str = "end_date",
                       unknown: str = config.UNKNOWN_SK) -> DataFrame:
    """Left-join each fact row to the dimension version valid on ``date_col``.

    The join is an equi-join on ``key`` with the validity range as a residual
    condition, so Spark plans a hash or sort-merge join (broadcast when the
    dimension is measured small), never a nested loop.  Versions of one key
    do not overlap, so the fact keeps its row count.  No match gives ``sk`` =
    ``unknown`` and null carried columns.
    """
    d = dim.select(F.col(key).alias("_dk"), F.col(start).alias("_ds"),
                   F.col(end).alias("_de"), F.col(sk).alias("_dsk"),
                   *[F.col(c).alias(f"_dc_{c}") for c in carry])
    cond = ((fact[key] == d["_dk"]) & (F.col(date_col) >= d["_ds"])
            & (F.col(date_col) <= d["_de"]))
    joined = fact.join(d, cond, "left")
    out = joined.withColumn(sk, F.coalesce(F.col("_dsk"), F.lit(unknown)))
    for c in carry:
        out = out.withColumn(c, F.col(f"_dc_{c}"))
    return out.drop("_dk", "_ds", "_de", "_dsk", *[f"_dc_{c}" for c in carry])


def scd2_as_of(dim: DataFrame, date: str | _dt.date | None = None, *,
               start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Versions valid on ``date`` (both ends included), or the open ones."""
    if date is None:
        return dim.where(F.col(end) == F.lit(config.OPEN_END))
    d = F.to_date(F.lit(str(date)))
    return dim.where((F.col(start) <= d) & (F.col(end) >= d))


def _changed(prev: Sequence[Column], cur: Sequence[Column]) -> Column:
    same = None
    for p, c in zip(prev, cur):
        s = p.eqNullSafe(c)
        same = s if same is None else (same & s)
    return ~same


def scd2_replay(today: DataFrame, key: str, snap_date: str, tracked: Sequence[Column],
                *, first_day: _dt.date, initial_start: _dt.date | None,
                make_sk: Callable[[Column, Column], Column], sk: str,
                columns: Sequence[str]) -> DataFrame:
    """The version history from a series of daily snapshots, in one pass.

    ``today`` holds one row per key and snapshot day.  A version opens on a
    key's first day and on every day whose tracked values differ (null-safe)
    from the key's previous snapshot day; days a key is missing change nothing.
    The first version of a key present on ``first_day`` starts at
    ``initial_start`` (when given).  Each version ends the day before the next
    one starts.  This equals applying :func:`scd2_step` day by day, but needs a
    single shuffle by key instead of one full rewrite per day.
    """
    names = [f"_t{i}" for i in range(len(tracked))]
    w = Window.partitionBy(key).orderBy(snap_date)
    t = today.select("*", *[c.alias(n) for c, n in zip(tracked, names)])
    first = F.lag(F.lit(1)).over(w).isNull()
    opens = first | _changed([F.lag(n).over(w) for n in names], [F.col(n) for n in names])
    t = t.withColumn("_first", first).withColumn("_open", opens).where("_open")
    start_col = F.col(snap_date)
    if initial_start is not None:
        start_col = F.when(F.col("_first") & (F.col(snap_date) == F.lit(first_day)),
                           F.lit(initial_start)).otherwise(F.col(snap_date))
    t = t.withColumn("start_date", start_col)
    nxt = F.lead(snap_date).over(Window.partitionBy(key).orderBy(snap_date))
    t = t.withColumn("end_date", F.coalesce(F.date_sub(nxt, 1), F.lit(config.OPEN_END)))
    t = t.withColumn(sk, make_sk(F.col(key), F.col("start_date")))
    return t.select(*columns)


def scd2_step(dim: DataFrame, today: DataFrame, key: str, day: _dt.date,
              tracked: Callable[[str], Sequence[Column]], *,
              make_sk: Callable[[Column, Column], Column], sk: str,
              columns: Sequence[str], close_missing: bool = False) -> DataFrame:
    """One daily type-2 step over a dimension valid through ``day - 1``.

    First the step undoes any versions an earlier run of ``day`` made, so a
    rerun gives the same table.  Then open versions whose tracked values
    changed close on ``day - 1`` and a new version opens on ``day``; keys new
    to the dimension open on ``day``; every other row stays as it is (open
    rows of keys missing today included, unless ``close_missing``).
    ``tracked(prefix)`` returns the tracked expressions over columns named
    with ``prefix``.  ``today`` holds one row per key with the attribute
    columns of ``columns``.
    """
    d = F.lit(day)
    prev_day = F.date_sub(d, 1)
    open_end = F.lit(config.OPEN_END)
    # Undo an earlier run of the same day.
    redo = F.max((F.col("start_date") == d).cast("int")).over(Window.partitionBy(key))
    undone = (dim.withColumn("_redo", redo)
              .where(F.col("start_date") != d)
              .withColumn("end_date",
                          F.when((F.col("_redo") == 1) & (F.col("end_date") == prev_day),
                                 open_end).otherwise(F.col("end_date")))
              .drop("_redo"))
    history = undone.where(F.col("end_date") != open_end)
    current = undone.where(F.col("end_date") == open_end)

    attrs = [c for c in columns if c not in (sk, key, "start_date", "end_date")]
    o = current.select(*[F.col(c).alias(f"o_{c}") for c in columns])
    t = today.select(*[F.col(c).alias(f"t_{c}") for c in [key, *attrs]])
    j = o.join(t, o[f"o_{key}"] == t[f"t_{key}"], "full_outer")

    has_o = F.col(f"o_{key}").isNotNull()
    has_t = F.col(f"t_{key}").isNotNull()
    changed = _changed(tracked("o_"), tracked("t_"))

    def old_row(end_col: Column) -> Column:
        return F.struct(*[(end_col if c == "end_date" else F.col(f"o_{c}")).alias(c)
                          for c in columns])

    def new_row() -> Column:
        vals = {sk: make_sk(F.col(f"t_{key}"), d), key: F.col(f"t_{key}"),
                "start_date": d, "end_date": open_end}
        return F.struct(*[(vals[c] if c in vals else F.col(f"t_{c}")).alias(c)
                          for c in columns])

    close_old = (has_o & has_t & changed) | (has_o & ~has_t & F.lit(close_missing))
    keep_old = F.when(close_old, old_row(prev_day)).when(has_o, old_row(F.col("o_end_date")))
    add_new = F.when(has_t & (~has_o | changed), new_row())
    rows = j.select(F.inline(F.filter(F.array(keep_old, add_new), lambda x: x.isNotNull())))
    return history.select(*columns).unionByName(rows.select(*columns))


def merge_latest(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """The newest whole row per key, by the ordering expressions ``order``.

    Written as ``max_by`` of a row struct, so Spark pre-aggregates on the map
    side and ships at most one row per key and task through the shuffle: a
    key with many versions costs no more than a key with one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    ranked = df.select(F.struct(*[F.col(c) for c in cols]).alias("_r"),
                       F.struct(*order).alias("_o"), *[F.col(k).alias(f"_k_{k}") for k in keys])
    best = ranked.groupBy(*[f"_k_{k}" for k in keys]).agg(F.max_by("_r", "_o").alias("_r"))
    return best.select("_r.*")


def fold_day_into_latest(kept: DataFrame, day_rows: DataFrame, key: str,
                         order: Sequence[Column], day: str,
                         part: str = "first_dt") -> DataFrame:
    """Fold one load day's versions into a table of the newest row per key.

    ``kept`` holds one row per key, partitioned by ``part``: the load day the
    key was first seen.  That value never changes, so a key (a null key too)
    never moves to another partition and no partition ever empties.  The
    day's keys are looked up in ``kept`` through its key and partition
    columns only; new keys start in partition ``day``.  Only the partitions the day touches are
    read whole and merged with the day's versions, so a late version of an
    old key costs one old partition, not the whole history.

    Returns every row of the touched partitions; written with dynamic
    partition overwrite it replaces exactly them.  When ``order`` ties, the
    day's version wins.  ``day_rows`` must not carry ``part``; the result has
    the columns of ``kept``.
    """
    known = kept.select(F.col(key).alias("_known_key"), F.col(part).alias("_known_part"))
    placed = (day_rows.join(known, F.col(key).eqNullSafe(F.col("_known_key")), "left")
              .withColumn(part, F.coalesce(F.col("_known_part"), F.lit(day)))
              .drop("_known_key", "_known_part"))
    touched = placed.select(part).distinct()
    old = kept.join(touched, part, "left_semi")
    pool = (old.withColumn("_arrived", F.lit(0))
            .unionByName(placed.select(*kept.columns).withColumn("_arrived", F.lit(1))))
    return merge_latest(pool, key, [*order, F.col("_arrived")]).drop("_arrived")
