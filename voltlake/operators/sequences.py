"""General ordered-sequence operators: peak concurrency, streaks, spells,
trimmed means."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.operators.ordered import running_sum, time_split, with_neighbour


def peak_concurrency(df: DataFrame, group: str, enter: str, leave: str, *,
                     split_sec: int = 86400) -> DataFrame:
    """Peak number present per group and every interval spent at the peak.

    Each row enters at ``enter`` and leaves at ``leave`` (a null leave never
    leaves).  Changes at one instant are netted first, so an exit and an entry
    at the same instant make no momentary peak; instants with no net change
    are dropped.  Occupancy is a running sum split by day, and the end of a
    peak interval is the next change instant, also from a split window.
    Returns ``group, peak_cnt, peak_start, peak_end, peak_minutes``.
    """
    src = df.where(F.col(group).isNotNull() & F.col(enter).isNotNull())
    moves = (src.select(F.col(group).alias("g"), F.col(enter).alias("t"), F.lit(1).alias("d"))
             .unionByName(src.where(F.col(leave).isNotNull())
                          .select(F.col(group).alias("g"), F.col(leave).alias("t"),
                                  F.lit(-1).alias("d"))))
    net = moves.groupBy("g", "t").agg(F.sum("d").alias("d")).where(F.col("d") != 0)
    split = time_split(F.col("t"), split_sec)
    occ = running_sum(net, ["g"], ["t"], "d", split, "occ")
    occ = with_neighbour(occ, ["g"], ["t"], ["t"], time_split(F.col("t"), split_sec),
                         direction="next", prefix="next_")
    peak = occ.groupBy("g").agg(F.max("occ").alias("peak_cnt"))
    at = occ.join(peak, "g").where(F.col("occ") == F.col("peak_cnt"))
    minutes = (F.unix_micros(F.col("next_t")) - F.unix_micros(F.col("t"))) / 60000000
    return at.select(F.col("g").alias(group), F.col("peak_cnt").cast("bigint").alias("peak_cnt"),
                     F.col("t").alias("peak_start"), F.col("next_t").alias("peak_end"),
                     minutes.alias("peak_minutes"))


def _day_number(d: Column) -> Column:
    return F.datediff(d, F.lit("1970-01-01"))


def longest_rising_streak(daily: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Longest run of consecutive days whose value rose from the day before.

    ``daily`` holds one value per key and day.  A day rises when the key has a
    value on the previous calendar day and this day's value is strictly
    greater; a first day never rises and a missing day breaks a run.  Returns
    ``key, longest_streak, streak_end`` (the end of the earliest longest run)
    for keys with at least one rising day.  Windows are per key over days, so
    a partition is bounded by the number of days.
    """
    w = Window.partitionBy(key).orderBy(day)
    d = daily.withColumn("_dn", _day_number(F.col(day)))
    d = d.withColumn("_pdn", F.lag("_dn").over(w)).withColumn("_pv", F.lag(value).over(w))
    rising = d.where((F.col("_pdn") == F.col("_dn") - 1) & (F.col(value) > F.col("_pv")))
    wr = Window.partitionBy(key).orderBy("_dn")
    runs = (rising.withColumn("_island", F.col("_dn") - F.row_number().over(wr))
            .groupBy(key, "_island")
            .agg(F.count(F.lit(1)).alias("len"), F.max(F.col(day)).alias("end")))
    best = runs.groupBy(key).agg(
        F.max(F.struct(F.col("len"), F.negative(_day_number(F.col("end"))).alias("neg"),
                       F.col("end"))).alias("b"))
    return best.select(key, F.col("b.len").alias("longest_streak"),
                       F.date_format(F.col("b.end"), "yyyy-MM-dd").alias("streak_end"))


def trimmed_mean(df: DataFrame, group: str, value: str) -> DataFrame:
    """Mean after dropping exactly one highest and one lowest value per group.

    Groups of two or fewer values give no row.  One aggregation pass with
    map-side partial sums; ties are handled because only one copy of the
    maximum and of the minimum is removed.
    """
    v = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    g = v.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s"),
                             F.max(value).alias("hi"), F.min(value).alias("lo"))
    return g.where(F.col("n") > 2).select(
        group, F.col("n").alias("session_cnt"),
        ((F.col("s") - F.col("hi") - F.col("lo")) / (F.col("n") - 2)).alias("trimmed_mean"))


def longest_active_streak(days: DataFrame, key: str, day: str, max_gap: int = 2) -> DataFrame:
    """Longest span of activity where consecutive active days are at most
    ``max_gap`` days apart; its length counts skipped days.  Ties go to the
    earliest span.  Returns ``key, longest_span_days, span_start, span_end``.
    """
    d = days.select(key, F.col(day).alias("_d")).distinct()
    w = Window.partitionBy(key).orderBy("_d")
    brk = F.when(F.lag("_d").over(w).isNull()
                 | (F.datediff(F.col("_d"), F.lag("_d").over(w)) > max_gap), 1).otherwise(0)
    d = d.withColumn("_b", brk)
    d = d.withColumn("_span", F.sum("_b").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = d.groupBy(key, "_span").agg(F.min("_d").alias("s"), F.max("_d").alias("e"))
    spans = spans.withColumn("len", F.datediff("e", "s") + 1)
    best = spans.groupBy(key).agg(
        F.max(F.struct(F.col("len"), F.negative(_day_number(F.col("s"))).alias("neg"),
                       F.col("s"), F.col("e"))).alias("b"))
    return best.select(key, F.col("b.len").cast("bigint").alias("longest_span_days"),
                       F.date_format("b.s", "yyyy-MM-dd").alias("span_start"),
                       F.date_format("b.e", "yyyy-MM-dd").alias("span_end"))


def spells(df: DataFrame, keys: Sequence[str], time: str, gap_sec: int,
           folds: Mapping[str, Callable[[str], Column]], same: Sequence[str] = ()) -> DataFrame:
    """Unbroken runs of moments: one row per run with its ``start`` and ``end``.

    ``df`` has one row per ``keys`` and ``time``.  A moment goes on with the run
    of the one just before it if it comes at most ``gap_sec`` later and has the
    same values in ``same``.  ``folds`` says how each other column is combined, by
    a function such as ``F.max`` that may be applied again to its own results.

    Runs are first found within hours and then joined across them, so a key
    with very many moments is shared by many tasks.
    """
    def join(parts: DataFrame, by: list[str]) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("start")
        goes_on = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order)) <= gap_sec * 1000000
        for c in same:
            goes_on &= F.lag(c).over(order).eqNullSafe(F.col(c))
        return (parts.withColumn("_new", F.when(goes_on, 0).otherwise(1))
                .withColumn("_run", F.sum("_new").over(order)).groupBy(*by, *same, "_run")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), *(f(c).alias(c) for c, f in folds.items()))
                .drop("_run"))

    moments = df.withColumns({"start": F.col(time), "end": F.col(time), "_hour": time_split(F.col(time))})
    return join(join(moments, [*keys, "_hour"]).drop("_hour"), list(keys))
