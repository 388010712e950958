"""Ordered windows that stay parallel when one key holds a large share of rows.

A window partitioned only by an entity key puts all rows of that key in one
task.  A single test-rig vehicle or a busy charging station can hold a third
of a day's rows, so these helpers partition the window by the key *and* a
split column (an hour or a day bucket of the ordering time).  Each split is
ordered on its own; the rows at a split edge take their neighbour from a small
per-split boundary table (one row per key and split), which is itself ordered
per key.  The result equals a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPLIT = "_split"


def time_split(ts: Column, seconds: int = 3600) -> Column:
    """Bucket number of a timestamp, ``seconds`` wide."""
    return F.floor(F.unix_seconds(ts) / seconds)


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   cols: Sequence[str], split: Column, *, direction: str = "prev",
                   prefix: str | None = None, flag: str | None = None) -> DataFrame:
    """Add the previous (or next) row's ``cols`` within ``keys`` by ``order``.

    ``split`` must be monotone in ``order`` (for example the hour of the
    ordering timestamp).  New columns are ``prefix + c``; ``flag`` names an
    optional 0/1 column saying whether the neighbour exists.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    prefix = prefix if prefix is not None else f"{direction}_"
    keys, order, cols = list(keys), list(order), list(cols)
    base = df.withColumn(_SPLIT, split)
    w = Window.partitionBy(*keys, _SPLIT).orderBy(*order)
    shift = F.lag if direction == "prev" else F.lead
    edge = "_edge"
    out = base.withColumn(edge, shift(F.lit(1)).over(w).isNull())
    for c in cols:
        out = out.withColumn(prefix + c, shift(F.col(c)).over(w))

    # One row per (key, split): its last row (for prev) or first row (for next).
    # It is aggregated from the input, not from the windowed rows, so the
    # partial aggregate runs map-side and only one row per key and split per
    # task is shuffled; the scan of this branch reads just the columns it needs.
    pick = F.max_by if direction == "prev" else F.min_by
    bounds = (base.groupBy(*keys, _SPLIT)
              .agg(pick(F.struct(*cols), F.struct(*order)).alias("_b")))
    wb = Window.partitionBy(*keys).orderBy(_SPLIT)
    bounds = bounds.select(*keys, _SPLIT, shift("_b").over(wb).alias("_carry"))

    joined = out.join(bounds, on=[*keys, _SPLIT], how="left")
    for c in cols:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col(edge), F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    if flag:
        joined = joined.withColumn(
            flag, F.when(~F.col(edge) | F.col("_carry").isNotNull(), 1).otherwise(0))
    return joined.drop(edge, "_carry", _SPLIT)


def with_latest(rows: DataFrame, events: DataFrame, key: str, time: str, order: Sequence[str],
                cols: Sequence[str], out: str, split_sec: int = 3600) -> DataFrame:
    """Add ``out``, the latest event of the row's ``key`` at or before its ``time``.

    ``out`` is a struct of the event's ``order`` and ``cols``, null without one.
    ``order`` begins with the event's time and decides between events at one time.
    An event long ago is carried on from split to split, one row per key and
    split, and adds no rows of its own.
    """
    found = (events.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull())
             .select(key, F.col(order[0]).alias(time), F.struct(*order, *cols).alias(out)))
    both = (rows.withColumn(out, F.lit(None).cast(found.schema[out].dataType)).withColumn("_row", F.lit(1))
            .unionByName(found.withColumn("_row", F.lit(0)), allowMissingColumns=True)
            .withColumn(_SPLIT, time_split(F.col(time), split_sec)))
    so_far = (Window.partitionBy(key, _SPLIT).orderBy(time, "_row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy(key).orderBy(_SPLIT)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (both.groupBy(key, _SPLIT).agg(F.max(out).alias("_last"))
               .select(key, _SPLIT, F.max("_last").over(earlier).alias("_carry")))
    return (both.withColumn(out, F.max(out).over(so_far)).where("_row = 1")
            .join(carried, [key, _SPLIT], "left")
            .withColumn(out, F.coalesce(out, "_carry")).drop("_row", "_carry", _SPLIT))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                value: str, split: Column, out: str) -> DataFrame:
    """Running sum of ``value`` within ``keys`` by ``order``, current row included.

    Each split sums its own rows; the totals of earlier splits of the same key
    come from a small per-split table, so no task holds a whole hot key.
    """
    keys, order = list(keys), list(order)
    base = df.withColumn(_SPLIT, split)
    w = (Window.partitionBy(*keys, _SPLIT).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumn(out, F.sum(F.col(value)).over(w))
    totals = base.groupBy(*keys, _SPLIT).agg(F.sum(F.col(value)).alias("_tot"))
    wb = (Window.partitionBy(*keys).orderBy(_SPLIT)
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, _SPLIT,
                            F.coalesce(F.sum("_tot").over(wb), F.lit(0)).alias("_off"))
    joined = local.join(offsets, on=[*keys, _SPLIT], how="left")
    return (joined.withColumn(out, F.col(out) + F.col("_off"))
            .drop("_off", _SPLIT))


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               value: str, split: Column, out: str) -> DataFrame:
    """Largest ``value`` among the rows before each row, within ``keys`` by ``order``.

    Null without an earlier row.  ``split`` must be monotone in ``order``; each
    split takes the largest value of earlier ones from a small per-split table.
    """
    keys, order = list(keys), list(order)
    base = df.withColumn(_SPLIT, split)
    w = (Window.partitionBy(*keys, _SPLIT).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    wb = (Window.partitionBy(*keys).orderBy(_SPLIT)
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = (base.groupBy(*keys, _SPLIT).agg(F.max(value).alias("_top"))
               .select(*keys, _SPLIT, F.max("_top").over(wb).alias("_carry")))
    return (base.withColumn(out, F.max(value).over(w)).join(carried, [*keys, _SPLIT], "left")
            .withColumn(out, F.greatest(out, "_carry")).drop("_carry", _SPLIT))


def rank_desc(df: DataFrame, group: Sequence[str], value: str, out: str,
              split: Column) -> DataFrame:
    """SQL ``rank()`` of ``value`` (highest first) within ``group``.

    Ties share the lowest rank and leave gaps.  Rows are first reduced to one
    row per (group, value) with its count; the rank of a value is one plus the
    number of rows with a larger value, a running sum over distinct values
    split by ``split`` (a bucket that decreases as ``value`` grows), so a
    group with millions of rows is ranked by many tasks, not one.
    """
    group = list(group)
    counts = (df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_neg", -F.col(value)))
    ranked = running_sum(counts, group, ["_neg"], "_n", split, "_cum")
    ranked = ranked.select(*group, value, (F.col("_cum") - F.col("_n") + 1).alias(out))
    return df.join(ranked, [*group, value], "left")
