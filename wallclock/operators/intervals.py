"""Time covered by many intervals, overall and minute by minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def hourly(intervals: DataFrame, columns: list[str], start: str, end: str) -> DataFrame:
    """The intervals cut at full hours, as columns, hour, s and e; empty ones are left out."""
    cut = intervals.filter(F.col(start) < F.col(end)).select(
        *columns, F.col(start).alias("s"), F.col(end).alias("e"),
        F.explode(F.sequence(F.expr(f"{start} div {HOUR_MS}"), F.expr(f"({end} - 1) div {HOUR_MS}"))).alias("hour"),
    )
    return cut.select(*columns, "hour", F.greatest("s", F.col("hour") * HOUR_MS).alias("s"), F.least("e", (F.col("hour") + 1) * HOUR_MS).alias("e"))


def hourly_changes(intervals: DataFrame, keys: list[str], start: str, end: str, weight: str) -> DataFrame:
    """By how much the summed weight of the running intervals changes, as keys, hour, at and change.

    Each hour starts at zero, so that a sum over its changes gives the level at any moment.
    """
    ends = F.array(F.struct(F.col("s").alias("at"), F.col(weight).alias("change")), F.struct(F.col("e").alias("at"), (-F.col(weight)).alias("change")))
    changes = hourly(intervals, [*keys, weight], start, end).select(*keys, "hour", F.inline(ends))
    return changes.groupBy(*keys, "hour", "at").agg(F.sum("change").alias("change"))


def covered_ms(intervals: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Per group, the ms within at least one interval; intervals that overlap count once.

    Intervals are cut at full hours and merged hour by hour, so the many tasks
    of a group that lasts for days aren't sorted in one place.
    """
    cut = hourly(intervals, keys, start, end)
    earlier = Window.partitionBy(*keys, "hour").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("e").over(earlier), F.col("s"))
    new = cut.select(*keys, F.greatest(F.lit(0), F.col("e") - F.greatest("s", reached)).alias("ms"))
    return new.groupBy(*keys).agg(F.sum("ms").alias("covered_ms"))


def level_changes(intervals: DataFrame, keys: list[str], start: Column, end: Column, weight: Column, width: int) -> DataFrame:
    """Weighted ms of the intervals on a grid of ``width`` ms, as keys, cell, partial_ms and change.

    An interval adds to the cells that it covers in part; for those between, it changes the level
    that holds from a cell on.  So an interval of days costs no more than a short one.
    """
    first, last = F.floor(start / width).cast("long"), F.floor((end - 1) / width).cast("long")
    cells = lambda cell, partial, change: F.struct(cell.alias("cell"), (partial * weight).cast("long").alias("partial_ms"), (change * weight).cast("long").alias("change"))
    zero = F.lit(0)
    within = F.array(cells(first, end - start, zero))
    across = F.array(
        cells(first, (first + 1) * width - start, zero), cells(first + 1, zero, F.lit(width)),
        cells(last, end - last * width, F.lit(-width)),
    )
    cut = intervals.filter(start < end).select(*keys, F.inline(F.when(first == last, within).otherwise(across)))
    return cut.groupBy(*keys, "cell").agg(F.sum("partial_ms").alias("partial_ms"), F.sum("change").alias("change"))
