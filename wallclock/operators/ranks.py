"""Exact order statistics of groups of any size, without sorting a group in one task.

Values are counted in coarse bins first, with partial sums on the map side.  The counts
tell which bin holds a rank, and only the values in such bins are ranked, each bin on its
own.  A bin spans about 2 % of its values' size, so a stage of a million different values
spreads over many tasks, and a bin of one value (often 0) needs no second look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 32


def value_bin(value: Column) -> Column:
    """The bin of a whole number; bins are in the order of their values."""
    size = F.floor(F.log2(F.abs(value) + F.lit(1.0)) * BINS_PER_DOUBLING)
    return F.when(value < 0, -size).otherwise(size).cast("int")


def binned(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group and bin: c values from lo to hi with their total, after ``before`` of n in lower bins."""
    v = F.col(value)
    bins = rows.groupBy(*keys, value_bin(v).alias("bin")).agg(
        F.count("*").alias("c"), F.min(v).alias("lo"), F.max(v).alias("hi"), F.sum(v.cast("decimal(20,0)")).alias("total")
    )
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bins.select("*", (F.sum("c").over(so_far) - F.col("c")).alias("before"), F.sum("c").over(group).alias("n"))


def values_at(rows: DataFrame, keys: list[str], value: str, bins: DataFrame, positions: dict[str, Column]) -> DataFrame:
    """Per group, a column for each position: the value at that place, from 0, in ascending order.

    ``positions`` are expressions of the group's size ``n``; ``bins`` comes from :func:`binned`.
    """
    asked = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), p.cast("long").alias("at")) for k, p in positions.items()])).alias("q")
    asked = bins.select(*keys, "bin", "lo", "hi", "c", "before", asked).filter(
        (F.col("before") <= F.col("q.at")) & (F.col("q.at") < F.col("before") + F.col("c"))
    ).select(*keys, "bin", "lo", "hi", F.col("q.name").alias("name"), (F.col("q.at") - F.col("before")).alias("at"))
    known = asked.filter("lo = hi").select(*keys, "name", F.col("lo").alias("found"))
    open_ = asked.filter("lo < hi").select(*keys, "bin", "name", "at")
    inside = rows.select(*keys, value_bin(F.col(value)).alias("bin"), F.col(value).alias("found"))
    counts = inside.join(open_.select(*keys, "bin").distinct(), [*keys, "bin"]).groupBy(*keys, "bin", "found").agg(F.count("*").alias("c"))
    so_far = Window.partitionBy(*keys, "bin").orderBy("found").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*keys, "bin", "found", "c", (F.sum("c").over(so_far) - F.col("c")).alias("lower"))
    hits = ranked.join(open_, [*keys, "bin"]).filter((F.col("lower") <= F.col("at")) & (F.col("at") < F.col("lower") + F.col("c")))
    found = known.unionByName(hits.select(*keys, "name", "found"))
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("name") == k, F.col("found"))).alias(k) for k in positions])


def quantiles(rows: DataFrame, keys: list[str], value: str, bins: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Per group, quantiles by linear interpolation at place p (n - 1), as doubles in value's unit."""
    n, places = F.col("n") - 1, {}
    for k, p in probs.items():
        places[f"{k}_lo"], places[f"{k}_hi"] = F.floor(p * n), F.ceil(p * n)
    sizes = bins.groupBy(*keys).agg(F.max("n").alias("n"))
    at = values_at(rows, keys, value, bins, places).join(sizes, keys)
    between = [
        (F.col(f"{k}_lo") + (F.col(f"{k}_hi") - F.col(f"{k}_lo")) * (p * n - F.floor(p * n))).cast("double").alias(k)
        for k, p in probs.items()
    ]
    return at.select(*keys, "n", *between)


def tasks_by_rank(rows: DataFrame, keys: list[str], value: str, payload: list[str]) -> DataFrame:
    """Per group, the rows with the smallest, median and largest value: keys, statistic, value, payload.

    Rows are ordered by value, then ``task_id``; the median is the upper of two middles, and of
    equal largest values the lowest ``task_id`` counts.  Ids are counted by the hundred where many
    tasks share a value, so ties are not sorted either.
    """
    bins = binned(rows, keys, value)
    last = (F.col("before") + F.col("c") == F.col("n"))
    middle = F.floor(F.col("n") / 2)
    holds = (F.col("before") <= middle) & (middle < F.col("before") + F.col("c"))
    wanted = bins.filter((F.col("before") == 0) | last | holds).select(*keys, "bin", "before", "n")
    parts = rows.select(*keys, value_bin(F.col(value)).alias("bin"), value, F.expr("task_id div 100").alias("ids"))
    counts = parts.join(wanted, [*keys, "bin"]).groupBy(*keys, "bin", "before", "n", value, "ids").agg(F.count("*").alias("c"))
    in_bin = Window.partitionBy(*keys, "bin")
    so_far = in_bin.orderBy(value, "ids").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select(
        *keys, value, "ids", "c", "n",
        (F.col("before") + F.sum("c").over(so_far) - F.col("c")).alias("before"),
        (F.col("before") + F.sum("c").over(in_bin)).alias("upto"),
        F.max(value).over(in_bin).alias("top"), F.min("ids").over(Window.partitionBy(*keys, "bin", value)).alias("first_ids"),
    )
    largest = (F.col("upto") == F.col("n")) & (F.col(value) == F.col("top")) & (F.col("ids") == F.col("first_ids"))
    place = lambda name, test, at: F.when(test, F.struct(F.lit(name).alias("statistic"), at.cast("long").alias("place")))
    picks = F.array_compact(F.array(
        place("min", F.col("before") == 0, F.lit(0)),
        place("median", holds, middle - F.col("before")),
        place("max", largest, F.lit(0)),
    ))
    picks = counts.select(*keys, value, "ids", F.inline(picks))
    near = rows.select(*keys, value, "task_id", F.expr("task_id div 100").alias("ids"), *payload).join(picks, [*keys, value, "ids"])
    order = F.row_number().over(Window.partitionBy(*keys, "statistic").orderBy("task_id")) - 1
    return near.withColumn("order", order).filter("order = place").select(*keys, "statistic", value, "task_id", *payload)
