"""Pick representative tasks per group: the first, median and last to finish, and a random one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallclock.operators.ranks import tasks_by_rank


def random_key(seed: int) -> Column:
    """The first 60 bits of the MD5 of '<seed>:<run_id>:<task_id>'; the smallest wins."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("run_id"), F.col("task_id").cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def random_task(rows: DataFrame, keys: list[str], payload: list[str], seed: int) -> DataFrame:
    """One row per group, always the same for a seed."""
    rows = rows.select("*", random_key(seed).alias("draw"))
    least = rows.groupBy(*keys).agg(F.min("draw").alias("draw"))
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("task_id"))  # should two keys be equal
    drawn = rows.join(least, [*keys, "draw"]).withColumn("first", first).filter("first = 1")
    return drawn.select(*keys, F.lit("random").alias("statistic"), *payload)


def representative_tasks(rows: DataFrame, keys: list[str], statistics: tuple[str, ...], payload: list[str], seed: int = 42) -> DataFrame:
    """keys, statistic and payload of the task that each of ``statistics`` picks by ``finish_offset_ms``.

    'min', 'median' and 'max' come from one count of the finish offsets, whichever are asked for.
    """
    out = None
    ranked = [s for s in statistics if s != "random"]
    if ranked:
        others = [c for c in payload if c != "task_id"]
        picked = tasks_by_rank(rows, keys, "finish_offset_ms", others).filter(F.col("statistic").isin(ranked))
        out = picked.select(*keys, "statistic", *payload)
    if "random" in statistics:
        drawn = random_task(rows, keys, payload, seed)
        out = drawn if out is None else out.unionByName(drawn)
    return out
