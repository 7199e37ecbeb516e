"""Timelines: tasks laid out within stages, stages within runs, executor lanes.

Bucket order inside a task is resolved in the row: the configured order is a
small map read through a scalar subquery, each task's (bucket, ns) array is
sorted by it, and segment offsets are running sums over the array.  No
per-task shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallclock.functions import buckets as B
from wallclock.operators.compare import UNLISTED_RANK, bucket_positions
from wallclock.operators.tasks import bucket_pairs


def order_map(bucket_order: DataFrame):
    """Scalar subquery: map bucket -> struct(section rank, position)."""
    pos = bucket_positions(bucket_order)
    return pos.agg(F.map_from_entries(F.collect_list(F.struct("bucket", "k")))).scalar()


SEGMENTS = "array<struct<position:int,bucket:string,ns:bigint,offset_ns:bigint>>"


def laid_out(pairs, omap):
    """Sort (bucket, ns) pairs by the display order and add segment offsets (ns).

    One pass over the sorted array carries the running offset, so each task
    costs a sort and a scan of its own few buckets.
    """
    keyed = F.transform(
        pairs,
        lambda p: F.struct(
            F.coalesce(omap[p["bucket"]]["sec"], F.lit(UNLISTED_RANK)).alias("sec"),
            F.coalesce(omap[p["bucket"]]["position"], F.lit(0)).alias("pos"),
            p["bucket"].alias("bucket"),
            p["ns"].cast("long").alias("ns"),
        ),
    )
    start = F.struct(F.array().cast(SEGMENTS).alias("segs"), F.lit(0).cast("long").alias("total"))

    def step(acc, x):
        seg = F.struct(
            (F.size(acc["segs"]) + 1).cast("int").alias("position"),
            x["bucket"].alias("bucket"),
            x["ns"].alias("ns"),
            acc["total"].alias("offset_ns"),
        )
        return F.struct(F.array_append(acc["segs"], seg).alias("segs"), (acc["total"] + x["ns"]).alias("total"))

    return F.aggregate(F.array_sort(keyed), start, step, lambda acc: acc["segs"])


def task_timeline(wide_included: DataFrame, bucket_order: DataFrame) -> DataFrame:
    """Each task as a lane of its stage and executor, buckets laid end to end."""
    lane_w = Window.partitionBy("run_id", "stage_id", "executor_id").orderBy("start_delay_ns", "task_id")
    t = wide_included.withColumn("omap", order_map(bucket_order)).select(
        "run_id", "stage_id", "executor_id", "task_id",
        F.row_number().over(lane_w).cast("int").alias("lane"),
        laid_out(bucket_pairs(), F.col("omap")).alias("segs"),
    )
    e = t.select("run_id", "stage_id", "executor_id", "task_id", "lane", F.inline("segs"))
    return e.select(
        "run_id", "stage_id", "executor_id", "task_id", "lane", "bucket", "position",
        B.seconds(F.col("offset_ns")).alias("seg_start_s"),
        B.seconds(F.col("offset_ns") + F.col("ns")).alias("seg_end_s"),
        (~F.col("bucket").isin(*B.HIDDEN_ON_TIMELINE)).alias("visible"),
    )


def stage_timeline(gaps: DataFrame, durations: DataFrame, bounds: DataFrame) -> DataFrame:
    """Alternating driver gaps and stages as offsets from application start."""
    full = bounds.filter(F.col("app_start_ms").isNotNull() & F.col("app_end_ms").isNotNull()).select("run_id")
    w = Window.partitionBy("run_id").orderBy("stage_id")
    st = durations.join(full, "run_id").select(
        "run_id",
        (F.row_number().over(w) * 2 - 1).cast("int").alias("seq"),
        F.lit("stage").alias("kind"),
        "stage_id",
        F.lit(None).cast("int").alias("gap_index"),
        (F.col("duration_ms") / F.lit(1000.0)).alias("length_s"),
    )
    gp = gaps.join(full, "run_id").select(
        "run_id",
        (F.col("gap_index") * 2).cast("int").alias("seq"),
        F.lit("driver").alias("kind"),
        F.lit(None).cast("long").alias("stage_id"),
        "gap_index",
        (F.col("gap_ms") / F.lit(1000.0)).alias("length_s"),
    )
    u = st.unionByName(gp)
    run = Window.partitionBy("run_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("start_s", F.coalesce(F.sum("length_s").over(run), F.lit(0.0)))
    return u.withColumn("end_s", F.col("start_s") + F.col("length_s"))


def executor_timeline(exec_summary: DataFrame, tasks: DataFrame, stages: DataFrame, executors: DataFrame, bounds: DataFrame, bucket_order: DataFrame) -> DataFrame:
    """One lane per (run, executor, statistic) over all stages of the run, in seconds since it started.

    In a stage that the executor worked in, its representative task's buckets are laid end to end
    from the stage's start; a stage that it sat out is one idle segment.  Executors that never ran
    a task are idle throughout.  Runs without a start event are timed from their first stage.
    ``tasks`` are those that ``exec_summary`` was made of; they tell who worked when without ranking them again.
    """
    keys = ["run_id", "executor_id", "statistic"]
    first = stages.groupBy("run_id").agg(F.min("submit_ms").alias("first_ms")).join(bounds.select("run_id", "app_start_ms"), "run_id", "left")
    since = F.coalesce("app_start_ms", "first_ms")
    at = lambda c: (F.col(c) - since) / F.lit(1000.0)
    placed = stages.join(first, "run_id").select("run_id", "stage_id", at("submit_ms").alias("stage_start_s"), at("complete_ms").alias("stage_end_s"))
    worked = exec_summary.groupBy(*keys, "stage_id").agg(F.collect_list(F.struct("bucket", "ns")).alias("pairs"))
    segs = worked.join(placed, ["run_id", "stage_id"]).withColumn("omap", order_map(bucket_order))
    segs = segs.select(*keys, "stage_id", "stage_start_s", F.inline(laid_out(F.col("pairs"), F.col("omap"))))
    work = segs.select(
        *keys, "stage_id", F.lit("task").alias("kind"), "bucket", "position",
        (F.col("stage_start_s") + B.seconds(F.col("offset_ns"))).alias("start_s"),
        (F.col("stage_start_s") + B.seconds(F.col("offset_ns") + F.col("ns"))).alias("end_s"),
        (~F.col("bucket").isin(*B.HIDDEN_ON_TIMELINE)).alias("visible"),
    )
    busy = tasks.select("run_id", "executor_id", "stage_id").distinct()
    every = executors.select("run_id", "executor_id").union(busy.select("run_id", "executor_id")).distinct()
    idle = every.join(placed, "run_id").join(busy, ["run_id", "executor_id", "stage_id"], "left_anti").select(
        "run_id", "executor_id", F.explode(F.array(*map(F.lit, B.STATISTICS))).alias("statistic"),
        "stage_id", F.lit("idle").alias("kind"), F.lit(None).cast("string").alias("bucket"), F.lit(0).alias("position"),
        F.col("stage_start_s").alias("start_s"), F.col("stage_end_s").alias("end_s"), F.lit(True).alias("visible"),
    )
    return work.unionByName(idle)
