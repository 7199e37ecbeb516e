"""Application bounds and the driver time between stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallclock.functions import buckets as B
from wallclock.functions import events as ev


def app_bounds(app_ev: DataFrame, runs_with_lines: DataFrame) -> DataFrame:
    """Start and end of each run with lines; null when the event is missing."""
    g = app_ev.groupBy("run_id").agg(
        F.min(F.when(F.col("event") == ev.APPLICATION_START, F.col("ts_ms"))).alias("app_start_ms"),
        F.min(F.when(F.col("event") == ev.APPLICATION_END, F.col("ts_ms"))).alias("app_end_ms"),
    )
    out = runs_with_lines.join(g, "run_id", "left")
    return out.select(
        "run_id", "app_start_ms", "app_end_ms", (F.col("app_end_ms") - F.col("app_start_ms")).alias("wall_ms")
    )


def executor_count(app_ev: DataFrame, runs_with_lines: DataFrame) -> DataFrame:
    """Distinct executors added per run; removals are ignored."""
    g = (
        app_ev.filter(F.col("event") == ev.EXECUTOR_ADDED)
        .groupBy("run_id")
        .agg(F.count_distinct("executor_id").alias("num_executors"))
    )
    return runs_with_lines.join(g, "run_id", "left").select(
        "run_id", F.coalesce("num_executors", F.lit(0)).cast("long").alias("num_executors")
    )


def driver_gaps(stages: DataFrame, bounds: DataFrame) -> DataFrame:
    """n + 1 gaps per run for its n stages ordered by id: before, between, after.

    One small window over the stages of each run (stages, not tasks).
    """
    w = Window.partitionBy("run_id").orderBy("stage_id")
    s = stages.select(
        "run_id",
        "stage_id",
        "submit_ms",
        "complete_ms",
        F.row_number().over(w).alias("i"),
        F.lag("complete_ms").over(w).alias("prev_complete"),
        F.lag("stage_id").over(w).alias("prev_stage"),
        F.count("*").over(Window.partitionBy("run_id")).alias("n"),
    ).join(bounds.select("run_id", "app_start_ms", "app_end_ms"), "run_id", "left")
    before = s.select(
        "run_id",
        (F.col("i") - 1).cast("int").alias("gap_index"),
        "n",
        F.col("prev_stage").alias("prev_stage_id"),
        F.col("stage_id").alias("next_stage_id"),
        (F.col("submit_ms") - F.when(F.col("i") == 1, F.col("app_start_ms")).otherwise(F.col("prev_complete"))).alias("gap_ms"),
    )
    after = s.filter(F.col("i") == F.col("n")).select(
        "run_id",
        F.col("n").cast("int").alias("gap_index"),
        "n",
        F.col("stage_id").alias("prev_stage_id"),
        F.lit(None).cast("long").alias("next_stage_id"),
        (F.col("app_end_ms") - F.col("complete_ms")).alias("gap_ms"),
    )
    gaps = before.unionByName(after).filter(F.col("gap_ms").isNotNull())
    return gaps.select(
        "run_id",
        "gap_index",
        (F.col("gap_index") - (F.col("n") + 1)).cast("int").alias("index_from_end"),
        "prev_stage_id",
        "next_stage_id",
        "gap_ms",
        (F.col("gap_ms") < 0).alias("overlaps"),
    )


def driver_time(gaps: DataFrame) -> DataFrame:
    g = gaps.groupBy("run_id").agg(
        F.sum("gap_ms").alias("driver_ms"),
        F.count("*").cast("int").alias("gaps"),
        F.count_if(F.col("overlaps")).cast("int").alias("overlapping"),
    )
    return g.select("run_id", "driver_ms", (F.col("driver_ms") / F.lit(1000.0)).alias("driver_s"), "gaps", "overlapping")


def run_time(bounds: DataFrame, durations: DataFrame, gaps: DataFrame, runs: DataFrame, excluded_stages: DataFrame) -> DataFrame:
    """Run length, total and net of excluded stages, and run_time_s, which adds the first and last driver gaps."""
    excl = excluded_stages.select("algo", "stage_id").distinct().join(runs.select("run_id", "algo"), "algo")
    ex_ms = (
        durations.join(excl.select("run_id", "stage_id"), ["run_id", "stage_id"], "left_semi")
        .groupBy("run_id")
        .agg(F.sum("duration_ms").alias("excluded_ms"))
    )
    ends = gaps.groupBy("run_id").agg(
        F.max(F.when(F.col("gap_index") == 0, F.col("gap_ms"))).alias("first_gap"),
        F.max(F.when(F.col("index_from_end") == -1, F.col("gap_ms"))).alias("last_gap"),
    )
    t = bounds.join(ex_ms, "run_id", "left").join(ends, "run_id", "left")
    ex = F.coalesce("excluded_ms", F.lit(0))
    return t.select(
        "run_id",
        (F.col("wall_ms") / F.lit(1000.0)).alias("wall_s"),
        ((F.col("wall_ms") - ex) / F.lit(1000.0)).alias("included_s"),
        ((F.col("wall_ms") + F.col("first_gap") + F.col("last_gap") - ex) / F.lit(1000.0)).alias("run_time_s"),
    )


def label_driver_time(gaps: DataFrame, runs: DataFrame, driver_labels: DataFrame) -> DataFrame:
    """Driver Compute Time plus one row per label that took a gap."""
    labels = driver_labels.select("algo", "label", "gap_index").distinct().join(runs.select("run_id", "algo"), "algo")
    taken = labels.join(
        gaps.select("run_id", F.col("gap_index").alias("gi"), "index_from_end", "gap_ms"),
        "run_id",
    ).filter(
        F.when(F.col("gap_index") >= 0, F.col("gi") == F.col("gap_index")).otherwise(
            F.col("index_from_end") == F.col("gap_index")
        )
    )
    per_label = taken.groupBy("run_id", F.col("label").alias("bucket")).agg(
        (F.sum("gap_ms") * F.lit(B.NS_PER_MS)).alias("ns")
    )
    total = gaps.groupBy("run_id").agg((F.sum("gap_ms") * F.lit(B.NS_PER_MS)).alias("total"))
    moved = per_label.groupBy("run_id").agg(F.sum("ns").alias("moved"))
    dct = total.join(moved, "run_id", "left").select(
        "run_id", F.lit(B.DRIVER_COMPUTE).alias("bucket"), (F.col("total") - F.coalesce("moved", F.lit(0))).alias("ns")
    )
    out = dct.unionByName(per_label).groupBy("run_id", "bucket").agg(F.sum("ns").alias("ns"))
    return out.select("run_id", "bucket", "ns", B.seconds(F.col("ns")).alias("seconds"))
