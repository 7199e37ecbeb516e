"""Cross-run comparison, display order and stacking of breakdowns.

Breakdowns are small (runs x buckets); these operators join them with the
run catalogue and the externally measured baselines.
"""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallclock.functions import buckets as B

# Rank of each section of the configured bucket order; unlisted buckets sit
# between the middle and the end sections.
SECTION_RANK = {"start": 0, "middle": 1, "end": 3}
UNLISTED_RANK = 2


def baseline_table(baseline_timings: DataFrame) -> DataFrame:
    """One row per measured bucket of each baseline configuration."""
    e = baseline_timings.select("system", "algo", "nodes", F.inline("timings"))
    return e.select(
        "system", "algo", "nodes", "bucket", "seconds", F.round(F.col("seconds") * F.lit(1e9)).cast("long").alias("ns")
    )


def bucket_positions(bucket_order: DataFrame) -> DataFrame:
    """Per listed bucket, its first section (start, middle, end) and position."""
    rank = F.create_map(*[x for k, v in SECTION_RANK.items() for x in (F.lit(k), F.lit(v))])
    bo = bucket_order.select("bucket", rank[F.col("section")].alias("sec"), "position").filter(F.col("sec").isNotNull())
    return bo.groupBy("bucket").agg(F.min(F.struct("sec", "position")).alias("k"))


def order_buckets(rows: DataFrame, bucket_order: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``position`` 1..n per group of ``keys`` from the configured order."""
    pos = bucket_positions(bucket_order)
    t = rows.join(pos, "bucket", "left")
    sec = F.coalesce(F.col("k.sec"), F.lit(UNLISTED_RANK))
    p = F.when(F.col("k").isNotNull(), F.col("k.position")).otherwise(F.lit(0))
    w = Window.partitionBy(*keys).orderBy(sec, p, F.col("bucket"))
    return t.withColumn("position", F.row_number().over(w).cast("int")).drop("k")


def stack(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Start and end of each bucket stacked in ``position`` order per group."""
    w = Window.partitionBy(*keys).orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("seconds").over(w), F.lit(0.0))
    return rows.withColumn("start_s", start).withColumn("end_s", F.col("start_s") + F.col("seconds"))


def compare_runs(breakdown: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean bucket seconds per (algo, nodes) over the runs of that size."""
    r = runs.filter(F.col("algo").isNotNull() & F.col("nodes").isNotNull()).select("run_id", "algo", "nodes")
    b = breakdown.join(r, "run_id")
    counted = b.select("algo", "nodes", "run_id").distinct().groupBy("algo", "nodes").agg(F.count("*").alias("runs"))
    s = b.groupBy("algo", "nodes", "bucket").agg(F.sum("seconds").alias("total"))
    return s.join(counted, ["algo", "nodes"]).select(
        "algo", "nodes", "bucket", (F.col("total") / F.col("runs")).alias("seconds"), "runs"
    )


def baseline_side(baseline: DataFrame, system: str) -> DataFrame:
    """Baseline seconds per (algo, nodes, bucket); null when never measured."""
    b = baseline.filter(F.col("system") == system)
    return b.groupBy("algo", "nodes", "bucket").agg(F.sum("seconds").alias("baseline_s"))


def compare_to_baseline(cmp: DataFrame, baseline: DataFrame, system: str = "mpi") -> DataFrame:
    s = cmp.select("algo", "nodes", "bucket", F.col("seconds").alias("spark_s"), F.lit(True).alias("in_s"))
    b = baseline_side(baseline, system).withColumn("in_b", F.lit(True))
    j = s.join(b, ["algo", "nodes", "bucket"], "full")
    presence = (
        F.when(F.col("in_s") & F.col("in_b"), "both").when(F.col("in_s"), "spark_only").otherwise("baseline_only")
    )
    return j.select("algo", "nodes", "bucket", "spark_s", "baseline_s", presence.alias("presence"))


def bucket_universe(cmp: DataFrame, baseline: DataFrame, system: str = "mpi") -> DataFrame:
    s = cmp.select("algo", "bucket").distinct().withColumn("in_spark", F.lit(True))
    b = baseline.filter(F.col("system") == system).select("algo", "bucket").distinct().withColumn("in_baseline", F.lit(True))
    j = s.join(b, ["algo", "bucket"], "full")
    ins, inb = F.coalesce("in_spark", F.lit(False)), F.coalesce("in_baseline", F.lit(False))
    status = F.when(ins & inb, "shared").when(ins, "spark_only").otherwise("baseline_only")
    return j.select("algo", "bucket", ins.alias("in_spark"), inb.alias("in_baseline"), status.alias("status"))


def baseline_comparison_report(c2b: DataFrame) -> DataFrame:
    g = c2b.groupBy("algo", "nodes").agg(
        F.sum("spark_s").alias("spark_total_s"),
        F.sum("baseline_s").alias("baseline_total_s"),
        F.count_if(F.col("presence") == "both").alias("shared"),
        F.count_if(F.col("presence") == "spark_only").alias("spark_only"),
        F.count_if(F.col("presence") == "baseline_only").alias("baseline_only"),
    )
    ratio = F.when(F.col("baseline_total_s") != 0, F.col("spark_total_s") / F.col("baseline_total_s"))
    return g.select("algo", "nodes", "spark_total_s", "baseline_total_s", ratio.alias("ratio"), "shared", "spark_only", "baseline_only")


def scaling_efficiency(cmp: DataFrame) -> DataFrame:
    t = cmp.groupBy("algo", "nodes").agg(F.sum("seconds").alias("total_s"))
    w = Window.partitionBy("algo")
    t = t.withColumn("base_nodes", F.min("nodes").over(w))
    base = F.first(F.when(F.col("nodes") == F.col("base_nodes"), F.col("total_s")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    t = t.withColumn("base_total", base)
    ok = (F.col("base_total") > 0) & (F.col("total_s") > 0)
    speedup = F.when(ok, F.col("base_total") / F.col("total_s"))
    return t.select(
        "algo", "nodes", "total_s", F.col("base_nodes").cast("int").alias("base_nodes"),
        speedup.alias("speedup"), (speedup * F.col("base_nodes") / F.col("nodes")).alias("efficiency"),
    )


def fleet_bucket_totals(breakdown: DataFrame, runs: DataFrame) -> DataFrame:
    b = breakdown.join(runs.select("run_id", "algo"), "run_id")
    g = b.groupBy("algo", "bucket").agg(F.sum("seconds").alias("seconds"), F.count_distinct("run_id").alias("run_count"))
    tot = F.sum("seconds").over(Window.partitionBy("algo"))
    return g.select("algo", "bucket", "seconds", "run_count", F.when(tot != 0, F.col("seconds") / tot).alias("share"))


def scaling_report(cmp: DataFrame, bucket_order: DataFrame) -> DataFrame:
    keys = ["algo", "nodes"]
    o = stack(order_buckets(cmp, bucket_order, keys), keys)
    return o.select("algo", "nodes", "bucket", "position", "seconds", "start_s", "end_s", "runs")


# Where a chart puts buckets that nobody ordered: these first, the wait for other tasks last.
FIRST_ON_CHARTS = (B.DRIVER_COMPUTE, B.TASK_START_DELAY, B.EXECUTOR_DESERIALIZE, B.SCHEDULER_DELAY)


def chart_bucket_selection(breakdown: DataFrame, bucket_order: DataFrame) -> DataFrame:
    """Chart positions of each run's buckets, in two modes.

    'default' needs no configuration and keeps all buckets; 'exact' keeps only those that
    ``bucket_order`` lists, in its order.
    """
    rows = breakdown.select("run_id", "bucket", "seconds")
    first = F.array_position(F.array(*map(F.lit, FIRST_ON_CHARTS)), F.col("bucket"))
    last = len(FIRST_ON_CHARTS) + 2
    place = F.when(first > 0, first).when(F.col("bucket") == B.WAIT_STAGE_END, last).otherwise(last - 1)
    default = rows.select(F.lit("default").alias("mode"), "*", F.struct(place.cast("int").alias("sec"), F.lit(0).alias("position")).alias("k"))
    exact = rows.join(bucket_positions(bucket_order), "bucket").select(F.lit("exact").alias("mode"), "run_id", "bucket", "seconds", "k")
    order = Window.partitionBy("mode", "run_id").orderBy("k.sec", "k.position", "bucket")
    both = default.unionByName(exact).withColumn("position", F.row_number().over(order).cast("int"))
    return both.select("mode", "run_id", "bucket", "position", "seconds")


def _earlier_medians(history: pd.DataFrame) -> pd.DataFrame:
    """Each run's median over the runs that started before it, for one bucket of one configuration.

    The values seen so far stay sorted; runs that start together don't count for each other.
    """
    seen, waiting, rows = [], [], []
    for run in history.sort_values("app_start_ms").itertuples():
        if waiting and waiting[0].app_start_ms < run.app_start_ms:
            for other in waiting:
                insort(seen, other.ns)
            waiting = []
        waiting.append(run)
        n = len(seen)
        if n:
            rows.append((run.run_id, run.bucket, n, (seen[(n - 1) // 2] + seen[n // 2]) / 2))
    return pd.DataFrame(rows, columns=["run_id", "bucket", "earlier_runs", "usual_ns"])


def run_regressions(breakdown: DataFrame, runs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each bucket of a run against its median over earlier runs of the same workload and size.

    A run without a bucket that it or an earlier run has counts as 0 for it.  One task follows one
    bucket through the runs of one configuration, so runs aren't paired with each other.
    """
    config = ["algo", "nodes"]
    whole = runs.select("run_id", *config).dropna().join(bounds.filter("wall_ms is not null").select("run_id", "app_start_ms"), "run_id")
    whole = whole.join(breakdown.select("run_id").distinct(), "run_id", "left_semi")
    own = breakdown.select("run_id", "bucket", "ns")
    first = own.join(whole, "run_id").groupBy(*config, "bucket").agg(F.min("app_start_ms").alias("since_ms"))
    every = whole.join(first, config).join(own, ["run_id", "bucket"], "left").withColumn("ns", F.coalesce("ns", F.lit(0)))
    usual = every.select(*config, "run_id", "bucket", "app_start_ms", "ns").groupBy(*config, "bucket").applyInPandas(
        _earlier_medians, "run_id string, bucket string, earlier_runs long, usual_ns double"
    )
    # Before its first run with the bucket, a configuration has nothing to tell about it.
    out = every.filter("app_start_ms >= since_ms").join(usual, ["run_id", "bucket"])
    seconds, usual_s = B.seconds(F.col("ns")), F.col("usual_ns") / F.lit(1e9)
    return out.select(
        "run_id", "bucket", *config, "earlier_runs", seconds.alias("seconds"), usual_s.alias("usual_s"), (seconds - usual_s).alias("change_s")
    )
