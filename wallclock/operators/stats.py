"""Per-stage statistics of each bucket taken independently over tasks.

Exact quantiles count values in bins and rank only those bins that hold one (see
``ranks``), so a stage of any size spreads over many tasks.  The approximate
variants use ``percentile_approx`` sketches, which merge on the map side and
bound memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.functions import buckets as B
from wallclock.operators.ranks import binned, quantiles

KEYS = ["run_id", "stage_id", "bucket"]


def bucket_stats(rows: DataFrame) -> DataFrame:
    """Min, max, truncated mean and interpolated median of each stage bucket."""
    bins = binned(rows, KEYS, "ns")
    basic = bins.groupBy(*KEYS).agg(F.min("lo").alias("mn"), F.max("hi").alias("mx"), F.sum("total").alias("total"))
    return basic.join(quantiles(rows, KEYS, "ns", bins, {"median": 0.5}), KEYS).select(
        *KEYS,
        "n",
        B.seconds(F.col("mn")).alias("min_s"),
        B.seconds(F.col("mx")).alias("max_s"),
        B.seconds(F.expr("total div n")).alias("mean_s"),
        (F.col("median") / F.lit(1e9)).alias("median_s"),
    )


def bucket_stats_approx(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact n, min, max; sketched quartiles within 1/accuracy rank error."""
    g = rows.groupBy(*KEYS).agg(
        F.count("*").alias("n"),
        F.min("ns").alias("mn"),
        F.max("ns").alias("mx"),
        F.percentile_approx("ns", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return g.select(
        *KEYS,
        "n",
        B.seconds(F.col("mn")).alias("min_s"),
        B.seconds(F.col("mx")).alias("max_s"),
        B.seconds(F.col("q")[0]).alias("q1_s"),
        B.seconds(F.col("q")[1]).alias("median_s"),
        B.seconds(F.col("q")[2]).alias("q3_s"),
    )


def bucket_stddev(rows: DataFrame) -> DataFrame:
    x = B.seconds(F.col("ns"))
    g = rows.groupBy(*KEYS).agg(F.count("*").alias("n"), F.avg(x).alias("mean_s"), F.stddev_pop(x).alias("sd"))
    sd = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("sd"))
    return g.select(*KEYS, "n", "mean_s", sd.alias("stddev_s"), (sd / F.sqrt(F.col("n"))).alias("stderr_s"))


def _fences(rows: DataFrame) -> DataFrame:
    """Quartiles in ns and the fences 1.5 interquartile ranges outside them."""
    q = quantiles(rows, KEYS, "ns", binned(rows, KEYS, "ns"), {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return q.select("*", (F.col("q1") - reach).alias("lo_fence"), (F.col("q3") + reach).alias("hi_fence"))


def bucket_boxplot(rows: DataFrame) -> DataFrame:
    """Quartiles, whiskers and number of outliers of each stage bucket.

    Whiskers end at the outermost values within the fences, but never inside the box.
    """
    ns, box = F.col("ns"), _fences(rows)
    inside = rows.select(*KEYS, "ns").join(box.select(*KEYS, "lo_fence", "hi_fence"), KEYS).groupBy(*KEYS).agg(
        F.min(F.when(ns >= F.col("lo_fence"), ns)).alias("lo"),
        F.max(F.when(ns <= F.col("hi_fence"), ns)).alias("hi"),
        F.count_if((ns < F.col("lo_fence")) | (ns > F.col("hi_fence"))).alias("outliers"),
    )
    s = lambda c: c.cast("double") / F.lit(1e9)
    return box.join(inside, KEYS).select(
        *KEYS,
        "n",
        *[s(F.col(c)).alias(f"{c}_s") for c in ("q1", "median", "q3")],
        s(F.least("lo", "q1")).alias("whisker_lo_s"),
        s(F.greatest("hi", "q3")).alias("whisker_hi_s"),
        "outliers",
    )


def boxplot_outlier_tasks(rows: DataFrame) -> DataFrame:
    """The tasks that :func:`bucket_boxplot` counts as outliers."""
    low, high = F.col("ns") < F.col("lo_fence"), F.col("ns") > F.col("hi_fence")
    t = rows.join(_fences(rows).select(*KEYS, "lo_fence", "hi_fence"), KEYS).filter(low | high)
    return t.select(
        *KEYS,
        "task_id",
        "executor_id",
        B.seconds(F.col("ns")).alias("seconds"),
        F.when(low, F.lit("low")).otherwise(F.lit("high")).alias("side"),
    )


def bucket_breakdown(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Per-bucket statistics summed over stages, plus labelled driver time."""
    cols = ["min_s", "max_s", "mean_s", "median_s"]
    s = stats.groupBy("run_id", "bucket").agg(*[F.sum(c).alias(c) for c in cols])
    lab = labels.select("run_id", "bucket", *[F.col("seconds").alias(c) for c in cols])
    g = s.unionByName(lab).groupBy("run_id", "bucket").agg(*[F.sum(c).alias(c) for c in cols])
    return g


def stage_duration_percentiles_approx(offsets: DataFrame, accuracy: int = 10000) -> DataFrame:
    g = offsets.groupBy("run_id", "stage_id").agg(
        F.count("*").alias("n"),
        F.max("duration_ms").alias("max_ms"),
        F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "run_id", "stage_id", "n", "max_ms",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"),
    )


def bucket_scaling(rows: DataFrame, executors: DataFrame, bucket: str = B.TASK_START_DELAY) -> DataFrame:
    """Per run: sum, max and stage-ordered list of one bucket's per-stage maxima."""
    m = rows.filter(F.col("bucket") == bucket).groupBy("run_id", "stage_id").agg(F.max("ns").alias("mx"))
    g = m.groupBy("run_id").agg(
        F.sum("mx").alias("sum_ns"),
        F.max("mx").alias("max_ns"),
        F.sort_array(F.collect_list(F.struct("stage_id", "mx"))).alias("per_stage"),
    )
    return g.join(executors, "run_id", "left").select(
        "run_id",
        "num_executors",
        B.seconds(F.col("sum_ns")).alias("sum_s"),
        B.seconds(F.col("max_ns")).alias("max_s"),
        F.transform("per_stage", lambda x: B.seconds(x["mx"])).alias("stage_maxima"),
    )
