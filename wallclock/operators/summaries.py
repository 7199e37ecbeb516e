"""Representative tasks per stage and the run breakdown built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallclock.functions import buckets as B
from wallclock.operators.ranks import tasks_by_rank
from wallclock.operators.select import representative_tasks
from wallclock.operators.tasks import FIXED_BUCKET_COLUMNS, bucket_pairs

#: Statistics that choose one task; the mean is made of all.
CHOICES = ("min", "max", "median", "random")


def mean_task(wide_included: DataFrame, keys=("run_id", "stage_id")) -> DataFrame:
    """Mean of every bucket over the group's tasks (sum div task count).

    Each task's buckets are exploded unmerged from one scan of the wide rows
    and summed with map-side partial aggregation; same-named buckets add in
    the sum, which equals merging them per task first.  The first fixed bucket
    carries a mark of 1, so the group's task count comes out of the same
    aggregate, whatever the bucket names.
    """
    keys = list(keys)
    marked = F.array(*[
        F.struct(
            (F.col("phase") if name is None else F.lit(name)).alias("bucket"),
            F.col(c).cast("long").alias("ns"),
            F.lit(1 if i == 0 else 0).alias("one"),
        )
        for i, (name, c) in enumerate(FIXED_BUCKET_COLUMNS)
    ])
    accs = F.transform(
        F.coalesce(F.col("accs"), F.array()),
        lambda a: F.struct(a["bucket"].alias("bucket"), a["ns"].cast("long").alias("ns"), F.lit(0).alias("one")),
    )
    rows = wide_included.select(*keys, F.inline(F.concat(marked, accs)))
    g = rows.groupBy(*keys, "bucket").agg(F.sum(F.col("ns").cast("decimal(20,0)")).alias("total"), F.sum("one").alias("marks"))
    g = g.withColumn("tasks", F.sum("marks").over(Window.partitionBy(*keys)))
    # Long division truncating toward zero keeps the means exact integers.
    ns = F.expr("total div tasks")
    return g.select(*keys, "bucket", ns.alias("ns"), F.col("tasks").cast("long").alias("tasks"), B.seconds(ns).alias("seconds"))


def chosen_tasks(wide_included: DataFrame, statistics=CHOICES, keys=("run_id", "stage_id"), seed: int = 42) -> DataFrame:
    """Bucket rows of the tasks that each statistic chooses per group."""
    keys = list(keys)
    # The bucket columns ride along with the pick; the task's (bucket, ns)
    # array is built only for the chosen tasks, not for every task.
    bucket_cols = ["phase", "accs", *[c for _, c in FIXED_BUCKET_COLUMNS]]
    ids = [c for c in ("task_id", "executor_id") if c not in keys]
    picked = representative_tasks(wide_included, keys, tuple(statistics), [*ids, *bucket_cols], seed)
    out = picked.select("statistic", *keys, *ids, F.inline(bucket_pairs()))
    return out.select("statistic", "run_id", "stage_id", "task_id", "executor_id", "bucket", "ns")


def representative_tasks_by_key(bucket_rows: DataFrame) -> DataFrame:
    """Per stage, the tasks with the least, median and most time in each bucket.

    Every bucket is a ranking key in turn; all keys are ranked together.
    """
    rows = bucket_rows.withColumnRenamed("bucket", "ranking_key")
    found = tasks_by_rank(rows, ["run_id", "stage_id", "ranking_key"], "ns", ["executor_id", "finish_offset_ms"])
    return found.select("run_id", "stage_id", "ranking_key", "statistic", "task_id", "executor_id", "finish_offset_ms", F.col("ns").alias("key_ns"))


def fold_overheads(rows: DataFrame, keys=("run_id", "stage_id")) -> DataFrame:
    """Merge fetch wait, shuffle write and result serialization into Task Overhead Time."""
    g = rows.groupBy(*keys, B.fold_name(F.col("bucket")).alias("bucket")).agg(F.sum("ns").alias("ns"))
    return g.select(*keys, "bucket", "ns", B.seconds(F.col("ns")).alias("seconds"))


def run_breakdown(stage_rows: DataFrame, labels: DataFrame, fold: bool = True) -> DataFrame:
    """Sum per-stage rows over stages, add labelled driver time, optionally fold."""
    rows = stage_rows.select("run_id", "bucket", "ns").unionByName(labels.select("run_id", "bucket", "ns"))
    name = B.fold_name(F.col("bucket")) if fold else F.col("bucket")
    g = rows.groupBy("run_id", name.alias("bucket")).agg(F.sum("ns").alias("ns"))
    return g.select("run_id", "bucket", "ns", B.seconds(F.col("ns")).alias("seconds"))


def run_breakdown_statistics(mean: DataFrame, chosen: DataFrame, labels: DataFrame) -> DataFrame:
    """The folded run breakdown under every statistic at once."""
    every = F.explode(F.array(*[F.lit(s) for s in B.STATISTICS])).alias("statistic")
    rows = mean.select("run_id", F.lit("mean").alias("statistic"), "bucket", "ns")
    rows = rows.unionByName(chosen.select("run_id", "statistic", "bucket", "ns")).unionByName(labels.select("run_id", every, "bucket", "ns"))
    g = rows.groupBy("run_id", "statistic", B.fold_name(F.col("bucket")).alias("bucket")).agg(F.sum("ns").alias("ns"))
    return g.select("run_id", "statistic", "bucket", "ns", B.seconds(F.col("ns")).alias("seconds"))


def executor_summary(wide_included: DataFrame, seed: int = 42) -> DataFrame:
    """Per (stage, executor) representative task for each statistic, folded."""
    keys = ["run_id", "stage_id", "executor_id"]
    mean = mean_task(wide_included, keys).select(*keys, F.lit("mean").alias("statistic"), "bucket", "ns")
    rows = mean.unionByName(chosen_tasks(wide_included, CHOICES, keys, seed).drop("task_id"))
    return fold_overheads(rows, (*keys, "statistic")).drop("seconds")


def executor_breakdown(exec_summary: DataFrame) -> DataFrame:
    m = exec_summary.filter(F.col("statistic") == "mean")
    g = m.groupBy("run_id", "executor_id", "bucket").agg(
        F.sum("ns").alias("ns"), F.count_distinct("stage_id").alias("stages")
    )
    return g.select("run_id", "executor_id", "bucket", "ns", "stages", B.seconds(F.col("ns")).alias("seconds"))
