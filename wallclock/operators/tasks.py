"""Stage and task tables and the per-task decomposition into time buckets.

Tasks are kept wide (one row per task) for as long as possible: phases,
exclusions and accumulable rules are resolved per stage, and a task meets them
in a single join on ``(run_id, stage_id, stage_attempt)``.  The long form, one
row per bucket, is produced inside each row with ``inline`` after same-named
buckets are merged in the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.functions import buckets as B

TASK_COLUMNS = [
    "run_id",
    "stage_id",
    "stage_attempt",
    "task_id",
    "executor_id",
    "launch_ms",
    "finish_ms",
    "getting_result_ms",
    "deserialize_ms",
    "run_ms",
    "result_ser_ms",
    "gc_ms",
    "fetch_wait_ms",
    "shuffle_write_ns",
]

BUCKET_COLUMNS = ["run_id", "stage_id", "executor_id", "task_id", "finish_offset_ms", "bucket", "ns"]


def stage_table(stage_events: DataFrame) -> DataFrame:
    """One row per completed stage, taken from its highest completed attempt."""
    last = F.max(
        F.struct("stage_attempt", "complete_ms", "submit_ms", "stage_name")
    ).alias("last")
    g = stage_events.groupBy("run_id", "stage_id").agg(
        last, F.count_distinct("stage_attempt").cast("int").alias("attempts")
    )
    return g.select(
        "run_id",
        "stage_id",
        F.col("last.stage_attempt").alias("stage_attempt"),
        F.col("last.stage_name").alias("stage_name"),
        F.col("last.submit_ms").alias("submit_ms"),
        F.col("last.complete_ms").alias("complete_ms"),
        "attempts",
    )


def stage_durations(stages: DataFrame) -> DataFrame:
    d = F.col("complete_ms") - F.col("submit_ms")
    return stages.select(
        "run_id", "stage_id", "stage_name", d.alias("duration_ms"), (d / F.lit(1000.0)).alias("duration_s")
    )


def kept_attempts(task_events: DataFrame) -> DataFrame:
    """Task attempts that neither failed nor were killed."""
    return task_events.filter(~F.col("failed") & ~F.col("killed"))


def drop_failed_tasks(task_events: DataFrame) -> DataFrame:
    return kept_attempts(task_events).select("run_id", "task_id", "stage_id", "stage_attempt", "executor_id")


def task_table(task_events: DataFrame, stages: DataFrame) -> DataFrame:
    """Kept tasks of completed stage attempts; orphans of other attempts drop out."""
    keys = stages.select("run_id", "stage_id", "stage_attempt")
    return kept_attempts(task_events).join(keys, ["run_id", "stage_id", "stage_attempt"]).select(
        *TASK_COLUMNS, "accumulables"
    )


def task_stage_offsets(tasks: DataFrame, stages: DataFrame) -> DataFrame:
    t = tasks.join(
        stages.select("run_id", "stage_id", "stage_attempt", "submit_ms", "complete_ms"),
        ["run_id", "stage_id", "stage_attempt"],
    )
    return t.select(
        "run_id",
        "stage_id",
        "task_id",
        (F.col("launch_ms") - F.col("submit_ms")).alias("start_delay_ms"),
        (F.col("finish_ms") - F.col("launch_ms")).alias("duration_ms"),
        (F.col("finish_ms") - F.col("submit_ms")).alias("finish_offset_ms"),
        (F.col("complete_ms") - F.col("finish_ms")).alias("wait_ms"),
    )


def result_fetch_ms():
    """Time spent fetching the result: finish minus the fetch start, when logged."""
    g = F.col("getting_result_ms")
    return F.when(g > 0, F.col("finish_ms") - g).otherwise(F.lit(0)).cast("long")


def scheduler_delay_ms():
    """Task time not explained by run, deserialize, serialize and result fetch."""
    return (F.col("finish_ms") - F.col("launch_ms")) - (
        F.col("run_ms") + F.col("deserialize_ms") + F.col("result_ser_ms") + result_fetch_ms()
    )


def scheduler_delay(tasks: DataFrame) -> DataFrame:
    return tasks.select(
        "run_id", "task_id", result_fetch_ms().alias("result_fetch_ms"), scheduler_delay_ms().alias("scheduler_delay_ms")
    )


def accumulable_rule_sets(runs: DataFrame, accumulable_rules: DataFrame) -> DataFrame:
    """Per run, the array of its workload's accumulable rules."""
    rules = accumulable_rules.dropDuplicates().groupBy("algo").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "accum_name", "carve_out"))).alias("acc_rules")
    )
    return runs.select("run_id", "algo").join(rules, "algo").select("run_id", "acc_rules")


def stage_info(
    stages: DataFrame,
    phases: DataFrame,
    runs: DataFrame,
    excluded_stages: DataFrame,
    accumulable_rules: DataFrame,
) -> DataFrame:
    """Everything a task needs from its stage, one row per completed stage."""
    excl = (
        excluded_stages.select("algo", "stage_id")
        .distinct()
        .join(runs.select("run_id", "algo"), "algo")
        .select("run_id", "stage_id", F.lit(True).alias("excluded"))
    )
    out = (
        stages.select("run_id", "stage_id", "stage_attempt", "submit_ms", "complete_ms")
        .join(phases.select("run_id", "stage_id", "phase"), ["run_id", "stage_id"], "left")
        .join(excl, ["run_id", "stage_id"], "left")
        .join(accumulable_rule_sets(runs, accumulable_rules), "run_id", "left")
    )
    return out.select(
        "run_id",
        "stage_id",
        "stage_attempt",
        "submit_ms",
        "complete_ms",
        "phase",
        F.coalesce("excluded", F.lit(False)).alias("excluded"),
        F.coalesce("acc_rules", F.array().cast("array<struct<bucket:string,accum_name:string,carve_out:boolean>>")).alias("acc_rules"),
    )


def accumulable_ns(accumulables, name):
    """The last entry named ``name``: its Update (ms) in whole ns; 0 without one or if it is no number."""
    last = F.try_element_at(F.filter(accumulables, lambda a: a["Name"] == name), F.lit(-1))
    ms = last["Update"].try_cast("double")
    return F.coalesce(F.round(ms * F.lit(1e6)).try_cast("long"), F.lit(0).cast("long"))


def task_wide(tasks: DataFrame, info: DataFrame) -> DataFrame:
    """One row per kept task with every bucket as a column.

    ``accs`` holds the accumulable buckets (bucket, ns, carve_out) of the
    run's rules; ``compute_ns`` is the phase bucket.
    """
    t = tasks.join(info, ["run_id", "stage_id", "stage_attempt"])
    accs = F.transform(
        F.col("acc_rules"),
        lambda r: F.struct(
            r["bucket"].alias("bucket"),
            accumulable_ns(F.col("accumulables"), r["accum_name"]).alias("ns"),
            r["carve_out"].alias("carve_out"),
        ),
    )
    t = t.withColumn("accs", accs)
    carved = F.aggregate(
        F.col("accs"),
        F.lit(0).cast("long"),
        lambda acc, a: acc + F.when(a["carve_out"], a["ns"]).otherwise(F.lit(0).cast("long")),
    )
    ms = F.lit(B.NS_PER_MS)
    return t.select(
        "run_id",
        "stage_id",
        "stage_attempt",
        "executor_id",
        "task_id",
        "excluded",
        "phase",
        "accs",
        "launch_ms",
        "finish_ms",
        "submit_ms",
        "complete_ms",
        "gc_ms",
        (F.col("finish_ms") - F.col("submit_ms")).alias("finish_offset_ms"),
        ((F.col("launch_ms") - F.col("submit_ms")) * ms).alias("start_delay_ns"),
        (F.col("deserialize_ms") * ms).alias("deserialize_ns"),
        (scheduler_delay_ms() * ms).alias("scheduler_delay_ns"),
        (F.col("run_ms") * ms - F.col("fetch_wait_ms") * ms - F.col("shuffle_write_ns") - carved).alias("compute_ns"),
        (F.col("fetch_wait_ms") * ms).alias("fetch_wait_ns"),
        (F.col("result_ser_ms") * ms).alias("result_ser_ns"),
        F.col("shuffle_write_ns"),
        (result_fetch_ms() * ms).alias("result_fetch_ns"),
        ((F.col("complete_ms") - F.col("finish_ms")) * ms).alias("wait_ns"),
    )


# The fixed buckets of the wide task table: (bucket name, ns column); the
# phase bucket (named by the ``phase`` column) holds ``compute_ns``.
FIXED_BUCKET_COLUMNS = (
    (B.TASK_START_DELAY, "start_delay_ns"),
    (B.EXECUTOR_DESERIALIZE, "deserialize_ns"),
    (B.SCHEDULER_DELAY, "scheduler_delay_ns"),
    (None, "compute_ns"),
    (B.FETCH_WAIT, "fetch_wait_ns"),
    (B.RESULT_SERIALIZATION, "result_ser_ns"),
    (B.SHUFFLE_WRITE, "shuffle_write_ns"),
    (B.GETTING_RESULT, "result_fetch_ns"),
    (B.WAIT_STAGE_END, "wait_ns"),
)


def fixed_pairs():
    """The fixed buckets of a wide row as an array of (bucket, ns), not merged."""
    return F.array(*[
        F.struct((F.col("phase") if name is None else F.lit(name)).alias("bucket"), F.col(col).alias("ns"))
        for name, col in FIXED_BUCKET_COLUMNS
    ])


def bucket_pairs(include_uncarved: bool = True):
    """The task's buckets as a merged array of (bucket, ns), in a fixed order."""
    fixed = fixed_pairs()
    accs = F.col("accs")
    if not include_uncarved:
        accs = F.filter(accs, lambda a: a["carve_out"])
    accs = F.transform(accs, lambda a: F.struct(a["bucket"].alias("bucket"), a["ns"].alias("ns")))
    return B.merge_same_named(F.concat(fixed, accs))


def task_buckets_long(wide: DataFrame) -> DataFrame:
    """One row per (task, bucket) with same-named buckets merged in the row."""
    return wide.select(
        "run_id", "stage_id", "executor_id", "task_id", "finish_offset_ms", F.inline(bucket_pairs())
    )


def accumulable_buckets(wide: DataFrame) -> DataFrame:
    return wide.select("run_id", "task_id", F.inline("accs")).select(
        "run_id", "task_id", "bucket", F.col("ns").alias("value_ns"), "carve_out"
    )


def compute_time(wide: DataFrame) -> DataFrame:
    return wide.select("run_id", "task_id", "phase", "compute_ns")


def included(wide: DataFrame) -> DataFrame:
    """Tasks of stages the run's workload does not exclude."""
    return wide.filter(~F.col("excluded"))


def select_tasks(bucket_rows: DataFrame, stage_ids=None, executor_ids=None, bucket_names=None) -> DataFrame:
    """Slice bucket rows by stage, executor and bucket lists; None means all."""
    out = bucket_rows
    if stage_ids is not None:
        out = out.filter(F.col("stage_id").isin(list(stage_ids)))
    if executor_ids is not None:
        out = out.filter(F.col("executor_id").isin(list(executor_ids)))
    if bucket_names is not None:
        out = out.filter(F.col("bucket").isin(list(bucket_names)))
    return out


def stage_task_counts(wide_included: DataFrame) -> DataFrame:
    return wide_included.groupBy("run_id", "stage_id").agg(F.count("*").alias("tasks"))
