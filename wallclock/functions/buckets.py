"""Names of the fixed time buckets and column helpers for bucket rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed bucket names of a task's decomposition; the phase bucket and the
# accumulable buckets are named at run time from the configuration tables.
TASK_START_DELAY = "Task Start Delay"
EXECUTOR_DESERIALIZE = "Executor Deserialize Time"
SCHEDULER_DELAY = "Scheduler Delay"
FETCH_WAIT = "Fetch Wait Time"
RESULT_SERIALIZATION = "Result Serialization Time"
SHUFFLE_WRITE = "Shuffle Write Time"
GETTING_RESULT = "Getting Result Time"
WAIT_STAGE_END = "Time Waiting Until Stage End"
DRIVER_COMPUTE = "Driver Compute Time"
TASK_OVERHEAD = "Task Overhead Time"

# Buckets merged into Task Overhead Time when overheads are folded.
FOLDED_BUCKETS = (FETCH_WAIT, SHUFFLE_WRITE, RESULT_SERIALIZATION)

# Buckets that take up time on a timeline lane but are not drawn.
HIDDEN_ON_TIMELINE = (TASK_START_DELAY, WAIT_STAGE_END)

NS_PER_MS = 1_000_000

STATISTICS = ("mean", "min", "max", "median", "random")


def seconds(ns: Column) -> Column:
    """Nanoseconds (long) to seconds (double), converted once, on output."""
    return ns.cast("double") / F.lit(1e9)


def fold_name(bucket: Column) -> Column:
    """The bucket name after folding shuffle and serialization overheads."""
    return F.when(bucket.isin(*FOLDED_BUCKETS), F.lit(TASK_OVERHEAD)).otherwise(bucket)


def merge_same_named(pairs: Column) -> Column:
    """Merge an array of (bucket, ns) structs so that each name occurs once.

    Same-named buckets of one task add; names keep their first position.  One
    pass over the array inside the row, so no shuffle is needed to merge them.
    Most tasks have no name twice, and their array stays as it is.
    """
    def step(acc, p):
        seen = F.exists(acc, lambda a: a["bucket"].eqNullSafe(p["bucket"]))
        added = F.transform(
            acc,
            lambda a: F.when(a["bucket"].eqNullSafe(p["bucket"]), F.struct(a["bucket"].alias("bucket"), (a["ns"] + p["ns"]).alias("ns")))
            .otherwise(a),
        )
        return F.when(seen, added).otherwise(F.array_append(acc, p))

    empty = F.array().cast("array<struct<bucket:string,ns:bigint>>")
    typed = pairs.cast("array<struct<bucket:string,ns:bigint>>")
    return F.when(F.size(F.array_distinct(typed["bucket"])) == F.size(typed), typed).otherwise(F.aggregate(typed, empty, step))
