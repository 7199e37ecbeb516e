"""Decode log lines and route listener events into typed tables.

Every table here is built from the lines of registered runs
(``run_id, log_path, line``).  Each branch prefilters on the event name, decodes
with one fixed schema, keeps exact matches of the parsed ``Event`` and then
drops repeated lines by fingerprint, so identical lines count once whatever
file holds them, and only narrow parsed rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.functions import events as ev
from wallclock.functions.paths import run_id_from_path


def decoded(lines: DataFrame, kinds: tuple[str, ...] | None = None, schema=ev.EVENT_SCHEMA) -> DataFrame:
    """Decode lines, optionally only those that may be one of ``kinds``.

    Adds ``j`` (the decoded struct, null for an invalid line), ``valid`` and the fingerprint ``fp1, fp2``.
    """
    if kinds:
        lines = lines.filter(ev.mentions_any(F.col("line"), kinds))
    out = lines.select("*", ev.decode_enclosed(F.col("line"), schema).alias("enclosed"), *ev.fingerprint(F.col("line")))
    out = out.withColumn("j", ev.if_valid(F.col("enclosed"), F.col("line"), schema)).drop("enclosed")
    return out.withColumn("valid", F.col("j").isNotNull())


def routed(lines: DataFrame, kinds: tuple[str, ...], columns: list, schema=ev.EVENT_SCHEMA) -> DataFrame:
    """Valid, distinct lines whose Event is exactly one of ``kinds``, as ``columns``.

    The exact event test is applied after the deduplicating aggregate: a
    filter there cannot be pushed below it, so decoding stays after any
    exchange that spreads the lines over the cluster.
    """
    d = decoded(lines, kinds, schema)
    keep = (F.col("valid") & F.col("j.Event").isin(*kinds)).alias("_keep")
    d = d.select("run_id", "fp1", "fp2", keep, *columns).dropDuplicates(["run_id", "fp1", "fp2"])
    return d.filter(F.col("_keep")).drop("_keep")


def _attempt(c):
    return F.coalesce(c, F.lit(0)).cast("int")


def task_end_events(lines: DataFrame) -> DataFrame:
    """Distinct TaskEnd events, one row per line, with the fields the profiler reads."""
    ti, tm = "j.`Task Info`", "j.`Task Metrics`"
    cols = [
        F.col("j.`Stage ID`").alias("stage_id"),
        _attempt(F.col("j.`Stage Attempt ID`")).alias("stage_attempt"),
        F.col(f"{ti}.`Task ID`").alias("task_id"),
        F.col(f"{ti}.`Executor ID`").alias("executor_id"),
        F.col(f"{ti}.`Launch Time`").alias("launch_ms"),
        F.col(f"{ti}.`Finish Time`").alias("finish_ms"),
        F.coalesce(F.col(f"{ti}.`Failed`"), F.lit(False)).alias("failed"),
        F.coalesce(F.col(f"{ti}.`Killed`"), F.lit(False)).alias("killed"),
        F.coalesce(F.col(f"{ti}.`Speculative`"), F.lit(False)).alias("speculative"),
        F.col("j.`Task End Reason`.`Reason`").alias("reason"),
        F.coalesce(F.col(f"{ti}.`Getting Result Time`"), F.lit(0)).alias("getting_result_ms"),
        F.coalesce(F.col(f"{tm}.`Executor Deserialize Time`"), F.lit(0)).alias("deserialize_ms"),
        F.coalesce(F.col(f"{tm}.`Executor Run Time`"), F.lit(0)).alias("run_ms"),
        F.coalesce(F.col(f"{tm}.`Result Serialization Time`"), F.lit(0)).alias("result_ser_ms"),
        F.coalesce(F.col(f"{tm}.`JVM GC Time`"), F.lit(0)).alias("gc_ms"),
        F.coalesce(F.col(f"{tm}.`Shuffle Read Metrics`.`Fetch Wait Time`"), F.lit(0)).alias("fetch_wait_ms"),
        F.coalesce(F.col(f"{tm}.`Shuffle Write Metrics`.`Shuffle Write Time`"), F.lit(0)).alias("shuffle_write_ns"),
        F.col(f"{ti}.`Accumulables`").alias("accumulables"),
    ]
    return routed(lines, (ev.TASK_END,), cols)


def stage_completed_events(lines: DataFrame) -> DataFrame:
    """Distinct StageCompleted events with stage id, attempt, name and times."""
    si = "j.`Stage Info`"
    cols = [
        F.col(f"{si}.`Stage ID`").alias("stage_id"),
        _attempt(F.col(f"{si}.`Stage Attempt ID`")).alias("stage_attempt"),
        F.col(f"{si}.`Stage Name`").alias("stage_name"),
        F.col(f"{si}.`Submission Time`").alias("submit_ms"),
        F.col(f"{si}.`Completion Time`").alias("complete_ms"),
        F.col(f"{si}.`Failure Reason`").alias("failure_reason"),
    ]
    return routed(lines, (ev.STAGE_COMPLETED,), cols)


def app_events(lines: DataFrame) -> DataFrame:
    """Distinct application start, application end and executor-added events."""
    kinds = (ev.APPLICATION_START, ev.APPLICATION_END, ev.EXECUTOR_ADDED)
    cols = [
        F.col("j.Event").alias("event"),
        F.col("j.Timestamp").alias("ts_ms"),
        F.col("j.`Executor ID`").alias("executor_id"),
    ]
    return routed(lines, kinds, cols)


def executor_events(lines: DataFrame) -> DataFrame:
    """Distinct events of executors that were added, with their cores and host, or removed."""
    cols = [
        F.col("j.Event").alias("event"), F.col("j.Timestamp").alias("ts_ms"), F.col("j.`Executor ID`").alias("executor_id"),
        F.col("j.`Executor Info`.`Total Cores`").alias("cores"), F.col("j.`Executor Info`.Host").alias("host"),
    ]
    return routed(lines, (ev.EXECUTOR_ADDED, ev.EXECUTOR_REMOVED), cols, ev.EXECUTOR_SCHEMA)


def job_events(lines: DataFrame) -> DataFrame:
    """Distinct events of jobs that started, with the stages they list, or ended."""
    cols = [
        F.col("j.Event").alias("event"), F.col("j.`Job ID`").alias("job_id"), F.col("j.`Stage IDs`").alias("stage_ids"),
        F.coalesce("j.`Completion Time`", "j.`Submission Time`").alias("ts_ms"),
    ]
    return routed(lines, (ev.JOB_START, ev.JOB_END), cols, ev.JOB_SCHEMA)


def stage_parents(lines: DataFrame) -> DataFrame:
    """The parent stages of each completed stage attempt."""
    si = "j.`Stage Info`"
    cols = [
        F.col(f"{si}.`Stage ID`").alias("stage_id"), _attempt(F.col(f"{si}.`Stage Attempt ID`")).alias("stage_attempt"),
        F.col(f"{si}.`Parent IDs`").alias("parent_ids"),
    ]
    return routed(lines, (ev.STAGE_COMPLETED,), cols, ev.PARENTS_SCHEMA)


def task_hosts_and_shuffles(lines: DataFrame) -> DataFrame:
    """Distinct TaskEnd events with the task's host and how much it shuffled."""
    ti, tm = "j.`Task Info`", "j.`Task Metrics`"
    read, write = f"{tm}.`Shuffle Read Metrics`", f"{tm}.`Shuffle Write Metrics`"
    count = lambda field: F.coalesce(F.col(field), F.lit(0))
    cols = [
        F.col("j.`Stage ID`").alias("stage_id"), _attempt(F.col("j.`Stage Attempt ID`")).alias("stage_attempt"),
        F.col(f"{ti}.`Task ID`").alias("task_id"), F.col(f"{ti}.Host").alias("host"),
        F.coalesce(F.col(f"{ti}.Failed"), F.lit(False)).alias("failed"), F.coalesce(F.col(f"{ti}.Killed"), F.lit(False)).alias("killed"),
        count(f"{tm}.`Executor Run Time`").alias("run_ms"),
        (count(f"{read}.`Remote Bytes Read`") + count(f"{read}.`Local Bytes Read`")).alias("read_bytes"),
        count(f"{read}.`Total Records Read`").alias("read_records"), count(f"{read}.`Fetch Wait Time`").alias("fetch_wait_ms"),
        count(f"{write}.`Shuffle Bytes Written`").alias("write_bytes"), count(f"{write}.`Shuffle Records Written`").alias("write_records"),
        count(f"{write}.`Shuffle Write Time`").alias("write_ns"),
    ]
    return routed(lines, (ev.TASK_END,), cols, ev.TASK_SCHEMA)


def environments(lines: DataFrame) -> DataFrame:
    """The Spark properties of each distinct environment event."""
    return routed(lines, (ev.ENVIRONMENT_UPDATE,), [F.col("j.`Spark Properties`").alias("properties")], ev.SETTINGS_SCHEMA)


def task_memory(lines: DataFrame) -> DataFrame:
    """Distinct TaskEnd events with the most execution memory that the task held."""
    ti = "j.`Task Info`"
    cols = [
        F.col(f"{ti}.`Executor ID`").alias("executor_id"), F.col(f"{ti}.`Launch Time`").alias("launch_ms"), F.col(f"{ti}.`Finish Time`").alias("finish_ms"),
        F.coalesce("j.`Task Metrics`.`Peak Execution Memory`", F.lit(0)).alias("bytes"),
    ]
    return routed(lines, (ev.TASK_END,), cols, ev.MEMORY_SCHEMA)


def parse_events(lines: DataFrame) -> DataFrame:
    """The five routed event types in one typed table, one row per distinct line."""
    si, ti = "j.`Stage Info`", "j.`Task Info`"
    event = F.col("j.Event")
    is_stage = event == ev.STAGE_COMPLETED
    is_task = event == ev.TASK_END
    cols = [
        F.regexp_replace(event, "^" + ev.PREFIX, "").alias("event"),
        F.when(is_stage, F.col(f"{si}.`Completion Time`"))
        .when(is_task, F.col(f"{ti}.`Finish Time`"))
        .otherwise(F.col("j.Timestamp"))
        .alias("ts_ms"),
        F.when(is_stage, F.col(f"{si}.`Stage ID`")).when(is_task, F.col("j.`Stage ID`")).alias("stage_id"),
        F.when(is_stage, _attempt(F.col(f"{si}.`Stage Attempt ID`")))
        .when(is_task, _attempt(F.col("j.`Stage Attempt ID`")))
        .alias("stage_attempt"),
        F.when(is_task, F.col(f"{ti}.`Task ID`")).alias("task_id"),
        F.when(event == ev.EXECUTOR_ADDED, F.col("j.`Executor ID`"))
        .when(is_task, F.col(f"{ti}.`Executor ID`"))
        .alias("executor_id"),
    ]
    return routed(lines, ev.ROUTED_EVENTS, cols).drop("fp1", "fp2")


def corrupt_lines(event_lines: DataFrame, owned_files: DataFrame) -> DataFrame:
    """Distinct lines that are not valid JSON objects, with file, run and length.

    ``owned_files`` is the ``(log_path, run_id)`` membership of registered runs;
    only the (few) corrupt lines are shuffled for the distinct.
    """
    line = F.col("line")
    bad = event_lines.select("log_path", "line").filter(~ev.is_valid_json_object(line))
    bad = bad.distinct()
    reg = owned_files.select("log_path").distinct().withColumn("registered", F.lit(True))
    return bad.join(reg, "log_path", "left").select(
        "log_path",
        "line",
        run_id_from_path(F.col("log_path")).alias("run_id"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.length("line").alias("chars"),
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line of each registered run with its routing fields.

    Columns ``run_id, line, event, stage_id, task_id, corrupt`` plus the
    fingerprint.  Identical lines of a run count once, whatever file holds them.
    """
    d = decoded(lines)
    j = F.col("j")
    out = d.select(
        "run_id",
        "line",
        "fp1",
        "fp2",
        F.when(
            F.col("valid"),
            F.when(j[ev.CORRUPT_FIELD].isNull(), j["Event"]).otherwise(
                F.get_json_object("line", "$.Event")
            ),
        ).alias("event"),
        F.when(F.col("valid"), F.coalesce(j["Stage ID"], j["Stage Info"]["Stage ID"])).alias("stage_id"),
        F.when(F.col("valid"), j["Task Info"]["Task ID"]).alias("task_id"),
        (~F.col("valid")).alias("corrupt"),
    )
    return out.dropDuplicates(["run_id", "fp1", "fp2"])
