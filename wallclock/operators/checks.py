"""Data-quality checks and findings, returned as rows instead of assertions."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.functions import events as ev
from wallclock.operators.ranks import binned, quantiles, tasks_by_rank
from wallclock.operators.tasks import FIXED_BUCKET_COLUMNS, bucket_pairs, kept_attempts

# Depth limit of the nested-object walk that lists timing metrics.
METRIC_DEPTH = 4


def validate_tasks(task_events: DataFrame, stages: DataFrame, wide: DataFrame, phases: DataFrame) -> DataFrame:
    """Per stage: tasks, orphans, identity breaks, negative buckets, phase match."""
    kept = task_events.filter(~F.col("failed") & ~F.col("killed")).select("run_id", "stage_id", "stage_attempt")
    st = stages.select("run_id", "stage_id", F.col("stage_attempt").alias("final_attempt"))
    orph = kept.join(st, ["run_id", "stage_id"], "left").groupBy("run_id", "stage_id").agg(
        F.count_if(F.col("final_attempt").isNull() | (F.col("stage_attempt") != F.col("final_attempt"))).alias("orphans")
    )
    dur_ns = (F.col("complete_ms") - F.col("submit_ms")) * F.lit(1_000_000)
    # Every fixed bucket plus the carved-out accumulables; merging same-named
    # buckets does not change a sum, so the columns are added directly.
    carved_sum = sum((F.col(c) for _, c in FIXED_BUCKET_COLUMNS), F.lit(0).cast("long")) + F.aggregate(
        F.filter(F.col("accs"), lambda a: a["carve_out"]), F.lit(0).cast("long"), lambda acc, a: acc + a["ns"]
    )
    any_negative = F.exists(bucket_pairs(), lambda p: p["ns"] < 0)
    start_delay = F.col("launch_ms") - F.col("submit_ms")
    duration = F.col("finish_ms") - F.col("launch_ms")
    offset = F.col("finish_offset_ms")
    wait = F.col("complete_ms") - F.col("finish_ms")
    ok = (
        (start_delay + duration == offset)
        & (offset + wait == F.col("complete_ms") - F.col("submit_ms"))
        & (carved_sum == dur_ns)
    )
    per_task = wide.groupBy("run_id", "stage_id").agg(
        F.count("*").alias("tasks"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("identity_breaks"),
        F.count_if(F.coalesce(any_negative, F.lit(False))).alias("negative"),
    )
    keys = stages.select("run_id", "stage_id").unionByName(kept.select("run_id", "stage_id")).distinct()
    out = (
        keys.join(per_task, ["run_id", "stage_id"], "left")
        .join(orph, ["run_id", "stage_id"], "left")
        .join(phases.select("run_id", "stage_id", F.col("matched").alias("phase_matched")), ["run_id", "stage_id"], "left")
    )
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select("run_id", "stage_id", z("tasks"), z("orphans"), z("identity_breaks"), z("negative"), "phase_matched")


def strict(findings: DataFrame, counts=("orphans", "identity_breaks", "negative")) -> DataFrame:
    """Fail the job when any finding count is above 0 (strict mode)."""
    cond = None
    for c in counts:
        cc = F.col(c) > 0
        cond = cc if cond is None else cond | cc
    msg = F.concat(F.lit("validation failed for run "), F.col("run_id"), F.lit(" stage "), F.col("stage_id").cast("string"))
    # As a filter the assertion stays in the plan, whatever columns are read.
    return findings.filter(F.when(cond, F.raise_error(msg).cast("boolean")).otherwise(True))


def reconcile_run(stats_breakdown: DataFrame, run_time: DataFrame, tolerance_ns: int = 100_000) -> DataFrame:
    """Does each breakdown add up to the run's length net of excluded stages?"""
    b = stats_breakdown.groupBy("run_id", "statistic").agg(F.sum("ns").alias("breakdown_ns"))
    t = b.join(run_time.select("run_id", "included_s"), "run_id", "left")
    inc = F.round(F.col("included_s") * F.lit(1e9)).cast("long")
    res = F.col("breakdown_ns") - inc
    return t.select(
        "run_id", "statistic", "breakdown_ns", inc.alias("included_ns"), res.alias("residual_ns"),
        (F.abs(res) <= F.lit(tolerance_ns)).alias("ok"),
    )


def stage_retries(stage_events: DataFrame, task_events: DataFrame) -> DataFrame:
    g = stage_events.groupBy("run_id", "stage_id").agg(
        F.count_distinct("stage_attempt").cast("int").alias("attempts"),
        F.max("stage_attempt").alias("top"),
        F.max_by("failure_reason", F.when(F.col("failure_reason").isNotNull(), F.col("stage_attempt"))).alias("failure_reason"),
    ).filter(F.col("attempts") > 1)
    lost = stage_events.join(g.select("run_id", "stage_id", "top"), ["run_id", "stage_id"]).groupBy("run_id", "stage_id").agg(
        F.sum(F.when(F.col("stage_attempt") < F.col("top"), F.col("complete_ms") - F.col("submit_ms"))).alias("lost_ms")
    )
    kept = task_events.filter(~F.col("failed") & ~F.col("killed"))
    orph = kept.join(g.select("run_id", "stage_id", "top"), ["run_id", "stage_id"]).groupBy("run_id", "stage_id").agg(
        F.count_if(F.col("stage_attempt") != F.col("top")).alias("orphan_tasks")
    )
    out = g.join(lost, ["run_id", "stage_id"], "left").join(orph, ["run_id", "stage_id"], "left")
    return out.select(
        "run_id", "stage_id", "attempts", "failure_reason",
        F.coalesce("lost_ms", F.lit(0)).cast("long").alias("lost_ms"),
        F.coalesce("orphan_tasks", F.lit(0)).cast("long").alias("orphan_tasks"),
    )


def failed_task_summary(task_events: DataFrame) -> DataFrame:
    bad = F.col("failed") | F.col("killed")
    g = task_events.groupBy("run_id", "stage_id").agg(
        F.count_if(F.col("failed")).alias("failed"),
        F.count_if(F.col("killed")).alias("killed"),
        F.count_if(F.col("speculative")).alias("speculative"),
        F.sum(F.when(bad, F.col("finish_ms") - F.col("launch_ms"))).alias("wasted_ms"),
        F.count_if(bad).alias("bad"),
    ).filter(F.col("bad") > 0)
    reasons = (
        task_events.filter(bad & F.col("reason").isNotNull())
        .groupBy("run_id", "stage_id", "reason")
        .agg(F.count("*").alias("c"))
        .groupBy("run_id", "stage_id")
        .agg(F.min_by("reason", F.struct((-F.col("c")).alias("nc"), F.col("reason"))).alias("top_reason"))
    )
    return g.join(reasons, ["run_id", "stage_id"], "left").select(
        "run_id", "stage_id", "failed", "killed", "speculative", "wasted_ms", "top_reason"
    )


def straggler_stages(wide: DataFrame) -> DataFrame:
    """How far each stage's last task trails its median task, with the last task and its executor."""
    keys = ["run_id", "stage_id"]
    picked = tasks_by_rank(wide, keys, "finish_offset_ms", ["executor_id"])
    of = lambda statistic, column: F.max(F.when(F.col("statistic") == statistic, F.col(column)))
    out = picked.groupBy(*keys).agg(
        of("median", "finish_offset_ms").alias("median_offset_ms"), of("max", "finish_offset_ms").alias("max_offset_ms"),
        of("max", "task_id").alias("straggler_task_id"), of("max", "executor_id").alias("straggler_executor"),
    ).join(wide.groupBy(*keys).agg(F.count("*").alias("n")), keys)
    skew = F.when(F.col("median_offset_ms") > 0, F.col("max_offset_ms") / F.col("median_offset_ms"))
    return out.select(*keys, "n", "median_offset_ms", "max_offset_ms", skew.alias("skew"), "straggler_task_id", "straggler_executor")


def executor_load(tasks: DataFrame, task_events: DataFrame) -> DataFrame:
    keys = ["run_id", "executor_id"]
    k = tasks.groupBy(*keys).agg(
        F.count("*").alias("tasks"),
        F.sum(F.col("finish_ms") - F.col("launch_ms")).alias("busy_ms"),
        F.sum("gc_ms").alias("gc_ms"),
        F.min("launch_ms").alias("first_launch_ms"),
        F.max("finish_ms").alias("last_finish_ms"),
    )
    f = task_events.filter(F.col("failed")).groupBy(*keys).agg(F.count_distinct("task_id").alias("failed"))
    out = k.join(f, keys, "full")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select(*keys, z("tasks"), z("busy_ms"), z("gc_ms"), "first_launch_ms", "last_finish_ms", z("failed"))


def unfinished_runs(lines: DataFrame, app_events: DataFrame) -> DataFrame:
    """What each run without an ApplicationEnd event was doing when its log broke off.

    Only the lines of those runs are decoded. Repeated lines change none of the results, so
    they needn't be dropped first.
    """
    ended = app_events.filter(F.col("event") == ev.APPLICATION_END).select("run_id").distinct()
    events = lines.join(ended, "run_id", "left_anti").filter(ev.is_valid_json_object(F.col("line"))).select("run_id", ev.decode(F.col("line"), ev.PROGRESS_SCHEMA).alias("j"))
    j = lambda *path: F.col(".".join(["j", *(f"`{p}`" for p in path)]))
    event, stage, task = j("Event"), "Stage Info", "Task Info"
    is_a = lambda *kinds: F.coalesce(event.isin(*kinds), F.lit(False))
    job_event, stage_event = is_a(ev.JOB_START, ev.JOB_END), is_a(ev.STAGE_SUBMITTED, ev.STAGE_COMPLETED)
    task_event = is_a(ev.TASK_START, ev.TASK_END)
    submitted, finished = j(stage, "Submission Time"), j(task, "Finish Time")
    failure = F.coalesce(j("Task End Reason", "Class Name"), j("Task End Reason", "Reason"))
    works = events.select(
        "run_id",
        F.when(job_event, "job").when(stage_event, "stage").when(task_event, "task").alias("kind"),
        F.when(job_event, j("Job ID")).when(stage_event, j(stage, "Stage ID")).when(task_event, j(task, "Task ID")).alias("id"),
        F.when(stage_event, F.coalesce(j(stage, "Stage Attempt ID"), F.lit(0))).alias("attempt"),
        is_a(ev.JOB_START, ev.STAGE_SUBMITTED, ev.TASK_START).alias("begun"),
        is_a(ev.JOB_END, ev.STAGE_COMPLETED, ev.TASK_END).alias("done"),
        F.greatest(*(j(*at, t) for at in ((), (stage,), (task,)) for t in ev.TIMES)).alias("last_ms"),
        F.when(is_a(ev.STAGE_SUBMITTED) & submitted.isNotNull(), F.struct(submitted, j(stage, "Stage ID"), j(stage, "Stage Name").alias("name"))).alias("last_stage"),
        F.when(is_a(ev.TASK_END) & j(task, "Failed") & finished.isNotNull(), F.struct(finished, j(task, "Task ID"), failure.alias("name"))).alias("last_failure"),
    )
    latest = [F.max(c).alias(c) for c in ("last_ms", "last_stage", "last_failure")]
    works = works.groupBy("run_id", "kind", "id", "attempt").agg(F.max("begun").alias("begun"), F.max("done").alias("done"), *latest)
    still = lambda kind: F.count_if((F.col("kind") == kind) & F.col("begun") & ~F.col("done")).alias(f"open_{kind}s")
    return works.groupBy("run_id").agg(still("job"), still("stage"), still("task"), *latest).select(
        "run_id", "last_ms", F.col("last_stage.name").alias("last_stage"), "open_jobs", "open_stages", "open_tasks", F.col("last_failure.name").alias("last_failure")
    )


def host_health(attempts: DataFrame, stages: DataFrame) -> DataFrame:
    """Per host, over all runs: failed attempts, and how its tasks' run time compares with their peers'.

    A task's peers are the tasks of its stage, by their median run time. ``attempts`` names the host
    of every task attempt.
    """
    keys = ["run_id", "stage_id"]
    tasks = kept_attempts(attempts).join(stages.select(*keys, "stage_attempt"), [*keys, "stage_attempt"]).select(*keys, "host", "run_ms")
    usual = quantiles(tasks, keys, "run_ms", binned(tasks, keys, "run_ms"), {"usual_ms": 0.5}).drop("n")
    per_stage = tasks.groupBy(*keys, "host").agg(F.count("*").alias("tasks"), F.sum("run_ms").alias("run_ms"))
    spent = per_stage.join(usual, keys).groupBy("host").agg(
        F.sum("run_ms").alias("run_ms"), F.sum(F.col("tasks") * F.col("usual_ms")).alias("expected_ms")
    )
    seen = attempts.filter("host is not null").groupBy("host", "run_id").agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failed"))
    seen = seen.groupBy("host").agg(F.count("*").alias("runs"), F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"))
    out = seen.join(spent, "host", "left").fillna(0, ["run_ms", "expected_ms"])
    return out.withColumn("slowdown", F.when(F.col("expected_ms") != 0, F.col("run_ms") / F.col("expected_ms")))


def shuffle_bytes_by_stage(attempts: DataFrame, stages: DataFrame) -> DataFrame:
    """What each stage's tasks read and wrote in shuffles, and how fast."""
    keys = ["run_id", "stage_id"]
    tasks = kept_attempts(attempts).join(stages.select(*keys, "stage_attempt"), [*keys, "stage_attempt"])
    sums = ["read_bytes", "read_records", "fetch_wait_ms", "write_bytes", "write_records", "write_ns"]
    g = tasks.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    speed = lambda size, time, unit: F.when(F.col(time) != 0, F.col(size) * F.lit(unit) / F.col(time))
    return g.select(
        *keys, *sums, speed("read_bytes", "fetch_wait_ms", 1e3).alias("read_bytes_per_wait_s"), speed("write_bytes", "write_ns", 1e9).alias("write_bytes_per_s")
    )


def _add_times(members: dict, within: str, depth: int, found: list) -> None:
    """Add (path, key, value) of every number whose key contains 'Time' to found, down to METRIC_DEPTH."""
    for key, value in members.items():
        kind = type(value)
        if kind is dict:
            if depth < METRIC_DEPTH:
                _add_times(value, f"{within}{key}.", depth + 1, found)
        elif (kind is int or kind is float) and "Time" in key:
            found.append((within + key, key, int(value)))


def _task_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task and the times of each line that is the end of a task."""
    for batch in batches:
        kept, tasks, ends, found = [], [], [0], []
        for i, line in enumerate(batch.column("line").to_pylist()):
            try:
                event = json.loads(line, parse_constant=str)
            except (ValueError, RecursionError):
                continue
            info = event.get("Task Info") if type(event) is dict and event.get("Event") == ev.TASK_END else None
            if type(info) is dict and type(info.get("Task ID")) is int:
                _add_times(event, "", 1, found)
                kept.append(i)
                tasks.append(info["Task ID"])
                ends.append(len(found))
        paths, keys, values = zip(*found) if found else ((), (), ())
        times = pa.StructArray.from_arrays([pa.array(paths, pa.string()), pa.array(keys, pa.string()), pa.array(values, pa.int64())], ["path", "metric", "value"])
        own = batch.select(["run_id", "fp1", "fp2"]).take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(tasks, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), times)], ["run_id", "fp1", "fp2", "task_id", "times"])


def metric_unit(metric):
    return (
        F.when(metric.contains("CPU Time") | (metric == "Shuffle Write Time"), F.lit("ns"))
        .when(metric.isin("Launch Time", "Finish Time", "Getting Result Time"), F.lit("epoch_ms"))
        .otherwise(F.lit("ms"))
    )


def task_times(routed_lines: DataFrame) -> DataFrame:
    """The times in each line that is the end of a task; repeated lines aren't dropped."""
    lines = routed_lines.filter(F.col("line").contains(ev.TASK_END)).select("run_id", *ev.fingerprint(F.col("line")), "line")
    return lines.mapInArrow(_task_times, "run_id string, fp1 long, fp2 long, task_id long, times array<struct<path: string, metric: string, value: long>>")


def time_metrics(routed_lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every numeric metric whose key contains 'Time', by nested path, per kept task.  Arrays are not entered."""
    return kept_times(task_times(routed_lines), tasks)


def kept_times(times: DataFrame, tasks: DataFrame) -> DataFrame:
    """The :func:`time_metrics` of kept tasks, from the :func:`task_times` of all.

    Times meet their tasks before repeated lines are dropped, so they are shuffled once for both.
    """
    times = times.join(tasks.select("run_id", "task_id"), ["run_id", "task_id"], "left_semi").dropDuplicates(["run_id", "task_id", "fp1", "fp2"])
    return times.select("run_id", "task_id", F.inline("times")).withColumn("unit", metric_unit(F.col("metric")))


def metric_catalog(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("path", "unit").agg(
        F.count_distinct("run_id").alias("run_count"),
        F.count("*").alias("tasks"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def log_quality_report(
    line_stats: DataFrame,
    file_runs: DataFrame,
    corrupt: DataFrame,
    task_events: DataFrame,
    validate: DataFrame,
    stages: DataFrame,
    phases: DataFrame,
    bounds: DataFrame,
    gaps: DataFrame,
) -> DataFrame:
    """One row of findings per registered run with lines."""
    cor = corrupt.filter(F.col("registered")).select("log_path", "line").join(file_runs, "log_path").groupBy("run_id").agg(
        F.count("*").alias("corrupt")
    )
    te = task_events.groupBy("run_id").agg(
        F.count_if(F.col("failed")).alias("failed"), F.count_if(F.col("killed")).alias("killed")
    )
    v = validate.groupBy("run_id").agg(F.sum("orphans").alias("orphans"), F.sum("negative").alias("negative"))
    st = stages.groupBy("run_id").agg(F.count_if(F.col("attempts") > 1).alias("retried_stages"))
    ph = phases.groupBy("run_id").agg(F.count_if(~F.col("matched")).alias("unmatched_stages"))
    gp = gaps.groupBy("run_id").agg(F.count_if(F.col("overlaps")).alias("overlaps"))
    out = line_stats.select("run_id", "rows", "lines")
    for t in (cor, te, v, st, ph, gp):
        out = out.join(t, "run_id", "left")
    out = out.join(bounds.select("run_id", "app_start_ms", "app_end_ms"), "run_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select(
        "run_id", z("corrupt"), (F.col("rows") - F.col("lines")).cast("long").alias("repeated"), z("failed"), z("killed"),
        z("orphans"), z("retried_stages"), z("unmatched_stages"), z("negative"),
        F.col("app_start_ms").isNotNull().alias("has_start"), F.col("app_end_ms").isNotNull().alias("has_end"), z("overlaps"),
    )
