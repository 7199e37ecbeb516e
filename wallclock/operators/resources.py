"""What executors were held for: idle time, utilization, and a ledger of their core time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallclock.functions import buckets as B
from wallclock.functions import events as ev
from wallclock.operators.intervals import covered_ms, hourly_changes, level_changes
from wallclock.operators.tasks import kept_attempts

MINUTE_MS = 60_000


def executor_lives(executor_events: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per executor that was added: when, with how many cores, and until when it was held.

    That is until it was removed, else until the application's end, else unknown (null).
    """
    added, removed = F.col("event") == ev.EXECUTOR_ADDED, F.col("event") == ev.EXECUTOR_REMOVED
    lives = executor_events.groupBy("run_id", "executor_id").agg(
        F.min(F.when(added, F.struct("ts_ms", "cores"))).alias("added"), F.min(F.when(removed, F.col("ts_ms"))).alias("removed_ms")
    ).filter("added is not null")
    return lives.join(bounds.select("run_id", "app_start_ms", "app_end_ms"), "run_id", "left").select(
        "run_id", "executor_id", F.col("added.ts_ms").alias("added_ms"), F.coalesce("removed_ms", "app_end_ms").alias("removed_ms"),
        F.col("added.cores").alias("cores"), "app_start_ms", "app_end_ms",
    )


def executor_idle_time(lives: DataFrame, task_events: DataFrame) -> DataFrame:
    """How long each executor was held, and how much of it no task attempt ran on it."""
    keys = ["run_id", "executor_id"]
    spans = task_events.join(lives.filter("removed_ms is not null"), keys).select(
        *keys, F.greatest("launch_ms", "added_ms").alias("s"), F.least("finish_ms", "removed_ms").alias("e")
    )
    held = F.col("removed_ms") - F.col("added_ms")
    busy = F.when(held.isNotNull(), F.coalesce("covered_ms", F.lit(0)))
    out = lives.join(covered_ms(spans, keys, "s", "e"), keys, "left").select(*keys, "added_ms", "removed_ms", busy.alias("busy_ms"), held.alias("held"))
    idle = F.col("held") - F.col("busy_ms")
    return out.select(*keys, "added_ms", "removed_ms", "busy_ms", idle.alias("idle_ms"), F.when(F.col("held") != 0, idle / F.col("held")).alias("idle_share"))


def core_utilization(lives: DataFrame, task_events: DataFrame, bounds: DataFrame) -> DataFrame:
    """Core time available and used in every minute of each run with a known start and end."""
    full = bounds.filter("app_start_ms < app_end_ms").select("run_id", "app_start_ms", "app_end_ms")
    within = lambda c: F.least(F.greatest(c, F.col("app_start_ms")), F.col("app_end_ms"))

    def changes(df: DataFrame, start: str, end: str, weight) -> DataFrame:
        cut = df.select("run_id", within(F.col(start)).alias("s"), within(F.col(end)).alias("e"), weight.alias("w"))
        return level_changes(cut, ["run_id"], F.col("s"), F.col("e"), F.col("w"), MINUTE_MS)

    held = changes(lives.drop("app_start_ms", "app_end_ms").join(full, "run_id"), "added_ms", "removed_ms", F.col("cores"))
    used = changes(task_events.join(full, "run_id"), "launch_ms", "finish_ms", F.lit(1))
    minutes = F.sequence(F.expr(f"app_start_ms div {MINUTE_MS}"), F.expr(f"(app_end_ms - 1) div {MINUTE_MS}"))
    grid = full.select("run_id", F.explode(minutes).alias("cell"))
    for name, df in (("available", held), ("busy", used)):
        grid = grid.join(df.toDF("run_id", "cell", f"{name}_part", f"{name}_change"), ["run_id", "cell"], "left")
    so_far = Window.partitionBy("run_id").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: (F.coalesce(f"{name}_part", F.lit(0)) + F.coalesce(F.sum(f"{name}_change").over(so_far), F.lit(0))).alias(f"{name}_core_ms")
    out = grid.select("run_id", (F.col("cell") * MINUTE_MS).alias("minute_ms"), total("available"), total("busy"))
    share = F.when(F.col("available_core_ms") != 0, F.col("busy_core_ms") / F.col("available_core_ms"))
    return out.withColumn("utilization", share)


def core_time_ledger(lives: DataFrame, task_events: DataFrame, tasks: DataFrame) -> DataFrame:
    """The core time that each finished run held, by what it went to.

    'work' and 'gc' are the tasks of stages' final attempts, 'repeated' successful tasks of earlier
    attempts, 'failed' attempts that failed or were killed, and 'idle' is the rest.
    """
    length = F.col("finish_ms") - F.col("launch_ms")
    held = lives.filter("app_end_ms is not null").groupBy("run_id").agg(F.sum(F.col("cores") * (F.col("removed_ms") - F.col("added_ms"))).alias("held"))
    every = task_events.groupBy("run_id").agg(F.sum(length).alias("every"))
    kept = kept_attempts(task_events).groupBy("run_id").agg(F.sum(length).alias("kept"))
    final = tasks.groupBy("run_id").agg(F.sum(length).alias("final"), F.sum("gc_ms").alias("gc"))
    t = held
    for df in (every, kept, final):
        t = t.join(df, "run_id", "left")
    t = t.fillna(0, ["every", "kept", "final", "gc"])
    c = F.col
    parts = {"work": c("final") - c("gc"), "gc": c("gc"), "failed": c("every") - c("kept"), "repeated": c("kept") - c("final"), "idle": c("held") - c("every")}
    rows = F.inline(F.array(*[F.struct(F.lit(k).alias("category"), v.cast("long").alias("core_ms")) for k, v in parts.items()]))
    t = t.select("run_id", "held", rows)
    return t.select("run_id", "category", "core_ms", F.when(c("held") != 0, c("core_ms") / c("held")).alias("share"))


def gc_share(tasks: DataFrame, high: float = 0.1) -> DataFrame:
    """Share of run time spent in garbage collection per stage and executor; ``high`` flags a larger one."""
    g = tasks.groupBy("run_id", "stage_id", "executor_id").agg(
        F.count("*").alias("tasks"), F.sum("gc_ms").alias("gc_ms"), F.sum("run_ms").alias("run_ms")
    )
    gc, run = F.col("gc_ms"), F.col("run_ms")
    limit = F.lit(str(high)).cast("decimal(10,5)")  # a tenth exactly isn't more than a tenth
    return g.withColumn("gc_share", F.when(run != 0, gc / run)).withColumn("high", gc > run * limit)


def wall_clock_by_phase(task_events: DataFrame, phases: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each run's wall-clock time by phase, every moment counted once, however its stages overlap.

    While tasks run, a moment is split equally among them, and each part goes to the phase of the
    task's stage, or to 'Unfinished Stages'. While none runs, it is driver time. Failed attempts
    count, killed ones don't.

    A task's part is what the time per running task adds up to between its launch and its finish.
    This sum is taken hour by hour, so no window holds more than the moments of an hour.
    """
    full = bounds.filter("app_start_ms < app_end_ms").select("run_id", "app_start_ms", "app_end_ms", "wall_ms")
    spans = task_events.filter("not killed").join(phases.select("run_id", "stage_id", "phase"), ["run_id", "stage_id"], "left").join(full, "run_id")
    spans = spans.select(
        "run_id", F.coalesce("phase", F.lit("Unfinished Stages")).alias("phase"), F.lit(1).alias("tasks"),
        F.greatest("launch_ms", "app_start_ms").alias("launch_ms"), F.least("finish_ms", "app_end_ms").alias("finish_ms"),
    )
    in_order = Window.partitionBy("run_id", "hour").orderBy("at", "phase")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = hourly_changes(spans, ["run_id", "phase"], "launch_ms", "finish_ms", "tasks")
    t = t.withColumns({"running": F.sum("change").over(so_far), "ms": F.lead("at").over(in_order) - F.col("at")})
    busy = (F.col("running") > 0) & (F.col("ms") > 0)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("per_task", F.coalesce(F.sum(F.when(busy, F.col("ms") / F.col("running")).otherwise(0.0)).over(before), F.lit(0.0)))
    parts = t.groupBy("run_id", "phase").agg(F.sum(-F.col("change") * F.col("per_task")).alias("ms"), F.sum(F.when(busy, F.col("ms")).otherwise(0)).alias("busy_ms"))
    idle = full.join(parts.groupBy("run_id").agg(F.sum("busy_ms").alias("busy_ms")), "run_id", "left")
    idle = idle.select("run_id", F.lit(B.DRIVER_COMPUTE).alias("phase"), (F.col("wall_ms") - F.coalesce("busy_ms", F.lit(0))).cast("double").alias("ms")).filter("ms > 0")
    total = parts.select("run_id", "phase", "ms").unionByName(idle).groupBy("run_id", "phase").agg(F.sum("ms").alias("ms"))
    return total.join(full, "run_id").select("run_id", "phase", (F.col("ms") / 1000).alias("seconds"), (F.col("ms") / F.col("wall_ms")).alias("share"))


MIB = 2**20


def memory_bytes(setting):
    """The bytes that a memory setting such as '24g' stands for; without a unit it is in MiB.

    Spark reads these settings in whole MiB. A text that it would refuse gives null.
    """
    text = F.lower(F.trim(setting))
    unit = F.regexp_extract(text, "^[0-9]+([a-z]*)$", 1)
    size = F.when(unit == "", F.lit(MIB)).when(unit == "b", F.lit(1))
    for power, letter in enumerate("kmgtp", 1):
        size = size.when(unit.isin(letter, letter + "b"), F.lit(1024**power))
    whole = F.try_multiply(F.regexp_extract(text, "^([0-9]+)[a-z]*$", 1).try_cast("long"), size.cast("long"))
    return whole - whole % MIB


def executor_memory_need(task_memory: DataFrame, environments: DataFrame) -> DataFrame:
    """The most execution memory that one executor of a run held at once, next to what was requested.

    Every attempt, also a failed one, holds its peak from its launch until just before its finish.
    """
    keys = ["run_id", "executor_id"]
    changes = hourly_changes(task_memory.filter("bytes > 0"), keys, "launch_ms", "finish_ms", "bytes")
    so_far = Window.partitionBy(*keys, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select(*keys, "at", F.sum("change").over(so_far).alias("held")).filter("held > 0")
    # The smallest: most bytes first, then the earliest moment, then the smallest id.
    most = levels.groupBy("run_id").agg(F.min(F.struct((-F.col("held")).alias("less"), "at", "executor_id")).alias("m"))
    setting = memory_bytes(F.col("properties")["spark.executor.memory"])
    requested = environments.groupBy("run_id").agg(F.max(setting).alias("requested_bytes"))
    out = task_memory.select("run_id").distinct().join(most, "run_id", "left").join(requested, "run_id", "left").select(
        "run_id", "m.executor_id", F.col("m.at").alias("peak_ms"), F.coalesce(-F.col("m.less"), F.lit(0)).alias("peak_bytes"), "requested_bytes"
    )
    return out.withColumn("used", F.when(F.col("requested_bytes") != 0, F.col("peak_bytes") / F.col("requested_bytes")))
