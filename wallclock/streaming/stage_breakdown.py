"""Live per-stage mean-task breakdown of running applications.

Every bucket of a task is linear in its own fields once the stage's bounds
are known (start delay = launch - submit, wait = complete - finish), so a
stage attempt is fully described by sums over its tasks.  The stream keeps
those sums per (run, stage, attempt, field) in checkpointed aggregation state,
fed by task ends and stage completions in any order.  Each micro-batch turns
the (small, per-stage) sums into folded mean-task rows, taking the highest
completed attempt of each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallclock.functions import buckets as B
from wallclock.functions import events as ev
from wallclock.operators import phases
from wallclock.operators.parse import decoded
from wallclock.operators.tasks import accumulable_ns, accumulable_rule_sets
from wallclock.streaming.common import read_line_stream, with_run

COLUMNS = ["run_id", "stage_id", "bucket", "ns", "seconds"]
MS = B.NS_PER_MS


def stage_facts(lines: DataFrame, runs: DataFrame, accumulable_rules: DataFrame) -> DataFrame:
    """(run, stage, attempt, stage name, kind, field, value) facts from deduplicated lines.

    A fact of kind ``bucket`` is time in the bucket that ``field`` names, which users choose
    freely; kind ``compute`` goes to the stage's phase, and kind ``internal`` holds counts and bounds.
    """
    d = decoded(lines.filter(ev.mentions_any(F.col("line"), (ev.TASK_END, ev.STAGE_COMPLETED))))
    d = d.dropDuplicates(["run_id", "fp1", "fp2"])
    j = F.col("j")
    ti, tm, si = j["Task Info"], j["Task Metrics"], j["Stage Info"]
    is_task = F.col("valid") & (j["Event"] == ev.TASK_END) & ~F.coalesce(ti["Failed"], F.lit(False)) & ~F.coalesce(ti["Killed"], F.lit(False))
    is_stage = F.col("valid") & (j["Event"] == ev.STAGE_COMPLETED)
    d = d.filter(is_task | is_stage).join(accumulable_rule_sets(runs, accumulable_rules), "run_id", "left")

    z = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    launch, finish, getting = z(ti["Launch Time"]), z(ti["Finish Time"]), z(ti["Getting Result Time"])
    deser, run, ser = z(tm["Executor Deserialize Time"]), z(tm["Executor Run Time"]), z(tm["Result Serialization Time"])
    fetch = z(tm["Shuffle Read Metrics"]["Fetch Wait Time"])
    shuffle = z(tm["Shuffle Write Metrics"]["Shuffle Write Time"])
    result_fetch = F.when(getting > 0, finish - getting).otherwise(F.lit(0))
    sched = (finish - launch) - (run + deser + ser + result_fetch)
    rules = F.coalesce(F.col("acc_rules"), F.array().cast("array<struct<bucket:string,accum_name:string,carve_out:boolean>>"))
    accs = F.transform(rules, lambda r: F.struct(F.lit("bucket").alias("kind"), r["bucket"].alias("name"), accumulable_ns(ti["Accumulables"], r["accum_name"]).alias("v")))
    carved = F.aggregate(
        F.transform(rules, lambda r: F.when(r["carve_out"], accumulable_ns(ti["Accumulables"], r["accum_name"])).otherwise(F.lit(0).cast("long"))),
        F.lit(0).cast("long"), lambda a, x: a + x,
    )

    def f(name, v, kind="bucket"):
        return F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"), v.cast("long").alias("v"))

    task_fields = F.concat(
        F.array(
            f("tasks", F.lit(1), "internal"),
            f("launch", launch, "internal"),
            f("finish", finish, "internal"),
            f(B.EXECUTOR_DESERIALIZE, deser * MS),
            f(B.SCHEDULER_DELAY, sched * MS),
            f("compute", run * MS - fetch * MS - shuffle - carved, "compute"),
            f(B.FETCH_WAIT, fetch * MS),
            f(B.RESULT_SERIALIZATION, ser * MS),
            f(B.SHUFFLE_WRITE, shuffle),
            f(B.GETTING_RESULT, result_fetch * MS),
        ),
        accs,
    )
    stage_fields = F.array(f("submit", si["Submission Time"], "internal"), f("complete", si["Completion Time"], "internal"))
    stage_id = F.when(is_task, j["Stage ID"]).otherwise(si["Stage ID"])
    attempt = F.coalesce(F.when(is_task, j["Stage Attempt ID"]).otherwise(si["Stage Attempt ID"]), F.lit(0)).cast("int")
    return d.select(
        "run_id",
        stage_id.alias("stage_id"),
        attempt.alias("stage_attempt"),
        F.when(is_stage, si["Stage Name"]).alias("stage_name"),
        F.explode(F.when(is_task, task_fields).otherwise(stage_fields)).alias("x"),
    ).select("run_id", "stage_id", "stage_attempt", "stage_name", "x.kind", F.col("x.name").alias("field"), F.col("x.v").alias("v"))


def stage_sums(facts: DataFrame) -> DataFrame:
    return facts.groupBy("run_id", "stage_id", "stage_attempt", "kind", "field").agg(
        F.sum("v").alias("total"), F.max("v").alias("top"), F.max("stage_name").alias("stage_name")
    )


def breakdown_from_sums(sums: DataFrame, runs: DataFrame, phase_rules: DataFrame, excluded_stages: DataFrame) -> DataFrame:
    """Folded mean-task rows per stage from the per-attempt sums."""
    internal = lambda name: (F.col("kind") == "internal") & (F.col("field") == name)
    meta = sums.groupBy("run_id", "stage_id", "stage_attempt").agg(
        F.max(F.when(internal("submit"), F.col("top"))).alias("submit"),
        F.max(F.when(internal("complete"), F.col("top"))).alias("complete"),
        F.max("stage_name").alias("stage_name"),
        F.max(F.when(internal("tasks"), F.col("total"))).alias("n"),
        F.max(F.when(internal("launch"), F.col("total"))).alias("sum_launch"),
        F.max(F.when(internal("finish"), F.col("total"))).alias("sum_finish"),
    )
    done = meta.filter(F.col("complete").isNotNull())
    final = done.groupBy("run_id", "stage_id").agg(F.max("stage_attempt").alias("stage_attempt"))
    st = done.join(final, ["run_id", "stage_id", "stage_attempt"]).filter(F.col("n") > 0)
    ph = phases.assign_phase(st.select("run_id", "stage_id", "stage_name"), runs, phase_rules)
    excl = excluded_stages.select("algo", "stage_id").distinct().join(runs.select("run_id", "algo"), "algo").select("run_id", "stage_id")
    st = st.join(ph.select("run_id", "stage_id", "phase"), ["run_id", "stage_id"]).join(excl, ["run_id", "stage_id"], "left_anti")
    rows = sums.filter(F.col("kind") != "internal").join(
        st.select("run_id", "stage_id", "stage_attempt", "phase", "n"), ["run_id", "stage_id", "stage_attempt"]
    ).select("run_id", "stage_id", F.when(F.col("kind") == "compute", F.col("phase")).otherwise(F.col("field")).alias("bucket"), "total", "n")
    derived = st.select(
        "run_id", "stage_id",
        F.explode(F.array(
            F.struct(F.lit(B.TASK_START_DELAY).alias("bucket"), ((F.col("sum_launch") - F.col("n") * F.col("submit")) * MS).alias("total")),
            F.struct(F.lit(B.WAIT_STAGE_END).alias("bucket"), ((F.col("n") * F.col("complete") - F.col("sum_finish")) * MS).alias("total")),
        )).alias("x"), "n",
    ).select("run_id", "stage_id", "x.bucket", "x.total", "n")
    merged = rows.unionByName(derived).groupBy("run_id", "stage_id", "bucket").agg(F.sum("total").alias("total"), F.max("n").alias("n"))
    mean = merged.select("run_id", "stage_id", "bucket", F.expr("total div n").alias("ns"))
    folded = mean.groupBy("run_id", "stage_id", B.fold_name(F.col("bucket")).alias("bucket")).agg(F.sum("ns").alias("ns"))
    return folded.select(*COLUMNS[:-1], B.seconds(F.col("ns")).alias("seconds"))


def stream_stage_breakdown(
    spark: SparkSession,
    lines_path: str,
    runs: DataFrame,
    phase_rules: DataFrame,
    accumulable_rules: DataFrame,
    excluded_stages: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the stage-breakdown stream over what has arrived, then return the table."""
    lines = with_run(read_line_stream(spark, lines_path, files_per_batch), runs)
    sums = stage_sums(stage_facts(lines, runs, accumulable_rules))

    def sink(df: DataFrame, batch_id: int) -> None:
        breakdown_from_sums(df, runs, phase_rules, excluded_stages).write.mode("overwrite").parquet(out)

    q = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out).select(*COLUMNS)
