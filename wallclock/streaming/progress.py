"""Live per-run progress counters over streamed event logs.

Each line becomes a few (kind, key) facts: the line itself, whether it is
corrupt, a completed stage attempt, an ok or a bad task id, an application
end, its timestamp.  A streaming dedup on (run, kind, key) makes each fact
count once whatever the arrival order or repeats, and a streaming aggregation
keeps one small row of counters per run.  Both live in checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallclock.functions import events as ev
from wallclock.operators.parse import decoded
from wallclock.streaming.common import overwrite_each_batch, read_line_stream, with_run

COLUMNS = ["run_id", "lines", "corrupt", "stages_done", "tasks_ok", "tasks_bad", "ended", "last_ms"]


def progress_facts(lines: DataFrame) -> DataFrame:
    d = decoded(lines)
    j, valid = F.col("j"), F.col("valid")
    event = F.when(valid, j["Event"])
    ti = j["Task Info"]
    bad = F.coalesce(ti["Failed"], F.lit(False)) | F.coalesce(ti["Killed"], F.lit(False))
    ts = F.when(valid, F.coalesce(j["Timestamp"], j["Stage Info"]["Completion Time"], ti["Finish Time"]))

    def fact(kind, k1, k2):
        return F.struct(F.lit(kind).alias("kind"), k1.cast("long").alias("k1"), k2.cast("long").alias("k2"))

    facts = F.array(
        fact("line", F.col("fp1"), F.col("fp2")),
        F.when(~valid, fact("corrupt", F.col("fp1"), F.col("fp2"))),
        F.when(event == ev.STAGE_COMPLETED, fact("stage", j["Stage Info"]["Stage ID"], F.coalesce(j["Stage Info"]["Stage Attempt ID"], F.lit(0)))),
        F.when((event == ev.TASK_END) & ~bad, fact("ok", ti["Task ID"], F.lit(0))),
        F.when((event == ev.TASK_END) & bad, fact("bad", ti["Task ID"], F.lit(0))),
        F.when(event == ev.APPLICATION_END, fact("end", F.lit(0), F.lit(0))),
        F.when(ts.isNotNull(), fact("ts", ts, F.lit(0))),
    )
    return d.select("run_id", F.explode(F.filter(facts, lambda x: x.isNotNull())).alias("f")).select(
        "run_id", "f.kind", "f.k1", "f.k2"
    )


def run_progress(facts: DataFrame) -> DataFrame:
    u = facts.dropDuplicates(["run_id", "kind", "k1", "k2"])
    k = F.col("kind")
    return u.groupBy("run_id").agg(
        F.count_if(k == "line").alias("lines"),
        F.count_if(k == "corrupt").alias("corrupt"),
        F.count_if(k == "stage").alias("stages_done"),
        F.count_if(k == "ok").alias("tasks_ok"),
        F.count_if(k == "bad").alias("tasks_bad"),
        (F.count_if(k == "end") > 0).alias("ended"),
        F.max(F.when(k == "ts", F.col("k1"))).alias("last_ms"),
    )


def stream_run_progress(
    spark: SparkSession, lines_path: str, runs: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the progress stream over what has arrived, then return the table."""
    lines = with_run(read_line_stream(spark, lines_path, files_per_batch), runs)
    q = (
        run_progress(progress_facts(lines))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(overwrite_each_batch(out))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out).select(*COLUMNS)
