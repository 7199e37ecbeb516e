"""How stages hang together: the jobs they belong to and the chain that sets a run's length."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.functions import buckets as B
from wallclock.functions import events as ev
from wallclock.operators.summaries import fold_overheads

PATH_SCHEMA = "run_id string, position int, stage_id long"


def job_table(job_events: DataFrame) -> DataFrame:
    """One row per job with its submission and completion time, null without the event."""
    at = lambda event: F.min(F.when(F.col("event") == event, F.col("ts_ms")))
    return job_events.groupBy("run_id", "job_id").agg(at(ev.JOB_START).alias("job_submit_ms"), at(ev.JOB_END).alias("job_complete_ms"))


def stage_jobs(job_events: DataFrame) -> DataFrame:
    """The job of each stage: of several that list it, the one with the smallest id."""
    listed = job_events.filter(F.col("event") == ev.JOB_START).select("run_id", "job_id", F.explode("stage_ids").alias("stage_id"))
    return listed.groupBy("run_id", "stage_id").agg(F.min("job_id").alias("job_id"))


def _last_chain(stages: pd.DataFrame) -> pd.DataFrame:
    """The chain that ends with the last-completed stage of one run."""
    table = {s.stage_id: s for s in stages.itertuples()}
    order = lambda s: (s.complete_ms, s.stage_id)
    latest_first = sorted(table.values(), key=order, reverse=True)
    here, chain, at, before = latest_first[0], [], 0, float("inf")
    while here is not None:
        chain.append(here.stage_id)
        parents = [table[p] for p in (here.parent_ids if here.parent_ids is not None else ()) if p in table and p < here.stage_id]
        if parents:
            here = max(parents, key=order)
            continue
        # Otherwise the job waited for an earlier one.  Going back in time, stages that were
        # passed over once never come into question again.
        submitted, last = here.job_submit_ms, here.stage_id
        if submitted > before:
            at = 0
        before, here = submitted, None
        while at < len(latest_first) and here is None:
            s = latest_first[at]
            at += 1
            if s.stage_id < last and s.job_complete_ms <= submitted:
                here = s
    return pd.DataFrame({"run_id": stages["run_id"].iloc[0], "position": range(1, len(chain) + 1), "stage_id": chain[::-1]})


def stage_critical_path(stages: DataFrame, parents: DataFrame, job_events: DataFrame, bounds: DataFrame) -> DataFrame:
    """The chain of stages, each waiting for the one before, that ends with a run's last stage.

    A stage waited for the last-completed of its parents that ran; one without such parents for the
    last stage of the jobs that had ended when its own was submitted.  All runs are followed at
    once; a task holds one run's stages, not its tasks.
    """
    keys = ["run_id", "stage_id"]
    last = parents.groupBy(*keys).agg(F.max(F.struct("stage_attempt", "parent_ids")).alias("p")).select(*keys, "p.parent_ids")
    full = stages.join(last, keys, "left").join(stage_jobs(job_events), keys, "left").join(job_table(job_events), ["run_id", "job_id"], "left")
    rows = full.filter("complete_ms is not null").select(*keys, "complete_ms", "parent_ids", "job_submit_ms", "job_complete_ms")
    chain = rows.groupBy("run_id").applyInPandas(_last_chain, PATH_SCHEMA)
    t = chain.join(full.select(*keys, "job_id", "submit_ms", "complete_ms"), keys).join(bounds, "run_id", "left")
    before = t.select("run_id", (F.col("position") + 1).alias("position"), F.col("complete_ms").alias("before_ms"))
    t = t.join(before, ["run_id", "position"], "left")
    duration = F.col("complete_ms") - F.col("submit_ms")
    return t.select(
        "run_id", "position", "stage_id", "job_id", duration.alias("duration_ms"),
        (F.col("submit_ms") - F.when(F.col("position") == 1, F.col("app_start_ms")).otherwise(F.col("before_ms"))).alias("wait_ms"),
        F.when(F.col("wall_ms") != 0, duration / F.col("wall_ms")).alias("share"),
    )


def job_breakdown(mean: DataFrame, durations: DataFrame, job_events: DataFrame) -> DataFrame:
    """The mean-task breakdown of each job, with the driver time between its stages."""
    keys, owner = ["run_id", "job_id"], stage_jobs(job_events)
    rows = mean.join(owner, ["run_id", "stage_id"]).select(*keys, "bucket", "ns")
    busy = durations.join(owner, ["run_id", "stage_id"]).groupBy(*keys).agg(F.sum("duration_ms").alias("stages_ms"))
    ended = job_table(job_events).filter("job_submit_ms is not null and job_complete_ms is not null").join(busy, keys, "left")
    between = F.col("job_complete_ms") - F.col("job_submit_ms") - F.coalesce("stages_ms", F.lit(0))
    driver = ended.select(*keys, F.lit(B.DRIVER_COMPUTE).alias("bucket"), (between * B.NS_PER_MS).alias("ns"))
    return fold_overheads(rows.unionByName(driver), keys)
