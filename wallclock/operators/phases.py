"""Map completed stages to user-named compute phases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def call_site(stage_name):
    """A stage's call site: its name up to, not including, the first ':'."""
    return F.substring_index(stage_name, ":", 1)


def assign_phase(stage_table: DataFrame, runs: DataFrame, phase_rules: DataFrame) -> DataFrame:
    """Phase of each completed stage: a per-stage rule beats the call-site rule.

    Unmatched stages keep their call site as phase and report ``matched`` false.
    Repeated rules act once; conflicting ones resolve to the smallest phase name.
    """
    st = stage_table.join(runs.select("run_id", "algo"), "run_id", "left").select(
        "run_id", "stage_id", "algo", call_site(F.col("stage_name")).alias("call_site")
    )
    by_stage = (
        phase_rules.filter(F.col("stage_id").isNotNull())
        .groupBy("algo", "call_site", "stage_id")
        .agg(F.min("phase").alias("stage_phase"))
    )
    by_site = (
        phase_rules.filter(F.col("stage_id").isNull())
        .groupBy("algo", "call_site")
        .agg(F.min("phase").alias("site_phase"))
    )
    out = st.join(by_stage, ["algo", "call_site", "stage_id"], "left").join(
        by_site, ["algo", "call_site"], "left"
    )
    matched = F.col("stage_phase").isNotNull() | F.col("site_phase").isNotNull()
    return out.select(
        "run_id",
        "stage_id",
        "call_site",
        F.coalesce("stage_phase", "site_phase", "call_site").alias("phase"),
        matched.alias("matched"),
    )


def stage_names(stage_table: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct full stage names per workload, to help write phase rules."""
    st = stage_table.join(runs.select("run_id", "algo"), "run_id", "left")
    return st.groupBy("algo", "stage_name").agg(
        F.count("*").alias("stages"), F.count_distinct("run_id").alias("run_count")
    )


def unmapped_call_sites(phases: DataFrame, durations: DataFrame, runs: DataFrame) -> DataFrame:
    """Call sites no phase rule covers, with the stage time they hold."""
    un = phases.filter(~F.col("matched")).join(
        durations.select("run_id", "stage_id", "duration_ms"), ["run_id", "stage_id"]
    )
    un = un.join(runs.select("run_id", "algo"), "run_id", "left")
    return un.groupBy("algo", "call_site").agg(
        F.count("*").alias("stages"),
        F.count_distinct("run_id").alias("run_count"),
        (F.sum("duration_ms") / F.lit(1000.0)).alias("total_s"),
    )


def likeliest_workload(stage_table: DataFrame, phase_rules: DataFrame) -> DataFrame:
    """Per run, the workload whose phase rules match the most of its stages; ties go to the smaller name."""
    stages = stage_table.select("run_id", "stage_id", call_site(F.col("stage_name")).alias("call_site"))
    rules = phase_rules.select("algo", "call_site", F.col("stage_id").alias("only_stage"))
    matches = stages.join(rules, "call_site").filter("only_stage is null or only_stage = stage_id").select("run_id", "stage_id", "algo").distinct()
    counts = matches.groupBy("run_id", "algo").agg(F.count("*").alias("n"))
    return counts.groupBy("run_id").agg(F.min(F.struct(-F.col("n"), "algo")).alias("best")).select("run_id", "best.algo")
