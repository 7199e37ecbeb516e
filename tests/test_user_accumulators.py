"""User accumulators of any name, in batch and as a stream, and the strict check."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import eventlog as E
from wallclock.operators import checks
from wallclock.plans.profile import Profile
from wallclock.streaming.common import with_run
from wallclock.streaming.stage_breakdown import breakdown_from_sums, stage_facts, stage_sums

PATH = "/history/c1/app-1"


def test_any_accumulator_and_bucket_name_counts(spark, tmp_path):
    # Made-up log of one task with three accumulators.
    values = {"internal.metrics.custom": 7, "hashed": 5, "broken": "NaN"}
    accumulables = [{"ID": i, "Name": n, "Update": v, "Value": v} for i, (n, v) in enumerate(values.items())]
    lines = [E.app_start(0), E.task_end(0, 1, "1", 10, 110, run=90, accumulables=accumulables), E.stage_completed(0, "map at A:1", 0, 120), E.app_end(200)]
    lines = spark.createDataFrame([(PATH, line) for line in lines], "log_path string, line string")
    runs = spark.createDataFrame([("r", "a", 1, PATH)], "run_id string, algo string, nodes int, path string")
    phases = spark.createDataFrame([("a", "map at A", None, "Map")], "algo string, call_site string, stage_id int, phase string")
    rules = spark.createDataFrame(
        [("a", "internal.metrics.custom", "Custom", True), ("a", "hashed", "#x", False), ("a", "broken", "Broken", True)],
        "algo string, accum_name string, bucket string, carve_out boolean",
    )
    excluded = spark.createDataFrame([], "algo string, stage_id int")
    empty = spark.createDataFrame([], "algo string")
    profile = Profile(lines, runs, phases, excluded, rules, empty, empty, empty).with_parsed_tables(str(tmp_path))
    batch = {r.bucket: r.ns for r in profile.mean_task.collect()}
    sums = stage_sums(stage_facts(with_run(lines, runs), runs, rules))
    stream = {r.bucket: r.ns for r in breakdown_from_sums(sums, runs, phases, excluded).collect()}
    for found in (batch, stream):
        assert (found["Custom"], found["#x"], found.get("Broken", 0), found["Map"]) == (7_000_000, 5_000_000, 0, 83_000_000)


def test_strict_mode_fails_on_one_orphan(spark):
    findings = spark.createDataFrame([("r", 1, 1, 0, 0)], "run_id string, stage_id int, orphans long, identity_breaks long, negative long")
    assert checks.strict(findings.withColumn("orphans", F.lit(0))).count() == 1
    with pytest.raises(PySparkException, match="validation failed for run r stage 1"):
        checks.strict(findings).count()
