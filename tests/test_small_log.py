"""A hand-built log whose breakdown is worked out by hand.

One run, app start 0 and end 5000 ms; stage 0 from 1000 to 2000 with two kept
tasks and a failed one; stage 2 (a hole at 1) from 2500 to 4000 with one task.
The lines are made up for the test; one is repeated and one is truncated.
"""

import pytest
from pyspark.sql import functions as F

import eventlog as E
from wallclock.plans.profile import Profile

PATH = "/history/c1/app-1"


@pytest.fixture(scope="module")
def profile(spark):
    solver = lambda v: {"ID": 7, "Name": "solver", "Update": v, "Value": v}
    t1 = E.task_end(0, 1, "1", 1100, 1900, deser=50, run=600, result_ser=10, gc=5, fetch_wait=20,
                    shuffle_write_ns=30_000_000, accumulables=[solver("100")])
    lines = [
        E.app_start(0), E.executor_added(5, "1"), E.executor_added(6, "2"), E.executor_added(6, "1"),
        t1, t1,
        E.task_end(0, 2, "2", 1000, 2000, run=900, accumulables=[solver(50)]),
        E.task_end(0, 3, "2", 1000, 1500, run=400, failed=True, reason="ExceptionFailure"),
        E.stage_completed(0, "map at Foo.scala:10", 1000, 2000),
        E.task_end(2, 4, "1", 2600, 3900, deser=100, run=1000, getting_result=3800),
        E.stage_completed(2, "reduce at Bar.scala:5", 2500, 4000),
        E.app_end(5000),
        '{"Event":"SparkListenerTaskEnd","Stage ID":2,"Ta',
    ]
    other = [E.app_start(0, "app-10"), E.app_end(10)]
    event_lines = spark.createDataFrame(
        [(PATH, ln) for ln in lines] + [("/history/c1/app-10", ln) for ln in other], "log_path string, line string"
    )
    runs = spark.createDataFrame([("app-1", "a", 2, PATH)], "run_id string, algo string, nodes int, path string")
    phase_rules = spark.createDataFrame(
        [("a", "map at Foo.scala", None, "Map Phase"), ("a", "reduce at Bar.scala", 2, "Reduce Phase"),
         ("a", "reduce at Bar.scala", None, "Wrong Phase")],
        "algo string, call_site string, stage_id bigint, phase string")
    acc = spark.createDataFrame([("a", "solver", "Solver Time", True)],
                                "algo string, accum_name string, bucket string, carve_out boolean")
    labels = spark.createDataFrame([("a", "Load", 0), ("a", "Never", 9)], "algo string, label string, gap_index int")
    return Profile(event_lines, runs, phase_rules=phase_rules, accumulable_rules=acc, driver_labels=labels)


def _ms(df, key="bucket"):
    return {r[key]: r["ns"] / 1e6 for r in df.collect()}


def test_task_buckets_by_hand(profile):
    tb = profile.task_buckets
    t1 = _ms(tb.filter(F.col("task_id") == 1))
    assert t1 == {
        "Task Start Delay": 100, "Executor Deserialize Time": 50, "Scheduler Delay": 140, "Map Phase": 450,
        "Solver Time": 100, "Fetch Wait Time": 20, "Result Serialization Time": 10, "Shuffle Write Time": 30,
        "Getting Result Time": 0, "Time Waiting Until Stage End": 100,
    }
    t4 = _ms(tb.filter(F.col("task_id") == 4))
    assert t4["Reduce Phase"] == 1000 and t4["Getting Result Time"] == 100 and t4["Scheduler Delay"] == 100
    assert t4["Solver Time"] == 0
    assert tb.filter(F.col("task_id") == 3).count() == 0


def test_task_buckets_sum_to_stage_length(profile):
    sums = {r["task_id"]: r["s"] for r in profile.task_buckets.groupBy("task_id").agg(F.sum("ns").alias("s")).collect()}
    assert sums == {1: 1000 * 10**6, 2: 1000 * 10**6, 4: 1500 * 10**6}


def test_driver_gaps_and_labels(profile):
    gaps = {r["gap_index"]: (r["gap_ms"], r["index_from_end"]) for r in profile.driver_gaps.collect()}
    assert gaps == {0: (1000, -3), 1: (500, -2), 2: (1000, -1)}
    assert _ms(profile.label_driver_time) == {"Load": 1000, "Driver Compute Time": 1500}


def test_runtime_breakdown_by_hand(profile):
    got = _ms(profile.runtime_breakdown)
    assert got == {
        "Task Start Delay": 150, "Executor Deserialize Time": 125, "Scheduler Delay": 220, "Map Phase": 650,
        "Reduce Phase": 1000, "Solver Time": 75, "Task Overhead Time": 30, "Getting Result Time": 100,
        "Time Waiting Until Stage End": 150, "Load": 1000, "Driver Compute Time": 1500,
    }
    assert sum(got.values()) == 5000


def test_counts_and_bounds(profile):
    assert profile.executor_count.collect()[0]["num_executors"] == 2
    b = profile.app_bounds.collect()[0]
    assert (b["app_start_ms"], b["app_end_ms"], b["wall_ms"]) == (0, 5000, 5000)
    cat = profile.scan_run_catalog.collect()[0]
    assert (cat["files"], cat["lines"], cat["has_log"]) == (1, 12, True)
    assert [r["log_path"] for r in profile.orphan_logs.collect()] == ["/history/c1/app-10"]


def test_reconciles(profile):
    rows = profile.reconcile_run.collect()
    assert rows and all(r["ok"] for r in rows)
