"""The walk over a task's timing metrics."""

import json

from wallclock.functions import events as ev
from wallclock.operators.checks import metric_catalog, time_metrics


def test_metrics_of_all_depths_are_shuffled_once(spark):
    # Lines made up for this test; the last ones are broken on purpose.
    deep = {"A": {"B": {"C Time": 4, "D": {"E Time": 5, "F": {"G Time": 6}}}}, "F Time": 1.9, "G Time": "7", "H Time": True, "I CPU Time": -2, "K": [{"L Time": 1}]}
    event = lambda task, **more: json.dumps({"Event": ev.TASK_END, "Task Info": {"Task ID": task, "Launch Time": 10}, **more})
    texts = [event(1, **deep), event(1, **deep), event(2), event(3), event(1) + event(1), event(1)[:-1], json.dumps(ev.TASK_END)]
    lines = spark.createDataFrame([("r", x) for x in texts], "run_id string, line string")
    tasks = spark.createDataFrame([("r", 1), ("r", 2)], "run_id string, task_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = time_metrics(lines, tasks)
        rows = sorted(tuple(r) for r in found.collect())
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    launch = ("Task Info.Launch Time", "Launch Time", 10, "epoch_ms")
    assert rows == [
        ("r", 1, "A.B.C Time", "C Time", 4, "ms"), ("r", 1, "A.B.D.E Time", "E Time", 5, "ms"),
        ("r", 1, "F Time", "F Time", 1, "ms"), ("r", 1, "I CPU Time", "I CPU Time", -2, "ns"),
        ("r", 1, *launch), ("r", 2, *launch),
    ]
    assert plan.count("Exchange hashpartitioning") == 2  # the lines' metrics and the tasks, once each


def test_catalogue_counts_no_broken_lines(spark):
    # A line made up for this test: two events run together, as a torn write may leave them.
    event = json.dumps({"Event": ev.TASK_END, "Task Info": {"Task ID": 1, "Launch Time": 10}})
    lines = spark.createDataFrame([("r", event), ("r", event + event)], "run_id string, line string")
    tasks = spark.createDataFrame([("r", 1)], "run_id string, task_id long")
    rows = metric_catalog(time_metrics(lines, tasks)).collect()
    assert [tuple(r) for r in rows] == [("Task Info.Launch Time", "epoch_ms", 1, 1, 10, 10)]
