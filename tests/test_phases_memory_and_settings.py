"""Wall-clock time by phase, memory needs, settings and unfinished runs, worked out in plain Python.

The logs of the data folder are joined by some that are made up for the test.
"""

import json
import os
from collections import Counter, defaultdict
from statistics import median

import eventlog as E
import pytest

from wallclock.operators.resources import memory_bytes
from wallclock.plans.profile import Profile

HOUR = 3_600_000
GIB = 2**30
OWN = {
    # Overlapping stages across two full hours; a killed copy, a stage without an end, a moment without tasks.
    "overlap": [
        E.app_start(1000), E.environment({"spark.executor.memory": "2g", "a": "1", "b": "x"}),
        E.task_end(0, 1, "1", 500, 2 * HOUR + 5, memory=GIB), E.task_end(0, 2, "1", 3000, HOUR, memory=GIB, failed=True),
        E.task_end(1, 3, "2", 3000, 9000, memory=2 * GIB), E.task_end(1, 4, "2", 9000, 9500, memory=2 * GIB), E.task_end(1, 5, "2", 3000, 99_000, killed=True),
        E.task_end(5, 6, "1", HOUR, 3 * HOUR, memory=GIB), E.task_end(5, 6, "1", HOUR, 3 * HOUR, memory=GIB), E.task_end(1, 7, "2", 8000, 8000, memory=9 * GIB),
        E.stage_completed(0, "a at A:1", 400, 2 * HOUR + 6), E.stage_completed(1, "b at A:2", 2900, 9600), E.app_end(2 * HOUR + 1000),
    ],
    "idle": [E.app_start(0), E.environment({"a": "1", "c": None}), E.environment({"a": "2"}), E.task_end(0, 1, "1", 5, 5), E.app_end(7000)],
    "plain": [E.app_start(0), E.environment({"spark.executor.memory": "512", "a": "1", "b": "y"}), E.app_end(9000)],
    "long": [E.app_start(0), E.environment({"a": "1"}), E.app_end(20_000)],
    "broken": [
        E.app_start(10), E.job_start(0, 20, [0]), E.job_end(0, 90), E.job_start(1, 95, [1]), E.job_start(1, 95, [1]),
        E.stage_submitted(0, "a at A:1", 20), E.stage_completed(0, "a at A:1", 20, 80, failure="lost"), E.stage_submitted(0, "a at A:1", 82, attempt=1),
        E.stage_submitted(3, "z at A:9", 96), E.stage_submitted(2, "y at A:8", 96), E.task_start(0, 1, 21), E.task_start(0, 2, 22), E.task_start(2, 3, 400),
        E.task_end(0, 1, "1", 21, 70, failed=True, reason="ExceptionFailure"), E.task_end(0, 4, "1", 21, 60, failed=True, reason="Other"), '{"Event":"SparkListenerTaskEnd","Task Info":{"Finish',
    ],
    "corrupt only": ["{"],
}


@pytest.fixture(scope="module")
def profile(spark, data_root):
    p = Profile.from_folder(spark, os.path.join(data_root, "sf0.01"))
    own = spark.createDataFrame([(f"/own/{run}", line) for run, lines in OWN.items() for line in lines], "log_path string, line string")
    runs = spark.createDataFrame([(run, "made-up", 1, f"/own/{run}") for run in OWN], "run_id string, algo string, nodes int, path string")
    return Profile(p.event_lines.union(own), p.runs.union(runs), p.phase_rules).with_parsed_tables(os.path.join(spark.conf.get("spark.checkpoint.dir"), "phases-test"))


@pytest.fixture(scope="module")
def logs(profile):
    """Per run, its distinct valid events."""
    paths, lines = {r.path: r.run_id for r in profile.runs.collect()}, defaultdict(set)
    for r in profile.event_lines.collect():
        for path, run in paths.items():
            if r.log_path == path or r.log_path.startswith(path + "/"):
                lines[run].add(r.line)
    out = defaultdict(list)
    for run, own in lines.items():
        for line in own:
            try:
                out[run].append(json.loads(line))
            except ValueError:
                pass
    return out


def of(events, *kinds):
    return [e for e in events if e["Event"].removeprefix("SparkListener") in kinds]


def bounds(events):
    return [min((e["Timestamp"] for e in of(events, kind)), default=None) for kind in ("ApplicationStart", "ApplicationEnd")]


def keyed(df, n):
    found = [tuple(r) for r in df.collect()]
    out = {r[:n]: r[n:] for r in found}
    assert len(out) == len(found)
    return out


def test_wall_clock_by_phase(profile, logs):
    phases = {(r.run_id, r.stage_id): r.phase for r in profile.assign_phase.collect()}
    want = {}
    for run, events in logs.items():
        start, end = bounds(events)
        if start is None or end is None:
            continue
        changes = defaultdict(Counter)
        for e in of(events, "TaskEnd"):
            a, b = max(start, e["Task Info"]["Launch Time"]), min(end, e["Task Info"]["Finish Time"])
            if a < b and not e["Task Info"]["Killed"]:
                phase = phases.get((run, e["Stage ID"]), "Unfinished Stages")
                changes[a][phase] += 1
                changes[b][phase] -= 1
        running, spent, at = Counter(), Counter(), start
        for t in [*sorted(changes), end]:
            tasks = sum(running.values())
            for phase, n in (running if tasks else {"Driver Compute Time": 1}).items():
                spent[phase] += (t - at) * n / max(1, tasks)
            for phase, n in changes[t].items():
                running[phase] += n
            at = t
        want |= {(run, phase): (ms / 1000, ms / (end - start)) for phase, ms in spent.items() if ms > 0}
    got = keyed(profile.wall_clock_by_phase, 2)
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, rel=1e-9), key
    assert want[("idle", "Driver Compute Time")] == (7, 1)
    assert ("overlap", "Unfinished Stages") in want


def test_executor_memory_need(profile, logs):
    sizes = {"24g": 24 * GIB, "2g": 2 * GIB, "512": 2**29}
    want = {}
    for run, events in logs.items():
        changes = defaultdict(Counter)
        for e in of(events, "TaskEnd"):
            held, info = (e.get("Task Metrics") or {}).get("Peak Execution Memory") or 0, e["Task Info"]
            changes[info["Executor ID"]][info["Launch Time"]] += held
            changes[info["Executor ID"]][info["Finish Time"]] -= held
        if not changes:
            continue
        best = (0, None, None)
        for executor in changes:
            held = 0
            for t in sorted(changes[executor]):
                held += changes[executor][t]
                if held:
                    best = min(best, (-held, t, executor), key=lambda b: (b[0], b[1] or 0, b[2] or ""))
        given = [e["Spark Properties"].get("spark.executor.memory") for e in of(events, "EnvironmentUpdate")]
        asked = max((sizes.get(g) or int(g[:-1]) * GIB for g in given if g), default=None)
        want[(run,)] = (best[2], best[1], -best[0], asked, -best[0] / asked if asked else None)
    assert keyed(profile.executor_memory_need, 1) == want
    assert want[("overlap",)][:3] == ("1", 3000, 2 * GIB)
    assert want[("idle",)] == (None, None, 0, None, None)


def test_memory_settings_are_read_as_spark_does(spark):
    texts = {"24g": 24 * GIB, "512": 2**29, " 1T ": 2**40, "1536k": 2**20, "1048576b": 2**20, "3mb": 3 * 2**20, "1.5g": None, "x": None, "": None, "9x": None, "99999999999p": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in rows.select("t", memory_bytes(rows.t)).collect()} == texts


def test_settings_comparison(profile, logs):
    algos = {r.run_id: r.algo for r in profile.runs.collect()}
    properties, lengths = defaultdict(lambda: defaultdict(lambda: defaultdict(set))), {}
    for run, events in logs.items():
        start, end = bounds(events)
        if algos[run] and start is not None and end is not None and of(events, "EnvironmentUpdate"):
            lengths[run] = (end - start) / 1000
            for e in of(events, "EnvironmentUpdate"):
                for name, value in e["Spark Properties"].items():
                    if value is not None:
                        properties[algos[run]][name][run].add(value)
    want = {}
    for algo, named in properties.items():
        for name, of_run in named.items():
            values = defaultdict(list)
            for run in lengths:
                if algos[run] == algo:
                    for value in of_run.get(run, {"(not set)"}):
                        values[value].append(lengths[run])
            if len(values) > 1:
                want |= {(algo, name, value): (len(s), median(s)) for value, s in values.items()}
    got = keyed(profile.settings_comparison, 3)
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key
    assert want[("made-up", "b", "(not set)")] == (2, 13.5)
    assert ("made-up", "c", "(not set)") not in want


def test_unfinished_runs(profile, logs):
    want, times = {}, ("Timestamp", "Submission Time", "Completion Time", "Launch Time", "Finish Time")
    for run, events in logs.items():
        if not events or of(events, "ApplicationEnd"):
            continue
        places = [p for e in events for p in (e, e.get("Stage Info") or {}, e.get("Task Info") or {})]
        stage = lambda e: (e["Stage Info"]["Stage ID"], e["Stage Info"].get("Stage Attempt ID", 0))
        begun = max(((e["Stage Info"]["Submission Time"], e["Stage Info"]["Stage ID"], e["Stage Info"]["Stage Name"]) for e in of(events, "StageSubmitted")), default=[None])
        failed = max(((e["Task Info"]["Finish Time"], e["Task Info"]["Task ID"], e["Task End Reason"].get("Class Name") or e["Task End Reason"]["Reason"])
                      for e in of(events, "TaskEnd") if e["Task Info"]["Failed"]), default=[None])
        still = lambda a, b, key: len({key(e) for e in of(events, a)} - {key(e) for e in of(events, b)})
        want[(run,)] = (
            max((p[t] for p in places for t in times if p.get(t) is not None), default=None), begun[-1], still("JobStart", "JobEnd", lambda e: e["Job ID"]),
            still("StageSubmitted", "StageCompleted", stage), still("TaskStart", "TaskEnd", lambda e: e["Task Info"]["Task ID"]), failed[-1],
        )
    assert keyed(profile.unfinished_runs, 1) == want
    assert want[("broken",)] == (400, "z at A:9", 1, 3, 2, "ExceptionFailure")
