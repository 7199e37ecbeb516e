"""Executors, jobs, stage chains and hosts, worked out in plain Python from the log lines.

The logs of the data folder are joined by one that is made up for the test: overlapping tasks, one
of which runs for hours, a killed attempt of a repeated stage, a stage that two jobs list, one
whose parent was skipped, and an executor that sits out the last stages.
"""

import json
import os
from collections import defaultdict
from statistics import median

import eventlog as E
import pytest
from pyspark.sql import functions as F

from wallclock.plans.profile import Profile

HOUR = 3_600_000
OWN = [
    E.app_start(1000), E.executor_added(2000, "1"), E.executor_added(2500, "2"), E.executor_added(9000, "idle"),
    E.executor_removed(4 * HOUR, "2"),
    E.job_start(0, 3000, [0, 1]), E.job_start(1, 3500, [1, 2, 3]), E.job_end(0, 20_000), E.job_end(1, 3 * HOUR + 500), E.job_start(2, 3 * HOUR + 600, [7, 8]),
    E.task_end(0, 1, "2", 3100, 9000, run=5000, gc=40), E.task_end(0, 2, "2", 4000, 8000, run=3000), E.task_end(0, 3, "2", 8500, 12_000, run=3000),
    E.stage_completed(0, "a at A:1", 3000, 12_500),
    E.task_end(1, 4, "1", 12_600, 13_000, run=100, killed=True), E.task_end(1, 5, "1", 12_600, 14_000, run=1000),
    E.stage_completed(1, "b at A:2", 12_550, 14_000, failure="fetch failed", parents=[0]),
    E.task_end(1, 6, "1", 15_000, 16_000, attempt=1, run=900), E.stage_completed(1, "b at A:2", 14_900, 16_000, attempt=1, parents=[0]),
    E.task_end(3, 7, "1", 17_000, 3 * HOUR, run=HOUR, gc=HOUR // 2), E.stage_completed(3, "c at A:3", 16_500, 3 * HOUR, parents=[1]),
    E.task_end(8, 8, "1", 3 * HOUR + 700, 3 * HOUR + 900, run=100), E.stage_completed(8, "d at A:4", 3 * HOUR + 600, 3 * HOUR + 1000, parents=[7]),
    E.app_end(5 * HOUR + 30_001),
]


@pytest.fixture(scope="module")
def profile(spark, data_root):
    p = Profile.from_folder(spark, os.path.join(data_root, "sf0.01"), "dag_event_lines", "dag_runs")
    own = spark.createDataFrame([("/own/app", line) for line in OWN], "log_path string, line string")
    run = spark.createDataFrame([("own", None, None, "/own/app")], "run_id string, algo string, nodes int, path string")
    return Profile(p.event_lines.union(own), p.runs.union(run), p.phase_rules, p.excluded_stages, p.accumulable_rules).with_parsed_tables(
        os.path.join(spark.conf.get("spark.checkpoint.dir"), "dag-test"))


class Run:
    """One run's distinct events and the tables that follow from them."""

    def __init__(self, lines):
        by = defaultdict(list)
        for line in set(lines):
            try:
                event = json.loads(line)
            except ValueError:
                continue
            by[event["Event"].removeprefix("SparkListener")].append(event)
        self.start = min((e["Timestamp"] for e in by["ApplicationStart"]), default=None)
        self.end = min((e["Timestamp"] for e in by["ApplicationEnd"]), default=None)
        removed = {e["Executor ID"]: e["Timestamp"] for e in by["ExecutorRemoved"]}
        self.executors = {e["Executor ID"]: (e["Timestamp"], removed.get(e["Executor ID"], self.end), e["Executor Info"]["Total Cores"]) for e in by["ExecutorAdded"]}
        self.stages = {}
        for e in sorted((e["Stage Info"] for e in by["StageCompleted"]), key=lambda s: s.get("Stage Attempt ID", 0)):
            self.stages[e["Stage ID"]] = e
        self.attempts = [(e["Stage ID"], e.get("Stage Attempt ID", 0), e["Task Info"], e.get("Task Metrics") or {}) for e in by["TaskEnd"]]
        self.kept = [a for a in self.attempts if not a[2]["Failed"] and not a[2]["Killed"]]
        self.tasks = [a for a in self.kept if a[0] in self.stages and self.stages[a[0]].get("Stage Attempt ID", 0) == a[1]]
        self.jobs = {e["Job ID"]: e for e in by["JobStart"]}
        self.ends = {e["Job ID"]: e["Completion Time"] for e in by["JobEnd"]}
        self.job_of = {s: j for j in sorted(self.jobs, reverse=True) for s in self.jobs[j]["Stage IDs"]}


@pytest.fixture(scope="module")
def runs(profile):
    paths = {r.path: r.run_id for r in profile.runs.collect()}
    lines = defaultdict(list)
    for r in profile.event_lines.collect():
        for path, run in paths.items():
            if r.log_path == path or r.log_path.startswith(path + "/"):
                lines[run].append(r.line)
    return {run: Run(own) for run, own in lines.items()}


def length(attempt):
    return attempt[2]["Finish Time"] - attempt[2]["Launch Time"]



def keyed(df, n):
    found = [tuple(r) for r in df.collect()]
    out = {r[:n]: r[n:] for r in found}
    assert len(out) == len(found)
    return out


def test_executor_idle_time(profile, runs):
    want = {}
    for run, r in runs.items():
        for e, (added, removed, _) in r.executors.items():
            busy, at = 0, added
            for launch, finish in sorted((a[2]["Launch Time"], a[2]["Finish Time"]) for a in r.attempts if a[2]["Executor ID"] == e):
                if removed is not None:
                    busy += max(0, min(finish, removed) - max(launch, at))
                    at = max(at, min(finish, removed))
            known = removed is not None
            idle = removed - added - busy if known else None
            want[(run, e)] = (added, removed, busy if known else None, idle, idle / (removed - added) if known and removed > added else None)
    assert keyed(profile.executor_idle_time, 2) == want
    assert want[("own", "2")][2] == 8900 and want[("own", "idle")][4] == 1


def test_core_utilization(profile, runs):
    want = defaultdict(lambda: [0, 0])
    for run, r in runs.items():
        if r.start is None or r.end is None:
            continue
        spans = [(a, b, c, 0) for a, b, c in r.executors.values()] + [(a[2]["Launch Time"], a[2]["Finish Time"], 1, 1) for a in r.attempts]
        for minute in range(r.start // 60_000, (r.end - 1) // 60_000 + 1):
            lo, hi = max(r.start, minute * 60_000), min(r.end, (minute + 1) * 60_000)
            for a, b, cores, side in spans:
                want[(run, minute * 60_000)][side] += cores * max(0, min(b, hi) - max(a, lo))
    found = keyed(profile.core_utilization, 2)
    assert found == {k: (a, b, b / a if a else None) for k, (a, b) in want.items()}
    assert found[("own", 2 * HOUR)][1] == 60_000 and found[("own", 4 * HOUR)][1] == 0


def test_core_time_ledger(profile, runs):
    want = {}
    for run, r in runs.items():
        if r.end is None or not r.executors:
            continue
        held = sum(c * (b - a) for a, b, c in r.executors.values())
        every, kept, final = (sum(map(length, x)) for x in (r.attempts, r.kept, r.tasks))
        gc = sum(a[3].get("JVM GC Time", 0) for a in r.tasks)
        for k, v in {"work": final - gc, "gc": gc, "failed": every - kept, "repeated": kept - final, "idle": held - every}.items():
            want[(run, k)] = (v, v / held if held else None)
    assert keyed(profile.core_time_ledger, 2) == want
    assert want[("own", "failed")][0] == 400 and want[("own", "repeated")][0] == 1400


def test_stage_critical_path(profile, runs):
    want = {}
    for run, r in runs.items():
        done = lambda s: (r.stages[s]["Completion Time"], s)
        here, chain = max(r.stages, key=done, default=None), []
        while here is not None:
            chain.append(here)
            before = [p for p in r.stages[here].get("Parent IDs", ()) if p in r.stages]
            if not before and here in r.job_of:
                ended = {j for j, t in r.ends.items() if t <= r.jobs[r.job_of[here]]["Submission Time"]}
                before = [s for s in r.stages if r.job_of.get(s) in ended]
            here = max((s for s in before if s < here), key=done, default=None)
        last = r.start
        for i, s in enumerate(reversed(chain), 1):
            submit, complete = r.stages[s]["Submission Time"], r.stages[s]["Completion Time"]
            wall = r.end - r.start if None not in (r.start, r.end) else None
            want[(run, i)] = (s, r.job_of.get(s), complete - submit, None if last is None else submit - last, (complete - submit) / wall if wall else None)
            last = complete
    assert keyed(profile.stage_critical_path, 2) == want
    assert [want[("own", i)][:2] for i in range(1, 5)] == [(0, 0), (1, 0), (3, 1), (8, 2)]


def test_job_breakdown(profile, runs):
    folded = {"Fetch Wait Time", "Shuffle Write Time", "Result Serialization Time"}
    want = defaultdict(int)
    for r in profile.mean_task.collect():
        job = runs[r.run_id].job_of.get(r.stage_id)
        if job is not None:
            want[(r.run_id, job, "Task Overhead Time" if r.bucket in folded else r.bucket)] += r.ns
    for run, r in runs.items():
        for job in r.jobs.keys() & r.ends.keys():
            busy = sum(s["Completion Time"] - s["Submission Time"] for i, s in r.stages.items() if r.job_of.get(i) == job)
            want[(run, job, "Driver Compute Time")] += (r.ends[job] - r.jobs[job]["Submission Time"] - busy) * 10**6
    assert {k: v[0] for k, v in keyed(profile.job_breakdown, 3).items()} == want
    assert want[("own", 1, "Driver Compute Time")] == (3 * HOUR + 500 - 3500 - (3 * HOUR - 16_500)) * 10**6


def test_host_health_and_shuffles(profile, runs):
    hosts, peers, stages = defaultdict(lambda: [set(), 0, 0, 0, 0]), defaultdict(list), defaultdict(lambda: [0] * 6)
    for run, r in runs.items():
        for a in r.tasks:
            peers[(run, a[0])].append(a[3].get("Executor Run Time", 0))
            read, write = a[3].get("Shuffle Read Metrics") or {}, a[3].get("Shuffle Write Metrics") or {}
            sums = stages[(run, a[0])]
            sums[0] += read.get("Remote Bytes Read", 0) + read.get("Local Bytes Read", 0)
            for i, value in enumerate((read.get("Total Records Read", 0), read.get("Fetch Wait Time", 0), write.get("Shuffle Bytes Written", 0),
                                       write.get("Shuffle Records Written", 0), write.get("Shuffle Write Time", 0)), 1):
                sums[i] += value
    for run, r in runs.items():
        for a in r.attempts:
            host = hosts[a[2]["Host"]]
            host[0].add(run)
            host[1] += 1
            host[2] += a[2]["Failed"]
        for a in r.tasks:
            host = hosts[a[2]["Host"]]
            host[3] += a[3].get("Executor Run Time", 0)
            host[4] += median(peers[(run, a[0])])
    found = keyed(profile.host_health, 1)
    assert found == {(h,): (len(s), n, f, ms, usual, ms / usual if usual else None) for h, (s, n, f, ms, usual) in hosts.items()}
    assert {k: list(v[:6]) for k, v in keyed(profile.shuffle_bytes_by_stage, 2).items()} == stages


def test_gc_share(profile, runs):
    want = defaultdict(lambda: [0, 0, 0])
    for run, r in runs.items():
        for a in r.tasks:
            sums = want[(run, a[0], a[2]["Executor ID"])]
            for i, value in enumerate((1, a[3].get("JVM GC Time", 0), a[3].get("Executor Run Time", 0))):
                sums[i] += value
    assert keyed(profile.gc_share, 3) == {k: (n, gc, ms, gc / ms if ms else None, 10 * gc > ms) for k, (n, gc, ms) in want.items()}


def test_executor_timeline_has_every_executor_in_every_stage(profile, runs):
    lanes = profile.executor_timeline.filter(F.col("statistic") == "mean").select("run_id", "executor_id", "stage_id", "kind", "start_s", "end_s").collect()
    found = defaultdict(set)
    for lane in lanes:
        found[(lane.run_id, lane.executor_id, lane.stage_id)].add(lane.kind)
    excluded = {(r.run_id, r.stage_id) for r in profile.stage_info.filter("excluded").collect()}
    want = {}
    for run, r in runs.items():
        ran = {(a[2]["Executor ID"], a[0]) for a in r.tasks}
        for e in r.executors.keys() | {e for e, s in ran if (run, s) not in excluded}:
            for s in r.stages:
                if (run, s) not in excluded:
                    want[(run, e, s)] = {"task" if (e, s) in ran else "idle"}
    assert found == want
    idle = {lane.stage_id: (lane.start_s, lane.end_s) for lane in lanes if (lane.run_id, lane.executor_id) == ("own", "2") and lane.kind == "idle"}
    assert idle == {1: (13.9, 15.0), 3: (15.5, 3 * 3600 - 1.0), 8: (3 * 3600 - 0.4, 3 * 3600.0)}
