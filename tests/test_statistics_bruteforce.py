"""Per-stage statistics and breakdowns against direct Python computations.

The per-task bucket rows are collected (they are small at this scale) and each
statistic is recomputed row by row in plain Python, then compared exactly.
"""

import math
import os
from collections import defaultdict

import pytest

from wallclock.plans.profile import Profile

FOLDED = {"Fetch Wait Time", "Shuffle Write Time", "Result Serialization Time"}


def _tdiv(s, n):
    q = abs(s) // n
    return q if s >= 0 else -q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def profile(request, spark, data_root):
    return Profile.from_folder(spark, os.path.join(data_root, request.param)).materialized()


@pytest.fixture(scope="module")
def groups(profile):
    g = defaultdict(list)
    for r in profile.included_buckets.select("run_id", "stage_id", "bucket", "ns").collect():
        g[(r["run_id"], r["stage_id"], r["bucket"])].append(r["ns"])
    return g


def test_mean_task(profile, groups):
    got = {(r["run_id"], r["stage_id"], r["bucket"]): (r["ns"], r["tasks"]) for r in profile.mean_task.collect()}
    want = {k: (_tdiv(sum(v), len(v)), len(v)) for k, v in groups.items()}
    assert got == want


def test_bucket_stats(profile, groups):
    got = {(r["run_id"], r["stage_id"], r["bucket"]): (r["n"], r["min_s"], r["max_s"], r["mean_s"], r["median_s"])
           for r in profile.bucket_stats.collect()}
    want = {}
    for k, v in groups.items():
        s = sorted(v)
        n = len(s)
        med = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
        want[k] = (n, s[0] / 1e9, s[-1] / 1e9, _tdiv(sum(s), n) / 1e9, med / 1e9)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1:] == pytest.approx(want[k][1:], rel=1e-12, abs=1e-9)


def test_bucket_stddev(profile, groups):
    got = {(r["run_id"], r["stage_id"], r["bucket"]): (r["n"], r["mean_s"], r["stddev_s"], r["stderr_s"])
           for r in profile.bucket_stddev.collect()}
    assert got.keys() == groups.keys()
    for k, v in groups.items():
        x = [ns / 1e9 for ns in v]
        n = len(x)
        m = sum(x) / n
        sd = math.sqrt(sum((a - m) ** 2 for a in x) / n)
        assert got[k][0] == n
        assert got[k][1:] == pytest.approx((m, sd, sd / math.sqrt(n)), rel=1e-9, abs=1e-9)


def test_fold_and_runtime_breakdown(profile):
    folded = defaultdict(int)
    for r in profile.mean_task.collect():
        b = "Task Overhead Time" if r["bucket"] in FOLDED else r["bucket"]
        folded[(r["run_id"], r["stage_id"], b)] += r["ns"]
    got = {(r["run_id"], r["stage_id"], r["bucket"]): r["ns"] for r in profile.fold_overheads.collect()}
    assert got == dict(folded)

    runs = defaultdict(int)
    for (run, _, b), ns in folded.items():
        runs[(run, b)] += ns
    for r in profile.label_driver_time.collect():
        b = "Task Overhead Time" if r["bucket"] in FOLDED else r["bucket"]
        runs[(r["run_id"], b)] += r["ns"]
    got = {(r["run_id"], r["bucket"]): r["ns"] for r in profile.runtime_breakdown.collect()}
    assert got == dict(runs)


def test_representative_tasks(profile):
    import hashlib

    tasks = defaultdict(list)
    for r in profile.included_wide.select("run_id", "stage_id", "task_id", "finish_offset_ms").collect():
        tasks[(r["run_id"], r["stage_id"])].append((r["finish_offset_ms"], r["task_id"]))

    def md5(run, task):
        return hashlib.md5(f"{profile.seed}:{run}:{task}".encode()).hexdigest()

    want = {"min": {}, "max": {}, "median": {}, "random": {}}
    for k, ts in tasks.items():
        s = sorted(ts)
        want["min"][k] = s[0][1]
        want["max"][k] = min(ts, key=lambda t: (-t[0], t[1]))[1]
        want["median"][k] = s[len(s) // 2][1]
        want["random"][k] = min((t for _, t in ts), key=lambda t: md5(k[0], t))
    buckets = {}
    for r in profile.included_buckets.select("run_id", "task_id", "bucket", "ns").collect():
        buckets[(r["run_id"], r["task_id"], r["bucket"])] = r["ns"]
    for stat, frame in (("min", profile.chosen_task("min")), ("max", profile.chosen_task("max")),
                        ("median", profile.chosen_task("median")), ("random", profile.chosen_task("random"))):
        rows = frame.collect()
        got = {(r["run_id"], r["stage_id"]): r["task_id"] for r in rows}
        assert got == want[stat], stat
        assert all(buckets[(r["run_id"], r["task_id"], r["bucket"])] == r["ns"] for r in rows)


def test_executor_mean_summary(profile):
    per = defaultdict(lambda: defaultdict(int))
    tasks = defaultdict(set)
    for r in profile.included_buckets.select("run_id", "stage_id", "executor_id", "task_id", "bucket", "ns").collect():
        k = (r["run_id"], r["stage_id"], r["executor_id"])
        per[k][r["bucket"]] += r["ns"]
        tasks[k].add(r["task_id"])
    want = defaultdict(int)
    for k, buckets in per.items():
        for b, total in buckets.items():
            name = "Task Overhead Time" if b in FOLDED else b
            want[(*k, name)] += _tdiv(total, len(tasks[k]))
    got = {(r["run_id"], r["stage_id"], r["executor_id"], r["bucket"]): r["ns"]
           for r in profile.executor_summary.filter("statistic = 'mean'").collect()}
    assert got == dict(want)
