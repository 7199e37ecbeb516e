"""Display order, stacking and task lanes against direct Python computations."""

import os
from collections import defaultdict

import pytest

from wallclock.plans.profile import Profile

SECTIONS = {"start": 0, "middle": 1, "end": 3}
HIDDEN = {"Task Start Delay", "Time Waiting Until Stage End"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def profile(request, spark, data_root):
    return Profile.from_folder(spark, os.path.join(data_root, request.param)).materialized()


@pytest.fixture(scope="module")
def rank(profile):
    listed = {}
    for r in sorted(profile.bucket_order.collect(), key=lambda r: (SECTIONS.get(r["section"], 9), r["position"])):
        if r["section"] in SECTIONS and r["bucket"] is not None and r["bucket"] not in listed:
            listed[r["bucket"]] = (SECTIONS[r["section"]], r["position"])

    def key(bucket):
        sec, pos = listed.get(bucket, (2, 0))
        return (sec, pos, bucket.encode())
    return key


def test_order_and_stack(profile, rank):
    runs = defaultdict(dict)
    for r in profile.runtime_breakdown.collect():
        runs[r["run_id"]][r["bucket"]] = r["seconds"]
    want = {}
    for run, buckets in runs.items():
        start = 0.0
        for i, b in enumerate(sorted(buckets, key=rank), 1):
            want[(run, b)] = (i, start, start + buckets[b])
            start += buckets[b]
    got = {(r["run_id"], r["bucket"]): (r["position"], r["start_s"], r["end_s"]) for r in profile.stack_offsets.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1:] == pytest.approx(want[k][1:], abs=1e-6)


def test_task_lanes(profile, rank):
    tasks = defaultdict(dict)
    where = {}
    for r in profile.included_buckets.select("run_id", "stage_id", "executor_id", "task_id", "bucket", "ns").collect():
        tasks[(r["run_id"], r["task_id"])][r["bucket"]] = r["ns"]
        where[(r["run_id"], r["task_id"])] = (r["stage_id"], r["executor_id"])
    delay = {(r["run_id"], r["task_id"]): r["start_delay_ms"] for r in profile.task_stage_offsets.collect()}
    lanes = defaultdict(list)
    for k, (stage, ex) in where.items():
        lanes[(k[0], stage, ex)].append((delay[k], k[1]))
    lane_of = {}
    for (run, _, _), ts in lanes.items():
        for i, (_, task) in enumerate(sorted(ts), 1):
            lane_of[(run, task)] = i
    want = {}
    for k, buckets in tasks.items():
        off = 0
        for i, b in enumerate(sorted(buckets, key=rank), 1):
            want[(k[0], k[1], b)] = (lane_of[k], i, off / 1e9, (off + buckets[b]) / 1e9, b not in HIDDEN)
            off += buckets[b]
    got = {(r["run_id"], r["task_id"], r["bucket"]): (r["lane"], r["position"], r["seg_start_s"], r["seg_end_s"], r["visible"])
           for r in profile.task_timeline.collect()}
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert (g[0], g[1], g[4]) == (w[0], w[1], w[4])
        assert g[2:4] == pytest.approx(w[2:4], abs=1e-9)
