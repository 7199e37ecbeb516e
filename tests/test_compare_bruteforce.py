"""Cross-run comparison tables against direct Python computations."""

import os
from collections import defaultdict

import pytest

from wallclock.plans.profile import Profile


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def profile(request, spark, data_root):
    return Profile.from_folder(spark, os.path.join(data_root, request.param)).materialized()


@pytest.fixture(scope="module")
def breakdown(profile):
    runs = {r["run_id"]: (r["algo"], r["nodes"]) for r in profile.runs.collect()}
    rows = [(r["run_id"], r["bucket"], r["seconds"]) for r in profile.runtime_breakdown.collect()]
    return runs, rows


def test_compare_runs(profile, breakdown):
    runs, rows = breakdown
    counted = defaultdict(set)
    sums = defaultdict(float)
    for run, bucket, sec in rows:
        algo, nodes = runs.get(run, (None, None))
        if algo is None or nodes is None:
            continue
        counted[(algo, nodes)].add(run)
        sums[(algo, nodes, bucket)] += sec
    want = {k: (v / len(counted[k[:2]]), len(counted[k[:2]])) for k, v in sums.items()}
    got = {(r["algo"], r["nodes"], r["bucket"]): (r["seconds"], r["runs"]) for r in profile.compare_runs.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][1] == want[k][1]
        assert got[k][0] == pytest.approx(want[k][0], rel=1e-9, abs=1e-9)


def test_scaling_efficiency(profile):
    totals = defaultdict(float)
    for r in profile.compare_runs.collect():
        totals[(r["algo"], r["nodes"])] += r["seconds"]
    base = {}
    for algo, nodes in totals:
        base[algo] = min(base.get(algo, nodes), nodes)
    got = {(r["algo"], r["nodes"]): r for r in profile.scaling_efficiency.collect()}
    assert got.keys() == totals.keys()
    for (algo, nodes), tot in totals.items():
        r = got[(algo, nodes)]
        b = totals[(algo, base[algo])]
        assert r["total_s"] == pytest.approx(tot, rel=1e-9, abs=1e-9)
        assert r["base_nodes"] == base[algo]
        if tot > 0 and b > 0:
            assert r["speedup"] == pytest.approx(b / tot, rel=1e-9)
            assert r["efficiency"] == pytest.approx(b / tot * base[algo] / nodes, rel=1e-9)
        else:
            assert r["speedup"] is None and r["efficiency"] is None


def test_fleet_bucket_totals(profile, breakdown):
    runs, rows = breakdown
    sec = defaultdict(float)
    have = defaultdict(set)
    per_algo = defaultdict(float)
    for run, bucket, s in rows:
        algo = runs.get(run, (None, None))[0]
        sec[(algo, bucket)] += s
        have[(algo, bucket)].add(run)
        per_algo[algo] += s
    got = {(r["algo"], r["bucket"]): r for r in profile.fleet_bucket_totals.collect()}
    assert got.keys() == sec.keys()
    for k, s in sec.items():
        r = got[k]
        assert r["seconds"] == pytest.approx(s, rel=1e-9, abs=1e-9)
        assert r["run_count"] == len(have[k])
        if per_algo[k[0]] != 0:
            assert r["share"] == pytest.approx(s / per_algo[k[0]], rel=1e-9, abs=1e-12)
        else:
            assert r["share"] is None


def test_executor_breakdown(profile):
    sums = defaultdict(int)
    stages = defaultdict(set)
    for r in profile.executor_summary.filter("statistic = 'mean'").collect():
        k = (r["run_id"], r["executor_id"], r["bucket"])
        sums[k] += r["ns"]
        stages[k].add(r["stage_id"])
    got = {(r["run_id"], r["executor_id"], r["bucket"]): (r["ns"], r["stages"]) for r in profile.executor_breakdown.collect()}
    assert got == {k: (v, len(stages[k])) for k, v in sums.items()}


@pytest.fixture(scope="module")
def sides(profile):
    spark = {(r["algo"], r["nodes"], r["bucket"]): r["seconds"] for r in profile.compare_runs.collect()}
    base = defaultdict(list)
    for r in profile.baseline_table.filter("system = 'mpi'").collect():
        base[(r["algo"], r["nodes"], r["bucket"])].append(r["seconds"])
    return spark, base


def test_compare_to_baseline(profile, sides):
    spark, base = sides
    want = {}
    for k in set(spark) | set(base):
        vals = [v for v in base.get(k, []) if v is not None]
        presence = "both" if k in spark and k in base else ("spark_only" if k in spark else "baseline_only")
        want[k] = (spark.get(k), sum(vals) if vals else None, presence)
    got = {(r["algo"], r["nodes"], r["bucket"]): (r["spark_s"], r["baseline_s"], r["presence"])
           for r in profile.compare_to_baseline("mpi").collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[2] == w[2]
        for a, b in zip(g[:2], w[:2]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_bucket_universe(profile, sides):
    spark, base = sides
    s = {(a, b) for a, _, b in spark}
    m = {(a, b) for a, _, b in base}
    want = {k: (k in s, k in m, "shared" if k in s and k in m else ("spark_only" if k in s else "baseline_only"))
            for k in s | m}
    got = {(r["algo"], r["bucket"]): (r["in_spark"], r["in_baseline"], r["status"])
           for r in profile.bucket_universe("mpi").collect()}
    assert got == want


def test_run_summary(profile):
    stages = defaultdict(int)
    for r in profile.stage_table.select("run_id").collect():
        stages[r["run_id"]] += 1
    tasks = defaultdict(int)
    for r in profile.task_table.select("run_id").collect():
        tasks[r["run_id"]] += 1
    bsum = defaultdict(float)
    for r in profile.runtime_breakdown.collect():
        bsum[r["run_id"]] += r["seconds"]
    execs = {r["run_id"]: r["num_executors"] for r in profile.executor_count.collect()}
    cat = {r["run_id"]: r for r in profile.scan_run_catalog.collect()}
    got = {r["run_id"]: r for r in profile.run_summary.collect()}
    assert got.keys() == cat.keys()
    for run, r in got.items():
        assert (r["algo"], r["nodes"], r["has_log"]) == (cat[run]["algo"], cat[run]["nodes"], cat[run]["has_log"])
        assert r["stages"] == stages.get(run, 0) and r["tasks"] == tasks.get(run, 0)
        assert r["num_executors"] == execs.get(run)
        if run in bsum:
            assert r["breakdown_s"] == pytest.approx(bsum[run], rel=1e-9, abs=1e-9)
        else:
            assert r["breakdown_s"] is None


def test_baseline_comparison_report(profile):
    per = defaultdict(list)
    for r in profile.compare_to_baseline("mpi").collect():
        per[(r["algo"], r["nodes"])].append(r)
    got = {(r["algo"], r["nodes"]): r for r in profile.baseline_comparison_report("mpi").collect()}
    assert got.keys() == per.keys()
    for k, rows in per.items():
        sp = [r["spark_s"] for r in rows if r["spark_s"] is not None]
        bl = [r["baseline_s"] for r in rows if r["baseline_s"] is not None]
        s_tot = sum(sp) if sp else None
        b_tot = sum(bl) if bl else None
        g = got[k]
        for a, b in ((g["spark_total_s"], s_tot), (g["baseline_total_s"], b_tot)):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)
        if s_tot is None or not b_tot:
            assert g["ratio"] is None
        else:
            assert g["ratio"] == pytest.approx(s_tot / b_tot, rel=1e-9)
        counts = {p: sum(r["presence"] == p for r in rows) for p in ("both", "spark_only", "baseline_only")}
        assert (g["shared"], g["spark_only"], g["baseline_only"]) == (counts["both"], counts["spark_only"], counts["baseline_only"])


def test_scaling_report(profile):
    sections = {"start": 0, "middle": 1, "end": 3}
    listed = {}
    for r in sorted(profile.bucket_order.collect(), key=lambda r: (sections.get(r["section"], 9), r["position"])):
        if r["section"] in sections and r["bucket"] is not None and r["bucket"] not in listed:
            listed[r["bucket"]] = (sections[r["section"]], r["position"])
    rank = lambda b: (*listed.get(b, (2, 0)), b.encode())
    groups = defaultdict(dict)
    runs = {}
    for r in profile.compare_runs.collect():
        groups[(r["algo"], r["nodes"])][r["bucket"]] = r["seconds"]
        runs[(r["algo"], r["nodes"], r["bucket"])] = r["runs"]
    want = {}
    for (algo, nodes), buckets in groups.items():
        start = 0.0
        for i, b in enumerate(sorted(buckets, key=rank), 1):
            want[(algo, nodes, b)] = (i, buckets[b], start, start + buckets[b], runs[(algo, nodes, b)])
            start += buckets[b]
    got = {(r["algo"], r["nodes"], r["bucket"]): (r["position"], r["seconds"], r["start_s"], r["end_s"], r["runs"])
           for r in profile.scaling_report.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g[0], g[4]) == (w[0], w[4])
        assert g[1:4] == pytest.approx(w[1:4], rel=1e-9, abs=1e-9)
