"""Runs against earlier ones, and chart positions, against plain Python; all rows are made up."""

import random
from collections import defaultdict
from statistics import median

import pytest

from wallclock.operators import compare


def test_run_regressions(spark):
    rng = random.Random(1)
    runs = [(f"r{i}", rng.choice(["a", "A", None]), rng.choice([2, 4, None]), "") for i in range(60)]
    # Some runs start together; others have no end or no breakdown.
    bounds = [(r[0], rng.randrange(0, 30) * 1000, rng.choice([10, 10, 10, None])) for r in runs]
    breakdown = [(r[0], b, rng.randrange(-5, 100)) for r in runs if r[0] != "r7" for b in "xyz" if rng.random() < 0.6]
    start = {r: s for r, s, wall in bounds if wall}
    own = defaultdict(dict)
    for r, b, ns in breakdown:
        own[r][b] = ns
    want = {}
    part = [r for r in runs if r[0] in start and r[0] in own and None not in r[1:3]]
    for r in part:
        earlier = [o[0] for o in part if o[1:3] == r[1:3] and start[o[0]] < start[r[0]]]
        for b in {b for x in (*earlier, r[0]) for b in own[x]} if earlier else ():
            ns, usual = own[r[0]].get(b, 0), median(own[o].get(b, 0) for o in earlier)
            want[(r[0], b)] = (*r[1:3], len(earlier), ns / 1e9, usual / 1e9, (ns - usual) / 1e9)
    found = compare.run_regressions(
        spark.createDataFrame(breakdown, "run_id string, bucket string, ns long"),
        spark.createDataFrame(runs, "run_id string, algo string, nodes int, path string"),
        spark.createDataFrame(bounds, "run_id string, app_start_ms long, wall_ms long"),
    ).collect()
    assert len(found) == len(want) > 30
    for r in found:
        assert tuple(r)[2:5] == want[(r.run_id, r.bucket)][:3]
        assert tuple(r)[5:] == pytest.approx(want[(r.run_id, r.bucket)][3:], abs=1e-15)


def test_chart_bucket_selection(spark):
    names = ["Zeta", "alpha", "Time Waiting Until Stage End", "Scheduler Delay", "Driver Compute Time", "Émile"]
    breakdown = spark.createDataFrame([(run, b, 1.0) for run in "rs" for b in names if (run, b) != ("s", "Scheduler Delay")], "run_id string, bucket string, seconds double")
    order = [("end", 1, "Zeta"), ("start", 2, "alpha"), ("start", 1, "absent"), ("middle", 1, "alpha"), ("middle", 0, "Scheduler Delay"), ("other", 0, "Émile")]
    found = compare.chart_bucket_selection(breakdown, spark.createDataFrame(order, "section string, position int, bucket string"))
    lists = defaultdict(list)
    for r in found.orderBy("mode", "run_id", "position").collect():
        lists[(r.mode, r.run_id)].append(r.bucket)
        assert r.position == len(lists[(r.mode, r.run_id)])
    assert lists == {
        ("default", "r"): ["Driver Compute Time", "Scheduler Delay", "Zeta", "alpha", "Émile", "Time Waiting Until Stage End"],
        ("default", "s"): ["Driver Compute Time", "Zeta", "alpha", "Émile", "Time Waiting Until Stage End"],
        ("exact", "r"): ["alpha", "Scheduler Delay", "Zeta"], ("exact", "s"): ["alpha", "Zeta"],
    }
