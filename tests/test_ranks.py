"""Exact order statistics of groups against sorting them in Python."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wallclock.operators import ranks, stats


def values(rng, n, kind):
    draw = {
        "zero": lambda: 0, "different": lambda: rng.randrange(10**9, 10**10), "ties": lambda: rng.choice([-5, 7, 7, 8]),
        "signed": lambda: rng.randrange(-(10**12), 10**12), "heavy": lambda: int(rng.paretovariate(0.2)) % 2**60,
    }[kind]
    return [draw() for _ in range(n)]


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {(f"r{n}", 1, kind): values(rng, n, kind) for n in (1, 2, 3, 250, 601) for kind in ("zero", "different", "ties", "signed", "heavy")}


@pytest.fixture(scope="module")
def rows(spark, groups):
    table = [(*k, i * 7 % 1009, "e", i, v) for k, own in groups.items() for i, v in enumerate(own)]
    return spark.createDataFrame(table, "run_id string, stage_id long, bucket string, task_id long, executor_id string, finish_offset_ms long, ns long")


def at(ordered, p):
    x = p * (len(ordered) - 1)
    lo = int(x)
    return ordered[lo] + (ordered[min(lo + 1, len(ordered) - 1)] - ordered[lo]) * (x - lo)


def test_quantiles(rows, groups):
    bins = ranks.binned(rows, stats.KEYS, "ns")
    probs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.99}
    found = {tuple(r[:3]): r[3:] for r in ranks.quantiles(rows, stats.KEYS, "ns", bins, probs).collect()}
    assert found.keys() == groups.keys()
    for k, own in groups.items():
        assert found[k] == pytest.approx((len(own), *[at(sorted(own), p) for p in probs.values()]), rel=1e-12)


def test_tasks_by_rank(rows, groups):
    want = {}
    for k, own in groups.items():
        ordered = sorted((v, i * 7 % 1009) for i, v in enumerate(own))
        want[(*k, "min")], want[(*k, "median")] = ordered[0], ordered[len(own) // 2]
        want[(*k, "max")] = min(ordered, key=lambda t: (-t[0], t[1]))
    found = ranks.tasks_by_rank(rows, stats.KEYS, "ns", ["executor_id"]).collect()
    assert len(found) == len(want)
    assert {(r.run_id, r.stage_id, r.bucket, r.statistic): (r.ns, r.task_id) for r in found} == want


def test_boxplots_and_their_outliers(rows, groups):
    found = {tuple(r[:3]): r[3:] for r in stats.bucket_boxplot(rows).collect()}
    outliers = defaultdict(int)
    for r in stats.boxplot_outlier_tasks(rows).collect():
        outliers[(r.run_id, r.stage_id, r.bucket)] += 1
    for k, own in groups.items():
        own = sorted(v / 1e9 for v in own)
        q1, q2, q3 = (at(own, p) for p in (0.25, 0.5, 0.75))
        lo = min(q1, min(x for x in own if x >= q1 - 1.5 * (q3 - q1) - 1e-12))
        hi = max(q3, max(x for x in own if x <= q3 + 1.5 * (q3 - q1) + 1e-12))
        n = sum(x < lo - 1e-12 or x > hi + 1e-12 for x in own)
        assert found[k] == pytest.approx((len(own), q1, q2, q3, lo, hi, n), abs=1e-9)
        assert outliers[k] == n


def test_a_stage_of_different_values_is_ranked_in_parts(spark):
    rows = spark.range(50_000).select(F.lit("g").alias("g"), (F.col("id") * 7919 % 50_021 + 40_000).alias("v"))
    assert ranks.binned(rows, ["g"], "v").agg(F.max("c")).first()[0] < 2500
