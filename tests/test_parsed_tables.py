"""Parsed tables are written when they are read, and tasks are ranked no more often than needed."""

import os

from pyspark.sql import functions as F

from wallclock import Profile
from wallclock.functions.buckets import merge_same_named
from wallclock.operators.parse import decoded
from wallclock.plans import profile
from wallclock.sources import tables


def test_a_query_parses_only_what_it_reads(spark, sf_small, tmp_path):
    p = Profile.from_folder(spark, sf_small).materialized(str(tmp_path))
    assert p.executor_memory_need.count()
    assert set(os.listdir(p.kept_in)) == {"file_runs", "task_memory"}


def test_logs_are_parsed_in_small_splits(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SPLIT_BYTES", 1 << 12)
    seen, build = [], profile.catalog.file_runs
    monkeypatch.setattr(profile.catalog, "file_runs", lambda lines, runs: seen.append(lines.rdd.getNumPartitions()) or build(lines, runs))
    p = Profile.from_folder(spark, sf_small).materialized(str(tmp_path))
    assert p.file_runs.count()
    # Elsewhere the session's own size counts.
    assert seen[0] > Profile.from_folder(spark, sf_small).event_lines.rdd.getNumPartitions()


def test_both_metric_tables_come_from_one_walk_over_the_lines(spark, sf_small, tmp_path):
    assert Profile.from_folder(spark, sf_small).materialized(str(tmp_path)).time_metrics.count()
    catalogue = Profile.from_folder(spark, sf_small).materialized(str(tmp_path)).metric_catalog
    assert "MapInArrow" not in catalogue._jdf.queryExecution().optimizedPlan().toString() and catalogue.count()


def test_executor_lanes_rank_each_task_once(spark, sf_small):
    p = Profile.from_folder(spark, sf_small).materialized()
    ranked = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("row_number()")
    assert ranked(p.executor_timeline) == ranked(p.executor_summary) > 0


def test_lines_are_decoded_if_they_are_one_object(spark):
    # Lines made up for this test; some are broken on purpose.
    event = '{"Event":"E","Stage ID":3}'
    lines = {event: 3, event + event: None, event + ',"x":{}': None, event[:-1]: None, "": None, "null": None, '{"Event":"E","Stage ID":"x"}': None}
    rows = decoded(spark.createDataFrame([(x,) for x in lines], "line string")).select("line", "valid", "j.`Stage ID`", "j.Event").collect()
    assert {r[0]: r[2] for r in rows} == lines
    assert [r[0] for r in rows if r.valid] == [r[0] for r in rows if r.Event == "E"] == [event, '{"Event":"E","Stage ID":"x"}']


def test_buckets_without_a_name_twice_are_not_merged_one_by_one(spark):
    df = spark.createDataFrame([([("a", 1), ("b", 2)],), ([("a", 1), (None, 2), ("a", 3), (None, 4)],)], "p array<struct<bucket:string,ns:bigint>>")
    rows = df.select(merge_same_named(F.col("p")).alias("m")).collect()
    assert [[tuple(x) for x in r.m] for r in rows] == [[("a", 1), ("b", 2)], [("a", 4), (None, 6)]]
