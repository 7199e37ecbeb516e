"""Jobs that keep saved tables current: nothing is lost, doubled or left over.

All log lines are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

import eventlog as E
from wallclock.functions.events import is_valid_json_object
from wallclock.plans import jobs
from wallclock.plans.profile import Profile

RUNS = "run_id string, algo string, nodes int, path string"


def log(spark, *apps):
    rows = []
    for app in apps:
        lines = [E.app_start(0, app), E.executor_added(5, "1"), E.task_end(0, 1, "1", 1100, 1900, run=600),
                 E.stage_completed(0, "map at A.scala:1", 1000, 2000), E.app_end(5000), '{"Event":"cut']
        rows += [(f"/h/{app}", line) for line in lines]
    return spark.createDataFrame(rows, "log_path string, line string")


def catalogue(spark, *runs):
    return spark.createDataFrame([(r, algo, 2, f"/h/{r}") for r, algo in runs], RUNS)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_ingest_in_any_order_with_repeats_and_a_stop(spark, tmp_path, monkeypatch):
    runs = catalogue(spark, ("007", "a"), ("2024-01-01", "a"))
    a, b = log(spark, "007"), log(spark, "2024-01-01")
    whole = rows(jobs.ingest_event_logs(Profile(a.union(b), runs), str(tmp_path / "whole")))
    assert {r.run_id for r in jobs.ingest_event_logs(Profile(a.union(b), runs), str(tmp_path / "whole")).collect()} == {"007", "2024-01-01"}

    ingest = jobs.IncrementalIngest(spark, str(tmp_path / "steps"))
    for batch in (a, log(spark, "unknown"), b, a):
        ingest.process(batch, runs)
    assert rows(ingest.table_df()) == whole

    def stop(*_):
        raise KeyboardInterrupt

    ingest = jobs.IncrementalIngest(spark, str(tmp_path / "stopped"))
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(jobs, "_record_version", stop)
        ingest.process(a, runs)
    for batch in (b, a):
        ingest.process(batch, runs)
    assert rows(ingest.table_df()) == whole


@pytest.fixture
def uncoalesced(spark):
    """Small tables are spread over as many tasks as large ones."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


def test_ingest_writes_one_file_for_a_run(spark, tmp_path, uncoalesced):
    runs = catalogue(spark, ("1", "a"), ("2", "a"), ("3", "a"))
    jobs.ingest_event_logs(Profile(log(spark, "1", "2", "3"), runs), str(tmp_path / "whole"))
    files = [p.parent.name for p in (tmp_path / "whole" / "events").rglob("*.parquet")]
    assert sorted(files) == ["run_id=1", "run_id=2", "run_id=3"]
    bad = spark.read.parquet(str(tmp_path / "whole" / "quarantine")).collect()
    assert sorted((r.run_id, r.log_path, r.line) for r in bad) == [(r, f"/h/{r}", '{"Event":"cut') for r in "123"]


def test_each_batch_writes_one_file_for_a_run(spark, tmp_path, uncoalesced):
    runs = catalogue(spark, ("1", "a"), ("2", "a"), ("3", "a"))
    jobs.IncrementalIngest(spark, str(tmp_path)).process(log(spark, "1", "2", "3"), runs)
    files = [p.parent.name for p in (tmp_path / "events").rglob("*.parquet")]
    assert sorted(files) == ["run_id=1", "run_id=2", "run_id=3"]


def test_ingest_reads_only_the_runs_of_a_batch(spark, tmp_path):
    """A rolled log's next segment is compared with its own run alone, by stored fingerprints."""
    runs = catalogue(spark, ("1", "a"), ("2", "a"), ("3", "a"))
    first = log(spark, "1", "2").withColumn("log_path", F.concat("log_path", F.lit("/events_1")))
    later = log(spark, "1", "3").withColumn("log_path", F.concat("log_path", F.lit("/events_2")))
    more = spark.createDataFrame([("/h/1/events_2", E.app_end(6000))], "log_path string, line string")
    ingest = jobs.IncrementalIngest(spark, str(tmp_path))
    ingest.process(first, runs)
    had = ingest.lines_had(spark.createDataFrame([("/h/1/events_2", "1"), ("/h/3/events_2", "3")], jobs.FILES_SCHEMA))
    assert {r.run_id for r in had.collect()} == {"1"}
    scan = next(x for x in had._jdf.queryExecution().toString().splitlines() if "FileScan" in x and "fp1" in x)
    assert "dynamicpruning" in scan and "line:" not in scan
    ingest.process(later.union(more), runs)
    whole = jobs.ingest_event_logs(Profile(first.union(later).union(more), runs), str(tmp_path / "whole"))
    assert rows(ingest.table_df()) == rows(whole)


def test_refresh_equals_a_fresh_profile(spark, tmp_path):
    lines, out = log(spark, "1", "2", "3"), str(tmp_path / "saved")
    jobs.profile_runs(Profile(lines, catalogue(spark, ("1", "a"), ("2", "b"), ("3", "c"))), out)
    states = [
        [("1", "a"), ("2", "b")],  # the only run of c is gone
        [("1", "b"), ("3", "c")],  # one changes its workload, one goes, one comes back
        [("1", "b"), ("3", "c")],
        [],
    ]
    for i, state in enumerate(states):
        p = Profile(lines, catalogue(spark, *state))
        assert rows(jobs.refresh_profiles_upsert(p, out)) == rows(p.profile_rows.select(*jobs.PROFILE_COLUMNS)), state
    assert jobs.last_version(spark, out) == 4  # the unchanged state wrote nothing


def test_refresh_computes_changed_runs_only(spark, tmp_path):
    lines, out = log(spark, "1", "2"), str(tmp_path)
    jobs.profile_runs(Profile(lines, catalogue(spark, ("1", "a"), ("2", "a"))), out)
    jobs.refresh_profiles_upsert(Profile(lines, catalogue(spark, ("1", "a"), ("2", "b"))), out)
    assert {r.run_id for r in spark.read.parquet(f"{out}/breakdown/version=2").select(F.col("run_id").cast("string")).collect()} == {"2"}


def test_only_whole_json_objects_are_valid(spark):
    good = ['{"a": 1}', ' {"a": {"b": [1, "}"]}} ', "{}", '{"end": 3, "line": null}']
    bad = ['{"a": 1}{"b": 2}', '{"a": 1} x', "{'a': 1}", '{"a": NaN}', '{"a": 1', "", "[1]", "3", "null", '{"a": 1}}', '{"a": 1},{"b": 2}', '{"a": 1},"b": {}', '{"a": 1},"b": 2', None]
    df = spark.createDataFrame([(x,) for x in good + bad], "line string")
    found = df.select("line", is_valid_json_object(F.col("line")).alias("valid")).collect()
    assert [r.line for r in found if r.valid] == good
