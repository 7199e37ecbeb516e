"""The streaming jobs end where the batch definitions do, in any arrival order."""

import os
import tempfile

import pytest

from helpers import spark_rows
from wallclock.plans.profile import Profile
from wallclock.sources.tables import read_table
from wallclock.streaming.progress import stream_run_progress
from wallclock.streaming.stage_breakdown import stream_stage_breakdown


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_stage_breakdown_stream_equals_batch(spark, folder):
    t = lambda n: read_table(spark, folder, n)
    out = _scratch()
    got = stream_stage_breakdown(
        spark, f"{folder}/event_lines.parquet", t("runs"), t("phase_rules"), t("accumulable_rules"),
        t("excluded_stages"), f"{out}/table", f"{out}/checkpoint",
    )
    want = Profile.from_folder(spark, folder).materialized().fold_overheads
    cols = ["run_id", "stage_id", "bucket", "ns"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_progress_stream_resumes_without_double_counting(spark, folder):
    out = _scratch()
    runs = read_table(spark, folder, "runs")
    args = (spark, f"{folder}/event_lines.parquet", runs, f"{out}/table", f"{out}/checkpoint")
    first = spark_rows(stream_run_progress(*args))
    again = spark_rows(stream_run_progress(*args))
    assert first == again and first
