"""Log files that Spark itself wrote, plain, rolled and compressed, and broken ones."""

import os
import subprocess
import sys

import pytest
from eventlog import app_start

from wallclock.sources.event_log import list_history_folder, read_event_log_files

APPLICATIONS = """
import sys
from pyspark import SparkConf, SparkContext
for name, settings in {
    "plain": {"rolling.enabled": "false", "compress": "false"},
    "lz4": {"rolling.enabled": "false", "compress": "true", "compression.codec": "lz4"},
    "zstd": {"rolling.enabled": "false", "compress": "true", "compression.codec": "zstd"},
    "rolled": {"rolling.enabled": "true", "compress": "true", "compression.codec": "zstd"},
}.items():
    conf = SparkConf().setMaster("local[2]").setAppName("é " + name).set("spark.ui.enabled", "false")
    conf.set("spark.eventLog.enabled", "true").set("spark.eventLog.dir", "file:" + sys.argv[1])
    for key, value in settings.items():
        conf.set("spark.eventLog." + key, value)
    sc = SparkContext(conf=conf)
    sc.parallelize(range(200), 40).count()
    sc.stop()
"""


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    folder = tmp_path_factory.mktemp("history-a+b")
    subprocess.run([sys.executable, "-c", APPLICATIONS, str(folder)], check=True, timeout=300, capture_output=True)
    return folder


def test_every_application_is_listed(spark, history):
    (history / "app-empty").write_text("")
    (history / "app-open.inprogress").write_text(app_start(5, name="open") + '\n{"Event":"SparkListenerTas')
    found = {r.app_name: r for r in list_history_folder(spark, str(history)).collect()}
    assert found.keys() == {"é plain", "é lz4", "é zstd", "é rolled", "open"}
    for name in ("plain", "lz4", "zstd", "rolled"):
        row = found["é " + name]
        assert row.completed and row.start_ms <= row.end_ms and row.run_id.startswith("local-") and row.spark_version
        # 40 tasks start and end; all logs hold the same events.
        assert row.lines == found["é plain"].lines and row.lines > 80
    assert (found["open"].lines, found["open"].completed, found["open"].start_ms) == (2, False, 5)


def test_paths_are_those_of_the_files(spark, history):
    paths = {r.log_path for r in read_event_log_files(spark, str(history)).select("log_path").distinct().collect()}
    files = {str(p) for p in history.rglob("*") if p.is_file() and p.stat().st_size and not p.name.endswith(".crc")}
    assert paths == {p for p in files if "appstatus" not in p}


@pytest.mark.parametrize("kind", ["lz4", "zstd"])
def test_a_broken_file_is_named(spark, history, tmp_path, kind):
    whole = next(p for p in history.iterdir() if p.name.endswith("." + kind)).read_bytes()
    growing = tmp_path / "growing"
    growing.mkdir()
    (growing / f"app-1.{kind}.inprogress").write_bytes(whole[:-7])
    assert read_event_log_files(spark, str(growing)).count() >= 0
    for name, data in (("cut", whole[:-7]), ("junk", b"no log at all" * 9)):
        folder = tmp_path / name
        folder.mkdir()
        (folder / f"app-{name}.{kind}").write_bytes(data)
        with pytest.raises(Exception, match=f"can't read the event log .*app-{name}.{kind}"):
            read_event_log_files(spark, str(folder)).count()
    assert os.listdir(tmp_path)
