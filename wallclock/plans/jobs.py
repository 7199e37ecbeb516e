"""Batch jobs that write profiler tables.

Outputs go under a folder the caller names (by default below the session's
``spark.checkpoint.dir``, the shared folder of the cluster).  Full jobs
overwrite their tables, so a rerun replaces rather than duplicates.  Saved
profiles and the incrementally ingested events grow by numbered versions
instead: a version's rows are written first and count only once its number is
recorded, so a stop at any point loses and duplicates nothing.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallclock.operators import checks
from wallclock.plans.profile import Profile
from wallclock.sources.catalog import file_runs
from wallclock.sources.shared import shared_folder

PROFILE_SCHEMA = "run_id string, algo string, nodes int, statistic string, bucket string, ns bigint, seconds double, share double"
INGEST_SCHEMA = "run_id string, line string, event string, stage_id bigint, task_id bigint, corrupt boolean"
FILES_SCHEMA = "log_path string, run_id string"
# Fingerprints are stored with the lines, so that later batches needn't read the lines again.
EVENTS_SCHEMA = INGEST_SCHEMA + ", fp1 bigint, fp2 bigint"
PROFILE_COLUMNS = ["run_id", "algo", "nodes", "statistic", "bucket", "ns", "seconds", "share"]
INGEST_COLUMNS = ["run_id", "line", "event", "stage_id", "task_id", "corrupt"]


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` over the tables at ``source``."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(shared_folder(spark), "wallclock", job, key)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def by_run(rows: DataFrame) -> DataFrame:
    """Rows with each run in few tasks, so that writing them by run makes few files.

    Otherwise every task would write a file for every run.  Only a run that is
    too large for one task is split over several.
    """
    return rows.hint("rebalance", "run_id")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written table.

    The schema is given, not inferred: folder names such as ``run_id=007`` would
    come back as numbers, and a table without rows has no file to infer from.
    """
    return spark.read.schema(schema).parquet(path)


def last_version(spark: SparkSession, out: str) -> int:
    """The newest recorded version of the tables in ``out``; 0 when there is none."""
    path = os.path.join(out, "versions")
    if not exists(spark, path):
        return 0
    return _read(spark, path, "version bigint").agg(F.max("version")).first()[0] or 0


def _record_version(spark: SparkSession, out: str, version: int) -> None:
    """Make a version count.  One row in one file, so it is recorded wholly or not at all."""
    _write(spark.range(version, version + 1, 1, 1).toDF("version"), os.path.join(out, "versions"), mode="append")


def quarantine_corrupt_lines(p: Profile, out: str) -> DataFrame:
    """Write lines that are not valid JSON apart from the parsed events."""
    df = p.corrupt_lines
    _write(df, os.path.join(out, "corrupt_lines"))
    return _read(p.spark, os.path.join(out, "corrupt_lines"), df.schema)


def ingest_event_logs(p: Profile, out: str) -> DataFrame:
    """Decode all lines of all registered runs in one job.

    Writes ``events`` partitioned by run_id and the quarantined corrupt lines
    beside it.
    """
    _write(by_run(p.parsed_lines.select(*INGEST_COLUMNS)), os.path.join(out, "events"), ["run_id"])
    bad = p.corrupt_lines.select("log_path", "line").join(p.file_runs, "log_path").select("run_id", "log_path", "line")
    _write(bad.distinct(), os.path.join(out, "quarantine"))
    return _read(p.spark, os.path.join(out, "events"), INGEST_SCHEMA)


def profile_runs(p: Profile, out: str, materialize: bool = True) -> DataFrame:
    """Profile every registered run and write the breakdown with its findings.

    The parsed task, stage and application events are written once and every
    table below is computed from them.  The breakdown becomes a new version of
    the saved profiles, which :func:`refresh_profiles_upsert` keeps up to date.
    """
    if materialize and not p.kept_in:
        p = p.with_parsed_tables(os.path.join(out, "parsed"))
    version = last_version(p.spark, out) + 1
    _write(p.corrupt_lines, os.path.join(out, "quarantine"))
    _write(run_digests(p).withColumn("since", F.lit(version).cast("long")), _part(out, "digests", version))
    _write(p.profile_rows, _part(out, "breakdown", version), ["algo"])
    _record_version(p.spark, out, version)
    breakdown = saved_profiles(p.spark, out)
    _write(p.validate_tasks, os.path.join(out, "validate_tasks"))
    # Checked against the written breakdown rather than computing it again.
    _write(checks.reconcile_run(breakdown, p.run_time), os.path.join(out, "reconcile_run"))
    return breakdown


def write_log_quality_report(p: Profile, out: str) -> DataFrame:
    _write(p.corrupt_lines, os.path.join(out, "quarantine"))
    df = p.log_quality_report
    _write(df, os.path.join(out, "findings"))
    return _read(p.spark, os.path.join(out, "findings"), df.schema)


def write_scaling_report(p: Profile, out: str) -> DataFrame:
    df = p.scaling_report
    _write(df, os.path.join(out, "scaling"), ["algo"])
    return _read(p.spark, os.path.join(out, "scaling"), df.schema)


def write_baseline_comparison(p: Profile, out: str, system: str = "mpi") -> DataFrame:
    df = p.baseline_comparison_report(system)
    _write(df, os.path.join(out, "comparison"))
    return _read(p.spark, os.path.join(out, "comparison"), df.schema)


def write_run_summary(p: Profile, out: str) -> DataFrame:
    df = p.run_summary
    _write(df, os.path.join(out, "run_summary"))
    return _read(p.spark, os.path.join(out, "run_summary"), df.schema)


def write_complete_run_catalog(p: Profile, out: str) -> DataFrame:
    """Write the completed catalogue; its rows can be used as the runs of another profile."""
    df = p.complete_run_catalog
    _write(df, os.path.join(out, "complete_run_catalog"))
    return _read(p.spark, os.path.join(out, "complete_run_catalog"), df.schema)


# Saved profiles --------------------------------------------------------------
#
# breakdown/version=N holds the rows that version N computed, by algo, and
# digests/version=N every run registered then, with the digest of its inputs and
# the version since which its rows are unchanged.

DIGEST_SCHEMA = "run_id string, digest bigint, since bigint"


def _part(out: str, table: str, version: int) -> str:
    return os.path.join(out, table, f"version={version}")


def saved_profiles(spark: SparkSession, out: str) -> DataFrame:
    """The current rows of the profiles saved in ``out``."""
    runs = _read(spark, _part(out, "digests", last_version(spark, out)), DIGEST_SCHEMA)
    rows = _read(spark, os.path.join(out, "breakdown"), PROFILE_SCHEMA + ", version bigint")
    current = (rows["run_id"] == runs["run_id"]) & (rows["version"] == runs["since"])
    return rows.join(runs, current, "left_semi").select(*PROFILE_COLUMNS)


def run_digests(p: Profile) -> DataFrame:
    """Per registered run, an order-free digest of all that its profile is computed from.

    That is its distinct task, stage and application events, its catalogue row and its rules.
    """
    def summed(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.sum(F.col("h") % F.lit(1_000_000_007)).alias(name), F.count("*").alias(name + "_n"))

    events = None
    for df in (p.task_events, p.stage_events, p.app_events):
        part = df.select("run_id", F.xxhash64("fp1", "fp2").alias("h"))
        events = part if events is None else events.unionByName(part)
    out = p.runs.select("run_id", "algo", F.xxhash64("run_id", "algo", "nodes", "path").alias("row"))
    out = out.join(summed(events, "run_id", "events"), "run_id", "left")
    for name, df in (("phases", p.phase_rules), ("excluded", p.excluded_stages), ("accumulators", p.accumulable_rules), ("labels", p.driver_labels)):
        # A null leaves a hash as it is, so each column's nullness is hashed too.
        cols = [c for k in df.columns if k != "algo" for c in (F.col(k), F.col(k).isNull())]
        out = out.join(summed(df.distinct().select("algo", F.xxhash64(*cols).alias("h")), "algo", name), "algo", "left")
    parts = [c for k in out.columns if k not in ("run_id", "algo") for c in (F.col(k), F.col(k).isNull())]
    return out.select("run_id", F.xxhash64(*parts).alias("digest"))


def refresh_profiles_upsert(p: Profile, out: str) -> DataFrame:
    """Bring the profiles that :func:`profile_runs` saved in ``out`` up to date.

    Only runs that are new, or whose events, catalogue row or rules changed, are
    computed; other runs keep their rows, and runs no longer registered have none.
    """
    spark = p.spark
    last = last_version(spark, out)
    if not last:
        return profile_runs(p, out, materialize=False)
    version = last + 1
    old = _read(spark, _part(out, "digests", last), DIGEST_SCHEMA)
    now = run_digests(p).join(old.withColumnRenamed("digest", "before"), "run_id", "left")
    since = F.when(F.col("digest") == F.col("before"), F.col("since")).otherwise(F.lit(version).cast("long"))
    _write(now.select("run_id", "digest", since.alias("since")), _part(out, "digests", version))
    now = _read(spark, _part(out, "digests", version), DIGEST_SCHEMA)
    changed = now.filter(F.col("since") == version).select("run_id")
    if changed.isEmpty() and old.join(now, "run_id", "left_anti").isEmpty():
        return saved_profiles(spark, out)
    _write(p.restricted(changed).profile_rows, _part(out, "breakdown", version), ["algo"])
    _record_version(spark, out, version)
    return saved_profiles(spark, out)


# Incremental ingest --------------------------------------------------------

class IncrementalIngest:
    """Keep a parsed event table current as log files arrive in batches.

    Each batch adds one version below ``out``: its files, and those of their lines
    that their run doesn't have yet.  Rows written before are never touched, so the
    work of a batch grows with the batch.  A batch that was stopped is fed again;
    until then its files don't count as processed.  One batch runs at a time.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def _rows(self, table: str, schema: str) -> DataFrame:
        """Rows of all recorded versions."""
        last = last_version(self.spark, self.out)
        if not last:
            return self.spark.createDataFrame([], schema)
        rows = _read(self.spark, os.path.join(self.out, table), schema + ", version bigint")
        return rows.filter(F.col("version") <= last).drop("version")

    def lines_had(self, files: DataFrame) -> DataFrame:
        """run_id and fingerprint of the lines held of the runs that ``files`` belong to.

        Events are stored by run, and only the folders of runs that had files before are read.
        """
        known = self._rows("files", FILES_SCHEMA).join(files, "run_id", "left_semi").select("run_id").distinct()
        return self._rows("events", EVENTS_SCHEMA).select("run_id", "fp1", "fp2").join(known, "run_id", "left_semi")

    def process(self, batch_lines: DataFrame, runs: DataFrame) -> None:
        """Add the files of ``batch_lines`` that belong to registered runs and are new.

        Files of other runs aren't recorded, so they can be fed again once their run is registered.
        """
        version = last_version(self.spark, self.out) + 1
        owned = file_runs(batch_lines, runs).select("log_path", "run_id").distinct()
        files = _part(self.out, "files", version)
        _write(owned.join(self._rows("files", FILES_SCHEMA), "log_path", "left_anti"), files)
        new = _read(self.spark, files, FILES_SCHEMA)
        if new.isEmpty():
            return
        fresh = Profile(batch_lines.join(new, "log_path", "left_semi"), runs).parsed_lines
        fresh = fresh.join(self.lines_had(new), ["run_id", "fp1", "fp2"], "left_anti").select(*INGEST_COLUMNS, "fp1", "fp2")
        _write(by_run(fresh), _part(self.out, "events", version), ["run_id"])
        written = _read(self.spark, _part(self.out, "events", version), INGEST_SCHEMA)
        _write(written.filter("corrupt").select("run_id", "line"), _part(self.out, "quarantine", version))
        _record_version(self.spark, self.out, version)

    def table_df(self) -> DataFrame:
        return self._rows("events", INGEST_SCHEMA)
