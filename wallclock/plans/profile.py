"""A profile: raw log lines, the run catalogue and the configuration, wired.

Each property builds (once per object) a lazy DataFrame for one derived table.
Nothing is collected; the parsed tables all grow from one scan of the lines of
registered runs, and every operator keys on ``run_id``, so any number of runs
is profiled by one plan rather than one job per run.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wallclock.functions import buckets as B
from wallclock.functions import events as ev
from wallclock.functions.paths import log_location
from wallclock.operators import checks, compare, driver, jobs_and_stages, parse, phases, resources, settings, stats, summaries, tasks, timeline
from wallclock.sources import catalog
from wallclock.sources.shared import shared_folder
from wallclock.sources.tables import read_table, read_tables, small_splits


def parsed(build) -> cached_property:
    """A table parsed from the lines: written once by a profile that keeps its tables.

    It is written when it is first asked for, so no query pays for tables that it doesn't read.
    """
    name = build.__name__

    def table(self: "Profile") -> DataFrame:
        if self.whole is not None and name in self.MEMBER_TABLES and (self.whole.kept_in or name in self.whole.__dict__):
            return getattr(self.whole, name).join(self.run_ids, "run_id", "left_semi")
        if self.kept_in is None:
            return build(self)
        from wallclock.plans.jobs import exists

        path = os.path.join(self.kept_in, name)
        if not (self.reuse and exists(self.spark, os.path.join(path, "_SUCCESS"))):
            with small_splits(self.spark):
                build(self).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    table.__doc__ = build.__doc__
    return cached_property(table)


class Profile:
    """All profiler tables of a set of runs, as lazy DataFrames."""

    def __init__(
        self,
        event_lines: DataFrame,
        runs: DataFrame,
        phase_rules: DataFrame | None = None,
        excluded_stages: DataFrame | None = None,
        accumulable_rules: DataFrame | None = None,
        driver_labels: DataFrame | None = None,
        bucket_order: DataFrame | None = None,
        baseline_timings: DataFrame | None = None,
        seed: int = 42,
    ):
        spark = event_lines.sparkSession
        self.spark = spark
        self.event_lines = event_lines.select("log_path", "line")
        self.runs = runs.select("run_id", "algo", "nodes", "path")
        self.phase_rules = phase_rules if phase_rules is not None else _empty(spark, "algo string, call_site string, stage_id bigint, phase string")
        self.excluded_stages = excluded_stages if excluded_stages is not None else _empty(spark, "algo string, stage_id bigint")
        self.accumulable_rules = accumulable_rules if accumulable_rules is not None else _empty(spark, "algo string, accum_name string, bucket string, carve_out boolean")
        self.driver_labels = driver_labels if driver_labels is not None else _empty(spark, "algo string, label string, gap_index int")
        self.bucket_order = bucket_order if bucket_order is not None else _empty(spark, "section string, position int, bucket string")
        self.baseline_timings = baseline_timings if baseline_timings is not None else _empty(
            spark, "system string, algo string, nodes int, timings array<struct<bucket:string,seconds:double>>"
        )
        self.seed = seed
        #: Where parsed tables are kept, if they are, and whether those found there are read.
        self.kept_in, self.reuse = None, False
        #: The profile that this one is a part of, and the runs of that part.
        self.whole, self.run_ids = None, None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, logs: str = "event_lines", catalogue: str = "runs", **kw) -> "Profile":
        """Profile built from ``<folder>/<table>.parquet`` files.

        ``logs`` and ``catalogue`` name the tables of log lines and of runs.
        """
        t = read_tables(spark, folder)
        t["event_lines"], t["runs"] = read_table(spark, folder, logs), read_table(spark, folder, catalogue)
        return cls(**t, **kw)

    # Parsed tables that can be limited to some runs.
    MEMBER_TABLES = ("file_runs", "line_stats", "task_events", "stage_events", "app_events", "task_memory")

    def with_parsed_tables(self, folder: str, reuse: bool = False) -> "Profile":
        """A profile that writes each parsed table to ``folder`` once, when it is first read.

        Cuts the lineage back to the raw lines: every table of the returned
        profile is computed from narrow Parquet tables instead of decoding the
        JSON again for each branch of a plan.  With ``reuse``, tables already
        complete in ``folder`` are read instead of written again.
        """
        p = Profile(
            self.event_lines, self.runs, self.phase_rules, self.excluded_stages, self.accumulable_rules,
            self.driver_labels, self.bucket_order, self.baseline_timings, self.seed,
        )
        p.kept_in, p.reuse = folder, reuse
        return p

    def input_digest(self) -> str | None:
        """Digest of the files behind the lines and the catalogue, if file-backed."""
        import hashlib
        from urllib.parse import unquote

        files = []
        try:
            files = sorted(set(self.event_lines.inputFiles()) | set(self.runs.inputFiles()))
        except Exception:
            return None
        if not files:
            return None
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        h = hashlib.sha1()
        h.update(f"{self.event_lines.semanticHash()}|{self.runs.semanticHash()}\n".encode())
        folders: dict[str, set[str]] = {}
        for f in map(unquote, files):
            folders.setdefault(os.path.dirname(f), set()).add(os.path.basename(f))
        for folder, names in sorted(folders.items()):  # one listing each, however many files it holds
            path = jvm.org.apache.hadoop.fs.Path(folder)
            found = {st.getPath().getName(): st for st in path.getFileSystem(conf).listStatus(path)}
            for name in sorted(names):
                st = found[name]
                h.update(f"{folder}/{name}|{st.getLen()}|{st.getModificationTime()}\n".encode())
        return h.hexdigest()[:16]

    def materialized(self, root: str | None = None) -> "Profile":
        """This profile over parsed tables kept in the shared folder.

        The parsed tables are keyed by a digest of the input files, so every
        query over the same inputs decodes the logs once.  Without file-backed
        inputs the profile stays a single lazy plan over the raw lines.
        """
        root = root or shared_folder(self.spark)
        key = self.input_digest() if root else None
        if not key:
            return self
        return self.with_parsed_tables(os.path.join(root, "wallclock", "parsed", key), reuse=True)

    def restricted(self, run_ids: DataFrame) -> "Profile":
        """The same profile limited to the runs listed in ``run_ids``.

        Parsed tables already held are filtered rather than parsed again.
        """
        p = Profile(
            self.event_lines, self.runs.join(run_ids, "run_id", "left_semi"), self.phase_rules,
            self.excluded_stages, self.accumulable_rules, self.driver_labels, self.bucket_order,
            self.baseline_timings, self.seed,
        )
        p.whole, p.run_ids = self, run_ids
        return p

    # Lines and membership -------------------------------------------------

    @parsed
    def file_runs(self) -> DataFrame:
        return catalog.file_runs(self.event_lines, self.runs)

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of registered runs: ``run_id, log_path, line``.

        Decoding JSON is the costly step.  When the scan yields fewer splits
        than the cluster has cores (a few large row groups), the lines are
        hash-spread first so decoding runs on every core; a large input
        already scans in many splits and keeps its map-side decode.
        """
        return spread_if_narrow(self.event_lines, catalog.run_lines(self.event_lines, self.runs, owned=self.file_runs))

    @cached_property
    def routed_lines(self) -> DataFrame:
        """Lines that may be one of the five routed events, spread if needed.

        The task, stage and application branches read this one subtree, so
        the scan and its exchange are planned once and reused.
        """
        lines = catalog.run_lines(self.event_lines, self.runs, owned=self.file_runs).filter(
            ev.mentions_any(F.col("line"), ev.ROUTED_EVENTS)
        )
        return spread_if_narrow(self.event_lines, lines)

    @cached_property
    def runs_with_lines(self) -> DataFrame:
        return self.file_runs.select("run_id").distinct()

    # Parsed events --------------------------------------------------------

    @parsed
    def task_events(self) -> DataFrame:
        return parse.task_end_events(self.routed_lines)

    @parsed
    def stage_events(self) -> DataFrame:
        return parse.stage_completed_events(self.routed_lines)

    @parsed
    def app_events(self) -> DataFrame:
        return parse.app_events(self.routed_lines)

    def lines_of(self, *kinds: str) -> DataFrame:
        """Lines of registered runs that may be one of these events, spread if needed."""
        lines = catalog.run_lines(self.event_lines, self.runs, owned=self.file_runs)
        return spread_if_narrow(self.event_lines, lines.filter(ev.mentions_any(F.col("line"), kinds)))

    # Events that few tables need; they are decoded when one of those is asked for.

    @cached_property
    def executor_events(self) -> DataFrame:
        return parse.executor_events(self.lines_of(ev.EXECUTOR_ADDED, ev.EXECUTOR_REMOVED))

    @cached_property
    def job_events(self) -> DataFrame:
        return parse.job_events(self.lines_of(ev.JOB_START, ev.JOB_END))

    @cached_property
    def stage_parents(self) -> DataFrame:
        return parse.stage_parents(self.lines_of(ev.STAGE_COMPLETED))

    @cached_property
    def task_hosts_and_shuffles(self) -> DataFrame:
        return parse.task_hosts_and_shuffles(self.lines_of(ev.TASK_END))

    @cached_property
    def environments(self) -> DataFrame:
        return parse.environments(self.lines_of(ev.ENVIRONMENT_UPDATE))

    @parsed
    def task_memory(self) -> DataFrame:
        return parse.task_memory(self.lines_of(ev.TASK_END))

    # Stages and tasks -----------------------------------------------------

    @cached_property
    def stage_table(self) -> DataFrame:
        return tasks.stage_table(self.stage_events)

    @cached_property
    def stage_durations(self) -> DataFrame:
        return tasks.stage_durations(self.stage_table)

    @cached_property
    def task_table_full(self) -> DataFrame:
        """Task table with the user accumulables kept for bucket rules."""
        return tasks.task_table(self.task_events, self.stage_table)

    @cached_property
    def task_table(self) -> DataFrame:
        return self.task_table_full.select(*tasks.TASK_COLUMNS)

    @cached_property
    def task_stage_offsets(self) -> DataFrame:
        return tasks.task_stage_offsets(self.task_table, self.stage_table)

    @cached_property
    def assign_phase(self) -> DataFrame:
        return phases.assign_phase(self.stage_table, self.runs, self.phase_rules)

    @cached_property
    def stage_info(self) -> DataFrame:
        return tasks.stage_info(self.stage_table, self.assign_phase, self.runs, self.excluded_stages, self.accumulable_rules)

    @cached_property
    def task_wide(self) -> DataFrame:
        """One row per kept task, every bucket a column, exclusions flagged."""
        return tasks.task_wide(self.task_table_full, self.stage_info)

    @cached_property
    def included_wide(self) -> DataFrame:
        return tasks.included(self.task_wide)

    @cached_property
    def task_buckets(self) -> DataFrame:
        return tasks.task_buckets_long(self.task_wide)

    @cached_property
    def included_buckets(self) -> DataFrame:
        """task_buckets minus the stages the workload excludes."""
        return tasks.task_buckets_long(self.included_wide)

    # Driver ---------------------------------------------------------------

    @cached_property
    def app_bounds(self) -> DataFrame:
        return driver.app_bounds(self.app_events, self.runs_with_lines)

    @cached_property
    def executor_count(self) -> DataFrame:
        return driver.executor_count(self.app_events, self.runs_with_lines)

    @cached_property
    def driver_gaps(self) -> DataFrame:
        return driver.driver_gaps(self.stage_table, self.app_bounds)

    @cached_property
    def driver_time(self) -> DataFrame:
        return driver.driver_time(self.driver_gaps)

    @cached_property
    def run_time(self) -> DataFrame:
        return driver.run_time(self.app_bounds, self.stage_durations, self.driver_gaps, self.runs, self.excluded_stages)

    @cached_property
    def label_driver_time(self) -> DataFrame:
        return driver.label_driver_time(self.driver_gaps, self.runs, self.driver_labels)

    # Summaries ------------------------------------------------------------

    @cached_property
    def mean_task(self) -> DataFrame:
        return summaries.mean_task(self.included_wide)

    def chosen_task(self, statistic: str) -> DataFrame:
        """Per stage, the bucket rows of the one task that 'min', 'max', 'median' or 'random' chooses."""
        return summaries.chosen_tasks(self.included_wide, [statistic], seed=self.seed).drop("statistic")

    def stage_rows(self, statistic: str) -> DataFrame:
        """Per-stage representative bucket rows for a statistic."""
        if statistic == "mean":
            return self.mean_task
        return self.chosen_task(statistic)

    @cached_property
    def fold_overheads(self) -> DataFrame:
        return summaries.fold_overheads(self.mean_task)

    def breakdown(self, statistic: str = "mean", fold: bool = True) -> DataFrame:
        return summaries.run_breakdown(self.stage_rows(statistic), self.label_driver_time, fold)

    @cached_property
    def runtime_breakdown(self) -> DataFrame:
        return self.breakdown("mean")

    @cached_property
    def runtime_breakdown_unfolded(self) -> DataFrame:
        return self.breakdown("mean", fold=False)

    @cached_property
    def runtime_breakdown_statistics(self) -> DataFrame:
        chosen = summaries.chosen_tasks(self.included_wide, seed=self.seed)
        return summaries.run_breakdown_statistics(self.mean_task, chosen, self.label_driver_time)

    @cached_property
    def executor_summary(self) -> DataFrame:
        return summaries.executor_summary(self.included_wide, self.seed)

    @cached_property
    def representative_tasks_by_key(self) -> DataFrame:
        return summaries.representative_tasks_by_key(self.included_buckets)

    # Catalogue, parsing and quality ---------------------------------------

    @parsed
    def line_stats(self) -> DataFrame:
        """Per registered run with lines: rows, files and distinct lines."""
        return catalog.run_line_stats(self.event_lines, self.runs, owned=self.file_runs)

    @cached_property
    def scan_run_catalog(self) -> DataFrame:
        return catalog.scan_run_catalog(self.event_lines, self.runs, self.line_stats)

    @cached_property
    def orphan_logs(self) -> DataFrame:
        return catalog.orphan_logs(self.event_lines, self.runs)

    @cached_property
    def complete_run_catalog(self) -> DataFrame:
        """The catalogue with every log in it, and workloads and cluster sizes found in the logs.

        Only logs whose workload or size isn't known are decoded. They are told apart by
        path, since two of them may carry the same application id.
        """
        place = log_location(F.col("log_path"))
        new = self.orphan_logs.select("run_id", F.lit(None).cast("string").alias("algo"), F.lit(None).cast("int").alias("nodes"), place.alias("path")).distinct()
        every = self.runs.withColumn("registered", F.lit(True)).unionByName(new.withColumn("registered", F.lit(False)))
        unknown = every.filter("algo is null or nodes is null").select("path").distinct()
        logs = Profile(self.event_lines, unknown.select(F.col("path").alias("run_id"), F.lit(None).cast("string").alias("algo"), F.lit(None).cast("int").alias("nodes"), "path"))
        hosts = logs.executor_events.filter(F.col("event") == ev.EXECUTOR_ADDED).groupBy("run_id").agg(F.count_distinct("host").cast("int").alias("hosts"))
        found = phases.likeliest_workload(logs.stage_table, self.phase_rules)
        out = every.join(hosts.withColumnRenamed("run_id", "path"), "path", "left").join(found.toDF("path", "likeliest"), "path", "left")
        return out.select("run_id", "path", F.coalesce("algo", "likeliest").alias("algo"), F.coalesce("nodes", F.nullif("hosts", F.lit(0))).alias("nodes"), "registered")

    @cached_property
    def parse_events(self) -> DataFrame:
        return parse.parse_events(self.routed_lines)

    @parsed
    def corrupt_lines(self) -> DataFrame:
        return parse.corrupt_lines(spread_if_narrow(self.event_lines, self.event_lines), self.file_runs)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        return parse.parsed_lines(self.lines)

    @cached_property
    def drop_failed_tasks(self) -> DataFrame:
        return tasks.drop_failed_tasks(self.task_events)

    @cached_property
    def scheduler_delay(self) -> DataFrame:
        return tasks.scheduler_delay(self.task_table)

    @cached_property
    def accumulable_buckets(self) -> DataFrame:
        return tasks.accumulable_buckets(self.task_wide)

    @cached_property
    def compute_time(self) -> DataFrame:
        return tasks.compute_time(self.task_wide)

    @cached_property
    def stage_task_counts(self) -> DataFrame:
        return tasks.stage_task_counts(self.included_wide)

    @cached_property
    def stage_names(self) -> DataFrame:
        return phases.stage_names(self.stage_table, self.runs)

    @cached_property
    def unmapped_call_sites(self) -> DataFrame:
        return phases.unmapped_call_sites(self.assign_phase, self.stage_durations, self.runs)

    @parsed
    def task_times(self) -> DataFrame:
        return checks.task_times(self.routed_lines)

    @cached_property
    def time_metrics(self) -> DataFrame:
        return checks.kept_times(self.task_times, self.task_table)

    @cached_property
    def metric_catalog(self) -> DataFrame:
        return checks.metric_catalog(self.time_metrics)

    @cached_property
    def validate_tasks(self) -> DataFrame:
        return checks.validate_tasks(self.task_events, self.stage_table, self.task_wide, self.assign_phase)

    @cached_property
    def reconcile_run(self) -> DataFrame:
        return checks.reconcile_run(self.runtime_breakdown_statistics, self.run_time)

    @cached_property
    def stage_retries(self) -> DataFrame:
        return checks.stage_retries(self.stage_events, self.task_events)

    @cached_property
    def failed_task_summary(self) -> DataFrame:
        return checks.failed_task_summary(self.task_events)

    @cached_property
    def straggler_stages(self) -> DataFrame:
        return checks.straggler_stages(self.task_wide)

    @cached_property
    def executor_load(self) -> DataFrame:
        return checks.executor_load(self.task_table, self.task_events)

    @cached_property
    def log_quality_report(self) -> DataFrame:
        return checks.log_quality_report(
            self.line_stats, self.file_runs, self.corrupt_lines, self.task_events, self.validate_tasks,
            self.stage_table, self.assign_phase, self.app_bounds, self.driver_gaps,
        )

    @cached_property
    def host_health(self) -> DataFrame:
        return checks.host_health(self.task_hosts_and_shuffles, self.stage_table)

    @cached_property
    def shuffle_bytes_by_stage(self) -> DataFrame:
        return checks.shuffle_bytes_by_stage(self.task_hosts_and_shuffles, self.stage_table)

    # Executors, jobs and the stages between ---------------------------------

    @cached_property
    def executor_lives(self) -> DataFrame:
        return resources.executor_lives(self.executor_events, self.app_bounds)

    @cached_property
    def executor_idle_time(self) -> DataFrame:
        return resources.executor_idle_time(self.executor_lives, self.task_events)

    @cached_property
    def core_utilization(self) -> DataFrame:
        return resources.core_utilization(self.executor_lives, self.task_events, self.app_bounds)

    @cached_property
    def core_time_ledger(self) -> DataFrame:
        return resources.core_time_ledger(self.executor_lives, self.task_events, self.task_table)

    @cached_property
    def gc_share(self) -> DataFrame:
        return resources.gc_share(self.task_table)

    @cached_property
    def executor_memory_need(self) -> DataFrame:
        return resources.executor_memory_need(self.task_memory, self.environments)

    @cached_property
    def wall_clock_by_phase(self) -> DataFrame:
        return resources.wall_clock_by_phase(self.task_events, self.assign_phase, self.app_bounds)

    @cached_property
    def settings_comparison(self) -> DataFrame:
        return settings.settings_comparison(self.environments, self.runs, self.app_bounds)

    @cached_property
    def unfinished_runs(self) -> DataFrame:
        return checks.unfinished_runs(self.lines, self.app_events)

    @cached_property
    def stage_critical_path(self) -> DataFrame:
        return jobs_and_stages.stage_critical_path(self.stage_table, self.stage_parents, self.job_events, self.app_bounds)

    @cached_property
    def job_breakdown(self) -> DataFrame:
        return jobs_and_stages.job_breakdown(self.mean_task, self.stage_durations, self.job_events)

    # Statistics -----------------------------------------------------------

    @cached_property
    def bucket_stats(self) -> DataFrame:
        return stats.bucket_stats(self.included_buckets)

    @cached_property
    def bucket_stats_approx(self) -> DataFrame:
        return stats.bucket_stats_approx(self.included_buckets)

    @cached_property
    def bucket_breakdown(self) -> DataFrame:
        return stats.bucket_breakdown(self.bucket_stats, self.label_driver_time)

    @cached_property
    def bucket_stddev(self) -> DataFrame:
        return stats.bucket_stddev(self.included_buckets)

    @cached_property
    def bucket_boxplot(self) -> DataFrame:
        return stats.bucket_boxplot(self.included_buckets)

    @cached_property
    def boxplot_outlier_tasks(self) -> DataFrame:
        return stats.boxplot_outlier_tasks(self.included_buckets)

    @cached_property
    def stage_duration_percentiles_approx(self) -> DataFrame:
        return stats.stage_duration_percentiles_approx(self.task_stage_offsets)

    def bucket_scaling(self, bucket: str = B.TASK_START_DELAY) -> DataFrame:
        return stats.bucket_scaling(self.included_buckets, self.executor_count, bucket)

    # Comparison -----------------------------------------------------------

    @cached_property
    def baseline_table(self) -> DataFrame:
        return compare.baseline_table(self.baseline_timings)

    @cached_property
    def compare_runs(self) -> DataFrame:
        return compare.compare_runs(self.runtime_breakdown, self.runs)

    def compare_to_baseline(self, system: str = "mpi") -> DataFrame:
        return compare.compare_to_baseline(self.compare_runs, self.baseline_table, system)

    def bucket_universe(self, system: str = "mpi") -> DataFrame:
        return compare.bucket_universe(self.compare_runs, self.baseline_table, system)

    @cached_property
    def order_buckets(self) -> DataFrame:
        o = compare.order_buckets(self.runtime_breakdown.select("run_id", "bucket", "seconds"), self.bucket_order, ["run_id"])
        return o.select("run_id", "bucket", "seconds", "position")

    @cached_property
    def stack_offsets(self) -> DataFrame:
        return compare.stack(self.order_buckets, ["run_id"]).select("run_id", "bucket", "position", "seconds", "start_s", "end_s")

    @cached_property
    def chart_bucket_selection(self) -> DataFrame:
        return compare.chart_bucket_selection(self.runtime_breakdown, self.bucket_order)

    @cached_property
    def run_regressions(self) -> DataFrame:
        return compare.run_regressions(self.runtime_breakdown, self.runs, self.app_bounds)

    @cached_property
    def scaling_efficiency(self) -> DataFrame:
        return compare.scaling_efficiency(self.compare_runs)

    @cached_property
    def fleet_bucket_totals(self) -> DataFrame:
        return compare.fleet_bucket_totals(self.runtime_breakdown, self.runs)

    @cached_property
    def scaling_report(self) -> DataFrame:
        return compare.scaling_report(self.compare_runs, self.bucket_order)

    def baseline_comparison_report(self, system: str = "mpi") -> DataFrame:
        return compare.baseline_comparison_report(self.compare_to_baseline(system))

    # Timelines ------------------------------------------------------------

    @cached_property
    def task_timeline(self) -> DataFrame:
        return timeline.task_timeline(self.included_wide, self.bucket_order)

    @cached_property
    def stage_timeline(self) -> DataFrame:
        return timeline.stage_timeline(self.driver_gaps, self.stage_durations, self.app_bounds)

    @cached_property
    def executor_timeline(self) -> DataFrame:
        included = self.stage_table.join(self.stage_info.filter("not excluded"), ["run_id", "stage_id"], "left_semi")
        executors = self.app_events.filter(F.col("event") == ev.EXECUTOR_ADDED)
        return timeline.executor_timeline(self.executor_summary, self.included_wide, included, executors, self.app_bounds, self.bucket_order)

    @cached_property
    def executor_breakdown(self) -> DataFrame:
        return summaries.executor_breakdown(self.executor_summary)

    # Run overview -----------------------------------------------------------

    @cached_property
    def run_summary(self) -> DataFrame:
        cat = self.scan_run_catalog.select("run_id", "algo", "nodes", "has_log")
        st = self.stage_table.groupBy("run_id").agg(F.count("*").alias("stages"))
        tk = self.task_table.groupBy("run_id").agg(F.count("*").alias("tasks"))
        bd = self.runtime_breakdown.groupBy("run_id").agg(F.sum("seconds").alias("breakdown_s"))
        out = (
            cat.join(self.app_bounds.select("run_id", "app_start_ms", "app_end_ms"), "run_id", "left")
            .join(self.run_time.select("run_id", "wall_s", "included_s"), "run_id", "left")
            .join(self.executor_count, "run_id", "left")
            .join(st, "run_id", "left")
            .join(tk, "run_id", "left")
            .join(self.driver_time.select("run_id", "driver_s"), "run_id", "left")
            .join(bd, "run_id", "left")
        )
        z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
        return out.select(
            "run_id", "algo", "nodes", "has_log", "app_start_ms", "app_end_ms", "wall_s", "included_s",
            "num_executors", z("stages"), z("tasks"), "driver_s", "breakdown_s",
        )

    @cached_property
    def profile_rows(self) -> DataFrame:
        """Every statistic's breakdown with workload, size and share of the run."""
        b = self.runtime_breakdown_statistics.join(self.runs.select("run_id", "algo", "nodes"), "run_id", "left")
        tot = F.sum("ns").over(Window.partitionBy("run_id", "statistic"))
        share = F.when(tot != 0, F.col("ns") / tot)
        return b.select("run_id", "algo", "nodes", "statistic", "bucket", "ns", "seconds", share.alias("share"))


def spread_if_narrow(source: DataFrame, df: DataFrame) -> DataFrame:
    """Hash-repartition ``df`` by line when ``source`` scans in too few splits.

    Half as many splits as cores are enough: to shuffle all text costs more than idle cores.
    """
    if source.isStreaming:
        return df
    cores = source.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() * 2 >= cores:
        return df
    return df.repartition(cores * 2, F.xxhash64("line"))


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
