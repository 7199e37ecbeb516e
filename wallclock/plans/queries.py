"""Named profiler queries: each takes a Spark session and a folder of tables.

The folder holds ``<table>.parquet`` for the raw log lines, the run catalogue
and the configuration tables.  Every function builds one lazy plan over all
runs and returns its DataFrame; the jobs that write tables return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallclock.functions import buckets as B
from wallclock.operators import checks
from wallclock.plans import jobs
from wallclock.plans.profile import Profile
from wallclock.sources.event_log import scan_event_log as _scan
from wallclock.sources.tables import read_table


def _p(spark: SparkSession, folder: str) -> Profile:
    """Profile of the tables in ``folder``, over parsed tables when possible."""
    return Profile.from_folder(spark, folder).materialized()


def _dag(spark: SparkSession, folder: str) -> Profile:
    """Profile of the applications whose jobs hold several dependent stages."""
    return Profile.from_folder(spark, folder, "dag_event_lines", "dag_runs").materialized()


# Sources and parsing ---------------------------------------------------------

def scan_event_log(spark, folder):
    return _scan(read_table(spark, folder, "event_lines"))


def scan_run_catalog(spark, folder):
    return _p(spark, folder).scan_run_catalog


def orphan_logs(spark, folder):
    return _p(spark, folder).orphan_logs


def complete_run_catalog(spark, folder):
    return jobs.write_complete_run_catalog(_p(spark, folder), jobs.output_dir(spark, "complete_run_catalog", folder))


def parse_events(spark, folder):
    return _p(spark, folder).parse_events


def corrupt_lines(spark, folder):
    return jobs.quarantine_corrupt_lines(_p(spark, folder), jobs.output_dir(spark, "corrupt_lines", folder))


def drop_failed_tasks(spark, folder):
    return _p(spark, folder).drop_failed_tasks


def stage_table(spark, folder):
    return _p(spark, folder).stage_table


def stage_durations(spark, folder):
    return _p(spark, folder).stage_durations


def task_table(spark, folder):
    return _p(spark, folder).task_table


def time_metrics(spark, folder):
    return _p(spark, folder).time_metrics


def metric_catalog(spark, folder):
    return _p(spark, folder).metric_catalog


# Buckets -------------------------------------------------------------------

def accumulable_buckets(spark, folder):
    return _p(spark, folder).accumulable_buckets


def scheduler_delay(spark, folder):
    return _p(spark, folder).scheduler_delay


def compute_time(spark, folder):
    return _p(spark, folder).compute_time


def task_buckets(spark, folder):
    return _p(spark, folder).task_buckets


def select_tasks(spark, folder, stage_ids=(0, 1, 2, 3), executor_ids=("1", "2"), bucket_names=None):
    from wallclock.operators.tasks import select_tasks as sel
    return sel(_p(spark, folder).task_buckets, stage_ids, executor_ids, bucket_names)


def task_stage_offsets(spark, folder):
    return _p(spark, folder).task_stage_offsets


def assign_phase(spark, folder):
    return _p(spark, folder).assign_phase


def exclude_stages(spark, folder):
    return _p(spark, folder).included_buckets


def stage_names(spark, folder):
    return _p(spark, folder).stage_names


def unmapped_call_sites(spark, folder):
    return _p(spark, folder).unmapped_call_sites


# Driver --------------------------------------------------------------------

def app_bounds(spark, folder):
    return _p(spark, folder).app_bounds


def executor_count(spark, folder):
    return _p(spark, folder).executor_count


def stage_task_counts(spark, folder):
    return _p(spark, folder).stage_task_counts


def driver_gaps(spark, folder):
    return _p(spark, folder).driver_gaps


def driver_time(spark, folder):
    return _p(spark, folder).driver_time


def run_time(spark, folder):
    return _p(spark, folder).run_time


def label_driver_time(spark, folder):
    return _p(spark, folder).label_driver_time


# Summaries and breakdowns ----------------------------------------------------

def mean_task(spark, folder):
    return _p(spark, folder).mean_task


def min_task(spark, folder):
    return _p(spark, folder).chosen_task("min")


def max_task(spark, folder):
    return _p(spark, folder).chosen_task("max")


def median_task(spark, folder):
    return _p(spark, folder).chosen_task("median")


def random_task(spark, folder, seed: int = 42):
    return Profile.from_folder(spark, folder, seed=seed).materialized().chosen_task("random")


def representative_tasks_by_key(spark, folder):
    return _p(spark, folder).representative_tasks_by_key


def executor_summary(spark, folder):
    return _p(spark, folder).executor_summary


def executor_breakdown(spark, folder):
    return _p(spark, folder).executor_breakdown


def fold_overheads(spark, folder):
    return _p(spark, folder).fold_overheads


def runtime_breakdown(spark, folder):
    return _p(spark, folder).runtime_breakdown


def runtime_breakdown_statistics(spark, folder):
    return _p(spark, folder).runtime_breakdown_statistics


def runtime_breakdown_unfolded(spark, folder):
    return _p(spark, folder).runtime_breakdown_unfolded


def fleet_bucket_totals(spark, folder):
    return _p(spark, folder).fleet_bucket_totals


# Checks --------------------------------------------------------------------

def validate_tasks(spark, folder, strict=False):
    """Counts of broken tasks per stage; with ``strict``, any of them fails the job that reads the result."""
    found = _p(spark, folder).validate_tasks
    return checks.strict(found) if strict else found


def reconcile_run(spark, folder):
    return _p(spark, folder).reconcile_run


def log_quality_report(spark, folder):
    return jobs.write_log_quality_report(_p(spark, folder), jobs.output_dir(spark, "log_quality_report", folder))


def stage_retries(spark, folder):
    return _p(spark, folder).stage_retries


def failed_task_summary(spark, folder):
    return _p(spark, folder).failed_task_summary


def straggler_stages(spark, folder):
    return _p(spark, folder).straggler_stages


def executor_load(spark, folder):
    return _p(spark, folder).executor_load


def host_health(spark, folder):
    return _p(spark, folder).host_health


def shuffle_bytes_by_stage(spark, folder):
    return _p(spark, folder).shuffle_bytes_by_stage


def gc_share(spark, folder):
    return _p(spark, folder).gc_share


# Executors, jobs and stages -------------------------------------------------

def executor_idle_time(spark, folder):
    return _dag(spark, folder).executor_idle_time


def core_time_ledger(spark, folder):
    return _dag(spark, folder).core_time_ledger


def core_utilization(spark, folder):
    return _p(spark, folder).core_utilization


def stage_critical_path(spark, folder):
    return _dag(spark, folder).stage_critical_path


def job_breakdown(spark, folder):
    return _dag(spark, folder).job_breakdown


# Statistics ----------------------------------------------------------------

def bucket_stats(spark, folder):
    return _p(spark, folder).bucket_stats


def bucket_stats_approx(spark, folder):
    return _p(spark, folder).bucket_stats_approx


def bucket_breakdown(spark, folder):
    return _p(spark, folder).bucket_breakdown


def bucket_stddev(spark, folder):
    return _p(spark, folder).bucket_stddev


def bucket_boxplot(spark, folder):
    return _p(spark, folder).bucket_boxplot


def boxplot_outlier_tasks(spark, folder):
    return _p(spark, folder).boxplot_outlier_tasks


def stage_duration_percentiles_approx(spark, folder):
    return _p(spark, folder).stage_duration_percentiles_approx


def bucket_scaling(spark, folder, bucket: str = B.TASK_START_DELAY):
    return _p(spark, folder).bucket_scaling(bucket)


# Comparison and reports -----------------------------------------------------

def baseline_table(spark, folder):
    from wallclock.operators.compare import baseline_table as bt
    return bt(read_table(spark, folder, "baseline_timings"))


def compare_runs(spark, folder):
    return _p(spark, folder).compare_runs


def compare_to_baseline(spark, folder, system: str = "mpi"):
    return _p(spark, folder).compare_to_baseline(system)


def bucket_universe(spark, folder, system: str = "mpi"):
    return _p(spark, folder).bucket_universe(system)


def order_buckets(spark, folder):
    return _p(spark, folder).order_buckets


def stack_offsets(spark, folder):
    return _p(spark, folder).stack_offsets


def chart_bucket_selection(spark, folder):
    return _p(spark, folder).chart_bucket_selection


def executor_memory_need(spark, folder):
    return _p(spark, folder).executor_memory_need


def wall_clock_by_phase(spark, folder):
    return _p(spark, folder).wall_clock_by_phase


def settings_comparison(spark, folder):
    return _p(spark, folder).settings_comparison


def unfinished_runs(spark, folder):
    return _p(spark, folder).unfinished_runs


def run_regressions(spark, folder):
    return _p(spark, folder).run_regressions


def scaling_efficiency(spark, folder):
    return _p(spark, folder).scaling_efficiency


def scaling_report(spark, folder):
    return jobs.write_scaling_report(_p(spark, folder), jobs.output_dir(spark, "scaling_report", folder))


def baseline_comparison_report(spark, folder):
    return jobs.write_baseline_comparison(_p(spark, folder), jobs.output_dir(spark, "baseline_comparison_report", folder))


def run_summary(spark, folder):
    return jobs.write_run_summary(_p(spark, folder), jobs.output_dir(spark, "run_summary", folder))


# Timelines -----------------------------------------------------------------

def task_timeline(spark, folder):
    return _p(spark, folder).task_timeline


def stage_timeline(spark, folder):
    return _p(spark, folder).stage_timeline


def executor_timeline(spark, folder):
    return _p(spark, folder).executor_timeline


# Jobs ----------------------------------------------------------------------

def ingest_event_logs(spark, folder):
    return jobs.ingest_event_logs(_p(spark, folder), jobs.output_dir(spark, "ingest_event_logs", folder))


def profile_runs(spark, folder):
    return jobs.profile_runs(_p(spark, folder), jobs.output_dir(spark, "profile_runs", folder))


# Streams -------------------------------------------------------------------

def stream_run_progress(spark, folder):
    from wallclock.streaming.progress import stream_run_progress as run
    out = jobs.output_dir(spark, "stream_run_progress", folder)
    return run(spark, f"{folder}/event_lines.parquet", read_table(spark, folder, "runs"), f"{out}/table", f"{out}/checkpoint")


def stream_stage_breakdown(spark, folder):
    from wallclock.streaming.stage_breakdown import stream_stage_breakdown as run
    out = jobs.output_dir(spark, "stream_stage_breakdown", folder)
    t = lambda n: read_table(spark, folder, n)
    return run(
        spark, f"{folder}/event_lines.parquet", t("runs"), t("phase_rules"), t("accumulable_rules"), t("excluded_stages"),
        f"{out}/table", f"{out}/checkpoint",
    )
