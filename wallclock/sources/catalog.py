"""Match log files to registered runs.

A line belongs to the run whose catalogue path equals its file path, or is a
folder holding the file.  Membership is decided once per distinct file, not per
line: the distinct file list is small next to the lines, and the equi-join of
each file's candidate prefixes with the catalogue replaces a prefix match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.functions.events import fingerprint
from wallclock.functions.paths import path_candidates, run_id_from_path


def file_runs(event_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """``(log_path, run_id)`` for every file that belongs to a registered run."""
    files = event_lines.select("log_path").distinct()
    cands = files.select("log_path", F.explode(path_candidates(F.col("log_path"))).alias("path"))
    return cands.join(runs.select("path", "run_id"), "path").select("log_path", "run_id")


# Largest file-to-run map that is broadcast to the scan of the lines: a row is
# a path and a run id, about 100 bytes, so the broadcast stays near 20 MB.
MAX_BROADCAST_FILES = 200_000


def run_lines(
    event_lines: DataFrame,
    runs: DataFrame,
    max_broadcast_files: int = MAX_BROADCAST_FILES,
    owned: DataFrame | None = None,
) -> DataFrame:
    """Lines of registered runs, with their run id: ``(run_id, log_path, line)``.

    The file-to-run map is counted first (one pass over the path column
    only); up to ``max_broadcast_files`` rows it is broadcast, so the lines
    are joined where they are read.  Beyond that it is a shuffle join on
    ``log_path``, where adaptive execution splits the partitions of huge files.
    """
    fr = owned if owned is not None else file_runs(event_lines, runs)
    if event_lines.isStreaming or fr.count() <= max_broadcast_files:
        fr = F.broadcast(fr)
    return event_lines.join(fr, "log_path").select("run_id", "log_path", "line")


def run_line_stats(event_lines: DataFrame, runs: DataFrame, owned: DataFrame | None = None) -> DataFrame:
    """Per registered run with lines: ``rows`` (repeats counted), ``files`` and distinct ``lines``.

    Lines are compared by fingerprint, so only 16 bytes per line are shuffled,
    and repeats combine on the map side.
    """
    owned = owned if owned is not None else file_runs(event_lines, runs)
    members = run_lines(event_lines, runs, owned=owned).select("run_id", *fingerprint(F.col("line")))
    per_line = members.groupBy("run_id", "fp1", "fp2").agg(F.count("*").alias("n"))
    counts = per_line.groupBy("run_id").agg(F.sum("n").alias("rows"), F.count("*").alias("lines"))
    files = owned.groupBy("run_id").agg(F.count_distinct("log_path").alias("files"))
    return counts.join(files, "run_id").select("run_id", "rows", "files", "lines")


def scan_run_catalog(event_lines: DataFrame, runs: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """One row per catalogue run with its number of files and distinct lines."""
    stats = stats if stats is not None else run_line_stats(event_lines, runs)
    out = runs.join(stats, "run_id", "left")
    return out.select(
        "run_id",
        "algo",
        "nodes",
        "path",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        (F.coalesce("lines", F.lit(0)) > 0).alias("has_log"),
    )


def orphan_logs(event_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Log files that belong to no registered run, with their line counts."""
    per_file = event_lines.groupBy("log_path").agg(F.count("*").alias("lines"))
    owned = file_runs(event_lines, runs).select("log_path").distinct()
    return per_file.join(owned, "log_path", "left_anti").select(
        "log_path", run_id_from_path(F.col("log_path")).alias("run_id"), "lines"
    )
