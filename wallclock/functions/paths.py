"""Derive application ids and run membership from event log paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rolled log is a folder eventlog_v2_<app id>/ holding events_<n>_<app id>... segments.
_ROLLED_DIR = r"(?:^|/)eventlog_v2_([^/]+)/[^/]*$"
_SEGMENT = r"^events_([0-9]+)_"


def file_name(path: Column) -> Column:
    """Last path component."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def run_id_from_path(path: Column) -> Column:
    """Application id of a log file.

    Inside a rolled-log folder the id is the folder name after ``eventlog_v2_``;
    otherwise it is the file name without a trailing ``.inprogress`` and then
    without a trailing ``.lz4`` or ``.zstd``.
    """
    rolled = F.regexp_extract(path, _ROLLED_DIR, 1)
    plain = F.regexp_replace(
        F.regexp_replace(file_name(path), r"\.inprogress$", ""), r"\.(lz4|zstd)$", ""
    )
    return F.when(rolled != "", rolled).otherwise(plain)


def log_location(path: Column) -> Column:
    """Where the log that a file belongs to lies: its rolled-log folder, or the file itself."""
    return F.when(F.regexp_extract(path, _ROLLED_DIR, 1) != "", F.regexp_replace(path, r"/[^/]*$", "")).otherwise(path)


def segment_from_path(path: Column) -> Column:
    """Segment number of a rolled-log file, null for plain logs."""
    rolled = F.regexp_extract(path, _ROLLED_DIR, 1)
    seg = F.regexp_extract(file_name(path), _SEGMENT, 1)
    return F.when((rolled != "") & (seg != ""), seg.try_cast("int"))


def path_candidates(path: Column) -> Column:
    """The path itself and every prefix of it that ends just before a '/'.

    A file belongs to a run whose catalogue path equals the file path, or is a
    folder holding it (the file path starts with the run path followed by '/').
    Those run paths are exactly this set, so membership becomes an equi-join.
    """
    parts = F.split(path, "/", -1)
    n = F.size(parts)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"),
    )
    prefixes = F.when(n > 1, prefixes).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(prefixes, F.array(path)))
