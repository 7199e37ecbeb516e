"""Read event log files into tagged lines, and list the applications in a folder of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallclock.functions import events as ev
from wallclock.functions.paths import run_id_from_path, segment_from_path
from wallclock.sources import compressed

#: Fields of the events that open and close a log.
HEAD_SCHEMA = "Event string, `Spark Version` string, `App Name` string, User string, Timestamp long"


def scan_event_log(event_lines: DataFrame) -> DataFrame:
    """Tag each line with the application id and segment taken from its path.

    One row per input row; repeated rows and invalid lines pass unchanged.
    A pure projection, so it pipelines with the scan.
    """
    return event_lines.select(
        run_id_from_path(F.col("log_path")).alias("run_id"),
        F.col("log_path"),
        segment_from_path(F.col("log_path")).alias("segment"),
        F.col("line"),
    )


#: The ends of names of compressed logs, also of those still being written.
COMPRESSED = ("*.zstd", "*.lz4", "*.zstd.inprogress", "*.lz4.inprogress")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("log_path").to_pylist(), batch.column("content")):
            name = path.removesuffix(".inprogress")
            unpack = compressed.zstd_chunks if name.endswith(".zstd") else compressed.lz4_blocks
            try:
                for lines in compressed.lines_of(unpack(memoryview(content.as_buffer()), name != path)):
                    yield pa.RecordBatch.from_arrays([pa.array([path] * len(lines)), pa.array(lines, pa.string())], ["log_path", "line"])
            except (ValueError, OSError, zstandard.ZstdError) as e:
                raise ValueError(f"can't read the event log {path}: {e}") from e


def event_log_files(spark: SparkSession, paths: list[str] | str, names: tuple[str, ...] = ("*",)) -> DataFrame:
    """``log_path``, ``bytes`` and ``content`` of the files in all folders below ``paths``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"{{{','.join(names)}}}", ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return reader.load(paths).select(local_path(F.col("path")).alias("log_path"), F.col("length").alias("bytes"), "content")


def read_event_log_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Every line of the event log files below ``paths``, as ``(log_path, line)`` rows.

    Reads plain and rolled logs, and those that Spark compressed with zstd or lz4, told by their
    names.  A file that can't be read fails the job with an error that names it; only logs still
    being written (``.inprogress``) may end abruptly.  Plain logs are read in splits.  A compressed
    one is read whole by one task and may have 2 GB; Spark rolls logs at 128 MB unless told otherwise.
    """
    path = F.col("_metadata.file_path")  # percent-encoded, unlike that of binary files
    plain = spark.read.options(recursiveFileLookup=True, lineSep="\n", ignoreCorruptFiles=False, ignoreMissingFiles=False).text(paths)
    # Spark leaves out the files that this filter excludes when it lists them.
    plain = plain.filter(~path.rlike(r"\.(zstd|lz4)(\.inprogress)?$"))
    plain = plain.select(local_path(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).alias("log_path"), F.col("value").alias("line"))
    packed = event_log_files(spark, paths, COMPRESSED).select("log_path", "content")
    return plain.unionByName(packed.mapInArrow(_unpacked, "log_path string, line string"))


def local_path(path: Column) -> Column:
    """Drop a ``file:`` scheme so that paths compare with catalogue paths."""
    return F.regexp_replace(path, r"^file:(//)?", "")


def list_history_folder(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """One row for every application that has log files below ``paths``, registered or not.

    Counts its files and lines, and tells what its start and end events say; ``completed`` is
    false for applications that never logged their end.  Files without any content, such as the
    markers beside rolled logs, don't count.
    """
    run_id = run_id_from_path(F.col("log_path")).alias("run_id")
    files = event_log_files(spark, paths).groupBy(run_id).agg(F.count("*").alias("files"))
    line = F.col("line")
    told = line.contains(ev.LOG_START) | ev.mentions_any(line, (ev.APPLICATION_START, ev.APPLICATION_END))
    told = F.when(told, F.when(ev.is_valid_json_object(line), F.from_json(line, HEAD_SCHEMA)))
    lines = read_event_log_files(spark, paths).select(run_id, told.alias("j"))
    of = lambda event, value: F.min(F.when(F.col("j.Event") == event, value))
    start = F.struct(F.col("j.Timestamp").alias("at"), F.col("j.`App Name`").alias("name"), F.col("j.User").alias("user"))
    found = lines.groupBy("run_id").agg(
        F.count("*").alias("lines"), of(ev.LOG_START, F.col("j.`Spark Version`")).alias("spark_version"),
        of(ev.APPLICATION_START, start).alias("start"), of(ev.APPLICATION_END, F.col("j.Timestamp")).alias("end_ms"),
    )
    return files.join(found, "run_id", "left").select(
        "run_id", "files", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "spark_version", F.col("start.name").alias("app_name"),
        "start.user", F.col("start.at").alias("start_ms"), "end_ms", F.isnotnull("end_ms").alias("completed"),
    )
