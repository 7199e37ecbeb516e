"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallclock.functions.paths import path_candidates

LINE_SCHEMA = "log_path string, line string"


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Event log lines (``log_path, line``) stored as Parquet, read as a stream."""
    import os

    r = spark.readStream.schema(LINE_SCHEMA)
    if os.path.splitext(path.rstrip("/"))[1] == ".parquet":
        # A single Parquet file (or a folder named like one): the stream source
        # lists folders, so name it through a one-entry glob in its parent.
        head, name = os.path.split(path.rstrip("/"))
        path = os.path.join(head, "{" + name + "}")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def with_run(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Tag streamed lines with their registered run (stream-static equi-join)."""
    c = lines.select("log_path", "line", F.explode(path_candidates(F.col("log_path"))).alias("path"))
    return c.join(runs.select("path", "run_id"), "path").select("run_id", "log_path", "line")


def overwrite_each_batch(out: str):
    """foreachBatch sink for complete-mode results: replace the table per batch."""
    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out)
    return sink
