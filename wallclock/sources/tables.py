"""Read the input tables of a profile from one folder of Parquet files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Raw log lines, the run catalogue and the configuration tables.
TABLE_NAMES = (
    "event_lines",
    "runs",
    "phase_rules",
    "excluded_stages",
    "accumulable_rules",
    "driver_labels",
    "bucket_order",
    "baseline_timings",
)


#: Bytes of a table that one task decodes. Log lines take about 17 times their size on disk.
SPLIT_BYTES = 16 << 20


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside read SPLIT_BYTES a task, unless the session sets another size.

    With Spark's 128 MB, a large log makes a few long tasks, and most cores wait for the last of them.
    """
    size = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(size, None) is not None:
        yield
        return
    spark.conf.set(size, SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(size)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Lazily read ``<folder>/<name>.parquet`` for each name."""
    return {n: read_table(spark, folder, n) for n in names}
