"""Intermediate tables, written once to the session's shared folder."""

import uuid

from pyspark.sql import DataFrame

from wallclock.sources.shared import shared_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """df, computed once: written as Parquet to the shared folder and read back.

    Later jobs read the files, so a lost executor costs no recomputation of df.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
