"""Shards of nearly equal size, cut from the key order at sampled splitters.

A size-weighted sample of keys gives splitters at equal shares of the bytes, and
records are range-partitioned between them. Ranges that hold too many records are
subdivided at quantiles of a sample of their own. Sums of the ranges place each range in
the whole order; a shard boundary may fall into the middle of a range. Records with
equal texts have equal keys and stand side by side; ids break the tie, so a group of
any size can be cut and never meets in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallclock.llm.storage import written

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Records that a range holds on average, so that sorting one fits into a task.
RANGE_RECORDS = 200_000
#: Keys drawn for each range; a range then holds up to about twice its share.
SAMPLES_PER_RANGE = 50
#: Ranges cut at first, which bounds the sample that the driver sorts. Larger ones are subdivided by the executors.
FIRST_RANGES = 1024


def _position(key: Column, tie: Column) -> Column:
    """Where a record stands in the key order: 0 up to 2 ** 63, ties spread just after their key."""
    high = F.shiftrightunsigned(key, 1).bitwiseAND(F.lit(~0xFFFFF))
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(tie), 44))


def splitters(records: DataFrame, ranges: int) -> list[int]:
    """ranges - 1 positions at about equal shares of the bytes."""
    total = records.agg(F.sum("size")).first()[0]
    share = ranges * SAMPLES_PER_RANGE / total
    # An exponential clock per byte: a record is drawn with a probability that grows with its size.
    chance = (F.xxhash64("position", F.lit("draw")).bitwiseAND((1 << 52) - 1)) / F.lit(float(1 << 52))
    drawn = records.filter(chance < 1 - F.exp(-share * F.col("size"))).select("position")
    keys = np.sort(np.array([r[0] for r in drawn.toLocalIterator()], np.int64))
    return sorted({int(keys[len(keys) * i // ranges]) for i in range(1, ranges)}) if len(keys) else []


def _range_of(bounds: list[int]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array(bounds, np.int64)
        for batch in batches:
            found = np.searchsorted(edges, batch.column("position").to_numpy(), "right")
            yield batch.append_column("range", pa.array(found.astype(np.int32)))

    return assign


def subdivided(records: DataFrame, bounds: list[int], range_records: int = RANGE_RECORDS) -> list[int]:
    """bounds, and further positions that cut each range of more than range_records records into parts of about that many."""
    ranged = records.select("doc_id", "position").mapInArrow(_range_of(bounds), "doc_id long, position long, range int")
    parts = F.ceil(F.count("*") / range_records).cast("int")
    full = ranged.groupBy("range").agg(parts.alias("parts")).filter("parts > 1")
    drawn = ranged.filter(F.pmod(F.xxhash64("position", "doc_id"), F.lit(range_records)) < SAMPLES_PER_RANGE)
    keys = drawn.groupBy("range").agg(F.sort_array(F.collect_list("position")).alias("keys"))
    cut = lambda i: F.get("keys", F.floor(F.size("keys") * i / F.col("parts")).cast("int"))
    cuts = keys.join(full, "range").select(F.explode(F.transform(F.sequence(F.lit(1), F.col("parts") - 1), cut)).alias("cut"))
    return sorted({*bounds, *cuts.distinct().toArrow()["cut"].to_pylist()})


def shard_by_size(docs: DataFrame, shards: int, range_records: int = RANGE_RECORDS) -> DataFrame:
    """Put every row of docs (doc_id, text) into one of the shards, nearly equal in bytes.

    Returns doc_id, size, text_crc32, shard and slot, the row's place in its shard from 0.
    A shard's bytes differ from the mean by at most the size of its two outermost rows. A
    null text has no bytes. Repeated rows each get a slot of their own. No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        _position(F.xxhash64(text), F.struct("doc_id")).alias("position"),
    )
    records = written(records, "shard-records")
    n = records.count()
    ranges = 1 + min(FIRST_RANGES, max(shards, n // range_records))
    bounds = subdivided(records, splitters(records, ranges), range_records) if n else []
    fields = records.withColumn("range", F.lit(0)).schema
    ranged = written(records.mapInArrow(_range_of(bounds), fields), "shard-ranges")
    # One row per range: a few hundred thousand at most, even for hundreds of billions of records.
    sums = {r["range"]: (r["n"], r["bytes"]) for r in ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()}
    rows = before = 0
    starts = []
    for i in sorted(sums):
        starts.append((i, rows, before))
        rows, before = rows + sums[i][0], before + sums[i][1]
    spark = docs.sparkSession
    starts = spark.createDataFrame(starts, "range int, rows_before long, bytes_before long")
    order = Window.partitionBy("range").orderBy("position", "doc_id", "size")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = written(
        ranged.join(F.broadcast(starts), "range").select(
            "doc_id", "size", "text_crc32",
            F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(before, 1)))).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(order) - 1).alias("row"),
        ),
        "shard-rows",
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
