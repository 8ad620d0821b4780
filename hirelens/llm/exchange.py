"""Small records, packed into binary rows, on their way through a shuffle.

Tasks that gather millions of fixed-size records (a fingerprint, a document, a
position) hand Spark one row per bucket instead of one per record. Spark deals
the rows out by bucket; equal keys share a bucket, so each task sees every
record of its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelens.llm.textarrays import free_memory

PACKED_DDL = "bucket int, records binary"
PACKED_SCHEMA = pa.schema([("bucket", pa.int32()), ("records", pa.binary())])
HELD_RECORDS = 1_500_000


def bucket_count(spark: SparkSession) -> int:
    """Two buckets for each of the session's shuffle partitions."""
    return 2 * _partitions(spark)


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(parts: Iterable[np.ndarray], buckets: int,
         combine: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    """Pack structured records with an unsigned 64-bit field ``key`` by bucket.

    About ``HELD_RECORDS`` are held at a time; ``combine`` may merge those
    before they leave the task.
    """
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part)
        if n >= HELD_RECORDS:
            yield pack(held, buckets, combine)
            held, n = [], 0
    if n:
        yield pack(held, buckets, combine)


def pack(parts: list[np.ndarray], buckets: int,
         combine: Callable[[np.ndarray], np.ndarray] | None = None) -> pa.RecordBatch:
    records = np.concatenate(parts)
    if combine:
        records = combine(records)
    bucket = (records["key"] % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    records, bucket = records[order], bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(records) else np.zeros(0, np.int64)
    ends = np.r_[cuts[1:], len(records)][:len(cuts)]
    rows = [records[a:b].tobytes() for a, b in zip(cuts.tolist(), ends.tolist(), strict=True)]
    return pa.record_batch([pa.array(bucket[cuts].astype(np.int32)), pa.array(rows, pa.binary())], schema=PACKED_SCHEMA)


def gathered(packed: DataFrame) -> DataFrame:
    """All rows of a bucket in one task, one bucket after the other, and as many buckets in each task."""
    partitions = _partitions(packed.sparkSession)
    return packed.repartitionById(partitions, F.col("bucket") % partitions).sortWithinPartitions("bucket")


def whole_buckets(batches: Iterable[pa.RecordBatch], dtype: np.dtype, enough: int = 200_000) -> Iterator[np.ndarray]:
    """The records of one or more whole buckets at a time."""
    parts, size, last = [], 0, None
    for batch in batches:
        for bucket, records in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if bucket != last and size >= enough * dtype.itemsize:
                yield np.frombuffer(b"".join(parts), dtype)
                parts, size = [], 0
            parts.append(records)
            size += len(records)
            last = bucket
    if parts:
        yield np.frombuffer(b"".join(parts), dtype)
    free_memory()


def first_of_run(*sorted_columns: np.ndarray) -> np.ndarray:
    """Marks where a new combination of values begins in sorted columns."""
    n = len(sorted_columns[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return new
