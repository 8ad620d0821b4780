"""Exact duplicates, shuffling only the rows that may have one.

A first pass enters every text's hash into a Bloom filter that remembers which
of its bits were set more than once. A second pass asks it about every row: a
row whose bits were not all set twice is the only one with its text and passes
straight through. The others are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType, BooleanType

from hirelens.llm.repeat_filter import CELL_DDL, cell_batches, filter_bits, hit_again, repeated_cells
from hirelens.llm.storage import limit_batches, stored
from hirelens.llm.textarrays import FOLDED_BYTES, mix, text_blocks
from hirelens.sources.tables import table_path

HASH_FUNCTIONS = 2
RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


@F.arrow_udf(BinaryType())
def folded_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z read as a-z; null reads as empty."""
    digests = []
    for block in text_blocks([pa.record_batch([texts], names=["text"])]):
        folded, bounds = FOLDED_BYTES[block.data], block.bounds.tolist()
        digests += [sha256(folded[a:b]).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(digests, pa.binary())


def _filter_cells(digests: pa.Array, bits: int) -> np.ndarray:
    """A row of cells for each hash function."""
    heads = np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), "<u8")
    return np.array([mix(heads + np.uint64(i)) >> np.uint64(64 - bits) for i in range(HASH_FUNCTIONS)])


def _repeated_hashes(digests: DataFrame, expected_rows: int):
    """A column function that tells which digests may occur more than once."""
    bits = filter_bits(expected_rows, cells_per_key=8 * HASH_FUNCTIONS)

    def enter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [_filter_cells(batch.column(0), bits).ravel() for batch in batches]
        if cells:
            yield from cell_batches(np.concatenate(cells))

    bloom = repeated_cells(digests.mapInArrow(enter, CELL_DDL), bits)

    @F.arrow_udf(BooleanType())
    def may_repeat(found: pa.Array) -> pa.Array:
        return pa.array(np.all([hit_again(bloom.value, cells) for cells in _filter_cells(found, bits)], axis=0))

    return may_repeat


def mark_exact_copies(documents: DataFrame) -> DataFrame:
    """Every row with the row that stands for its text.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest ``doc_id`` stays. Adds
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, which replace
    columns of these names; all others are carried along.

    Where rows repeat both text and id, one of them stays. A null id is smaller
    than any other. An empty table gives an empty one.
    """
    limit_batches(documents.sparkSession)
    documents = documents.drop(*RESULT_COLUMNS)
    hashed = documents.withColumn("__digest", folded_digest("text"))
    may_repeat = _repeated_hashes(hashed.select("__digest"), documents.count())
    marked = hashed.withColumn("__may_repeat", may_repeat("__digest"))
    sha = F.lower(F.hex("__digest")).alias("text_sha256")

    single = marked.where(~F.col("__may_repeat")).select(
        *documents.columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha)

    repeated = marked.where("__may_repeat")
    # Stored, so that the join below can split a group that holds much of the table.
    groups = stored(repeated.groupBy("__digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copies")
    same_row = F.row_number().over(Window.partitionBy("__digest", "doc_id").orderBy("__may_repeat"))
    grouped = repeated.withColumn("__repeat", same_row).join(groups, "__digest").select(
        *documents.columns, "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("__repeat") == 1)).alias("kept"), sha)
    return single.unionByName(grouped)


def exact_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one stands for its text, and how many share it."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return mark_exact_copies(documents.select("doc_id", "text")).drop("text")
