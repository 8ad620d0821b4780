"""Which hashed cells were hit at least twice, merged from all partitions.

Shared by the operators that first find out, in bounded memory, which keys can
occur more than once, and then shuffle only those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Cells are merged in blocks of this many (a 128 KB bit map each).
BLOCK_BITS = 20
CELL_DDL = "cell_block long, cells binary"
_CELL_SCHEMA = pa.schema([("cell_block", pa.int64()), ("cells", pa.binary())])


def filter_bits(expected_keys: int, cells_per_key: int = 8, smallest: int = BLOCK_BITS, largest: int = 30) -> int:
    """log2 of the number of cells for so many keys.

    The largest filter is 128 MB. Beyond it more keys look repeated and are
    shuffled for nothing; no result changes.
    """
    return int(np.clip(np.ceil(np.log2(max(1, expected_keys * cells_per_key))), smallest, largest))


def cell_batches(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One partition's hits, sorted and cut by block; a cell stays listed twice at most."""
    cells = np.sort(cells)
    if len(cells) > 2:
        cells = cells[np.r_[True, True, cells[2:] != cells[:-2]]]
    blocks = cells >> np.uint64(BLOCK_BITS)
    cuts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(cells) else np.zeros(0, int)
    low = (cells & np.uint64((1 << BLOCK_BITS) - 1)).astype("<u4")
    parts = [part.tobytes() for part in np.split(low, cuts[1:])] if len(cells) else []
    yield pa.record_batch([pa.array(blocks[cuts].astype(np.int64)), pa.array(parts, pa.binary())], schema=_CELL_SCHEMA)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep two bit maps per block: hit once, hit again. Rows stream through."""
    once: dict[int, np.ndarray] = {}
    again: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            hits = np.bincount(np.frombuffer(cells, "<u4"), minlength=1 << BLOCK_BITS)
            seen = np.packbits(hits > 0)
            before = once.setdefault(block, np.zeros_like(seen))
            repeated = again.setdefault(block, np.zeros_like(seen))
            repeated |= (before & seen) | np.packbits(hits > 1)
            before |= seen
    for block, bits in again.items():
        yield pa.record_batch([pa.array([block], pa.int64()), pa.array([bits.tobytes()], pa.binary())], schema=_CELL_SCHEMA)


def repeated_cells(hits: DataFrame, bits: int) -> Broadcast:
    """Merge the partitions' hits into one bit map of cells hit twice or more.

    ``hits`` has the rows of ``cell_batches``. The map takes 2**bits / 8 bytes,
    at most 128 MB by ``filter_bits``, so the driver and every task can hold it.
    """
    tasks = min(1 << (bits - BLOCK_BITS), max(1, int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    merged = hits.repartition(tasks, "cell_block").mapInArrow(_merge, CELL_DDL)
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for row in merged.collect():
        bitmap[row.cell_block * size:(row.cell_block + 1) * size] = np.frombuffer(row.cells, np.uint8)
    return hits.sparkSession.sparkContext.broadcast(bitmap)


def hit_again(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell was hit at least twice."""
    return (bitmap[cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))) & 1 == 1
