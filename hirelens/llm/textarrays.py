"""Whole texts as flat byte arrays: words, lines and their fingerprints.

Python tasks receive documents as Arrow batches. Instead of building a Python
string per word, these helpers keep the UTF-8 bytes of a few megabytes of text
in one array and describe words and lines by their start and end in it.

A span's fingerprint is 64 bits: the weighted sum of its elements, read off one
running sum, then mixed. Equal spans always agree; two different spans agree
with a probability of about 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_RNG = np.random.default_rng(20240607)
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same values with A-Z read as a-z; no other letter changes case.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
FOLDED_BYTES = np.arange(256, dtype=np.uint8)
FOLDED_BYTES[65:91] += 32

#: Words are separated by the space and the characters 0x09 to 0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        steps = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            step = np.full(size, base, np.uint64)
            step[0] = 1
            steps.append(np.multiply.accumulate(step))
        _powers = (steps[0], steps[1])
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans ``values[start:end]`` of an unsigned 64-bit array."""
    up, down = powers(len(values) + 1)
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=running[1:])
    sums = (running[ends] - running[starts]) * down[starts]
    return mix(sums + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def free_memory() -> None:
    """Give back what finished work has left behind.

    Python workers outlive their tasks, and freed memory stays with them. On an
    executor that runs several stages it would add up.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


@dataclass
class TextBlock:
    """Some rows of a record batch, with the bytes of their texts end to end."""

    rows: pa.RecordBatch
    data: np.ndarray  # uint8
    bounds: np.ndarray  # document i is data[bounds[i]:bounds[i + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()

    def ids(self, column: str) -> np.ndarray:
        """A nullable integer column; null reads as the smallest 64-bit integer."""
        return pc.fill_null(self.rows.column(column).cast(pa.int64()), -(2**63)).to_numpy(zero_copy_only=False)

    def spans(self, is_break: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and document of each run of bytes that are no breaks."""
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        np.logical_not(is_break[self.data], out=inside[1:-1])
        edge = np.zeros(n + 1, bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(IS_SPACE)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut record batches into blocks of whole rows.

    A block holds at most ``block_bytes`` of text, or a single longer document,
    so memory is bounded by the longest document. Null texts read as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1)
            last = min(last, len(texts))
            yield TextBlock(batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                            bounds[first:last + 1] - bounds[first])
            first = last
    free_memory()


def per_document(values: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each of ``n`` documents, as 64-bit integers."""
    return np.bincount(doc, weights=values, minlength=n).astype(np.int64)


def packed(arrays: list[np.ndarray], dtype: str) -> pa.Array:
    """Number arrays as a binary column of little-endian values."""
    return pa.array([np.ascontiguousarray(a, dtype).tobytes() for a in arrays], pa.binary())
