"""Distinct pieces of text, so that a tokenizer sees each of them once.

Byte-level tokenizers split text before they merge. A space before a visible
character always starts a new part, and so does punctuation after a letter.
Text can be cut there: encoding the pieces one by one gives the ids of the
whole. Most pieces occur many times, and encoding only the distinct ones saves
most of the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from hirelens.llm.textarrays import BYTE_VALUES, TextBlock, span_hashes

#: Bytes that can follow the space of a cut: visible ASCII and the first bytes
#: of longer characters, but for those that also begin Unicode's white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

#: Encoded pieces that a Python worker keeps for its next blocks.
CACHE_PIECES = 150_000
#: Text whose pieces are encoded together.
HELD_BYTES = 8 << 20

#: Maps distinct pieces to their ids, each as little-endian 32-bit numbers.
Encoder = Callable[[list[bytes]], list[bytes]]


@dataclass
class _Cut:
    """A block cut into pieces: where each begins and ends, and its fingerprint."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    prints: np.ndarray


def _cut(block: TextBlock) -> _Cut:
    data, n = block.data, len(block.data)
    cut = np.zeros(n + 1, bool)
    cut[:max(0, n - 1)] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
    cut[1:n] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    cut[block.bounds] = True
    starts = np.flatnonzero(cut[:n])
    ends = np.r_[starts[1:], n][:len(starts)]
    return _Cut(block, starts, ends, span_hashes(BYTE_VALUES[data], starts, ends))


def _distinct(cuts: list[_Cut]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct pieces of some blocks, and which of them stands where in each."""
    which, found = pd.factorize(np.concatenate([cut.prints for cut in cuts]))
    first = np.empty(len(found), np.int64)
    first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
    pieces, before, places = [], 0, []
    for cut in cuts:  # pieces are numbered in the order in which they appear
        end = before + len(cut.starts)
        here = first[len(pieces):np.searchsorted(first, end)] - before
        raw = cut.block.data.tobytes()
        pieces += [raw[a:b] for a, b in zip(cut.starts[here].tolist(), cut.ends[here].tolist(), strict=True)]
        places.append(which[before:end])
        before = end
    return pieces, places


def take_spans(flat: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate chosen entries of a table of variable-length entries.

    ``flat`` holds the entries end to end. Also returns where each chosen entry
    starts, and the total length.
    """
    offsets = np.cumsum(sizes) - sizes
    lengths = sizes[which]
    before = np.zeros(len(which) + 1, np.int64)
    np.cumsum(lengths, out=before[1:])
    return flat[np.repeat(offsets[which] - before[:-1], lengths) + np.arange(before[-1])], before


def encode_blocks(blocks: Iterable[TextBlock], encode: Encoder,
                  held_bytes: int = HELD_BYTES) -> Iterator[tuple[TextBlock, np.ndarray, np.ndarray]]:
    """Each block with its token ids end to end, and where each document's start."""
    cache: dict[bytes, bytes] = {}

    def flush() -> Iterator[tuple[TextBlock, np.ndarray, np.ndarray]]:
        pieces, places = _distinct(held)
        known = list(map(cache.get, pieces))
        new = [i for i, ids in enumerate(known) if ids is None]
        if len(cache) + len(new) > CACHE_PIECES:
            cache.clear()
        for i, ids in zip(new, encode([pieces[i] for i in new]), strict=True):
            known[i] = cache[pieces[i]] = ids
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        table = np.frombuffer(b"".join(known), "<u4")
        for cut, which in zip(held, places, strict=True):
            ids, before = take_spans(table, sizes, which)
            yield cut.block, ids, before[np.searchsorted(cut.starts, cut.block.bounds)]

    held, size = [], 0
    for block in blocks:
        held.append(_cut(block))
        size += len(block.data)
        if size >= held_bytes:
            yield from flush()
            held, size = [], 0
    if held:
        yield from flush()
