"""A byte transducer for UTF-8 texts, and a hash table for the words it finds.

The transducer is a table: for the kind of byte it last read and the kind of the
next, it says what happens there. A code point begins, or a capital, a symbol or
a word, or a word has just ended. One lookup per byte answers all of it, and a
block of texts is looked up at once.

The hash table holds one span per distinct word of each document. A word whose
slot is taken is compared with the owner byte by byte, and tries the next slot
if they differ. Counts therefore never depend on fingerprints being unique.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hirelens.llm.textarrays import BYTE_VALUES, IS_SPACE, TextBlock, mix, span_hashes

CODE_POINT, CAPITAL, SYMBOL, WORD_BEGINS, WORD_ENDED = (1 << i for i in range(5))
SYMBOLS = b"#$%&*|"

#: Kinds of bytes: white space, letters A-Z, symbols, other first bytes of a character, later ones.
_SPACE, _CAPITAL, _SYMBOL, _OTHER, _LATER = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[0x80:0xC0] = _LATER
_KINDS[0x41:0x5B] = _CAPITAL
_KINDS[list(SYMBOLS)] = _SYMBOL
_KINDS[IS_SPACE] = _SPACE


def _transitions() -> np.ndarray:
    """What happens at a byte, by the kind of the last byte and its own; texts begin after white space."""
    table = np.zeros((5, 5), np.uint8)
    table[:, [_SPACE, _CAPITAL, _SYMBOL, _OTHER]] |= CODE_POINT
    table[:, _CAPITAL] |= CAPITAL
    table[:, _SYMBOL] |= SYMBOL
    table[_SPACE, _CAPITAL:] |= WORD_BEGINS
    table[_CAPITAL:, _SPACE] |= WORD_ENDED
    return table.ravel()


_TRANSITIONS = _transitions()


@dataclass
class Reading:
    """What the transducer met in a block: counts for each document, and every word's place."""

    code_points: np.ndarray
    capitals: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


def read_block(block: TextBlock) -> Reading:
    """Run the transducer over all texts of a block, each from its own beginning to its end."""
    n, bounds = len(block.data), block.bounds
    kinds = np.zeros(n + 1, np.uint8)
    kinds[1:] = _KINDS[block.data]
    last = kinds[:-1].copy()
    last[bounds[:-1][bounds[:-1] < n]] = _SPACE
    met = _TRANSITIONS[last * 5 + kinds[1:]]

    def count(action: int) -> np.ndarray:
        running = np.zeros(n + 1, np.int64)
        np.cumsum((met & action) != 0, out=running[1:])
        return running[bounds[1:]] - running[bounds[:-1]]

    starts = np.flatnonzero(met & WORD_BEGINS)
    # A text's end also ends its last word.
    ended = np.zeros(n + 1, bool)
    ended[:n] = (met & WORD_ENDED) != 0
    written = bounds[1:] > bounds[:-1]
    last_byte = bounds[1:][written] - 1
    ended[last_byte[kinds[last_byte + 1] != _SPACE] + 1] = True
    return Reading(count(CODE_POINT), count(CAPITAL), count(SYMBOL), starts, np.flatnonzero(ended),
                   np.searchsorted(bounds, starts, side="right") - 1)


def _same_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the words ``a`` consist of the same bytes as those in ``b``.

    ``data`` has 8 bytes to spare at its end. Words are compared 8 bytes at a
    time, very long ones at once.
    """
    same = lengths[a] == lengths[b]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    left, done = np.flatnonzero(same), 0
    while len(left) and done < 64:
        rest = np.minimum(lengths[a[left]] - done, 8)
        unused = ((8 - rest) * 8).astype(np.uint64)
        equal = (eight[starts[a[left]] + done] << unused) == (eight[starts[b[left]] + done] << unused)
        same[left[~equal]] = False
        done += 8
        left = left[equal & (lengths[a[left]] > done)]
    for i in left.tolist():
        one, other = (data[starts[w] + done:starts[w] + lengths[w]] for w in (a[i], b[i]))
        same[i] = np.array_equal(one, other)
    return same


def first_occurrences(block: TextBlock, words: Reading, prints: np.ndarray | None = None) -> np.ndarray:
    """Marks each word that its document has not held before.

    ``prints`` are the words' fingerprints, by which they are dealt to slots.
    """
    n = len(words.starts)
    if prints is None:
        prints = span_hashes(BYTE_VALUES[block.data], words.starts, words.ends)
    data, lengths = np.r_[block.data, np.zeros(8, np.uint8)], words.ends - words.starts
    mask = (1 << max(1, (2 * n).bit_length())) - 1
    slot = (mix(prints + words.doc.astype(np.uint64)) & np.uint64(mask)).astype(np.int64)
    owner = np.full(mask + 1, -1)
    new, looking = np.zeros(n, bool), np.arange(n)
    while len(looking):
        at = slot[looking]
        free = owner[at] < 0
        # Several words may want one free slot. The last to write gets it, which is the first in the text.
        owner[at[free][::-1]] = looking[free][::-1]
        found = owner[at]
        new[looking[found == looking]] = True
        met = words.doc[found] == words.doc[looking]
        met[met] = _same_words(data, words.starts, lengths, found[met], looking[met])
        looking = looking[~met]
        slot[looking] = (slot[looking] + 1) & mask
    return new
