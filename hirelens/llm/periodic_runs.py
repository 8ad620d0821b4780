"""Stretches of text that repeat the same words over and over.

A run is a longest possible stretch of words in which each equals the word one
period before it, for at least ``MIN_REPEATS`` periods. Generated and broken
pages are full of them.

Two positions of a text that go on alike for at least their distance lie in a
run of that period. They are found by uniting classes of suffixes, longest
common beginning first. Each class is an ordered set of positions. When two
classes unite, the smaller one's positions enter the larger, and every position
looks at its new neighbours: if one is as near as the two go on alike, they seed
a run. A run's first position and the one a period later always become
neighbours, since anything between them would make the period smaller.

Most words can't be in a run and never enter a class: the few words after each
position of a run return within a period, for as long as the run lasts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hirelens.llm.storage import limit_batches
from hirelens.llm.textarrays import BYTE_VALUES, TextBlock, mix, powers, span_hashes, text_blocks

MIN_LENGTH = 6
MIN_REPEATS = 4
#: Words that a run's beginning and the place a period later share at least.
SHARED = min(max(MIN_LENGTH, MIN_REPEATS * period) - period for period in range(1, MIN_LENGTH + 1))

_RUN = "struct<start: bigint, length: bigint, period: bigint>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Words:
    """The words of some documents, end to end, as numbers that can be compared in stretches."""

    def __init__(self, words: np.ndarray, doc: np.ndarray):
        self.words, self.doc = words, doc
        cuts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        self.begin = np.repeat(cuts, np.diff(np.r_[cuts, len(doc)]))
        self.end = np.repeat(np.r_[cuts[1:], len(doc)], np.diff(np.r_[cuts, len(doc)]))
        self._up, self._down = powers(len(words) + 1)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self._up[:-1], out=self._sums[1:])

    def _stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def alike(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on (or before them), up to ``limit``."""
        found = np.zeros(len(a), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step:
            open_ = np.flatnonzero(found + step <= limit)
            x, y, so_far = a[open_], b[open_], found[open_]
            if forward:
                same = self._stretch(x + so_far, x + so_far + step) == self._stretch(y + so_far, y + so_far + step)
            else:
                same = self._stretch(x - so_far - step, x - so_far) == self._stretch(y - so_far - step, y - so_far)
            found[open_[same]] += step
            step >>= 1
        return found

    def suffix_order(self, positions: np.ndarray) -> np.ndarray:
        """The positions, sorted by document and by what follows them there."""
        n = len(self.words)
        order = np.lexsort((self.words, self.doc))
        new = np.r_[False, (self.words[order][1:] != self.words[order][:-1]) | (self.doc[order][1:] != self.doc[order][:-1])]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        known, longest = 1, int((self.end - self.begin).max(initial=0))
        while known < longest and rank.max() < n - 1:
            beyond = np.zeros(n, np.int64)
            inside = np.flatnonzero(np.arange(n) + known < self.end)
            beyond[inside] = rank[inside + known] + 1
            rank = np.unique(rank * (n + 1) + beyond, return_inverse=True)[1]
            known *= 2
        return positions[np.argsort(rank[positions])]


def _possible(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Positions from which a run could be seen: all those needed to find every run, and few others."""
    n = len(words) - SHARED + 1
    if n < 2:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(doc[:n] == doc[SHARED - 1:])
    grams = span_hashes(words, at, at + SHARED) ^ mix(doc[at].astype(np.uint64) + np.uint64(1))
    again = pd.Series(grams).duplicated(keep=False).to_numpy()
    at, grams = at[again], grams[again]
    order = np.argsort(grams, kind="stable")
    returns = np.flatnonzero(grams[order][1:] == grams[order][:-1])
    distance = np.zeros(n, np.int64)  # to where the same words come next
    distance[at[order[returns]]] = at[order[returns + 1]] - at[order[returns]]

    repeated = np.r_[False, distance > 0, False]
    first, last = np.flatnonzero(repeated[1:] & ~repeated[:-1]), np.flatnonzero(~repeated[1:] & repeated[:-1])
    stretch = np.zeros(n, np.int64)
    stretch[distance > 0] = np.repeat(last - first, last - first)
    near = np.flatnonzero((distance > 0) & (stretch >= (MIN_REPEATS - 1) * distance - SHARED + 1))
    return np.union1d(near, near + distance[near])


def _seeds(order: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """Pairs of positions no further apart than they go on alike, as (position, distance, alike at least).

    ``order`` holds positions in suffix order; ``alike`` tells for each but the
    last how far it agrees with the next.
    """
    joins = np.flatnonzero(alike >= SHARED)
    joins = joins[np.argsort(-alike[joins], kind="stable")]
    parent = list(range(len(order)))
    classes = [[position] for position in order.tolist()]
    seeds = []
    for join, length in zip(joins.tolist(), alike[joins].tolist(), strict=True):
        small, large = join, join + 1
        while parent[small] != small:
            parent[small] = small = parent[parent[small]]
        while parent[large] != large:
            parent[large] = large = parent[parent[large]]
        if len(classes[small]) > len(classes[large]):
            small, large = large, small
        positions = classes[large]
        for position in classes[small]:
            at = bisect_left(positions, position)
            if at and position - positions[at - 1] <= length:
                seeds.append((positions[at - 1], position - positions[at - 1], length))
            if at < len(positions) and positions[at] - position <= length:
                seeds.append((position, positions[at] - position, length))
            positions.insert(at, position)
        parent[small], classes[small] = large, []
    return np.array(seeds, np.int64).reshape(-1, 3)


def _runs(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start and then period."""
    possible = _possible(words, doc)
    if not len(possible):
        return possible, possible, possible
    chosen = np.zeros(doc[-1] + 1, bool)
    chosen[doc[possible]] = True
    whole = np.flatnonzero(chosen[doc])  # all words of documents that may have a run
    text = _Words(words[whole], doc[whole])
    order = text.suffix_order(np.searchsorted(whole, possible))
    a, b = order[:-1], order[1:]
    limit = np.where(text.doc[a] == text.doc[b], text.end[a] - np.maximum(a, b), 0)
    seeds = _seeds(order, text.alike(a, b, limit))

    # Most positions of a run give the same period and end; one of them is enough.
    position, period, length = seeds.T
    one = np.flatnonzero(~pd.DataFrame({"period": period, "end": position + period + length}).duplicated().to_numpy())
    position, period = position[one], period[one]
    after = position + period
    end = after + text.alike(position, after, text.end[position] - after)
    start = position - text.alike(position, after, position - text.begin[position], forward=False)
    long = end - start >= np.maximum(MIN_LENGTH, MIN_REPEATS * period)
    start, end, period = start[long], end[long], period[long]
    # A stretch that repeats every few words also repeats every multiple of them.
    by_start = np.lexsort((period, end, start))
    start, end, period = start[by_start], end[by_start], period[by_start]
    least = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[least], end[least], period[least]
    by_start = np.lexsort((period, start))
    return whole[start[by_start]], whole[end[by_start] - 1] + 1, period[by_start]


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        yield _collapse_block(block)


def _collapse_block(block: TextBlock) -> pa.RecordBatch:
    starts, ends, doc = block.words()
    first_word = np.searchsorted(doc, np.arange(len(block) + 1))
    run_start, run_end, period = _runs(span_hashes(BYTE_VALUES[block.data], starts, ends), doc)
    dropped = np.zeros(len(starts) + 1, np.int64)
    np.add.at(dropped, run_start + period, 1)
    np.add.at(dropped, run_end, -1)
    keep = np.cumsum(dropped[:-1]) == 0

    of_doc = np.searchsorted(run_start, first_word)  # documents hold runs from one of these to the next
    texts = []
    for i in range(len(block)):
        words = block.text(i).split()
        texts.append(b" ".join(compress(words, keep[first_word[i]:first_word[i + 1]].tolist()) if of_doc[i] < of_doc[i + 1] else words))
    begin = first_word[doc[run_start]] if len(run_start) else run_start
    runs = pa.StructArray.from_arrays([pa.array(run_start - begin), pa.array(run_end - run_start), pa.array(period)], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(of_doc, pa.int32()), runs).cast(_RUN_TYPE),
                                       pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """All runs of every text, and the text with only the first period of each.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. One
    row per document: ``doc_id``, ``runs`` (``start``, ``length`` and ``period``
    in words, by start and then period) and ``collapsed``, the words left,
    joined by one space.

    Null and empty texts have no words and no runs. Repeated rows and null ids
    are treated like any other row. An empty table gives an empty one. A text is
    worked on whole, in one task.
    """
    limit_batches(documents.sparkSession)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_collapse, f"doc_id {id_type}, runs array<{_RUN}>, collapsed string")


def _utf8_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_summary(collapsed: DataFrame) -> DataFrame:
    """How repetitive each document is: its number of runs, its longest one, and digests of all runs and of what is left."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        _utf8_sha256(F.array_join(lines, "")).alias("runs_sha256"), _utf8_sha256(F.col("collapsed")).alias("collapsed_sha256"))
