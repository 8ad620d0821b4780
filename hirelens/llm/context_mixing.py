"""Language-model scores by context mixing: of a word's spelling, and of words in their place.

The spelling model predicts a word bit by bit. Each bit has several predictors,
one for each context: the last few bytes of the word or all of it so far, some
together with the manner of the text before the word, which tells languages
apart. A predictor looks its context up in a hashed table of how often a 0 or a
1 came next. Their log-odds are added with weights that depend on how well the
longest context is known, and a last table corrects the result where it has
been off. Words repeat, and many begin alike, so the tables are filled from the
corpus's word counts, and a beginning that words share is spelled once.

Each token is then predicted where it stands, from how often it came anywhere,
after the same last bytes of text, after the same word and after the same two
words. Every longer context is mixed with the prediction of the one before it,
and counts for more the more often it was seen; the first is mixed with the
spelling. These counts grow with the corpus: groups of documents send each of
their contexts to the task that adds it up, and get its total back. Contexts travel as
sorted fingerprints, of which only the distances are written.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hirelens.llm.exchange import bucket_count, first_of_run
from hirelens.llm.storage import limit_batches, stored
from hirelens.llm.textarrays import BYTE_VALUES, FOLDED_BYTES, TextBlock, free_memory, mix, span_hashes, text_blocks
from hirelens.sources.tables import table_path

_ALL = 1 << 30
#: Bytes of context within the word, and whether the manner counts too.
CONTEXTS = ((2, False), (3, False), (4, False), (6, False), (_ALL, False), (3, True), (_ALL, True))
TABLE_BITS = 20
GATES = 16
STEPS = 24  # of the correction table, one for each unit of log-odds
LEARNING_RATE = 0.05
#: Bytes of text before a word that are a context, whatever words they belong to.
LAST_BYTES = 4
#: A shorter context's prediction counts as so many sightings of the longer one. The training texts choose.
STRENGTHS = (1, 4, 16, 64, 256, 1024, 4096)

SPACE, END = b" \n"  # close a word, and stand for a text's end; no word holds them
_SPELLED_BYTES = 2 << 20
_CHUNK_STEPS = 1 << 14
_ONLINE_BYTES = 1 << 15
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_ONE = np.uint64(1)


def squeeze(numbers: np.ndarray) -> bytes:
    """Unsigned integers, mostly small, in few bytes: all lowest bytes first, then the next higher ones."""
    size = (int(numbers.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:size])
    return np.array([len(numbers), size], "<u8").tobytes() + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def expand(squeezed: bytes) -> np.ndarray:
    """The integers that ``squeeze`` was given."""
    n, size = np.frombuffer(squeezed, "<u8", 2).tolist()
    out = np.zeros((n, 8), np.uint8)
    if n and size:
        out[:, :size] = np.frombuffer(pa.Codec("zstd").decompress(squeezed[16:], n * size), np.uint8).reshape(size, n).T
    return out.view("<u8").ravel()


def sorting_order(keys: np.ndarray) -> np.ndarray:
    """The order that sorts unsigned integers.

    Their highest bits are sorted together with their places, several times
    faster than by ``argsort``; what those leave undecided is put right after.
    """
    place = np.uint64(len(keys).bit_length())
    spare = np.uint64(64 - int(keys.max(initial=0)).bit_length())
    high = keys << spare >> place << place
    high |= np.arange(len(keys), dtype=np.uint64)
    high.sort()
    order = (high & ((_ONE << place) - _ONE)).astype(np.int64)
    found = keys[order]
    return order[np.argsort(found, kind="stable")] if (found[1:] < found[:-1]).any() else order


@dataclass
class Spellings:
    """Words end to end, each closed by a space (an end token stands alone), and the manner of the text before them."""

    data: np.ndarray
    manner: np.ndarray

    def bounds(self) -> np.ndarray:
        return np.r_[0, np.flatnonzero((self.data == SPACE) | (self.data == END)) + 1]

    def prints(self) -> np.ndarray:
        """Fingerprints of the words alone."""
        bounds = self.bounds()
        return span_hashes(BYTE_VALUES[self.data], bounds[:-1], bounds[1:] - 1)

    def parts(self, size: int) -> Iterator[tuple[slice, Spellings]]:
        """About so many bytes at a time, and which words they are."""
        bounds = self.bounds()
        cuts = np.unique(np.r_[np.searchsorted(bounds, np.arange(0, len(self.data), size)), len(self.manner)]).tolist()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield slice(a, b), Spellings(self.data[bounds[a]:bounds[b]], self.manner[a:b])


def _spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the spans, end to end."""
    return data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


@dataclass
class _Steps:
    """The distinct steps of spelling some words: a next byte after the same beginning and manner."""

    contexts: np.ndarray  # (predictors, steps)
    byte: np.ndarray
    which: np.ndarray  # the step at each byte of the words
    word: np.ndarray

    def bits(self, steps: slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each bit of these steps: the cells of all predictors, and the bits."""
        contexts, byte = self.contexts[:, steps], self.byte[steps].astype(np.int64)
        for bit in range(8):
            node = (1 << bit | byte >> (8 - bit)).astype(np.uint64) * _FIRST
            yield (((contexts + node) * _SECOND) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), byte >> (7 - bit) & 1


def _steps(spellings: Spellings) -> _Steps:
    data, bounds = spellings.data, spellings.bounds()
    word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    values, begin = BYTE_VALUES[data], bounds[word]
    before = mix(spellings.manner.astype(np.uint64) + _ONE)[word]
    which, found = pd.factorize((span_hashes(values, begin, np.arange(len(data))) + before) * _SECOND + values)
    at = np.empty(len(found), np.int64)
    at[which[::-1]] = np.arange(len(data) - 1, -1, -1)
    begin, before = begin[at], before[at]
    spans = {order: span_hashes(values, np.maximum(begin, at - order), at) for order, _ in CONTEXTS}
    return _Steps(np.array([spans[order] + before if with_manner else spans[order] for order, with_manner in CONTEXTS]), data[at], which, word)


def _slices(n: int, size: int) -> Iterator[slice]:
    return (slice(first, first + size) for first in range(0, n, size))


_VOCABULARY_DDL = "bucket int, words binary, manner binary, n binary, tokens long, known long, once long"


def _vocabulary_rows(bucket: list[int], words: list[np.ndarray], manner: list[np.ndarray], n: list[np.ndarray], sums: tuple[int, int, int] = (0, 0, 0)) -> pa.RecordBatch:
    columns = [pa.array(bucket, pa.int32()), *(pa.array(list(map(squeeze, part)), pa.binary()) for part in (words, manner, n)), *(pa.array([x] * len(bucket), pa.int64()) for x in sums)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "words", "manner", "n", "tokens", "known", "once"])


def _spelled(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[_Steps, np.ndarray]]:
    """The steps of so many bytes of the vocabulary at a time, and how often the corpus takes each."""
    def steps() -> Iterator[tuple[_Steps, np.ndarray]]:
        data, manner, n = map(np.concatenate, zip(*held, strict=True))
        for part, words in Spellings(data.astype(np.uint8), manner).parts(size):
            found = _steps(words)
            yield found, np.bincount(found.which, n[part][found.word])

    held = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("words", "manner", "n")), strict=True):
            held.append([expand(part) for part in row])
            if sum(len(words) for words, _, _ in held) >= _SPELLED_BYTES:
                yield from steps()
                held = []
    if held:
        yield from steps()
    free_memory()


_TABLE_DDL = "part int, counts binary"
_PART_CELLS = 1 << 16
_TABLE_WORDS = 2_000_000  # spelled by one task, whose tables take about as much room


def _count_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's share of the tables: how often each cell saw a 0 and a 1."""
    table = np.zeros((len(CONTEXTS), 2 << TABLE_BITS))
    for steps, n in _spelled(batches, 2 * _SPELLED_BYTES):
        for some in _slices(len(n), _CHUNK_STEPS):
            for cells, bit in steps.bits(some):
                for i, row in enumerate(cells + (bit << TABLE_BITS)):
                    np.add.at(table[i], row, n[some])
    parts = table.reshape(-1, _PART_CELLS)
    some = np.flatnonzero(parts.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([squeeze(parts[i]) for i in some], pa.binary())], ["part", "counts"])


def _add_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + expand(counts)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(map(squeeze, sums.values())), pa.binary())], ["part", "counts"])


def _gate_of(total: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(total + 1), GATES - 1).astype(np.uint8)


def _odds(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    return np.log((np.maximum(ones, 0) + np.float32(0.4)) / (np.maximum(zeros, 0) + np.float32(0.4)))


@dataclass
class BitCounts:
    """How often each predictor's cells saw a 0 and a 1. They travel squeezed; each worker expands them once."""

    parts: dict[int, bytes]

    def _counts(self) -> np.ndarray:
        table = np.zeros((len(CONTEXTS) * (2 << TABLE_BITS) // _PART_CELLS, _PART_CELLS), np.float32)
        for part, counts in self.parts.items():
            table[part] = expand(counts)
        return table.reshape(len(CONTEXTS), 2, 1 << TABLE_BITS)

    @cached_property
    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds by predictor and cell, and the gate by cell of the longest context."""
        counts = self._counts()
        return _odds(counts[:, 1], counts[:, 0]), _gate_of(counts[-1].sum(axis=0))

    @cached_property
    def without_own(self) -> tuple[np.ndarray, np.ndarray]:
        """The same for a bit that has been counted itself, by that bit and cell."""
        counts = self._counts()
        odds = np.stack([_odds(counts[:, 1], counts[:, 0] - 1), _odds(counts[:, 1] - 1, counts[:, 0])], axis=1)
        return odds.reshape(len(CONTEXTS), -1), _gate_of(np.maximum(counts[-1].sum(axis=0) - 1, 0))


def _step(x: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(x), -STEPS, STEPS).astype(np.int64) + STEPS


def _mix_online(batches: Iterable[pa.RecordBatch], counts: Broadcast) -> Iterator[pa.RecordBatch]:
    """Learn the weights while predicting, word after word.

    Each occurrence is taken out of the counts before they predict it.
    """
    odds, gates = counts.value.without_own
    weights = np.full((GATES, len(CONTEXTS) + 1), 0.25)
    weights[:, -1] = 0
    steepness = np.full_like(weights, 1e-4)  # squared slopes so far: steep directions take smaller steps
    outcomes = np.zeros((2, GATES, 2 * STEPS + 1))
    seen = np.zeros(GATES)
    for steps, weight in _spelled(batches, _ONLINE_BYTES):
        for cells, bit in steps.bits(slice(None)):
            inputs = [*(odds[i].take(row) for i, row in enumerate(cells + (bit << TABLE_BITS))), np.ones(len(bit), np.float32)]
            gate = gates.take(cells[-1])
            x = sum(by_gate.take(gate) * row for by_gate, row in zip(weights.T.astype(np.float32), inputs, strict=True))
            error = (bit - 1 / (1 + np.exp(-np.clip(x, -30, 30)))) * weight
            total = np.bincount(gate, weight, GATES)
            slope = np.array([np.bincount(gate, error * row, GATES) for row in inputs]).T / np.maximum(total, 1)[:, None]
            steepness += slope**2
            weights += LEARNING_RATE * slope / np.sqrt(steepness)
            seen += total
            flat = (bit * GATES + gate) * (2 * STEPS + 1) + _step(x)
            outcomes += np.bincount(flat, weight, outcomes.size).reshape(outcomes.shape)
    sums = np.concatenate([(weights * seen[:, None]).ravel(), seen, outcomes.ravel()])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "total"])


@dataclass
class MixingModel:
    """What each cell saw, weights by gate, and the correction."""

    counts: Broadcast
    weights: np.ndarray  # (gates, predictors + 1)
    correction: np.ndarray  # (gates, 2 * STEPS + 1)


def fit_mixing_model(vocabulary: DataFrame, words: int) -> MixingModel:
    """Learn a model from a vocabulary of about so many words.

    Its size is fixed by ``TABLE_BITS``: about 30 MB. The driver receives one
    such table, squeezed, and a few numbers.
    """
    few = vocabulary.coalesce(max(1, words // _TABLE_WORDS))
    tables = few.mapInArrow(_count_bits, _TABLE_DDL).repartition("part").mapInArrow(_add_tables, _TABLE_DDL)
    counts = vocabulary.sparkSession.sparkContext.broadcast(BitCounts({row.part: row.counts for row in tables.collect()}))
    sums = np.zeros(GATES * (len(CONTEXTS) + 2) + 2 * GATES * (2 * STEPS + 1))
    for place, total in few.mapInArrow(partial(_mix_online, counts=counts), "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    weights, seen, outcomes = np.split(sums, [GATES * (len(CONTEXTS) + 1), GATES * (len(CONTEXTS) + 2)])
    outcomes = outcomes.reshape(2, GATES, -1) + 1
    observed = np.log(outcomes[1] / outcomes[0])
    trust = outcomes.sum(axis=0) / (outcomes.sum(axis=0) + 1000)
    return MixingModel(counts, weights.reshape(GATES, -1) / (seen + 1e-9)[:, None], 0.5 * trust * (observed - np.arange(-STEPS, STEPS + 1)))


def word_scores(model: MixingModel, spellings: Spellings) -> np.ndarray:
    """log10 probability of each word after a text of this manner."""
    odds, gates = model.counts.value.known
    weights, correction = np.ascontiguousarray(model.weights.T, np.float32), model.correction.ravel().astype(np.float32)
    scores = np.empty(len(spellings.manner))
    for part, words in spellings.parts(_SPELLED_BYTES // 2):
        steps = _steps(words)
        by_step = np.empty(len(steps.byte))
        for some in _slices(len(by_step), _CHUNK_STEPS):
            rarity = np.ones(len(by_step[some]))
            for cells, bit in steps.bits(some):
                gate = gates.take(cells[-1]).astype(np.int64)
                x = weights[-1].take(gate)
                for i, row in enumerate(cells):
                    x += weights[i].take(gate) * odds[i].take(row)
                x += correction.take(gate * (2 * STEPS + 1) + _step(x))
                rarity *= 1 + np.exp(np.minimum(np.where(bit == 1, -x, x), np.float32(80)))
            by_step[some] = -np.log(rarity)
        scores[part] = np.bincount(steps.word, by_step[steps.which], len(words.manner)) / np.log(10)
    return scores


def _manners(data: np.ndarray, doc_start: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The text before each position: its last accented letter, and whether a symbol ended the last word.

    Letters beyond ASCII differ between languages. Both are read within the
    document, so a text's first words come after nothing.
    """
    places = np.arange(len(data) + 1)
    latest = np.zeros(len(data) + 1, np.int64)
    latest[1:] = np.maximum.accumulate(np.where((data & 0xC0) == 0x80, places[1:], 0))
    accented = latest[at] > doc_start
    letter = np.where(accented, (data[np.maximum(latest[at] - 1, 0)] & 15).astype(np.int64) + 1, 0)
    before = data[np.maximum(at - 2, 0)]
    return letter * 2 + ((at - 2 >= doc_start) & _SYMBOL[before])

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"!#$%&*|<>=+/^~")] = True

_GROUP_BYTES = 8 << 20  # the contexts of a group take many times as much memory


def _groups(batches: Iterable[pa.RecordBatch], size: int = _GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Some megabytes of documents at a time."""
    held, n = [], 0
    for block in text_blocks(batches):
        held.append(block.rows)
        n += len(block.data)
        if n >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


@dataclass
class _Tokens:
    """A group's tokens in their places, each document's end included."""

    data: np.ndarray  # all texts in lower case
    sizes: np.ndarray  # of the texts
    doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prints: np.ndarray  # of the word; an end is an empty one
    last: np.ndarray  # of the last bytes before it
    manner: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Which distinct word and manner stands where, and where each stands first."""
        which, found = pd.factorize(self.prints ^ mix(self.manner.astype(np.uint64) + _ONE))
        first = np.empty(len(found), np.int64)
        first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
        return which, first

    def spellings(self, at: np.ndarray) -> Spellings:
        """How the tokens at these places are spelled."""
        sizes = self.ends[at] - self.starts[at] + 1
        closed = _spans(np.r_[self.data, np.uint8(0)], self.starts[at], sizes)
        closed[np.cumsum(sizes) - 1] = np.where(sizes > 1, SPACE, END)
        return Spellings(closed, self.manner[at])


def _block_tokens(block: TextBlock) -> tuple[np.ndarray, ...]:
    data = FOLDED_BYTES[block.data]
    word_starts, word_ends, word_doc = block.words()
    place, end = np.arange(len(word_doc)) + word_doc, np.cumsum(np.bincount(word_doc, minlength=len(block)) + 1) - 1
    starts, ends, doc = (np.empty(len(place) + len(end), np.int64) for _ in range(3))
    starts[place], ends[place], doc[place] = word_starts, word_ends, word_doc
    starts[end], ends[end], doc[end] = block.bounds[1:], block.bounds[1:], np.arange(len(block))
    before = np.maximum(starts - LAST_BYTES, block.bounds[doc])
    prints = span_hashes(BYTE_VALUES[data], np.r_[starts, before], np.r_[ends, starts])
    return data, np.diff(block.bounds), doc, starts, ends, *np.split(prints, 2), _manners(data, block.bounds[doc], starts).astype(np.uint8)


def _tokens(group: pa.RecordBatch) -> _Tokens:
    """Read block by block, since fingerprints take many times a block's memory."""
    parts, documents, size = [], 0, 0
    for block in text_blocks([group]):
        data, sizes, doc, starts, ends, *rest = _block_tokens(block)
        parts.append((data, sizes, doc + documents, starts + size, ends + size, *rest))
        documents, size = documents + len(block), size + len(data)
    return _Tokens(*map(np.concatenate, zip(*parts, strict=True)))


def _bucket_bounds(keys: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """Where each bucket's equal share of all possible keys begins in sorted ones, and where the last ends."""
    return np.r_[np.searchsorted(keys, np.array([(b << bits) // buckets for b in range(buckets)], np.uint64)), len(keys)]


def _count_words(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        tokens = _tokens(group)
        which, first = tokens.distinct()
        order = sorting_order(tokens.prints[first])
        first, n = first[order], np.bincount(which)[order]
        spellings, cuts = tokens.spellings(first), _bucket_bounds(tokens.prints[first], 64, buckets)
        bounds = spellings.bounds()
        some = np.flatnonzero(np.diff(cuts)).tolist()
        parts = [slice(cuts[b], cuts[b + 1]) for b in some]
        yield _vocabulary_rows(some, [spellings.data[bounds[p.start]:bounds[p.stop]] for p in parts], [spellings.manner[p] for p in parts], [n[p] for p in parts])


def _by_bucket(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[int, list[tuple]]]:
    """All rows of one bucket after the other, from sorted rows."""
    held, last = [], None
    for batch in batches:
        for bucket, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", *columns)), strict=True):
            if held and bucket != last:
                yield last, held
                held = []
            held.append(row)
            last = bucket
    if held:
        yield last, held
    free_memory()


def _add_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each bucket's distinct words by manner, and how many tokens, words and words seen once it has."""
    for bucket, rows in _by_bucket(batches, ["words", "manner", "n"]):
        data, manner, n = (np.concatenate([expand(part) for part in column]) for column in zip(*rows, strict=True))
        spellings = Spellings(data.astype(np.uint8), manner)
        prints, bounds = spellings.prints(), spellings.bounds()
        which, found = pd.factorize(prints ^ mix(manner + _ONE))
        first = np.empty(len(found), np.int64)
        first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
        by_word = np.bincount(pd.factorize(prints)[0], n)
        yield _vocabulary_rows([bucket], [_spans(spellings.data, bounds[first], np.diff(bounds)[first])], [manner[first]], [np.bincount(which, n)],
                               (int(n.sum()), len(by_word), int((by_word == 1).sum())))


def context_buckets(groups: int, least: int) -> int:
    """How many buckets the contexts of so many groups are dealt to.

    A task adds up one bucket at a time, in memory. So buckets grow in number
    with the corpus, not in size: none gets more than two groups' worth.
    """
    return max(least, -(-groups // 2))


def context_bits(tokens: int) -> int:
    """Bits of a context's fingerprint, in a corpus of so many tokens.

    They grow with the corpus, so that a context is taken for another one in
    less than one of 250,000 cases at any size.
    """
    return min(63, tokens.bit_length() + 18)


_WORD_BITS = 63


def _contexts(tokens: _Tokens, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Of all tokens: word, last bytes, those and word, two words, three words; and the bits of their fingerprints."""
    word, last = tokens.prints, tokens.last
    # A text begins after the end of another.
    end = span_hashes(BYTE_VALUES[:0], np.zeros(1, np.int64), np.zeros(1, np.int64))
    one = np.r_[end, word[:-1]]
    two = np.r_[end, one[:-1]]
    yield _WORD_BITS, mix(word + _FIRST) >> np.uint64(64 - _WORD_BITS)
    for kind in (last + _SECOND, last * _SECOND + word, one * _FIRST + word, mix(two * _FIRST + one) * _SECOND + word):
        yield bits, mix(kind) >> np.uint64(64 - bits)


_GROUP_DDL = "group long, documents binary"
_CONTEXTS_DDL = "group long, bucket int, contexts binary, n binary"
_TOTALS_DDL = "group long, bucket int, totals binary"


def _pack_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A group of documents in one row, so that it can be read again as the same group."""
    first = TaskContext.get().partitionId() << 32
    for i, group in enumerate(_groups(batches)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, group.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
            stream.write_batch(group)
        yield pa.RecordBatch.from_arrays([pa.array([first + i]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["group", "documents"])


def _unpacked(documents: bytes) -> tuple[pa.RecordBatch, _Tokens, np.ndarray]:
    """A group's rows and tokens, and which of its documents the model learns from."""
    [group] = pa.ipc.open_stream(documents)
    return group, _tokens(group), ~group.column("held_out").to_numpy(zero_copy_only=False).astype(bool)


def _send_contexts(batches: Iterable[pa.RecordBatch], bits: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Each group's distinct contexts in order, and how often its training texts have them."""
    for batch in batches:
        for group, documents in zip(batch.column("group").to_pylist(), batch.column("documents").to_pylist(), strict=True):
            _, tokens, training = _unpacked(documents)
            own = training[tokens.doc].astype(np.uint64)
            for kind, (width, keys) in enumerate(_contexts(tokens, bits)):
                both = np.sort(keys << _ONE | own)
                keys = both >> _ONE
                first = np.flatnonzero(first_of_run(keys))
                keys, n = keys[first], np.add.reduceat(both & _ONE, first)
                cuts = _bucket_bounds(keys, width, buckets)
                some = np.flatnonzero(np.diff(cuts))
                parts = [slice(cuts[b], cuts[b + 1]) for b in some]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(some), group)), pa.array((some + kind * buckets).astype(np.int32)),
                    pa.array([squeeze(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()), pa.array([squeeze(n[p]) for p in parts], pa.binary())],
                    ["group", "bucket", "contexts", "n"])
            del tokens, training, own, both, keys, first, n
            free_memory()


def _add_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group, the totals of the contexts it sent, in their order."""
    for bucket, rows in _by_bucket(batches, ["group", "contexts", "n"]):
        groups, contexts, n = zip(*rows, strict=True)
        sent = [np.cumsum(expand(c), dtype=np.uint64) for c in contexts]
        keys = np.concatenate(sent)
        order = sorting_order(keys)
        new = first_of_run(keys[order])
        totals = np.empty(len(keys), np.uint64)
        totals[order] = np.add.reduceat(np.concatenate([expand(part) for part in n])[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        parts = np.split(totals, np.cumsum([len(s) for s in sent])[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array([bucket] * len(rows), pa.int32()), pa.array(list(map(squeeze, parts)), pa.binary())], ["group", "bucket", "totals"])


def _counts_in_place(tokens: _Tokens, totals: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """How often the training texts have each token's contexts, by kind."""
    done = 0
    for _, keys in _contexts(tokens, bits):
        order = sorting_order(keys)
        rank = np.cumsum(first_of_run(keys[order])) - 1
        counts = np.empty(len(keys), np.int64)
        counts[order] = totals[done:done + rank[-1] + 1][rank]
        done += rank[-1] + 1
        yield counts


def _score_places(tokens: _Tokens, training: np.ndarray, counts: Iterable[np.ndarray], spelled: np.ndarray, n: int, once: int) -> np.ndarray:
    """log10 probability of each document for each of ``STRENGTHS``.

    A training text's tokens are taken out of the counts that predict them.
    """
    own = training[tokens.doc].astype(np.int64)
    is_first = first_of_run(tokens.doc)
    word, last, last_word, pair, triple = counts
    # What came before has been counted as often as it was followed by any token.
    ends = word[np.r_[is_first[1:], True]][0]
    after_one = np.where(is_first, ends, np.r_[0, word[:-1]])
    after_two = np.where(is_first, 0, np.r_[0, pair[:-1]])
    triple = np.where(is_first, own, triple)
    known = (word - own + once * 10**spelled) / (n - own + once)
    longer = [((seen - own).astype(float), (context - own).astype(float)) for seen, context in ((last_word, last), (pair, after_one), (triple, np.maximum(after_two, own)))]
    out = []
    for strength in STRENGTHS:
        p = known
        for seen, context in longer:
            p = (seen + strength * p) / (context + strength)
        out.append(np.bincount(tokens.doc, np.log10(np.maximum(p, 1e-300)), len(training)))
    return np.array(out).T


def _score_group(documents: bytes, totals: list[bytes], model: MixingModel, bits: int, n: int, once: int) -> pa.Table:
    rows, tokens, training = _unpacked(documents)
    counts = list(_counts_in_place(tokens, np.concatenate([expand(part) for part in totals]), bits))
    which, first = tokens.distinct()
    spelled = word_scores(model, tokens.spellings(first))[which]
    scores = _score_places(tokens, training, counts, spelled, n, once)
    word, size = counts[0], len(training)
    sums = [np.bincount(tokens.doc, minlength=size), np.bincount(tokens.doc, word > 0, size).astype(np.int64), np.bincount(tokens.doc, np.log10(word + 0.1), size),
            tokens.sizes]
    return pa.Table.from_arrays([rows.column("doc_id"), rows.column("held_out"), *map(pa.array, sums), pa.array(list(scores), pa.list_(pa.float64()))],
                                ["doc_id", "held_out", "n_tokens", "n_known", "base_sum", "n_bytes", "scores"])


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score whole texts with a model of those that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known``, ``train_tokens``, ``base_score`` (log10 probability under
    smoothed word counts), ``score`` (under the mixing model) and
    ``bits_per_byte``.

    Null and empty texts are one end token. Repeated rows get equal scores. A
    null id takes part like any other. Without training texts all words are
    unknown. An empty table gives an empty one.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    docs = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = context_buckets(size // _GROUP_BYTES, bucket_count(spark))
    words = docs.where("not held_out").select("text").mapInArrow(partial(_count_words, buckets=buckets), _VOCABULARY_DDL)
    vocabulary = stored(words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_add_words, _VOCABULARY_DDL), "vocabulary")
    n, v, once = vocabulary.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "known", "once"))).first()
    model = fit_mixing_model(vocabulary, v)

    # Both uses of the groups read the same exchange, so texts move once.
    bits, once = context_bits(n), max(1, once)  # as many words are new as were seen once: that much is left to the spelling
    groups = docs.mapInArrow(_pack_groups, _GROUP_DDL).repartition(bucket_count(spark), "group")
    contexts = groups.mapInArrow(partial(_send_contexts, bits=bits, buckets=buckets), _CONTEXTS_DDL)
    totals = contexts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_add_contexts, _TOTALS_DDL)

    def score(group: pa.Table, totals: pa.Table) -> pa.Table:
        [documents] = group.column("documents").to_pylist()
        scores = _score_group(documents, totals.sort_by("bucket").column("totals").to_pylist(), model, bits, n, once)
        free_memory()
        return scores

    scored = stored(groups.groupBy("group").cogroup(totals.groupBy("group")).applyInArrow(
        score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base_sum double, n_bytes long, scores array<double>"), "scored")
    fits = scored.where("not held_out").agg(*(F.sum(F.col("scores")[i]).alias(str(i)) for i in range(len(STRENGTHS)))).first()
    best = max(range(len(STRENGTHS)), key=lambda i: fits[i] or 0)

    return scored.withColumn("score", F.col("scores")[best]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_sum") - F.col("n_tokens") * float(np.log10(n + 0.1 * (v + 1)))).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def tenth_held_out(doc_id: Column) -> Column:
    """A tenth of all rows, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under a model of nine tenths of them."""
    return score_documents(spark.read.parquet(table_path(tables_dir, "documents")), tenth_held_out(F.col("doc_id")))
