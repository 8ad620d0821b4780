"""Removal of word passages that occur earlier in the corpus.

A window is a fixed number of consecutive words of one document. Every word
that lies in a window whose word sequence also starts earlier (in a document
with a smaller id, or further up in the same one) is removed.

1. Count-min prefilter. Each window is represented by the smallest fingerprint
   among its runs of ``GRAM`` words. Tasks sketch the positions so chosen; the
   merged sketch never counts too few, so a window it puts below two is unique.
2. Only the other windows are shuffled and grouped exactly. A task sends the
   first occurrence it has seen of each, so a passage that millions of documents
   share reaches its group once per task.
3. The starts of later occurrences go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelens.llm.exchange import (PACKED_DDL, bucket_count, deal, first_of_run, gathered, pack, whole_buckets)
from hirelens.llm.repeat_filter import CELL_DDL, cell_batches, filter_bits, hit_again, repeated_cells
from hirelens.llm.storage import limit_batches
from hirelens.llm.textarrays import BYTE_VALUES, TextBlock, mix, span_hashes, text_blocks
from hirelens.sources.tables import table_path

WINDOW_WORDS = 20
GRAM = 8
SKETCH_ROWS = 2

#: One window: fingerprint, document, part of the text's hash, first word.
_WINDOW = np.dtype([("key", "<u8"), ("doc", "<i8"), ("text", "<u4"), ("start", "<u4")])
#: A document's share of the result: key deals it out.
_START = np.dtype([("key", "<u8"), ("doc", "<i8"), ("text", "<u4"), ("start", "<u4")])
_DOC_KEY, _TEXT_KEY = "__doc_key", "__text_key"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``width`` values in a row, by doubling."""
    out, span = values, 1
    while span * 2 <= width:
        out, span = pick(out[:-span], out[span:]), span * 2
    rest = width - span
    return pick(out[:-rest], out[rest:]) if rest else out


def _windows(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Valid window starts, their representatives, and the sketched positions' fingerprints."""
    starts, ends, doc = block.words()
    none = np.zeros(0, np.uint64)
    if len(starts) < words:
        return np.zeros(0, np.int64), none, none, none, doc
    word = span_hashes(BYTE_VALUES[block.data], starts, ends)
    gram = min(GRAM, words)
    at = np.arange(len(word) - gram + 1)
    grams = span_hashes(word, at, at + gram)
    width = words - gram + 1
    smallest = _sliding(grams, width, np.minimum)
    valid = doc[:len(word) - words + 1] == doc[words - 1:]
    # A position is sketched if it is the smallest of some window around it.
    around = np.zeros(len(grams) + width - 1, np.uint64)
    around[width - 1:width - 1 + len(smallest)] = np.where(valid, smallest, 0)
    chosen = grams[_sliding(around, width, np.maximum) == grams]
    return np.flatnonzero(valid), smallest[valid], chosen, word, doc


def _cells(fingerprints: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The sketch's cell of each fingerprint in one of its rows."""
    width = np.uint64(bits - 1)
    return (mix(fingerprints + np.uint64(0x9E3779B97F4A7C15 * (row + 1) % 2**64)) >> (np.uint64(64) - width)) + (np.uint64(row) << width)


def _sketch(batches: Iterable[pa.RecordBatch], words: int, bits: int) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for block in text_blocks(batches):
        chosen = _windows(block, words)[2]
        held += [_cells(chosen, row, bits).astype(np.uint32 if bits <= 32 else np.uint64) for row in range(SKETCH_ROWS)]
        n += len(chosen)
        if n > 4_000_000:
            yield from cell_batches(np.concatenate(held).astype(np.uint64))
            held, n = [], 0
    if held:
        yield from cell_batches(np.concatenate(held).astype(np.uint64))


def _later(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted by window, document and start; and which are not their window's first."""
    records = records[np.lexsort((records["start"], records["doc"], records["key"]))]
    new = first_of_run(records["key"])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return records, (records["doc"] != records["doc"][first]) | (records["start"] != records["start"][first])


def _to_documents(records: np.ndarray) -> np.ndarray:
    out = records.astype(_START)
    out["key"] = mix(records["doc"].view(np.uint64) + records["text"].astype(np.uint64))
    return out


_SPLIT_DDL = "later boolean, " + PACKED_DDL


def _flagged(batch: pa.RecordBatch, later: bool) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.full(batch.num_rows, later)), *batch.columns], names=["later", "bucket", "records"])


def _candidates(batches: Iterable[pa.RecordBatch], words: int, bits: int, buckets: int, sketch) -> Iterator[pa.RecordBatch]:
    """Windows that may repeat: the first of each in this task, and the later ones."""

    def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        records, later = _later(np.concatenate(held))
        if later.any():
            yield _flagged(pack([_to_documents(records[later])], buckets), True)
        yield _flagged(pack([records[~later]], buckets), False)

    held, n = [], 0
    for block in text_blocks(batches):
        at, smallest, _, word, doc = _windows(block, words)
        repeated = np.ones(len(at), bool)
        for row in range(SKETCH_ROWS):
            repeated[repeated] = hit_again(sketch.value, _cells(smallest[repeated], row, bits))
        at = at[repeated]
        if not len(at):
            continue
        records = np.empty(len(at), _WINDOW)
        records["key"] = span_hashes(word, at, at + words)
        first_word = np.searchsorted(doc, np.arange(len(block)))
        records["doc"] = block.ids(_DOC_KEY)[doc[at]]
        records["text"] = (block.ids(_TEXT_KEY)[doc[at]] & 0xFFFFFFFF).astype(np.uint32)
        records["start"] = at - first_word[doc[at]]
        held.append(records)
        n += len(at)
        if n >= 1_500_000:
            yield from flush(held)
            held, n = [], 0
    if held:
        yield from flush(held)


def _resolve(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Group the windows exactly; pass on what is known to be later."""

    def firsts() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(0).to_numpy(zero_copy_only=False)
            if known.any():
                passed.append(batch.filter(pa.array(known)).select([1, 2]))
            yield batch.filter(pa.array(~known)).select([1, 2])

    passed: list[pa.RecordBatch] = []

    def starts() -> Iterator[np.ndarray]:
        for records in whole_buckets(firsts(), _WINDOW):
            records, later = _later(records)
            yield _to_documents(records[later])

    for batch in deal(starts(), buckets):
        yield from passed
        passed.clear()
        yield batch
    yield from passed


_REMOVED_DDL = f"{_DOC_KEY} long, {_TEXT_KEY} long, __starts binary"


def _collect_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with the starts of its repeated windows."""
    for records in whole_buckets(batches, _START):
        records = records[np.lexsort((records["start"], records["text"], records["doc"]))]
        cuts = np.flatnonzero(first_of_run(records["doc"], records["text"]))
        ends = np.r_[cuts[1:], len(records)]
        starts = [records["start"][a:b].tobytes() for a, b in zip(cuts.tolist(), ends.tolist(), strict=True)]
        yield pa.record_batch([pa.array(records["doc"][cuts]), pa.array(records["text"][cuts].astype(np.int64)),
                               pa.array(starts, pa.binary())], names=[_DOC_KEY, _TEXT_KEY, "__starts"])


def _remove(batches: Iterable[pa.RecordBatch], words: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, texts = [], [], []
        for text, starts in zip(batch.column("text").cast(pa.binary()), batch.column("__starts"), strict=True):
            parts = (text.as_py() or b"").split()
            gone = np.zeros(len(parts) + 1, np.int32)
            if starts.is_valid:
                first = np.unique(np.frombuffer(starts.as_py(), "<u4"))
                gone[first] += 1
                np.subtract.at(gone, first + words, 1)
            keep = np.cumsum(gone[:-1]) == 0
            total.append(len(parts))
            removed.append(len(parts) - int(keep.sum()))
            texts.append(b" ".join(compress(parts, keep.tolist()) if removed[-1] else parts))
        out = {"doc_id": batch.column("doc_id"), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
               "kept_sha256": pa.array([sha256(t).hexdigest() for t in texts], pa.string())}
        if with_text:
            out["kept_text"] = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_pydict(out)


def remove_repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """Documents without the words of passages that occur earlier in the corpus.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. One
    row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``
    and, unless ``with_text`` is false, ``kept_text`` (kept words joined by one
    space).

    Null and empty texts have no words. A null id counts as smaller than all
    others. Rows that repeat a document id compare by start alone, so exact
    repeats of a row keep the same words. An empty table gives an empty one.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    docs = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).cast("long").alias(_DOC_KEY),
                            F.xxhash64("text").bitwiseAND(0xFFFFFFFF).alias(_TEXT_KEY))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = filter_bits(size // 40, cells_per_key=16)  # about one sketched position in 40 bytes of text
    buckets = bucket_count(spark)
    sketch = repeated_cells(documents.select("text").mapInArrow(partial(_sketch, words=window_words, bits=bits), CELL_DDL), bits)
    windows = docs.select("text", _DOC_KEY, _TEXT_KEY).mapInArrow(
        partial(_candidates, words=window_words, bits=bits, buckets=buckets, sketch=sketch), _SPLIT_DDL)
    later = gathered(windows).mapInArrow(partial(_resolve, buckets=buckets), PACKED_DDL)
    removed = gathered(later).mapInArrow(_collect_starts, _REMOVED_DDL)
    joined = docs.join(removed.hint("shuffle_hash"), [_DOC_KEY, _TEXT_KEY], "left").select("doc_id", "text", "__starts")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(partial(_remove, words=window_words, with_text=with_text),
                             f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text)


def passage_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeated 20-word passages are removed."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeated_passages(documents, WINDOW_WORDS, with_text=False)
