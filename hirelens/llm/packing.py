"""Best-fit packing of documents into training sequences.

Best-fit places each piece, longest first, into the fullest sequence that still
has room. Pieces of one length are interchangeable, so the placement is worked
out on a histogram of lengths: its size depends on the sequence length alone,
never on the number of documents. Documents then take the planned places by
joining on their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tiktoken import Encoding

from hirelens.llm.merge_replay import SPLIT_PATTERN
from hirelens.llm.pieces import encode_blocks
from hirelens.llm.storage import limit_batches, stored
from hirelens.llm.textarrays import text_blocks
from hirelens.sources.tables import table_path

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

#: Text that a task cuts into pieces, and encodes, at a time. Larger parts save little work and take much memory.
BLOCK_BYTES = 512 << 10
HELD_BYTES = 2 << 20

PLAN_DDL = "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, used long"


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing places for ``counts[length]`` pieces of each length.

    A row places the pieces ranked ``from_rank`` to ``to_rank`` of one length:
    ``per_sequence`` each into consecutive sequences that hold ``used`` tokens.
    Sequences with the same content stay together in runs, so there are a few
    rows for each length.
    """
    rows = []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    sequences = 0
    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        left, rank = counts[length], 0
        for room in [r for r in sorted(runs) if r >= length and runs[r]] + [capacity]:
            each = room // length
            while left:
                if room == capacity:
                    first, n = sequences, -(-left // each)
                    sequences += n
                elif runs[room]:
                    first, n = runs[room].pop()
                else:
                    break
                full = min(n, left // each)
                for begin, many, placed in ((first, full, each), (first + full, 1, left - full * each)):
                    if many and placed and begin < first + n:
                        rows.append((length, rank, rank + many * placed, begin, placed, capacity - room))
                        runs[room - placed * length].append((begin, many))
                        rank += many * placed
                        left -= many * placed
                        n_done = begin + many - first
                    if not left:
                        break
                if n_done < n:
                    runs[room].append((first + n_done, n - n_done))
    return rows


def byte_vocabulary(tokenizer_file: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file of the ``tokenizers`` library.

    The file writes each byte as a printable character: itself where it is
    printable, or else one from U+0100 on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    as_byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(map(as_byte.__getitem__, token)): i for token, i in vocabulary.items() if all(c in as_byte for c in token)}


def _tokenize(batches: Iterable[pa.RecordBatch], vocabulary, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    model = Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})

    def encode(pieces: list[bytes]) -> list[bytes]:
        return [array("I", model.encode_ordinary(piece.decode())).tobytes() for piece in pieces]

    task = TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    for block, ids, first in encode_blocks(text_blocks(batches, block_bytes=BLOCK_BYTES), encode, HELD_BYTES):
        rows = defaultdict(list)
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            tokens = np.append(ids[a:b], np.uint32(SEPARATOR_ID))
            start, end, piece = 0, len(tokens) % capacity or capacity, 0
            while start < len(tokens):
                part = tokens[start:end].astype("<u4").tobytes()
                for name, value in (("row", i), ("piece", piece), ("start", start), ("length", end - start),
                                    ("ids_crc32", crc32(part)), ("nth", int(seen[end - start]))):
                    rows[name].append(value)
                if with_ids:
                    rows["token_ids"].append(part)
                seen[end - start] += 1
                start, end, piece = end, end + capacity, piece + 1
        out = {"doc_id": block.rows.column("doc_id").take(pa.array(rows["row"], pa.int64())), "piece": pa.array(rows["piece"], pa.int32())}
        out |= {name: pa.array(rows[name], pa.int64()) for name in ("start", "length", "ids_crc32", "nth")}
        out["task"] = pa.array(np.full(len(rows["row"]), task, np.int32))
        if with_ids:
            out["token_ids"] = pa.array(rows["token_ids"], pa.binary())
        yield pa.RecordBatch.from_pydict(out)


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """Tokenize whole documents and give each piece a place in a sequence.

    Every document ends with one separator token. Documents longer than a
    sequence are cut into full sequences; their first piece takes the rest.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` and ``length``
    in the document's tokens, ``ids_crc32``, ``sequence_id``, ``offset`` and,
    unless ``with_ids`` is false, ``token_ids`` (little-endian 32-bit).

    Null and empty texts are documents of one separator. Repeated rows and null
    ids are packed like any other row. An empty table gives an empty one.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    vocabulary = spark.sparkContext.broadcast(byte_vocabulary(tokenizer_file))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    ddl = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, nth long, task int" + ", token_ids binary" * with_ids
    pieces = stored(documents.select("doc_id", "text").mapInArrow(
        partial(_tokenize, vocabulary=vocabulary, capacity=sequence_tokens, with_ids=with_ids), ddl), "packing")

    # A piece's rank within its length: those of earlier tasks, then its own count in its task.
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = F.broadcast(spark.createDataFrame(plan_sequences(counts, sequence_tokens), PLAN_DDL))

    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    place = F.col("rank") - F.col("from_rank")
    placed = ranked.join(plan, "length").where("rank >= from_rank and rank < to_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("used") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
        *["token_ids"] * with_ids)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens stand in packed sequences of 2,048 tokens."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)
