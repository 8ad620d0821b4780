"""Byte-level BPE by replaying the merges over a corpus of words.

The words of a task's texts are encoded together. An inverted index maps each
mergeable pair of tokens to its positions in those words; the merges are
applied to all positions at once in rank order, and only the neighbours of a
merged pair are looked up again.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from hirelens.llm.pieces import encode_blocks, take_spans
from hirelens.llm.storage import limit_batches
from hirelens.llm.textarrays import text_blocks
from hirelens.sources.tables import table_path

#: How the vocabulary's authors split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int32(2**31 - 1)


def _sorted_distinct(positions: np.ndarray) -> np.ndarray:
    positions = np.sort(positions)
    return positions[np.r_[True, positions[1:] != positions[:-1]]] if len(positions) else positions


class Vocabulary:
    """Token bytes by rank, and which pairs of tokens merge into which."""

    def __init__(self, rank_file: bytes):
        self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        pairs = {}
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int32)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        #: Tokens that can merge further into a token of lower rank than their own.
        self.goes_lower = np.zeros(len(self.tokens), bool)
        for part in (self.pair_keys >> 32, self.pair_keys & 0xFFFFFFFF):
            self.goes_lower[part[self.pair_ranks < part]] = True
        self.split = regex.compile(SPLIT_PATTERN)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or the largest number."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Token ids of non-empty words, as little-endian 32-bit numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        token = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        n, ends = len(token), np.cumsum(sizes)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        following, preceding = np.arange(1, n + 1), np.arange(-1, n - 1)
        following[ends - 1] = n
        preceding[ends - sizes] = n
        token = np.append(token, 0)
        following, preceding = np.append(following, n), np.append(preceding, n)
        rank = np.full(n + 1, _NONE)  # of the pair that starts here
        alive = np.ones(n + 1, bool)
        index: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def look_up(at: np.ndarray) -> None:
            """Enter the pairs that start at these positions into the index."""
            after = following[at]
            found = np.where(after < n, self.merged(token[at], token[after]), _NONE)
            rank[at] = found
            some = found < _NONE
            at, found = at[some], found[some]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]).tolist()
            for a, b, r in zip(cuts, [*cuts[1:], len(at)], found[cuts].tolist(), strict=True):
                if r in index:
                    index[r].append(at[a:b])
                else:
                    index[r] = [at[a:b]]
                    heappush(heap, r)

        if n:
            look_up(np.arange(n))
        heapify(heap)
        while heap:
            r = heappop(heap)
            at = _sorted_distinct(np.concatenate(index.pop(r)))
            at = at[(rank[at] == r) & alive[at]]
            if not len(at):
                continue
            rest = np.zeros(len(at), bool)
            if len(at) > 1:
                # Of pairs that share a token, every second one merges, from the left.
                chained = np.r_[False, following[at[:-1]] == at[1:]]
                if chained.any():
                    place = np.arange(len(at))
                    rest = (place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 1
                if self.goes_lower[r]:
                    # The merged token may join its neighbour before the word's next such pair does.
                    rest |= np.r_[False, word[at[1:]] == word[at[:-1]]]
            later, at = at[rest], at[~rest]
            right = following[at]
            after = following[right]
            token[at] = r
            alive[right] = False
            following[at] = after
            preceding[after] = at
            before = preceding[at]
            look_up(_sorted_distinct(np.concatenate([at, before[before < n]])))
            later = later[alive[later] & (rank[later] == r)]
            if len(later):
                if r in index:
                    index[r].append(later)
                else:
                    index[r] = [later]
                    heappush(heap, r)
        left = np.flatnonzero(alive[:n])
        ids = token[left].astype("<u4").tobytes()
        cuts = np.searchsorted(left, np.r_[0, ends]).tolist()
        return [ids[4 * a:4 * b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of texts: split them, then encode the distinct words together."""
        split = []
        for piece in pieces:
            text = piece.decode()
            one = text.isalpha() or text[0] == " " and text[1:].isalpha()
            split.append([piece] if one else [part.encode() for part in self.split.findall(text)])
        words = dict.fromkeys(part for parts in split for part in parts)
        encoded = {}
        for word in words:
            if (known := self.ranks.get(word)) is not None:
                encoded[word] = known.to_bytes(4, "little")
        others = [word for word in words if word not in encoded]
        encoded.update(zip(others, self.replay(others), strict=True))
        return [encoded[parts[0]] if len(parts) == 1 else b"".join(map(encoded.__getitem__, parts)) for parts in split]


def _table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(entries), np.uint8), np.fromiter(map(len, entries), np.int64, len(entries))


def decoder(vocabulary: Vocabulary):
    """A function from token ids to the bytes they stand for, and where each begins."""
    return partial(take_spans, *_table(vocabulary.tokens))


def _encode(batches: Iterable[pa.RecordBatch], rank_file, with_ids: bool) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(rank_file.value)
    decode = decoder(vocabulary)
    decimals = partial(take_spans, *_table([b"%d " % i for i in range(len(vocabulary.tokens))]))
    for block, ids, first in encode_blocks(text_blocks(batches), vocabulary.encode):
        n_tokens, digests, decoded, tokens = np.diff(first), [], [], []
        # Few documents at a time: written out, the ids take several times their own size.
        step = 0
        while step < len(block):
            end = max(step + 1, int(np.searchsorted(first, first[step] + 500_000)) - 1)
            part = ids[first[step]:first[end]]
            for out, table in ((digests, decimals), (decoded, decode)):
                flat, before = table(part)
                cuts = before[first[step:end + 1] - first[step]].tolist()
                shorter = 1 if table is decimals else 0  # no space after the last id
                out += [sha256(flat[a:max(a, b - shorter)]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            step = end
        columns = {"doc_id": block.rows.column("doc_id"), "n_tokens": pa.array(n_tokens, pa.int64()),
                   "ids_sha256": pa.array(digests, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
        if with_ids:
            columns["token_ids"] = pa.array([ids[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)], pa.binary())
        yield pa.RecordBatch.from_pydict(columns)


def encode_documents(documents: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """Encode whole texts with a rank file, and decode the ids again.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by one space), ``decoded_sha256`` and, unless
    ``with_ids`` is false, ``token_ids`` (little-endian 32-bit). Strings that
    look like special tokens are ordinary text.

    Null and empty texts have no tokens. Every row is encoded by itself, so
    repeated rows, null ids and further columns change nothing.
    """
    limit_batches(documents.sparkSession)
    with open(rank_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        partial(_encode, rank_file=ranks, with_ids=with_ids),
        f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * with_ids)


def _decode(batches: Iterable[pa.RecordBatch], rank_file) -> Iterator[pa.RecordBatch]:
    decode = decoder(Vocabulary(rank_file.value))
    for batch in batches:
        texts = [None if ids is None else decode(np.frombuffer(ids, "<u4"))[0].tobytes() for ids in batch.column("token_ids").to_pylist()]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.binary())})


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The texts behind ``token_ids``, as UTF-8 bytes; null ids give null."""
    with open(rank_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(partial(_decode, rank_file=ranks), f"doc_id {id_type}, text binary")


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=False)
