"""Near-duplicate documents by an LSH forest.

Each tree of the forest is an order: documents are sorted by their MinHash
values under the tree's own hash functions. Documents that share the longest
prefix stand next to each other, so a document's neighbours are its candidates.
Where many documents crowd together, neighbours share long prefixes; elsewhere
a short one is enough. Candidates are confirmed on their full shingle sets, and
confirmed links are joined into components.

A region is all nodes that share a tree's shortest prefix. One with more nodes
than a document has neighbours may hold links between documents that stand
further apart. If such a region isn't one component by then, its components are
compared with each other in full, block by block.

Documents with equal shingle sets count as one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelens.llm.components import connected_components
from hirelens.llm.repeat_filter import CELL_DDL, cell_batches, filter_bits, hit_again, repeated_cells
from hirelens.llm.storage import limit_batches, stored
from hirelens.llm.textarrays import FOLDED_VALUES, TextBlock, mix, span_hashes, text_blocks
from hirelens.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

TREES = 16
TREE_DEPTH = 6
#: Neighbours share at least so many MinHash values from the first on.
MIN_DEPTH = 3
NEIGHBOURS = 12
#: Nodes on each side of a comparison of two blocks.
BLOCK_NODES = 2048
BLOCK_SHINGLES = 2_000_000
#: Pairs whose signatures agree in fewer places than this are no candidates. A
#: pair at the limit of 0.75 falls below it about once in 200,000 times.
MIN_AGREEMENT = 0.55

_HASHES = TREES * TREE_DEPTH
_FACTORS = np.random.default_rng(7).integers(1, 2**63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BRANCH_BYTES = 1 + 4 * TREE_DEPTH


def _shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, and where each document's begin."""
    starts, ends, doc = block.words()
    word = span_hashes(FOLDED_VALUES[block.data], starts, ends)
    first = np.searchsorted(doc, np.arange(len(block) + 1))
    count = np.diff(first)
    # A document of fewer words is one shingle.
    at = np.flatnonzero(np.arange(len(word)) <= np.maximum(first[doc + 1] - SHINGLE_WORDS, first[doc])) if len(word) else np.zeros(0, np.int64)
    owner = doc[at]
    found = span_hashes(word, at, np.minimum(at + SHINGLE_WORDS, first[owner + 1])) if len(at) else np.zeros(0, np.uint64)
    new = ~pd.Series(found ^ mix(owner.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy() if len(at) else np.zeros(0, bool)
    found, owner = found[new], owner[new]
    assert len(count) == len(block)
    return found, np.searchsorted(owner, np.arange(len(block) + 1))


def _set_prints(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each document's set that doesn't depend on its order."""
    running = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=running[1:])
    return mix(running[first[1:]] - running[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        shingles, first = _shingles(block)
        size = np.diff(first)
        some = np.flatnonzero(size)
        signature = np.zeros((len(block), _HASHES), "<u4")
        if len(some):
            for i, factor in enumerate(_FACTORS):
                signature[some, i] = np.minimum.reduceat(shingles * factor, first[some]) & np.uint64(0xFFFFFFFF)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(size, pa.int64()), pa.array(_set_prints(shingles, first)),
             pa.array([row.tobytes() if n else None for row, n in zip(signature, size.tolist(), strict=True)], pa.binary())],
            ["doc_id", "n_shingles", "node", "signature"])


def _grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each tree: the node's branch, which sorts as bytes, and one byte of every hash."""
    for batch in batches:
        n = batch.num_rows
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u4").reshape(n, _HASHES)
        sketch = pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())
        for tree in range(TREES):
            branch = np.empty((n, _BRANCH_BYTES), np.uint8)
            branch[:, 0] = tree
            branch[:, 1:] = signature[:, tree * TREE_DEPTH:(tree + 1) * TREE_DEPTH].astype(">u4").view(np.uint8).reshape(n, -1)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in branch], pa.binary()), batch.column("node"), sketch], ["branch", "node", "sketch"])


_NEIGHBOUR_DDL = "a long, b long, branch binary, sketch binary"


def _neighbours(batches: Iterable[pa.RecordBatch], with_edges: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours in sorted rows.

    With ``with_edges`` the first and last rows are passed on as well (without
    ``b``): their neighbours may stand in the next task.
    """

    def edge(rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
        node, branch, sketch = rows
        return pa.RecordBatch.from_arrays([pa.array(node), pa.nulls(len(node), pa.int64()), pa.array([r.tobytes() for r in branch], pa.binary()),
                                           pa.array([r.tobytes() for r in sketch], pa.binary())], ["a", "b", "branch", "sketch"])

    last, begun = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = (batch.column("node").to_numpy(),
                np.frombuffer(b"".join(batch.column("branch").to_pylist()), np.uint8).reshape(-1, _BRANCH_BYTES),
                np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, _HASHES))
        if with_edges and not begun:
            yield edge(tuple(part[:NEIGHBOURS] for part in rows))
            begun = True
        old = 0 if last is None else len(last[0])
        if last is not None:
            rows = tuple(np.concatenate(parts) for parts in zip(last, rows, strict=True))
        node, branch, sketch = rows
        prefix = np.ascontiguousarray(branch[:, :1 + 4 * MIN_DEPTH]).view(f"V{1 + 4 * MIN_DEPTH}").ravel()
        for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
            at = np.flatnonzero(prefix[:-step] == prefix[step:])
            at = at[at + step >= old]  # others were compared before
            at = at[(sketch[at] == sketch[at + step]).mean(axis=1) >= MIN_AGREEMENT] if len(at) else at
            a, b = node[at], node[at + step]
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.binary()), pa.nulls(len(a), pa.binary())], ["a", "b", "branch", "sketch"])
        last = tuple(part[-NEIGHBOURS:] for part in rows)
    if with_edges and last is not None:
        yield edge(last)


def forest_candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes (``a`` < ``b``) that are neighbours in some tree."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = nodes.select("node", "signature").mapInArrow(_grow, "branch binary, node long, sketch binary")
    ordered = rows.repartitionByRange(parts, "branch", "node").sortWithinPartitions("branch", "node")
    found = stored(ordered.mapInArrow(partial(_neighbours, with_edges=True), _NEIGHBOUR_DDL), "neighbours")
    # A few rows from each task of the sort, so one task can compare them. Short tasks send rows at both ends;
    # repeats would take the places of other neighbours.
    edges = (found.where("b is null").select("branch", F.col("a").alias("node"), "sketch").repartition(1)
             .dropDuplicates(["branch", "node"]).sortWithinPartitions("branch", "node"))
    across = edges.mapInArrow(partial(_neighbours, with_edges=False), _NEIGHBOUR_DDL)
    return found.where("b is not null").unionByName(across).select("a", "b").distinct()


def _pairs_apart(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For each asking row, those of other components whose signatures agree with it.

    A pair counts only in the first tree where it shares a region.
    """
    root, asks = rows.column("root").to_numpy(), rows.column("asks").to_numpy()
    signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), "<u4").reshape(-1, _HASHES)
    tree, others = rows.column("region")[0].as_py()[0], np.flatnonzero(~asks)
    compared = signature[others]
    for i in np.flatnonzero(asks).tolist():
        agree = np.count_nonzero(compared == signature[i], axis=1) >= MIN_AGREEMENT * _HASHES
        near = others[agree & (root[others] != root[i])]
        shared = (signature[near] == signature[i]).reshape(-1, TREES, TREE_DEPTH)[:, :, :MIN_DEPTH].all(axis=2)
        yield i, near[shared.argmax(axis=1) == tree]


def _rows_in_pairs(rows: pa.Table) -> pa.Table:
    used = np.zeros(rows.num_rows, bool)
    for i, near in _pairs_apart(rows):
        used[near] = True
        used[i] |= len(near) > 0
    return rows.filter(pa.array(used))


def _link_blocks(rows: pa.Table) -> pa.Table:
    """One confirmed link from each asking row to each component that it belongs to."""
    node, root = rows.column("node").to_pylist(), rows.column("root").to_pylist()
    sets, links = rows.column("shingles").to_pylist(), []
    for i, near in _pairs_apart(rows):
        joined = set()
        for j in near.tolist():
            if root[j] not in joined and _similar(sets[i], sets[j]):
                joined.add(root[j])
                links.append((node[i], node[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _cells(nodes: np.ndarray, bits: int) -> np.ndarray:
    return mix(nodes.view(np.uint64)) >> np.uint64(64 - bits)


def _wanted_sets(batches: Iterable[pa.RecordBatch], wanted: Broadcast, bits: int) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the nodes that have candidates, each once per task."""
    sent: set[int] = set()
    for block in text_blocks(batches):
        shingles, first = _shingles(block)
        node = _set_prints(shingles, first)
        rows = []
        for i in np.flatnonzero(hit_again(wanted.value, _cells(node, bits)) & (np.diff(first) > 0)).tolist():
            if int(node[i]) not in sent:
                sent.add(int(node[i]))
                rows.append((int(node[i]), np.sort(shingles[first[i]:first[i + 1]]).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["node", "shingles"])


def _similar(one: bytes, other: bytes) -> bool:
    """Whether two sorted shingle sets reach the limit."""
    both = len(one) // 8 + len(other) // 8
    merged = np.sort(np.concatenate([np.frombuffer(one, "<u8"), np.frombuffer(other, "<u8")]), kind="stable")
    common = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * common >= SIMILAR_PERCENT * (both - common)


def _confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = list(map(_similar, batch.column("one").to_pylist(), batch.column("other").to_pylist()))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    one, other = (sets.select(F.col("node").alias(end), F.col("shingles").alias(name)) for end, name in (("a", "one"), ("b", "other")))
    return stored(pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(_confirm, "a long, b long"), "confirmed")


def _shingle_sets(documents: DataFrame, wanted_nodes: DataFrame) -> DataFrame:
    """The full shingle sets of at least the given nodes."""
    bits = filter_bits(wanted_nodes.count())

    def enter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cell_batches(np.repeat(_cells(batch.column(0).to_numpy(), bits), 2))

    wanted = repeated_cells(wanted_nodes.mapInArrow(enter, CELL_DDL), bits)
    return stored(documents.select("text").mapInArrow(partial(_wanted_sets, wanted=wanted, bits=bits), "node long, shingles binary")
                  .dropDuplicates(["node"]), "shingle-sets")


def _links(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Confirmed links that hold each component together.

    Every node is first compared with its smallest candidate. That joins most
    near copies, and only pairs between what is still apart are left to compare.
    """
    sets = _shingle_sets(documents, candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    nearest = candidates.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = _confirmed(nearest, sets)
    roots = stored(connected_components(links), "components")
    apart = candidates.join(nearest, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        apart = apart.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    apart = apart.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    return links.unionByName(_confirmed(apart, sets))


def _crowded_links(documents: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between components in regions with more nodes than a node has neighbours.

    A region's largest component needs no comparison with itself: only the
    nodes outside it ask, and all nodes of the region answer. Both are dealt
    into blocks, so no task holds a whole region, and only links leave a block.
    """
    prefixes = [F.concat(F.lit(bytes([tree])), F.substring("signature", 1 + 4 * TREE_DEPTH * tree, 4 * MIN_DEPTH)) for tree in range(TREES)]
    members = stored(nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "signature", "n_shingles"), "members")
    placed = members.select("node", "root", "n_shingles", F.explode(F.array(*prefixes)).alias("region"))
    # What a node takes of a block, which is full at 1.
    share = F.greatest(F.lit(1 / BLOCK_NODES), F.col("n_shingles") / BLOCK_SHINGLES)
    sizes = placed.groupBy("region", "root").agg(F.count(F.lit(1)).alias("n"), F.sum(share).alias("size"))
    regions = sizes.groupBy("region").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "root", "size")).alias("largest"))
    crowded = stored(regions.where((F.col("n") > NEIGHBOURS + 1) & (F.col("n") > F.col("largest.n"))).select(
        "region", F.col("largest.root").alias("largest"), F.ceil("size").alias("blocks"),
        F.greatest(F.lit(1).cast("long"), F.ceil(F.col("size") - F.col("largest.size"))).alias("asking_blocks")), "crowded")

    within = placed.join(crowded, "region")
    every = {name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1)) for name in ("blocks", "asking_blocks")}
    one = {name: F.pmod(F.xxhash64("node"), name) for name in every}
    answering = within.select("node", "region", F.lit(False).alias("asks"), one["blocks"].alias("block"), every["asking_blocks"].alias("asking_block"))
    asking = within.where("root != largest").select("node", "region", F.lit(True).alias("asks"), every["blocks"].alias("block"), one["asking_blocks"].alias("asking_block"))
    rows = answering.unionByName(asking).join(members.drop("n_shingles"), "node")
    paired = stored(rows.groupBy("region", "block", "asking_block").applyInArrow(_rows_in_pairs, rows.schema), "paired")
    sets = _shingle_sets(documents, paired.select("node").distinct())
    return stored(paired.join(sets, "node").groupBy("region", "block", "asking_block").applyInArrow(_link_blocks, "a long, b long"), "crowded-links")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked when the Jaccard similarity of their sets of
    5-word shingles (A-Z lower-cased) is at least 0.75. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether the document has that id).

    Null texts and texts without words are linked with nothing. Rows that
    repeat an id each get a result. A null id counts only where a group has no
    other. An empty table gives an empty one.
    """
    limit_batches(documents.sparkSession)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    signed = stored(documents.select("doc_id", "text").mapInArrow(_sign, f"doc_id {id_type}, n_shingles long, node long, signature binary"), "signatures")
    nodes = stored(signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("smallest"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")), "nodes")
    candidates = stored(forest_candidates(nodes), "candidates")
    links = _links(documents, candidates)
    roots = stored(connected_components(links), "components")
    further = _crowded_links(documents, nodes, roots)
    if not further.isEmpty():
        roots = stored(connected_components(links.unionByName(further)), "components")

    rooted = nodes.select("node", "smallest").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = stored(rooted.select("node", "root").join(smallest, "root").select("node", "component_id"), "groups")
    with_words = signed.where("n_shingles > 0").join(groups, "node").select("doc_id", "n_shingles", "component_id")
    without = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return with_words.unionByName(without).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of near copies and whether it stands for it."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
