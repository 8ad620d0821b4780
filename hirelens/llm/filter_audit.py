"""How filters of a corpus overlap, and what their order changes.

Documents pass several filters one after the other. What a filter removes then
depends on those before it. The audit tells for every order of the filters what
each step removes, what it would have removed had others not come first, what
nothing else would catch, and how many good and toxic documents go with it.

A text is read once, by the transducer and the hash table of ``wordtable``. From
then on a document is a set of failed filters, and documents with the same set,
part and labels are counted together. The orders are worked out on those counts,
of which there are at most 32 for each part and pair of labels, however large
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelens.llm.storage import limit_batches, stored
from hirelens.llm.textarrays import text_blocks
from hirelens.llm.wordtable import first_occurrences, read_block
from hirelens.sources.tables import table_path

#: Short texts, repetitive texts, texts in capitals, texts with symbols, and copies of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which filters each text fails by itself, as a bit each, and the text's digest."""
    for block in text_blocks(batches):
        words, n = read_block(block), len(block)
        count = np.bincount(words.doc, minlength=n)
        distinct = np.bincount(words.doc[first_occurrences(block, words)], minlength=n)
        verdicts = (count < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * count,
                    100 * words.capitals > MAX_CAPITAL_PERCENT * words.code_points, words.symbols > 0)
        fails = sum(failed.astype(np.int32) << bit for bit, failed in enumerate(verdicts))
        digests = pa.array([sha256(block.text(i)).digest() for i in range(n)], pa.binary())
        yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), block.rows.column("part"), pa.array(fails, pa.int32()), digests],
                                         ["doc_id", "part", "fails", "digest"])


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each ``part`` fail each set of filters.

    ``fails`` has a bit for each of ``FILTERS``. ``good`` and ``toxic`` count
    those that ``labels`` marks so.
    """
    limit_batches(documents.sparkSession)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    judged = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text").mapInArrow(
        _judge, f"doc_id {id_type}, part string, fails int, digest binary")
    marked = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"))
    rows = stored(judged.join(marked, "doc_id", "left").fillna(0, ["good", "toxic"]), "audited")

    # Every document counts as a copy at first. The first of each text is then
    # taken back, so that a text which much of the corpus shares is never gathered.
    kind = ("part", "fails", "good", "toxic")
    copies = rows.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).withColumn("fails", F.col("fails").bitwiseOR(COPY))
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    firsts = first.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    taken_back = firsts.select("part", F.col("fails").bitwiseOR(COPY).alias("fails"), "good", "toxic", (-F.col("n")).alias("n"))
    return copies.unionByName(firsts).unionByName(taken_back).groupBy("part", "fails").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_orders(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step removes, for every order of the filters and every part.

    ``failed`` is the result of ``failed_filters``. Steps that remove nothing
    have a row too.
    """
    steps = [(order, at + 1, 1 << filters.index(order[at]), sum(1 << filters.index(f) for f in order[:at]))
             for order in map("".join, permutations(filters)) for at in range(len(filters))]
    steps_ddl = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    every = F.from_json(F.lit("[" + ", ".join('{"filter_order": "%s", "step": %d, "own": %d, "earlier": %d}' % s for s in steps) + "]"), steps_ddl)
    at = failed.withColumn("s", F.explode(every)).select("*", "s.*")
    fails_own, passed_before = F.col("fails").bitwiseAND(F.col("own")) != 0, F.col("fails").bitwiseAND(F.col("earlier")) == 0
    # Of the filters that a document fails, each comes first in an equal share of all orders.
    share = F.lit(factorial(len(filters))) / F.bit_count("fails")
    removed = fails_own & passed_before

    def total(condition, of="documents"):
        return F.coalesce(F.sum(F.when(condition, F.col(of))), F.lit(0)).cast("long")

    sums = (total(~fails_own & passed_before), total(removed), total(fails_own & ~passed_before), total(F.col("fails") == F.col("own")),
            total(removed, "good"), total(removed, "toxic"), F.coalesce(F.sum(F.when(fails_own, F.col("documents") * share)), F.lit(0)).cast("long"))
    return at.groupBy("part", "filter_order", "step").agg(*(s.alias(name) for s, name in zip(sums, _COUNTS, strict=True)))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes from each source, in every order of the filters.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``. Other columns are ignored. Returns a
    row per ``part`` (a source; null and the empty one are the same),
    ``filter_order`` and ``step``.

    Null texts count as empty, and all empty texts as equal. Of rows that repeat
    both id and text, one counts as the first and the others as its copies. A
    null id is smaller than any other, and has no labels. Repeated labels of a
    document count if any of them does. An empty table gives an empty one.
    """
    return audit_orders(failed_filters(documents, labels))


def filter_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of table ``documents``."""
    return audit_filters(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels")))
