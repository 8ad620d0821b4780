"""Quality rules whose limits follow the data.

What is usual differs between languages and sources. Each measure of a text is
therefore compared with its distribution among the texts of the same language
and source, which mergeable quantile sketches describe. Small groups lean on
the sketch of their language, merged from those of its sources.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hirelens.llm.storage import limit_batches, stored
from hirelens.llm.textarrays import BYTE_VALUES, IS_SPACE, mix, per_document, span_hashes, text_blocks
from hirelens.sources.tables import table_path

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: A text is odd when a measure lies further above its group's median than this
#: many times the distance from the 10th percentile to the median, or, where that
#: is more, twice the distance to the 75th. What a quarter of a group's texts
#: have is thus usual there, even if most have none of it. The second number is
#: added, so that groups without any spread tolerate small deviations.
SPREAD = 6
MEASURES = {"symbol_share": 0.04, "word_length": 1.5, "dup_line_rate": 0.02}
#: With this many documents, a group's own limit counts as much as its language's.
PRIOR_DOCUMENTS = 50

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        data, n = block.data, len(block)
        starts, ends, doc = block.words()

        def inside(mask: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            running = np.zeros(len(mask) + 1, np.int64)
            np.cumsum(mask, out=running[1:])
            return running[b] - running[a]

        out = {"n_words": np.bincount(doc, minlength=n)}
        out["word_chars"] = inside(~IS_SPACE[data] & ((data & 0xC0) != 0x80), block.bounds[:-1], block.bounds[1:])
        out["n_symbols"] = inside(_SYMBOLS[data], block.bounds[:-1], block.bounds[1:])

        first, last, line_doc = block.spans(_NEWLINE)
        written = inside(~IS_SPACE[data], first, last) > 0
        first, last, line_doc = first[written], last[written], line_doc[written]
        own = mix(line_doc.astype(np.uint64) + np.uint64(1))  # lines and windows count within their document
        repeated = pd.Series(span_hashes(BYTE_VALUES[data], first, last) ^ own).duplicated().to_numpy()
        out["n_dup_lines"] = per_document(repeated, line_doc, n)

        covered = np.zeros(len(starts) + 1, np.int64)
        if len(starts) >= REPEAT_WORDS:
            word = span_hashes(BYTE_VALUES[data], starts, ends)
            at = np.flatnonzero(doc[:len(doc) - REPEAT_WORDS + 1] == doc[REPEAT_WORDS - 1:])
            windows = span_hashes(word, at, at + REPEAT_WORDS) ^ mix(doc[at].astype(np.uint64) + np.uint64(1))
            again = at[pd.Series(windows).duplicated(keep=False).to_numpy()]
            covered[again] += 1
            covered[again + REPEAT_WORDS] -= 1
        out["n_repeat_words"] = per_document(np.cumsum(covered[:-1]) > 0, doc, n)
        yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(out[c], pa.int64()) for c in _COUNTS)],
                                         ["doc_id", "lang", "source", *_COUNTS])


def _limit(sketch: Column, slack: float) -> Column:
    low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.5, 0.75))
    return middle + F.greatest(SPREAD * (middle - low), 2 * (high - middle)) + slack


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Upper limits of each measure per ``lang`` and ``source``."""
    sketches = stored(measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)), "quality-sketches")
    languages = sketches.groupBy(F.col("lang").alias("of_lang")).agg(*(F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES))
    weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    return sketches.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *((weight * _limit(F.col(m), slack) + (1 - weight) * _limit(F.col(f"lang_{m}"), slack)).alias(f"max_{m}")
          for m, slack in MEASURES.items()))


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Measures of whole texts, and whether each text is kept.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other
    columns are ignored. Returns one row per document: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short, or too much repetition) and ``kept``.

    Null and empty texts have no words and fail. Rows without a language or a
    source form groups of their own. Repeated rows are judged alike. An empty
    table gives an empty one.
    """
    limit_batches(documents.sparkSession)
    counts = stored(documents.select("doc_id", "lang", "source", "text").mapInArrow(
        _measure, ", ".join([*(f"{c} {documents.schema[c].dataType.simpleString()}" for c in ("doc_id", "lang", "source")),
                             *(f"{c} long" for c in _COUNTS)])), "quality-counts")
    measured = counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    ).withColumns({"symbol_share": F.try_divide("n_symbols", "word_chars"), "word_length": F.try_divide("word_chars", "n_words"),
                   "dup_line_rate": F.try_divide("n_dup_lines", "n_words")})
    limits = adaptive_limits(measured.where("not base_failed"))
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.col(m) <= F.col(f"max_{m}")
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return measured.join(limits, same_group, "left").select(
        "doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_quality_rules(spark.read.parquet(table_path(tables_dir, "documents")))
