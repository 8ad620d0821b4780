"""Toxicity from two word models, one of toxic and one of ordinary texts.

Both are Kneser-Ney bigram models. They share the distribution that rare words
fall back to: in how many contexts a word occurs, in either class. A word that
was rare in training therefore says little about a text. A text's score grows
with the log-likelihood by which the toxic model beats the ordinary one, summed
over the words where it clearly does. What counts is the mean over all words:
ordinary texts hold such words now and then, and must not become toxic by being
long. The score is calibrated on labelled texts that neither model has seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from hirelens.llm.storage import limit_batches, stored
from hirelens.llm.textarrays import FOLDED_VALUES, TextBlock, span_hashes, text_blocks
from hirelens.sources.tables import table_path

#: Labelled rows of each class that the models learn from at most.
MAX_LABELLED = 25_000
#: Taken from each count for the shared distribution; pairs seen up to twice leave theirs to it whole.
WORD_DISCOUNT = 2.0
PAIR_DISCOUNT = 2.0
#: Log-likelihood ratios up to this are noise of the training counts.
CLEAR_RATIO = 2.0
#: Every text counts as so many words longer, so that a single word does not decide a short one.
EXTRA_WORDS = 50
TOXIC_FROM = 0.3
#: One labelled text in so many calibrates the score.
CALIBRATION_PART = 5

#: Text scored at a time. The pipeline scores while it writes whole documents, which takes much memory itself.
SCORED_BYTES = 512 << 10

#: Words are runs of letters; bytes above ASCII belong to letters.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_GRAMS_DDL = "history long, word long, toxic long, ordinary long"


@dataclass
class ToxicityModel:
    """Counts by word and word pair (sorted fingerprints), for the classes (toxic, ordinary)."""

    words: np.ndarray
    word_probability: np.ndarray  # shape (2, words)
    history_beyond: np.ndarray  # of each class: counts left after the discount
    history_backoff: np.ndarray  # of both: the share that falls back to single words
    pairs: np.ndarray
    pair_discounted: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def ratios(self, history: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log P(word | history, toxic) - log P(word | history, ordinary); 0 for unknown words."""
        if not len(self.words):
            return np.zeros(len(word))
        at, known = _find(self.words, word)
        before, seen = _find(self.words, history)
        pair, paired = _find(self.pairs, _pair_key(history, word))
        own = self.word_probability[:, at]
        if len(self.pairs):
            # Where one class has no repeated pairs with this history, both fall back alike.
            beyond = self.history_beyond[:, before]
            backoff = self.history_backoff[before]
            with_pair = (1 - backoff) * self.pair_discounted[:, pair] / np.maximum(beyond, 1) + backoff * own
            own = np.where(seen & paired & (beyond > 0).all(axis=0), with_pair, own)
        return np.where(known, np.log(own[0] / own[1]), 0)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _pair_key(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (history.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)).view(np.int64)


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's fingerprint, that of the word before it, and its document."""
    starts, ends, doc = block.spans(_NO_LETTER)
    word = span_hashes(FOLDED_VALUES[block.data], starts, ends).view(np.int64)
    history = np.r_[np.int64(0), word[:-1]][:len(word)]
    history[np.r_[True, doc[1:] != doc[:-1]][:len(word)]] = 0
    return history, word, doc


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        history, word, doc = _grams(block)
        toxic = block.ids("toxic")[doc] == 1
        counts = pd.DataFrame({"history": history, "word": word, "toxic": toxic.astype(np.int64), "ordinary": (~toxic).astype(np.int64)})
        yield pa.RecordBatch.from_pandas(counts.groupby(["history", "word"], sort=False, as_index=False).sum(), preserve_index=False)


def _score(batches: Iterable[pa.RecordBatch], model: Broadcast, carry: list[str], calibrated: bool) -> Iterator[pa.RecordBatch]:
    known = model.value
    for block in text_blocks(batches, block_bytes=SCORED_BYTES):
        history, word, doc = _grams(block)
        clear = np.maximum(known.ratios(history, word) - CLEAR_RATIO, 0)
        n = np.bincount(doc, minlength=len(block))
        score = np.sqrt(np.bincount(doc, clear, len(block)) / (n + EXTRA_WORDS))
        if calibrated:
            score = 1 / (1 + np.exp(-(known.slope * score + known.intercept)))
        yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in carry), pa.array(score, pa.float64())], [*carry, "score"])


def scored(documents: DataFrame, model: Broadcast, carry: list[str], calibrated: bool = True) -> DataFrame:
    """``carry`` columns and the ``score`` of every row's text."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*carry).schema]
    columns = carry if "text" in carry else [*carry, "text"]
    return documents.select(*columns).mapInArrow(partial(_score, model=model, carry=carry, calibrated=calibrated), ", ".join([*fields, "score double"]))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, slightly drawn towards zero."""
    inputs, weights = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        step = np.linalg.solve(inputs.T @ (inputs * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), inputs.T @ (y - p) - 0.01 * weights)
        weights += step
    return float(weights[0]), float(weights[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Broadcast:
    """Learn the two models from the labelled rows of ``documents``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; nulls are ignored, and of
    repeated ids the larger label counts). At most about ``MAX_LABELLED`` rows
    of each class are used, chosen by a hash of their id. Without labels of
    both classes every score is the share of toxic labels.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    usable = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row["toxic"]: row["n"] for row in usable.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(sizes.values())
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = usable.where(share * F.when(F.col("toxic") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0)) < MAX_LABELLED)
    # Two numbers for each of at most about 2 * MAX_LABELLED rows: small enough for every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION_PART)) == 0

    grams = stored(texts.where(~calibrating).select("text", "toxic").mapInArrow(_count_grams, _GRAMS_DDL)
                   .groupBy("history", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "toxicity-grams")
    classes = ("toxic", "ordinary")
    beyond = {c: F.greatest(F.col(c) - PAIR_DISCOUNT, F.lit(0.0)) for c in classes}
    words = grams.groupBy("word").agg(F.count(F.lit(1)).alias("contexts"), *(F.sum(c).alias(c) for c in classes))
    totals = words.agg(F.sum("contexts").alias("contexts"), *(F.sum(c).alias(c) for c in classes),
                       *(F.sum(F.least(F.col(c), F.lit(WORD_DISCOUNT))).alias(f"{c}_spared") for c in classes)).first()
    # Other words have the shared distribution alone in the toxic model. They never speak for it clearly, and need no entry.
    frequent = words.where(F.col("toxic") > WORD_DISCOUNT).toPandas().sort_values("word")
    followers = grams.groupBy("history").agg(*(F.sum(c).alias(c) for c in classes), *(F.sum(beyond[c]).alias(f"{c}_beyond") for c in classes))
    followers = followers.where(F.col("toxic") > WORD_DISCOUNT).toPandas().set_index("history").reindex(frequent["word"]).fillna(0)
    pairs = grams.where(F.col("toxic") > PAIR_DISCOUNT).select("history", "word", *(beyond[c].alias(c) for c in classes)).toPandas()
    pairs["key"] = _pair_key(pairs["history"].to_numpy(np.int64), pairs["word"].to_numpy(np.int64))
    pairs = pairs.sort_values("key")

    beyond_history = np.array([followers[f"{c}_beyond"] for c in classes])
    shared = frequent["contexts"].to_numpy(float) / max(1, totals["contexts"] or 0)
    probability = [(np.maximum(frequent[c].to_numpy(float) - WORD_DISCOUNT, 0) + (totals[f"{c}_spared"] or 0) * shared) / max(1, totals[c] or 0) for c in classes]
    model = ToxicityModel(frequent["word"].to_numpy(np.int64), np.array(probability),
                          beyond_history, 1 - beyond_history.sum(axis=0) / np.maximum(1, sum(followers[c].to_numpy(float) for c in classes)),
                          pairs["key"].to_numpy(np.int64), np.array([pairs[c] for c in classes]))
    if not sizes.get(0) or not sizes.get(1):
        prior = (sizes.get(1, 0) + 0.5) / (n + 1)
        model.slope, model.intercept, model.words = 0.0, float(np.log(prior / (1 - prior))), model.words[:0]
    else:
        raw = scored(texts.where(calibrating), spark.sparkContext.broadcast(model), ["toxic"], calibrated=False).toPandas()
        # Sampled classes weigh as they did in all labels.
        model.slope, model.intercept = _fit_logistic(raw["score"].to_numpy(float), (raw["toxic"] == 1).to_numpy(float))
        kept = {c: min(1.0, MAX_LABELLED / sizes[c]) for c in (0, 1)}
        model.intercept += float(np.log(kept[0] / kept[1]))
    return spark.sparkContext.broadcast(model)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every document.

    Only texts are looked at. Null and empty texts have no words and get the
    lowest score. Repeated rows and null ids are scored like any other row. An
    empty table gives an empty one.
    """
    return scored(documents, fit_toxicity(documents, labels), ["doc_id"]).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic, with all their columns.

    Only scores come back from Python, so that no other column has to pass
    through it.
    """
    model = fit_toxicity(documents, labels)

    @F.arrow_udf(DoubleType())
    def toxicity(texts: pa.Array) -> pa.Array:
        rows = pa.record_batch([texts], names=["text"])
        return pa.concat_arrays([part.column("score") for part in _score([rows], model, [], True)] or [pa.array([], pa.float64())])

    return documents.where(toxicity("text") < TOXIC_FROM)


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are left for evaluation: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    scores = score_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
