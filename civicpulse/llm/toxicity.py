"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio, the logarithm of how
much more often toxic texts hold it than others; a logistic regression on the
scaled features then gives the score. A text has each n-gram once for every
distinct word that holds it, so a word's share of the score is worked out once
per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.ngrams import character_ngrams
from civicpulse.llm.stored import stored
from civicpulse.llm.words import BatchWords, batch_words, map_texts

SIZES = (4, 5, 6)
BITS = 18


@dataclass
class LinearModel:
    """One weight per hashed n-gram, and the score of a text without any."""

    weights: np.ndarray
    bias: float


def _distinct_per_text(words: BatchWords) -> tuple[np.ndarray, np.ndarray]:
    """Rows and codes of each text's distinct words."""
    size = max(1, len(words.distinct))
    return np.divmod(np.unique(words.row.astype(np.int64) * size + words.code), size)


def text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` of the hashed n-grams of each text's distinct words, ordered by row."""
    words = batch_words(texts)
    row, code = _distinct_per_text(words)
    word, feature = character_ngrams(words.distinct, SIZES, BITS)
    feature = feature[np.argsort(word, kind="stable")]
    sizes = np.bincount(word, minlength=len(words.distinct))
    firsts, taken = (np.cumsum(sizes) - sizes)[code], sizes[code]
    at = np.repeat(firsts - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())
    return np.repeat(row, taken), feature[at]


def _features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The n-grams of each labelled text."""
    row, feature = text_ngrams(batch["text"])
    offsets = np.searchsorted(row, np.arange(batch.num_rows + 1))
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(feature, pa.int32()))
    return pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), lists], ["toxic", "features"])


def log_count_ratios(inside: np.ndarray, outside: np.ndarray, toxic: int, others: int) -> np.ndarray:
    """How much more often toxic texts hold each n-gram than others, as a logarithm; 0 for those that say little."""
    ratio = np.log((inside + 1) / (toxic + 2)) - np.log((outside + 1) / (others + 2))
    # Rare and evenly spread n-grams hardly move a score, and are most of them.
    return np.where((inside + outside < 3) | (np.abs(ratio) <= 0.5), 0, ratio)


def fit(row: np.ndarray, feature: np.ndarray, toxic: np.ndarray, ratio: np.ndarray, steps: int = 300, penalty: float = 2e-3) -> LinearModel:
    """Fits the classifier to texts given as ``(row, feature)`` pairs, scaled by the features' ``ratio``."""
    weights, scale = np.zeros(1 << BITS), ratio[feature]
    bias, momentum, speed = float(np.log(toxic.mean() / (1 - toxic.mean()))), np.zeros((2, len(weights) + 1)), 0.05
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[feature] * scale, len(toxic)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / len(toxic)
        slope = np.append(np.bincount(feature, error[row] * scale, len(weights)) + penalty * weights / 10, error.sum())
        momentum[0] = 0.9 * momentum[0] + 0.1 * slope
        momentum[1] = 0.99 * momentum[1] + 0.01 * slope**2
        change = speed * (momentum[0] / (1 - 0.9**step)) / (np.sqrt(momentum[1] / (1 - 0.99**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]
    return LinearModel((weights * ratio).astype("f4"), bias)


def train(documents: DataFrame, labels: DataFrame, max_texts: int = 6000, max_bytes: int = 32_000) -> LinearModel:
    """Fits the classifier on at most ``max_texts`` labelled texts, those whose hashed ids come first.

    The n-grams of these texts are fitted on the driver, so texts of more than
    ``max_bytes`` are scored but not learned from. Labels other than 0 and 1,
    and labels of absent texts, are left out; a label or text that is repeated
    counts again. Without both kinds of label the score is the share of toxic ones.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(max_texts)
    )
    short = documents.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    texts = short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    found = stored(map_texts(texts, _features, "toxic int, features array<int>"))
    kinds = found.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not 0 < kinds.toxic < kinds.n:
        share = (kinds.toxic + 1) / (kinds.n + 2)
        return LinearModel(np.zeros(1 << BITS, "f4"), float(np.log(share / (1 - share))))
    # At most one row per hashed n-gram: how many texts of each kind hold it.
    holding = found.select("toxic", F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature")
    held = holding.agg(F.sum("toxic").alias("inside"), F.count("*").alias("n")).toArrow()
    inside, n = np.zeros((2, 1 << BITS), np.int64)
    inside[held["feature"].to_numpy()], n[held["feature"].to_numpy()] = held["inside"].to_numpy(), held["n"].to_numpy()
    ratio = log_count_ratios(inside, n - inside, kinds.toxic, kinds.n - kinds.toxic)

    def telling(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Leaves out n-grams without a ratio, so that little reaches the driver."""
        feature, row = batch["features"].flatten().to_numpy(), pc.list_parent_indices(batch["features"]).to_numpy()
        kept = ratio[feature] != 0
        offsets = np.searchsorted(row[kept], np.arange(batch.num_rows + 1))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(feature[kept]))
        return pa.RecordBatch.from_arrays([batch["toxic"], lists], ["toxic", "features"])

    few = map_texts(found, telling, found.schema).toArrow()
    lists = few["features"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return fit(row, lists.flatten().to_numpy(), few["toxic"].to_numpy().astype(np.float64), ratio)


def score_texts(documents: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text; a null or empty text gets the score of no evidence.

    Repeated rows each get a row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch_words(batch["text"])
        row, code = _distinct_per_text(words)
        word, feature = character_ngrams(words.distinct, SIZES, BITS)
        of_word = np.bincount(word, shared.value.weights[feature], len(words.distinct))
        margin = np.bincount(row, of_word[code], batch.num_rows) + shared.value.bias
        scores = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return map_texts(documents.select("doc_id", "text"), score, "doc_id long, score double")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id as text leaves this remainder."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
