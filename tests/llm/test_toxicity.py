"""The classifier's n-grams against a plain version, and scores that follow from them."""

from __future__ import annotations

import collections

import numpy as np
import pyarrow as pa

from civicpulse.llm import toxicity
from civicpulse.llm.ngrams import character_ngrams

TEXTS = ["ab", "wonderful day", None, "", "day day ÉCLAIR day", "aaaaaaaaaa x", "wonderful"]


def plain_ngrams(text: str | None) -> collections.Counter:
    """Every n-gram of bytes of each distinct word between spaces, by size."""
    found = collections.Counter()
    for word in {w.lower() if w.isascii() else w for w in (text or "").split()}:
        spaced = f" {word} ".encode()
        found.update(spaced[i : i + n] for n in toxicity.SIZES for i in range(len(spaced) - n + 1))
    return found


def hashed(ngram: bytes) -> int:
    """The feature of an n-gram that is a word between spaces itself."""
    code = 0
    for byte in ngram:
        code = (code + byte + 1) * 0x9E3779B97F4A7C15 % 2**64
    return ((code ^ len(ngram)) * 0x9E3779B97F4A7C15 % 2**64) >> (64 - toxicity.BITS)


def test_each_text_has_the_ngrams_of_its_words():
    texts = [t if t is None else t.replace("ÉCLAIR", "Éclair") for t in TEXTS]
    row, feature = toxicity.text_ngrams(pa.array(texts))
    for i, text in enumerate(texts):
        expected = collections.Counter()
        for ngram, n in plain_ngrams(text).items():
            expected[hashed(ngram)] += n
        assert collections.Counter(feature[row == i].tolist()) == expected, text
    assert not len(character_ngrams(pa.array([], pa.string()), toxicity.SIZES, toxicity.BITS)[0])


def test_scores_add_up_the_fitted_ngrams(spark):
    weights = np.random.default_rng(1).normal(size=1 << toxicity.BITS).astype("f4") / 10
    model = toxicity.LinearModel(weights, -0.5)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score_texts(rows, model).collect()}
    row, feature = toxicity.text_ngrams(pa.array(TEXTS))
    margin = np.bincount(row, weights[feature], len(TEXTS)) - 0.5
    np.testing.assert_allclose([found[i] for i in range(len(TEXTS))], 1 / (1 + np.exp(-margin)), rtol=1e-5)


def test_texts_beyond_the_limit_are_scored_but_not_learned_from(spark):
    rows = [(i, "calm words here " * (2000 if i % 2 else 1), i % 2) for i in range(20)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(texts.select("doc_id", "text"), texts.select("doc_id", "toxic"), max_bytes=1000)
    assert {round(r.score, 6) for r in toxicity.score_texts(texts, model).collect()} == {round(1 / 12, 6)}
