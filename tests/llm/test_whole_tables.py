"""Queries and the pipeline over whole tables, with null, empty and repeated texts, and over empty ones."""

from __future__ import annotations

import collections
import gzip
import math
import re
import tempfile
import time
import zlib

import numpy as np
import pytest
from civicpulse.llm import queries, warc
from tests.conftest import tables_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def words(seed: int, n: int) -> str:
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 5000, n))


def folder_with(spark, documents: list[tuple], items: list[tuple]) -> str:
    """A folder of tables as the queries read them."""
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(i, text, "en", "host", len(text or "")) for i, text in documents]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def scored(spark):
    documents = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    return documents, queries.language_model_scores(spark, tables_dir("odd")).collect()


def test_base_scores_equal_plain_counts(scored):
    documents, found = scored
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    held_out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2 if i is not None else None
    counts = collections.Counter(t for r in documents if held_out(r.doc_id) is False for t in tokens(r.text))
    total = counts.total()
    wanted = []
    for r in documents:
        own = tokens(r.text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        wanted.append((r.doc_id, held_out(r.doc_id), len(own), sum(counts[t] > 0 for t in own), total, round(base, 4)))
    got = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found]
    assert len(got) == len(wanted)
    for a, b in zip(sorted(got), sorted(wanted), strict=True):
        assert a[:5] == b[:5] and abs(a[5] - b[5]) < 1e-3
    # The model predicts texts that it didn't learn from better than single words' counts do.
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_reading_time_follows_the_archive(monkeypatch):
    # Bytes handed to the decompressor stay in proportion to the file, also past damaged members.
    handed = []

    class Counting:
        def __init__(self, *kind):
            self.inner = zlib_decompressobj(*kind)

        def decompress(self, data, *limit):
            handed.append(len(data))
            return self.inner.decompress(data, *limit)

        def __getattr__(self, name):
            return getattr(self.inner, name)

    zlib_decompressobj = zlib.decompressobj
    monkeypatch.setattr(warc.zlib, "decompressobj", Counting)
    payload = np.random.default_rng(1).integers(0, 256, 20_000).astype(np.uint8).tobytes()
    member = gzip.compress(warc.record(1, "u", payload, "0" * 64, None, "2020-01-01T00:00:00Z"))
    damaged = member[:9000] + b"\xff" * 40 + member[9040:]  # made up for the test
    for n in (50, 400):
        handed.clear()
        start, data = time.perf_counter(), b"".join(damaged if i % 5 == 0 else member for i in range(n))
        found = list(warc.read_archive(data))
        assert len(found) == n and sum(bool(f.fault) for f in found) >= n // 5
        assert sum(handed) < 4 * len(data) and time.perf_counter() - start < 20
