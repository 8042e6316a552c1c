"""Source comparisons against plain counts."""

from __future__ import annotations

import collections
import itertools
import re

import numpy as np
import pytest

from civicpulse.llm import divergence, queries
from tests.conftest import rows_of, tables_dir


def plain_audit(documents: list[tuple], min_documents: int = 3, top_terms: int = 200) -> set[tuple]:
    """The audit of ``(lang, source, text)`` rows, term by term."""
    counts, in_documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    groups = collections.defaultdict(set)
    for lang, source, text in documents:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang,].update(terms)
        in_documents[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in in_documents[lang].items() if n >= min_documents]
        share = {}
        for key in [(lang,), *((lang, s) for s in sources)]:
            total = sum(counts[key][t] for t in kept) + len(kept)
            share[key] = {t: 1 + 10**9 * (counts[key][t] + 1) // total for t in kept}
        price = lambda p, q: (p - q) ** 2 // q
        for own in sources:
            p, q = share[lang, own], share[lang,]
            pairs = [(-sum(price(p[t], share[lang, other][t]) for t in kept), other.encode()) for other in sources - {own}]
            terms = [(-price(p[t], q[t]), t.encode()) for t in kept if counts[lang, own][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, own, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


ROWS = [
    ("en", "a", "The fox, the FOX and 3 dogs"), ("en", "b", "the fox_ran"), ("en", "b", "the fox\x7fthe\x00end"), ("en", "a", "the dogs ran"),
    ("en", None, "dogs dogs dogs"), ("en", "c", None), ("en", "c", ""), (None, None, "Éclair éclair"), ("de", "x", "einmal"), ("de", "y", "1 2 3"),
    ("en", "a", "The fox, the FOX and 3 dogs"), ("fr", "only", "été été"), ("fr", "only", "été"), ("fr", "only", "été été À à"),
]


@pytest.mark.parametrize("part_counts", [2, 400_000])
def test_small_rows_equal_plain_counts(spark, monkeypatch, part_counts):
    monkeypatch.setattr(divergence, "PART_COUNTS", part_counts)
    documents = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "lang string, source string, text string, n int, term string")
    found = rows_of(divergence.audit_sources(documents.repartition(3)))
    assert len(found) == len(set(found)) and set(found) == plain_audit(ROWS)
    assert rows_of(divergence.audit_sources(documents.limit(0))) == []


def test_the_documents_table_equals_plain_counts(spark):
    documents = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet").select("lang", "source", "text")
    found = rows_of(queries.source_divergence(spark, tables_dir("odd")))
    assert len(found) == len(set(found)) and set(found) == plain_audit([tuple(r) for r in documents.collect()])


def test_galloping_finds_all_common_numbers():
    rng = np.random.default_rng(3)
    for short, long in itertools.product([0, 1, 50, 9000], [0, 1, 300, 100_000]):
        a, b = (np.unique(rng.integers(0, 60_000 if i else 200_000, n)) for i, n in enumerate((short, long)))
        in_a, in_b = divergence.common_places(a, b)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_shares_are_exact_for_large_counts():
    counts = [0, 1, 10**12, 10**15 - 1]
    assert divergence.shares(np.array(counts), 10**15).tolist() == [1 + 10**9 * (n + 1) // 10**15 for n in counts]
