"""Links between two tokenizers' tokens against a comparison of all tokens."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest

from civicpulse.llm import alignment

#: Special-token texts, control and fallback characters, runs of spaces, and texts that one tokenizer doesn't spell.
TEXTS = [
    "Hello world, it's 2024!", None, "", " ", "<|endoftext|> and </s> are text", "naïve café \U0001f697\U0001f697 中文字", "a\tb\r\n\n  c   d ",
    "Hello world", "Hello world", "▁ lower block", "ﬁ ligature   spaces", "x" * 3000, "1234567890 " * 200, "\x00\x01<0x41>", "don't DON'T", "　",
]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spelled_tokens(text: str | None, tokenizers) -> tuple[list, list]:
    """``(id, bytes)`` of each token of both tokenizers, or none if they don't spell a space and the text."""
    if not text:
        return [], []
    first, second = tokenizers
    letters = alignment._byte_letters()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    fits = all(b"".join(t for _, t in side) == (" " + text).encode() for side in (a, b))
    return (a, b) if fits else ([], [])


def plain_alignment(text: str | None, tokenizers) -> tuple[list, list, list, int]:
    """Ids of both sides, groups of ids, and the number of overlapping tokens."""
    spans = []
    for side in spelled_tokens(text, tokenizers):
        at, found = 0, []
        for i, token in side:
            found.append((i, at, at + len(token)))
            at += len(token)
        spans.append(found)
    a, b = spans
    common = sorted({end for *_, end in a} & {end for *_, end in b})
    groups, before = [], 0
    for end in common:
        groups.append(tuple([i for i, start, stop in side if before <= start and stop <= end] for side in (a, b)))
        before = end
    n_overlaps = sum(s < v and u < e for _, s, e in a for _, u, v in b)
    return a, b, groups, n_overlaps


@pytest.mark.parametrize("usual_share", [1, 1_000_000])
def test_links_equal_those_of_comparing_all_tokens(spark, tokenizers, monkeypatch, usual_share):
    monkeypatch.setattr(alignment, "USUAL_SHARE", usual_share)
    plain = [plain_alignment(text, tokenizers) for text in TEXTS]
    links = [collections.Counter((x, y) for own, other in groups for x in own for y in other) for _, _, groups, _ in plain]
    documents = collections.Counter(pair for found in links for pair in found)
    best = collections.defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string").repartition(3)
    found = {r.doc_id: r for r in alignment.align_tokenizers(rows).collect()}
    assert len(found) == len(TEXTS)
    for i, (a, b, groups, n_overlaps) in enumerate(plain):
        spelled = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert tuple(found[i])[1:] == (
            len(a), len(b), len(groups), links[i].total(), sum(n for p, n in links[i].items() if documents[p] == best[p[0]]),
            sum(n * documents[p] for p, n in links[i].items()), hashlib.sha256(spelled.encode()).hexdigest() if a else "", n_overlaps,
        ), TEXTS[i]
    assert sum(bool(a) for a, *_ in plain) > 9 and alignment.align_tokenizers(rows.limit(0)).collect() == []


def test_products_equal_those_of_full_matrices():
    rng = np.random.default_rng(2)
    for _ in range(20):
        n, inner, m = rng.integers(1, 9, 3)
        pairs = [(rng.integers(0, size, 20), rng.integers(0, width, 20)) for size, width in ((n, inner), (inner, m))]
        full = [np.zeros(shape, int) for shape in ((n, inner), (inner, m))]
        for matrix, (rows, columns) in zip(full, pairs, strict=True):
            np.add.at(matrix, (rows, columns), 1)
        a, b = (alignment.Incidence.from_pairs(*p, f.shape) for p, f in zip(pairs, full, strict=True))
        row, column, value = a.times(b, m)
        product = np.zeros((n, m), int)
        product[row, column] = value
        assert (product == full[0] @ full[1]).all() and value.all()
