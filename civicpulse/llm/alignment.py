"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text's bytes. Where both have a token that ends, the text
falls into groups, within which their tokens correspond. Tokens and bytes, and
tokens and groups, form sparse incidence matrices in compressed rows. Multiplied
row by row as Gustavson does it, the first give the tokens that overlap, and the
second give the tokens that share a group.

Over the corpus, each pair of token ids is counted by the documents that link
it, which tells how usual a link is. Links are far more numerous than pairs, so
each text's are added up before they meet these counts. Counts of the usual
pairs go to every task, those of the others come by a join, which then has no
hot keys.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.stored import stored
from civicpulse.llm.words import map_texts

#: Several arrays of numbers per byte are needed at once.
SLICE = 2 << 20
#: Pairs with at least this share of all counts are sent to every task, so never more of them.
USUAL_SHARE = 1_000_000
#: How byte-level vocabularies split texts before merging.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class Vocabulary:
    """Ids of texts, and the bytes that each id stands for: all in a row, and where they begin."""

    encode: Callable[[list[str]], list[list[int]]]
    data: np.ndarray
    starts: np.ndarray

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode, self.data = encode, np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.append(0, np.cumsum([len(t) for t in tokens], dtype=np.int64))


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, others from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level merge vocabulary whose ids follow the order of merges; its special tokens are plain text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    letters, special = _byte_letters(), {t["id"] for t in described["added_tokens"]}
    entries = {i: bytes(letters[c] for c in token) for token, i in described["model"]["vocab"].items() if i not in special}
    merges = tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks={t: i for i, t in entries.items()}, special_tokens={})
    encode = lambda texts: [merges.encode_ordinary(" " + text) for text in texts]
    return Vocabulary(encode, [entries.get(i, b"") for i in range(max(entries) + 1)])


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A vocabulary of pieces with spaces written as U+2581, which puts a space before each text itself."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
    tokens = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Vocabulary(lambda texts: pieces.encode(texts, num_threads=1), tokens)


@dataclass
class Incidence:
    """A sparse matrix in compressed rows: row ``i`` has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_pairs(cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]) -> Incidence:
        """Counts how often each pair of row and column occurs."""
        keys, values = np.unique(rows.astype(np.int64) * max(1, shape[1]) + columns, return_counts=True)
        row, column = np.divmod(keys, max(1, shape[1]))
        return cls(np.searchsorted(row, np.arange(shape[0] + 1)), column, values)

    def times(self, other: Incidence, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the nonzero entries of the product with ``other``, ``width`` columns wide, in order.

        Each entry of a row adds the row of ``other`` that its column names, times its value.
        """
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.diff(other.starts)[self.columns]
        taken = np.repeat(other.starts[self.columns] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        keys = np.repeat(rows, sizes) * max(1, width) + other.columns[taken]
        values = np.repeat(self.values, sizes) * other.values[taken]
        if len(keys) and (np.diff(keys) < 0).any():
            order = np.argsort(keys, kind="stable")
            keys, values = keys[order], values[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        row, column = np.divmod(keys[first], max(1, width))
        return row, column, np.add.reduceat(values, first) if len(first) else values


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of both sides that share bytes, and how many; given where the tokens of the same bytes end."""
    count = int(ends_a[-1]) if len(ends_a) else 0
    every_byte, ones = np.arange(count), np.ones(count, np.int64)
    a = Incidence(np.append(0, ends_a), every_byte, ones)
    # Each byte lies in one token, so the transposed matrix has one entry per row.
    b = Incidence(np.arange(count + 1), np.repeat(np.arange(len(ends_b)), np.diff(np.append(0, ends_b))), ones)
    return a.times(b, len(ends_b))


@dataclass
class Tokens:
    """Tokens of several texts in a row: their ids, the row of each, and where each ends in the joined bytes."""

    ids: np.ndarray
    row: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, encoded: list[list[int]], vocabulary: Vocabulary) -> Tokens:
        row = np.repeat(np.arange(len(encoded)), [len(ids) for ids in encoded])
        ids = np.fromiter((i for text in encoded for i in text), np.int64, len(row))
        return cls(ids, row, np.cumsum(np.diff(vocabulary.starts)[ids]))

    def joined(self, vocabulary: Vocabulary) -> np.ndarray:
        sizes = np.diff(np.append(0, self.ends))
        at = np.repeat(vocabulary.starts[self.ids] - self.ends + sizes, sizes) + np.arange(sizes.sum())
        return vocabulary.data[at]


def _spelled_groups(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, rows: int) -> list[str]:
    """SHA-256 of each text's groups, written as ids of the one and the other side: ``1,2|3;4|5,6``."""
    groups = int(group_a[-1]) + 1 if len(group_a) else 0
    upto_a, upto_b = (np.cumsum(np.bincount(g, minlength=groups)) for g in (group_a, group_b))
    place_a = np.arange(len(group_a)) + np.append(0, upto_b)[group_a]
    place_b = np.arange(len(group_b)) + upto_a[group_b]
    ids, marks = np.empty(len(group_a) + len(group_b), np.int64), np.full(len(group_a) + len(group_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a.ids, b.ids
    marks[place_a[upto_a - 1]], marks[place_b[upto_b - 1]] = ord("|"), ord(";")
    # Digits of all ids, without leading zeros, each followed by its mark.
    digits = len(str(int(ids.max()))) if len(ids) else 1
    powers = 10 ** np.arange(digits - 1, -1, -1)
    letters = np.column_stack([ids[:, None] // powers % 10 + ord("0"), marks]).astype(np.uint8)
    shown = np.column_stack([ids[:, None] >= np.where(powers > 1, powers, 0), np.ones(len(ids), bool)])
    text, ends = letters[shown].tobytes(), np.append(0, np.cumsum(shown.sum(1)))
    count = np.bincount(a.row, minlength=rows) + np.bincount(b.row, minlength=rows)
    last = np.append(0, np.cumsum(count))
    return [hashlib.sha256(text[ends[x] : ends[y] - 1]).hexdigest() if y > x else "" for x, y in zip(last[:-1], last[1:], strict=True)]


def align_texts(texts: pa.Array, first: Vocabulary, second: Vocabulary) -> pa.Table:
    """One row per text: counts of tokens, groups, links and overlaps, the groups' hash, and ``pairs`` with their ``links``.

    ``pairs`` are the text's linked ids, the first times the second
    vocabulary's size plus the second, and ``links`` says how often each occurs.
    """
    plain = [text or "" for text in texts.to_pylist()]
    encoded = [v.encode(plain) for v in (first, second)]
    data = [b" " + text.encode() if text else b"" for text in plain]
    # A text whose tokens don't spell it has none.
    lengths = np.array([len(d) for d in data], np.int64)
    whole, fits = np.frombuffer(b"".join(data), np.uint8), lengths > 0
    for ids, vocabulary in zip(encoded, (first, second), strict=True):
        tokens = Tokens.of(ids, vocabulary)
        sizes = np.diff(np.append(0, tokens.ends))
        spelled = np.bincount(tokens.row, sizes, len(plain)).astype(np.int64)
        joined, at, has = tokens.joined(vocabulary), np.append(0, np.cumsum(spelled)), np.append(0, np.cumsum(lengths))
        fits &= spelled == lengths
        if not np.array_equal(joined, whole):
            fits &= [bool(ok) and np.array_equal(joined[at[i] : at[i + 1]], whole[has[i] : has[i + 1]]) for i, ok in enumerate(fits)]
    a, b = (Tokens.of([ids if ok else [] for ids, ok in zip(side, fits, strict=True)], v) for side, v in zip(encoded, (first, second), strict=True))

    bounds = np.intersect1d(a.ends, b.ends, assume_unique=True)
    group_a, group_b = (np.searchsorted(bounds, side.ends) for side in (a, b))
    rows, width = len(plain), len(second.starts) - 1
    # Rows of the first matrix are each text's distinct ids, so equal links of a text add up in the product.
    keys_a, own_a = np.unique(a.row * len(first.starts) + a.ids, return_inverse=True)
    by_group = Incidence.from_pairs(group_b, b.ids, (len(bounds), width))
    row, column, links = Incidence.from_pairs(own_a, group_a, (len(keys_a), len(bounds))).times(by_group, width)
    of_row = keys_a[row] // len(first.starts)
    pairs = keys_a[row] % len(first.starts) * width + column
    offsets = pa.array(np.searchsorted(of_row, np.arange(rows + 1)), pa.int32())
    counts = {
        "n_a": np.bincount(a.row, minlength=rows),
        "n_b": np.bincount(b.row, minlength=rows),
        "n_groups": np.bincount(a.row[np.searchsorted(a.ends, bounds)], minlength=rows),
        "n_links": np.bincount(of_row, links, rows).astype(np.int64),
        "n_overlaps": np.bincount(a.row[overlaps(a.ends, b.ends)[0]], minlength=rows),
    }
    return pa.table({
        **counts, "groups_sha256": _spelled_groups(a, b, group_a, group_b, rows),
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)), "links": pa.ListArray.from_arrays(offsets, pa.array(links, pa.int32())),
    })


def align_tokenizers(documents: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    ``first`` is the path of a byte-level vocabulary, ``second`` that of a
    piece model; by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder that ``TOKENIZER_DIR`` names on each executor. One row per
    document: ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links`` between tokens of one group, ``n_best`` links that no other of
    their first token exceeds in documents, ``count_sum`` of the links' documents,
    ``groups_sha256``, and ``n_overlaps``, pairs of tokens with bytes in common.
    A text that is null, empty or not spelled out by its tokens has none.
    Repeated rows count as further documents.
    """

    def vocabularies() -> tuple[Vocabulary, Vocabulary]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        return (byte_level_vocabulary(first or os.path.join(folder, "byte_bpe_50k.json")),
                piece_vocabulary(second or os.path.join(folder, "piece_bpe_32k.model")))

    def align(batch: pa.RecordBatch) -> pa.Table:
        ids = pa.table({"doc_id": batch["doc_id"].cast(pa.int64()), "row_id": batch["row_id"]})
        found = align_texts(batch["text"], *vocabularies())
        for name in found.column_names:
            ids = ids.append_column(name, found[name])
        return ids

    counts = "n_a long, n_b long, n_groups long, n_links long, n_overlaps long"
    numbered = documents.select("doc_id", "text").withColumn("row_id", F.monotonically_increasing_id())
    aligned = stored(map_texts(numbered, align, f"doc_id long, row_id long, {counts}, groups_sha256 string, pairs array<long>, links array<int>", SLICE))

    width = len(vocabularies()[1].starts) - 1
    linked = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    of_token = Window.partitionBy(F.floor(F.col("pair") / width))
    known = stored(linked.withColumn("best", (F.col("n") == F.max("n").over(of_token)).cast("long")))
    total = known.agg(F.sum("n")).first()[0] or 0
    usual = F.col("n") * USUAL_SHARE >= total
    few = known.where(usual).toArrow().sort_by("pair")
    shared = documents.sparkSession.sparkContext.broadcast(tuple(few[c].to_numpy() for c in ("pair", "n", "best")))

    def add_up(batch: pa.RecordBatch) -> pa.Table:
        pairs, n, best = shared.value
        own, links = batch["pairs"].flatten().to_numpy(), batch["links"].flatten().to_numpy().astype(np.int64)
        row = pc.list_parent_indices(batch["pairs"]).to_numpy()
        at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
        found = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
        sums = [np.bincount(row[found], links[found] * x[at[found]], batch.num_rows).astype(np.int64) for x in (best, n)]
        rest = ~found
        # A document's own row has a key below 0, which no pair has.
        names = ["row_id", "pair", "links", "n_best", "count_sum"]
        whole = [batch["row_id"], pc.subtract(-1, batch["row_id"]), pa.array(np.zeros(batch.num_rows, np.int64)), *map(pa.array, sums)]
        none = pa.array(np.zeros(int(rest.sum()), np.int64))
        others = [batch["row_id"].take(pa.array(row[rest])), pa.array(own[rest]), pa.array(links[rest]), none, none]
        return pa.concat_tables([pa.table(whole, names), pa.table(others, names)])

    parts = map_texts(aligned.select("row_id", "pairs", "links"), add_up, "row_id long, pair long, links long, n_best long, count_sum long", 4 * SLICE)
    more = lambda column: F.col("links") * F.coalesce(column, F.lit(0))
    sums = parts.join(known.where(~usual), "pair", "left").groupBy("row_id").agg(
        F.sum(F.col("n_best") + more("best")).alias("n_best"), F.sum(F.col("count_sum") + more("n")).alias("count_sum"))
    return aligned.join(sums, "row_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
