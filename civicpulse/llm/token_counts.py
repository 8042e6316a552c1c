"""Greedy word-piece token counts in linear time, without building the pieces.

A trie of the vocabulary gets failure links as in an Aho-Corasick automaton.
When no longer piece continues, the link leads to the node of what is left
after the longest pieces so far are split off, and the number of these pieces
was worked out beforehand. A word is thus read once, character by character.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicpulse.llm.words import batch_words, map_texts, sums_by_row

WORD_START = "▁"


class LongestMatchCounter:
    """Counts the pieces that greedy longest-match splitting gives a word.

    ``initial`` holds the pieces that can begin a word, ``inner`` those that
    can follow. A word that they don't cover counts as one unknown token.
    """

    def __init__(self, initial: Iterable[str], inner: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        self.failure: list[int] = [-1, -1]
        self.popped: list[int] = [0, 0]
        piece_end: set[int] = set()
        for root, pieces in ((0, initial), (1, inner)):
            for piece in pieces:
                node = root
                for character in piece:
                    node = self.next[node].setdefault(character, len(self.next))
                    if node == len(self.next):
                        self.next.append({})
                        self.failure.append(-1)
                        self.popped.append(0)
                if node != root:
                    piece_end.add(node)
        self._link(piece_end)

    def _link(self, piece_end: set[int]) -> None:
        waiting = deque((0, 1))
        while waiting:
            parent = waiting.popleft()
            for character, node in self.next[parent].items():
                waiting.append(node)
                if node in piece_end:
                    self.failure[node], self.popped[node] = 1, 1
                    continue
                # Split pieces off the parent's text until the rest can be continued.
                rest, count = self.failure[parent], self.popped[parent]
                while rest >= 0 and character not in self.next[rest]:
                    rest, count = self.failure[rest], count + self.popped[rest]
                if rest >= 0:
                    self.failure[node], self.popped[node] = self.next[rest][character], count

    def count(self, word: str) -> int:
        """Pieces of a word; 0 if the vocabulary doesn't cover it."""
        node, total = 0, 0
        for character in word:
            while character not in self.next[node]:
                total += self.popped[node]
                node = self.failure[node]
                if node < 0:
                    return 0
            node = self.next[node][character]
        while node != 1:
            total += self.popped[node]
            node = self.failure[node]
            if node < 0:
                return 0
        return total


def read_pieces(vocabulary: str | None = None) -> tuple[list[str], list[str]]:
    """Word-initial and inner pieces of a sentencepiece model file.

    Initial pieces keep their word-start mark. The bare mark is one of them, so
    that a word can also begin with inner pieces.
    ``vocabulary`` defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    import sentencepiece

    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    pieces = [model.id_to_piece(i) for i in plain]
    return [p for p in pieces if p.startswith(WORD_START)], [p for p in pieces if WORD_START not in p]


def token_counts(documents: DataFrame, initial: list[str], inner: list[str]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` (words not covered, one token each).

    Words are split at ASCII white space and keep their case. Null and empty
    texts have no words. Each word is split with a word-start mark in front, as
    ``initial`` pieces have it. The vocabulary travels to the tasks, which build
    the automaton once each.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast((initial, inner))
    built: list[LongestMatchCounter] = []

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not built:
            built.append(LongestMatchCounter(*vocabulary.value))
        words = batch_words(batch["text"], lower=False)
        marked = (WORD_START + word for word in words.distinct.to_pylist())
        pieces = np.fromiter(map(built[0].count, marked), np.int64, len(words.distinct))
        known = pieces[words.code]
        unknown = sums_by_row(known == 0, words, batch.num_rows).astype(np.int64)
        tokens = sums_by_row(known, words, batch.num_rows).astype(np.int64) + unknown
        counts = [np.diff(words.starts), tokens, unknown]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), *map(pa.array, counts)], ["doc_id", "n_words", "n_tokens", "n_unknown"]
        )

    return map_texts(
        documents.select("doc_id", "text"), count, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
