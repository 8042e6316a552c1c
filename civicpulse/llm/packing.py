"""Cost-balanced packing of documents into training sequences of one length.

The cost of a document in a sequence is its tokens plus their square times a
factor, as attention works on pairs of tokens. Documents go in descending
order to the cheapest sequence that still has room, so that sequences take
about equally long to train on.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from civicpulse.llm.words import batch_words, slices

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
#: Text that is packed together; more leaves less padding.
GROUP_BYTES = 10 << 20
#: Text that is tokenized at once, which takes many times its size in memory.
TOKENIZED_BYTES = 2 << 20
#: Western European letters, composed, in either case.
LETTERS = "a-zß-öø-ÿÀ-ÖØ-Þ"
PLAIN = re.compile(f"([{LETTERS}]+)([.,]?)")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Token ids of texts, tokenizing each distinct word once.

    The tokenizer has to drop white space and treat words apart, as those with
    word-end pieces do; its ids for a text are then its words' ids in a row.
    Up to ``remembered`` words are kept between batches and tasks of a worker,
    with their ids as bytes, which take a fraction of a list's memory.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        letters = [chr(c) for c in range(ord("a"), 256) if PLAIN.fullmatch(chr(c))]
        self.spelling = str.maketrans({c: self._spelled(c) for c in letters})

    def _spelled(self, letter: str) -> str:
        """A letter as the merge model gets it."""
        lower = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(lower))

    def ids_of(self, word: str) -> bytes:
        """Ids (little-endian, 32 bits each) of one word in which A-Z are lower-case; a run of letters goes to the merge model at once."""
        ids = self.known.get(word)
        if ids is None:
            plain = PLAIN.fullmatch(word)
            if plain is None or word == plain[2]:
                ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
            elif plain[2]:
                ids = self.ids_of(plain[1]) + self.ids_of(plain[2])
            else:
                tokens = self.tokenizer.model.tokenize(word.translate(self.spelling))
                ids = _packed([token.id for token in tokens])
            self.known[word] = ids
        return ids

    def texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text closed by ``end_id``, and where each text starts."""
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [self._some_texts(part["text"], end_id) for part in slices(whole, TOKENIZED_BYTES)]
        lengths = np.concatenate([np.zeros(1, np.int64), *(lengths for _, lengths in parts)])
        return np.concatenate([np.zeros(0, "<u4"), *(ids for ids, _ in parts)]), np.cumsum(lengths)

    def _some_texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in a row, and how many each text has."""
        words = batch_words(texts)
        known = self.known.get
        pieces = [known(word) or self.ids_of(word) for word in words.distinct.to_pylist()]
        if len(self.known) > self.remembered:
            self.known.clear()
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        firsts = np.concatenate([[0], np.cumsum(sizes)])[:-1] if len(pieces) else sizes
        flat = np.append(np.frombuffer(b"".join(pieces), "<u4"), np.array([end_id], "<u4"))
        # Each text's end is one more "word", after its last one.
        last = np.arange(1, len(texts) + 1)
        ends = words.starts[1:]
        word_firsts = np.insert(firsts[words.code], ends, len(flat) - 1)
        word_sizes = np.insert(sizes[words.code], ends, 1)
        before = np.concatenate([[0], np.cumsum(word_sizes)])
        ids = flat[np.repeat(word_firsts - before[:-1], word_sizes) + np.arange(before[-1])]
        return ids, np.diff(before[np.concatenate([[0], ends + last])])


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, as they share most words."""
    return WordTokenizer(path)


def place(lengths: np.ndarray, capacity: int, pair_cost: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents of these lengths.

    Stretches of ``capacity`` tokens fill sequences of their own. What remains
    of each document goes, longest first, to the sequence of least cost with
    room for it; if none has, it is cut over the sequences with most room. Only
    as many sequences are opened as the tokens need.
    """
    sequence = 0
    for document in np.flatnonzero(lengths >= capacity):
        for start in range(0, lengths[document] - capacity + 1, capacity):
            yield document, start, capacity, sequence, 0
            sequence += 1
    rest = lengths % capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for document in np.argsort(-rest, kind="stable"):
        left, start = int(rest[document]), int(lengths[document] - rest[document])
        while left:
            fits = np.flatnonzero(room >= left)
            target = fits[np.argmin(cost[fits])] if len(fits) else int(np.argmax(room))
            part = min(left, int(room[target]))
            yield document, start, part, sequence + target, capacity - int(room[target])
            room[target] -= part
            cost[target] += part + pair_cost * part * part
            left, start = left - part, start + part


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1, pair_cost: float = 1 / 2048
) -> DataFrame:
    """Where each token of each document goes: one row per piece of a document in a sequence.

    Every slice of a task's documents (some 10 MB of text) is packed by itself
    and leaves less than one sequence of padding, so neither memory nor a
    group grows with the data. A null text is packed as an empty one, of its
    end token alone. ``tokenizer`` defaults to ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names on each executor. Sequence ids are
    unique within one result, not without gaps.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        words = shared_tokenizer(path)
        sequence = TaskContext.get().partitionId() << 40
        for batch in (piece for whole in batches for piece in slices(whole, GROUP_BYTES)):
            ids, starts = words.texts(batch["text"], end_id)
            lengths = np.diff(starts)
            pieces = np.array(list(place(lengths, capacity, pair_cost)), np.int64).reshape(-1, 5)
            document, start, length, target, offset = pieces.T
            first = starts[document] + start
            sums = np.array([zlib.crc32(ids[a : a + n]) for a, n in zip(first, length, strict=True)], np.int64)
            columns = [start, length, sums, lengths[document], target + sequence, offset]
            doc_ids = pc.take(batch["doc_id"].cast(pa.int64()), pa.array(document))
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *map(pa.array, columns)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += int(target.max()) + 1
        # Python workers outlive their tasks; what this one needed is free for others.
        pa.default_memory_pool().release_unused()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
