"""Benchmark passages in documents, found by the stretches that edits leave whole.

Among the edits of a passage some stretches stay as they were, and the longest
of them is the longer the longer the item is. So every item is looked for by all
its substrings of a size that follows from its own length. Where one is found,
the surroundings must share enough shorter substrings with the item; what is
left is checked by exact edit distance. Short items are looked for as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicpulse.llm.words import map_texts

#: Bytes as they are compared: A-Z in lower case, white space as spaces.
FOLD = np.array([32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


#: Texts are searched in slices of this many bytes, as several hashes per byte are needed at once.
SLICE = 3 << 20
#: Shorter items are too short to tell an edited passage from chance and must be found whole.
WHOLE = 48
#: An item's seeds are so long that, with as many edits as are allowed, one is left whole this often.
SEED_RECALL = 0.97
#: The surroundings of a seed are compared by substrings of this size, hashed to so many bits.
GRAM, GRAM_BITS = 5, 15
#: They must share this part of the substrings that allowed edits leave whole on average.
GRAM_SHARE = 0.45
#: Bytes that words are made of.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def seed_size(length: int, max_edit_share: float) -> int:
    """Size of the seeds of an item; even, so that there are few sizes."""
    kept, stretches = 1 - max_edit_share, max_edit_share * length + 1
    sizes = [q for q in range(4, 33, 2) if 1 - (1 - kept**q) ** stretches >= SEED_RECALL]
    return max(sizes, default=4)


def _codes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on; ``text`` needs 32 bytes more at its end."""
    n = len(text) - 32
    eight = np.ndarray(n + 24, "<u8", text.tobytes(), strides=(1,))
    codes = eight[:n] & np.uint64(2 ** (8 * min(size, 8)) - 1)
    for start in [*range(8, size - 8, 8), size - 8] if size > 8 else []:
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + eight[start : start + n]
    codes = codes * np.uint64(0xBF58476D1CE4E5B9)
    return (codes ^ codes >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)


class ItemIndex:
    """Seeds of some benchmark items by size, which short substrings each item has, and its parts.

    An item's edits are at least the sum of the fewest edits of its parts. Parts
    have up to 64 bytes, so that many are compared at once in plain integers.
    """

    def __init__(self, items: list[tuple[int, bytes]], max_edit_share: float):
        self.items = items
        self.lengths = np.array([len(item) for _, item in items])
        self.allowed = np.where(self.lengths < WHOLE, 0, (self.lengths * max_edit_share).astype(int))
        self.least = GRAM_SHARE * (1 - max_edit_share) ** GRAM * self.lengths
        self.grams = np.zeros((len(items), 1 << GRAM_BITS - 3), np.uint8)
        seeds: dict[int, list] = defaultdict(list)
        for i, (_, item) in enumerate(items):
            text = np.frombuffer(item + bytes(32), np.uint8)
            whole = len(item) < WHOLE
            size = min(len(item), 8) if whole else seed_size(len(item), max_edit_share)
            codes = _codes(text, size)[: 1 if whole else len(item) - size + 1]
            seeds[size].append((codes, np.full(len(codes), i), np.arange(len(codes))))
            gram = (_codes(text, GRAM) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)[: max(0, len(item) - GRAM + 1)]
            np.bitwise_or.at(self.grams[i], gram >> 3, (1 << (gram & 7)).astype(np.uint8))
        self.n_parts = -(-self.lengths // 64)
        self.first_part = np.cumsum(self.n_parts) - self.n_parts
        self.places = np.zeros((self.n_parts.sum(), 256), np.uint64)
        for first, (_, item) in zip(self.first_part, items, strict=True):
            at = np.arange(len(item))
            np.bitwise_or.at(self.places, (first + at // 64, np.frombuffer(item, np.uint8)), np.uint64(1) << (at % 64).astype(np.uint64))
        self.seeds = {}
        for size, parts in seeds.items():
            codes, owner, offset = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(codes, kind="stable")
            maybe = np.zeros(1 << 22, bool)
            maybe[codes >> np.uint64(42)] = True
            self.seeds[size] = codes[order], owner[order], offset[order], maybe

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the places in ``text`` where they may begin, give or take the allowed edits."""
        grams = (_codes(text, GRAM) >> np.uint64(64 - GRAM_BITS)).astype(np.int32)
        found = []
        for size, (ordered, owner, offset, maybe) in self.seeds.items():
            codes = _codes(text, size)
            hits = np.flatnonzero(maybe[codes >> np.uint64(42)])
            low, high = (np.searchsorted(ordered, codes[hits], side) for side in ("left", "right"))
            n = high - low
            seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            item, at = owner[seed], np.repeat(hits, n) - offset[seed]
            # Of an item's neighbouring places one is enough.
            band = (at + len(text)) // (self.allowed[item] + 1)
            first = np.unique(item * (4 * len(text)) + band, return_index=True)[1]
            found.append(self._near(text, *self._alike(grams, item[first], at[first])))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _alike(self, grams: np.ndarray, item: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those candidates whose surroundings share enough short substrings with the item."""
        kept = []
        for start in range(0, len(item), 1 << 13):  # parts of bounded size
            i, a = item[start : start + (1 << 13)], at[start : start + (1 << 13)]
            spare = self.allowed[i]
            sizes = self.lengths[i] + 2 * spare
            begins = np.cumsum(sizes) - sizes
            place = np.repeat(a - spare - begins, sizes) + np.arange(sizes.sum())
            gram = grams[np.clip(place, 0, len(grams) - 1)]
            shared = self.grams[np.repeat(i, sizes), gram >> 3] >> (gram & 7).astype(np.uint8) & 1
            kept.append((np.add.reduceat(shared, begins, dtype=np.int64) >= self.least[i]) | (self.lengths[i] < WHOLE))
        chosen = np.concatenate(kept) if kept else np.zeros(0, bool)
        return item[chosen], at[chosen]

    def _near(self, text: np.ndarray, item: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those candidates whose parts have no more edits together than the item may have."""
        order = np.argsort(self.allowed[item], kind="stable")
        item, at = item[order], at[order]
        n = self.n_parts[item]
        owner = np.repeat(np.arange(len(item)), n)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        edits = np.zeros(len(item), np.int64)
        for start in range(0, len(owner), 1 << 13):  # parts that stay in the processor's cache
            own, part = owner[start : start + (1 << 13)], number[start : start + (1 << 13)]
            of = item[own]
            spare = 2 * self.allowed[of]
            sizes = np.minimum(self.lengths[of] - 64 * part, 64)
            fewest = self._part_edits(text, self.first_part[of] + part, sizes, at[own] + 64 * part - spare, int((sizes + 2 * spare).max()))
            np.add.at(edits, own, fewest)
        chosen = edits <= self.allowed[item]
        return item[chosen], at[chosen]

    def _part_edits(self, text: np.ndarray, parts: np.ndarray, sizes: np.ndarray, begins: np.ndarray, steps: int) -> np.ndarray:
        """As ``passage_edits`` for many parts, each in the ``steps`` bytes from its begin on."""
        one = np.uint64(1)
        last = (sizes - 1).astype(np.uint64)
        up, down = np.full(len(parts), ~np.uint64(0)), np.zeros(len(parts), np.uint64)
        edits, best = sizes.astype(np.int64), sizes.astype(np.int64)
        for step in range(steps):
            equal = self.places[parts, text[np.clip(begins + step, 0, len(text) - 1)]]
            diagonal = (((equal & up) + up) ^ up) | equal | down
            more, less = down | ~(diagonal | up), up & diagonal
            edits += (more >> last & one).view(np.int64) - (less >> last & one).view(np.int64)
            more, less = more << one, less << one
            up, down = less | ~(diagonal | more), more & diagonal
            np.minimum(best, edits, out=best)
        return best


def passage_edits(item: bytes, text: bytes) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where the first such part ends.

    The columns of the edit table are kept as bits of whole numbers (Myers).
    """
    places: dict[int, int] = defaultdict(int)
    for i, byte in enumerate(item):
        places[byte] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best, end = edits, 0
    for i, byte in enumerate(text, 1):
        equal = places.get(byte, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(diagonal | more) & full, more & diagonal
        if edits < best:
            best, end = edits, i
    return best, end


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    """Folded items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = FOLD[np.frombuffer((row.text or "").encode().strip(), np.uint8)].tobytes()
        if row.item_id is not None and item:
            block.append((row.item_id, item))
            size += len(item)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """``doc_id, item_id, edits, end``: items of which a document holds a passage.

    A passage counts if at most ``max_edit_share`` of the item's bytes are
    edited; ``end`` is the byte where it ends, and each item is told once per
    document with its fewest edits. Upper case and kinds of white space make no
    difference. Items of less than 48 bytes count only where they stand whole and
    between word boundaries; null and blank ones are left out. The benchmark is the query set:
    it is taken in blocks of ``block_bytes``, each held against all documents.
    """
    schema = "doc_id long, item_id long, edits int, end long"
    found = [
        _leaks_of_block(documents.select("doc_id", "text"), block, max_edit_share, schema)
        for block in _item_blocks(benchmark, block_bytes)
    ]
    none = documents.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found) if found else none


def _leaks_of_block(
    documents: DataFrame, items: list[tuple[int, bytes]], max_edit_share: float, schema: str
) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)
    built: list[ItemIndex] = []

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not built:
            built.append(ItemIndex(shared.value, max_edit_share))
        texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first : first + ends[-1]]
        text = np.append(FOLD[raw], np.zeros(32, np.uint8))
        begin = ends - sizes
        best: dict[tuple[int, int], tuple[int, int]] = {}
        items, places = built[0].candidates(text)
        # The text that holds the middle of the place; a passage lies in one text.
        middle = np.clip(places + built[0].lengths[items] // 2, 0, max(0, int(ends[-1]) - 1))
        for item, at, document in zip(items.tolist(), places.tolist(), np.searchsorted(ends, middle, "right").tolist(), strict=True):
            item_id, wanted = built[0].items[item]
            allowed = int(built[0].allowed[item])
            low = max(int(begin[document]), at - 2 * allowed)
            high = min(int(ends[document]), at + len(wanted) + 2 * allowed)
            if len(wanted) < WHOLE:
                inside = (low > begin[document] and IN_WORD[text[low - 1]]) or (high < ends[document] and IN_WORD[text[high]])
                if inside or text[low:high].tobytes() != wanted:
                    continue
            edits, end = passage_edits(wanted, text[low:high].tobytes())
            if edits <= allowed:
                told = (edits, low + end - int(begin[document]))
                best[document, item_id] = min(best.get((document, item_id), told), told)
        keys = sorted(best)
        columns = [
            batch["doc_id"].cast(pa.int64()).take(pa.array([d for d, _ in keys], pa.int64())),
            pa.array([i for _, i in keys], pa.int64()),
            pa.array([best[k][0] for k in keys], pa.int32()),
            pa.array([best[k][1] for k in keys], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "end"])

    return map_texts(documents, search, schema, SLICE)
