"""Removal of passages that an earlier document already has, found with suffix arrays.

Comparing all suffixes of a corpus would shuffle many times its size, so the
work is cut down first without losing a match. Of every 50 bytes the 20-byte
string with the smallest hash is an anchor; equal passages have equal anchors.
Anchors that only one document has are dropped. Where an earlier document has
the same text around an anchor, all of it is repeated, as hashes tell. Of
different texts around an anchor one copy each is left, and all 50-byte strings
of these that hold the anchor are compared through a suffix array, built by
refining buckets: suffixes start in buckets of their first bytes, and those
of a bucket are then told apart by the buckets of their later bytes, which by
then are refined themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from civicpulse.llm.words import map_texts

MATCH = 50
ANCHOR = 20
REACH = MATCH - ANCHOR
MULTIPLIER = 0x9E3779B97F4A7C15
#: Arrays of several times a slice's size are needed at once.
SLICE = 3 << 20


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """Values ``by`` places later, with zeros at the end."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _sliding(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over every ``length`` values in a row."""
    width = 1
    while width * 2 <= length:
        values, width = join(values[:-width], values[width:]), width * 2
    return join(values[: width - length], values[length - width :]) if length > width else values


class StringHashes:
    """64-bit hashes of any strings of a text, from sums over its beginnings."""

    def __init__(self, text: np.ndarray):
        factors = np.full(len(text) + 1, MULTIPLIER, np.uint64)
        factors[0] = 1
        self.sums = np.append(np.uint64(0), np.cumsum((text + np.uint64(1)) * np.cumprod(factors)[:-1]))
        factors[1:] = pow(MULTIPLIER, -1, 1 << 64)
        self.back = np.cumprod(factors)

    def at(self, places: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the strings from ``places`` to ``ends``."""
        found = (self.sums[ends] - self.sums[places]) * self.back[places]
        found ^= found >> np.uint64(32)
        return found * np.uint64(0xBF58476D1CE4E5B9)


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, StringHashes]:
    """Places and hashes of the anchors of texts that lie one after another, each up to its end."""
    strings = StringHashes(text)
    if len(text) < MATCH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), strings
    hashes = strings.at(slice(0, len(text) - ANCHOR + 1), slice(ANCHOR, len(text) + 1))
    order = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = _sliding(order, REACH + 1, np.minimum)
    # Strings that would go on into the next text hold no anchor.
    for back in range(1, MATCH):
        least[ends[(ends >= back) & (ends - back < len(least))] - back] = 0
    # An anchor is the least of some string that it lies in: of those that begin up to REACH places before.
    around = np.zeros(REACH, np.uint32)
    highest = _sliding(np.concatenate([around, least, around]), REACH + 1, np.maximum)
    places = np.flatnonzero(highest == order)
    return places, hashes[places], strings


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as bytes in a row, and where each ends."""
    values = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(values).to_numpy().astype(np.int64))
    first = np.frombuffer(values.buffers()[1], np.int64)[values.offset]
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[first : first + ends[-1]], ends


def _by_bucket(hashes: np.ndarray, buckets: int, columns: dict[str, np.ndarray], pieces: tuple | None = None) -> pa.RecordBatch:
    """One row per bucket of hashes, with the columns' values there as bytes.

    ``pieces`` is a text with where each hash's piece of it begins and how long it is; these follow as ``text``.
    """
    bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    parts = {n: [x.tobytes() for x in np.split(v[order], begins[1:])] if len(begins) else [] for n, v in columns.items()}
    if pieces:
        text, low, sizes = pieces[0], pieces[1][order], pieces[2][order]
        cuts = (np.cumsum(sizes) - sizes)[begins[1:]]
        parts["text"] = [x.tobytes() for x in np.split(text[_stretches(low, sizes)], cuts)] if len(begins) else []
    arrays = [pa.array(bucket[begins].astype(np.int64)), *(pa.array(x, pa.binary()) for x in parts.values())]
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *parts])


def _joined(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _surroundings(strings: StringHashes, places: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor its text's row, where all strings that hold it begin and end, and their hash, an even number."""
    row = np.searchsorted(ends, places, "right")
    low, high = np.maximum(places - REACH, np.append(0, ends)[row]), np.minimum(places + MATCH, ends[row])
    return row, low, high, strings.at(low, high) + (high - low).astype(np.uint64) & ~np.uint64(1)


def _shared_anchors(documents: DataFrame, buckets: int) -> DataFrame:
    """``doc_id`` and ``around``: hashes of the surroundings of those of its anchors that need attention.

    The hash is odd if an earlier document has the same surroundings, so all of
    them are repeated there. It is even if this document is the first with them
    and others have the anchor in different ones; only these are compared as text.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, ends = _texts(batch)
        places, hashes, strings = anchors(text, ends)
        row, _, _, around = _surroundings(strings, places, ends)
        ids = batch["doc_id"].cast(pa.int64()).to_numpy()[row]
        # Half a hash is enough here: anchors taken for equal by mistake only have more text compared.
        return _by_bucket(hashes, buckets, {"anchors": hashes.astype(np.uint32), "around": around, "ids": ids})

    def compare(table: pa.Table) -> pa.Table:
        anchor, around, ids = (_joined(table, *x) for x in (("anchors", np.uint32), ("around", np.uint64), ("ids", np.int64)))
        order = np.argsort(anchor)
        same = anchor[order][1:] == anchor[order][:-1]
        order = order[np.append(False, same) | np.append(same, False)]
        order = order[np.lexsort((ids[order], around[order], anchor[order]))]
        anchor, around, ids = anchor[order], around[order], ids[order]
        if not len(order):
            return pa.table({"doc_id": ids, "around": around.view(np.int64)})
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, around[1:] != around[:-1])
        later = ids > ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
        begins = np.flatnonzero(new_anchor)
        differs = np.add.reduceat(new.astype(np.int64), begins) > 1
        differs &= np.minimum.reduceat(ids, begins) < np.maximum.reduceat(ids, begins)
        chosen = later | np.repeat(differs, np.diff(np.append(begins, len(ids))))
        chosen &= new | np.append(True, ids[1:] != ids[:-1])
        return pa.table({"doc_id": ids[chosen], "around": (around | later.astype(np.uint64))[chosen].view(np.int64)})

    schema = "bucket long, anchors binary, around binary, ids binary"
    rows = map_texts(documents.where("doc_id is not null"), find, schema, SLICE)
    shared = rows.groupBy("bucket").applyInArrow(compare, "doc_id long, around long")
    return shared.groupBy("doc_id").agg(F.collect_list("around").alias("around"))


def equal_strings(text: np.ndarray, length: int = MATCH) -> np.ndarray:
    """For each place a number that only places with the same next ``length`` bytes share.

    The numbers are places' ranks in the suffix array of ``text`` cut off after
    ``length`` bytes. The text is taken to go on with zeros.
    """
    first = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(7, np.uint8)), 8)
    keys = np.ascontiguousarray(first).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys)
    ranks = _ranks(order, keys)
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        later = _shifted(ranks, step)
        # Only buckets with several members are still to be refined; the ranks of others stay.
        sizes = np.bincount(ranks, minlength=len(text) + 1)
        open_places = np.flatnonzero(sizes[ranks] > 1)
        keys = ranks[open_places].astype(np.uint64) << np.uint64(32) | later[open_places].astype(np.uint64)
        order = np.argsort(keys)
        keys, places = keys[order], open_places[order]
        new = np.append(True, keys[1:] != keys[:-1])
        bucket = keys >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        within = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
        ranks = ranks.copy()
        ranks[places] += np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0)).astype(np.int64) - (np.arange(len(keys)) - within)
        depth += step
    return ranks


def _ranks(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each place's bucket: where the first place with an equal key stands in the order."""
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return ranks


def _covered(starts: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, begin and end of the stretches that strings of ``length`` bytes from these ordered places cover."""
    if not len(starts):
        return owner, starts, starts
    new = np.append(True, (np.diff(starts) > length) | (owner[1:] != owner[:-1]))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return owner[new], starts[new], starts[last] + length


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches of these sizes, one stretch after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _repeated_ranges(documents: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, begin, end`` of stretches of documents that earlier documents hold."""
    kinds = {"ids": np.int64, "places": np.int32, "done": np.int32, "sizes": np.uint8}

    def surroundings(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, ends = _texts(batch)
        places, hashes, strings = anchors(text, ends)
        row, low, high, around = _surroundings(strings, places, ends)
        lists = pc.fill_null(batch["around"], pa.scalar([], batch["around"].type))
        of_row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        in_row = lambda hashes, row: hashes + row.astype(np.uint64) * np.uint64(MULTIPLIER)
        wanted = in_row(lists.flatten().to_numpy().view(np.uint64), of_row)
        repeated = np.isin(in_row(around | np.uint64(1), row), wanted)
        compared = np.flatnonzero(np.isin(in_row(around, row), wanted) & ~repeated)
        # Repeated surroundings that touch become one stretch, whose text isn't needed any more.
        repeated = np.flatnonzero(repeated)
        new = np.append(True, (low[repeated][1:] > high[repeated][:-1]) | (np.diff(row[repeated]) > 0))[: len(repeated)]
        first, last = repeated[new], repeated[np.append(new[1:], True)[: len(repeated)]]
        begin = np.concatenate([low[first], low[compared]])
        done = np.concatenate([high[last] - low[first], np.zeros(len(compared), np.int64)])
        sizes = np.concatenate([np.zeros(len(first), np.int64), (high - low)[compared]])
        row = np.concatenate([row[first], row[compared]])
        ids = batch["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()[row]
        columns = {"ids": ids, "places": begin - np.append(0, ends)[row], "done": done, "sizes": sizes}
        bucket = np.concatenate([ids[: len(first)].view(np.uint64) * np.uint64(MULTIPLIER), hashes[compared]])
        columns = {name: values.astype(kinds[name]) for name, values in columns.items()}
        return _by_bucket(bucket, buckets, columns, (text, begin, sizes))

    def compare(table: pa.Table) -> pa.Table:
        ids, places, done, sizes = (_joined(table, name, kind).astype(np.int64) for name, kind in kinds.items())
        text = _joined(table, "text", np.uint8)
        settled = done > 0
        settled_rows = ids[settled], places[settled], (places + done)[settled]
        ids, places, sizes = ids[~settled], places[~settled], sizes[~settled]
        piece = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        fits = np.flatnonzero(offset + MATCH <= sizes[piece])
        ranks = equal_strings(text)[fits] if len(fits) else fits
        owner = ids[piece[fits]]
        earliest = np.full(len(text) + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, ranks, owner)
        later = owner > earliest[ranks]
        fits = fits[later]
        who, begin, end = _covered(offset[fits], piece[fits], MATCH)
        return pa.table({
            "doc_id": np.concatenate([settled_rows[0], ids[who]]),
            "begin": np.concatenate([settled_rows[1], places[who] + begin]),
            "end": np.concatenate([settled_rows[2], places[who] + end]),
        })

    # Joined and read just as for the cuts later on, so that Spark shuffles the texts once for both.
    texts = documents.join(shared, "doc_id", "left")
    schema = "bucket long, " + ", ".join(f"{name} binary" for name in [*kinds, "text"])
    return (
        map_texts(texts, surroundings, schema, SLICE)
        .groupBy("bucket")
        .applyInArrow(compare, "doc_id long, begin long, end long")
    )


def remove_repeats(documents: DataFrame, buckets: int | None = None) -> DataFrame:
    """``source, kept (binary), n_bytes, n_removed, n_spans`` of every document.

    ``source`` holds the other columns of ``documents``, ``doc_id`` among them.

    A byte goes if a 50-byte string over it also starts in a document with a
    smaller ``doc_id``; ``n_spans`` counts the stretches removed. Null texts
    count as empty. Rows with equal or null ids never make each other shorter.
    ``buckets`` is in how many groups passages are compared; by default it
    follows the size of the input, so that groups don't grow with it.
    """
    others = [column for column in documents.columns if column != "text"]
    whole = documents.select("doc_id", "text", F.struct(*others).alias("source"))
    # Several buckets per task that reads documents keep the suffix arrays small.
    buckets = buckets or max(8, 12 * documents.select("text").rdd.getNumPartitions())
    shared = _shared_anchors(whole.select("doc_id", "text"), buckets)
    ranges = _repeated_ranges(whole, shared, buckets)
    spans = ranges.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, counts = [], []
        for text, found in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["spans"].to_pylist(), strict=True):
            text, parts, at, removed, n, last = text or b"", [], 0, 0, 0, -1
            for begin, end in ((s["begin"], s["end"]) for s in found or ()):
                n += begin > last
                if begin > at:
                    parts.append(text[at:begin])
                removed += max(0, end - max(at, begin))
                at, last = max(at, end), max(last, end)
            kept.append(b"".join([*parts, text[at:]]))
            counts.append((len(text), removed, n))
        columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch["source"], pa.array(kept, pa.binary()), *columns],
            ["source", "kept", "n_bytes", "n_removed", "n_spans"],
        )

    schema = whole.select("source").schema.add("kept", BinaryType())
    for count in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(count, LongType())
    return map_texts(whole.join(spans, "doc_id", "left"), cut, schema, SLICE)
