"""Words of a batch of texts as integer codes, so that Python tasks work on each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts are handled in slices of about this many bytes, so that memory doesn't follow the batch size.
SLICE_BYTES = 12 << 20
#: A slice has no more rows than this, so that a row's place fits into 16 bits.
SLICE_ROWS = 1 << 16


@dataclass
class BatchWords:
    """Words in reading order: ``row`` of its text, ``code`` into ``distinct``; ``starts`` has each row's first word."""

    row: np.ndarray
    code: np.ndarray
    distinct: pa.Array
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every batch and task."""
        return word_hashes(self.distinct)[self.code]


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """64-bit hashes of distinct words."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def batch_words(texts: pa.Array, lower: bool = True) -> BatchWords:
    """Splits texts at ASCII white space; ``lower`` turns A-Z to a-z first. A null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    flat, rows = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(flat), 0)
    flat, rows = flat.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]
    # Lowered here, not earlier: ascii_lower gives wrong offsets for slices of arrays, and a filter's result is none.
    coded = (pc.ascii_lower(flat) if lower else flat).dictionary_encode()
    starts = np.searchsorted(rows, np.arange(len(texts) + 1))
    return BatchWords(rows, coded.indices.to_numpy(), coded.dictionary, starts)


def map_texts(
    documents: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``function`` over the rows of ``documents`` in slices of bounded bytes; it returns columns of ``schema``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, slice_bytes):
                result = function(piece)
                yield from result.to_batches() if isinstance(result, pa.Table) else [result]
        # Python workers outlive their tasks; what this one needed is free for the next one's JVM.
        pa.default_memory_pool().release_unused()

    return documents.mapInArrow(task, schema)


def slices(batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch of about ``slice_bytes`` each, one row at least."""
    if not batch.num_rows:
        return
    per_row = max(1, batch.nbytes // batch.num_rows)
    rows = min(max(1, slice_bytes // per_row), SLICE_ROWS)
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def sums_by_row(values: np.ndarray, words: BatchWords, rows: int) -> np.ndarray:
    """The sum of a value per word for each text."""
    return np.bincount(words.row, weights=values, minlength=rows)
