"""Hashed character n-grams of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier, so that products of bytes spread over 64 bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def character_ngrams(words: pa.Array, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(word, feature)`` of every n-gram of bytes in words set between spaces; features have ``bits`` bits."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = words.cast(pa.large_string())
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    padded = pc.binary_join_element_wise(space, words, space, nothing)
    lengths = pc.binary_length(padded).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    text = np.frombuffer(padded.buffers()[2], np.uint8, count=ends[-1]).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    left = ends[word] - np.arange(len(text))  # bytes up to the word's end
    found_words, features = [], []
    rolling = np.zeros(len(text), np.uint64)
    for n in range(1, min(max(sizes), len(text)) + 1):
        rolling[: len(text) - n + 1] = (rolling[: len(text) - n + 1] + text[n - 1 :] + np.uint64(1)) * MULTIPLIER
        if n in sizes:
            inside = left >= n
            found_words.append(word[inside])
            features.append((rolling[inside] ^ np.uint64(n)) * MULTIPLIER >> np.uint64(64 - bits))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_words]), np.concatenate([none.astype(np.uint64), *features]).astype(np.int64)
