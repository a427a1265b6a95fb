"""Hashes of words, word sequences and byte strings, computed for whole batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# Odd multiplier of the rolling hash and the two of the 64-bit finaliser.
MULTIPLIER = 0x9E3779B97F4A7C15
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(MIX[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(MIX[1])
    return values ^ (values >> np.uint64(31))


def text_slices(texts: Sequence[bytes | None], max_bytes: int = 2 << 20) -> Iterator[slice]:
    """Cut a batch into runs of rows of about ``max_bytes``; one long text stands alone."""
    start = size = 0
    for row, text in enumerate(texts):
        length = len(text) if text is not None else 0
        if row > start and size + length > max_bytes:
            yield slice(start, row)
            start, size = row, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts))


def split_words(texts: Sequence[bytes | None], lower: bool = False) -> list[list[bytes]]:
    """Words between ASCII white space, with A-Z lower-cased on request; null: none."""
    if lower:
        return [text.lower().split() if text is not None else [] for text in texts]
    return [text.split() if text is not None else [] for text in texts]


def word_hashes(words: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch in one array, and where each text starts in it.

    The second array has one entry more than there are texts.
    """
    bounds = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) for w in words], out=bounds[1:])
    flat = np.empty(bounds[-1], dtype=object)
    flat[:] = [word for text in words for word in text]
    return pd.util.hash_array(flat, categorize=False), bounds


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` units, from sums over doubled lengths."""
    total = len(units) - length + 1
    if total <= 0:
        return np.empty(0, dtype=np.uint64)
    power, width, done = MULTIPLIER, 1, 0
    step, result, left = units.astype(np.uint64, copy=False), np.zeros(total, dtype=np.uint64), length
    shift = 1  # MULTIPLIER ** done
    while True:
        if left & width:
            result += step[done : done + total] * np.uint64(shift)
            shift = shift * power % (1 << 64)
            done += width
            if done == length:
                return mix(result)
        step = step[:-width] + step[width:] * np.uint64(power)
        power = power * power % (1 << 64)
        width *= 2


def inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each start of a window over the joined texts: does it stay within one text?"""
    total = max(0, int(bounds[-1]) - length + 1)
    marks = np.zeros(total + 1, dtype=np.int32)
    starts, ends = bounds[:-1], bounds[1:] - length + 1
    fits = ends > starts
    np.add.at(marks, starts[fits], 1)
    np.add.at(marks, ends[fits], -1)
    return np.cumsum(marks[:total]) > 0


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Mark every unit that a window of ``length`` at one of ``starts`` covers."""
    marks = np.zeros(total + 1, dtype=np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + length, -1)
    return np.cumsum(marks[:total]) > 0
