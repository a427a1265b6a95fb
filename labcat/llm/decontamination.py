"""Benchmark items inside documents, by size-partitioned MinHash containment.

An item is far smaller than most documents, so their similarity says nothing.
Items are therefore parted by size, and documents are cut into overlapping
pieces of twice each part's size; a contained item is then a good share of some
piece, and both have some of their minima in common.  Short items would be too
small a share: they are looked up by some of their shingles, one more than may
be missing.  Candidates are confirmed on the full shingle sets of item and document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.llm.hashing import inside, mix, split_words, text_slices, window_hashes, word_hashes

# Items with up to so many shingles are looked up by the shingles themselves.
SHORT_ITEM = 16
SMALLEST_PART = 2 * SHORT_ITEM
FILTER_BITS = 22
NOTHING = np.uint32(0xFFFFFFFF)


class KeyTable:
    """Which items have a 64-bit key."""

    def __init__(self, keys: list[np.ndarray], items: list[int]):
        flat = np.concatenate(keys)
        order = np.argsort(flat, kind="stable")
        self.keys, self.items = flat[order], np.repeat(items, [len(k) for k in keys])[order]
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[flat >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, asked: np.ndarray) -> set[tuple[int, int]]:
        """(place, item) for each item that has a key of ``asked``; the place is that of the last axis."""
        where = np.nonzero(self.known[asked >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, asked[where], side) for side in ("left", "right"))
        return {(place, n) for place, a, b in zip(where[-1], low, high, strict=True) for n in self.items[a:b]}


class ItemIndex:
    """Keys and shingle sets of one block of items, by size."""

    def __init__(self, items: list[tuple[object, bytes]], ngram: int, percent: int, minima: int, seed: int = 7):
        self.ngram, self.percent = ngram, percent
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 1 << 31, minima, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = rng.integers(0, 1 << 32, minima, dtype=np.uint32)
        hashes, bounds = word_hashes(split_words([text for _, text in items], lower=True))
        runs = window_hashes(hashes, ngram)
        self.ids = [item for item, _ in items]
        self.sets = [np.unique(runs[a : max(a, b - ngram + 1)]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        shingles, uses = np.unique(np.concatenate([*self.sets, runs[:0]]), return_counts=True)
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        brief: dict[int, list[tuple[np.ndarray, int]]] = {}
        for number, own in enumerate(self.sets):
            if len(own) > SHORT_ITEM:
                part = 1 << (len(own) - 1).bit_length()
                found.setdefault(part, []).append((self.keys(self.hashed(own).min(axis=1)), number))
            elif len(own):
                rarest = np.argsort(uses[np.searchsorted(shingles, own)], kind="stable")
                found.setdefault(0, []).append((own[rarest[: len(own) * (100 - percent) // 100 + 1]], number))
            elif size := int(bounds[number + 1] - bounds[number]):
                self.sets[number] = window_hashes(hashes[bounds[number] : bounds[number + 1]], size)
                brief.setdefault(size, []).append((self.sets[number], number))
        self.parts = {part: KeyTable(*map(list, zip(*entries, strict=True))) for part, entries in found.items()}
        self.short = self.parts.pop(0, None)
        # Items of fewer words than a shingle, by their number of words.
        self.brief = {size: KeyTable(*map(list, zip(*entries, strict=True))) for size, entries in brief.items()}

    def hashed(self, shingles: np.ndarray) -> np.ndarray:
        """All hash functions of all shingles: one row per function."""
        return (shingles >> np.uint64(32)).astype(np.uint32) * self.factors[:, None] + self.offsets[:, None]

    def keys(self, minima: np.ndarray) -> np.ndarray:
        """Minima (one row per function) as keys that also tell the function."""
        number = np.arange(len(self.factors), dtype=np.uint64).reshape((-1,) + (1,) * (minima.ndim - 1))
        return mix((number << np.uint64(32)) | minima.astype(np.uint64))

    def candidates(self, runs: np.ndarray, valid: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first shingle, end, item) of pieces that share a minimum with an item."""
        size = SMALLEST_PART
        padded = -(-len(runs) // size) * size
        minima = np.full((len(self.factors), padded // size), NOTHING)
        values = np.zeros(padded, dtype=np.uint32)
        values[: len(runs)] = (runs >> np.uint64(32)).astype(np.uint32)
        blank = np.ones(padded, dtype=bool)
        blank[: len(runs)] = ~valid
        blank = np.flatnonzero(blank)
        for row, (factor, offset) in enumerate(zip(self.factors, self.offsets, strict=True)):
            level = values * factor + offset
            level[blank] = NOTHING
            while len(level) > minima.shape[1]:
                level = np.minimum(level[::2], level[1::2])
            minima[row] = level
        for part in range(SMALLEST_PART.bit_length() - 1, max(self.parts).bit_length()):
            size = 1 << part
            if size in self.parts:
                pieces = np.minimum(minima, np.append(minima[:, 1:], np.full((len(minima), 1), NOTHING), axis=1))
                yield from ((place * size, (place + 2) * size, n) for place, n in self.parts[size].find(self.keys(pieces)))
            if minima.shape[1] % 2:
                minima = np.append(minima, np.full((len(minima), 1), NOTHING), axis=1)
            minima = np.minimum(minima[:, ::2], minima[:, 1::2])

    def matches(self, texts: list[bytes | None]) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) where a text holds enough of an item's shingles."""
        hashes, bounds = word_hashes(split_words(texts, lower=True))
        for size, table in self.brief.items():
            starts = np.flatnonzero(inside(bounds, size))
            found = table.find(window_hashes(hashes, size)[starts])
            places = {(int(np.searchsorted(bounds, starts[place], "right")) - 1, item) for place, item in found}
            yield from ((text, item, 1) for text, item in sorted(places))
        runs = window_hashes(hashes, self.ngram)
        if not len(runs):
            return
        pairs = set()
        if self.short:
            pairs.update((int(np.searchsorted(bounds, place, "right")) - 1, item) for place, item in self.short.find(runs))
        for first, end, item in self.candidates(runs, inside(bounds, self.ngram)) if self.parts else ():
            touched = np.searchsorted(bounds, [first, end], "right") - 1
            pairs.update((text, item) for text in range(touched[0], min(touched[1], len(texts) - 1) + 1))
        for text, item in sorted(pairs):
            own = runs[bounds[text] : max(bounds[text], bounds[text + 1] - self.ngram + 1)]
            shared = int(np.isin(self.sets[item], own).sum())
            if shared and 100 * shared >= self.percent * len(self.sets[item]):
                yield text, item, shared


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    ngram: int = 5,
    percent: int = 80,
    minima: int = 64,
    items_per_pass: int = 20_000,
) -> DataFrame:
    """Every document that holds ``percent`` or more of an item's word shingles.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (of the item) and ``n_shared``.
    The items are the query set: blocks of about ``items_per_pass`` of them are
    held against all documents, one pass each.  A-Z are lower-cased.  The words of an
    item that is shorter than a shingle count as one.  Null and empty texts on
    either side match nothing.
    Repeated rows are matched each; other columns are ignored.
    """
    wanted = items.where(F.col(item_text_col).isNotNull()).select(item_id_col, F.col(item_text_col).cast("binary"))
    passes = max(1, math.ceil(wanted.count() / items_per_pass))
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    types = picked.schema["doc_id"].dataType.simpleString(), items.schema[item_id_col].dataType.simpleString()
    schema = "doc_id {}, item_id {}, n_shingles long, n_shared long".format(*types)

    def one_pass(number: int) -> DataFrame:
        block = wanted.where(F.pmod(F.xxhash64(F.col(item_id_col)), F.lit(passes)) == number)
        index = ItemIndex([(row[0], bytes(row[1])) for row in block.collect()], ngram, percent, minima)

        def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part in text_slices(batch["text"]):
                    ids = batch["doc_id"].iloc[part].tolist()
                    found = index.matches(batch["text"].iloc[part].tolist())
                    rows = [(ids[text], index.ids[item], len(index.sets[item]), shared) for text, item, shared in found]
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "n_shingles", "n_shared"])

        return picked.mapInPandas(match, schema)

    return reduce(DataFrame.union, map(one_pass, range(passes)))
