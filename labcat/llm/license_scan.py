"""Licence notices and texts in documents: winnowed fingerprints find them, alignment measures them.

A banded alignment follows a text as long as only a few words were added or left
out.  Where whole passages were, it loses the rest; such texts are measured by
the longest common sequence of their words near shared fingerprints, with gaps of
any length between them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.llm.hashing import inside, text_slices, window_hashes, word_hashes
from labcat.llm.license_texts import known_texts

IGNORED = b""".,;:!?'"()[]<>*#/-"""
FILTER_BITS = 20
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def plain_words(text: bytes | None) -> list[bytes]:
    """Words in lower case without punctuation; those that were only punctuation are gone."""
    return text.lower().translate(None, IGNORED).split() if text is not None else []


class TemplateIndex:
    """Fingerprints of all templates: which template and place each one comes from.

    Lost and added words cut a match into stretches.  Where the longest is sure to
    hold ``ngram`` words, runs of that length are winnowed with a window that it
    also holds.  Shorter templates are found by single words, one more than may be
    lost; long ones are taken, as they are rarer.
    """

    def __init__(self, templates: list[tuple[str, str]], ngram: int, window: int, band: int, percent: int):
        self.names = [name for name, _ in templates]
        self.percent, self.reach = percent, ngram + window + band
        self.order: dict[int, tuple[dict[bytes, int], dict[bytes, int]]] = {}
        self.words = [plain_words(text.encode()) for _, text in templates]
        self.least: list[int] = []
        self.winnowed: set[int] = set()
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {1: {}, ngram: {}}
        for number, words in enumerate(self.words):
            lost = len(words) * (100 - percent) // 100
            stretch = -(-(len(words) - lost) // (lost + band + 1))
            length = ngram if stretch >= ngram else 1
            hashes = window_hashes(word_hashes([words])[0], length)
            if length == 1:
                chosen = set(sorted(range(len(words)), key=lambda place: -len(words[place]))[: lost + 1])
            else:
                self.winnowed.add(number)
                width = min(window, stretch - ngram + 1)
                chosen = {start + int(np.argmin(hashes[start : start + width])) for start in range(len(hashes) - width + 1)}
            for place in chosen:
                self.places[length].setdefault(int(hashes[place]), []).append((number, place))
            # A lost word spoils the runs that hold it, an added one those that it parts.
            self.least.append(max(1, len(chosen) - length * lost - (length - 1) * band))
        self.known = {length: np.array(sorted(places), dtype=np.uint64) for length, places in self.places.items()}
        self.filters = {length: np.zeros(1 << FILTER_BITS, dtype=bool) for length in self.places}
        for length, known in self.known.items():
            self.filters[length][known >> np.uint64(64 - FILTER_BITS)] = True

    def seeds(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Places in a batch whose words carry a fingerprint, with the templates and places it comes from."""
        for length, places in self.places.items():
            runs = window_hashes(hashes, length)
            likely = np.flatnonzero(self.filters[length][runs >> np.uint64(64 - FILTER_BITS)] & inside(bounds, length))
            for place in likely[np.isin(runs[likely], self.known[length])]:
                yield int(place), places[int(runs[place])]

    def starts(self, seeds: list[tuple[int, int]], band: int) -> Iterator[tuple[int, int]]:
        """The (template, start) around which as many seeds lie as a match has at least."""
        seeds = sorted(seeds)
        for template, start in sorted(set(seeds)):
            near = bisect_right(seeds, (template, start + band)) - bisect_left(seeds, (template, start - band))
            if near >= self.least[template]:
                yield template, start

    def align(self, words: list[bytes], template: int, start: int, band: int) -> tuple[int, int, int]:
        """Most template words in order near ``start``, with the first and last word they match.

        Row by row through the template, a cell holds the best (matches, -first,
        last) that ends at most at one of the ``2 * band + 1`` words around the diagonal.
        """
        width = 2 * band + 1
        best = [(0, 0, -1)] * (width + 1)
        for row, wanted in enumerate(self.words[template]):
            now = []
            for shift in range(width):
                place = start + row + shift - band
                score = max(best[shift + 1], now[-1]) if now else best[shift + 1]
                if 0 <= place < len(words) and words[place] == wanted:
                    count, first, _ = best[shift]
                    score = max(score, (count + 1, first if count else -place, place))
                now.append(score)
            best = [*now, now[-1]]
        count, first, last = max(best)
        return count, -first, last


    def _places_of(self, template: int) -> tuple[dict[bytes, int], dict[bytes, int]]:
        """For each word of a template the places where it stands, as bits, from the front and from the back."""
        if template not in self.order:
            both: tuple[dict[bytes, int], dict[bytes, int]] = {}, {}
            words = self.words[template]
            for found, own in zip(both, (words, words[::-1]), strict=True):
                for place, word in enumerate(own):
                    found[word] = found.get(word, 0) | 1 << place
            self.order[template] = both
        return self.order[template]

    def parted(self, words: list[bytes], template: int, near: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Matches with gaps of any length among the words marked in ``near``: words matched, first and last one."""
        needed = -(-self.percent * len(self.words[template]) // 100)
        while near.sum() >= needed:
            places = np.flatnonzero(near).tolist()
            count, last = common_sequence(words, places, self._places_of(template)[0], len(self.words[template]))
            if count < needed:
                return
            before = [place for place in reversed(places) if place <= last]
            _, first = common_sequence(words, before, self._places_of(template)[1], len(self.words[template]))
            yield count, first, last
            near[first : last + 1] = False


def common_sequence(words: list[bytes], places: list[int], bits: dict[bytes, int], size: int) -> tuple[int, int]:
    """Length of the longest common sequence, and the place at which it is first reached.

    One addition of whole bit rows advances all template words at once; a zero
    bit stands for one more word in common.
    """
    every = (1 << size) - 1
    row, count, reached = every, 0, -1
    for place in places:
        hits = row & bits.get(words[place], 0)
        if hits:
            row = ((row + hits) | (row - hits)) & every
            if size - row.bit_count() > count:
                count, reached = size - row.bit_count(), place
    return count, reached


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: dict[str, str] | None = None,
    ngram: int = 3,
    window: int = 4,
    band: int = 4,
    percent: int = 80,
) -> DataFrame:
    """Every place where ``percent`` or more of the words of a licence's notice, file header or full text stand in order.

    Returns ``doc_id``, ``license``, ``n_matched`` and ``n_words`` (of the
    notice or text), and ``start`` and ``end`` of the text between the first and last
    matched word, in characters.  Case and punctuation don't count.  In short notices up
    to ``band`` words may be missing or added, in longer texts passages of any length;
    then only words near a run that both share count.  Of those that overlap at a place,
    the one with most matched words is reported, then the one with the larger
    share.  Null and empty texts hold none; rows may repeat; other columns are ignored.
    """
    index = TemplateIndex(list(templates.items()) if templates else known_texts(), ngram, window, band, percent)

    def places(text: bytes, words: list[bytes], seeds: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int, int, int]]:
        found = set()
        for template, start in index.starts([(n, start) for n, start, _ in seeds], band):
            count, first, last = index.align(words, template, start, band)
            total = len(index.words[template])
            if 100 * count >= percent * total:
                found.add((-count, total, first, last, template))
        for template in sorted({n for n, _, _ in seeds} & index.winnowed):
            near = np.zeros(len(words) + 1, dtype=np.int64)
            at = np.array([place for n, _, place in seeds if n == template])
            np.add.at(near, np.maximum(at - index.reach, 0), 1)
            np.add.at(near, np.minimum(at + index.reach, len(words)), -1)
            near = np.cumsum(near)[:-1] > 0
            for _, _, first, last, known in found:
                if known == template:
                    near[first : last + 1] = False
            found.update((-count, len(index.words[template]), first, last, template) for count, first, last in index.parted(words, template, near))
        taken: list[tuple[int, int]] = []
        spans = [m for m in WORD.finditer(text) if m[0].translate(None, IGNORED)] if found else []
        for count, total, first, last, template in sorted(found):
            if all(last < a or b < first for a, b in taken):
                taken.append((first, last))
                begin = len(text[: spans[first].start()].decode("utf-8", "replace"))
                size = len(text[spans[first].start() : spans[last].end()].decode("utf-8", "replace"))
                yield index.names[template], -count, total, begin, begin + size

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                ids, texts = batch["doc_id"].iloc[part].tolist(), batch["text"].iloc[part].tolist()
                words = [plain_words(text) for text in texts]
                hashes, bounds = word_hashes(words)
                seeds: dict[int, list[tuple[int, int, int]]] = {}
                for place, sources in index.seeds(hashes, bounds):
                    row = int(np.searchsorted(bounds, place, "right")) - 1
                    own = place - int(bounds[row])
                    seeds.setdefault(row, []).extend((n, own - at, own) for n, at in sources)
                rows = [(ids[row], *hit) for row, own in seeds.items() for hit in places(texts[row], words[row], own)]
                yield pd.DataFrame(rows, columns=["doc_id", "license", "n_matched", "n_words", "start", "end"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInPandas(
        scan, f"doc_id {id_type}, license string, n_matched long, n_words long, start long, end long"
    )
