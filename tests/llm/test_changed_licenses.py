"""Licence texts with passages added or left out, against a plain longest common sequence."""

from __future__ import annotations

import random

from labcat.llm.license_scan import common_sequence, plain_words, scan_licenses
from labcat.llm.license_texts import known_texts


def plain_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for place, y in enumerate(b, 1):
            before, row[place] = row[place], before + 1 if x == y else max(row[place], row[place - 1])
    return row[-1]


def test_common_sequence_matches_plain_one():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randrange(30))] for _ in range(2))
        bits = {word: sum(1 << place for place, other in enumerate(a) if other == word) for word in a}
        count, place = common_sequence(b, list(range(len(b))), bits, len(a))
        assert count == plain_length(a, b)
        assert place == -1 if not count else plain_length(a, b[: place + 1]) == count > plain_length(a, b[:place])


def test_texts_with_added_passages_are_found(spark):
    rng = random.Random(5)
    long = [(name, text) for name, text in known_texts() if len(plain_words(text.encode())) >= 100]
    assert len(long) >= 3
    rows, wanted = [], {}
    for name, text in long:
        words = text.split()
        for added in (0, 6, 50):
            # Invented words before, within and after the text.
            made = [f"q{rng.randrange(10**6)}" for _ in range(300)]
            half = len(words) // 2
            rows.append((len(rows), " ".join([*made[:100], *words[:half], *made[100 : 100 + added], *words[half:], *made[200:]])))
            wanted[rows[-1][0]] = (name, len(plain_words(text.encode())))
    got = {}
    for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(row.doc_id, []).append((row.license, row.n_matched))
    assert {key: max(found, key=lambda x: x[1]) for key, found in got.items()} == wanted
