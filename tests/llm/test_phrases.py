"""Phrase mining against a plain count of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from labcat.llm import phrase_mining
from labcat.llm.phrase_mining import cut_text, mine_phrases

SCHEMA = "doc_id long, text string, lang string, size int, phrase string, row long"


def expected(rows, max_words, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[s : s + n]) for n in range(1, max_words + 1) for s in range(len(words) - n + 1))
    out = []
    often = {key: a for key, a in counts.items() if len(key) > 2 and a >= min_count}
    for lang, n in totals.items():
        found = []
        for key, a in often.items():
            words = key[1:]
            holders = [
                b for other, b in often.items()
                if other[0] == key[0] and len(other) > len(key)
                and any(other[s : s + len(words)] == words for s in range(1, len(other) - len(words) + 1))
            ]
            if key[0] != lang or any(100 * b >= 50 * a for b in holders):
                continue
            splits = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(splits))
            found.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize(("max_words", "top"), [(3, 2000), (4, 7)])
def test_phrases_match_plain_count(spark, monkeypatch, max_words, top):
    monkeypatch.setattr(phrase_mining, "PART_BYTES", 100)
    monkeypatch.setattr(phrase_mining, "BLOCK_BYTES", 2000)
    rng = random.Random(max_words)
    vocabulary = ["Ab", "ab", "é", "É", "c d", "x", "yy", "zzz", "\x1c", "q'"]
    signs = [" ", " ", " ", " ", "\t", "  ", ". ", "!", "\n", "\x0b"]
    rows = [
        ("".join(rng.choice(vocabulary) + rng.choice(signs) for _ in range(rng.randrange(60))), rng.choice(["de", "en", "und", None]))
        for _ in range(150)
    ]
    # Made up for the test: a text without any break, copies, null, empty and blank texts.
    rows += [("one two three " * 300, "en"), (None, "de"), ("", "fr"), (" \n.", "it"), *[("same old story", "en")] * 12]
    docs = spark.createDataFrame([(i % 140, t, lang, 1, "p", 2) for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = sorted(tuple(row) for row in mine_phrases(docs, max_words=max_words, min_count=5, top=top).collect())
    assert got == expected(rows, max_words, 5, top)
    assert len(got) > 10


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_are_cut_between_pieces():
    text = b"one two. three four, five " * 50
    parts = list(cut_text(text, 40))
    assert len(parts) > 10
    assert all(text.count(part) for part in parts)
    assert sum(len(part) + 1 for part in parts) == len(text) + 1
