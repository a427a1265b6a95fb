"""Repeated passages, repeated strings and near duplicates against brute force on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from labcat.llm import near_duplicates as near
from labcat.llm.byte_dedup import remove_repeated_bytes
from labcat.llm.components import connected_components
from labcat.llm.near_duplicates import near_duplicates
from labcat.llm.passage_dedup import COVER, COVER_PERIOD, remove_repeated_passages

SCHEMA = "doc_id long, text string, block string, shard int"


def words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: shared passages, copies, periodic text, short, empty and null ones."""
    rng = random.Random(3)
    passage = words(rng, 60)
    made = [" ".join(words(rng, 80) + passage[: rng.randrange(30, 60)] + words(rng, rng.randrange(90))) for _ in range(12)]
    return [*made, made[0], made[1].upper(), "tick tock " * 60, "é" * 500, " ".join(passage[:34]), "one", " \t\n", "", None]


def uncovered(units, length: int, counts: Counter) -> list[bool]:
    keep = [True] * len(units)
    for start in range(len(units) - length + 1):
        if counts[tuple(units[start : start + length])] > 1:
            keep[start : start + length] = [False] * length
    return keep


def runs(all_units, length: int) -> Counter:
    return Counter(tuple(u[s : s + length]) for u in all_units for s in range(len(u) - length + 1))


def test_cover_meets_every_difference():
    assert {(a - b) % COVER_PERIOD for a in COVER for b in COVER} == set(range(COVER_PERIOD))


def test_repeated_passages_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, rows_per_block=4).collect()}
    split = [(t or "").encode().split() for t in texts]
    counts = runs(split, 35)
    for number, own in enumerate(split):
        keep = uncovered(own, 35, counts)
        kept = b" ".join(w for w, k in zip(own, keep, strict=True) if k).decode()
        assert got[number] == (len(own), keep.count(False), kept)
    assert sum(removed for _, removed, _ in got.values()) > 0


def test_words_that_are_not_valid_utf8_stay_as_they_are(spark):
    # Made up for this test: a text with deliberately corrupted characters.
    text = b"caf\xe9 \xff\xfe  tail\xc3\n"
    docs = spark.createDataFrame([(1, bytearray(text))], "doc_id long, raw binary").selectExpr("doc_id", "cast(raw AS string) AS text")
    row = remove_repeated_passages(docs).selectExpr("n_words", "n_removed", "cast(kept_text AS binary) AS kept").first()
    assert (row.n_words, row.n_removed, bytes(row.kept)) == (3, 0, b"caf\xe9 \xff\xfe tail\xc3")


def test_repeated_bytes_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    result = remove_repeated_bytes(docs, length=100, anchor=60, rows_per_block=4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in result.collect()}
    split = [(t or "").encode() for t in texts]
    counts = runs(split, 100)
    for number, own in enumerate(split):
        keep = uncovered(own, 100, counts)
        spans = sum(not k and (i == 0 or keep[i - 1]) for i, k in enumerate(keep))
        assert got[number] == (len(own), keep.count(False), spans, bytes(b for b, k in zip(own, keep, strict=True) if k))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    base = words(rng, 120)
    made = [words(rng, 50) for _ in range(10)]
    for edits in (0, 0, 1, 1, 2, 3, 5, 9, 20):  # edited copies of one text
        copy = list(base)
        for place in rng.sample(range(120), edits):
            copy[place] = f"new{rng.randrange(10**6)}"
        made.append(copy)
    texts = [" ".join(w) for w in made] + ["Two words", "two WORDS", "", None]
    rows = [(i + 5, t, "x", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), ngram=3, percent=85).collect()}

    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[s : s + 3]) for s in range(max(1, len(own) - 2))} if own else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in got.items())


def test_near_duplicates_of_a_filled_in_template(spark, monkeypatch):
    """Made-up texts from one template, none of which is close to all others."""
    rng = random.Random(11)
    template = words(rng, 100)
    rows = []
    for number in range(500):
        own = list(template)
        for place in rng.sample(range(100), 2):
            own[place] = f"new{rng.randrange(10**6)}"
        rows.append((number, " ".join(own), "x", 1))
    sets = [{tuple(t.split()[s : s + 3]) for s in range(98)} for _, t, *_ in rows]
    group = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b in range(a):
            if group[a] != group[b] and 100 * len(one & sets[b]) >= 85 * len(one | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(rows, SCHEMA)
    for block_weight in (near.BLOCK_WEIGHT, 40 * near.LEAST_WEIGHT):
        monkeypatch.setattr(near, "BLOCK_WEIGHT", block_weight)
        got = {r.doc_id: r.component_id for r in near_duplicates(docs, ngram=3, percent=85).collect()}
        assert got == dict(enumerate(group))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 99}


@pytest.mark.parametrize("job", [remove_repeated_passages, remove_repeated_bytes, near_duplicates])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
