"""Exact copies against brute force on made-up texts, and the trie by itself."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from labcat.llm import exact_dedup
from labcat.llm.exact_dedup import Trie, add_copies, find_copies

SCHEMA = "doc_id long, text string, digest string, points int, keep_id string"


def expected(rows):
    """(doc_id, text) -> keep_id, size, kept, digest, straight from the definition."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for doc_id, text in rows:
        key = re.sub("[\x20\x09-\x0d]", "", text or "")
        keep = min(groups[key])[3]
        out.append((doc_id, keep, len(groups[key]), doc_id == keep, hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 7, "y") for i, t in rows], SCHEMA)
    got = sorted((tuple(row) for row in find_copies(docs.repartition(5)).collect()), key=str)
    assert got == expected(rows)


def test_copies_match_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("ab é\n") for _ in range(rng.randrange(9))) for _ in range(300)]
    # Made up for the test: long texts that differ in their last byte, copies with other spacing, blanks and nulls.
    long = "word " * 50_000
    odd = [long + "a", long + "b", long.replace(" ", "  ") + "a", "", None, " \t\n", " ", "a\x1cb", "ab", None, "one", "one more"]
    check(spark, list(enumerate([*base, *odd])))


def test_repeated_and_null_ids(spark):
    check(spark, [(1, "a b"), (1, "a b"), (None, "ab"), (None, "only"), (2, "ab "), (0, "a b")])


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_small_tries_hand_on_subtrees(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HELD_BYTES", 20)
    rng = random.Random(6)
    check(spark, [(i, "".join(rng.choice("abc") for _ in range(rng.randrange(1, 6)))) for i in range(400)])


def test_trie_holds_every_text_once():
    rng = random.Random(7)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(2000)]
    trie = Trie()
    for number, text in enumerate(texts):
        add_copies(trie.insert(text), 1, number, 1)
    found = dict(trie.release())
    assert {text: copies[2] for text, copies in found.items()} == {text: texts.count(text) for text in set(texts)}
    assert all(texts[copies[1]] == text and texts.index(text) == copies[1] for text, copies in found.items())
    assert list(trie.release()) == []
