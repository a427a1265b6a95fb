"""Token alignment against a plain definition of groups and links, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from labcat.llm.token_alignment import align_tokens, byte_level_vocabulary, piece_vocabulary, walk

SCHEMA = "doc_id long, text string, block string, pair int, n_a string"


def groups_of(ends_a, ends_b):
    """Cut where both end; token places between two cuts form a group."""
    cuts = sorted(set(ends_a) & set(ends_b))
    groups = [([], []) for _ in cuts]
    for side, ends in enumerate((ends_a, ends_b)):
        for place, end in enumerate(ends):
            groups[next(n for n, cut in enumerate(cuts) if end <= cut)][side].append(place)
    return groups


@pytest.mark.parametrize("lane", [1, 3, 1000])
def test_walk_matches_definition(lane):
    rng = random.Random(lane)
    ends = [[], []]
    firsts, at = [], 0
    for _ in range(12):
        firsts.append(len(ends[0]))
        size = rng.randrange(1, 60)
        for side in ends:
            side += sorted({*(at + rng.randrange(1, size + 1) for _ in range(rng.randrange(30))), at + size})
        at += size
    groups, links = walk(np.array(ends[0]), np.array(ends[1]), np.array(firsts), lane)
    wanted = groups_of(*ends)
    assert groups.tolist() == [[a[0], a[-1] + 1, b[0], b[-1] + 1] for a, b in wanted]
    assert sorted(map(tuple, links.tolist())) == sorted((x, y) for a, b in wanted for x in a for y in b)


def test_alignment_matches_brute_force(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece
    from tokenizers import Tokenizer

    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    vocabularies = byte_level_vocabulary(files[0]), piece_vocabulary(files[1])
    plain = Tokenizer.from_file(files[0])
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    # Made up for the test: odd spacing, other scripts, names of special tokens, very long words, copies.
    texts = [
        "A small text, made up.", "a small text, made up.", "A small text, made up.", "  two  spaces \t\n\n end ", "", None,
        "naïve Übergröße 漢字 🙂", "<|endoftext|> and </s>", "a literal ▁ mark", "x" * 3000, "antidisestablishment " * 900, "\n",
    ]
    docs = spark.createDataFrame([(i, t, "b", 1, "n") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs.repartition(3), *vocabularies).collect()}

    linked, spelled = [], []
    for text in texts:
        ids = (plain.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        bits = [[v.tokens[i] for i in own] for v, own in zip(vocabularies, ids, strict=True)]
        if not text or any(b"".join(side) != (" " + text).encode() for side in bits):
            linked.append(None)
            spelled.append((0, 0, 0, ""))
            continue
        groups = groups_of(*(np.cumsum([len(b) for b in side]).tolist() for side in bits))
        linked.append([(ids[0][x], ids[1][y]) for a, b in groups for x in a for y in b])
        line = ";".join("|".join(",".join(str(own[p]) for p in g) for own, g in zip(ids, pair, strict=True)) for pair in groups)
        spelled.append((len(ids[0]), len(ids[1]), len(groups), hashlib.sha256(line.encode()).hexdigest()))
    counts = Counter(pair for links in linked for pair in set(links or ()))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for number, (links, (n_a, n_b, n_groups, digest)) in enumerate(zip(linked, spelled, strict=True)):
        links = links or []
        n_best = sum(counts[pair] == highest[pair[0]] for pair in links)
        assert got[number] == (n_a, n_b, n_groups, len(links), n_best, sum(counts[pair] for pair in links), digest)
    assert linked[8] is None


def test_empty_table(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabularies = byte_level_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), piece_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    assert align_tokens(spark.createDataFrame([], SCHEMA), *vocabularies).collect() == []
