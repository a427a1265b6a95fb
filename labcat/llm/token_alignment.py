"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes.

Both tokenizers split the same bytes.  Where tokens of both end at the same byte, the
text is cut; all tokens between two cuts are linked with each other.  The walk from
cut to cut runs in lockstep: one state vector holds a pointer into the first and one
into the second token sequence for every text of a batch, all move by one numpy step,
and texts that are done leave the vector.  Long texts are dealt to several lanes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.llm.components import written
from labcat.llm.hashing import text_slices

# How byte-level vocabularies split text before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens of the first sequence that one lane walks over.
LANE_TOKENS = 256
# Text whose links are counted together before they leave a task.
BLOCK_BYTES = 2 << 20


@dataclass
class Vocabulary:
    """The bytes of every token, and a way to build its encoder inside a task."""

    tokens: list[bytes]
    start: Callable[[], Callable[[Sequence[str]], Sequence[Sequence[int]]]]


def byte_level_vocabulary(json_file: str) -> Vocabulary:
    """A byte-level vocabulary whose ids are in merge order; special tokens are read as plain text."""
    with open(json_file, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # Bytes without a visible character of their own are written as characters from 256 on.
    hidden = [value for value in range(256) if value not in plain]
    values = {chr(value): value for value in plain} | {chr(256 + place): value for place, value in enumerate(hidden)}
    ranks = {bytes(values[character] for character in token): number for token, number in ids.items()}
    tokens = [b""] * (1 + max(ranks.values()))
    for token, number in ranks.items():
        tokens[number] = token

    def start():
        import tiktoken

        encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(" " + text) for text in texts]

    return Vocabulary(tokens, start)


def piece_vocabulary(model_file: str) -> Vocabulary:
    """A SentencePiece model with byte fallback, which puts a space before each text by itself."""
    import sentencepiece

    with open(model_file, "rb") as file:
        content = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
        for number, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]

    def start():
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: model.encode(list(texts), num_threads=1)

    return Vocabulary(tokens, start)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, ``sizes`` of them."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def walk(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray, lane: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Groups and links of two token sequences, given the byte at which each token ends.

    ``firsts`` holds the first token of each text in the first sequence.  A lane
    starts at a text's first token or, within long ones, at its first cut, and
    ends at the first cut past its share.  Returns groups as rows of (first
    token, end, first token, end), in order, and links as rows of token places.
    """
    total = len(ends_a)
    if not total:
        return np.empty((0, 4), np.int64), np.empty((0, 2), np.int64)
    sizes = np.diff(np.append(firsts, total))
    a = spread(np.zeros(len(sizes), np.int64), -(-sizes // lane)) * lane + np.repeat(firsts, -(-sizes // lane))
    stop = np.append(a[1:], total)
    before = np.where(a > 0, ends_a[a - 1], 0)
    b = np.searchsorted(ends_b, before, side="right")
    # A lane that starts inside a group only looks for the next cut.
    known = np.where(b > 0, ends_b[b - 1], 0) == before
    from_a, from_b = a.copy(), b.copy()
    groups, links = [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        whole = np.flatnonzero(cut & known)
        if len(whole):
            group = np.stack([from_a[whole], a[whole], from_b[whole], b[whole]], axis=1)
            groups.append(group)
            wide, high = group[:, 1] - group[:, 0], group[:, 3] - group[:, 2]
            left = spread(group[:, 0], wide)
            links.append(np.stack([np.repeat(left, np.repeat(high, wide)), spread(np.repeat(group[:, 2], wide), np.repeat(high, wide))], 1))
        known = known | cut
        from_a, from_b = np.where(cut, a, from_a), np.where(cut, b, from_b)
        going = ~(cut & (a >= stop))
        if not going.all():
            a, b, from_a, from_b, stop, known = (state[going] for state in (a, b, from_a, from_b, stop, known))
    found = np.concatenate(groups)
    return found[np.argsort(found[:, 0])], np.concatenate(links)


def _write_out(groups: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, firsts: np.ndarray, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Tokens of both sequences in the order ``a1,a2|b1;a3|b2,b3``, as text with the sign before each."""
    out = np.empty(len(ids_a) + len(ids_b), dtype=object)
    later_a, later_b = texts[0][ids_a], texts[0][ids_b]
    later_a[groups[:, 0]] = texts[1][ids_a[groups[:, 0]]]
    later_a[firsts] = texts[2][ids_a[firsts]]
    later_b[groups[:, 2]] = texts[3][ids_b[groups[:, 2]]]
    out[np.arange(len(ids_a)) + np.repeat(groups[:, 2], groups[:, 1] - groups[:, 0])] = later_a
    out[np.arange(len(ids_b)) + np.repeat(groups[:, 1], groups[:, 3] - groups[:, 2])] = later_b
    return out


def _numbers(values: np.ndarray) -> bytes:
    return values.astype(np.uint32).tobytes()


def align_tokens(
    docs: DataFrame, first: Vocabulary, second: Vocabulary, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How two tokenizers cut each text, and how usual their links are in the whole corpus.

    Both encode a space and the text.  A pair's count is the number of texts that
    hold it linked; a link is a best one if no pair with the same first token has
    a higher count.  Returns one row per input row: ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` (all links' counts) and
    ``groups_sha256``, the digest of the ids in groups, written as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those that one of the two
    can't give back byte for byte, have zeros and an empty digest.  Ids may be
    null or repeat; other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    width = len(second.tokens)
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def tables() -> tuple:
        longest = max(len(first.tokens), width)
        signs = [np.array([f"{sign}{number}".encode() for number in range(longest)], dtype=object) for sign in (",", ";", "", "|")]
        known = []
        for vocabulary in (first, second):
            held = np.empty(len(vocabulary.tokens), dtype=object)
            held[:] = vocabulary.tokens
            known.append((held, np.array(list(map(len, vocabulary.tokens)), dtype=np.int64)))
        return signs, known

    def align_part(texts: list[str], encoders: list, signs: list, known: list) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """Counts and digests of some texts, and their links as (text, pair) numbers with how often each occurs."""
        result = pd.DataFrame(0, index=range(len(texts)), columns=counts)
        digests = np.full(len(texts), "", dtype=object)
        asked = [row for row, text in enumerate(texts) if text]
        ids = [[], []]
        usable = []
        both = zip(asked, *(encode([texts[row] for row in asked]) for encode in encoders), strict=True) if asked else ()
        for row, *own in both:
            own = [np.array(numbers, dtype=np.int64) for numbers in own]
            wanted = b" " + texts[row].encode()
            if all(b"".join(held[numbers].tolist()) == wanted for numbers, (held, _) in zip(own, known, strict=True)):
                usable.append(row)
                ids[0].append(own[0])
                ids[1].append(own[1])
        if usable:
            bounds_a, bounds_b = (np.cumsum([0, *map(len, side)]) for side in ids)
            ids_a, ids_b = (np.concatenate(side) for side in ids)
            # Bytes are counted through all texts, so each text ends in a cut.
            groups, links = walk(np.cumsum(known[0][1][ids_a]), np.cumsum(known[1][1][ids_b]), bounds_a[:-1])
            owner = np.searchsorted(bounds_a, links[:, 0], side="right") - 1
            group_bounds = np.searchsorted(groups[:, 0], bounds_a)
            per_text = [np.diff(bounds_a), np.diff(bounds_b), np.diff(group_bounds), np.bincount(owner, minlength=len(usable))]
            result.loc[usable, counts] = np.stack(per_text, axis=1)
            spelled = _write_out(groups, ids_a, ids_b, bounds_a[:-1], signs).tolist()
            ends = (bounds_a + bounds_b).tolist()
            digests[usable] = [hashlib.sha256(b"".join(spelled[x:y])).hexdigest() for x, y in zip(ends, ends[1:], strict=False)]
            places = np.array(usable)[owner] * (len(first.tokens) * width) + ids_a[links[:, 0]] * width + ids_b[links[:, 1]]
            pairs, times = np.unique(places, return_counts=True)
        else:
            pairs, times = np.empty(0, np.int64), np.empty(0, np.int64)
        result["groups_sha256"] = digests
        return result, pairs, times

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, (signs, known) = [first.start(), second.start()], tables()
        task, number = TaskContext.get().partitionId(), 0
        every = len(first.tokens) * width
        for batch in batches:
            sizes = batch.column(1).cast(pa.binary()).to_pylist()
            for block in text_slices(sizes, BLOCK_BYTES):
                part = batch.slice(block.start, block.stop - block.start)
                result, places, times = align_part(part.column(1).to_pylist(), encoders, signs, known)
                texts, pairs = places // every, places % every
                distinct, inside = np.unique(pairs, return_inverse=True)
                bounds = np.searchsorted(texts, np.arange(part.num_rows + 1))
                held = [(_numbers(inside[x:y]), _numbers(times[x:y])) for x, y in zip(bounds, bounds[1:], strict=False)]
                name = (task << 32) + number
                number += 1
                columns = {
                    "block": pa.array([name] * (part.num_rows + 1), pa.int64()),
                    "doc_id": pa.concat_arrays([part.column(0), pa.nulls(1, part.column(0).type)]),
                    **{c: pa.array([*result[c].tolist(), None], pa.int64()) for c in counts},
                    "groups_sha256": pa.array([*result["groups_sha256"], None], pa.string()),
                    "held": pa.array([*(at for at, _ in held), None], pa.binary()),
                    "times": pa.array([*(often for _, often in held), None], pa.binary()),
                    "pairs": pa.array([None] * part.num_rows + [distinct], pa.list_(pa.int64())),
                    "texts": pa.array([None] * part.num_rows + [np.bincount(inside, minlength=len(distinct))], pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    def add_up(key: tuple, texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """Sums over each text's links, with what the corpus says of the block's pairs."""
        usual, best = np.zeros(len(answers), np.int64), np.zeros(len(answers), bool)
        usual[answers["place"]], best[answers["place"]] = answers["n_texts"], answers["is_best"]
        n_best, count_sum = [], []
        for at, often in zip(texts["held"], texts["times"], strict=True):
            at, often = np.frombuffer(at, np.uint32), np.frombuffer(often, np.uint32).astype(np.int64)
            n_best.append(int(often[best[at]].sum()))
            count_sum.append(int((often * usual[at]).sum()))
        return texts.assign(n_best=n_best, count_sum=count_sum)[names]

    stored = f"block long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    names = ["doc_id", *counts, "n_best", "count_sum", "groups_sha256"]
    aligned = written(rows.mapInArrow(align, f"{stored}, held binary, times binary, pairs array<long>, texts array<long>"), "aligned")
    blocks = aligned.where("pairs IS NOT NULL")
    per_pair = blocks.select(F.explode(F.arrays_zip("pairs", "texts")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    usual = per_pair.agg(F.sum("p.texts").alias("n_texts"))
    # One first token has at most as many pairs as there are second ones.
    same_first = Window.partitionBy(F.expr(f"pair div {width}"))
    marked = usual.select("pair", "n_texts", (F.col("n_texts") == F.max("n_texts").over(same_first)).alias("is_best"))
    answers = blocks.select(F.col("block").alias("asked_by"), F.posexplode("pairs").alias("place", "pair")).join(marked, "pair").drop("pair")
    texts = aligned.where("pairs IS NULL").drop("pairs", "texts")
    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInPandas(add_up, schema)
