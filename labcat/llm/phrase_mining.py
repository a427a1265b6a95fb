"""Phrases whose words stand together more often than chance would have it.

Every run of one to a few words gets a Rabin-Karp fingerprint: with prefix sums of
a polynomial over the words, numpy hashes all runs of a block at once.  Blocks send
their distinct fingerprints to the shards that own them; a shard adds them up and
answers with one bit each.  That bit points back to where the fingerprint occurs in
the block, and only there the words are read again, compared word by word and
written out.  Counts of phrases therefore come from the text, never from hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.llm.components import written
from labcat.llm.hashing import MULTIPLIER, mix

# Signs and line ends that part a text into pieces, and the table that turns them into line feeds.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PIECES = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
# Texts are cut, between pieces, into parts of about this size, and dealt to blocks.
PART_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20
# Blocks whose fingerprints one shard counts.
BLOCKS_PER_SHARD = 4

REQUEST_SCHEMA = "shard long, block long, keys binary, times binary"
ANSWER_SCHEMA = "asked_by long, shard long, often binary"
PHRASE_SCHEMA = "lang string, size int, phrase string, times long"


def cut_text(text: bytes, size: int) -> Iterator[bytes]:
    """Parts of at least ``size`` bytes that end where a piece ends."""
    start = 0
    while len(text) - start > size:
        ends = [at for at in (text.find(sign, start + size) for sign in BREAKS) if at >= 0]
        if not ends:
            break
        yield text[start : min(ends)]
        start = min(ends) + 1
    yield text[start:]


def powers(base: int, count: int) -> np.ndarray:
    """1, ``base``, ``base`` squared, ... modulo 2^64."""
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Runs:
    """The words of one block and the fingerprints of all their runs."""

    def __init__(self, texts: pd.DataFrame, max_words: int, shards: int):
        flat = b"\n".join(texts["text"]).lower().translate(PIECES)
        self.words = flat.split()
        data = np.frombuffer(flat, dtype=np.uint8)
        gap = (data == 32) | (data == 10)
        starts = np.flatnonzero(~gap & np.append(True, gap[:-1])[: len(gap)])
        piece = np.cumsum(data == 10)[starts]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts["text"])])[:-1]
        self.lang_names, lang_of = np.unique(texts["lang"].to_numpy(dtype=object).astype(str), return_inverse=True)
        self.lang = lang_of[np.searchsorted(text_starts, starts, side="right") - 1]
        held = np.empty(len(self.words), dtype=object)
        held[:] = self.words
        self.ids, distinct = pd.factorize(held)
        total = len(held)
        hashes = pd.util.hash_array(distinct, categorize=False)[self.ids] if total else np.empty(0, np.uint64)
        prefix = np.append(np.uint64(0), np.cumsum(hashes * powers(MULTIPLIER, total), dtype=np.uint64))
        back = powers(pow(MULTIPLIER, -1, 1 << 64), total)
        salt = pd.util.hash_array(self.lang_names.astype(object), categorize=False)[self.lang] if total else hashes
        at, size, prints = [], [], []
        for count in range(1, max_words + 1):
            first = np.arange(max(0, total - count + 1))
            first = first[piece[first] == piece[first + count - 1]]
            at.append(first)
            size.append(np.full(len(first), count))
            prints.append(mix((prefix[first + count] - prefix[first]) * back[first] + salt[first] * np.uint64(2 * count + 1)))
        self.at, self.size, self.prints = np.concatenate(at), np.concatenate(size), np.concatenate(prints)
        # The upper half of a fingerprint picks the shard, the lower half is the key within it.
        low = np.uint64(32)
        self.keys = ((self.prints >> low) * np.uint64(shards) >> low << low) | (self.prints & np.uint64(0xFFFFFFFF))

    def requests(self, block: int, shards: int, enough: int) -> pd.DataFrame:
        """One row per shard: the block's distinct keys and how often each occurs, as far as that matters."""
        keys, times = np.unique(self.keys, return_counts=True)
        times = np.minimum(times, enough).astype(np.uint8)
        cuts = self.shard_cuts(keys, shards)
        rows = [
            (shard, block, keys[a:b].astype(np.uint32).tobytes(), times[a:b].tobytes())
            for shard, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
            if b > a
        ]
        return pd.DataFrame(rows, columns=["shard", "block", "keys", "times"])

    @staticmethod
    def shard_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
        return np.append(np.searchsorted(keys, np.arange(shards, dtype=np.uint64) << np.uint64(32)), len(keys))

    def phrases(self, answers: pd.DataFrame, shards: int) -> pd.DataFrame:
        """Runs with an often seen fingerprint, told apart by their words, and the number of all words."""
        keys, inverse = np.unique(self.keys, return_inverse=True)
        cuts, often = self.shard_cuts(keys, shards), np.zeros(len(keys), dtype=bool)
        for shard, bits in zip(answers["shard"], answers["often"], strict=True):
            a, b = cuts[shard], cuts[shard + 1]
            often[a:b] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=b - a)
        left = np.flatnonzero(often[inverse])
        found = []
        while len(left):
            _, pointer, group = np.unique(self.prints[left], return_index=True, return_inverse=True)
            same = self.equal(left, left[pointer][group])
            times = np.bincount(group[same], minlength=len(pointer))
            found += [
                (lang, size, b" ".join(self.words[at : at + size]).decode("utf-8", "replace"), count)
                for lang, size, at, count in zip(
                    self.lang_names[self.lang[self.at[left[pointer]]]],
                    self.size[left[pointer]].tolist(),
                    self.at[left[pointer]].tolist(),
                    times.tolist(),
                    strict=True,
                )
            ]
            left = left[~same]  # other words with the same fingerprint stand for themselves
        totals = np.bincount(self.lang, minlength=len(self.lang_names))
        found += [(lang, 0, "", count) for lang, count in zip(self.lang_names, totals.tolist(), strict=True)]
        return pd.DataFrame(found, columns=["lang", "size", "phrase", "times"])

    def equal(self, these: np.ndarray, those: np.ndarray) -> np.ndarray:
        """Do two runs have the same language, length and words?"""
        a, b, size = self.at[these], self.at[those], self.size[these]
        same = (size == self.size[those]) & (self.lang[a] == self.lang[b])
        for step in range(int(size.max())):
            inside = np.flatnonzero(same & (size > step))
            same[inside] = self.ids[a[inside] + step] == self.ids[b[inside] + step]
        return same


def frequent_phrases(docs: DataFrame, id_col: str, text_col: str, lang_col: str, max_words: int, min_count: int) -> DataFrame:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times in their language, and all words under size 0."""
    rows = docs.select(
        F.xxhash64(id_col, text_col).alias("row"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.col(text_col).cast("binary").alias("text"),
    ).where("length(text) > 0")
    blocks = max(1, math.ceil((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_BYTES))
    shards = max(32, blocks // BLOCKS_PER_SHARD)
    enough = min(min_count, 255)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = [
                (number, lang, part)
                for row, lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                for number, part in enumerate(cut_text(text, PART_BYTES), row)
            ]
            names, langs, parts = zip(*dealt, strict=True) if dealt else ((), (), ())
            block = pa.array([name % blocks for name in names], pa.int64())
            yield pa.RecordBatch.from_arrays([block, pa.array(langs, pa.string()), pa.array(parts, pa.binary())], names=["block", "lang", "text"])

    def ask(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        return _Runs(texts, max_words, shards).requests(int(key[0]), shards, enough)

    def count(asked: pd.DataFrame) -> pd.DataFrame:
        """Add up a shard's keys over all blocks and flag those that may be frequent."""
        sizes = [len(keys) // 4 for keys in asked["keys"]]
        keys = np.frombuffer(b"".join(asked["keys"]), dtype=np.uint32)
        times = np.frombuffer(b"".join(asked["times"]), dtype=np.uint8)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        enough_seen = np.add.reduceat(times[order], first, dtype=np.int64) >= enough
        often = np.empty(len(keys), dtype=bool)
        often[order] = np.repeat(enough_seen, np.diff(np.append(first, len(keys))))
        bits = [np.packbits(part).tobytes() for part in np.split(often, np.cumsum(sizes)[:-1])]
        return pd.DataFrame({"asked_by": asked["block"], "shard": asked["shard"], "often": bits})

    def read_again(key: tuple, texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return _Runs(texts, max_words, shards).phrases(answers, shards)

    parts = rows.mapInArrow(deal, "block long, lang string, text binary")
    answers = parts.groupBy("block").applyInPandas(ask, REQUEST_SCHEMA).groupBy("shard").applyInPandas(count, ANSWER_SCHEMA)
    phrases = parts.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInPandas(read_again, PHRASE_SCHEMA)
    return phrases.groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times")).where(f"size = 0 OR times >= {min_count}")


def mine_phrases(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    A-Z are lower-cased; ``.,;:!?`` and line ends part a text into pieces, spaces
    and tabs those into words.  A phrase of 2 to ``max_words`` words that occurs
    ``a >= min_count`` times is cut in two parts with counts ``l`` and ``r``; its
    score is ``floor(1000000 * a * a / (l * r))`` for the cut where that is least
    (the first of equals).  A phrase goes if a longer one that holds it occurs at
    least ``covered_percent`` as often.  Returns the ``top`` phrases of each
    language by score, count and text: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.  A null
    language is ``und``; null and empty texts have no words; an empty table gives
    no rows.  Ids only deal texts to blocks and may be null or repeat.
    """
    known = written(frequent_phrases(docs, id_col, text_col, lang_col, max_words, min_count), "phrases")
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))
    part = known.where(f"size BETWEEN 1 AND {max_words - 1}").select("lang", "phrase", "times")
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("rest"),
    )
    # Counts below 10^15 keep every product within 38 digits.
    exact = {name: F.col(name).cast("decimal(15,0)") for name in ("a", "l", "r")}
    scored = (
        cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
        .join(part.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
        .select("lang", "phrase", "a", "k", "l", "r", (exact["a"] * exact["a"] * F.lit(1_000_000)).alias("up"), (exact["l"] * exact["r"]).alias("down"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = phrases.where("size > 2").select(
        "lang",
        "a",
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, size - 1), n -> "
                "transform(sequence(1, size - n + 1), s -> array_join(slice(words, s, n), ' '))))"
            )
        ).alias("phrase"),
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered_percent} * a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.select("*", F.row_number().over(best).cast("long").alias("rank")).where(F.col("rank") <= top)
    words = known.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
