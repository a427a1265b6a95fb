"""Ask a whole corpus, without sending rows around, which keys occur twice.

Documents are dealt into blocks of a few megabytes.  Each block sends its
distinct 64-bit keys, sorted and packed, to the shards that own their ranges;
a shard counts its keys over all blocks and answers each block with one bit a
key.  A key that a third of all documents share therefore travels once per
block, and the answer is a few percent of the question.

The text itself is shuffled once, into its blocks: every step reads the same
grouped documents, and Spark reuses that exchange within the plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_SCHEMA = "shard long, block long, keys binary, twice binary"
ANSWER_SCHEMA = "step int, block long, shard long, repeated binary"


def document_blocks(docs: DataFrame, id_col: str, text_col: str, rows_per_block: int) -> tuple[DataFrame, int]:
    """Documents as (block, doc_id, text in bytes), and a number of shards that suits them.

    A shard owns the keys of about 16 blocks; small tables get 64 shards.
    """
    blocks = max(1, math.ceil(docs.count() / rows_per_block))
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return picked.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), "doc_id", "text"), max(64, blocks // 16)


def pack_requests(block: int, keys: np.ndarray, shards: int) -> pd.DataFrame:
    """One row per shard with the block's distinct keys and a bit for those it holds twice."""
    unique, counts = np.unique(keys, return_counts=True)
    cuts = np.searchsorted(unique, shard_starts(shards))
    rows = [
        (shard, block, unique[a:b].tobytes(), np.packbits(counts[a:b] > 1).tobytes())
        for shard, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(unique)], strict=True))
        if b > a
    ]
    return pd.DataFrame(rows, columns=["shard", "block", "keys", "twice"])


def shard_starts(shards: int) -> np.ndarray:
    """The first key of each shard's range."""
    return np.array([(shard << 64) // shards for shard in range(shards)], dtype=np.uint64)


def answer_requests(requests: DataFrame, step: int) -> DataFrame:
    """For each request, which of its keys occur elsewhere too: in another block or twice in one."""

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(keys, dtype=np.uint64) for keys in group["keys"]]
        twice = [
            np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=len(keys)).astype(bool)
            for bits, keys in zip(group["twice"], parts, strict=True)
        ]
        keys, again = np.concatenate(parts), np.concatenate(twice)
        order = np.argsort(keys, kind="stable")
        equal = np.diff(keys[order]) == 0
        again[order] |= np.append(equal, False) | np.append(False, equal)
        ends = np.cumsum([len(part) for part in parts])[:-1]
        found = [np.packbits(bits).tobytes() for bits in np.split(again, ends)]
        return pd.DataFrame({"step": step, "block": group["block"], "shard": group["shard"], "repeated": found})

    return requests.groupBy("shard").applyInPandas(answer, ANSWER_SCHEMA)


def repeated_keys(keys: np.ndarray, answers: pd.DataFrame, step: int, shards: int) -> np.ndarray:
    """The block's keys that the shards reported as repeated, sorted."""
    unique = np.unique(keys)
    cuts = np.append(np.searchsorted(unique, shard_starts(shards)), len(unique))
    flags = np.zeros(len(unique), dtype=bool)
    own = answers[answers["step"] == step]
    for shard, bits in zip(own["shard"], own["repeated"], strict=True):
        a, b = cuts[shard], cuts[shard + 1]
        flags[a:b] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=b - a).astype(bool)
    return unique[flags]


def ask(docs: DataFrame, keys_of: Callable[[pd.Series], np.ndarray], shards: int) -> DataFrame:
    """First questions of all blocks; ``keys_of`` takes a block's texts."""

    def request(group: pd.DataFrame) -> pd.DataFrame:
        return pack_requests(int(group["block"].iloc[0]), keys_of(group["text"]), shards)

    return docs.groupBy("block").applyInPandas(request, REQUEST_SCHEMA)


def ask_again(
    docs: DataFrame, answers: DataFrame, keys_of: Callable[[pd.Series, pd.DataFrame], np.ndarray], shards: int
) -> DataFrame:
    """Questions that depend on earlier answers; ``keys_of`` takes texts and answers."""

    def request(group: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if group.empty:
            return pd.DataFrame(columns=["shard", "block", "keys", "twice"])
        return pack_requests(int(group["block"].iloc[0]), keys_of(group["text"], own), shards)

    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(request, REQUEST_SCHEMA)


def finish(
    docs: DataFrame,
    answers: DataFrame,
    result_of: Callable[[pd.DataFrame, pd.DataFrame], Iterator[pd.DataFrame] | pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Give every block its documents and all answers, and return what ``result_of`` makes of them."""
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(result_of, schema)
