"""Removal of word passages that occur more than once in a corpus.

Every run of ``length`` words that starts at two places is found by aligned
anchors.  A difference cover of a period holds, for any two positions, a shift
that moves both onto the cover; so two equal runs always share an anchor of
``length - period + 1`` words that starts on a cover position in both, and only
a quarter of all positions needs an anchor.  Runs around a repeated anchor are
then extended to full length and compared by their own hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.llm import block_exchange as exchange
from labcat.llm.hashing import covered, inside, split_words, window_hashes, word_hashes

# A perfect difference set: every difference modulo 21 occurs exactly once.
COVER_PERIOD = 21
COVER = (0, 1, 4, 14, 16)

RESULT_SCHEMA = "doc_id {id_type}, n_words long, n_removed long, kept_text binary"


class _Words:
    """The words of one block of documents as hashes, with its anchors."""

    def __init__(self, texts: pd.Series, length: int, period: int, cover: tuple[int, ...]):
        self.words = split_words(texts)
        self.hashes, self.bounds = word_hashes(self.words)
        self.length, self.period = length, period
        size = length - period + 1
        place = np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        on_cover = np.isin(place % period, cover)[: max(0, len(self.hashes) - size + 1)]
        self.anchor_at = np.flatnonzero(inside(self.bounds, size) & on_cover)
        self.anchors = window_hashes(self.hashes, size)[self.anchor_at]

    def candidates(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full runs that hold a repeated anchor."""
        at = self.anchor_at[np.isin(self.anchors, repeated)]
        runs = max(0, len(self.hashes) - self.length + 1)
        near = covered(np.maximum(at - self.period + 1, 0), self.period, len(self.hashes) + self.period)[:runs]
        starts = np.flatnonzero(near & inside(self.bounds, self.length))
        return starts, window_hashes(self.hashes, self.length)[starts] if len(starts) else np.empty(0, np.uint64)


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 35,
    period: int = COVER_PERIOD,
    cover: tuple[int, ...] = COVER,
    rows_per_block: int = 1000,
) -> DataFrame:
    """Drop each word covered by a run of ``length`` words that also starts elsewhere.

    Words are what stands between ASCII white space, unchanged.  Runs stay
    within a document; a second start may lie in the same one.  They are judged
    on the input, so every copy of a passage goes.  Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept words
    joined by one space, byte by byte as they came even where a text is not
    valid UTF-8.  Null and empty texts have no words and an empty
    ``kept_text``; null or repeated ids are returned as they are; other columns
    are ignored.  An empty table gives an empty result.
    """
    if length < period:
        raise ValueError(f"length must be at least the cover's period, {period}")
    blocks, shards = exchange.document_blocks(docs, id_col, text_col, rows_per_block)

    def read(texts: pd.Series) -> _Words:
        return _Words(texts, length, period, cover)

    def anchor_keys(texts: pd.Series) -> np.ndarray:
        return read(texts).anchors

    def run_keys(texts: pd.Series, answers: pd.DataFrame) -> np.ndarray:
        block = read(texts)
        return block.candidates(exchange.repeated_keys(block.anchors, answers, 1, shards))[1]

    def keep(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = read(group["text"])
        starts, runs = block.candidates(exchange.repeated_keys(block.anchors, answers, 1, shards))
        starts = starts[np.isin(runs, exchange.repeated_keys(runs, answers, 2, shards))]
        gone = covered(starts, length, len(block.hashes))
        kept, removed = [], []
        for words, a, b in zip(block.words, block.bounds[:-1], block.bounds[1:], strict=True):
            drop = gone[a:b]
            removed.append(int(drop.sum()))
            left = words if not removed[-1] else [words[i] for i in np.flatnonzero(~drop)]
            kept.append(b" ".join(left))
        return pd.DataFrame(
            {"doc_id": group["doc_id"], "n_words": np.diff(block.bounds), "n_removed": removed, "kept_text": kept}
        )

    anchors = exchange.answer_requests(exchange.ask(blocks, anchor_keys, shards), step=1)
    runs = exchange.answer_requests(exchange.ask_again(blocks, anchors, run_keys, shards), step=2)
    schema = RESULT_SCHEMA.format(id_type=blocks.schema["doc_id"].dataType.simpleString())
    result = exchange.finish(blocks, anchors.unionByName(runs), keep, schema)
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))
