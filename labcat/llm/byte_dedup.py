"""Removal of byte strings that occur more than once in a corpus.

A suffix array brings equal strings together by sorting every suffix.  For long
strings it is enough to sort fingerprints of the suffixes' first ``length``
bytes, and only where a repeat is possible: each run of ``length`` bytes holds a
shorter string with the smallest hash among its neighbours, the same one in
every copy, and only runs whose smallest string repeats are sorted at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from labcat.llm import block_exchange as exchange
from labcat.llm.hashing import MULTIPLIER, covered, inside, mix, window_hashes

RESULT_SCHEMA = "doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class _Bytes:
    """The texts of one block as one byte array, with the smallest string of every run."""

    def __init__(self, texts: pd.Series, length: int, anchor: int):
        parts = [text if text is not None else b"" for text in texts]
        self.data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.bounds = np.cumsum([0, *map(len, parts)])
        self.length, self.anchor = length, anchor
        self.anchors = np.empty(0, np.uint64)
        self.valid = inside(self.bounds, length)
        if not self.valid.any():
            return
        self.hashes = hashes = window_hashes(BYTE_VALUES[self.data], anchor)
        width = length - anchor + 1
        self.smallest = np.where(self.valid, sliding(hashes, width, np.minimum), np.uint64(0))
        edge = np.zeros(width - 1, dtype=np.uint64)
        widest = sliding(np.concatenate([edge, self.smallest, edge]), width, np.maximum)
        self.anchors = hashes[hashes == widest]

    def candidates(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and fingerprints of the runs whose smallest string repeats."""
        if not len(repeated):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        change = np.flatnonzero(np.append(True, self.smallest[1:] != self.smallest[:-1]))
        lengths = np.diff(np.append(change, len(self.smallest)))
        starts = np.flatnonzero(np.repeat(np.isin(self.smallest[change], repeated), lengths) & self.valid)
        # Two anchors cover a run from its start and to its end.
        tail = self.hashes[starts + self.length - self.anchor]
        return starts, mix(self.hashes[starts] + tail * np.uint64(MULTIPLIER))


def remove_repeated_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 400,
    anchor: int = 256,
    rows_per_block: int = 1000,
) -> DataFrame:
    """Drop each byte covered by a run of ``length`` bytes that also starts elsewhere.

    Texts are taken in UTF-8; runs stay within a document, a second start may
    lie in the same one, and all are judged on the input.  Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the other bytes.  Null and empty texts have no
    bytes; ids may be null or repeat; other columns are ignored.
    """
    if not length <= 2 * anchor <= 2 * length:
        raise ValueError("anchor must be between half of length and length")
    blocks, shards = exchange.document_blocks(docs, id_col, text_col, rows_per_block)

    def anchor_keys(texts: pd.Series) -> np.ndarray:
        return _Bytes(texts, length, anchor).anchors

    def candidates(block: _Bytes, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return block.candidates(exchange.repeated_keys(block.anchors, answers, 1, shards))

    def run_keys(texts: pd.Series, answers: pd.DataFrame) -> np.ndarray:
        return candidates(_Bytes(texts, length, anchor), answers)[1]

    def keep(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = _Bytes(group["text"], length, anchor)
        starts, runs = candidates(block, answers)
        starts = starts[np.isin(runs, exchange.repeated_keys(runs, answers, 2, shards))]
        gone = covered(starts, length, len(block.data))
        rows = []
        for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True):
            drop = gone[a:b]
            spans = int(np.count_nonzero(drop[1:] & ~drop[:-1])) + bool(len(drop) and drop[0])
            rows.append((b - a, int(drop.sum()), spans, block.data[a:b][~drop].tobytes()))
        result = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        result.insert(0, "doc_id", group["doc_id"].array)
        return result

    anchors = exchange.answer_requests(exchange.ask(blocks, anchor_keys, shards), step=1)
    runs = exchange.answer_requests(exchange.ask_again(blocks, anchors, run_keys, shards), step=2)
    schema = RESULT_SCHEMA.format(id_type=blocks.schema["doc_id"].dataType.simpleString())
    return exchange.finish(blocks, anchors.unionByName(runs), keep, schema)
