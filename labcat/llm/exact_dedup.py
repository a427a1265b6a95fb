"""Exact copies of texts, found by inserting whole texts into compressed radix tries.

Texts are compared without ASCII white space.  Each task first gathers the copies
among its own rows in a trie, so that a text held by a third of all rows travels
once per task.  The distinct texts are then dealt by length and digest; a trie for
every share of them finds equal strings byte by byte and keeps, at the node where a
text ends, the row that stays and the number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bytes of text that the trie of one task holds before it hands on its largest subtree.
HELD_BYTES = 64 << 20
# Leading bytes by which the texts of one length are ordered.
HEAD_BYTES = 32


class Node:
    """A run of bytes, what follows it, and the copies of the text that ends here."""

    __slots__ = ("copies", "follow", "label")

    def __init__(self, label: bytes):
        self.label, self.follow, self.copies = label, {}, None


class Trie:
    """A Patricia trie: only nodes where texts end or part ways exist."""

    def __init__(self):
        self.root, self.held = Node(b""), {}

    def insert(self, text: bytes) -> Node:
        """The node where ``text`` ends, made if it is new."""
        node, at = self.root, 0
        while at < len(text):
            below = node.follow.get(text[at])
            if below is None:
                below = node.follow[text[at]] = Node(text[at:])
                self.held[text[0]] = self.held.get(text[0], 0) + len(text) - at
                return below
            if not text.startswith(below.label, at):
                below = node.follow[text[at]] = self._part(below, text, at)
            node, at = below, at + len(below.label)
        return node

    @staticmethod
    def _part(node: Node, text: bytes, at: int) -> Node:
        """Cut a node's run where ``text`` leaves it, and return the upper part."""
        size = min(len(node.label), len(text) - at)
        differs = np.frombuffer(node.label, np.uint8, size) != np.frombuffer(text, np.uint8, size, at)
        same = int(differs.argmax()) if differs.any() else size
        upper = Node(node.label[:same])
        node.label = node.label[same:]
        upper.follow[node.label[0]] = node
        return upper

    def release(self, first: int | None = None) -> Iterator[tuple[bytes, list]]:
        """Remove all texts, or those that start with one byte, and return them with their copies."""
        if first is None:
            top, self.root, self.held = [(b"", self.root)], Node(b""), {}
        else:
            self.held.pop(first)
            top = [(b"", self.root.follow.pop(first))]
        while top:
            before, node = top.pop()
            text = before + node.label if before else node.label
            if node.copies is not None:
                yield text, node.copies
            top.extend((text, below) for below in node.follow.values())


def add_copies(node: Node, points: int, doc_id, count: int) -> None:
    """Count copies at a text's node and keep the longest original, then the smallest id; null ids come last."""
    own = node.copies
    if own is None:
        node.copies = [points, doc_id, count]
        return
    own[2] += count
    if points > own[0] or (points == own[0] and doc_id is not None and (own[1] is None or doc_id < own[1])):
        own[0], own[1] = points, doc_id


def normalised(text: bytes | None) -> bytes:
    return (text or b"").translate(None, WHITE_SPACE)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of every group of equal texts stays: one row per input row.

    Texts are equal if they are identical without the characters of
    ``[\\x20\\x09-\\x0D]``.  The row whose original text has the most code points
    stays, then the smallest id.  Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, the digest of the text without white space.
    Null, empty and blank texts are equal to each other.  Null ids stay only if
    their group has no other; rows that repeat the id that stays are all marked
    as kept.  Other columns are ignored.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("points"),
        F.col(text_col).cast("binary").alias("text"),
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    group_schema = f"n_bytes long, digest binary, points int, keep_id {id_type}, group_size long"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(normalised(text)).digest() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "digest"])

    def packed(texts: list[tuple[bytes, list]], ids: pa.DataType, with_text: bool) -> pa.RecordBatch:
        """Groups as rows, with or without their text."""
        columns = [
            pa.array([len(text) for text, _ in texts], pa.int64()),
            pa.array([hashlib.sha256(text).digest() for text, _ in texts], pa.binary()),
            pa.array([copies[0] for _, copies in texts], pa.int32()),
            pa.array([copies[1] for _, copies in texts], ids),
            pa.array([copies[2] for _, copies in texts], pa.int64()),
        ]
        names = ["n_bytes", "digest", "points", "keep_id", "group_size"]
        if with_text:
            columns.append(pa.array([text for text, _ in texts], pa.binary()))
            names.append("text")
        return pa.RecordBatch.from_arrays(columns, names=names)

    def batches_of(texts: Iterator[tuple[bytes, list]], ids: pa.DataType, with_text: bool) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for text, copies in texts:
            part.append((text, copies))
            size += len(text)
            if size > 4 << 20 or len(part) == 10_000:
                yield packed(part, ids, with_text)
                part, size = [], 0
        if part:
            yield packed(part, ids, with_text)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct texts of one task; the largest subtree leaves when the trie is full."""
        trie, ids = Trie(), pa.null()
        for batch in batches:
            ids = batch.schema.field(0).type
            for doc_id, points, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                add_copies(trie.insert(normalised(text)), points, doc_id, 1)
            while sum(trie.held.values()) > HELD_BYTES:
                yield from batches_of(trie.release(max(trie.held, key=trie.held.get)), ids, True)
        yield from batches_of(trie.release(), ids, True)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal texts of one share; texts come by length and head, so a finished subtree leaves at once."""
        trie, now, ids = Trie(), None, pa.null()
        for batch in batches:
            ids = batch.schema.field("keep_id").type
            done = []
            for size, points, doc_id, count, text in zip(
                *(batch.column(name).to_pylist() for name in ("n_bytes", "points", "keep_id", "group_size", "text")), strict=True
            ):
                if (size, text[:HEAD_BYTES]) != now:
                    done.extend(trie.release())
                    now = size, text[:HEAD_BYTES]
                add_copies(trie.insert(text), points, doc_id, count)
            yield from batches_of(done, ids, False)
        yield from batches_of(trie.release(), ids, False)

    groups = (
        rows.mapInArrow(gather, f"{group_schema}, text binary")
        .repartition("n_bytes", "digest")
        .sortWithinPartitions("n_bytes", F.substring("text", 1, HEAD_BYTES))
        .mapInArrow(settle, group_schema)
    )
    # Most texts have no copy: only groups of several rows are joined back.
    several = groups.where("group_size > 1").select("digest", "keep_id", "group_size")
    return (
        rows.select("doc_id", "text")
        .mapInArrow(digests, f"doc_id {id_type}, digest binary")
        .join(several, "digest", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
