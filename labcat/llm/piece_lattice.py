"""SentencePiece encoding and exact decoding over a lattice of pieces.

A word's lattice holds every substring of bounded length that is a piece: the
substrings are looked up in the piece table and grouped by where they end.  A
Viterbi fold from left to right keeps, for each end, the piece the model itself
would end with.  The models in use have merge ranks instead of probabilities, so
an edge is admitted where merging its text together with the piece before it
gives back just these two; exactly one path fulfils that.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# A word with the spaces before it; spaces at a line's end; a line end.
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
# The same, with marks and digits after a word as a unit of their own, where no piece joins the two.
LETTER, STOP = "[A-Za-z\u00C0-\u024F]", r"!-@\[-`{-~"
SHORT_UNIT = re.compile(f"{SPACE}*{LETTER}++(?![^{SPACE}\n{STOP}])|{UNIT.pattern}")
# Units remembered by one Python worker before it starts anew.
REMEMBERED = 600_000
# Stands for a piece where none ends.
ALONE = -1


@dataclass
class PieceTable:
    """Pieces with their ids, their ranks (low ones are merged first) and the halves they are merged from.

    ``lattice`` has every piece with its id plus 1, and 0 for what only begins one.
    """

    ids: dict[str, int]
    ranks: dict[str, float]
    halves: dict[str, tuple[str, str]]
    byte_ids: list[int]
    lattice: dict[str, int]
    unit: re.Pattern = UNIT
    units: dict[str, bytes] = field(default_factory=dict)
    neighbours: dict[int, bool] = field(default_factory=dict)

    def fits(self, before: str, piece: str) -> bool:
        """Would merging leave ``before`` and ``piece`` apart?

        Undo the later of the two pieces' last merges, again and again: had the
        halves that then met been a better pair, they would have been merged first.
        """
        ranks, halves, limit = self.ranks, self.halves, math.inf
        while before and piece:
            if ranks.get(before + piece, math.inf) < limit:
                return False
            if before in halves and (piece not in halves or ranks[before] > ranks[piece]):
                limit, before = ranks[before], halves[before][1]
            elif piece in halves:
                limit, piece = ranks[piece] + 0.5, halves[piece][0]  # the left one of two equal pairs goes first
            else:
                break
        return True

    def unit_ids(self, unit: str) -> bytes:
        """Ids of one unit, packed: the fold over its lattice."""
        lattice, neighbours, size = self.lattice, self.neighbours, len(unit)
        # For each end, the number of the piece that the text up to there ends with, and where that piece starts.
        last, starts = [0] * (size + 1), [0] * (size + 1)
        last[0] = ALONE
        for start in range(size):
            before = last[start] << 32
            for end in range(start + 1, size + 1):
                piece = unit[start:end]
                number = lattice.get(piece)
                if number is None:
                    break
                if number and not last[end]:
                    fits = neighbours.get(before + number)
                    if fits is None:
                        fits = neighbours[before + number] = self.fits(unit[starts[start] : start], piece)
                    if fits:
                        last[end], starts[end] = number, start
            if not last[start + 1]:  # no piece holds this character; its bytes stand alone
                last[start + 1], starts[start + 1] = ALONE, start + 1
        end = size
        found: list[int] = []
        while end:
            if last[end] != ALONE:
                found.append(last[end] - 1)
                end = starts[end]
            else:
                found += [self.byte_ids[b] for b in reversed(unit[end - 1].encode())]
                end -= 1
        return array("i", reversed(found)).tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text, with the one space in front that the models expect."""
        if not text:
            return b""
        mark = np.array([self.byte_ids[b] for b in SPACE.encode()], dtype=np.int32).tobytes()
        out = []
        for number, part in enumerate(text.split(SPACE)):  # a literal mark is kept apart from a space
            if number:
                out.append(mark)
            for unit in self.unit.findall(("" if number else SPACE) + part.replace(" ", SPACE)):
                ids = self.units.get(unit)
                if ids is None:
                    ids = self.unit_ids(unit)
                    if len(unit) <= 64:
                        self.units[unit] = ids
                out.append(ids)
        if len(self.units) > REMEMBERED:
            self.units.clear()
        if len(self.neighbours) > REMEMBERED:
            self.neighbours.clear()
        return b"".join(out)

    def id_bytes(self) -> list[bytes]:
        """What each id stands for in a text; control ids stand for nothing."""
        known = [b""] * (1 + max(*self.ids.values(), *self.byte_ids))
        for piece, i in self.ids.items():
            known[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            known[i] = bytes([value])
        return known


def load_pieces(model_file: str) -> PieceTable:
    """Read a SentencePiece model with byte fallback; only the driver needs the file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    usual = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in usual}
    halves = {piece: last_merge(piece, ranks) for piece in ranks if len(piece) > 1}
    # A piece that merging never arrives at has no place in a lattice.
    ids = {model.id_to_piece(i): i for i in usual if halves.get(model.id_to_piece(i), True)}
    halves = {piece: pair for piece, pair in halves.items() if pair}
    unit = UNIT if any(re.search(f"{LETTER}[{STOP}]", piece) for piece in ids) else SHORT_UNIT
    lattice = {piece[:end]: 0 for piece in ids for end in range(1, len(piece))} | {piece: i + 1 for piece, i in ids.items()}
    every_byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return PieceTable(ids, ranks, halves, every_byte, lattice, unit)


def last_merge(piece: str, ranks: dict[str, float]) -> tuple[str, str] | None:
    """The two parts that are merged last when ``piece`` stands alone; None if it isn't reached."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = [ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:], strict=False)]
        place = pairs.index(min(pairs))
        if pairs[place] == math.inf:
            return None
        parts[place : place + 2] = [parts[place] + parts[place + 1]]
    return parts[0], parts[1]


def encode_texts(docs: DataFrame, pieces: PieceTable, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``piece_ids`` of every row; null and empty texts have none.

    Whole texts are encoded, whatever their length; rows and ids may repeat;
    other columns are ignored.  The table of pieces, whose size the model sets, is
    broadcast: a worker keeps it, and the units it remembers, from task to task.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vars(pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTable(**shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                packed = [pieces.encode(text or "") for text in part.column(1).to_pylist()]
                bounds = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
                ids = pa.ListArray.from_arrays(pa.array(bounds), values)
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "piece_ids"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(encode, f"doc_id {id_type}, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, pieces: PieceTable) -> DataFrame:
    """Add the ``text`` that ``piece_ids`` stand for; no ids give an empty text."""
    known = pieces.id_bytes()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column(part.schema.get_field_index("piece_ids"))
                texts = [
                    b"".join(map(known.__getitem__, ids.values.tolist())).decode("utf-8", "replace")[1:] if ids.is_valid else ""
                    for ids in lists
                ]
                columns = [*part.columns, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "text"])

    return encoded.drop("text").mapInArrow(decode, f"{fields}, text string")
