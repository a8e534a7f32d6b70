"""Packing examples into training sequences under several limits at once.

Every example needs room in three dimensions: tokens, segments (pieces of
examples in one sequence) and loss-bearing tokens (those the model is trained
to produce, which for instruction data are only the answers). A sequence is
filled one piece at a time with the waiting piece whose needs have the largest
dot product with the room that is left; when none fits, one is cut to size.

Sequences never span tasks, so nothing is shuffled, a lost task is simply
repeated, and a task holds only a bounded pool of waiting pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tokens import ID_TYPE, word_tokenizer

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
    " segment long, loss_tokens long, ids binary"
)
_ARROW = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "segment", "loss_tokens")]
    + [("ids", pa.binary())]
)
# Sequence ids are numbered within a task; the task's number stands above these bits.
_TASK_SHIFT = 40


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass
class _Piece:
    """A stretch of one example's ids. Ids before ``prompt`` (counted in the example) bear no loss."""

    doc_id: int | None
    ids: bytes
    start: int
    total: int
    prompt: int

    def __len__(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def loss(self) -> int:
        return len(self) - min(len(self), max(0, self.prompt - self.start))

    def cut(self, tokens: int, loss: int) -> tuple[_Piece | None, _Piece | None]:
        """The longest head with at most so many tokens and loss-bearing tokens, and what is left."""
        n = min(len(self), tokens, max(0, self.prompt - self.start) + loss)
        if n == len(self):
            return self, None
        if n == 0:
            return None, self
        at = n * ID_TYPE.itemsize
        return (
            _Piece(self.doc_id, self.ids[:at], self.start, self.total, self.prompt),
            _Piece(self.doc_id, self.ids[at:], self.start + n, self.total, self.prompt),
        )


class _Packer:
    """Places the pieces of one task."""

    def __init__(self, limits: Limits, first_sequence: int, pool: int):
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.limits, self.sequence, self.pool = limits, first_sequence, pool
        self.pieces: list[_Piece] = []
        self.needs = np.zeros((2 * pool, 3))
        self.rows: list[tuple] = []

    def add(self, piece: _Piece) -> None:
        """Give full-length stretches a sequence of their own; let the remainder wait for company."""
        while len(piece) >= self.limits.tokens:
            head, rest = piece.cut(self.limits.tokens, self.limits.loss_tokens)
            if len(head) < self.limits.tokens:
                break
            self._put(head, 0, 0)
            self.sequence += 1
            if rest is None:
                return
            piece = rest
        # Under a tight loss limit a stretch can exceed one sequence's room; cut it so that each part fits an empty one.
        while piece is not None:
            head, piece = piece.cut(self.limits.tokens, self.limits.loss_tokens)
            self._wait(head)
            if len(self.pieces) >= 2 * self.pool:
                self.place(self.pool)

    def _wait(self, piece: _Piece) -> None:
        self.needs[len(self.pieces)] = len(piece), 1, piece.loss()
        self.pieces.append(piece)

    def _take(self, i: int) -> _Piece:
        piece, last = self.pieces[i], self.pieces.pop()
        if last is not piece:
            self.pieces[i] = last
            self.needs[i] = self.needs[len(self.pieces)]
        return piece

    def _put(self, piece: _Piece, offset: int, segment: int) -> None:
        self.rows.append(
            (piece.doc_id, piece.start, len(piece), zlib.crc32(piece.ids), piece.total, self.sequence, offset, segment, piece.loss(), piece.ids)
        )

    def place(self, leave: int) -> None:
        """Fill sequences until at most ``leave`` pieces wait."""
        while len(self.pieces) > leave:
            room, offset, segment = self.capacity.copy(), 0, 0
            while self.pieces and room[0] > 0 and room[1] > 0:
                needs = self.needs[: len(self.pieces)]
                score = (needs / self.capacity) @ (room / self.capacity)
                fits = (needs <= room).all(axis=1)
                # The last segment slot should close the sequence: prefer a piece that fills it, cut to size.
                last_slot = room[1] == 1 and not (needs[fits, 0] == room[0]).any() and (needs[:, 0] > room[0]).any()
                if fits.any() and not last_slot:
                    piece = self._take(int(np.argmax(np.where(fits, score, -1))))
                else:
                    whole = self._take(int(np.argmax(np.where(fits, -1, score))))
                    piece, rest = whole.cut(int(room[0]), int(room[2]))
                    if rest is not None:
                        self._wait(rest)
                    if piece is None:  # only loss-bearing tokens wait, and their room is used up
                        break
                self._put(piece, offset, segment)
                room -= (len(piece), 1, piece.loss())
                offset, segment = offset + len(piece), segment + 1
            self.sequence += 1

    def take_rows(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) if rows else [[]] * len(_ARROW)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    end_id: int = 1,
    text_col: str = "text",
    prompt_col: str | None = None,
    pool: int = 512,
) -> DataFrame:
    """Pieces of every example and their places in sequences (see PIECES_SCHEMA).

    An example is its prompt (if ``prompt_col`` is given), its text and
    ``end_id``; only prompt tokens bear no loss. Each id lies in exactly one
    piece. ``pool`` is how many pieces wait for company at least; it trades
    time for choice.

    Null or empty texts and prompts count as empty: the example is its end id
    alone. Repeated rows are packed as often as they occur, null ids stay null,
    other columns are ignored, and an empty table gives no pieces.
    """
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    chosen = docs.select(F.col("doc_id").cast("long"), prompt.alias("prompt"), F.col(text_col).alias("text"))
    end = np.array([end_id], ID_TYPE).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path).encode
        packer = _Packer(limits, TaskContext.get().partitionId() << _TASK_SHIFT, pool)
        for batch in batches:
            for doc_id, before, text in zip(*(c.to_pylist() for c in batch.columns)):
                asked = encode(before)
                ids = asked + encode(text) + end
                n = ID_TYPE.itemsize
                packer.add(_Piece(doc_id, ids, 0, len(ids) // n, len(asked) // n))
                if len(packer.rows) >= 2000:
                    yield packer.take_rows()
        packer.place(0)
        yield packer.take_rows()

    return chosen.mapInArrow(pack, PIECES_SCHEMA)
