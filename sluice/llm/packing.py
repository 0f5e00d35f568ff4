"""Packing documents into fixed windows of tokens by best-fit decreasing.

A document's tokens are cut into full windows; what remains goes into the open window
with the least room that still holds it.  A segment tree over the possible amounts of
room finds that window.  Remainders are placed in blocks, longest first, and windows that
a block leaves open are filled by the next blocks of the partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import encoder

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class OpenWindows:
    """Windows with room left; finds the tightest one for a length."""

    def __init__(self, window: int):
        self.window = window
        self.half = 1 << window.bit_length()
        self.any = bytearray(2 * self.half)  # a node is set while a window has room in its range
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]
        self.opened = 0

    def _set(self, room: int, value: int) -> None:
        node = self.half + room
        self.any[node] = value
        while node > 1:
            node >>= 1
            value = self.any[2 * node] | self.any[2 * node + 1]
            if self.any[node] == value:
                return
            self.any[node] = value

    def _tightest(self, length: int) -> int | None:
        node = self.half + length
        if self.any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.any[node + 1]:
                node += 1
                while node < self.half:
                    node = 2 * node if self.any[2 * node] else 2 * node + 1
                return node - self.half
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """The window that takes a piece of this length, and the piece's offset in it."""
        room = self._tightest(length)
        if room is None:
            number, room = self.opened, self.window
            self.opened += 1
        else:
            number = self.by_room[room].pop()
            if not self.by_room[room]:
                self._set(room, 0)
        if left := room - length:
            if not self.by_room[left]:
                self._set(left, 1)
            self.by_room[left].append(number)
        return number, self.window - room


def cut_and_place(lengths: np.ndarray, windows: OpenWindows) -> tuple[np.ndarray, ...]:
    """Document index, start, length, window and offset of every piece."""
    size = windows.window
    full, rest = lengths // size, lengths % size
    doc = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * size
    number = windows.opened + np.arange(len(doc))
    windows.opened += len(doc)
    last = np.flatnonzero(rest)
    last = last[np.argsort(-rest[last], kind="stable")]
    placed = np.array([windows.place(length) for length in rest[last].tolist()], np.int64).reshape(-1, 2)
    return (
        np.concatenate([doc, last]),
        np.concatenate([start, full[last] * size]),
        np.concatenate([np.full(len(doc), size), rest[last]]),
        np.concatenate([number, placed[:, 0]]),
        np.concatenate([np.zeros(len(doc), np.int64), placed[:, 1]]),
    )


def pack(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    window: int = 2048, end_id: int = 1, docs_per_block: int = 4096,
) -> DataFrame:
    """The pieces of every document, each in its place in a sequence of ``window`` tokens:
    ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``tokenizer`` is the path of a tokenizer file on every machine.  A document's tokens
    end with ``end_id``, so a missing or empty text has that one token.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  The pieces of a sequence lie side by side from
    offset 0.  Every row counts as a document of its own, also when it repeats an id or has none."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = encoder(tokenizer).encode, OpenWindows(window)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, docs_per_block):
                block = batch.slice(at, docs_per_block)
                ids, ends = encode(block.column(1))
                ends = ends + np.arange(len(ends))
                tokens = np.full(ends[-1], end_id, "<u4")
                inner = np.ones(len(tokens), bool)
                inner[ends[1:] - 1] = False
                tokens[inner] = ids
                lengths = np.diff(ends)
                doc, start, length, number, offset = cut_and_place(lengths, windows)
                for part in range(0, len(doc), 2048):
                    here = slice(part, part + 2048)
                    begin = ends[doc[here]] + start[here]
                    yield pa.RecordBatch.from_arrays(
                        [
                            block.column(0).take(pa.array(doc[here])),
                            pa.array(start[here]), pa.array(length[here]), pa.array(lengths[doc[here]]),
                            pa.array(first + number[here]), pa.array(offset[here]),
                            pa.array([tokens[b:e].tobytes() for b, e in zip(begin, begin + length[here])], pa.binary()),
                        ],
                        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                    )

    return docs.selectExpr(f"CAST(`{id_col}` AS LONG) AS doc_id", f"`{text_col}` AS text").mapInArrow(pieces, PIECES)
