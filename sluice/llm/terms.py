"""Terms of whole texts: runs of letters and digits, with A to Z read as lower case.

Every character outside ASCII counts as a letter."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What each byte of a text is read as: itself in a term, else a blank.
AS_TERM = np.full(256, 32, np.uint8)
AS_TERM[48:58] = np.arange(48, 58)
AS_TERM[65:91] = AS_TERM[97:123] = np.arange(97, 123)
AS_TERM[128:] = np.arange(128, 256)


class Terms(NamedTuple):
    """The terms of a batch of texts in order: the number of the text that each lies in,
    and its place among the distinct words."""

    texts: np.ndarray
    places: np.ndarray
    words: pa.Array


def terms_of(texts: pa.Array) -> Terms:
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    ends = ends[texts.offset : texts.offset + len(texts) + 1]
    plain = AS_TERM[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
    plain = pa.Array.from_buffers(texts.type, len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)])
    split = pc.ascii_split_whitespace(plain)
    coded = pc.dictionary_encode(split.flatten())
    numbers = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    places = coded.indices.to_numpy()
    held = places != pc.index(coded.dictionary, "").as_py()
    return Terms(numbers[held], places[held], coded.dictionary)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, whose terms take less memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
