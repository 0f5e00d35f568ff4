"""Token ids of whole texts, with the parts of words seen before kept.

The tokenizer treats words between ASCII white space one by one, so a text's ids are the
ids of its words in order.  Most tokenizers also part letters from signs and digits, and some
read capitals as small letters.  Then ``Word``, ``word,`` and ``(word)`` need the ids of one
word and three signs.  Distinct parts are encoded once and looked up afterwards."""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Kinds of bytes: 1 an ASCII letter, 2 any other ASCII character, 3 an apostrophe, which may
#: belong to the letters after it; 4 starts a Latin letter of two bytes, 0 is the rest.
KINDS = bytes(
    (1 if chr(b).isalpha() else 3 if b == 39 else 2) if b < 128 else 4 if 0xC3 <= b <= 0xC8 else 0 for b in range(256)
)


def parts_at_signs(tokenizer) -> bool:
    """Whether the tokenizer never joins an ASCII letter and the sign or digit beside it."""
    split = tokenizer.pre_tokenizer and tokenizer.pre_tokenizer.pre_tokenize_str
    signs = string.punctuation + string.digits
    return bool(split) and all(
        (found := [part for part, _ in split(f"ab{sign}cd")])[0] == "ab" and (sign == "'" or found[-1] == "cd") for sign in signs
    )


def ignores_case(tokenizer) -> bool:
    normal = tokenizer.normalizer
    return bool(normal) and normal.normalize_str(string.ascii_uppercase) == string.ascii_lowercase


def keeps_letters(tokenizer) -> bool:
    """Whether small ASCII letters reach the tokenizer's model as they are and in one piece."""
    letters, normal, pre = 4 * string.ascii_lowercase, tokenizer.normalizer, tokenizer.pre_tokenizer
    return (not normal or normal.normalize_str(letters) == letters) and bool(pre) and [
        part for part, _ in pre.pre_tokenize_str(letters)
    ] == [letters]


class WordEncoder:
    """Encodes Arrow arrays of texts; keeps the ids of up to ``most_words`` parts of words."""

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self.cuts, self.lowers = parts_at_signs(self.tokenizer), ignores_case(self.tokenizer)
        self.whole = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = keeps_letters(self.tokenizer) and not any(token.isalpha() for token in self.whole)
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def learn(self, words: list[str]) -> None:
        """Adds the ids of new words.  Those of small ASCII letters go straight to the model, as the
        steps before it take most of the time and leave them as they are."""
        plain = [self.plain and word.isascii() and word.isalpha() and word.islower() for word in words]
        model = self.tokenizer.model
        others = [word for word, simple in zip(words, plain) if not simple]
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        found = [[t.id for t in model.tokenize(word)] if simple else next(rest).ids for word, simple in zip(words, plain)]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), self.ids.dtype, lengths.sum())])

    def parts(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all words in a row, and where each word's parts start, with the end."""
        if not self.cuts or not len(words):
            return words, np.arange(len(words) + 1)
        edges = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        kinds = np.frombuffer(data.tobytes().translate(KINDS), np.uint8)
        small = data.copy()
        if self.lowers:  # but a mark after a letter may become one with it, and not with its capital
            plain = np.append(data[1:] < 128, True)
            small += 32 * ((data >= 65) & (data <= 90) & plain).view(np.uint8)
        letter = kinds == 1
        # All of these are letters but × and ÷.
        letter[1:] |= (kinds[:-1] == 4) & ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
        letter[1:] &= ~((data[:-1] == 0xC4) & (data[1:] == 0xB0))  # İ becomes an i and a mark
        sign = (kinds == 2) | (kinds == 3)
        start = np.zeros(len(data) + 1, bool)
        start[1:-1] = letter[:-1] & sign[1:] | (kinds[:-1] == 2) & (kinds[1:] == 1)
        lower = pc.ascii_lower(words)
        for token in self.whole:  # its signs and letters have one id together
            for i in np.flatnonzero(pc.match_substring(lower, token).to_numpy(zero_copy_only=False)):
                start[edges[i] : edges[i + 1]] = False
                small[edges[i] : edges[i + 1]] = data[edges[i] : edges[i + 1]]
        start[edges] = True
        starts = np.flatnonzero(start).astype(np.int32)
        found = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(small))
        return found, np.searchsorted(starts, edges)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each of some different words, as bytes."""
        parts, ends = self.parts(words)
        coded = pc.dictionary_encode(parts)
        known = coded.dictionary.to_pylist()
        if len(self.places) + len(known) > self.most_words:
            self.clear()
        places = np.fromiter((self.places.get(part, -1) for part in known), np.int64, len(known))
        if len(new := np.flatnonzero(places < 0)):
            places[new] = len(self.places) + np.arange(len(new))
            self.learn([known[i] for i in new])
        lengths = self.starts[places + 1] - self.starts[places]
        at = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[places] - at[:-1], lengths) + np.arange(at[-1])]
        offsets, ids = _flat(_binary(at * ids.itemsize, ids).take(coded.indices))
        return _binary(offsets[ends], ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start, with the end."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = pc.dictionary_encode(words.flatten())
        offsets, ids = _flat(self.ids_of(coded.dictionary).take(coded.indices))
        return ids.view(self.ids.dtype), offsets[ends] // self.ids.itemsize


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each value starts, with the end, and the bytes of all."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    return offsets - offsets[0], np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which serves one task after another."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
