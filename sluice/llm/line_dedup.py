"""Repeated lines, exact and nearly so, by an edit join.

A line is dropped when an earlier line of the corpus (smaller document id, or further up in
the same document) equals it, whatever its length; ``least_exact_bytes`` spares shorter ones.
Only lines of white space always stay, as they part paragraphs.  A line of at least ``least_bytes`` UTF-8 bytes is also dropped when
it is near such an earlier one; few edits turn shorter lines into quite different ones.
Near means:

* at most two characters are inserted, deleted or replaced, or
* at most one word in twenty is, counted on the shorter line.  Words are runs of letters and
  digits; where a script puts no spaces between words, each character is one.

Cut into three segments, a line keeps one of them whole under two edits, moved by as many
characters as the edits allow.  Lines of up to 64 words therefore send the hashes of their own
segments and of the substrings that could match those of a line up to two characters shorter.

Edits of words leave most five-word shingles whole, at any length: 15 in 20 if they are
spread as badly as possible.  Lines of 20 words or more send the smallest shingle hash of
each of 24 equal ranges, so their number of keys doesn't grow with their length.  Two lines
with as many edits as allowed, all far apart, miss each other about once in 10^9; fewer or
closer edits make that rarer still.

The smallest line that a hash reaches names a group; the lines of a group are compared by an
edit distance that stops at the edits allowed.  Equal lines are one line there, so a line that stands in
a third of all documents costs no more than any other.  Groups of over ``most_bytes`` are cut
into blocks, and each pair of blocks is compared in a task of its own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import fresh_names, text_of, written
from .shingles import _powers, common_prefix, mixed, run_hashes

EDITS = 2
#: So many words allow one of them to be edited.
WORDS_AN_EDIT = 20
#: From so many words on, the edits of words cover those of characters.
MANY_WORDS = 64
SHINGLE = 5
RANGES = 24
#: Lines whose keys a task remembers having sent, so that common lines are sent once.
REMEMBERED = 500_000
#: Keys are dealt to tasks by their first bits, and about so many are sorted at once.
KEY_BITS = 12
MANY_KEYS = 1 << 20
#: Lines of small groups that are prepared together.
TOGETHER = 1000
#: Lines of groups of up to so many are paired all at once.
MANY_LINES = 32

#: A fixed random value for each character.
CHARACTERS = mixed(np.arange(1, 0x110001, dtype=np.uint64))
#: Whether a character stands between words (0), is part of one (1) or is one by itself (2).
KINDS = np.ones(0x110000, np.uint8)
KINDS[:128] = [chr(c).isalnum() for c in range(128)]
for _low, _high in ((0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x2E80, 0xAC00), (0xD7B0, 0x110000)):
    KINDS[_low:_high] = 2
for _low, _high in ((0xA0, 0xA1), (0x2000, 0x2070), (0x3000, 0x3020)):
    KINDS[_low:_high] = 0


def segment(length: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of segment ``i`` of lines of these lengths; the last ones are longer by one."""
    size, longer = length // (EDITS + 1), length % (EDITS + 1)
    before = np.maximum(0, i - (EDITS + 1 - longer))
    return i * size + before, size + (i >= EDITS + 1 - longer)


class Lines:
    """The lines of some texts that are long enough, with hashes of any of their substrings."""

    def __init__(self, texts: list[bytes], least: int):
        joined = b"\n".join(texts)
        raw, self.data = np.frombuffer(joined, np.uint8), np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
        data = self.data
        _powers.grow(len(data) + 1)
        breaks = np.flatnonzero(raw == 10)
        low = np.concatenate([[0], breaks + 1])
        sizes = np.concatenate([breaks, [len(raw)]]) - low
        if least == 1:  # any line that is not blank
            solid = np.zeros(len(raw) + 1, bool)  # a line break isn't solid, so each line may include its own
            solid[:-1] = (raw < 9) | (raw > 13) & (raw != 32)
            sizes = np.where(np.logical_or.reduceat(solid, low), sizes, 0)
        if len(raw) > len(data):  # places of characters, not of bytes
            breaks = np.flatnonzero(data == 10)
        starts, ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
        lines = np.flatnonzero(sizes >= least)
        self.starts = starts[lines]
        self.lengths, self.sizes = ends[lines] - self.starts, sizes[lines]
        first_lines = np.cumsum([0, *(text.count(b"\n") + 1 for text in texts[:-1])])
        self.texts = np.searchsorted(first_lines, lines, "right") - 1
        self.numbers = lines - first_lines[self.texts]
        values = CHARACTERS[data]
        values *= _powers.up[: len(data)]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])
        self.hashes = self.part(self.starts, self.lengths, 0)

    def part(self, start: np.ndarray, size: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
        whole = (self.sums[start + size] - self.sums[start]) * _powers.down[start]
        return mixed(whole + mixed(np.asarray(size * 1009 + kind, np.uint64)))

    def find_words(self) -> None:
        """Hashes of all words, and where those of each line start and end among them."""
        kinds = np.zeros(len(self.data) + 2, np.uint8)
        kinds[1:-1] = np.frombuffer(np.minimum(self.data, 255).astype(np.uint8).tobytes().translate(KINDS[:256].tobytes()), np.uint8)
        far = np.flatnonzero(self.data > 255)
        kinds[1 + far] = KINDS[self.data[far]]
        if kinds.max() < 2:
            edges = np.flatnonzero(kinds[1:] != kinds[:-1])
            starts, ends = edges[::2], edges[1::2]
        else:
            inside, alone = kinds == 1, kinds[1:-1] == 2
            starts = np.flatnonzero(alone | inside[1:-1] & ~inside[:-2])
            ends = np.flatnonzero(alone | inside[1:-1] & ~inside[2:]) + 1
        self.words = self.part(starts, ends - starts, 0)
        self.first_word = np.searchsorted(starts, self.starts)
        self.end_word = np.searchsorted(starts, self.starts + self.lengths)

    def keys(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of what the chosen lines may share with near ones, and the line of each."""
        self.find_words()
        counts = self.end_word[chosen] - self.first_word[chosen]
        few, many = chosen[counts < MANY_WORDS], chosen[counts >= WORDS_AN_EDIT]
        segments, shingles = self.segment_keys(few), self.shingle_keys(many)
        sent = shingles != np.uint64(2**64 - 1)
        return (
            np.concatenate([segments.ravel(), shingles[sent]]),
            np.concatenate([np.repeat(few, segments.shape[1]), np.repeat(many, sent.sum(1))]),
        )

    def segment_keys(self, chosen: np.ndarray) -> np.ndarray:
        """A row for each chosen line, a column for each segment it may share."""
        starts, lengths, found = self.starts[chosen], self.lengths[chosen], []
        for shorter in range(EDITS + 1):
            for i in range(EDITS + 1):
                at, size = segment(np.maximum(lengths - shorter, 0), i)
                # Edits before the segment move it by i at most, those after it by the others.
                for move in range(max(-i, shorter - EDITS + i), min(i, shorter + EDITS - i) + 1):
                    place = np.clip(at + move, 0, lengths - size)
                    found.append(self.part(starts + place, size, (lengths - shorter) * 4 + i))
        return np.stack(found, axis=1)

    def shingle_keys(self, chosen: np.ndarray) -> np.ndarray:
        """A row for each chosen line: the smallest shingle in each range, or the largest value."""
        found = np.full((len(chosen), RANGES), 2**64 - 1, np.uint64)
        if len(chosen):
            first = self.first_word[chosen]
            counts = self.end_word[chosen] - first - SHINGLE + 1
            row = np.repeat(np.arange(len(chosen)), counts)
            place = np.arange(len(row)) + np.repeat(first - np.cumsum(counts) + counts, counts)
            values = run_hashes(self.words, SHINGLE)[place]
            column = ((values >> np.uint64(32)) * np.uint64(RANGES) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(found.reshape(-1), row * RANGES + column, values)
        return found

    def near(self, i: int, j: int, apart: int = 0) -> bool:
        """Whether two lines are near, if the counts of their words differ by ``apart`` at least."""
        a, b = (self.words[self.first_word[k] : self.end_word[k]] for k in (i, j))
        edits = min(len(a), len(b)) // WORDS_AN_EDIT
        if apart <= 2 * edits and edits and within_edits(a, b, edits):
            return True
        if abs(self.lengths[i] - self.lengths[j]) > EDITS:
            return False
        a, b = (self.data[self.starts[k] : self.starts[k] + self.lengths[k]] for k in (i, j))
        return within_edits(a, b, EDITS)


def in_common(a: bytes, i: int, b: bytes, j: int) -> int:
    """How many bytes from ``a[i]`` and ``b[j]`` on are equal."""
    found, step = 0, 256
    while (more := common_prefix(a[i + found : i + found + step], b[j + found : j + found + step])) == step:
        found, step = found + step, 4 * step
    return found + more


def within_edits(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most so many edits of single elements.

    ``reach[shift]`` is how much of ``a`` the edits so far can match with a prefix of ``b`` that is
    ``shift`` elements shorter.  Each further edit goes on from there as far as elements are
    equal, so the work depends on the number of edits and hardly on the length."""
    size, goal = a.itemsize, len(a) - len(b)
    x, y, reach = a.tobytes(), b.tobytes(), {}
    for edit in range(edits + 1):
        before, reach, left = reach, {}, edits - edit
        for shift in range(max(-edit, goal - left), min(edit, goal + left) + 1):
            i = max(before.get(shift, -1) + 1, before.get(shift - 1, -1) + 1, before.get(shift + 1, 0))
            i = min(i, len(a), len(b) + shift)
            i += in_common(x, i * size, y, (i - shift) * size) // size
            if i == len(a) and shift == goal:
                return True
            reach[shift] = i
    return False


def near_earlier(groups: list[list[bytes]]) -> list[list[int]]:
    """Which of each group's different lines, in corpus order, are near an earlier one of it.

    Lines are compared only if their lengths and their counts of words, by 64 classes of
    words, allow it: an edit of a word changes these counts by two at most, one of a
    character by four, as when it parts a word."""
    lines, out, low = Lines([line for group in groups for line in group], 0), [], 0
    lines.find_words()
    words = lines.end_word - lines.first_word
    rows = np.repeat(np.arange(len(words)), words)
    inside = np.arange(len(rows)) + np.repeat(lines.first_word - np.cumsum(words) + words, words)
    classes = (lines.words[inside] & np.uint64(63)).astype(np.int64)
    counts = np.bincount(rows * 64 + classes, minlength=64 * len(words)).reshape(-1, 64)
    sizes = np.array([len(group) for group in groups])
    before = np.where(np.repeat(sizes, sizes) <= MANY_LINES, np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes), 0)
    later = np.repeat(np.arange(len(words)), before)
    earlier = later - 1 - (np.arange(len(later)) - np.repeat(np.cumsum(before) - before, before))
    edits = np.minimum(words[earlier], words[later]) // WORDS_AN_EDIT
    able = (np.abs(words[earlier] - words[later]) <= edits) | (np.abs(lines.lengths[earlier] - lines.lengths[later]) <= EDITS)
    earlier, later, edits = earlier[able], later[able], edits[able]
    apart = np.abs(counts[earlier] - counts[later]).sum(1)
    able = apart <= np.maximum(2 * edits, 4 * EDITS)
    near: set[int] = set()
    for i, j, least in zip(later[able].tolist(), earlier[able].tolist(), apart[able].tolist()):
        if i not in near and lines.near(j, i, least):
            near.add(i)
    for group in groups:
        found = [i - low for i in range(low, low + len(group)) if i in near]
        for i in range(low + 1, low + len(group)) if len(group) > MANY_LINES else ():
            edits = np.minimum(words[low:i], words[i]) // WORDS_AN_EDIT
            able = (np.abs(words[low:i] - words[i]) <= edits) | (np.abs(lines.lengths[low:i] - lines.lengths[i]) <= EDITS)
            others = np.flatnonzero(able)
            apart = np.abs(counts[low + others] - counts[i]).sum(1)
            others = others[apart <= np.maximum(2 * edits[others], 4 * EDITS)]
            if any(lines.near(low + other, i) for other in others.tolist()):
                found.append(i - low)
        out.append(found)
        low += len(group)
    return out


def _places(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            lines = Lines([text.as_py() for text in part.column(2)], least)
            rows = pa.array(lines.texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows), part.column(1).take(rows), pa.array(lines.numbers, pa.int32()), pa.array(lines.hashes.view(np.int64)),
                 pa.array(lines.sizes, pa.int32())],
                ["doc", "version", "number", "line", "size"],
            )


def _keys(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The keys of all lines.  There are many times more of them than lines, so a row holds all
    keys of one range that were found together, and the line of each."""
    sent: set[int] = set()
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def rows() -> pa.RecordBatch:
        keys, owners = (np.concatenate(column) for column in zip(*found))
        ranges = (keys >> np.uint64(64 - KEY_BITS)).astype(np.uint16)
        order = np.argsort(ranges, kind="stable")
        sizes = np.bincount(ranges, minlength=1 << KEY_BITS)
        some = np.flatnonzero(sizes)
        ends = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes[some]) * 8]).astype(np.int32))
        columns = [pa.Array.from_buffers(pa.binary(), len(some), [None, ends, pa.py_buffer(c[order])]) for c in (keys, owners)]
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *columns], ["range", "keys", "lines"])

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            lines = Lines([text.as_py() for text in batch.column(0).slice(at, 256)], least)
            new = [i for i, line in enumerate(lines.hashes.tolist()) if line not in sent and not sent.add(line)]
            keys, owners = lines.keys(np.array(new, np.int64))
            found.append((keys, lines.hashes[owners]))
            if sum(len(keys) for keys, _ in found) >= MANY_KEYS:
                yield rows()
                found.clear()
            if len(sent) > REMEMBERED:
                sent.clear()
    if found:
        yield rows()


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All lines that share a key with another one, and the smallest line of that key; the rows
    of a range follow one another."""
    now, waiting, size = None, [], 0

    def met() -> pa.RecordBatch:
        keys, lines = (np.frombuffer(b"".join(column), np.int64) for column in zip(*waiting))
        order = np.argsort(keys)
        keys, lines = keys[order], lines[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        first, last = np.minimum.reduceat(lines, starts), np.maximum.reduceat(lines, starts)
        counts = np.diff(starts, append=len(keys))
        several = np.repeat(first != last, counts)
        return pa.RecordBatch.from_arrays([pa.array(lines[several]), pa.array(np.repeat(first, counts)[several])], ["line", "group"])

    for batch in batches:
        for place, keys, lines in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if place != now and size >= 8 * MANY_KEYS:
                yield met()
                waiting, size = [], 0
            now = place
            waiting.append((keys, lines))
            size += len(keys)
    if size:
        yield met()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines near an earlier one of their group; a group's rows follow one another."""
    now, groups, waiting = None, [], 0

    def near() -> pa.RecordBatch:
        several = [group for group in groups if len(group) > 1]
        found = near_earlier([[text for _, text in group] for group in several]) if several else []
        return pa.RecordBatch.from_pydict(
            {"line": pa.array([group[i][0] for group, places in zip(several, found) for i in places], pa.int64())}
        )

    for batch in batches:
        for name, line, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if name != now:
                if waiting >= TOGETHER:
                    yield near()
                    groups, waiting = [], 0
                now = name
                groups.append([])
            if not groups[-1] or groups[-1][-1][0] != line:
                groups[-1].append((line, text))
                waiting += 1
    yield near()


def _with_removed(docs: DataFrame, id_col: str, text_col: str, least_bytes: int, most_bytes: int, least_exact_bytes: int) -> tuple[DataFrame, str]:
    """``docs`` and a new column, also named, with the numbers of the lines to drop, or null."""
    n_doc, n_version, n_wanted, n_removed, n_of = fresh_names(docs, "line_doc", "line_version", "wanted", "removed_lines", "of")
    keyed = docs.withColumns({n_doc: F.col(id_col).cast("long"), n_version: F.xxhash64(text_of(text_col))})
    texts = keyed.select(
        F.col(n_doc).alias("doc"), F.col(n_version).alias("version"), text_of(text_col).cast("binary").alias("text")
    )

    def beside(rows: DataFrame, how: str) -> DataFrame:
        """The documents with rows of theirs, which grow with the table and are never broadcast.

        All columns go through both joins, so that they share one exchange of the texts."""
        same = F.col(n_doc).eqNullSafe(F.col(f"{n_of}.doc")) & (F.col(n_version) == F.col(f"{n_of}.version"))
        return keyed.join(rows.hint("merge"), same, how)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, found = batch.column(n_wanted), []
            rows = wanted.flatten()
            columns = [rows.field(i) for i in range(rows.type.num_fields)]
            numbers, ends = columns[-1].to_pylist(), np.cumsum(wanted.value_lengths().to_numpy()).tolist()
            for text, low, high in zip(batch.column(text_col).cast(pa.binary()).to_pylist(), [0, *ends], ends):
                lines = text.split(b"\n")
                found += [lines[number] for number in numbers[low:high]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.binary())], ["group", "line", "doc", "version", "number", "text"]
            )

    where = F.struct(F.col("doc").isNull().alias("missing"), "doc", "version", "number")
    lines = written(
        texts.mapInArrow(lambda x: _places(x, least_exact_bytes), "doc long, version long, number int, line long, size int"), "lines"
    )
    first = written(lines.groupBy("line").agg(F.min(where).alias("first"), F.max("size").alias("size")), "first-lines")
    keys = texts.select("text").mapInArrow(lambda x: _keys(x, least_bytes), "range int, keys binary, lines binary")
    met = keys.repartition("range").sortWithinPartitions("range").mapInArrow(_meet, "line long, group long")
    members = written(met.distinct().join(first, "line"), "near-lines")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("size") / most_bytes).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pair = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    placed = members.join(blocks, "group").select("*", block.alias("block"), other.alias("other")).withColumn("group", pair)
    # The texts of these lines are cut out of the documents where they stand first.
    wanted = placed.groupBy(F.struct("first.doc", "first.version").alias(n_of)).agg(
        F.collect_list(F.struct("group", "line", "first.doc", "first.version", "first.number")).alias(n_wanted)
    )
    near = beside(wanted, "inner").drop(n_of).mapInArrow(
        cut, "group long, line long, doc long, version long, number int, text binary"
    ).repartition("group").sortWithinPartitions("group", F.col("doc").isNull(), "doc", "version", "number").select(
        "group", "line", "text"
    ).mapInArrow(_compare, "line long").distinct().withColumn("near", F.lit(True))
    removed = lines.drop("size").join(first.join(near, "line", "left"), "line").where(F.col("near") | (where != F.col("first"))).groupBy(
        F.struct("doc", "version").alias(n_of)
    ).agg(F.array_sort(F.collect_set("number")).alias(n_removed))
    return beside(removed, "left").drop(n_of), n_removed


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bytes: int = 30, most_bytes: int = 2**20,
    least_exact_bytes: int = 1,
) -> DataFrame:
    """``doc_id, n_lines, removed`` for every row: how many lines its text has, and the numbers
    (from 0, ascending) of those to drop.

    Rows that share id and text are one document.  A missing id comes after all others.  A
    missing text is one empty line."""
    found, removed = _with_removed(docs.select(id_col, text_col), id_col, text_col, least_bytes, most_bytes, least_exact_bytes)
    return found.select(
        F.col(id_col).alias("doc_id"), F.size(F.split(text_of(text_col), "\n")).alias("n_lines"),
        F.coalesce(removed, F.array().cast("array<int>")).alias("removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bytes: int = 30, most_bytes: int = 2**20,
    least_exact_bytes: int = 1,
) -> DataFrame:
    """``docs`` with those lines gone from the texts; every row and every other column stays."""
    found, removed = _with_removed(docs, id_col, text_col, least_bytes, most_bytes, least_exact_bytes)
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains(removed, i)), "\n")
    return found.withColumn(text_col, F.when(F.col(removed).isNull(), F.col(text_col)).otherwise(kept)).select(*docs.columns)
