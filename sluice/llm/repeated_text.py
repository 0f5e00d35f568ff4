"""Repeated passages, byte for byte, from sorted suffixes and their common prefixes.

A byte goes when a 100-byte string that covers it also starts earlier in the corpus.
Sorting the suffix at every byte would move many times the corpus, so only suffixes at
anchors are exchanged: places whose next 32 bytes have the least hash of some 69 places in
a row.  Any 100 bytes hold such a place, and equal strings hold the same ones.

An anchor's surroundings are the 68 bytes before it and the 100 from it on, which is all
that 100-byte strings with the anchor can reach.  Where both were seen earlier, all of it
is repeated.  Only the first anchor of each kind of surroundings, in places where texts
part from each other, is looked at closely: suffixes of one anchor are sorted, and the
common prefix of two of them, with the common end of what precedes them, is the passage
they share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import text_of, written
from .shingles import BYTE_VALUES, _powers, common_prefix, mixed

LENGTH, SEED = 100, 32
REACH = LENGTH - SEED  # bytes before an anchor that count


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` neighbours."""
    count = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, values[-1])]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:count], ahead[width - 1 : width - 1 + count])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, hashes of their 32 bytes and of their surroundings."""
    n = len(text)
    if n < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none
    _powers.grow(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(text, np.uint8)] * _powers.up[:n], out=sums[1:])
    seeds = mixed((sums[SEED:] - sums[:-SEED]) * _powers.down[: n - SEED + 1])
    least = sliding(seeds, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    places = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == seeds)
    start, end = np.maximum(places - REACH, 0), np.minimum(places + LENGTH, n)
    around = mixed((sums[end] - sums[start]) * _powers.down[start] + mixed(((places - start) * 128 + end - places).astype(np.uint64)))
    return places, seeds[places].view(np.int64), around.view(np.int64)


def shared_few(group: list[tuple[bytes, bytes]]) -> Iterator[tuple[int, int, int]]:
    """``i, before, after`` for every suffix that shares 100 bytes with an earlier one.

    The group lists what precedes each anchor, reversed, and what follows, in corpus order."""
    for i, (before, after) in enumerate(group):
        for other_before, other_after in group[:i]:
            right = common_prefix(after, other_after)
            if right >= SEED and right + (left := common_prefix(before, other_before)) >= LENGTH:
                yield i, left, right


def shared_many(group: list[tuple[bytes, bytes]]) -> Iterator[tuple[int, int, int]]:
    """The same bytes as :func:`shared_few`, from sorted suffixes, for groups of any size.

    Suffixes whose neighbours in sorted order have enough bytes in common form a class, for
    each number of bytes taken from before the anchor; likewise for what precedes them."""

    def classes(part: int) -> tuple[np.ndarray, np.ndarray]:
        order = sorted(range(len(group)), key=lambda i: group[i][part])
        texts = [group[i][part] for i in order]
        return np.array(order), np.array([0, *map(common_prefix, texts, texts[1:])])

    (left_order, left_common), (right_order, right_common) = classes(0), classes(1)
    sizes = np.array([(len(before), len(after)) for before, after in group])
    left, right = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
    for before in range(REACH + 1):
        left[left_order] = np.cumsum(left_common < before) if before else 0
        right[right_order] = np.cumsum(right_common < LENGTH - before)
        able = np.flatnonzero((sizes[:, 0] >= before) & (sizes[:, 1] >= LENGTH - before))
        _, first, which = np.unique(left[able] * (len(group) + 1) + right[able], return_index=True, return_inverse=True)
        for i in able[first[which] != np.arange(len(able))].tolist():
            yield i, before, LENGTH - before


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as maximal ranges."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return starts[new], reach[np.concatenate([new[1:] - 1, [len(reach) - 1]])]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            found = [anchors(text.as_py()) for text in part.column(2)]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            places, seeds, around = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows), part.column(1).take(rows), pa.array(places, pa.int32()),
                 pa.array(seeds, pa.int64()), pa.array(around, pa.int64())],
                ["doc", "version", "place", "seed", "around"],
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared ranges within each group of one seed; its rows follow one another."""
    now, group = None, []

    def shared() -> pa.RecordBatch:
        parts = [(before[::-1], after) for *_, before, after in group]
        found = list((shared_few if len(group) <= 24 else shared_many)(parts))
        rows = [group[i] for i, _, _ in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.int32()),
             pa.array([row[2] - before for row, (_, before, _) in zip(rows, found)], pa.int32()),
             pa.array([row[2] + after for row, (_, _, after) in zip(rows, found)], pa.int32())],
            ["doc", "version", "start", "end"],
        )

    for batch in batches:
        for seed, *row in zip(*(batch.column(i).to_pylist() for i in range(6))):
            if seed != now:
                if len(group) > 1:
                    yield shared()
                now, group = seed, []
            if not group or group[-1][:3] != row[:3]:  # a document may be in the table twice
                group.append(row)
    if len(group) > 1:
        yield shared()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the ranges that lie beside them."""
    for batch in batches:
        sizes, starts, ends, kept = [], [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            text, a, b = text.as_py(), np.zeros(0, np.int64), np.zeros(0, np.int64)
            if ranges.is_valid:
                a, b = spans(ranges.values.field("start").to_numpy(), ranges.values.field("end").to_numpy())
                b = np.minimum(b, len(text))
            sizes.append(len(text))
            starts.append(a)
            ends.append(b)
            kept.append(b"".join(text[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(text)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(starts, pa.list_(pa.int32())),
             pa.array(ends, pa.list_(pa.int32())), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "starts", "ends", "kept"],
        )


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, starts, ends, kept`` for every row: the byte ranges removed from its
    UTF-8 text, in order and apart from each other, and the bytes that stay.

    Documents are ordered by id, a missing id first, and rows that share an id by a hash of
    their text; rows that share both are one document and don't repeat each other.  A
    missing text is empty.  Nothing is removed from texts under 100 bytes."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), text_of(text_col).alias("text")).select(
        "doc", F.hash("text").alias("version"), F.encode("text", "utf-8").alias("text")
    )
    order = ["doc", "version", "place"]
    found = texts.mapInArrow(_occurrences, "doc long, version int, place int, seed long, around long")
    like, seed = Window.partitionBy("seed", "around").orderBy(*order), Window.partitionBy("seed").orderBy("around", *order)
    # Ranks are equal for a document that the table has twice, which doesn't repeat itself.
    marked = found.repartition("seed").select(
        "*", (F.rank().over(like) > 1).alias("again"),
        F.rank().over(seed).alias("row"), F.first(F.struct(*order)).over(seed).alias("leader"),
    )
    hits = written(
        marked.where("row > 1").select("seed", *order, "again", F.when(~F.col("again"), F.col("leader")).alias("leader")), "anchors"
    )
    parted = hits.where("NOT again")
    first = parted.select("seed", *order).union(parted.select("seed", "leader.*")).distinct()

    def beside(rows: DataFrame, how: str) -> DataFrame:
        """Texts with the rows of their document; those grow with the table and are never broadcast."""
        rows = rows.withColumnsRenamed({"doc": "of", "version": "of_version"}).hint("merge")
        return texts.join(rows, F.col("doc").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), how)

    wanted = first.groupBy("doc", "version").agg(F.collect_list(F.struct("place", "seed")).alias("wanted"))
    near = beside(wanted, "inner").select("doc", "version", "text", F.explode("wanted").alias("w")).select(
        "w.seed", "doc", "version", "w.place",
        F.substring("text", F.greatest(F.col("w.place") - REACH, F.lit(0)) + 1, F.least(F.col("w.place"), F.lit(REACH))).alias("before"),
        F.substring("text", F.col("w.place") + 1, F.lit(LENGTH)).alias("after"),
    )
    partly = near.repartition("seed").sortWithinPartitions("seed", *order).mapInArrow(
        _compare, "doc long, version int, start int, end int"
    )
    whole = hits.where("again").select(
        "doc", "version", F.greatest(F.col("place") - REACH, F.lit(0)).alias("start"), (F.col("place") + LENGTH).alias("end")
    )
    ranges = whole.union(partly).groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return beside(ranges, "left").select("doc", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, starts array<int>, ends array<int>, kept binary"
    )
