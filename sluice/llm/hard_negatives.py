"""Hard negatives: for a row and one of its nearest rows of the same label, the nearest rows
of other labels that score almost as high, but not higher.

Each task searches its rows by an inverted multi-index.  Vectors are cut in two halves,
and a codebook for each half puts a row into a cell of two codewords.  No row of a cell
scores higher than its two codewords do with their radii added, so a heap that
visits cells by falling bounds may stop once the bound falls below the rows it needs.
Codebooks are fitted on a bounded sample and only decide how early that is: every row is
indexed, and results are exact.

Rows to search for are taken in blocks, which each task keeps in memory."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import default_parallelism
from .common import in_blocks, written


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component, in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all its components are numbers and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


class Found(NamedTuple):
    """Rows with their scores, best first."""

    scores: np.ndarray
    ids: np.ndarray

    def with_rows(self, scores: np.ndarray, ids: np.ndarray, most: int) -> Found:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:most]
        return Found(scores[best], ids[best])


NOTHING = Found(np.zeros(0, np.int64), np.zeros(0, np.int64))


class Cells:
    """An inverted multi-index over some rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.books, self.middle = books, books[0].shape[1]
        codes, self.radii = zip(*(self.encode(half, book) for half, book in zip(self.halves(vectors), books, strict=True)))
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., : self.middle], vectors[..., self.middle :]

    @staticmethod
    def encode(half: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest codeword, and how far from each codeword its rows reach."""
        code = np.argmin((book**2).sum(1) - 2 * half @ book.T, axis=1)
        radii = np.full(len(book), -np.inf)
        np.maximum.at(radii, code, np.linalg.norm(half - book[code], axis=1))
        return code, radii

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """All rows, cell by cell, each with a bound that no row from there on exceeds."""
        bounds = [
            book @ half + np.linalg.norm(half) * radii
            for half, book, radii in zip(self.halves(query), self.books, self.radii, strict=True)
        ]
        left, right = (np.argsort(-bound) for bound in bounds)
        total = lambda i, j: -(bounds[0][left[i]] + bounds[1][right[j]])
        heap = [(total(0, 0), 0, 0)]
        while heap and heap[0][0] < np.inf:
            negative, i, j = heapq.heappop(heap)
            cell = left[i] * len(right) + right[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -negative + 1e-9 * abs(negative) + 0.5, slice(self.starts[cell], self.starts[cell + 1])
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (total(i + 1, 0), i + 1, 0))
            if j + 1 < len(right):
                heapq.heappush(heap, (total(i, j + 1), i, j + 1))


class Query(NamedTuple):
    """A row to search for; ``windows`` are the ranges of scores that negatives may have."""

    id: int
    label: object
    vector: np.ndarray
    windows: tuple[tuple[int, int], ...] = ()


def nearest_alike(cells: Cells, query: Query, found: list[Found], most: int) -> list[Found]:
    """The best rows of the query's label, other than itself."""
    (best,) = found or [NOTHING]
    for bound, rows in cells.visit(query.vector):
        if len(best.ids) == most and bound < best.scores[-1]:
            break
        alike = (cells.labels[rows] == query.label) & (cells.ids[rows] != query.id)
        if alike.any():
            best = best.with_rows(cells.vectors[rows][alike] @ query.vector, cells.ids[rows][alike], most)
    return [best]


def nearest_others(cells: Cells, query: Query, found: list[Found], most: int) -> list[Found]:
    """For each window of scores, the best rows of other labels within it."""
    found = found or [NOTHING] * len(query.windows)
    for bound, rows in cells.visit(query.vector):
        least = [max(low, best.scores[-1]) if len(best.ids) == most else low for best, (low, _) in zip(found, query.windows)]
        if bound < min(least, default=np.inf):
            break
        scores, other = cells.vectors[rows] @ query.vector, cells.labels[rows] != query.label
        for i, (_, high) in enumerate(query.windows):
            within = other & (scores >= least[i]) & (scores <= high)
            if within.any():
                found[i] = found[i].with_rows(scores[within], cells.ids[rows][within], most)
    return found


def search(
    rows: DataFrame, queries: list[Query], books: tuple[np.ndarray, np.ndarray], number: type,
    method: Callable[[Cells, Query, list[Found], int], list[Found]], most: int, most_rows: int,
) -> DataFrame:
    """``anchor_id, part, id, score``: what ``method`` finds for every query in all rows, where
    ``part`` counts its lists.  Every task returns the best of its own rows, ``most`` a list."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Cells]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= most_rows:
                yield cells_of(held)
                held = []
        if sum(map(len, held)):
            yield cells_of(held)

    def cells_of(held: list[pa.RecordBatch]) -> Cells:
        ids, labels, vectors = pa.Table.from_batches(held).combine_chunks()
        flat = vectors.combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        return Cells(ids.to_numpy(), labels.to_numpy(), flat.astype(number), books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[Found]] = [[] for _ in shared.value]
        for cells in segments(batches):
            found = [method(cells, query, before, most) for query, before in zip(shared.value, found, strict=True)]
        for query, lists in zip(shared.value, found, strict=True):
            for part, best in enumerate(lists):
                size = len(best.ids)
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": np.full(size, query.id), "part": np.full(size, part), "id": best.ids,
                    "score": best.scores.astype(np.int64),
                })

    order = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "id")
    return (
        rows.mapInArrow(run, "anchor_id long, part long, id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
    )


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` in as many partitions as there are cores, so that results that every task
    returns for every query don't grow with the number of files."""
    cores = default_parallelism(rows.sparkSession)
    return rows.coalesce(cores) if rows.rdd.getNumPartitions() > cores else rows.repartition(cores)


def codebook(points: np.ndarray, codewords: int, steps: int = 10) -> np.ndarray:
    """Centres of ``points``, moved to the mean of their nearest points in each step."""
    book = np.random.default_rng(1).permutation(np.unique(points, axis=0))[:codewords].astype(np.float64)
    for _ in range(steps):
        code, _ = Cells.encode(points, book)
        sums = np.zeros_like(book)
        np.add.at(sums, code, points)
        counts = np.bincount(code, minlength=len(book))[:, None]
        book = np.where(counts > 0, sums / np.maximum(counts, 1), book)
    return book


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    most_percent: int = 100, id_col: str = "vec_id", label: str = "label", vector: str = "vector",
    codewords: int = 8, most_sampled: int = 10_000, most_anchors: int = 10_000, most_rows: int = 1 << 16,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Vectors are arrays of whole numbers, scored by their inner product; equal scores are
    ranked by ascending id.  Each row for which ``anchor`` (a condition on the input's
    columns) holds is paired with its ``positives`` best other rows of its label.  A pair
    gets the ``negatives`` best rows of other labels whose score is between
    ``least_percent`` and ``most_percent`` of the positive one's.

    Rows without an id, label, vector or one of its components take no part.  Shorter
    vectors are read as ending in zeros.  Rows that share an id count as the same row when
    an anchor looks for others, and one of them is the anchor.  A label with one row has no positives, and a pair without a
    row in its range has no result."""
    complete = F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))
    rows = vectors.where(complete & F.col(id_col).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<long>").alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    )
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))
    size, largest = rows.agg(F.max(F.size("vector")), largest).first()
    outcome = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size:
        return vectors.sparkSession.createDataFrame([], outcome)
    size = max(2, size)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    rows = written(rows.withColumn("vector", filled), "vectors")
    number = np.float64 if size * largest**2 < 2**53 else np.int64  # sums of whole numbers stay exact
    sample = rows.orderBy(F.xxhash64("id")).limit(most_sampled).select("vector").collect()
    sample = np.array([row.vector for row in sample], np.float64)
    books = codebook(sample[:, : size // 2], codewords), codebook(sample[:, size // 2 :], codewords)
    indexed = spread(rows.select("id", "label", "vector"))

    out = []
    for block in in_blocks(rows.where("is_anchor").select("id", "label", "vector"), "id", most_anchors):
        anchors = {row.id: Query(row.id, row.label, np.array(row.vector, number)) for row in sorted(block.collect())}
        near = written(search(indexed, list(anchors.values()), books, number, nearest_alike, positives, most_rows), "positives")
        window = lambda score: (-(-least_percent * score // 100), most_percent * score // 100)
        queries = [
            anchors[row.anchor_id]._replace(windows=tuple(map(window, sorted(row.scores))))
            for row in near.groupBy("anchor_id").agg(F.collect_set("score").alias("scores")).collect()
        ]
        others = search(indexed, queries, books, number, nearest_others, negatives, most_rows)
        pairs = near.select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
            (F.dense_rank().over(Window.partitionBy("anchor_id").orderBy("score")) - 1).cast("long").alias("part"),
        )
        others = others.select("anchor_id", "part", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        out.append(pairs.join(others, ["anchor_id", "part"]).select(*(field.split()[0] for field in outcome.split(", "))))
    return reduce(DataFrame.union, out) if out else vectors.sparkSession.createDataFrame([], outcome)


#: Hard negatives of every hundredth row as DuckDB SQL over the table ``embeddings``, with
#: components times 256 and the labels of every seventh row moved to the next of ten.
HARD_NEGATIVES_SQL = """
WITH v AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
    list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS x
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
pairs AS (
  SELECT a.vec_id AS anchor_id, b.vec_id AS other_id, a.label = b.label AS alike,
    list_inner_product(a.x, b.x)::BIGINT AS score
  FROM v a JOIN v b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
  SELECT * FROM pairs WHERE alike QUALIFY ROW_NUMBER() OVER (PARTITION BY anchor_id ORDER BY score DESC, other_id) <= 5)
SELECT p.anchor_id, p.other_id AS positive_id,
  ROW_NUMBER() OVER (PARTITION BY p.anchor_id, p.other_id ORDER BY n.score DESC, n.other_id)::INT AS rank,
  n.other_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN pairs n ON n.anchor_id = p.anchor_id AND NOT n.alike
  AND 80 * p.score <= 100 * n.score AND n.score <= p.score
QUALIFY rank <= 5
"""
