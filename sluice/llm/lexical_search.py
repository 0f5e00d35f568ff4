"""The best documents for each item of a query set, by an integer form of BM25.

Seen from a set of items, documents differ only in how often they hold the items' words
and in how their length counts.  Documents that agree in both form a class, which is
scored once; its members share the score and follow each other by id.  Copies and near
copies therefore cost no more than one document.

A term's weight is ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``.  A document of ``n``
terms has ``m = 10 + (90 * n * N) div L`` and scores the sum of
``w * ((10^9 * tf) div (1000 * tf + 8 * m))`` over the distinct terms of an item, where
``N`` documents hold a term at all, ``df`` of them this one, and ``L`` is the number of
all their terms."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import in_blocks, text_of, written
from .terms import in_slices, terms_of

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Most scores (classes times items) held at once.
SCORES_AT_ONCE = 1 << 21

#: How often a document holds a term of the items: the term's number and the count.
PAIR = np.dtype([("term", "<u4"), ("count", "<u4")])


def distinct_terms(text: str) -> Column:
    small = F.translate(text_of(text), CAPITALS, SMALL)
    return F.array_remove(F.array_distinct(F.split(small, BETWEEN_TERMS)), "")


def bags(docs: DataFrame, id_col: str, text_col: str, vocabulary: list[str]) -> DataFrame:
    """``doc_id, n, bag``: a document's number of terms, and its counts of those in the
    vocabulary as :data:`PAIR` records in the vocabulary's order."""
    numbers = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in in_slices(batches):
            texts, places, words = terms_of(batch.column(1))
            lengths = np.bincount(texts, minlength=batch.num_rows)
            terms = np.fromiter((known.get(word, -1) for word in words.to_pylist()), np.int64, len(words))[places]
            cells, counts = np.unique((texts * size + terms)[terms >= 0], return_counts=True)
            pairs = np.empty(len(cells), PAIR)
            pairs["term"], pairs["count"] = cells % size, counts
            ends = np.searchsorted(cells, np.arange(batch.num_rows + 1) * size) * PAIR.itemsize
            bag = pa.Array.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(pairs)]
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths), bag.cast(pa.binary())], ["doc_id", "n", "bag"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema[0].dataType.simpleString()}, n long, bag binary")


def pairs_of(bag: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All records of an array of bags, and the number of the bag that each lies in."""
    lengths = pc.binary_length(bag).to_numpy() // PAIR.itemsize
    data = b"".join(bag.to_pylist())
    return np.frombuffer(data, PAIR), np.repeat(np.arange(len(bag)), lengths)


def documents_per_term(rows: DataFrame, terms: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(pairs_of(batch.column(0))[0]["term"], minlength=terms)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "n"])

    out = np.zeros(terms, np.int64)
    for term, n in rows.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def search(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
    item_text: str = "text", best: int = 10, most_terms: int = 500_000,
) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``best`` documents with a score above 0.

    Equal scores are ranked by ascending id; rows without an id come last.  Rows of
    ``items`` with the same id are one item that holds the terms of all of them.  A text
    that is missing or holds no term matches nothing.  Items are taken in blocks of at most
    ``most_terms`` terms, which is what each task keeps in memory; every block reads
    ``docs`` once."""
    asked = written(items.select(F.col(item_id).alias("item_id"), F.explode(distinct_terms(item_text)).alias("term")).distinct(), "items")
    item_type = asked.schema["item_id"].dataType.simpleString()
    found = [_search_block(docs, block, id_col, text_col, item_type, best) for block in in_blocks(asked, "item_id", most_terms)]
    if found:
        return reduce(DataFrame.union, found)
    doc_type = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id {doc_type}, score long")


def _search_block(docs: DataFrame, asked: DataFrame, id_col: str, text_col: str, item_type: str, best: int) -> DataFrame:
    spark = docs.sparkSession
    asked = asked.collect()
    vocabulary = sorted({row.term for row in asked})
    items = list(dict.fromkeys(row.item_id for row in asked))
    rows = written(bags(docs, id_col, text_col, vocabulary), "bags")
    documents, terms = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([
        math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in documents_per_term(rows, len(vocabulary))
    ], np.int64)

    # Documents that the items can't tell apart: the same counts and the same m.  The hash
    # only speeds up sorting; counts and m are compared as a whole.
    alike = ["hash", "m", "bag"]
    members = (
        rows.where(F.octet_length("bag") > 0)
        .withColumn("m", F.expr(f"10 + (90 * n * {documents}L) div {max(terms, 1)}L"))
        .withColumn("hash", F.xxhash64("m", "bag"))
        .withColumn("place", F.row_number().over(Window.partitionBy(*alike).orderBy(F.col("doc_id").asc_nulls_last())))
        .where(F.col("place") <= best)
    )
    classes = members.groupBy(*alike).agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("members"))

    numbers = {item: i for i, item in enumerate(items)}
    places = {term: i for i, term in enumerate(vocabulary)}
    links = np.array(sorted((places[row.term], numbers[row.item_id]) for row in asked), np.int64)
    shared = spark.sparkContext.broadcast((weights, links))
    step = max(1, SCORES_AT_ONCE // len(items))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, links = shared.value
        starts = np.searchsorted(links[:, 0], np.arange(len(weights) + 1))
        kept = None
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                found = best_classes(batch.slice(at, step), weights, starts, links[:, 1], len(items), best)
                kept = found if kept is None else best_of(pa.concat_tables([kept, found]), best)
        if kept is not None:
            yield from kept.to_batches()

    doc_type = rows.schema["doc_id"].dataType.simpleString()
    scored = classes.select(F.col("members")[0]["doc_id"].alias("first"), "m", "bag", "members.doc_id").mapInArrow(
        score, f"item long, score long, first {doc_type}, members array<{doc_type}>"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = (
        scored.select("item", "score", F.explode("members").alias("doc_id"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
    )
    names = spark.createDataFrame(list(enumerate(items)), f"item long, item_id {item_type}")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def best_classes(
    batch: pa.RecordBatch, weights: np.ndarray, starts: np.ndarray, items: np.ndarray, n_items: int, best: int
) -> pa.Table:
    """The ``best`` classes of a batch for every item; ``items[starts[t] : starts[t + 1]]``
    hold term ``t``.  A class before another has a document before all of the other's, so
    no better document lies outside them."""
    batch = batch.take(pc.sort_indices(batch.column("first")))
    pairs, owners = pairs_of(batch.column("bag"))
    term, tf = pairs["term"].astype(np.int64), pairs["count"].astype(np.int64)
    points = weights[term] * ((10**9 * tf) // (1000 * tf + 8 * batch.column("m").to_numpy()[owners]))
    wide = starts[term + 1] - starts[term]
    at = np.repeat(starts[term] - np.cumsum(wide) + wide, wide) + np.arange(wide.sum())
    cells, points = items[at] * batch.num_rows + np.repeat(owners, wide), np.repeat(points, wide)
    size = n_items * batch.num_rows
    low, high = (np.bincount(cells, part, size).astype(np.int64) for part in (points & 0xFFFFFF, points >> 24))
    scores = ((high << 24) + low).reshape(n_items, batch.num_rows)
    top = np.argsort(-scores, axis=1, kind="stable")[:, :best]
    item, row = np.repeat(np.arange(n_items), top.shape[1]), top.ravel()
    score = scores[item, row]
    held = score > 0
    chosen = batch.take(pa.array(row[held]))
    return pa.table({
        "item": item[held], "score": score[held], "first": chosen.column("first"), "members": chosen.column("doc_id"),
    })


def best_of(found: pa.Table, best: int) -> pa.Table:
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("first", "ascending")])
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < best))


#: The same ranking as DuckDB SQL over the tables ``documents`` and ``benchmark``.
RANKED_SEARCH_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
tf AS (SELECT doc_id, term, COUNT(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, SUM(tf)::BIGINT AS n FROM tf GROUP BY doc_id),
corpus AS (SELECT COUNT(*) AS docs, SUM(n)::BIGINT AS terms FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * COUNT(*) + 1)))::BIGINT AS w
  FROM tf, corpus GROUP BY term, docs),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scores AS (
  SELECT item_id, doc_id, SUM(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN tf USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
  GROUP BY item_id, doc_id)
SELECT item_id, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
