"""Exact duplicates by a heavy-hitter split.

Rows are compared by the SHA-256 digest of their text with white space unified.  A
Misra-Gries summary of each partition, merged into at most ``counters`` candidates,
contains every digest that more than one row in ``counters`` carries.  Those candidates
are counted exactly, and the resulting table, never longer than ``counters`` rows, is
broadcast, so that rows of large groups are decided where they are read.  Only the rows
of small groups are shuffled by digest."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACE, text_of, written


def frequent_digests(rows: DataFrame, column: str, counters: int) -> DataFrame:
    """At most ``counters`` values of ``column``, among them every value held by more than
    ``1 / (counters + 1)`` of the rows."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = {}
        for batch in batches:
            for item in pc.value_counts(batch.column(0)).to_pylist():
                seen[item["values"]] = seen.get(item["values"], 0) + item["counts"]
            if len(seen) > counters:
                cut = sorted(seen.values(), reverse=True)[counters]
                seen = {value: count - cut for value, count in seen.items() if count > cut}
        yield pa.RecordBatch.from_pydict(
            {column: pa.array(list(seen), pa.string()), "seen": pa.array(list(seen.values()), pa.int64())}
        )

    partial = rows.select(column).mapInArrow(summarize, f"{column} string, seen long")
    merged = partial.groupBy(column).agg(F.sum("seen").alias("seen"))
    return merged.orderBy(F.desc("seen"), column).limit(counters).select(column)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1000) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after each run of white space becomes one space; a
    missing text equals an empty one.  The row with the smallest id of a group stays, a
    missing id comes last, and of rows that share the smallest id exactly one stays.
    Other columns are ignored.  An empty table gives an empty result."""
    unified = F.regexp_replace(text_of(text_col), SPACE, " ")
    rows = written(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            F.sha2(unified, 256).alias("text_sha256"),
        ),
        "digests",
    )
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    candidates = frequent_digests(rows, "text_sha256", counters)
    large = (
        rows.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.min(rank).alias("first"), F.count("*").alias("group_size"))
    )
    marked = rows.join(F.broadcast(large), "text_sha256", "left")
    group = Window.partitionBy("text_sha256")
    small = (
        marked.where(F.col("first").isNull())
        .withColumn("first", F.min(rank).over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return (
        marked.where(F.col("first").isNotNull())
        .unionByName(small)
        .select(
            "doc_id",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("first.row")).alias("kept"),
            "text_sha256",
        )
    )
