"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every row has a place on a ring of 64-bit hashes and belongs to the shard whose virtual
node follows it.  A shard takes its own rows up to its capacity; the rows beyond it go
on clockwise to the next shard with room.  The ring is cut at the virtual nodes, and
further where arcs would hold too many rows.  Only the row count of each arc reaches the
driver, which settles how many rows of an arc go where; rows find their shard by their
rank within the arc."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import fresh_names


def ring_cuts(spark: SparkSession, shards: int, nodes: int, arcs: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ends of the ring's arcs and the shard that owns each of them: ``nodes`` virtual
    nodes a shard, whose places don't depend on the number of shards, and ``arcs`` evenly
    spaced cuts."""
    node = spark.range(shards * nodes).select(
        F.floor(F.col("id") / nodes).alias("shard"), F.xxhash64(F.lit("node"), "id").alias("place")
    )
    placed = sorted((row.place, row.shard) for row in node.collect())
    places = np.array([p for p, _ in placed], np.int64)
    owners = np.array([s for _, s in placed], np.int64)
    even = np.array([-(2**63) + (i * 2**64) // arcs for i in range(1, arcs)], np.int64)
    cuts = np.unique(np.concatenate([places, even]))
    return cuts, owners[np.searchsorted(places, cuts) % len(places)]


def settle(counts: np.ndarray, owners: np.ndarray, shards: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """``(arc, first rank, end rank, shard, slot of the first rank)`` for every piece of an arc.

    Without slack, shards differ by one row at most; with it, a shard may hold
    ``1 + slack`` times the mean."""
    total = int(counts.sum())
    if slack:
        room = [math.ceil(total * (1 + slack) / shards)] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, pieces, beyond = [0] * shards, [], []

    def place(arc: int, start: int, end: int, shard: int) -> int:
        took = min(end - start, room[shard] - used[shard])
        if took:
            pieces.append((arc, start, start + took, shard, used[shard]))
            used[shard] += took
        return start + took

    for arc, count in enumerate(counts.tolist()):
        if count and (start := place(arc, 0, count, int(owners[arc]))) < count:
            beyond.append((arc, start, count))
    for arc, start, end in beyond:
        step = arc
        while start < end:
            step = (step + 1) % len(owners)
            start = place(arc, start, end, int(owners[step]))
    return pieces


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", nodes: int = 128, slack: float = 0.0,
    rows_per_arc: int = 1_000_000,
) -> DataFrame:
    """The rows of ``docs`` with ``shard`` (from 0) and ``slot`` (its gapless place in the shard).

    A column of ``docs`` with such a name stays, and the new one gets a leading underscore.
    Rows without a key share one place on the ring.  Rows that repeat a key are neighbours
    there and count one by one, so that they spill over like any others."""
    place, arc, rank, shard, slot, start, end, base = fresh_names(
        docs, "place", "arc", "rank", "shard", "slot", "start", "end", "base"
    )
    spark = docs.sparkSession
    rows = docs.withColumn(place, F.xxhash64(F.lit("key"), key))
    cuts, owners = ring_cuts(spark, shards, nodes, max(1, math.ceil(docs.count() / rows_per_arc)))

    @F.pandas_udf("int")
    def arc_of(places: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in places:
            yield pd.Series(np.searchsorted(cuts, series.to_numpy()) % len(cuts))

    rows = rows.withColumn(arc, arc_of(place))
    counts = np.zeros(len(cuts), np.int64)
    for row in rows.groupBy(arc).count().collect():
        counts[row[0]] = row[1]
    pieces = spark.createDataFrame(
        settle(counts, owners, shards, slack), f"{arc} int, {start} long, {end} long, {shard} int, {base} long"
    )
    ranked = rows.withColumn(rank, F.row_number().over(Window.partitionBy(arc).orderBy(place, key)) - 1)
    return (
        ranked.join(F.broadcast(pieces), arc)
        .where((F.col(rank) >= F.col(start)) & (F.col(rank) < F.col(end)))
        .select(*[docs[c] for c in docs.columns], shard, (F.col(base) + F.col(rank) - F.col(start)).alias(slot))
    )
