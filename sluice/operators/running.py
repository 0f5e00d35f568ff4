"""Per-key running operators: one output row per input row, in arrival order.

Arrival order is a column (``seq`` by default).  Every operator here is built on
the two-level scan in :mod:`sluice.operators.scan`, so a key holding a large
share of the rows is still processed by many tasks.  Operators whose state is
not a simple associative value (the k largest values, the whole histogram) carry
bounded per-bucket summaries and finish each bucket in one Arrow function call
(``applyInArrow``) that builds its output column from numpy arrays.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scan import _BUCKET, bucketize, count_of, first_of, last_of, max_of, running, sum_of


def rolling_max(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                keep: str = "ts", rows_per_bucket: int | None = None) -> DataFrame:
    """Running maximum of ``value`` per key; ``keep`` stays the key's first row's value.

    Returns ``seq, id, ts, vc_max``."""
    out = running(df.select(order, key, keep, value),
                  {"_first": first_of(keep), "vc_max": max_of(value)},
                  keys=[key], order=[order], rows_per_bucket=rows_per_bucket)
    return out.select(order, key, F.col("_first").alias(keep), "vc_max")


def rolling_max_by(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                   carry: Sequence[str] = ("ts",), rows_per_bucket: int | None = None) -> DataFrame:
    """After each row, the row holding the running maximum of ``value``; the
    earliest row wins a tie.  Returns ``seq, id, max_seq, <carry...>, vc``."""
    holder = F.when(F.col(value).isNotNull(), F.struct(
        F.col(value).alias("v"), (-F.col(order)).alias("neg_order"), F.col(order).alias("at"),
        *[F.col(c).alias(f"c_{c}") for c in carry]))
    out = running(df.select(order, key, value, *carry).withColumn("_holder", holder),
                  {"_best": max_of("_holder")}, keys=[key], order=[order],
                  rows_per_bucket=rows_per_bucket)
    return out.select(order, key, F.col("_best.at").alias(f"max_{order}"),
                      *[F.col(f"_best.c_{c}").alias(c) for c in carry], F.col("_best.v").alias(value))


def rolling_reduce(df: DataFrame, key: str = "id", order: str = "seq",
                   fields: Sequence[str] = ("ts", "vc"), rows_per_bucket: int | None = None) -> DataFrame:
    """Running 64-bit sums of several fields per key (``<field>_sum``)."""
    aggs = {f"{c}_sum": sum_of(F.col(c).cast("bigint")) for c in fields}
    out = running(df.select(order, key, *fields), aggs, keys=[key], order=[order],
                  rows_per_bucket=rows_per_bucket)
    return out.select(order, key, *aggs)


def running_sum(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                rows_per_bucket: int | None = None) -> DataFrame:
    out = running(df.select(order, key, value), {"vc_sum": sum_of(F.col(value).cast("bigint"))},
                  keys=[key], order=[order], rows_per_bucket=rows_per_bucket)
    return out.select(order, key, "vc_sum")


def running_avg(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                rows_per_bucket: int | None = None) -> DataFrame:
    out = running(df.select(order, key, value),
                  {"_s": sum_of(F.col(value).cast("bigint")), "_n": count_of(value)},
                  keys=[key], order=[order], rows_per_bucket=rows_per_bucket)
    avg = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
    return out.select(order, key, avg.alias("vc_avg"))


def running_count(df: DataFrame, order: str = "seq", rows_per_bucket: int | None = None) -> DataFrame:
    """Unkeyed running row count in arrival order: ``seq, n`` with n = 1..N."""
    out = running(df.select(order), {"n": count_of(F.lit(1))}, keys=[], order=[order],
                  rows_per_bucket=rows_per_bucket)
    return out.select(order, "n")


def previous_value(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                   name: str = "prev", rows_per_bucket: int | None = None) -> DataFrame:
    """Adds the latest non-null ``value`` of an earlier row of the same key."""
    return running(df, {name: last_of(value)}, keys=[key], order=[order], inclusive=False,
                   rows_per_bucket=rows_per_bucket)


def jump_alert(df: DataFrame, limit: int = 10, key: str = "id", order: str = "seq",
               value: str = "vc", rows_per_bucket: int | None = None) -> DataFrame:
    """Rows whose value differs from the key's previous non-null value (0 before
    the first) by more than ``limit``.  Returns ``seq, id, vc, prev_vc``."""
    prev = previous_value(df.select(order, key, value), key, order, value, "_prev", rows_per_bucket)
    prev_vc = F.coalesce(F.col("_prev"), F.lit(0)).cast("int")
    jump = F.abs(F.col(value).cast("bigint") - prev_vc.cast("bigint"))
    return (prev.where(F.col(value).isNotNull() & (jump > F.lit(limit)))
            .select(order, key, value, prev_vc.alias("prev_vc")))


def last_value_ttl(df: DataFrame, limit: int = 10, ttl_seconds: float = 5.0, key: str = "id",
                   order: str = "seq", value: str = "vc", time: str = "proc_time",
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Each row reads the key's stored value, then stores its own value if above
    ``limit``.  A stored value expires ``ttl_seconds`` after it was written (by
    ``time``); reading does not renew it.  Returns ``seq, id, vc, stored``."""
    ttl_us = int(round(ttl_seconds * 1_000_000))
    written = F.when(F.col(value) > F.lit(limit),
                     F.struct(F.col(value).alias("v"), F.unix_micros(F.col(time)).alias("at")))
    out = running(df.select(order, key, value, time).withColumn("_w", written),
                  {"_stored": last_of("_w")}, keys=[key], order=[order], inclusive=False,
                  rows_per_bucket=rows_per_bucket)
    fresh = F.unix_micros(F.col(time)) < F.col("_stored.at") + F.lit(ttl_us)
    return out.select(order, key, value, F.when(fresh, F.col("_stored.v")).alias("stored"))


def row_numbers(df: DataFrame, key: str = "id", order: str = "seq", name: str = "rn",
                rows_per_bucket: int | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return running(df, {name: count_of(F.lit(1))}, keys=[key], order=[order],
                   rows_per_bucket=rows_per_bucket)


def count_window_tumbling(df: DataFrame, size: int = 5, key: str = "id", order: str = "seq",
                          rows_per_bucket: int | None = None) -> DataFrame:
    """Per key, windows of ``size`` consecutive rows; only full windows fire.

    Returns ``id, window_no, size, first_seq, last_seq``."""
    numbered = row_numbers(df.select(key, order), key, order, "_rn", rows_per_bucket)
    win = ((F.col("_rn") - 1) / F.lit(size)).cast("bigint")
    return (numbered.groupBy(key, win.alias("window_no"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias(f"first_{order}"),
                 F.max(order).alias(f"last_{order}"))
            .where(F.col("_n") == F.lit(size))
            .select(key, "window_no", F.lit(size).cast("int").alias("size"),
                    f"first_{order}", f"last_{order}"))


def count_window_sliding(df: DataFrame, size: int = 5, slide: int = 2, key: str = "id",
                         order: str = "seq", rows_per_bucket: int | None = None) -> DataFrame:
    """Per key, every ``slide``-th row fires a window over the last ``size`` rows.

    Returns ``id, fire_seq, size, first_seq``.  The first row of each window is
    found by an equi-join on ``(key, row number)``, which spreads a hot key."""
    numbered = row_numbers(df.select(key, order), key, order, "_rn", rows_per_bucket)
    fires = (numbered.where(F.pmod(F.col("_rn"), F.lit(slide)) == 0)
             .select(key, F.col(order).alias(f"fire_{order}"),
                     F.greatest(F.lit(1).cast("bigint"), F.col("_rn") - F.lit(size - 1)).alias("_first_rn"),
                     "_rn"))
    firsts = numbered.select(key, F.col("_rn").alias("_first_rn"), F.col(order).alias(f"first_{order}"))
    return (fires.join(firsts, [key, "_first_rn"], "inner")
            .select(key, f"fire_{order}", (F.col("_rn") - F.col("_first_rn") + 1).cast("int").alias("size"),
                    f"first_{order}"))


# --- operators with bounded, non-scalar state -------------------------------------------------


def _bucket_rows(df: DataFrame, key: str, order: str, rows_per_bucket: int | None):
    return bucketize(df, [key], order, rows_per_bucket)


def running_top_k(df: DataFrame, k: int = 3, key: str = "id", order: str = "seq", value: str = "vc",
                  rows_per_bucket: int | None = None) -> DataFrame:
    """After each row, the key's ``k`` largest non-null values so far, descending,
    duplicates kept.  Returns ``seq, id, top``.

    Each bucket keeps its own k largest values (a bounded summary); a pandas pass
    per key folds those summaries into the values carried into each bucket, and
    a pandas pass per bucket finishes the rows in order.
    """
    base = df.select(order, key, value)
    b, plan = _bucket_rows(base, key, order, rows_per_bucket)
    key_type = dict(base.dtypes)[key]
    order_type = dict(base.dtypes)[order]

    if plan.hot_keys == 0:
        rows = b.withColumn("_carry", F.array().cast("array<int>"))
    else:
        # Every bucket gets a summary row, also one whose values are all null.
        summaries = (b.groupBy(key, _BUCKET)
                     .agg(F.slice(F.sort_array(F.collect_list(value), False), 1, k).alias("_top")))

        def carry(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(_BUCKET)
            acc: list[int] = []
            out = []
            for top in pdf["_top"]:
                out.append(list(acc))
                acc = heapq.nlargest(k, acc + [int(x) for x in top])
            return pd.DataFrame({key: pdf[key].values, _BUCKET: pdf[_BUCKET].values, "_carry": out})

        carried = summaries.groupBy(key).applyInPandas(
            carry, f"{key} {key_type}, {_BUCKET} bigint, _carry array<int>")
        rows = b.join(carried, [key, _BUCKET], "left")

    def finish(table):
        return _top_k_lists(table, k, key, order, value)

    return rows.groupBy(key, _BUCKET).applyInArrow(
        finish, f"{order} {order_type}, {key} {key_type}, top array<int>")


def _top_k_lists(table, k: int, key: str, order: str, value: str):
    """Running k largest values of one (key, bucket) group, in ``order``.

    Each of the k places keeps the largest value that has come to it and hands the smaller
    one down to the next, so k running maxima give all lists.  The carried values come
    first, like rows of their own."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    carried = np.asarray(table["_carry"][0].as_py() or [] if table.num_rows else [], dtype="int64")
    none = np.iinfo("int64").min
    coming = np.concatenate([carried, pc.fill_null(table[value].cast(pa.int64()), none).to_numpy()])
    places = np.empty((len(coming), k), dtype="int64")
    for place in places.T:
        place[:] = np.maximum.accumulate(coming)
        held = np.concatenate([[none], place[:-1]])[:len(coming)]
        coming = np.minimum(held, coming)
    places = places[len(carried):]
    keep = places != none
    offsets = np.concatenate([[0], np.cumsum(keep.sum(axis=1))]).astype("int32")
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(places[keep].astype("int32")))
    return pa.table({order: table[order], key: table[key], "top": lists})


def running_histogram(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                      rows_per_bucket: int | None = None) -> DataFrame:
    """After each row, the key's whole map from value to the number of times it
    has been seen (null values add nothing).  Returns ``seq, id, histogram``.

    Per-bucket counts are computed in the JVM; a pandas pass per key turns them
    into the counts carried into each bucket.  These stand before the bucket's first row
    as one more row.  A bucket's maps take far more room than its rows, so they leave in
    blocks (:data:`HISTOGRAM_BLOCK_CELLS`) and are never held together.
    """
    base = df.select(order, key, value)
    b, plan = _bucket_rows(base, key, order, rows_per_bucket)
    key_type = dict(base.dtypes)[key]
    order_type = dict(base.dtypes)[order]
    # Empty arrays, as null ones take Spark far longer to hand to Python.
    rows = b.withColumns({"_row": F.lit(True), "_ck": F.array().cast("array<int>"), "_cv": F.array().cast("array<bigint>")})

    if plan.hot_keys != 0:
        # Null values are kept as their own group so that every bucket gets a carry row.
        counts = b.groupBy(key, _BUCKET, value).count()

        def carry(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(_BUCKET)
            acc: dict[int, int] = {}
            ks, vs, buckets = [], [], []
            for bucket, grp in pdf.groupby(_BUCKET, sort=True):
                items = sorted(acc.items())
                buckets.append(bucket)
                ks.append([i for i, _ in items])
                vs.append([c for _, c in items])
                for v, c in zip(grp[value], grp["count"]):
                    if not pd.isna(v):
                        acc[int(v)] = acc.get(int(v), 0) + int(c)
            name = pdf[key].iloc[0]
            return pd.DataFrame({key: [name] * len(buckets), _BUCKET: buckets, "_ck": ks, "_cv": vs})

        carried = counts.groupBy(key).applyInPandas(
            carry, f"{key} {key_type}, {_BUCKET} bigint, _ck array<int>, _cv array<bigint>")
        rows = rows.unionByName(carried.withColumn("_row", F.lit(False)), allowMissingColumns=True)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _histogram_blocks(pa.Table.from_batches(batches), key, order, value)

    return rows.groupBy(key, _BUCKET).applyInArrow(
        finish, f"{order} {order_type}, {key} {key_type}, histogram map<int,bigint>")


#: Most cells (rows times distinct values) of one cumulative-count block.
HISTOGRAM_BLOCK_CELLS = 1 << 19


def _histogram_blocks(table: pa.Table, key: str, order: str, value: str) -> Iterator[pa.RecordBatch]:
    """Running histograms of one (key, bucket) group, vectorized.

    Rows are taken in ``order`` in blocks; a block's histograms are the counts
    carried into it plus the cumulative sum of one-hot rows over the group's
    distinct values, and each row's map is the non-zero cells of its row, built
    straight into an Arrow map column."""
    import numpy as np
    import pyarrow.compute as pc

    carried = table.filter(pc.invert(table["_row"])).select(["_ck", "_cv"]).to_pylist()
    table = table.filter(table["_row"]).select([order, key, value])
    table = table.take(pc.sort_indices(table, [(order, "ascending")])).combine_chunks()
    present = pc.is_valid(table[value]).to_numpy()
    ints = pc.fill_null(table[value].cast(pa.int64()), 0).to_numpy()
    ck, cv = (np.asarray(carried[0][c] if carried else [], dtype="int64") for c in ("_ck", "_cv"))
    levels = np.union1d(ck, ints[present])
    running_counts = np.zeros(len(levels), dtype="int64")
    running_counts[np.searchsorted(levels, ck)] = cv
    col = np.searchsorted(levels, ints)
    block = max(1, HISTOGRAM_BLOCK_CELLS // max(1, len(levels)))
    for start in range(0, table.num_rows, block):
        rows = table.slice(start, block)
        hit = np.flatnonzero(present[start:start + block])
        counts = np.zeros((rows.num_rows, len(levels)), dtype="int64")
        counts[hit, col[start:start + block][hit]] = 1
        counts[0] += running_counts
        np.cumsum(counts, axis=0, out=counts)
        running_counts = counts[-1].copy()
        r, c = np.nonzero(counts)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(r, minlength=rows.num_rows))]).astype("int32")
        maps = pa.MapArray.from_arrays(pa.array(offsets), pa.array(levels[c].astype("int32")), pa.array(counts[r, c]))
        yield pa.record_batch([rows[order].combine_chunks(), rows[key].combine_chunks(), maps], [order, key, "histogram"])
