"""Run user logic with per-key state over each key's rows in arrival order.

Rows are hash-partitioned by key and sorted by ``(key, order)`` inside each
partition, then streamed through a pandas function batch by batch.  Only the
state of the key being processed is held, so memory stays bounded however many
rows a key has.

Sequential logic cannot be split inside one key in general.  A processor that
can summarize a chunk of rows (what the chunk does to any incoming state) lets
:func:`keyed_process` split hot keys: each bucket of a hot key is summarized,
the summaries are folded per key into the state entering each bucket, and the
buckets are then processed in parallel.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyedProcessor:
    """Per-key state machine: subclass and implement the three members."""

    #: Spark DDL schema of the emitted rows.
    output_schema: str = ""

    def initial_state(self, key: Any) -> Any:
        raise NotImplementedError

    def process(self, key: Any, state: Any, row: dict) -> tuple[Any, list[tuple]]:
        """Handle one row; return the new state and the rows to emit."""
        raise NotImplementedError

    #: Whether :meth:`summarize` and :meth:`advance` are implemented.
    splittable: bool = False

    def summarize(self, key: Any, rows: pd.DataFrame) -> Any:
        """What a chunk of rows (in order) does to the state, in a small value."""
        raise NotImplementedError

    def advance(self, state: Any, summary: Any) -> Any:
        """The state after a chunk, given the state before it and its summary."""
        raise NotImplementedError


class JumpDetector(KeyedProcessor):
    """Emits ``seq, id, vc, prev_vc`` when a level differs from the key's previous
    non-null level (0 before the first) by more than ``limit``."""

    output_schema = "seq bigint, id string, vc int, prev_vc int"
    splittable = True

    def __init__(self, limit: int = 10):
        self.limit = limit

    def summarize(self, key, rows):
        levels = rows["vc"].dropna()
        return int(levels.iloc[-1]) if len(levels) else None

    def advance(self, state, summary):
        return state if summary is None else summary

    def initial_state(self, key):
        return 0

    def process(self, key, state, row):
        vc = row["vc"]
        if vc is None or pd.isna(vc):
            return state, []
        vc = int(vc)
        out = [(int(row["seq"]), key, vc, state)] if abs(vc - state) > self.limit else []
        return vc, out


def _stream_ordered(processor: KeyedProcessor, key: str, group_cols: list[str], names: list[str],
                    entering: str | None):
    """mapInPandas body: rows arrive sorted by ``group_cols`` then order; state is
    reset at each new group, from the ``entering`` column when given."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.to_dict("records"):
                group = tuple(row[c] for c in group_cols)
                if group != current:
                    current = group
                    blob = row.get(entering) if entering else None
                    state = pickle.loads(blob) if blob is not None else processor.initial_state(row[key])
                state, emitted = processor.process(row[key], state, row)
                out.extend(emitted)
            if out:
                yield pd.DataFrame.from_records(out, columns=names)

    return run


def keyed_process(df: DataFrame, processor: KeyedProcessor, key: str = "id", order: str = "seq",
                  partitions: int | None = None, rows_per_bucket: int | None = None) -> DataFrame:
    """Apply ``processor`` to every key's rows in ``order``; returns the emitted rows."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [f.split()[0] for f in processor.output_schema.split(",")]
    if processor.splittable:
        from .scan import _BUCKET, bucketize

        b, plan = bucketize(df, [key], order, rows_per_bucket)
        if plan.hot_keys != 0:
            key_type = dict(df.dtypes)[key]

            def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
                pdf = pdf.sort_values(order, kind="stable")
                k = pdf[key].iloc[0]
                return pd.DataFrame({key: [k], _BUCKET: [pdf[_BUCKET].iloc[0]],
                                     "_summary": [pickle.dumps(processor.summarize(k, pdf))]})

            def fold(pdf: pd.DataFrame) -> pd.DataFrame:
                pdf = pdf.sort_values(_BUCKET)
                k = pdf[key].iloc[0]
                state, entering = processor.initial_state(k), []
                for blob in pdf["_summary"]:
                    entering.append(pickle.dumps(state))
                    state = processor.advance(state, pickle.loads(blob))
                return pd.DataFrame({key: pdf[key].values, _BUCKET: pdf[_BUCKET].values, "_entering": entering})

            summaries = b.groupBy(key, _BUCKET).applyInPandas(
                summarize, f"{key} {key_type}, {_BUCKET} bigint, _summary binary")
            entering = summaries.groupBy(key).applyInPandas(
                fold, f"{key} {key_type}, {_BUCKET} bigint, _entering binary")
            rows = (b.join(entering, [key, _BUCKET], "left")
                    .repartition(n, key, _BUCKET).sortWithinPartitions(key, _BUCKET, order))
            return rows.mapInPandas(_stream_ordered(processor, key, [key, _BUCKET], names, "_entering"),
                                    processor.output_schema)
    ordered = df.repartition(n, F.col(key)).sortWithinPartitions(key, order)
    return ordered.mapInPandas(_stream_ordered(processor, key, [key], names, None), processor.output_schema)
