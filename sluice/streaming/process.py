"""Streaming forms of per-key user logic, row-count metrics and table sinks."""

from __future__ import annotations

import pickle

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.process import KeyedProcessor


def keyed_process_stream(stream: DataFrame, processor: KeyedProcessor, key: str = "id",
                         order: str = "seq") -> DataFrame:
    """Apply ``processor`` to every key's rows of a stream in ``order``.  The key's
    state is pickled into Spark's state store between micro-batches, so the
    logic resumes where it stopped after a restart.  Emits the processor's rows."""
    names = [f.split()[0] for f in processor.output_schema.split(",")]

    def step(k, chunks, state):
        current = pickle.loads(state.get[0]) if state.exists else processor.initial_state(k[0])
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        out: list[tuple] = []
        for row in pdf.to_dict("records"):
            current, emitted = processor.process(k[0], current, row)
            out.extend(emitted)
        state.update((pickle.dumps(current),))
        yield pd.DataFrame.from_records(out, columns=names)

    return stream.groupBy(key).applyInPandasWithState(
        step, processor.output_schema, "blob binary", "append", GroupStateTimeout.NoTimeout)


def observe_stream(stream: DataFrame, name: str = "num-lines") -> DataFrame:
    """Count the rows passing through a streaming step into the named metric; read
    it from ``query.lastProgress["observedMetrics"][name]`` (per micro-batch)."""
    return stream.observe(name, F.count(F.lit(1)).alias(name))


def insert_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream into an existing catalog table (the streaming form of
    ``INSERT INTO table SELECT ...``)."""
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.toTable(table)


TIMER_SCHEMA = "id string, deadline_ms bigint, watermark_ms bigint"


def event_timer_stream(readings: DataFrame, offset_ms: int = 5000, delay_s: int = 0, key: str = "id",
                       ts: str = "ts") -> DataFrame:
    """Event-time timers on a readings stream: each reading sets a timer for its key
    at ``ts * 1000 + offset_ms``; a timer fires once the watermark (largest event
    time minus ``delay_s``) passes it.  Emits ``id, deadline_ms, watermark_ms``
    once per distinct timer, in the micro-batch after the watermark passed it.

    Pending deadlines of a key live in the state store; the key's timeout is its
    earliest pending deadline."""

    def step(k, chunks, state):
        pending = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            for pdf in chunks:
                pending |= {int(t) * 1000 + offset_ms for t in pdf[ts].dropna()}
        # timers the watermark has already passed fire now (late readings can set such timers)
        wm = state.getCurrentWatermarkMs()
        fired = sorted(d for d in pending if d < wm)
        pending -= set(fired)
        if pending:
            state.update((sorted(pending),))
            state.setTimeoutTimestamp(min(pending))
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"id": [k[0]] * len(fired), "deadline_ms": fired,
                            "watermark_ms": [wm] * len(fired)}).astype({"deadline_ms": "int64",
                                                                        "watermark_ms": "int64"})

    rows = (readings.where(F.col(ts).isNotNull())
            .withColumn("_event_time", F.timestamp_seconds(F.col(ts)))
            .withWatermark("_event_time", f"{int(delay_s)} seconds"))
    return rows.groupBy(key).applyInPandasWithState(
        step, TIMER_SCHEMA, "pending array<long>", "append", GroupStateTimeout.EventTimeTimeout)
