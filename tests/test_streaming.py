"""Streaming forms equal the batch forms, across stops and restarts.

Input is laid out as parquet or text files that appear in two phases; the query
runs to the end of the first phase (``availableNow``), stops, and restarts on
the same checkpoint after the second phase arrives."""

import datetime as dt
import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from sluice.operators import running as R
from sluice.operators import text as T
from sluice.streaming import sensors as SS
from sluice.streaming import text as ST
from sluice.streaming.batches import read_batches
from sluice.streaming.carried import JumpAlerts, RunningWords

from .conftest import collect

READINGS = "seq bigint, id string, ts bigint, vc int, proc_time timestamp"
T0 = dt.datetime(2026, 6, 1)


def fresh(name):
    return tempfile.mkdtemp(prefix=f"sluice-{name}-")


def stage(df, folder, order, phases=2, per_phase=2, fmt="parquet"):
    """Yield after each phase of files appears in ``folder`` (files follow ``order``)."""
    rows = sorted(r[order] for r in df.select(order).collect())
    cuts = [rows[int(len(rows) * i / (phases * per_phase))] for i in range(phases * per_phase)] + [rows[-1] + 1]
    for p in range(phases):
        for c in range(per_phase):
            lo, hi = cuts[p * per_phase + c], cuts[p * per_phase + c + 1]
            part = df.where((F.col(order) >= lo) & (F.col(order) < hi)).coalesce(1).sortWithinPartitions(order)
            if fmt == "text":
                part.select(F.col("line").alias("value")).write.mode("append").text(folder)
            else:
                part.write.mode("append").parquet(folder)
            time.sleep(0.02)
        yield p


def run(q):
    q.awaitTermination(300)
    assert q.exception() is None, q.exception()


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(9)
    rows, ts = [], 1000
    for seq in range(0, 1200, 2):
        ts += rng.randint(-3, 4)
        late = rng.random() < 0.05
        rows.append((seq, rng.choice(["s1", "s1", "s2", "s3"]), None if rng.random() < 0.02 else ts - (40 if late else 0),
                     None if rng.random() < 0.03 else rng.randint(0, 40), T0 + dt.timedelta(seconds=seq)))
    return spark.createDataFrame(rows, READINGS)


def test_jump_alert_stream_equals_batch(spark, readings):
    src, ckpt = fresh("in"), fresh("ckpt")
    job = JumpAlerts(fresh("out"), fresh("work"))
    for _ in stage(readings, src, "seq"):
        run(job.start(spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src), ckpt))
    assert collect(job.results(spark)) == collect(R.jump_alert(readings))


def test_running_count_resumes(spark, readings):
    src, out, state, ckpt = fresh("in"), fresh("out"), fresh("state"), fresh("ckpt")
    for _ in stage(readings, src, "seq"):
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
        run(SS.running_count_stream(stream, out, state, ckpt))
    got = collect(read_batches(spark, out, SS.COUNT_SCHEMA), "seq", "n")
    assert got == collect(R.running_count(readings))


def test_window_top_n_stream_emits_each_window_once(spark, readings):
    src, out, work, ckpt = fresh("in"), fresh("out"), fresh("work"), fresh("ckpt")
    job = SS.WindowTopN(out, work, size=10, slide=5, n=2, delay=3)
    for _ in stage(readings, src, "seq"):
        run(job.start(spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src), ckpt))
    job.flush(spark)
    got = collect(read_batches(spark, out, SS.TOP_N_SCHEMA), "window_end", "rank", "vc", "cnt")
    # reference: every row counted in a window whose end its earlier maximum minus the delay has not passed
    data = sorted((r.seq, r.ts, r.vc) for r in readings.collect())
    counts, m = {}, None
    for _, ts, vc in data:
        if ts is None:
            continue
        if vc is not None:
            for end in (ts - ts % 5 + 5, ts - ts % 5 + 10):
                if m is None or m - 3 < end:
                    counts[(end, vc)] = counts.get((end, vc), 0) + 1
        m = ts if m is None else max(m, ts)
    want = []
    for end in sorted({e for e, _ in counts}):
        ranked = sorted(((c, v) for (e, v), c in counts.items() if e == end), key=lambda x: (-x[0], x[1]))[:2]
        want += [(end, i + 1, v, c) for i, (c, v) in enumerate(ranked)]
    assert got == sorted(want)
    windows = [w for w, r, _, _ in got if r == 1]
    assert len(windows) == len(set(windows))


def test_restartable_word_count(spark):
    values = [f"w{i % 7} x{i % 3} {'hello' if i % 2 else ''}" for i in range(300)] + ["", "   ", "a  b  "]
    df = spark.createDataFrame([(i, T0, v) for i, v in enumerate(values)], "line_id bigint, arrived timestamp, line string")
    src, out, ckpt = fresh("in"), fresh("out"), fresh("ckpt")
    for _ in stage(df, src, "line_id"):
        stream = spark.readStream.schema("line_id bigint, arrived timestamp, line string") \
            .option("maxFilesPerTrigger", 1).parquet(src)
        run(ST.restartable_word_count(stream, out, ckpt))
    assert collect(ST.word_totals(spark, out)) == collect(T.word_count(df))


def test_running_word_count_stream(spark):
    values = ["hello world", "hello", "b hello  a", "", "hello"] * 20
    df = spark.createDataFrame([(i, T0, v) for i, v in enumerate(values)], "line_id bigint, arrived timestamp, line string")
    src, ckpt = fresh("in"), fresh("ckpt")
    job = RunningWords(fresh("out"), fresh("work"))
    for _ in stage(df, src, "line_id"):
        stream = spark.readStream.schema("line_id bigint, arrived timestamp, line string") \
            .option("maxFilesPerTrigger", 1).parquet(src)
        run(job.start(stream, ckpt))
    assert collect(job.results(spark)) == collect(T.word_count_running(df))


@pytest.mark.parametrize("per_trigger", [1, None])
def test_text_line_stream_delivers_each_line_once(spark, per_trigger):
    values = [f"line {i}" if i % 5 else f"cr {i}\r" for i in range(100)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, line string")
    src, out, ckpt = fresh("in"), fresh("out"), fresh("ckpt")
    for _ in stage(df, src, "line_id", fmt="text"):
        run(ST.deliver_lines(ST.line_stream(spark, src, per_trigger), out, ckpt))
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == sorted(v.rstrip("\r") for v in values)


def test_sensor_ingest_drops_repeats_across_batches(spark):
    msgs = [(1, 0, 0, "s1,1,2"), (2, 0, 1, "s1,2,3"), (3, 1, 0, "bad"), (4, 0, 0, "s1,1,2"), (5, 0, 2, None),
            (6, 1, 1, "s2,7201,4"), (7, 0, 1, "s1,2,3"), (8, 1, 0, "bad")]
    schema = ("line_no bigint, arrived timestamp, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
              "msg_key string, value string")
    df = spark.createDataFrame([(n, T0, p, o, T0, None, v) for n, p, o, v in msgs], schema)
    src, ckpt = fresh("in"), fresh("ckpt")
    job = SS.SensorIngest(fresh("table"), fresh("quarantine"))
    for _ in stage(df, src, "line_no"):
        run(job.start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), ckpt))
    assert collect(job.sensor_table(spark), "kafka_partition", "kafka_offset", "id", "ts", "vc", "hour") == [
        (0, 0, "s1", 1, 2, 0), (0, 1, "s1", 2, 3, 0), (1, 1, "s2", 7201, 4, 7200)]
    assert collect(job.quarantine_table(spark)) == [(0, 2, None), (1, 0, "bad")]


def _forget_last_commit(checkpoint):
    """Make the query look as if it crashed after its last batch wrote its output
    but before the batch was committed (removes a file this test's query made)."""
    import os

    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_word_totals_survive_a_crash_before_commit(spark):
    values = [f"w{i % 11} {'x' if i % 3 else 'y y'}" for i in range(200)]
    df = spark.createDataFrame([(i, T0, v) for i, v in enumerate(values)], "line_id bigint, arrived timestamp, line string")
    src, out, ckpt = fresh("in"), fresh("out"), fresh("ckpt")
    for _ in stage(df, src, "line_id"):
        stream = spark.readStream.schema("line_id bigint, arrived timestamp, line string") \
            .option("maxFilesPerTrigger", 1).parquet(src)
        run(ST.restartable_word_count(stream, out, ckpt))
        _forget_last_commit(ckpt)
    stream = spark.readStream.schema("line_id bigint, arrived timestamp, line string").parquet(src)
    run(ST.restartable_word_count(stream, out, ckpt))
    assert collect(ST.word_totals(spark, out)) == collect(T.word_count(df))


def test_rolling_sink_survives_a_crash_before_commit(spark, readings):
    from sluice.sources.files import RollingFileSink

    src, root, ckpt = fresh("in"), fresh("roll"), fresh("ckpt")
    sink = RollingFileSink(root, prefix="sensor", suffix=".log", max_bytes=512, tasks=3)
    for _ in stage(readings, src, "seq"):
        run(sink.start(spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src), ckpt))
        _forget_last_commit(ckpt)
    run(sink.start(spark.readStream.schema(READINGS).parquet(src), ckpt))
    got = collect(sink.read(spark))
    want = collect(readings.select(F.date_format("proc_time", "yyyy-MM-dd--HH").alias("bucket"),
                                   F.concat_ws(",", "id", F.coalesce(F.col("ts").cast("string"), F.lit("null")),
                                               F.coalesce(F.col("vc").cast("string"), F.lit("null")))))
    assert got == want


def test_keyed_process_stream_resumes_state(spark, readings):
    from sluice.operators.process import JumpDetector
    from sluice.streaming.process import keyed_process_stream

    src, out, ckpt = fresh("in"), fresh("out"), fresh("ckpt")
    for _ in stage(readings, src, "seq"):
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
        run(SS.append_to_table(keyed_process_stream(stream.select("seq", "id", "vc"), JumpDetector(10)), out, ckpt))
    assert collect(spark.read.parquet(out)) == collect(R.jump_alert(readings))


def test_observe_stream_and_insert_stream(spark, readings):
    from sluice.streaming.process import insert_stream, observe_stream

    src, ckpt, loc = fresh("in"), fresh("ckpt"), fresh("table")
    readings.write.parquet(src + "/x")
    table = f"sink_{abs(hash(loc)) % 10**8}"
    spark.sql(f"CREATE TABLE {table} (seq BIGINT, id STRING, ts BIGINT, vc INT) USING parquet LOCATION '{loc}'")
    stream = spark.readStream.schema(READINGS).parquet(src + "/x").select("seq", "id", "ts", "vc")
    q = insert_stream(observe_stream(stream, "num-lines"), table, ckpt)
    run(q)
    counted = sum(p["observedMetrics"]["num-lines"]["num-lines"] for p in q.recentProgress
                  if p.get("observedMetrics"))
    assert counted == readings.count()
    assert collect(spark.table(table)) == collect(readings.select("seq", "id", "ts", "vc"))


def test_number_sequence_stream_equals_table(spark):
    from sluice.sources.generators import number_sequence, number_sequence_stream

    out, ckpt = fresh("out"), fresh("ckpt")
    for _ in range(2):  # it ends by itself, and the restart adds nothing
        assert SS.append_to_table(number_sequence_stream(spark, 25), out, ckpt).awaitTermination(60)
    assert collect(spark.read.parquet(out)) == collect(number_sequence(spark, 25))


def test_event_timer_stream_fires_each_timer_once(spark, readings):
    from sluice.operators.event_time import event_timers
    from sluice.streaming.process import event_timer_stream

    src, out, ckpt = fresh("in"), fresh("out"), fresh("ckpt")
    for _ in stage(readings, src, "seq"):
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
        run(SS.append_to_table(event_timer_stream(stream, 5000), out, ckpt))
    got = collect(spark.read.parquet(out), "id", "deadline_ms")
    assert len(got) == len(set(got)) > 0
    fired_in_batch = {(r[0], r[1]) for r in collect(event_timers(readings, 5000)) if r[2] is not None}
    # a stream advances its watermark once per micro-batch, so it fires a subset
    # of what the per-row rule fires, and every timer it fires is due by the end
    assert set(got) <= fired_in_batch
    wm = spark.read.parquet(out).agg(F.max("watermark_ms")).first()[0]
    assert all(d < wm for _, d in got)


def _ordered_readings(spark):
    rng = random.Random(17)
    rows, t = [], 0
    for seq in range(300):
        t += rng.choice([0, 1, 1, 2, 7])
        rows.append((seq, rng.choice(["s1", "s2"]), 1000 + t, rng.randint(0, 9), T0 + dt.timedelta(seconds=t)))
    return spark.createDataFrame(rows, READINGS)


def test_native_stream_windows_equal_batch_when_in_order(spark):
    from sluice.operators import event_time as E
    from sluice.operators import windows as W
    from sluice.streaming.windows import event_window_counts_stream, proc_window_counts_stream, session_counts_stream

    df = _ordered_readings(spark)
    src = fresh("in")
    for _ in stage(df, src, "seq"):
        pass

    def drain(build, name):
        out, ckpt = fresh(name), fresh(name + "ckpt")
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
        run(SS.append_to_table(build(stream), out, ckpt))
        return collect(spark.read.parquet(out))

    # In-order input: nothing is late, and windows still open at the end stay
    # open on a stream, so compare the windows the stream closed.
    got = drain(lambda s: event_window_counts_stream(s, 5, 0), "ev")
    want = collect(E.window_count_dropping_late(df, 5, 0))
    assert got and set(got) <= set(want) and len(want) - len(got) <= 2

    got = drain(lambda s: proc_window_counts_stream(s, 5), "pw")
    want = collect(W.window_counts(df, 5))
    assert got and set(got) <= set(want) and len(want) - len(got) <= 2

    got = drain(lambda s: session_counts_stream(s, 5), "ss")
    want = collect(W.proc_sessions(df, gap_s=5))
    assert got and set(got) <= set(want) and len(want) - len(got) <= 2


def test_dynamic_gap_sessions_on_a_stream(spark):
    from sluice.streaming.windows import session_counts_stream

    rows = [(1, "s1", 0, 10), (2, "s1", 2, 1), (3, "s1", 8, 1), (4, "s1", 30, 2), (5, "s1", 100, 1)]
    df = spark.createDataFrame([(s, k, T0 + dt.timedelta(seconds=t), g) for s, k, t, g in rows],
                               "seq bigint, id string, proc_time timestamp, gap int")
    src, out, ckpt = fresh("in"), fresh("out"), fresh("ckpt")
    for _ in stage(df, src, "seq", per_phase=1):
        stream = spark.readStream.schema("seq bigint, id string, proc_time timestamp, gap int") \
            .option("maxFilesPerTrigger", 1).parquet(src)
        run(SS.append_to_table(session_counts_stream(stream, gap=F.col("gap")), out, ckpt))
    got = collect(spark.read.parquet(out))
    assert got == [("s1", T0, T0 + dt.timedelta(seconds=10), 3),
                   ("s1", T0 + dt.timedelta(seconds=30), T0 + dt.timedelta(seconds=32), 1)]


def test_allowed_lateness_stream_equals_batch(spark, readings):
    from sluice.operators import event_time as E

    src, out, work, ckpt = fresh("in"), fresh("out"), fresh("work"), fresh("ckpt")
    job = SS.AllowedLateness(out, work, size=10, delay=3, grace=2)
    for _ in stage(readings, src, "seq", per_phase=3):
        run(job.start(spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src), ckpt))
    job.flush(spark)
    got = job.outputs(spark)
    want = E.window_allowed_lateness(readings.select("seq", "id", "ts", "vc"), 10, 3, 2)
    assert collect(got["firings"]) == collect(want["firings"])
    assert collect(got["late"]) == collect(want["late"].select("seq", "id", "ts", "vc"))
    assert collect(want["firings"].where("fire_seq is not null")), "the input should refire"


def test_window_top_n_stream_when_all_windows_close_within_a_batch(spark):
    # batch 1 closes every window it opened; batch 2 must not see them again
    # the reading at 100 has no level: it moves time without opening a window
    rows = [(1, "s1", 10, 1, T0), (2, "s1", 11, 1, T0), (3, "s1", 100, None, T0), (4, "s1", 101, 2, T0),
            (5, "s1", 200, 3, T0), (6, "s1", 300, 4, T0)]
    df = spark.createDataFrame(rows, READINGS)
    src, out, work, ckpt = fresh("in"), fresh("out"), fresh("work"), fresh("ckpt")
    job = SS.WindowTopN(out, work, size=10, slide=5, n=2, delay=3)
    for _ in stage(df, src, "seq", per_phase=2):
        run(job.start(spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src), ckpt))
    job.flush(spark)
    got = collect(read_batches(spark, out, SS.TOP_N_SCHEMA), "window_end", "rank", "vc", "cnt")
    assert got == [(15, 1, 1, 2), (20, 1, 1, 2), (105, 1, 2, 1), (110, 1, 2, 1), (205, 1, 3, 1), (210, 1, 3, 1),
                   (305, 1, 4, 1), (310, 1, 4, 1)]


def test_sensor_ingest_keeps_a_partitions_first_record_read_once(spark):
    schema = ("line_no bigint, arrived timestamp, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
              "msg_key string, value string")
    msgs = [(1, 5, 0, "s5,1,2"), (2, 5, 1, "s5,2,3"), (3, 6, 0, "s6,3,4"), (4, 5, 1, "s5,2,3")]
    df = spark.createDataFrame([(n, T0, p, o, T0, None, v) for n, p, o, v in msgs], schema)
    src, ckpt = fresh("in"), fresh("ckpt")
    job = SS.SensorIngest(fresh("table"), fresh("quarantine"))
    for _ in stage(df, src, "line_no", per_phase=1):
        run(job.start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), ckpt))
    assert collect(job.sensor_table(spark), "kafka_partition", "kafka_offset", "id") == [
        (5, 0, "s5"), (5, 1, "s5"), (6, 0, "s6")]


def test_sensor_ingest_keeps_records_first_read_far_below_the_largest_offset(spark):
    schema = ("line_no bigint, arrived timestamp, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
              "msg_key string, value string")
    msgs = [(1, 0, 500_000, "s1,1,2"), (2, 0, 10, "s1,2,3"), (3, 0, 500_001, "s1,3,4"), (4, 0, 10, "s1,2,3")]
    df = spark.createDataFrame([(n, T0, p, o, T0, None, v) for n, p, o, v in msgs], schema)
    src, ckpt = fresh("in"), fresh("ckpt")
    job = SS.SensorIngest(fresh("table"), fresh("quarantine"))
    for _ in stage(df, src, "line_no"):
        run(job.start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), ckpt))
    assert collect(job.sensor_table(spark), "kafka_offset") == [(10,), (500_000,), (500_001,)]


def test_count_windows_go_on_across_batches_and_restarts(spark):
    rows = spark.createDataFrame([(i, "a", i, 1, T0) for i in range(1, 12)] + [(20, "b", 1, 1, T0)], READINGS)
    src, out, ckpt = fresh("in"), fresh("out"), fresh("ckpt")
    for _ in stage(rows, src, "seq"):
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
        run(SS.append_to_table(SS.count_window_stream(stream, 5, 2), out, ckpt))
    assert collect(spark.read.parquet(out), "kind", "first_seq", "fire_seq", "size") == [
        ("sliding", 1, 2, 2), ("sliding", 1, 4, 4), ("sliding", 2, 6, 5), ("sliding", 4, 8, 5), ("sliding", 6, 10, 5),
        ("tumbling", 1, 5, 5), ("tumbling", 6, 10, 5)]


def test_repaired_readings_are_added_once(spark):
    values = ["a,1,2", "a;5;7", "b, 6 ,8\r", "b,x,9", "c,7", None, "c,8,1.5"]  # made up: damaged lines
    rows = [(0, i, v) for i, v in enumerate(values)]
    job = SS.SensorIngest(fresh("table"), fresh("quarantine"))
    job.process(spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string"), 0)
    for _ in range(2):
        job.repair(spark)
    assert collect(job.sensor_table(spark), "kafka_offset", "id", "ts", "vc") == [(0, "a", 1, 2), (1, "a", 5, 7), (2, "b", 6, 8)]
    job.process(spark.createDataFrame([(0, 9, "d;4;4")], "kafka_partition int, kafka_offset bigint, value string"), 1)
    job.repair(spark)
    assert collect(job.sensor_table(spark), "kafka_offset") == [(0,), (1,), (2,), (9,)]
    assert collect(job.reread(spark).where("status <> 'repaired'"), "kafka_offset", "status", "id") == [
        (3, "time", None), (4, "fields", None), (6, "level", None)]


def test_hours_of_wrong_clocks_share_a_folder(spark):
    """Made up: 300 readings whose clocks are wrong, each in an hour of its own, and one busy hour."""
    values = [f"a,{i},1" for i in range(1200)] + [f"b,{-i * 3600 - 1},2" for i in range(300)]
    job = SS.SensorIngest(fresh("table"), fresh("quarantine"))
    job.process(spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset bigint, value string"), 0)
    table = job.sensor_table(spark)
    assert collect(table, "kafka_offset", "hour") == [(i, 0 if i < 1200 else -(i - 1199) * 3600) for i in range(1500)]
    assert collect(table.where("hour = -7200"), "id", "ts") == [("b", -3601)]
    assert sorted(name for name in os.listdir(job.table) if name.startswith("hour=")) == ["hour=0", "hour=__HIVE_DEFAULT_PARTITION__"]


def test_repaired_readings_of_wrong_clocks_share_a_folder(spark):
    """Made up: 300 damaged lines, each in an hour of its own."""
    rows = [(0, i, f"a;{i * 3600};2") for i in range(300)]
    job = SS.SensorIngest(fresh("table"), fresh("quarantine"))
    job.process(spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string"), 0)
    job.repair(spark)
    assert collect(job.sensor_table(spark), "kafka_offset", "hour") == [(i, i * 3600) for i in range(300)]
    assert [name for name in os.listdir(job.table) if name.startswith("hour=")] == ["hour=__HIVE_DEFAULT_PARTITION__"]
