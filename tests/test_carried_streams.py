"""Streams that carry state between micro-batches: equal to a plain Python run over all rows,
however the rows fall into batches, and after replayed batches and restarts.

Readings are made up: a hot sensor, late and repeated rows, missing times and levels."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pandas as pd
import pytest

from sluice.operators.scan import bucketize
from sluice.operators.silence import SILENCE_ALERTS_SQL, silence_alerts
from sluice.operators.stats import SENSOR_STATS_SQL, sensor_stats
from sluice.streaming.batches import CarriedTable
from sluice.streaming.carried import (
    HOURLY_CORRECTIONS_SQL, LATEST_LEVELS_SQL, HourlyFigures, JumpAlerts, LatestLevels, RunningWords, SensorStats,
    SilenceAlerts, WindowProcess,
)

from .conftest import as_rows, duck_views

SCHEMA = "seq bigint, id string, ts bigint, vc int, proc_time timestamp"
START = dt.datetime(2026, 6, 1)


def made_up(n: int = 400) -> list[tuple]:
    dice, rows, ts = random.Random(8), [], 1000
    for i in range(n):
        ts += dice.choice([0, 1, 2, 15])
        sensor = dice.choice(["hot"] * 4 + ["a", "b", " b", "c", f"rare{i // 40}"])
        at = None if dice.random() < 0.05 else ts - dice.choice([0, 0, 0, 4, 90])
        level = None if dice.random() < 0.1 else dice.choice([-1, 3, 9, 11, 12, 40, 2**31 - 1])
        rows.append((3 * i, sensor, at, level, START + dt.timedelta(seconds=i * 2)))
    return rows


def in_batches(spark, job, rows: list[tuple], cuts: list[int], again: bool = False) -> None:
    """Runs ``job`` on batches that end at ``cuts``; with ``again``, each one twice."""
    for number, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        for _ in range(1 + again):
            job.process(spark.createDataFrame(rows[a:b], SCHEMA), number)


def silences(rows: list[tuple], timeout: int) -> list[tuple]:
    last, alerted, newest, out = {}, {}, None, []
    for seq, sensor, ts, *_ in rows:
        if ts is None:
            continue
        if sensor not in last or ts > last[sensor]:
            last[sensor], alerted[sensor] = ts, False
        newest = ts if newest is None else max(newest, ts)
        for other, at in last.items():
            if newest > at + timeout and not alerted[other]:
                alerted[other] = True
                out.append((other, at, seq))
    return as_rows(out)


def test_silence_alerts_fire_after_the_row_that_passes_the_deadline(spark):
    rows = [(1, "a", 0), (2, "b", 600), (3, "b", 601), (4, "a", 700), (5, "b", 1400)]
    rows = [(*row, None, START) for row in rows]
    alerts, timers = silence_alerts(spark.createDataFrame(rows, SCHEMA), 600)
    assert as_rows(alerts.collect()) == [("a", 0, 3), ("a", 700, 5)]
    assert as_rows(timers.collect()) == [("a", 700, True), ("b", 1400, False)]


@pytest.mark.parametrize("cuts, again", [([], False), ([1, 2, 150, 150, 300], True)])
def test_silence_alerts_do_not_depend_on_batches(spark, tmp_path, cuts, again):
    rows = made_up()
    job = SilenceAlerts(f"{tmp_path}/out", f"{tmp_path}/work", timeout=60)
    in_batches(spark, job, rows, cuts, again)
    want = silences(rows, 60)
    assert as_rows(job.results(spark).collect()) == want and len(want) > 20


@pytest.mark.parametrize("cuts, again", [([], False), ([1, 150, 150, 300], True)])
def test_sensor_stats_do_not_depend_on_batches(spark, tmp_path, cuts, again):
    rows = made_up()
    job = SensorStats(f"{tmp_path}/out", f"{tmp_path}/work")
    in_batches(spark, job, rows, cuts, again)
    seen: dict[str, list] = {}
    want = []
    for seq, sensor, ts, vc, at in rows:
        before = seen.setdefault(sensor, [])
        stored = next((r for r in reversed(before) if (r[3] or 0) > 10), None)
        before.append((seq, sensor, ts, vc, at))
        levels = [r[3] for r in before if r[3] is not None]
        best = max((r for r in before if r[3] is not None), key=lambda r: (r[3], -r[0]), default=(None,) * 5)
        times = [r[2] for r in before if r[2] is not None]
        want.append((
            seq, sensor, before[0][2], best[3], best[0], best[2], sum(times) if times else None,
            sum(levels) if levels else None, sum(levels) / len(levels) if levels else None,
            None if vc is None else levels.count(vc), sorted(levels, reverse=True)[:3],
            stored[3] if stored and at < stored[4] + dt.timedelta(seconds=5) else None,
        ))
    assert as_rows(job.results(spark).collect()) == as_rows(want)


@pytest.mark.parametrize("cuts, again", [([], False), ([1, 150, 150, 300], True)])
def test_jump_alerts_do_not_depend_on_batches(spark, tmp_path, cuts, again):
    rows, last, want = made_up(), {}, []
    job = JumpAlerts(f"{tmp_path}/out", f"{tmp_path}/work")
    in_batches(spark, job, rows, cuts, again)
    for seq, sensor, _, vc, _ in rows:
        if vc is not None:
            if abs(vc - last.get(sensor, 0)) > 10:
                want.append((seq, sensor, vc, last.get(sensor, 0)))
            last[sensor] = vc
    assert as_rows(job.results(spark).collect()) == as_rows(want)


def test_word_counts_go_on_from_batch_to_batch(spark, tmp_path):
    lines = [(i, line) for i, line in enumerate(["a b a", "", "b", "a", "c  a"])]
    job = RunningWords(f"{tmp_path}/out", f"{tmp_path}/work")
    for number, (a, b) in enumerate([(0, 1), (1, 1), (1, 4), (4, 5)]):
        for _ in range(2):
            job.process(spark.createDataFrame(lines[a:b], "line_id bigint, line string"), number)
    want = [(0, 0, "a", 1), (0, 1, "b", 1), (0, 2, "a", 2), (1, 0, "", 1), (2, 0, "b", 2), (3, 0, "a", 3),
            (4, 0, "c", 1), (4, 1, "", 2), (4, 2, "a", 4)]
    assert as_rows(job.results(spark).collect()) == want


@pytest.mark.parametrize("cuts", [[], [1, 100, 100, 230]])
def test_newest_levels_ignore_replays_late_rows_and_wrong_clocks(spark, tmp_path, cuts):
    dice, records, rows = random.Random(3), [], []
    for i in range(400):
        if records and dice.random() < 0.2:
            offset, sent, value = dice.choice(records[-20:])  # read again
        else:
            offset, sent = i, START + dt.timedelta(seconds=i // 4)
            ts = int((sent - dt.datetime(1970, 1, 1)).total_seconds()) + dice.choice([0, 0, 0, -50, 3600, 3601, 10**12])
            value = dice.choice([f"{dice.choice('aab')},{ts},{i}"] * 9 + [f"a;{ts};1", None])
            records.append((offset, sent, value))
        rows.append((i, START + dt.timedelta(seconds=i), 0, offset, sent, None, value))
    schema = ("line_no bigint, arrived timestamp, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
              "msg_key string, value string")
    job = LatestLevels(f"{tmp_path}/latest")
    assert job.levels(spark).collect() == []
    for number, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        for _ in range(2):
            job.process(spark.createDataFrame(rows[a:b], schema), number)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/messages")
    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW sensor_messages AS SELECT * FROM '{tmp_path}/messages/*.parquet'")
    assert as_rows(job.levels(spark).collect()) == as_rows(con.execute(LATEST_LEVELS_SQL).fetchall())


@pytest.mark.parametrize("cuts, again", [([], False), ([1, 150, 150, 300], True)])
def test_late_readings_correct_published_hours(spark, tmp_path, cuts, again):
    rows = [(seq, sensor, ts and ts * 40, vc, at) for seq, sensor, ts, vc, at in made_up()]  # over some 60 hours
    job = HourlyFigures(f"{tmp_path}/work")
    in_batches(spark, job, rows, cuts, again)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/readings")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW readings AS SELECT * FROM '{tmp_path}/readings/*.parquet'")
    want = as_rows(con.execute(HOURLY_CORRECTIONS_SQL).fetchall())
    assert as_rows(job.corrections(spark).collect()) == want and len(want) > 10
    hours = as_rows(con.execute("""
        SELECT id, ts // 3600 * 3600 AS hour, COUNT(*), AVG(vc), MAX(vc) FROM readings
        WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING hour + 3603 <= (SELECT MAX(ts) FROM readings)""").fetchall())
    assert as_rows(job.published(spark).collect()) == hours


def lower_median(key, rows: pd.DataFrame) -> list[tuple]:
    levels = sorted(rows["vc"].dropna())
    assert list(rows["seq"]) == sorted(rows["seq"])
    median = int(levels[(len(levels) - 1) // 2]) if levels else None
    return [(*key, len(rows), median)] * (1 + (key[0] == "c"))  # two rows for sensor c


@pytest.mark.parametrize("cuts, again", [([], False), ([1, 150, 150, 300], True)])
def test_closed_windows_are_handed_over_once_and_whole(spark, tmp_path, cuts, again):
    rows = made_up()
    schema = "id string, window_start bigint, window_end bigint, cnt bigint, vc_median int"
    make = lambda: WindowProcess(f"{tmp_path}/out", f"{tmp_path}/work", lower_median, schema)
    job = make()
    in_batches(spark, job, rows, cuts, again)
    make().flush(spark)  # by another object, as after a restart
    newest, windows = None, {}
    for seq, sensor, ts, vc, _ in rows:
        if ts is None:
            continue
        start = ts // 5 * 5
        if newest is None or newest - 2 < start + 5:
            windows.setdefault((sensor, start, start + 5), []).append((seq, vc))
        newest = ts if newest is None else max(newest, ts)
    want = [row for key, held in windows.items() for row in lower_median(key, pd.DataFrame(held, columns=["seq", "vc"]))]
    assert as_rows(job.results(spark).collect()) == as_rows(want)


def test_operators_match_their_sql(spark, data_root):
    con = duck_views(f"{data_root}/sf0.001")
    readings = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")
    assert bucketize(readings, ["id"], "seq", 100)[1].buckets > 1
    alerts, _ = silence_alerts(readings)
    assert as_rows(alerts.collect()) == as_rows(con.execute(SILENCE_ALERTS_SQL).fetchall())
    assert as_rows(sensor_stats(readings)[0].collect()) == as_rows(con.execute(SENSOR_STATS_SQL).fetchall())


def test_carried_tables_keep_the_newest_rows_and_few_folders(spark, tmp_path):
    table, want = CarriedTable(f"{tmp_path}/t", ("id",), every=4), {}
    for batch in range(11):
        changed = {f"k{batch % 3}": batch, f"n{batch}": batch}
        for _ in range(2):  # replayed
            table.write(spark.createDataFrame(list(changed.items()), "id string, n long"), batch)
        want |= changed
        assert dict(map(tuple, table.before(spark, batch + 1).collect())) == want
    assert table.last_batch(spark) == 10 and len(os.listdir(f"{tmp_path}/t")) <= 8
    assert table.before(spark, 0) is None


def test_the_first_batch_finds_an_empty_table_that_needs_no_python(spark, tmp_path):
    job = RunningWords(f"{tmp_path}/out", f"{tmp_path}/work")
    for table in (job.totals.before(spark, 0), job.results(spark)):
        assert table.collect() == []
        assert "ExistingRDD" not in table._jdf.queryExecution().toString()
    assert job.results(spark).dtypes == [("line_id", "bigint"), ("pos", "int"), ("word", "string"), ("n", "bigint")]


def test_sensor_stats_hold_totals_and_not_readings(spark):
    rows = [(i, "hot", i, i % 7, START + dt.timedelta(seconds=i)) for i in range(5000)]
    held = []

    def hold(table):
        held.append(table)
        return table

    assert sensor_stats(spark.createDataFrame(rows, SCHEMA), hold=hold)[0].count() == len(rows)
    assert max(table.count() for table in held) < 200
