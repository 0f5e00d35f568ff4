"""Lateness, watermarks, allowed lateness and timers on small inputs built here."""

import pytest

from sluice.operators import event_time as E

from .conftest import collect

# one key, 10 s windows, 3 s delay, 2 s grace
LATENESS = [(1, 1), (2, 12), (3, 4), (4, 13), (5, 5), (6, 15), (7, 6)]


@pytest.fixture(scope="module")
def lateness_rows(spark):
    return spark.createDataFrame([(s, "s1", t, 1) for s, t in LATENESS] + [(8, "s1", None, 1)],
                                 "seq bigint, id string, ts bigint, vc int")


@pytest.mark.parametrize("rpb", [None, 1, 3])
def test_lateness_statuses(lateness_rows, rpb):
    tagged = E.tag_lateness(lateness_rows, 10, 3, 2, rows_per_bucket=rpb)
    assert collect(tagged, "seq", "status") == [
        (1, "on_time"), (2, "on_time"), (3, "on_time"), (4, "on_time"), (5, "refire"), (6, "on_time"),
        (7, "late"), (8, "no_time")]


def test_allowed_lateness_firings(lateness_rows):
    outs = E.window_allowed_lateness(lateness_rows, 10, 3, 2, rows_per_bucket=2)
    assert collect(outs["firings"]) == [("s1", 0, 0, None, 2), ("s1", 0, 1, 5, 3), ("s1", 10, 0, None, 3)]
    assert collect(outs["late"], "seq") == [(7,)]


def test_late_records_and_audit(lateness_rows):
    assert collect(E.late_records(lateness_rows, 10, 3, 2), "seq", "ts") == [(7, 6)]


def test_window_count_dropping_late(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 13), (3, "a", 2), (4, "a", 3), (5, "b", 14)],
                               "seq bigint, id string, ts bigint")
    # with no delay, rows 3 and 4 are behind the time 13 that came before them
    assert collect(E.window_count_dropping_late(df, 5, 0)) == [("a", 0, 1), ("a", 10, 1), ("b", 10, 1)]
    # a delay of 10 s keeps them
    assert collect(E.window_count_dropping_late(df, 5, 10)) == [("a", 0, 3), ("a", 10, 1), ("b", 10, 1)]


def test_watermark_trace(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 3), (4, 9)], "seq bigint, ts bigint")
    assert collect(E.watermark_trace(df, 1000, rows_per_bucket=1)) == [
        (1, 5000, 3999), (2, 5000, 3999), (3, 5000, 3999), (4, 9000, 7999)]
    empty_first = spark.createDataFrame([(1, None), (2, 2)], "seq bigint, ts bigint")
    assert collect(E.watermark_trace(empty_first)) == [(1, None, None), (2, 2000, 999)]


def test_event_timer_fixture(spark):
    # deadline 5,000 ms after each reading: s1 at 1 s -> 6,000 ms; s2 at 5 s -> 10,000 ms; s1 at 6 s -> 11,000 ms
    df = spark.createDataFrame([(1, "s1", 1), (2, "s2", 5), (3, "s1", 6), (4, "s3", 11), (5, "s3", 20)],
                               "seq bigint, id string, ts bigint")
    assert collect(E.event_timers(df, 5000, rows_per_bucket=1)) == [
        ("s1", 6000, 4), ("s1", 11000, 5), ("s2", 10000, 4), ("s3", 16000, 5), ("s3", 25000, None)]


def test_event_timer_fires_at_or_after_setting_row(spark):
    # the watermark is already far ahead when s2 sets its timer: it fires on its own row
    df = spark.createDataFrame([(1, "s1", 100), (2, "s2", 1)], "seq bigint, id string, ts bigint")
    assert collect(E.event_timers(df, 5000)) == [("s1", 105000, None), ("s2", 6000, 2)]


def test_assign_event_time_attaches_watermark(spark):
    df = spark.createDataFrame([(1, "s1", 0), (2, "s1", None)], "seq bigint, id string, ts bigint")
    out = E.assign_event_time(df, "ts", 3)
    assert "EventTimeWatermark" in out._jdf.queryExecution().logical().toString()
    rows = collect(out, "seq", "event_time")
    assert rows[0][1].year == 1970 and rows[1][1] is None
