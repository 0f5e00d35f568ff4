"""Windows, sessions and windowed top-N on small inputs built here."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from sluice.operators import windows as W

from .conftest import collect

T0 = dt.datetime(2026, 6, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_window_top_n_fixture(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (6, 3), (7, 3), (8, 3), (11, 2)], "ts bigint, vc int")
    got = collect(W.window_top_n(df, 10, 5, 2), "window_end", "vc", "cnt")
    assert got == [(5, 1, 2), (5, 2, 1), (10, 1, 2), (10, 3, 3), (15, 2, 1), (15, 3, 3), (20, 2, 1)]
    ranks = collect(W.window_top_n(df, 10, 5, 2), "window_end", "rank", "vc")
    assert (10, 1, 3) in ranks and (10, 2, 1) in ranks


def test_fixed_gap_sessions_merge_when_touching(spark):
    df = spark.createDataFrame([(1, "s1", at(0)), (2, "s1", at(5)), (3, "s1", at(11)), (4, "s2", at(1))],
                               "seq bigint, id string, proc_time timestamp")
    for rpb in (None, 1):
        got = collect(W.proc_sessions(df, gap_s=5, rows_per_bucket=rpb))
        assert got == [("s1", at(0), at(10), 2), ("s1", at(11), at(16), 1), ("s2", at(1), at(6), 1)]


def test_dynamic_gap_session_ends_at_largest_reach(spark):
    df = spark.createDataFrame([(1, "s1", at(0), 10), (2, "s1", at(2), 1), (3, "s1", at(8), 1), (4, "s1", at(30), 2)],
                               "seq bigint, id string, proc_time timestamp, gap int")
    got = collect(W.proc_sessions(df, gap=F.col("gap"), rows_per_bucket=1))
    assert got == [("s1", at(0), at(10), 3), ("s1", at(30), at(32), 1)]


def test_session_summary(spark):
    df = spark.createDataFrame([(1, "s1", 100, 5), (2, "s1", 130, None), (3, "s1", 500, 7), (4, "s1", 160, 9),
                                (5, "s1", None, 1)], "seq bigint, id string, ts bigint, vc int")
    assert collect(W.session_summary(df, 60)) == [("s1", 100, 220, 3, 14, 9), ("s1", 500, 560, 1, 7, 7)]


def test_window_collect_keeps_sign_and_order(spark):
    df = spark.createDataFrame([(3, 1, -1), (1, 2, 4), (2, 3, 2), (4, 12, 5), (5, 4, None)],
                               "seq bigint, ts bigint, vc int")
    assert collect(W.window_collect(df, 10)) == [(-1, 0, 1, (-1,)), (0, 0, 2, (4, 2)), (1, 10, 1, (5,))]


def test_proc_windows_and_report(spark):
    df = spark.createDataFrame([("s1", at(0), 1, 2), ("s1", at(4.5), 3, None), ("s1", at(5), 5, 6)],
                               "id string, proc_time timestamp, ts bigint, vc int")
    assert collect(W.window_counts(df, 5)) == [("s1", at(0), at(5), 2), ("s1", at(5), at(10), 1)]
    assert len(collect(W.window_counts(df, 10, 2))) == 7
    assert collect(W.window_reduce(df, 5)) == [("s1", at(0), 4, 2), ("s1", at(5), 5, 6)]
    assert collect(W.window_aggregate(df, 5)) == [("s1", at(0), "2"), ("s1", at(5), "6")]
    report = collect(W.format_window_report(W.window_counts(df, 5)), "line")
    assert report[0] == ("s1 1 [2026-06-01 00:00:05.000, 2026-06-01 00:00:10.000)",)


def test_window_process_gets_key_and_bounds(spark):
    df = spark.createDataFrame([("s1", at(1), 3), ("s1", at(2), 4), ("s2", at(7), 1)],
                               "id string, proc_time timestamp, vc int")

    def fn(key, pdf):
        return pd.DataFrame({"id": [key[0]], "start": [key[1]], "n": [len(pdf)]})

    got = collect(W.window_process(df, fn, "id string, start timestamp, n bigint", 5))
    assert got == [("s1", at(0), 2), ("s2", at(5), 1)]


def test_window_process_vectorized_matches_per_group(spark):
    import random

    rng = random.Random(4)
    rows = [(rng.choice(["s1", "s2", "s3"]), at(rng.randint(0, 300) / 7), rng.randint(0, 9)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "id string, proc_time timestamp, vc int")

    def one(key, pdf):
        return [(key[0], key[1], len(pdf), int(pdf["vc"].sum()))]

    def many(pdf):
        out = pdf.groupby(["id", "window_start"], sort=False)["vc"].agg(n="size", s="sum").reset_index()
        return out[["id", "window_start", "n", "s"]].rename(columns={"window_start": "start"})

    schema = "id string, start timestamp, n bigint, s bigint"
    a = collect(W.window_process(df, one, schema, 5))
    b = collect(W.window_process(df, many, schema, 5, per_group=False))
    assert a == b and sum(r[2] for r in a) == 3000


def test_format_top_n_report(spark):
    top = spark.createDataFrame([(10, 2, 1, 2), (10, 1, 3, 3)], "window_end bigint, rank int, vc int, cnt bigint")
    got = collect(W.format_top_n_report(top))
    assert got == [(10, "window end 10\nNo.1 vc=3 count=3\nNo.2 vc=1 count=2")]


def test_sliding_counts_at_the_edges_of_spans(spark):
    """Each row counts in all windows it lies in, also where these begin in two spans of time."""
    edge = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=10 * W.SPAN_WINDOWS)
    times = [edge + dt.timedelta(seconds=s) for s in (-9, -2, -0.000001, 0, 0, 1.5, 7)]
    rows = [("s1", t) for t in times] + [(None, edge), ("s2", None)]
    df = spark.createDataFrame(rows, "id string, proc_time timestamp")
    plain = df.groupBy("id", F.window("proc_time", "10 seconds", "2 seconds").alias("w")).count()
    assert collect(W.window_counts(df, 10, 2)) == collect(plain.select("id", "w.start", "w.end", "count"))


def test_sliding_counts_are_not_shuffled_once_per_window(spark):
    """The windows of a row are made after the last shuffle."""
    df = spark.createDataFrame([("s1", at(0))], "id string, proc_time timestamp")
    plan = W.window_counts(df, 10, 2)._jdf.queryExecution().executedPlan().toString()
    windows = next(i for i, line in enumerate(plan.splitlines()) if "Generate" in line)
    assert not any("Exchange" in line for line in plan.splitlines()[:windows])
