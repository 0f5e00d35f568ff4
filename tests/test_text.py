"""Word counts on lines built here."""

import datetime as dt

from sluice.operators import text as T

from .conftest import collect

LINES = ["hello world", "hello stream", "hello spark", "hello again"]


def lines(spark, values):
    t0 = dt.datetime(2026, 6, 1)
    return spark.createDataFrame([(i, t0 + dt.timedelta(seconds=2 * i), v) for i, v in enumerate(values)],
                                 "line_id bigint, arrived timestamp, line string")


def test_word_count_fixture(spark):
    got = dict(collect(T.word_count(lines(spark, LINES))))
    assert got == {"hello": 4, "world": 1, "stream": 1, "spark": 1, "again": 1}


def test_running_word_count_fixture(spark):
    got = collect(T.word_count_running(lines(spark, LINES), rows_per_bucket=1), "word", "n")
    assert [n for w, n in got if w == "hello"] == [1, 2, 3, 4] and len(got) == 8


def test_tokens_keep_empty_and_case(spark):
    df = lines(spark, ["a  b  ", "", "  ", " a", "Word word WORD"])
    got = collect(T.tokenize(df))
    assert got == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (1, 0, ""), (3, 0, ""), (3, 1, "a"),
                   (4, 0, "Word"), (4, 1, "word"), (4, 2, "WORD")]
    counts = dict(collect(T.word_count(df)))
    assert counts[""] == 3 and counts["a"] == 2


def test_windowed_word_count(spark):
    got = collect(T.word_count_windowed(lines(spark, LINES), 5), "word", "cnt")
    assert ("hello", 3) in got and ("hello", 1) in got
