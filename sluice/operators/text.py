"""Word counts on text lines: tokenizing, totals, running counts and windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import java_split
from .scan import count_of, running
from .windows import proc_window


def tokenize(df: DataFrame, line: str = "line", order: str = "line_id", *keep: str) -> DataFrame:
    """One row per token: ``line_id, pos, token`` (0-based position in the line)."""
    return (df.select(order, *keep, F.posexplode(java_split(F.col(line))).alias("pos", "token"))
            .select(order, F.col("pos").cast("int").alias("pos"), "token", *keep))


def word_count(df: DataFrame, line: str = "line", order: str = "line_id") -> DataFrame:
    """Total occurrences of each exact token: ``word, cnt``.

    Tokens are counted with a partial aggregate per task before the shuffle, so a
    very common word costs one row per task."""
    words = df.select(F.explode(java_split(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_running(df: DataFrame, line: str = "line", order: str = "line_id",
                       rows_per_bucket: int | None = None) -> DataFrame:
    """For each occurrence, how many occurrences of the same word come at or before
    it in ``(line_id, pos)`` order: ``line_id, pos, word, n``.

    The order within a word is the pair (line, position), folded into one number
    for bucketing; common words are split across tasks by the running scan."""
    tokens = tokenize(df, line, order)
    with_pos = tokens.withColumnRenamed("token", "word")
    out = running(with_pos, {"n": count_of(F.lit(1))}, keys=["word"], order=[order, "pos"],
                  range_col=order, rows_per_bucket=rows_per_bucket)
    return out.select(order, "pos", "word", "n")


def word_count_windowed(df: DataFrame, size_s: float = 5, line: str = "line",
                        time: str = "arrived") -> DataFrame:
    """Word counts per tumbling processing-time window: ``window_start, word, cnt``."""
    words = df.select(proc_window(time, size_s).alias("w"), F.explode(java_split(F.col(line))).alias("word"))
    return (words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), "word", "cnt"))
