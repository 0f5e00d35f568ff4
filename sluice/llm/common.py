"""Word and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
#: A word: everything between white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str | Column) -> Column:
    """The text, with a missing text read as an empty one."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder: computed once, and read again from
    there when an executor is lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores put before those that the table already has in any case."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def in_blocks(df: DataFrame, key: str, most: int) -> list[DataFrame]:
    """``df`` cut by a hash of ``key`` into tables of at most ``most`` rows; only a single
    value of ``key`` with more rows than that makes a longer one."""
    blocks = -(-df.count() // most)
    while blocks:
        block = F.pmod(F.xxhash64(key), F.lit(blocks))
        sizes = df.groupBy(block.alias("block")).agg(F.count("*").alias("n"), F.countDistinct(key).alias("keys")).collect()
        if all(row.n <= most or row.keys <= 1 for row in sizes):
            return [df.where(block == row.block) for row in sizes]
        blocks *= 2
    return []
