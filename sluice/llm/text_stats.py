"""Counts over whole texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import SPACE, let, text_of, words_of

SYMBOLS = r"[#*$%&|<>]"


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the array holds twice or more.

    Windows are compared by 64-bit hashes.  Sorted by hash, equal windows are neighbours;
    sorted by place again, each repeated window adds the words up to the next one."""

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def of_sorted(pairs: Column) -> Column:
        same = lambda pair, j: F.coalesce(pair["h"] == F.get(pairs, j)["h"], F.lit(False))
        return F.filter(pairs, lambda pair, i: same(pair, i - 1) | same(pair, i + 1))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1), p + 3) - p))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def from_hashes(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        repeated = let(F.array_sort(pairs), of_sorted)
        places = F.array_sort(F.transform(repeated, lambda pair: pair["i"]))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(places, covered)).otherwise(0)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    return F.when(F.size(words) >= 4, let(hashes, from_hashes)).otherwise(0)


def text_counts(column: str) -> Column:
    """A struct of long counts; a missing text counts as an empty one.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words`` (in three-word windows that occur twice or more)."""
    text = text_of(column)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        words_of(text),
        lambda words: F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words")),
    )
    return let(
        F.struct(counts.alias("words"), lines.alias("lines")),
        lambda x: F.struct(
            x["words"]["n_words"].cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            x["words"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
        ),
    )
