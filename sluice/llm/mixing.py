"""Mixing sources to target weights by systematic sampling.

Each source has a target share of all words.  Its documents expect
``target / source size`` copies each; their running sum, moved by one random offset a
source, crosses whole numbers, and a document is taken once for each number crossed.
Documents are summed in order of their size, so that the words taken stay within about
one document of the target.

The running sum is built in two steps: documents are counted in narrow size classes,
split further by key where classes are large, the small table of counts is summed up, and
each part continues from there on its own.  No task gets a whole source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, fresh_names, text_of, written


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from a table ``source, source_size`` of one row a source.

    Sources in order of code points, the missing one last, get the weights in turn.  The
    targets add up to the size of all sources; none is above ``most`` times its source,
    and what this cuts off goes to the others by weight."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    limit, ratio = F.col("source_size") * most, F.col("source_size") * most / F.col("weight")
    # Words per unit of weight: sources whose ratio is below that level stop at their limit.
    # In order of the ratio, each source sees the level that it and all after it would have.
    by_ratio = Window.orderBy(ratio, F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") <= ratio, F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")
    )


def with_copies(
    docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 7, rows_per_task: int = 1_000_000,
) -> DataFrame:
    """``docs`` with four more columns: ``size, source_size, target, copies`` (0 to ``most``).

    Rows without a source form a source of their own, rows that repeat a key are taken
    row by row, and a document of size 0 is never taken.  Equal input and seed give equal
    copies.  New columns get leading underscores where ``docs`` has their names."""
    n_size, n_total, n_target, n_copies, n_from, n_class, n_part, n_before, n_rank = fresh_names(
        docs, "size", "source_size", "target", "copies", "mixed_source", "size_class", "part", "before", "rank"
    )
    place = [n_from, n_class, n_part]
    # Sizes of one class differ by less than a sixteenth of a doubling.
    classed = docs.withColumns({
        n_size: size.cast("long"),
        n_from: F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
    }).withColumn(n_class, F.when(F.col(n_size) > 0, F.floor(F.log2(n_size) * 16)).otherwise(-1).cast("int"))
    largest = classed.groupBy(n_from, n_class).count().agg(F.max("count")).first()[0] or 0
    parts = -(-largest // rows_per_task)
    order = F.xxhash64(F.lit(seed), key)
    rows = classed.withColumn(n_part, F.pmod(order, F.lit(parts)).cast("int") if parts > 1 else F.lit(0))

    counts = rows.groupBy(*place).agg(F.count("*").alias("rows"), F.sum(n_size).alias("words"))
    own = F.when(F.col(n_from) != "", F.substring(n_from, 2, 2**31 - 1)).alias("source")
    targets = source_targets(counts.groupBy(own).agg(F.sum("words").alias("source_size")), weights, most)
    earlier = Window.partitionBy(n_from).orderBy(n_class, n_part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn(n_before, F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(
        targets.select(
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias(n_from),
            F.col("source_size").alias(n_total), F.col("target").alias(n_target),
        ),
        n_from,
    ).select(*place, n_before, n_total, n_target)

    ranked = rows.withColumn(n_rank, F.row_number().over(Window.partitionBy(*place).orderBy(n_size, order, key)))
    expected = F.least(F.try_divide(n_target, n_total), F.lit(float(most)))
    offset = F.pmod(F.xxhash64(F.lit(seed), n_from), F.lit(1 << 20)) / float(1 << 20)
    upto = F.col(n_before) + F.col(n_rank)
    crossed = F.floor(expected * upto + offset) - F.floor(expected * (upto - 1) + offset)
    copies = F.when(F.col(n_size) > 0, F.least(crossed, F.ceil(expected))).otherwise(0).cast("int")
    return ranked.join(starts, place).select(*docs.columns, n_size, n_total, n_target, copies.alias(n_copies))


def word_count(text: str) -> Column:
    return F.regexp_count(text_of(text), F.lit(WORD))


def mix_sources(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as :func:`with_copies` takes it.

    Its plan needs the sizes in several places, so words are counted once, into a table."""
    (n_words,) = fresh_names(docs, "counted_words")
    added = with_copies(written(docs.withColumn(n_words, word_count(text)), "counted"), F.col(n_words), **options)
    copies = added.columns[-1]
    return added.where(F.col(copies) > 0).withColumn(
        copies, F.explode(F.sequence(F.lit(1), F.col(copies)))
    ).select(*docs.columns)
