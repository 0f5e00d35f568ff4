"""Licence notices found by diagonal voting.

Rolling hashes of word k-grams are joined to their positions in known notices.  Matches
of one notice whose text place and notice place differ by the same amount lie on one
diagonal and vote for it.  Neighbouring diagonals, as edits of a few words leave them,
are merged, and a span counts when enough of the notice's own k-grams, each counted once,
lie in it.  Of whole licence texts a passage is enough.  Short phrases are notices that must match in full, on one diagonal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import let, text_of
from .license_texts import TEXTS

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence: label and words.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Passages of usual licence notices: label and text.
NOTICES = [
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the MIT License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
]


def license_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, CAPITALS, CAPITALS.lower()), BREAK), "")


def grams(words: Column, width: int) -> Column:
    """``place, gram`` for every run of ``width`` words."""

    def gram(i: Column) -> Column:
        return F.struct(i.alias("place"), F.xxhash64(F.lit(width), *[F.get(words, i + j) for j in range(width)]).alias("gram"))

    none = F.array().cast("array<struct<place:int,gram:bigint>>")
    return F.when(F.size(words) >= width, F.transform(F.sequence(F.lit(0), F.size(words) - width), gram)).otherwise(none)


def notice_grams(spark: SparkSession, phrases: list, notices: list, phrase_width: int, notice_width: int) -> DataFrame:
    """``notice, label, is_phrase, at, total, gram``: a row for every k-gram of every notice."""
    known = [(label, text, True) for label, text in phrases] + [(label, text, False) for label, text in notices]
    table = spark.range(1).select(F.posexplode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(exact).alias("is_phrase"))
        for label, text, exact in known
    ])).alias("notice", "of"))
    words = license_words(F.col("of.text"))
    found = F.when(F.col("of.is_phrase"), grams(words, phrase_width)).otherwise(grams(words, notice_width))
    return table.withColumn("grams", found).select(
        "notice", "of.label", "of.is_phrase", F.size("grams").alias("total"), F.explode("grams").alias("gram")
    ).select("notice", "label", "is_phrase", "total", F.col("gram.place").alias("at"), F.col("gram.gram").alias("gram"))


def license_spans(
    docs: DataFrame, keep: str = "doc_id", text: str = "text", phrases: list = PHRASES, notices: list = NOTICES + TEXTS,
    phrase_width: int = 2, notice_width: int = 4, drift: int = 4, share: float = 0.7, passage: int = 20,
) -> DataFrame:
    """Every licence span of every row, and one row without a span (``label`` null) for each row.

    Columns: ``row`` (the input row), the column ``keep``, ``n_words``, ``label, is_phrase,
    first, last`` (words from 0) and ``coverage`` (share of the notice's k-grams found
    between the first and last one that are, or of ``passage`` k-grams if those are fewer).
    ``drift`` is how far apart merged diagonals may be.  Missing and empty texts have no spans."""
    known = notice_grams(docs.sparkSession, phrases, notices, phrase_width, notice_width)
    mark = F.array(F.struct(F.lit(-1).alias("place"), F.lit(None).cast("long").alias("gram")))
    places = let(license_words(text_of(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.concat(mark, grams(words, phrase_width), grams(words, notice_width)).alias("grams"),
    ))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(keep), places.alias("found")).select(
        "row", keep, "found.n_words", F.explode("found.grams").alias("hit")
    )
    hits = rows.select("row", keep, "n_words", "hit.place", "hit.gram").join(F.broadcast(known), "gram", "left").where(
        F.col("notice").isNotNull() | (F.col("place") == -1)
    )
    diagonals = hits.groupBy("row", "notice", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        *[F.first(c).alias(c) for c in (keep, "n_words", "label", "is_phrase", "total")],
        F.collect_set("at").alias("ats"), F.min("place").alias("first"), F.max("place").alias("last"),
    )
    line = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal").over(line) > drift)
    spans = diagonals.withColumn("span", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("span").over(line)
    ).groupBy("row", "notice", "span").agg(
        *[F.first(c).alias(c) for c in (keep, "n_words", "label", "is_phrase", "total")],
        F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    )
    reach = F.greatest(F.least("total", F.lit(passage)), F.array_max("ats") - F.array_min("ats") + 1)
    spans = spans.withColumn("coverage", F.when(F.col("label").isNotNull(), F.size("ats") / reach))
    enough = F.when(F.col("is_phrase"), F.col("coverage") == 1).otherwise(F.col("coverage") >= share)
    width = F.when(F.col("is_phrase"), phrase_width).otherwise(notice_width)
    return spans.where(F.col("label").isNull() | enough).select(
        "row", keep, "n_words", "label", "is_phrase", "first", (F.col("last") + width - 1).alias("last"), "coverage"
    )


def license_labels(docs: DataFrame, keep: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per input row: the column ``keep``, ``n_words``, ``n_base`` (phrases found),
    ``first_word`` and ``last_word`` (where the first and last of them start), ``base_labels``,
    ``labels`` (those of notices too) and ``score`` (the best coverage, 0 without any)."""
    spans = license_spans(docs, keep, text, **options)
    phrase = lambda column: F.when(F.col("is_phrase"), F.col(column))
    joined = lambda column: F.array_join(F.sort_array(F.collect_set(column)), ",")
    return spans.groupBy("row").agg(
        F.first(keep).alias(keep), F.first("n_words").alias("n_words"),
        F.count(phrase("label")).alias("n_base"),
        F.min(phrase("first")).cast("long").alias("first_word"), F.max(phrase("first")).cast("long").alias("last_word"),
        joined(phrase("label")).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("coverage"))), F.lit(0.0)).alias("score"),
    ).drop("row")
