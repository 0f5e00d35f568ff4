"""Ranked search, hard negatives and toxicity scores on small tables that the tests build.

All texts, vectors and labels are made up; the insults stand for toxic posts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import hard_negatives, jobs, lexical_search, toxicity

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = ["the", "ox", "Été", "x1", "ünder", "cat", "DOG", "ß", "漢字", "a", "b2b", "sun", "moon", "tide", "flow", "İz"]


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: dict[int, str | None], items: dict[int, str | None], best: int) -> dict[int, list[tuple[int, int]]]:
    bags = {i: Counter(terms(text)) for i, text in docs.items() if terms(text)}
    total = sum(bag.total() for bag in bags.values())
    held = Counter(term for bag in bags.values() for term in bag)
    out = {}
    for item, text in items.items():
        scores = []
        for i, bag in bags.items():
            m = 10 + 90 * bag.total() * len(bags) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in set(terms(text)) if t in bag
            )
            if score:
                scores.append((-score, i))
        out[item] = [(i, -score) for score, i in sorted(scores)[:best]]
    return out


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(3)
    prose = lambda n: "".join(dice.choice(WORDS) + dice.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    docs = {i: prose(dice.randint(1, 40)) for i in range(80)}
    docs |= {i: docs[5].replace(", ", " ") for i in range(80, 110)}  # many copies of one bag of words
    return docs | {110: None, 111: "", 112: " .,! ", 113: prose(5000), 114: "cat"}


def test_ranked_search_matches_scoring_every_document(spark, texts):
    items = {0: "the cat, the OX", 1: docs if (docs := texts[5]) else "", 2: None, 3: "unknown words", 4: "漢字 été Sun"}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, n int, term string").repartition(5)
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for best, most_terms in ((10, 500_000), (3, 4)):  # the second takes the items in blocks
        found: dict[int, list] = {item: [] for item in items}
        for row in lexical_search.search(docs, asked, best=best, most_terms=most_terms).orderBy("item_id", "rank").collect():
            found[row.item_id].append((row.doc_id, row.score))
            assert row.rank == len(found[row.item_id])
        assert found == ranked(texts, items, best)


def test_search_without_documents_or_items_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "a cat"), (None, "a cat")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert [r.doc_id for r in lexical_search.search(docs, items).orderBy("rank").collect()] == [1, None]


def mined(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> set[tuple]:
    out = set()
    for a in anchors:
        label, x = rows[a]
        scored = sorted((-int(np.dot(x, y)), i) for i, (_, y) in rows.items() if i != a)
        for p, positive in [(s, i) for s, i in scored if rows[i][0] == label][:5]:
            fits = [(s, i) for s, i in scored if rows[i][0] != label and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:5], 1)}
    return out


def test_hard_negatives_match_all_pairs(spark):
    dice = np.random.default_rng(2)
    centres = dice.integers(-90, 90, (4, 7))
    rows = {i: (int(dice.integers(3)), (centres[i % 4] + dice.integers(-30, 30, 7)).tolist()) for i in range(300)}
    rows |= {i: (i % 3, rows[7][1]) for i in range(300, 360)}  # one vector many times
    rows |= {360: (9, [1] * 7), 361: (0, [0] * 7), 362: (1, [-5, 0, 0, 0, 0, 0, 0])}
    odd = [(400, None, [1] * 7), (401, 1, None), (402, 1, [None] + [9] * 6), (None, 1, [9] * 7)]
    table = spark.createDataFrame(
        [(i, label, x) for i, (label, x) in rows.items()] + odd, "vec_id long, label int, vector array<long>"
    ).withColumn("score", F.lit("clash"))
    want = mined(rows, [i for i in rows if i % 20 == 0])
    for sizes in ({}, {"most_anchors": 5, "most_rows": 50, "most_sampled": 20, "codewords": 5}):
        found = hard_negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 20 == 0, **sizes).collect()
        assert len(found) == len(want) and set(map(tuple, found)) == want
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_vectors_become_whole_numbers(spark):
    nan, far = float("nan"), float("inf")
    table = spark.createDataFrame([([0.5, -0.001],), ([nan, 1.0],), ([far],), ([None],), (None,)], "v array<float>")
    complete = table.where(hard_negatives.is_complete("v"))
    assert [r[0] for r in complete.select(hard_negatives.whole_numbers("v", 256)).collect()] == [[128, -1]]


def posts() -> list[tuple]:
    dice = random.Random(4)
    words = ["".join(dice.choices("abcdefgh", k=dice.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(900):
        text, toxic = dice.choices(words, k=dice.randint(20, 150)), i % 8 == 0
        if toxic:  # half insult in plain English, half by inflected forms of an unknown word
            insults = ["idiot", "scum", "trash", "moron"] if i % 16 else ["zorkel", "zorken", "zorkung", "zorkt"]
            for _ in range(3):
                text.insert(dice.randrange(len(text)), dice.choice(insults))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_toxic_posts_are_told_apart_by_labels_that_were_not_learned(spark):
    rows = posts()
    odd = [(None, rows[0][1]), (2000, None), (2001, ""), rows[3][:2], (2002, rows[0][1] + " " + rows[1][1] * 100)]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").withColumn("votes", F.lit("clash"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5, None)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 3 > 0).collect()
    assert len(scores) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scores)
    by_id = {r.doc_id: r.score for r in scores}
    held_out = [(by_id[i] >= 0.5, toxic == 1) for i, _, toxic in rows if i % 3 == 0]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    assert by_id[2000] == by_id[2001] < 0.5 < by_id[2002]


def test_insults_count_without_any_label(spark):
    rows = posts()
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    by_id = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, none, F.lit(True)).collect()}
    insulting = [by_id[i] for i, _, toxic in rows if toxic and i % 16]
    clean = [by_id[i] for i, _, toxic in rows if not toxic]
    assert min(insulting) > max(clean)
    assert toxicity.score_toxicity(docs.limit(0), none, F.lit(True)).count() == 0


def test_posterior_agrees_with_the_votes_that_made_it():
    dice = np.random.default_rng(5)
    label = dice.random(20_000) < 0.2
    chance = np.where(label[:, None], [0.9, 0.8, 0.7, 0.6], [0.1, 0.05, 0.1, 0.3])
    votes = dice.random((20_000, 4)) < chance
    votes[:, 3] = np.where(dice.random(20_000) < 0.7, votes[:, 2], votes[:, 3])  # the last voter copies the third
    patterns, at = np.unique((votes << np.arange(4)).sum(1), return_inverse=True)
    counts = lambda rows: np.bincount(at[rows], minlength=len(patterns))
    known = np.arange(20_000) < 400
    likely = toxicity.posterior(patterns, counts(~known), counts(known & ~label), counts(known & label), 4)
    everywhere = counts(known | ~known)
    assert np.average(np.abs(likely - counts(label) / everywhere), weights=everywhere) < 0.05


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_ready_made_jobs_match_their_sql(spark, data_root, folder):
    import duckdb

    con = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{folder}/{table}.parquet')")
    for job, sql in (
        (jobs.search_benchmark, lexical_search.RANKED_SEARCH_SQL), (jobs.mine_hard_negatives, hard_negatives.HARD_NEGATIVES_SQL),
    ):
        assert sorted(map(tuple, job(spark, f"{data_root}/{folder}").collect())) == sorted(con.execute(sql).fetchall())
