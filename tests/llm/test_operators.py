"""Corpus operators against plain Python on small tables that the tests build.

The texts are made up: random words, near copies made by changing a few of them, and odd
rows (missing values, empty, repeated and long texts, clashing column names)."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import (
    exact_dedup, license_scan, license_texts, line_dedup, mixing, ngram_join, packing, quality_classifier, quality_rules, repeated_text,
    sharding, tokens,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, size int"


def made_up() -> list[tuple]:
    dice = random.Random(11)
    words = ["".join(dice.choices("abcdeé", k=dice.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(dice.choices(words, k=n)).replace(words[0], words[0] + ".\n")
    passage = prose(40)
    texts = [prose(dice.randint(60, 200)) for _ in range(40)]
    for text in texts[:12]:
        changed = text.split(" ")
        changed[dice.randrange(len(changed))] = "other"
        texts.append(" ".join(changed))
    texts += [texts[0], texts[1] + "  ", passage + prose(60), prose(50) + passage, prose(30) + passage + prose(9)]
    line = "The quick brown fox jumps over the lazy dog again."
    texts += [f"{prose(60)}\n{line}\nend", f"{line.replace('quick', 'quick')}\n{prose(60)}", f"{line}\n{line}"]
    texts += [None, None, "", " \n\t", "one", "one two", "a b c d e", "a b c d e f", "x" * 3000, prose(3000)]
    rows = [(i, text, ("en", None)[i % 7 == 0], ("web", "books", None)[i % 3], "clash", i) for i, text in enumerate(texts)]
    return rows + [rows[3], (None, texts[5], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def texts():
    return {i: text or "" for i, text, *_ in made_up() if i is not None}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_smallest_id(docs, texts):
    groups = defaultdict(list)
    for i, text, *_ in made_up():
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(i)
    for counters in (1, 1000):
        rows = exact_dedup.find_copies(docs, counters=counters).collect()
        assert len(rows) == len(made_up())
        assert sum(r.kept for r in rows) == len(groups)
        for row in rows:
            if row.doc_id is not None:
                group = groups[re.sub(r"[ \t-\r]+", " ", texts[row.doc_id])]
                assert (row.keep_id, row.group_size) == (min(i for i in group if i is not None), len(group))


def test_near_duplicates_match_all_pairs(docs, texts):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    found = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    found[a] = min(found[a], found[b])
    for most in (20_000_000, 300):  # the second cuts groups into blocks
        rows = ngram_join.near_duplicates(docs, most_shingles=most).where("doc_id IS NOT NULL").collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), found[i]) for i in sets}
    kept = [r.doc_id for r in ngram_join.keep_one_of_each(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(found.values())) and kept.count(None) == 1


def test_long_near_duplicates_are_found_by_places_and_by_all_runs(spark):
    dice = random.Random(12)  # made-up texts of 300 words; six replaced words leave a similarity of 0.81, seven 0.79
    word, texts = lambda: "".join(dice.choices("abcdefgh", k=7)), []
    for _ in range(15):
        text = [word() for _ in range(300)]
        replaced = lambda count: {10 + 40 * i: word() for i in range(count)}
        texts += [text] + [[new.get(i, old) for i, old in enumerate(text)] for new in (replaced(6), replaced(7))]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(text[i : i + 5]) for i in range(296)} for text in texts]
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    want = {i: next(j for j in range(i + 1) if linked(i, j)) for i in range(len(texts))}
    assert len(set(want.values())) == 30
    for places in (96, None):
        assert {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs, places=places).collect()} == want


def test_repeated_passages_match_a_scan_of_all_strings(docs, texts):
    seen, want = set(), {}
    for i, text in [(None, texts[5]), *sorted(texts.items())]:  # the row without an id comes first
        data, gone = text.encode(), set()
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone.update(range(at, at + 100))
            seen.add(part)
        want[i] = bytes(byte for at, byte in enumerate(data) if at not in gone)
    rows = repeated_text.cut_repeats(docs).where("doc_id IS NOT NULL").collect()
    del want[None]
    assert {r.doc_id: bytes(r.kept) for r in rows} == want


def test_large_groups_of_suffixes_share_what_small_ones_do():
    dice = random.Random(5)
    left, right = bytes(dice.choices(b"ab", k=68)), bytes(dice.choices(b"ab", k=100))
    group = [(left[: dice.randint(0, 68)] + b"%d" % i, right[: dice.randint(32, 100)] + b"%d" % i) for i in range(40)]
    group = [(a[:68], b[:100]) for a, b in group]
    cover = lambda found: {(i, at) for i, before, after in found for at in range(-before, after)}
    assert cover(repeated_text.shared_many(group)) == cover(repeated_text.shared_few(group))


def distance(a: str | list[str], b: str | list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def are_near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2:
        return True
    a, b = (re.findall(r"[^\W_]+", line) for line in (a, b))
    edits = min(len(a), len(b)) // 20
    return abs(len(a) - len(b)) <= edits and distance(a, b) <= edits


def test_lines_near_earlier_ones_are_found(docs, texts):
    earlier, want = [], {}
    for i in sorted(texts):
        gone = []
        for number, line in enumerate(texts[i].split("\n")):
            if line.strip(" \t\v\f\r"):
                long = len(line.encode()) >= 30
                if any(line == other or long and len(other.encode()) >= 30 and are_near(line, other) for other in earlier):
                    gone.append(number)
                earlier.append(line)
        want[i] = gone
    rows = line_dedup.repeated_lines(docs).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: list(r.removed) for r in rows} == want
    clashing = docs.withColumnsRenamed({"lang": "of", "source": "wanted"})
    left = line_dedup.drop_repeated_lines(clashing)
    assert left.columns == clashing.columns and left.count() == docs.count()


def test_allowed_edits_grow_with_the_line(spark):
    dice = random.Random(5)  # all lines are made up
    long = ["".join(dice.choices("abcdefgh", k=dice.randint(3, 12))) for _ in range(80)]
    replaced = lambda *places: " ".join("replacement" if i in places else word for i, word in enumerate(long))
    chinese = "".join(map(chr, dice.sample(range(0x4E00, 0x9F00), 12)))
    lines = [
        " ".join(long), replaced(40), replaced(3, 30, 50, 77), replaced(*range(1, 80, 8)),
        chinese, chinese[:5] + "一" + chinese[6:], chinese[:3] + "一丁七" + chinese[6:],
    ]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(rows).collect() if r.removed} == {1, 2, 5}


def test_large_groups_of_lines_are_compared_by_blocks(spark, monkeypatch, tmp_path):
    dice = random.Random(6)  # made-up lines from one template, some of them near copies
    start = "the same twelve words stand at the start of all of these lines "
    lines = [start + " ".join("".join(dice.choices("abcdefgh", k=6)) for _ in range(20)) for _ in range(60)]
    lines += [line[:-9] + "x" + line[-8:] for line in lines[::3]]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    compare = line_dedup.near_earlier

    def noted(groups):
        for group in groups:
            (tmp_path / f"{len(group)}-{dice.random()}").touch()
        return compare(groups)

    monkeypatch.setattr(line_dedup, "near_earlier", noted)
    monkeypatch.setattr(line_dedup._compare, "__module__", "__main__")  # sent to the workers as it is here
    found = line_dedup.repeated_lines(rows, most_bytes=4000).collect()
    assert {r.doc_id for r in found if r.removed} == set(range(60, 80))
    sizes = [int(path.name.split("-")[0]) for path in tmp_path.iterdir()]
    assert sizes and max(sizes) < 60


def test_lines_with_too_many_other_words_are_told_apart_by_counts(monkeypatch):
    compared = []
    monkeypatch.setattr(line_dedup, "within_edits", lambda a, b, edits: compared.append(edits) or True)
    words = [f"word{i}" for i in range(24)]
    other, near = [*words[:21], "altogether", "different", "conclusions"], [*words[:23], "somewhere"]
    assert line_dedup.near_earlier([[" ".join(words).encode(), " ".join(other).encode()]]) == [[]] and not compared
    assert line_dedup.near_earlier([[" ".join(words).encode(), " ".join(near).encode()]]) == [[1]] and compared == [1]


def test_packing_gives_back_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, path, window=64).where("doc_id IS NOT NULL AND doc_id != 3").collect()
    tokenizer, found, used = Tokenizer.from_file(path), defaultdict(bytes), Counter()
    for row in sorted(rows, key=lambda r: r.start):
        found[row.doc_id] += row.ids
        used[row.sequence_id] += row.length
    for i in found:
        ids = [int.from_bytes(found[i][at : at + 4], "little") for at in range(0, len(found[i]), 4)]
        assert ids == tokenizer.encode(texts[i], add_special_tokens=False).ids + [1]
    assert len(found) == len(texts) - 1 and max(used.values()) <= 64


def test_a_word_is_encoded_once_for_all_its_signs_and_capitals():
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = ["harbour", "Harbour,", "(HARBOUR)", "harbour's", "été.", "été", "İ.", "H\u0331.", "a×b", "x<|endoftext|>y", "<|EndOfText|>", "42.5km"]
    ids, ends = encoder.encode(pa.array([*words, " ".join(words), None]))
    for i, text in enumerate([*words, " ".join(words), ""]):
        assert ids[ends[i] : ends[i + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert [part for part in encoder.places if "harbour" in part.lower()] == ["harbour"]


def test_best_fit_takes_the_tightest_window():
    windows = packing.OpenWindows(10)
    assert [windows.place(n) for n in (7, 6, 4, 3, 10, 1)] == [(0, 0), (1, 0), (1, 6), (0, 7), (2, 0), (3, 0)]


def test_mixture_meets_its_targets(spark, docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 10)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {None: pytest.approx(30), "a": pytest.approx(300), "b": pytest.approx(780)}
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("n"), F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source")
    )
    taken = lambda part: mixing.with_copies(many, F.col("n"), rows_per_task=part).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")), F.first("target"), F.max("copies")
    ).collect()
    for rows in (taken(1_000_000), taken(20)):  # the second splits the size classes
        assert all(abs(row[1] - row[2]) <= 300 and row[3] <= 3 for row in rows)
    assert mixing.mix_sources(docs).columns == docs.columns


def test_shards_are_even_and_few_rows_move(spark, docs):
    rows = spark.range(4001).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(rows, n, rows_per_arc=100).collect()} for n in (8, 9))
    assert sorted(Counter(before.values()).values()) == [500] * 7 + [501]
    assert sum(before[i] != after[i] for i in before) < 4001 / 3
    placed = sharding.assign_shards(docs, 3).groupBy("shard").agg(F.count("*"), F.max("slot"), F.countDistinct("slot")).collect()
    assert all(count == last + 1 == distinct for _, count, last, distinct in placed)


def test_quality_rules_count_and_reject(spark, docs):
    dice = random.Random(2)
    prose = lambda: " ".join("".join(dice.choices("abcdefgh", k=dice.randint(3, 7))) for _ in range(120))
    rows = [(i, prose(), "en", "web", None, 0) for i in range(400)] + [(1000, " | # ".join(prose().split()), "en", "web", None, 0)]
    verdict = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not verdict.pop(1000) and all(verdict.values())
    counts = quality_rules.judge(spark.createDataFrame([(1, "a b c d a b c #\na b\n\na b", None, None, None, 0)], SCHEMA)).first()
    assert (counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words) == (12, 12, 1, 1, 6)
    assert quality_rules.keep_good(docs).columns == docs.columns


def robust_distances(groups: dict[str, np.ndarray], floors: np.ndarray, weight: float) -> dict[str, np.ndarray]:
    """Distances by the minimum covariance determinant, one group at a time in plain numpy."""
    at = lambda values, share: np.sort(values, axis=0)[math.ceil(share * len(values)) - 1]
    scale = 0.75 / 0.50457  # of chi-square: 5.38527 is the 0.75 quantile for 4 degrees; 0.50457 lies below it for 6

    def estimate(rows, centre, covariance):
        drawn = lambda m, c, n: (
            m if centre is None else (n * m + weight * centre) / (n + weight), (n * c + weight * covariance) / (n + weight)
        )
        middle = at(rows, 0.5)
        m, c = drawn(middle, np.diag((at(np.abs(rows - middle), 0.5) * 1.4826) ** 2), len(rows))
        for _ in range(3):
            found = squares(rows, m, c)
            kept = rows[found <= min(at(found, 0.75), 28.4733)]  # the share of 1e-5 lies beyond
            m, c = drawn(kept.mean(0), np.cov(kept.T, bias=True) * scale, len(kept))
        return m, c

    def squares(rows, m, c):
        return np.einsum("ij,jk,ik->i", rows - m, np.linalg.inv(c + np.diag(floors**2)), rows - m)

    everyone = estimate(np.concatenate(list(groups.values())), None, np.diag((4 * floors) ** 2))
    return {name: np.sqrt(squares(rows, *estimate(rows, *everyone))) for name, rows in groups.items()}


def test_robust_distances_match_plain_numpy(spark):
    dice = random.Random(8)  # made-up texts: groups of 150, 30 and 3, each with its own word lengths

    def text(longest: int) -> str:
        words = ["".join(dice.choices("abcdefgh#", k=dice.randint(2, longest))) for _ in range(dice.randint(50, 90))]
        return " ".join(words + words[: dice.choice((0, 0, 9))]) + "\nthe end" * dice.choice((1, 1, 2))

    rows = [(i, text(7 + 2 * (i % 3)), "en", source, None, 0)
            for i, source in enumerate(["big"] * 150 + ["small"] * 30 + ["few"] * 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = quality_rules._judged(docs, keep=("doc_id", "source")).select("doc.*", "distance", *quality_rules.features(F.col("counts")))
    groups = defaultdict(list)
    for row in found.orderBy("doc_id").collect():
        groups[row.source].append(tuple(row)[2:])
    groups = {source: np.array(rows) for source, rows in groups.items()}
    want = robust_distances({source: rows[:, 1:] for source, rows in groups.items()}, np.array(list(quality_rules.FEATURES.values())), 20)
    for source, rows in groups.items():
        assert rows[:, 0] == pytest.approx(want[source], rel=1e-3)


def test_licences_by_phrase_and_by_notice(spark):
    rows = [
        (1, "Released under the MIT License. CC-BY and cc by"), (2, None), (3, "a permit licence"),
        (4, "Permission is hereby granted, without any charge, to any person obtaining a copy of this software and associated documentation files"),
    ]
    found = {r.doc_id: r for r in license_scan.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].base_labels, found[1].first_word, found[1].last_word) == (3, "cc-by,mit", 3, 8)
    assert (found[2].n_words, found[2].labels, found[2].first_word) == (0, "", None) and found[3].score == 0
    assert (found[4].n_base, found[4].labels) == (0, "mit")


def test_edited_and_cut_licence_texts_are_found(spark):
    dice, rows = random.Random(13), []  # made-up prose around the licences
    prose = lambda: " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(60))
    for label, text in license_texts.TEXTS:
        words = text.split()
        edited = [word for i, word in enumerate(words) if i % 25 != 24]
        half = len(words) // 2
        for part in (words, edited, words[:half], words[half:]):
            rows.append((len(rows), f"{prose()}\n{' '.join(part)}\n{prose()}", label))
        rows.append((len(rows), f"{prose()} {' '.join(sorted(words))}", None))
    found = license_scan.license_labels(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    for row in found:
        want, labels = rows[row.doc_id][2], set(row.labels.split(",")) - {"", "apache"}
        assert labels == set() if want is None else want in labels and all(label.startswith(want) for label in labels)


def test_quality_score_holds_on_unseen_documents(spark):
    dice = random.Random(4)
    prose = lambda: " ".join("".join(dice.choices("abcdefgh", k=dice.randint(3, 7))) for _ in range(80))
    docs = spark.createDataFrame([(i, prose() if i % 3 else "BUY NOW!! " * 30) for i in range(240)] + [(999, None)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, labels, F.col("doc_id") < 120).collect()}
    assert all((scores[i] > 0.7) == (i % 3 > 0) for i in range(120, 240)) and 0 <= scores[999] <= 1


def test_empty_tables(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (
        exact_dedup.find_copies(empty), ngram_join.keep_one_of_each(empty), repeated_text.cut_repeats(empty),
        line_dedup.drop_repeated_lines(empty), packing.pack(empty, path), mixing.mix_sources(empty), sharding.assign_shards(empty, 4),
        quality_rules.keep_good(empty), license_scan.license_labels(empty), quality_classifier.score_quality(empty, labels, F.lit(True)),
    ):
        assert found.count() == 0


def test_keys_of_lines_travel_together_and_still_meet():
    lines = [f"{i} apples and {i * i} pears lie in basket {i % 7}" for i in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(["\n".join(lines).encode(), (lines[5] + "s").encode()], pa.binary())], ["text"])
    rows = [row for found in line_dedup._keys(iter([batch]), 30) for row in found.to_pylist()]
    assert len(rows) <= 1 << line_dedup.KEY_BITS and sum(len(row["keys"]) for row in rows) >= 8 * 12 * 3000
    columns = [pa.array([row[name] for row in rows]) for name in ("range", "keys", "lines")]
    met = [row for found in line_dedup._meet(iter([pa.RecordBatch.from_arrays(columns, ["range", "keys", "lines"])])) for row in found.to_pylist()]
    near = line_dedup.Lines([lines[5].encode(), (lines[5] + "s").encode()], 30).hashes.view("int64").tolist()
    groups = [{row["group"] for row in met if row["line"] == line} for line in near]
    assert groups[0] & groups[1]
