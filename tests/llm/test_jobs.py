"""The ready-made corpus jobs and the pipeline against plain Python, over tables of made-up texts
with missing, empty and repeated rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import jobs

from .test_operators import SCHEMA, made_up

WORD = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module", autouse=True)
def tokenizers():
    assert os.environ.get("TOKENIZER_DIR"), "TOKENIZER_DIR must name the folder of tokenizer files"


@pytest.fixture(scope="module")
def rows():
    """Every document once, with an id."""
    return {row[0]: row for row in made_up() if row[0] is not None}


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(list(rows.values()), SCHEMA)
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), (F.col("doc_id") % 2).cast("int").alias("toxic"))
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_packed_pieces_carry_checksums_of_their_ids(spark, folder, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1] for i, row in rows.items()}
    covered, sequences = Counter(), defaultdict(list)
    for piece in jobs.pack_documents(spark, folder).collect():
        own = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own))
        assert piece.doc_tokens == len(ids[piece.doc_id]) and piece.length == len(own) > 0
        covered.update((piece.doc_id, piece.start + at) for at in range(piece.length))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert covered == Counter((i, at) for i, own in ids.items() for at in range(len(own)))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_mixture_takes_whole_copies_near_the_targets(spark, folder, rows):
    found = jobs.mix_documents(spark, folder).collect()
    sizes = {i: len(WORD.findall(row[1] or "")) for i, row in rows.items()}
    by_source = defaultdict(list)
    for row in found:
        assert row.size == sizes[row.doc_id] and row.taken <= 3 * row.size and (not row.size or row.taken % row.size == 0)
        by_source[rows[row.doc_id][3]].append(row)
    assert len(found) == len(rows)
    for part in by_source.values():
        total = sum(row.size for row in part)
        assert {row.source_size for row in part} == {total} and part[0].target <= 3 * total + 1e-6
        assert abs(sum(row.taken for row in part) - part[0].target) <= 2 * max(row.size for row in part)
    assert sum(part[0].target for part in by_source.values()) == pytest.approx(sum(sizes.values()))


def test_shards_carry_sizes_and_checksums(spark, folder, rows):
    found, slots = jobs.shard_documents(spark, folder).collect(), defaultdict(list)
    for row in found:
        text = (rows[row.doc_id][1] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[row.shard].append(row.slot)
    assert len(found) == len(rows) and set(slots) == set(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_what_is_left_of_repeated_text_has_its_checksum(spark, folder, rows):
    seen = set()
    found = {row.doc_id: row for row in jobs.cut_repeated_text(spark, folder).collect()}
    for i in sorted(rows):
        data = (rows[i][1] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if (part := data[at : at + 100]) in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        left = bytes(byte for byte, cut in zip(data, gone) if not cut)
        spans = len(re.findall(b"\1+", bytes(gone)))
        want = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == want


def test_scores_name_the_documents_held_out(spark, folder, rows):
    for job, parts, held, least in ((jobs.score_documents, 4, 2, 0.7), (jobs.score_toxicity, 5, 0, 0.5)):
        found = job(spark, folder).collect()
        assert sorted(row.doc_id for row in found) == sorted(rows)
        for row in found:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % parts == held)
            assert 0 <= row.score <= 1 and row.predicted == (row.score >= least)


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    """Names of the added columns clash with those that the stages use.  Most near copies lose
    their lines in the second stage; a copy in short lines is left to the third."""
    schema = f"{SCHEMA}, kept string, label string"
    short = [f"{chr(97 + i % 26) * 3}{i} bead dab{i}" for i in range(40)]
    verses = ["\n".join(short), "\n".join(["another line", *short])]
    added = [(*row, None, "x") for row in made_up()]
    added += [(900 + i, text, "en", "web", None, 0, None, "x") for i, text in enumerate(verses)]
    for name, table in (("full", added), ("none", [])):
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/full/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [field.split()[0] for field in schema.split(", ")]
        kept.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    texts = {row[0]: row[1] for row in added}
    assert all(len(WORD.findall(texts[i] or "")) >= 50 for i in kept[0] if i is not None)
    assert kept[1] == kept[0]  # lines go, documents stay
    assert set(kept[1]) - set(kept[2]) == {901} and max(kept[2].values()) == 1
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/full")
    packed = {row.doc_id for row in pieces.select("doc_id").collect()}
    assert packed and packed <= set(kept[2])
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
