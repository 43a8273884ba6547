"""The text jobs and the corpus pipeline on a small folder of made-up tables."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from marketsignals.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
GOOD, BAD = range(0, 90), range(100, 150)
CAPITALS, PASSAGE, BENCHMARK, EMPTY = 200, 201, 202, 203


def prose(chance: random.Random, lines: int) -> str:
    """Invented sentences, one a line."""
    word = lambda: "".join(chance.choices("abcdefghilmnoprstu", k=chance.randint(2, 9)))
    return "\n".join(" ".join(word() for _ in range(chance.randint(8, 14))).capitalize() + "." for _ in range(lines))


@pytest.fixture(scope="module")
def tables(spark):
    """Good and bad texts, and behind them one case for each stage of the pipeline."""
    chance = random.Random(1)
    texts = {i: prose(chance, chance.randint(6, 14)) for i in GOOD}
    texts |= {i: " ".join(chance.choice(["$$", "#!", "buy", "BUY"]) for _ in range(chance.randint(20, 90))) for i in BAD}
    item = prose(chance, 3)
    texts[CAPITALS] = texts[5].upper()
    texts[PASSAGE] = "\n".join([prose(chance, 5), *texts[7].split("\n")[:6], prose(chance, 4)])
    texts[BENCHMARK] = "\n".join([prose(chance, 4), item, prose(chance, 4)])
    texts[EMPTY] = None
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, text, "aa" if i % 2 else "bb", "made up", None if text is None else len(text)) for i, text in texts.items()]
    pages = [(3, "http://h/3", texts[3]), (1, "http://h/1", texts[3]), (2, None, "é"), (4, "http://h/4", None), (5, "u", "é")]
    for name, data, schema in (
        ("documents", rows, DOCUMENTS),
        ("labels", [(i, int(i in GOOD), 0) for i in [*GOOD, *BAD]], "doc_id long, quality int, toxic int"),
        ("benchmark", [(10, item), (9, item), (11, prose(chance, 2))], "item_id long, text string"),
        ("pages", pages, "page_id long, url string, html string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, texts


def by_id(df, name: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[name] for row in rows}) == len(rows)
    return {row[name]: row for row in rows}


def test_models_learn_from_the_rows_that_are_not_held_out(spark, tables):
    folder, texts = tables
    languages = by_id(jobs.document_languages(spark, folder))
    scores = by_id(jobs.document_quality(spark, folder))
    assert languages.keys() == scores.keys() == texts.keys()
    for i in texts:
        assert languages[i]["held_out"] == (crc32(str(i).encode()) % 4 == 2)
        assert scores[i]["held_out"] == (crc32(str(i).encode()) % 5 == 0)
        assert scores[i]["predicted"] == int(scores[i]["score"] >= 0.3)
    assert all(scores[i]["predicted"] == int(i in GOOD) for i in [*GOOD, *BAD])
    assert languages[EMPTY]["lang_pred"] == "und"


def test_labels_of_held_out_rows_change_no_score(spark, tables):
    folder, texts = tables
    other = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    turned = [(i, int((i in GOOD) != (crc32(str(i).encode()) % 5 == 0))) for i in [*GOOD, *BAD]]
    spark.createDataFrame(turned, "doc_id long, quality int").write.parquet(f"{other}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    before, after = (by_id(jobs.document_quality(spark, at)) for at in (folder, other))
    assert before == after


def test_contamination_names_its_items(spark, tables):
    folder, texts = tables
    found = by_id(jobs.benchmark_contamination(spark, folder))
    hit = found[BENCHMARK]
    assert (hit["n_items"], hit["contaminated"]) == (2, True)
    assert hit["items_sha256"] == sha256(b"10,9").hexdigest()
    for i, row in found.items():
        assert row["n_words"] == len(re.findall("[A-Za-z0-9]+", texts[i] or ""))
        if i != BENCHMARK:
            assert (row["n_hit"], row["n_items"], row["contaminated"]) == (0, 0, False)
            assert row["items_sha256"] == sha256(b"").hexdigest()


def test_shards_have_equal_numbers_of_rows(spark, tables):
    folder, texts = tables
    found = by_id(jobs.shard_documents(spark, folder))
    assert all(row["law"] == "rows" and row["grown_shard"] is None for row in found.values())
    assert all(row["text_crc32"] == crc32((texts[i] or "").encode()) for i, row in found.items())
    sizes = Counter(row["shard"] for row in found.values())
    assert len(found) == len(texts) and set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_archived_pages_report_their_full_payload(spark, tables):
    folder, texts = tables
    found = by_id(jobs.archive_pages(spark, folder), "page_id")
    payloads = {3: texts[3], 1: texts[3], 2: "é", 4: "", 5: "é"}
    for i, text in payloads.items():
        data = text.encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), sha256(data).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 1) if i == 3 else ("response", None))


def test_each_stage_removes_its_own_case_and_keeps_clean_documents(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    good = stages["quality"](spark, docs, folder)
    assert good.columns == docs.columns
    kept = by_id(good)
    assert not kept.keys() & set(BAD) and kept.keys() >= {*GOOD, PASSAGE, BENCHMARK}
    assert all(row["text"] == texts[i] for i, row in kept.items())

    unrepeated = stages["repeated passages"](spark, docs.where(f"doc_id not between {BAD[0]} and {BAD[-1]}"), folder)
    assert unrepeated.columns == docs.columns
    kept = by_id(unrepeated)
    lines = texts[PASSAGE].split("\n")
    assert kept[PASSAGE]["text"] == "\n".join(lines[:5] + lines[11:])
    assert all(row["text"] == texts[i] for i, row in kept.items() if i != PASSAGE)
    assert all(row["n_chars"] == len(row["text"]) for row in kept.values() if row["text"] is not None)

    single = stages["near duplicates"](spark, docs.where(f"doc_id < {BAD[0]} or doc_id = {CAPITALS}"), folder)
    assert single.columns == docs.columns
    kept = by_id(single)
    assert len(kept.keys() & {5, CAPITALS}) == 1 and kept.keys() >= set(GOOD) - {5}

    clean = stages["benchmark passages"](spark, docs, folder)
    assert clean.columns == docs.columns and by_id(clean).keys() == texts.keys() - {BENCHMARK}


def test_the_pipeline_packs_every_document_that_its_stages_keep(spark, tables):
    folder, texts = tables
    pieces = defaultdict(int)
    for row in corpus_pipeline.run(spark, folder).collect():
        for piece in row["pieces"]:
            pieces[piece["doc_id"]] += piece["length"]
    assert not pieces.keys() & {*BAD, BENCHMARK} and len(pieces.keys() & {5, CAPITALS}) == 1
    assert all(pieces[i] == len(texts[i].encode()) + 1 for i in GOOD if i != 5)
    lines = texts[PASSAGE].split("\n")
    assert pieces[PASSAGE] == len("\n".join(lines[:5] + lines[11:]).encode()) + 1
