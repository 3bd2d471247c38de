"""Each stage of the corpus pipeline on rows that are easy to trip over."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Invented prose, so that the language stage has something to learn from.
WORDS = {"en": "the old house by the river was quiet and cold that winter", "pt": "a casa velha perto do rio estava muito fria naquele inverno longo"}
ODD = [
    (1, "A short text about a harbour and its many boats.", "en", "a", 48), (1, "A short text about a harbour and its many boats.", "en", "a", 48),
    (1, "Something else altogether under the same number, on growing beans.", None, None, None), (2, None, None, "b", None), (3, "", "en", "b", 0), (4, " \n\t", None, None, 3),
    (None, "A row without a number that tells of mountains and of snow.", "en", None, 1), (None, "And one more of those, about trains that never come on time.", "en", None, 1),
    (5, "long words here " * 20_000, "en", "c", 1), (6, "!!! 12345 ???", None, "c", 13),
]


@pytest.fixture(scope="module")
def docs(spark):
    prose = [(100 + k, " ".join(sorted(text.split(), key=lambda w, k=k: hash_of(w, k))), lang, "p", 50) for lang, text in WORDS.items() for k in range(30)]
    return spark.createDataFrame(ODD + prose, SCHEMA)


@pytest.fixture
def folder(spark, tmp_root):
    bench = [(1, "tells of mountains and of snow"), (2, None), (3, "")]
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{tmp_root}/benchmark.parquet")
    return tmp_root


def hash_of(word: str, k: int) -> int:
    return sum(map(ord, word)) * (k + 7) % 101


def stage(name: str):
    return dict(corpus_pipeline.STAGES)[name]


def odd_rows(rows) -> list:
    return sorted((r.doc_id, r.text) for r in rows.collect() if r.doc_id is not None and r.doc_id < 100 and r.text) + sorted(r.text for r in rows.collect() if r.doc_id is None)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, docs, folder, name):
    assert stage(name)(spark, docs.limit(0), folder).count() == 0


def test_language_stage_drops_texts_without_language(spark, docs, folder):
    kept = stage("language identification")(spark, docs, folder)
    assert kept.columns == docs.columns and kept.where("lang is null").count() == 0
    assert odd_rows(kept) == odd_rows(docs.where("text rlike '[a-z]'"))


def test_duplicate_stage_keeps_different_texts_of_one_id(spark, docs, folder):
    kept = stage("near-duplicate removal")(spark, docs, folder)
    rows = [r for r in kept.collect() if r.doc_id is None or r.doc_id < 100]
    assert kept.columns == docs.columns
    assert sorted(r.text[:9] for r in rows if r.text and r.text.strip()) == ["!!! 12345", "A row wit", "A short t", "And one m", "Something", "long word"]
    assert sum(not (r.text or "").strip() for r in rows) == 1


def test_benchmark_stage_drops_rows_with_items_only(spark, docs, folder):
    kept = stage("benchmark decontamination")(spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert kept.where("text like '%mountains%'").count() == 0


def test_personal_data_stage_keeps_every_row(spark, docs, folder):
    # An invented address.
    more = docs.union(spark.createDataFrame([(7, "write to ann@corp.example", "en", "a", 25)], SCHEMA))
    kept = stage("personal data removal")(spark, more, folder)
    assert kept.columns == docs.columns and kept.count() == more.count()
    assert odd_rows(kept.where("doc_id is null or doc_id != 7")) == odd_rows(docs)
    assert "<EMAIL>" in kept.where("doc_id = 7").first().text and kept.where("n_chars != length(text)").count() == 0


def test_whole_pipeline(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {1, 5} <= {r.doc_id for r in tokens} and all(r.ids for r in tokens)
