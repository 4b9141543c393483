"""The corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import os

import pytest

from corpus_pipeline import STAGES, keep_known_languages, keep_one_of_each_group, run
from roomledger.sources.sinks import new_run_dir


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, odd_dir)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0.6 * docs.count() < len(ids) < docs.count()
    packed = run(spark, odd_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids


def test_one_row_stays_of_repeated_rows_and_texts_without_ids(spark):
    text, other, third = "one two three four five six", "six five four three two one", "a text of its own"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, other), (None, other), (None, third), (3, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, keep_one_of_each_group(spark, docs, "").collect()), key=str)
    assert kept == [(1, text), (3, third), (None, other)]


def test_texts_stay_when_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in keep_known_languages(spark, docs, "").collect()] == [1]


def test_columns_of_any_name_stay_as_they_are(spark):
    # Made-up texts, one of them with a made-up credential.
    names = ["score", "lang_pred", "_key", "_TEXT", "_doc", "_spans", "row", "base", "component_id", "kept", "node", "n_chars"]
    texts = [f"text number {i} has some words of its own like w{i * 7} and v{i * 11}" for i in range(30)]
    texts[4] += " password=abcdefgh1234"
    rows = [(i, t, "en" if i % 2 else "fr", *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(1, "an item of the benchmark that nobody has")], "item_id long, text string").write.parquet(
        folder := f"{new_run_dir(spark, 'tests')}/benchmark.parquet"
    )
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, folder.rsplit("/", 1)[0])
    found = {r.doc_id: r for r in kept.collect()}
    assert kept.columns == docs.columns and set(found) == set(range(30))
    assert found[4].text.endswith("like w28 and v44 [REDACTED]")
    assert all(found[r[0]][3:] == r[3:] for r in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_empty_tables(spark):
    folder = new_run_dir(spark, "tests")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert run(spark, folder).count() == 0
