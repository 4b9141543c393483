"""The language model against brute-force sums over label paths and held-out documents."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from roomledger.llm import language_id as L


def test_marginals_equal_sums_over_all_paths():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(9, 3)).astype(np.float32)
    first, transition = np.array([0, 0, 5, 6, 9, 9]), rng.normal(size=(3, 3))
    got = L.marginals(scores, first, transition)
    for a, b in zip(first, first[1:]):
        expected = np.zeros((b - a, 3))
        for path in itertools.product(range(3), repeat=b - a):
            weight = sum(scores[a + i, y] for i, y in enumerate(path))
            # Any label may precede the first word, each as likely.
            start = np.log(np.exp(transition[:, path[0]]).sum()) if path else 0
            weight += start + sum(transition[x, y] for x, y in itertools.pairwise(path))
            for i, y in enumerate(path):
                expected[i, y] += np.exp(weight)
        assert np.allclose(got[a:b], expected / np.maximum(expected.sum(axis=1, keepdims=True), 1e-9), atol=1e-4)


def test_blocks_do_not_change_marginals(monkeypatch):
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(700, 4)).astype(np.float32)
    first, transition = np.array([0, 3, 420, 700]), rng.normal(size=(4, 4))
    got = L.marginals(scores, first, transition)
    monkeypatch.setattr(L, "BLOCK", 1000)
    assert np.allclose(got, L.marginals(scores, first, transition), atol=1e-4)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = L.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    right = out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    # Made-up phrases in two languages, one mixed document and rows without letters.
    rows = [(i, "the cat and the dog" if i % 2 else "le chat et le chien", "en" if i % 2 else "fr", 0.5) for i in range(40)]
    mixed = "le chat et le chien et le chat the dog"
    rows += [(100, None, "en", 0.1), (101, "", "en", 0.1), (102, "12 !! 3", None, 0.1), (None, mixed, "en", 0.1), (103, "the cat " * 30_000, None, 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in L.identify_languages(docs).collect()}
    assert len(got) == len(rows)
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert got[None].lang_pred == "fr" and got[103].lang_pred == "en" and not got[None].held_out
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert L.identify_languages(docs).first().lang_pred == "und"
    assert L.identify_languages(docs.limit(0)).count() == 0
