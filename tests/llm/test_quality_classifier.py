"""The quality classifier on held-out labels and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roomledger.llm import quality_classifier as Q
from roomledger.llm.sampling import hashed_sample
from roomledger.llm.textarrays import slices


def test_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = Q.score_quality(docs, labels).join(labels, "doc_id").filter("held_out").collect()
    good, score = np.array([r.quality for r in rows]) == 1, np.array([r.score for r in rows])
    order = score[good][:, None] > score[~good]
    assert len(rows) > 50 and order.mean() > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_word_vectors_add_up_all_neighbours(spark):
    # Made-up texts: each word's company, summed plainly from the same random vectors.
    texts = ["a b c", "b a", "", None, "c c c c", "d"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    got = Q.word_vectors(docs)
    rng = np.random.default_rng(5)
    place, sign = rng.integers(0, Q.SIZE, (Q.MARKS, 1 << Q.BITS)), rng.choice([-1.0, 1.0], (Q.MARKS, 1 << Q.BITS))
    number = {w: Q._words(next(slices(pa.array([w]))))[0][0] for w in "abcd"}
    company, times = np.zeros((1 << Q.BITS, Q.SIZE)), np.zeros((1 << Q.BITS, 1))
    for text in filter(None, texts):
        words = text.split()
        for i, word in enumerate(words):
            times[number[word]] += 1
            for j in range(max(0, i - Q.REACH), min(len(words), i + Q.REACH + 1)):
                if j != i:
                    np.add.at(company[number[word]], place[:, number[words[j]]], sign[:, number[words[j]]])
    expected = company / np.maximum(times, 1) - company.sum(axis=0) / times.sum()
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1e-9)
    assert np.allclose(got, np.where(times > 0, expected, 0), atol=1e-6)


def test_pooling_does_not_depend_on_steps(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(1 << Q.BITS, Q.SIZE)).astype(np.float32)
    texts = next(slices(pa.array(["one two three four", None, "five " * 40, "six"])))
    whole = Q.pooled(texts, vectors)
    monkeypatch.setattr(Q, "STEP", 3)
    assert np.allclose(whole, Q.pooled(texts, vectors), atol=1e-3)


def test_odd_rows(spark):
    rows = [(i, "clean words in a row" if i % 2 else "### !! $$$ %%", "x") for i in range(60)]
    rows += [(None, None, "x"), (7, "clean words", "x"), (7, "clean words", "x"), (99, "", "x"), (100, "clean words in a row " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2, 5) for i in range(60)] + [(None, 1, 5), (3, None, 5)], "doc_id long, quality int, text int")
    got = Q.score_quality(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id is not None and r.doc_id < 60)
    assert not next(r for r in got if r.doc_id is None).held_out
    unlabelled = Q.score_quality(docs, labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]
    assert Q.score_quality(docs.limit(0), labels).count() == 0


def test_samples_are_bounded_and_keep_small_groups(spark):
    rows = spark.range(50_000).withColumn("lang", F.when(F.col("id") < 30, "rare").otherwise("common"))
    sizes = {r.lang: r["count"] for r in hashed_sample(rows, F.xxhash64("id"), 1000, "lang").groupBy("lang").count().collect()}
    assert sizes["rare"] == 30 and 850 < sizes["common"] < 1100
    assert hashed_sample(rows, F.xxhash64("id"), 50_000).count() == 50_000
