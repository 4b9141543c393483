"""Benchmark search against a plain comparison of every window with every item."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from roomledger.llm.decontamination import drop_contaminated, find_benchmark_items

SHAPE = "doc_id long, text string, item_id string"


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _brute(docs, items, width=5, least=0.8):
    found = {}
    for doc_id, text, _ in docs:
        words = _words(text)
        for item_id, item in items:
            own = _words(item)
            k = min(width, len(own))
            if not own:
                continue
            cut = lambda w: Counter(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
            wanted = cut(own)
            scores = [
                (a := ((b := cut(words[s : s + len(own)])) & wanted).total()) / (b.total() + wanted.total() - a)
                for s in range(max(len(words) - len(own), 0) + 1)
            ]
            if max(scores) >= least:
                found[doc_id, item_id] = round(max(scores), 6)
    return found


def test_finds_what_comparing_all_windows_finds(spark):
    # Made-up items of random words; documents hold them whole, edited, cut or shuffled.
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}é" for i in range(300)]
    items = [(i, " ".join(rng.choice(vocabulary, n))) for i, n in enumerate([3, 4, 5, 8, 30, 30, 41, 60, 60, 75] * 2)]
    items += [(90, ""), (91, None), (0, items[0][1])]
    docs = []
    for d in range(150):
        words = list(rng.choice(vocabulary, rng.integers(0, 80)))
        item = _words(items[rng.integers(0, 20)][1])
        for _ in range(rng.integers(0, 4)):
            item[rng.integers(0, len(item))] = "edited"
        if d % 3 == 0:
            item = item[rng.integers(0, 3) :]
        docs.append((d, " ".join([*words, *item, *rng.choice(vocabulary, rng.integers(0, 5))]).capitalize(), "x"))
    # Items that lost words at an end, with nothing around them.
    docs += [(200 + i, " ".join(_words(t)[i % 2 * 3 : -1]), "x") for i, t in items[:20]]
    docs += [(900, None, "x"), (901, "", "x"), (902, "?!", "x"), (903, "pad " * 50_000 + items[5][1], "x")]
    frame = spark.createDataFrame(docs, SHAPE)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = _brute([d for d in docs if d[0] != 903], items)
    assert (207, 7) in expected
    for block_items in (1000, 7):
        rows = find_benchmark_items(frame, benchmark, block_items=block_items).collect()
        got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in rows}
        assert got.pop((903, 5)) == 1
        assert got == expected
    kept = {r.doc_id for r in drop_contaminated(frame, benchmark).collect()}
    assert kept == {d for d, *_ in docs} - {d for d, _ in expected} - {903}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x")], SHAPE)
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, none).count() == 0 and drop_contaminated(docs, none).count() == 1
    assert find_benchmark_items(docs.limit(0), spark.createDataFrame([(1, "a b")], none.schema)).count() == 0


def test_documents_made_with_items_are_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()}
    items = [(i, t) for i, t in benchmark.collect()]
    verbatim = {(d.doc_id, i) for d in docs.collect() for i, t in items if t in (d.text or "")}
    assert verbatim and verbatim <= found
