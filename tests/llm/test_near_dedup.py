"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import re

import numpy as np

from roomledger.llm.components import connected_components
from roomledger.llm.near_dedup import Forest, near_duplicates


def _shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(len(words) - 3)) or frozenset([tuple(words)] if words else [])


def _brute(docs):
    sets = {i: _shingles(t) for i, t in docs}
    by_set = {}
    for i, s in sets.items():
        by_set.setdefault(s if s else i, []).append(i)
    root = {i: min(ids) for ids in by_set.values() for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    heads = [(min(ids), s) for s, ids in by_set.items() if not isinstance(s, int)]
    for n, (i, a) in enumerate(heads):
        for j, b in heads[:n]:
            if min(len(a), len(b)) * 5 >= 4 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_equal_all_pairs(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    # Besides, made-up copies of one text with more and more edits, and odd rows.
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in rng.integers(0, 900, 200)]
    for i in range(120):
        own = list(words)
        for at in rng.integers(0, 200, i % 12):
            own[at] = f"e{i}"
        docs.append((10_000 + i, " ".join(own).upper() if i % 7 == 0 else " ".join(own)))
    docs += [(20_000, None), (20_001, ""), (20_002, "Two words"), (20_003, "two  WORDS"), (20_004, "?"), (20_005, " \n")]
    expected = _brute(docs)
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, node int").repartition(6)
    out = near_duplicates(rows, Forest(shingle_words=4)).collect()
    assert len(out) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_thousands_of_copies_of_one_template(spark):
    # Made-up copies with five edited words each: close to the template, less so to each other.
    rng = np.random.default_rng(3)
    template = [f"w{i}" for i in range(200)]
    docs = [(5_000, " ".join(template))]
    for i in range(4_000):
        own = list(template)
        for at in rng.choice(200, 5, replace=False):
            own[at] = f"e{i}x{at}"
        docs.append((i, " ".join(own)))
    whole = _shingles(docs[0][1])
    near = {i for i, t in docs if 100 * len(whole & _shingles(t)) >= 80 * len(whole | _shingles(t))}
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    groups = {r.doc_id: r.component_id for r in near_duplicates(rows, Forest(shingle_words=4)).collect()}
    assert len(near) > 3_000
    assert {groups[i] for i in near} == {min(near)}


def test_odd_ids(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text), (9, "other words")], "doc_id long, text string")
    out = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert out == [(5, 5, True), (5, 5, True), (7, 5, False), (9, 9, True), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95), (7, 7)]
    out = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in out} == {i: 1 for i in range(1, 61)} | {90: 90, 95: 90, 100: 90}
