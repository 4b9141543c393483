"""Removal of repeated passages and strings against looking up every single window."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from roomledger.llm.byte_dedup import remove_repeated_strings
from roomledger.llm.passage_dedup import remove_repeated_passages


def _brute(docs, length, words):
    cut = (lambda t: t.encode().split()) if words else (lambda t: t.encode())
    first = {}
    for doc_id, text in docs:
        parts = cut(text or "")
        for i in range(len(parts) - length + 1):
            if doc_id is not None:
                key = tuple(parts[i : i + length])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        parts = cut(text or "")
        gone = [False] * len(parts)
        for i in range(len(parts) - length + 1):
            if doc_id is not None and first[tuple(parts[i : i + length])] < doc_id:
                gone[i : i + length] = [True] * length
        kept = [p for p, g in zip(parts, gone) if not g]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc_id, len(parts), sum(gone), spans, hashlib.sha256((b" ".join(kept) if words else bytes(kept))).hexdigest()))
    return sorted(out, key=str)


def _texts():
    # Made-up texts: copies, edited copies, shared passages, constant stretches and odd rows.
    rng = np.random.default_rng(6)
    vocabulary = [f"{a}{b}é" if a == b else f"{a}{b}" for a in "the quick fox".split() for b in "or and the jumps".split()]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 150))) for _ in range(60)]
    passage = " ".join(rng.choice(vocabulary, 70))
    for i in range(40):
        words = texts[rng.integers(0, 60)].split()
        for _ in range(rng.integers(0, 3)):
            if words:
                words[rng.integers(0, len(words))] = f"edit{i}"
        texts.append(" ".join(words) + (f"\n{passage[i:]} own{i}" if i % 3 else ""))
    texts += ["a" * 500, "b" + "a" * 300, "x y " * 200, "x y " * 90 + "z", None, "", " \n ", "short"]
    order = rng.permutation(len(texts))
    docs = [(int(i) * 3, t) for i, t in zip(order, texts)]
    return docs + [(None, texts[3]), docs[5], (docs[7][0], texts[70]), (4, texts[70])]


@pytest.mark.parametrize("length", [50, 12])
def test_passages(spark, length):
    docs = _texts()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, place int").repartition(5)
    out = remove_repeated_passages(frame, length).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.n_spans, r.kept_sha256) for r in out), key=str)
    assert got == _brute(docs, length, True)
    assert sum(r[2] for r in got) > 500


def test_strings(spark):
    docs = _texts()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, run int").repartition(5)
    out = remove_repeated_strings(frame).collect()
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in out), key=str)
    assert got == _brute(docs, 50, False)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0 and remove_repeated_strings(docs).count() == 0
