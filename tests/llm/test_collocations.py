"""Collocations against plain counting in Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from roomledger.llm import collocations as C


def plain_collocations(rows, top, max_words, least):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = defaultdict(list)
    frequent = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    for (lang, *words), a in frequent.items():
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]], k) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for l, r, k in cuts)
        inside = any(
            100 * n >= 50 * a
            for (other, *longer), n in frequent.items()
            if other == lang and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        )
        if not inside:
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    )


def made_up_rows():
    rng = np.random.default_rng(8)
    words = ["the", "The", "of", "New", "york", "city", "é", "İ", "a\u00a0b", "x-y", "zz", "hot", "dog", "\x00"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! ", "\x0b"]
    rows = []
    for i in range(500):
        n = rng.integers(0, 25)
        picks = np.minimum(rng.zipf(1.4, n) - 1, len(words) - 1)
        text = "".join(words[p] + gaps[rng.integers(len(gaps))] for p in picks)
        rows.append(([None, "en", "de", "", "a b"][i % 5], text + "new york city" * (i % 3)))
    return rows + [("en", None), ("fr", "only once"), ("en", ""), *[("en", "hot dog stand")] * 30, (None, "up " * 5000)]


@pytest.mark.parametrize(("most_ranked", "tile", "max_words", "top"), [(1 << 20, 1024, 3, 2000), (1 << 20, 2, 4, 7), (5, 2, 3, 2000), (12, 2, 4, 2000)])
def test_equals_plain_counting(spark, monkeypatch, most_ranked, tile, max_words, top):
    monkeypatch.setattr(C, "PAIRS_A_GROUP", 5000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    got = C.collocations(C.frequent_phrases(docs, max_words, 10, most_ranked, tile), top)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, top, max_words, 10)


def test_scores_of_counts_beyond_64_bits(spark):
    rows = [("en", 0, None, 10**15), ("en", 1, "a", 987654321012345), ("en", 1, "b", 10**15 - 1), ("en", 2, "a b", 987654321012344)]
    found = C.collocations(spark.createDataFrame(rows, "lang string, size int, phrase string, n long")).first()
    assert found.score == 1_000_000 * rows[3][3] ** 2 // (rows[1][3] * rows[2][3])


def test_empty_table(spark):
    assert C.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_tiles_hold_every_rank_once():
    ranks = np.arange(10_000)
    side, low, width = C.sides(ranks, 1000)
    assert ((ranks >= low) & (ranks < low + width)).all()
    assert np.unique(side).tolist() == [0, 1, 2, 3, 4] and np.unique(low).tolist() == [0, 1000, 2000, 4000, 8000]


def test_parts_grow_with_the_corpus_not_with_the_tiles():
    counts = 10**9 // np.arange(1, 100_001)
    total = int(counts.sum())
    parts = C.parts_of_tiles(counts, counts, total, 1024)
    assert total / C.PAIRS_A_GROUP <= parts.sum() <= total / C.PAIRS_A_GROUP + parts.size
    assert parts[0, 0] == parts.max() > 1000


def test_sketch_holds_all_phrases_and_few_others(spark):
    phrases = [f"w{i} x{i % 7}" for i in range(3000)]
    sketch = C.phrase_sketch(spark.createDataFrame([(p,) for p in phrases], "phrase string"), 2)
    words = [C.text_hashes(C.pa.array(column, C.pa.large_string())) for column in zip(*map(str.split, phrases))]
    assert C.in_sketch(sketch, C.joined_hashes(words)).all()
    assert C.in_sketch(sketch, C.joined_hashes(words[::-1])).mean() < 0.1
