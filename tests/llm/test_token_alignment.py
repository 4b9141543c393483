"""Token alignment against a plain version that walks each text's tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from roomledger.llm.frames import pack, unpack
from roomledger.llm.token_alignment import align_tokens, merged, vocabularies
from roomledger.llm.tokenizing import tokenizer_definition

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _tokenizers():
    return tokenizer_definition("byte_bpe_50k.json"), Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def _spans(ids, token_bytes):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(token_bytes[i]), i))
        at += len(token_bytes[i])
    return out


def plain_alignment(texts, known):
    """Links of each whole text from comparing byte ranges, and its groups as text."""
    tokenizer = Tokenizer.from_str(_tokenizers()[0])
    tokenizer.encode_special_tokens = True
    found = []
    for text in texts:
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = known.b.encode(text) if text else []
        joined = [b"".join(table[i] for i in ids) for table, ids in ((known.bytes_a, a), (known.bytes_b, b))]
        if not text or any(j != f" {text}".encode() for j in joined):
            found.append(([], [], [], []))
            continue
        a, b = _spans(a, known.bytes_a), _spans(b, known.bytes_b)
        links = [(i, j) for s, e, i in a for t, f, j in b if max(s, t) < min(e, f)]
        both = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [
            "|".join(",".join(str(i) for s, _, i in side if low <= s < high) for side in (a, b))
            for low, high in zip([0, *both], both)
        ]
        found.append((a, b, links, groups))
    counts = Counter(pair for *_, links, _ in found for pair in links)
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [
        (
            len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
            sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
        )
        for a, b, links, groups in found
    ]


def test_equals_plain_version(spark):
    # Made-up texts with odd white space, marks of both vocabularies and letters outside them.
    parts = [
        " ", " ", " ", "\n", "\t", " ", "　", " ", "▁", "the", "Überraschung", "naïve", "don't", "12345", "!!", "漢字",
        "🙂", "<|endoftext|>", "<0x41>", "</s>", "\x00", "\x85", "token", "İ", "é", ".",
    ]
    rng = np.random.default_rng(4)
    weights = np.where(np.array(parts) == "▁", 0.1, 1.0)
    texts = ["".join(rng.choice(parts, rng.integers(0, 40), p=weights / weights.sum())) for _ in range(600)]
    texts += [None, "", " ", "  ", "a", " a", "a ", "same text here", "same text here", "x" * 3000, "a  b   c \n d "]
    rows = [(None if i % 50 == 0 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(5)
    tokenizers = _tokenizers()
    got = Counter(map(tuple, align_tokens(docs, *tokenizers, parts=3).collect()))
    expected = plain_alignment(texts, vocabularies(*tokenizers))
    assert got == Counter((row[0], *own) for row, own in zip(rows, expected))


def test_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "word and word, " * 60_000)], "doc_id long, text string")
    row = align_tokens(docs, *_tokenizers()).first()
    assert row.n_links >= row.n_groups > 200_000 and row.count_sum > 0
    assert align_tokens(docs.limit(0), *_tokenizers()).count() == 0


def test_merge_sums_runs_in_order():
    rng = np.random.default_rng(1)
    runs, total = [], Counter()
    for _ in range(9):
        pairs = np.unique(rng.integers(0, 12, 30) << 32 | rng.integers(0, 5, 30))
        counts = rng.integers(1, 9, len(pairs))
        total.update(dict(zip(pairs.tolist(), counts.tolist())))
        runs.append(unpack(pack(pairs, counts), 2))
    found = [(p, n) for pairs, counts in merged(runs) for p, n in zip(pairs.tolist(), counts.tolist())]
    assert found == sorted(total.items())
