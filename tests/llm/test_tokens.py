"""Token counts and packing against the tokenizer itself and exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roomledger.llm.packing import pack_documents, packing_patterns
from roomledger.llm.token_counts import count_texts, token_counts
from roomledger.llm.tokenizing import ids_by_text, load_tokenizer, tokenizer_definition

# Made-up texts with runs of white space, special strings and odd letters.
ODD_TEXTS = [
    None, "", " ", "  ", "   ", "\n \n", "a  b   c", "a\n b \n\n  c ", "it's 12 o'clock,  no?",
    " x  y", "x  y  ", "ends <|endoftext|> here", "a\n <|endoftext|>b", "é é ﬁ İ Σς ΑΣ",
    "\x1c \x85 x", "漢字 かな 🙂🙂 ‍", "<|startoftext|>Hi", "word " * 9000, "a\t b\x0b c\x0c d",
    "It's. A.B., end,, Ok!. É. 5. <|ENDOFTEXT|>.", "x.", "a,b. c,",
]

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizers
def test_counts_equal_the_tokenizer(spark):
    definition = tokenizer_definition("byte_bpe_50k.json")
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "null id", "x"), (1, "again", "x")]
    out = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), definition, 5)
    encode = load_tokenizer(definition).encode
    expected = sorted(
        (-1 if i is None else i, len((t or "").encode()), n := len(encode(t or "", add_special_tokens=False).ids), n > 5)
        for i, t, _ in rows
    )
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in out.collect()) == expected


@needs_tokenizers
def test_counts_on_random_white_space():
    definition = tokenizer_definition("byte_bpe_50k.json")
    rng = np.random.default_rng(5)
    parts = [" ", "\n", "\t", " ", "ab", "'s", "7", "!", "É", "the"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(4000)]
    expected = [len(e.ids) for e in load_tokenizer(definition).encode_batch(texts, add_special_tokens=False)]
    assert count_texts(pa.array(texts, pa.large_string()), definition).tolist() == expected


@needs_tokenizers
def test_ids_of_random_texts_equal_the_tokenizer():
    definition = tokenizer_definition("word_bpe_49k.json")
    rng = np.random.default_rng(6)
    parts = ["İ", "İ.", "İ,", "I", ".", ",", " ", " ", "ß", "é", "e\u0301", "x", "Ǆ", "'s", "\n", "5", "漢", "ŉ", "\u0307"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 9))) for _ in range(30_000)]
    ids, ends = ids_by_text(pa.array(texts, pa.large_string()), definition)
    expected = load_tokenizer(definition).encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, e, own in zip(texts, expected, np.split(ids, ends[:-1])) if e.ids != own.tolist()]
    assert not wrong, wrong[:5]


@needs_tokenizers
def test_packing_keeps_every_token_once(spark):
    definition = tokenizer_definition("word_bpe_49k.json")
    rng = np.random.default_rng(3)
    words = ["alpha", "Beta,", "gamma!", "delta\n", "İx", "12"]
    texts = ODD_TEXTS + [" ".join(rng.choice(words, rng.integers(0, 90))) for _ in range(300)] + ["same text"] * 200
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack_documents(docs, definition, end_id=2, max_tokens=64, rank_shards=4).collect()
    tokenizer = load_tokenizer(definition)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(range(len(texts)))
    for doc_id, pieces in by_doc.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for slots in by_sequence.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total / 64 * 1.05 + 1


def test_packing_an_empty_table(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_definition("word_bpe_49k.json")).count() == 0


def test_patterns_place_each_length_as_often_as_counted():
    histogram = {4096: 7, 4000: 3, 2048: 5, 100: 41, 3: 1000, 1: 2}
    placed = defaultdict(int)
    for p in packing_patterns(histogram, 4096):
        assert sum(p.lengths) <= 4096
        for length in p.lengths:
            placed[length] += p.count
    assert placed == histogram
