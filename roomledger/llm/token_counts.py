"""Token counts by a whole-token shortcut.

Most pieces of a text between spaces are either strings that the vocabulary
holds whole or repeats of pieces seen before. ``whole_tokens`` proves, by
encoding every vocabulary string alone, which of them always become exactly
one token; such pieces count as one without any merging. Only the other
distinct pieces go through the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.tokenizing import Memo, encode_all, load_tokenizer, text_slices, tokenizer_definition

# A space next to white space on both sides (or at the end) belongs to one run
# that cutting at spaces would split; such texts are encoded whole.
_SPACE_RUN = r"[\t-\r\x{85}\p{Z}] (?:[\t-\r\x{85}\p{Z}]|\z)"


@lru_cache(maxsize=2)
def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    tokenizer = load_tokenizer(definition)
    strings = sorted({tokenizer.decode([i], skip_special_tokens=False) for i in tokenizer.get_vocab().values()})
    return frozenset(s for s, ids in zip(strings, encode_all(definition, strings)) if len(ids) == 1)


@lru_cache(maxsize=2)
def _piece_counts(definition: str) -> Memo:
    whole = whole_tokens(definition)

    def count(pieces: list[str]) -> list[int]:
        rest = [p for p in pieces if p not in whole]
        merged = dict(zip(rest, (len(ids) for ids in encode_all(definition, rest))))
        return [merged.get(p, 1) for p in pieces]

    return Memo(count)


def count_texts(texts: pa.Array, definition: str) -> np.ndarray:
    """Number of tokens of each text, as the tokenizer gives for the whole text."""
    special = [t.content for t in load_tokenizer(definition).get_added_tokens_decoder().values()]
    direct = pc.match_substring_regex(texts, _SPACE_RUN)
    for content in special:
        direct = pc.or_(direct, pc.match_substring(texts, content))
    direct = direct.to_numpy(zero_copy_only=False)
    counts = np.zeros(len(texts), np.int64)
    rows = np.flatnonzero(direct)
    counts[rows] = [len(ids) for ids in encode_all(definition, texts.take(pa.array(rows)).to_pylist(), 100)]
    # Each piece keeps the space before it: "a b" is "a" and " b". The mark
    # cannot occur in a piece, since pieces hold no space.
    rows = np.flatnonzero(~direct)
    if len(rows):
        counts[rows] = _count_by_piece(texts.take(pa.array(rows)), definition)
    return counts


def _count_by_piece(texts: pa.Array, definition: str) -> np.ndarray:
    """Sums over pieces cut before each space: "a b" is "a" and " b"."""
    pieces = pc.split_pattern(texts, " ")
    first = pieces.offsets.to_numpy().astype(np.int64)
    first -= first[0]
    coded = pc.dictionary_encode(pieces.flatten())
    strings = coded.dictionary.to_pylist()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    count = _piece_counts(definition)
    each = np.array(count([" " + s for s in strings]), np.int64)[codes]
    leading = codes[first[:-1]]
    each[first[:-1]] = count([strings[c] for c in leading])
    ends = np.concatenate([[0], np.cumsum(each)])
    return ends[first[1:]] - ends[first[:-1]]


def token_counts(documents: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Whole texts
    are counted, special strings in them as the tokenizer's default has it. A
    null text counts as empty (0 bytes, 0 tokens). Repeated rows and null ids
    each give their own row; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                tokens = count_texts(texts, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(texts)),
                        pc.binary_length(texts).cast(pa.int64()),
                        pa.array(tokens),
                        pa.array(tokens > limit),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents table, to plan context lengths and budgets."""
    return token_counts(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_definition("byte_bpe_50k.json")
    )
