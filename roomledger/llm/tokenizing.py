"""Token ids of whole texts, encoding each distinct word once per worker.

A tokenizer's definition travels as its JSON text, so executors need no file.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomledger.llm.textarrays import release_memory

CACHED_WORDS = 1_000_000


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def encode_all(definition: str, texts: list[str], step: int = 10_000) -> Iterator[list[int]]:
    tokenizer = load_tokenizer(definition)
    for i in range(0, len(texts), step):
        for encoding in tokenizer.encode_batch_fast(texts[i : i + step], add_special_tokens=False):
            yield encoding.ids


class Memo:
    """Values of distinct strings, computed in batches and kept up to a bound.

    The bound only limits memory; strings beyond it are computed again.
    """

    def __init__(self, compute: Callable[[list[str]], list]) -> None:
        self.compute = compute
        self.known: dict[str, object] = {}

    def __call__(self, strings: list[str]) -> list:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        missing = [s for s in strings if s not in known]
        known.update(zip(missing, self.compute(missing)))
        return [known[s] for s in strings]


@lru_cache(maxsize=2)
def word_ids(definition: str) -> Memo:
    return Memo(lambda words: [np.array(ids, np.uint32).tobytes() for ids in encode_all(definition, words)])


def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) in slices of about max_bytes; nulls become empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(column):
        base = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
        yield row, column.slice(row, stop - row)
        release_memory()
        row = stop


def ids_by_text(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and the end of each text in it.

    For tokenizers that lower-case, drop white space and never join what it
    separates, nor a letter and a punctuation mark.
    """
    # Fewer distinct words: ASCII letters in lower case, and a comma or full stop
    # after a letter on its own. The tokenizer does both itself; special strings
    # are left as they are, as is İ, whose lower case ends in a mark that joins what follows.
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([,.])(\s|\z)", r"\1 \2\3")
    words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, r"<\||İ"), texts, plain))
    first = words.offsets.to_numpy().astype(np.int64)
    coded = pc.dictionary_encode(words.flatten())
    encoded = word_ids(definition)(coded.dictionary.to_pylist())
    codes = coded.indices.to_numpy(zero_copy_only=False)
    flat = np.frombuffer(b"".join(encoded), np.uint32)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    starts = np.cumsum(sizes) - sizes
    counts = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    ids = flat[np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])]
    return ids, ends[first[1:] - first[0]]
