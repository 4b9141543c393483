"""Finding benchmark items inside documents.

For every item, windows of the item's own length in words are compared with
it; a shorter text is one window. A window can only be similar if most of its shingles occur in the
benchmark, which leaves few windows. These get a SimHash fingerprint; byte
blocks of the fingerprints index the items, so that every item within the
Hamming radius shares a nearly equal block, and exact weighted similarity of
the shingles decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import textarrays as T

#: Two fingerprints within RADIUS bits differ by at most NEAR bits in one of the eight bytes.
RADIUS, NEAR = 23, 2
_SPACED = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
_BYTES = np.arange(256, dtype=np.uint8)
_FILTER = 1 << 22


@dataclass
class Item:
    item_id: int | None
    words: int
    shingles: Counter
    fingerprint: np.uint64


def _normal_slices(column: pa.Array) -> Iterator[tuple[T.Texts, np.ndarray, np.ndarray]]:
    """Slices of lower-cased texts, their words' prefix sums and each text's first word.

    Words are runs of letters and digits; ASCII punctuation separates them.
    """
    for texts in T.slices(pc.utf8_lower(column.cast(pa.large_string()))):
        texts.data = _SPACED[texts.data]
        start, end, first = texts.word_bounds()
        yield texts, T.prefix_sums(texts.word_hashes(start, end), T._WORD_BASE), first


def _shingles(sums: np.ndarray, width: int) -> np.ndarray:
    at = np.arange(max(len(sums) - width, 0))
    return T.span_hashes(sums, at, at + width, T._WORD_BASE)


def _bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running counts of each of the 64 bits over the shingles."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def _fingerprints(ones: np.ndarray, count: int) -> np.ndarray:
    """SimHash: each bit as most of the window's shingles have it."""
    return np.packbits(2 * ones > count, axis=1).view(np.uint64).ravel()


class Benchmark:
    """Items by length in words, with the fingerprint index of each length."""

    def __init__(self, rows: list[tuple[int | None, str | None]], width: int, similarity: float) -> None:
        self.width, self.similarity = width, similarity
        self.by_words: dict[int, list[Item]] = {}
        column = pa.array([text for _, text in rows], pa.large_string())
        for texts, sums, first in _normal_slices(column):
            for i in range(texts.rows):
                words = int(first[i + 1] - first[i])
                if words:
                    k = min(width, words)
                    own = _shingles(sums, k)[first[i] : first[i + 1] - k + 1]
                    fingerprint = _fingerprints(_bit_sums(own)[-1:], len(own))[0]
                    item = Item(rows[texts.first_row + i][0], words, Counter(own.tolist()), fingerprint)
                    self.by_words.setdefault(words, []).append(item)
        self.known: dict[int, np.ndarray] = {}
        for words, items in self.by_words.items():
            k = min(width, words)
            own = [np.fromiter(item.shingles, np.uint64) for item in items]
            self.known[k] = np.unique(np.concatenate([self.known.get(k, np.zeros(0, np.uint64)), *own]))
        self.blocks = {}
        for words, items in self.by_words.items():
            parts = np.array([i.fingerprint for i in items], np.uint64).view(np.uint8).reshape(-1, 8)
            self.blocks[words] = np.bitwise_count(_BYTES[None, :, None] ^ parts.T[:, None, :]) <= NEAR

    def hits(self, shingles: np.ndarray, width: int) -> np.ndarray:
        """Positions whose shingle occurs in the benchmark."""
        if not hasattr(self, "filters"):
            self.filters = {}
        if width not in self.filters:
            self.filters[width] = np.zeros(_FILTER, bool)
            self.filters[width][self.known[width] % np.uint64(_FILTER)] = True
        at = np.flatnonzero(self.filters[width][shingles % np.uint64(_FILTER)])
        known = self.known[width]
        return at[known[np.minimum(np.searchsorted(known, shingles[at]), len(known) - 1)] == shingles[at]]

    def find(self, column: pa.Array) -> list[tuple[int, int | None, float, int, int]]:
        """(row, item_id, similarity, first word, words) of each item's best window per text."""
        best: dict[tuple[int, int], tuple[int, int | None, float, int, int]] = {}
        for texts, sums, first in _normal_slices(column):
            for k in self.known:
                shingles = _shingles(sums, k)
                hits = self.hits(shingles, k)
                text = np.searchsorted(first, hits, "right") - 1
                inside = hits + k <= first[text + 1]
                hits, text = hits[inside], text[inside]
                if len(hits):
                    for words, items in self.by_words.items():
                        if min(words, self.width) == k:
                            self._compare(texts, shingles, first, hits, text, words, items, best)
        return list(best.values())

    def _compare(self, texts, shingles, first, hits, text, words, items, best) -> None:
        # Moving a window right to its first known shingle, as far as the text
        # goes, never lowers its similarity; so these starts suffice.
        # A text shorter than the item is one window with fewer shingles.
        k = min(words, self.width)
        whole = words - k + 1
        length = np.minimum(words, first[text + 1] - first[text])
        start = np.minimum(hits, first[text + 1] - length)
        shared = np.searchsorted(hits, start + length - k + 1) - np.searchsorted(hits, start)
        good = shared >= self.similarity * whole
        start, pick = np.unique(start[good], return_index=True)
        text, counts = text[good][pick], (length - k + 1)[good][pick]
        for i in range(0, len(start), 4096):
            s, count = start[i : i + 4096], counts[i : i + 4096]
            # Bits are counted over the windows' own stretch of words only.
            used = np.unique(s[:, None] + np.minimum(np.arange(whole), count[:, None] - 1))
            sums = _bit_sums(shingles[used])
            low = np.searchsorted(used, s)
            prints = _fingerprints(sums[low + count] - sums[low], count[:, None])
            parts = prints.view(np.uint8).reshape(-1, 8)
            near = np.zeros((len(s), len(items)), bool)
            for block in range(8):
                near |= self.blocks[words][block][parts[:, block]]
            for w, j in zip(*np.nonzero(near)):
                item = items[j]
                if np.bitwise_count(prints[w] ^ item.fingerprint) > RADIUS:
                    continue
                own = Counter(shingles[s[w] : s[w] + count[w]].tolist())
                common = (own & item.shingles).total()
                score = common / (int(count[w]) + whole - common)
                row = texts.first_row + int(text[i + w])
                key = (row, id(item))
                if score >= self.similarity and (key not in best or score > best[key][2]):
                    best[key] = (row, item.item_id, score, int(s[w] - first[text[i + w]]), int(count[w]) + k - 1)


def benchmark_blocks(
    benchmark: DataFrame, width: int, similarity: float, block_items: int
) -> Iterator[Broadcast]:
    """The benchmark in blocks of about ``block_items`` items, each sent to the executors in turn."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = -(-rows.count() // block_items)
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else rows
        items = [tuple(r) for r in part.collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark(items, width, similarity))


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_items: int = 20_000,
) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id,
    similarity, first_word, n_words of the best window.

    Whole texts are searched. Null and empty texts hold nothing, items without
    a word are in nothing, and an item of fewer than ``shingle_words`` words is
    one shingle. Repeated rows and items each give their own rows.
    """
    found = None
    for shared in benchmark_blocks(benchmark, shingle_words, similarity, block_items):

        def run(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if found := shared.value.find(batch.column("text")):
                    rows, *columns = zip(*found)
                    ids = batch.column("doc_id").take(pa.array(rows))
                    kinds = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array(c, t) for c, t in zip(columns, kinds))],
                        ["doc_id", "item_id", "similarity", "first_word", "n_words"],
                    )

        part = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            run, "doc_id long, item_id long, similarity double, first_word long, n_words long"
        )
        found = part if found is None else found.unionByName(part)
    if found is None:
        return documents.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, similarity double, first_word long, n_words long"
        )
    return found


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_items: int = 20_000,
) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    for shared in benchmark_blocks(benchmark, shingle_words, similarity, block_items):

        def run(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in shared.value.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def find_leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table, so that training text cannot leak test answers."""
    return find_benchmark_items(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
