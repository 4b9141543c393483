"""Packing tokenized documents into sequences: shortest-pack-first over lengths.

Documents become token ids and are cut into pieces of at most one sequence.
Only the histogram of piece lengths, at most one entry per length, reaches the
driver. There lengths are placed longest first, each into the open packs that
are shortest so far; packs of equal content are one pattern with a count.
Pieces then find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.keep import keep
from roomledger.llm.tokenizing import ids_by_text, text_slices, tokenizer_definition

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def tokenized_pieces(documents: DataFrame, definition: str, end_id: int, max_tokens: int) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most ``max_tokens``."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for row, texts in text_slices(batch.column("text")):
                ids, ends = ids_by_text(texts, shared.value)
                closed = np.insert(ids, ends, end_id).astype("<u4")
                ends = ends + np.arange(1, len(ends) + 1)
                sizes = np.diff(ends, prepend=0)
                counts = -(-sizes // max_tokens)
                doc = np.repeat(np.arange(len(sizes)), counts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * max_tokens
                length = np.minimum(sizes[doc] - start, max_tokens)
                at = ends[doc] - sizes[doc] + start
                data = memoryview(closed).cast("B")
                crc = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row + doc)), *map(pa.array, (start, length, np.array(crc, np.int64), sizes[doc]))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


@dataclass(frozen=True)
class Pattern:
    """``count`` packs that hold pieces of these lengths, in this order."""

    lengths: tuple[int, ...]
    count: int


def packing_patterns(histogram: dict[int, int], max_tokens: int) -> list[Pattern]:
    """Places all lengths longest first, always into the packs that are shortest so far."""
    open_packs: dict[int, list[Pattern]] = {}
    free_heap: list[int] = []
    closed: list[Pattern] = []

    def put(lengths: tuple[int, ...], count: int, free: int) -> None:
        if not free:
            closed.append(Pattern(lengths, count))
            return
        if not open_packs.get(free):
            heapq.heappush(free_heap, -free)
            open_packs[free] = []
        open_packs[free].append(Pattern(lengths, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = -free_heap[0] if free_heap else 0
            if free < length:
                fit = max_tokens // length
                if left >= fit:
                    put((length,) * fit, left // fit, max_tokens - fit * length)
                    left %= fit
                else:
                    put((length,) * left, 1, max_tokens - left * length)
                    left = 0
                continue
            pack = open_packs[free].pop()
            if not open_packs[free]:
                heapq.heappop(free_heap)
            used = min(left, pack.count)
            if used < pack.count:
                put(pack.lengths, pack.count - used, free)
            put((*pack.lengths, length), used, free - length)
            left -= used
    return closed + [p for packs in open_packs.values() for p in packs]


def slot_table(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: pieces of a length
    with ranks from ``first rank`` on go to consecutive sequences at ``offset``."""
    rows, taken, sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, offset))
            taken[length] = rank + pattern.count
            offset += length
        sequence += pattern.count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(
    documents: DataFrame,
    definition: str,
    end_id: int = 2,
    max_tokens: int = 4096,
    rank_shards: int = 32,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``definition`` is the JSON text of a tokenizer that drops white space.
    Null and empty texts are a piece of the end id alone. Repeated rows are
    packed each for itself; other columns are ignored; an empty table gives no
    rows. Pieces of one length are ranked in ``rank_shards`` groups, so a
    length that a third of all pieces have is spread over as many tasks.
    """
    pieces = keep(tokenized_pieces(documents, definition, end_id, max_tokens), "pieces")
    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(rank_shards)).cast("int")
    sharded = pieces.withColumn("shard", shard)
    # At most max_tokens * rank_shards rows, however many documents there are.
    counted = sharded.groupBy("length", "shard").count().collect()
    counts = np.zeros((max_tokens + 1, rank_shards), np.int64)
    for length, part, count in counted:
        counts[length, part] = count
    histogram = {int(n): int(c) for n, c in enumerate(counts.sum(axis=1)) if c}
    slots = slot_table(packing_patterns(histogram, max_tokens))
    before = np.cumsum(counts, axis=1) - counts
    shared = documents.sparkSession.sparkContext.broadcast((slots, before))
    in_shard = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "start", "ids_crc32"))
    ranked = sharded.withColumn("rank", in_shard - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, before = shared.value
        keys = (slots[:, 0] << 44) + slots[:, 1]
        for batch in batches:
            length, part, rank = (batch.column(c).to_numpy() for c in ("length", "shard", "rank"))
            rank = rank + before[length, part]
            slot = slots[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into training sequences of 4096 tokens."""
    return pack_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_definition("word_bpe_49k.json")
    )
