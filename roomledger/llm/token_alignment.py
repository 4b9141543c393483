"""How the tokens of two tokenizers line up, counted over a whole corpus.

Two tokens are linked where their bytes overlap. How often a pair of token ids
is linked anywhere tells which id of one vocabulary stands for which of the
other. Counting is external: every slice of documents spills its pairs with
their documents as zstd runs, divided by second id. Runs are merged through a
heap in order of the second id, so an id's best partner is known as soon as
the merge has passed it, and the totals stream back to the runs and from there
to the documents. Pairs are counted within each run first, so an id that
stands in every document costs a merge one entry for each partner and run.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.frames import pack, unpack
from roomledger.llm.keep import keep
from roomledger.llm.textarrays import Texts, slices
from roomledger.llm.tokenizing import tokenizer_definition

COUNTS = "n_a long, n_b long, n_groups long, n_links long"
SPILLED = f"run long, row int, doc_id long, {COUNTS}, groups_sha256 string, part int, pairs binary, links binary"


#: How the byte-level tokenizer parts a text before merging.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings that are encoded together, which saves most of the time.
TOGETHER = 256


class Vocabularies:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B), with each token's bytes."""

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        # Byte-level entries write printable bytes as themselves and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        bpe = json.loads(definition)["model"]
        ids = {bytes(map(byte_of.get, entry)): i for entry, i in bpe["vocab"].items() if set(entry) <= set(byte_of)}
        made = [bpe["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in bpe["merges"]]
        ids = {entry: i for entry, i in ids.items() if i < 256 or i <= made[-1]}
        if made != list(range(256, 256 + len(made))) or sorted(ids.values()) != list(range(256 + len(made))):
            raise ValueError("the tokenizer's ids must follow the order of its merges")
        self.a = Encoding("a", pat_str=PARTS, mergeable_ranks=ids, special_tokens={})
        self.bytes_a = sorted(ids, key=ids.get)
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that span words, so texts cannot be cut at spaces")

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text that starts with a space; None where either side does not give its bytes back."""
        # The model puts a space before each text but an empty one.
        a, b = self.a.encode_ordinary(text), self.b.encode(text[1:]) or [self.b.piece_to_id("▁")]
        data = text.encode()
        if data == b"".join([self.bytes_a[t] for t in a]) == b"".join([self.bytes_b[t] for t in b]):
            return a, b
        return None

    def encode_all(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a space and each string, on both sides, and which strings have none."""
        a, b, failed = [], [], np.zeros(len(strings), bool)
        # After a string that ends in white space, the next one's space would not stand alone.
        alone = np.fromiter((not s or s[-1].isspace() for s in strings), bool, len(strings))
        stops = np.union1d(np.arange(0, len(strings), TOGETHER), np.flatnonzero(alone) + 1)
        for start, stop in zip(stops, np.append(stops[1:], len(strings))):
            ids = self.encode(" " + " ".join(strings[start:stop])) if stop > start else ([], [])
            if ids:
                a += ids[0]
                b += ids[1]
                continue
            for i in range(start, stop):
                ids = self.encode(f" {strings[i]}")
                failed[i] = not ids
                a += ids[0] if ids else []
                b += ids[1] if ids else []
        return np.array(a, np.int64), np.array(b, np.int64), failed


@lru_cache(maxsize=2)
def vocabularies(definition: str, model: bytes) -> Vocabularies:
    return Vocabularies(definition, model)


def cut_at_spaces(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Pieces between spaces that surely follow no white space, and each text's first piece.

    Neither tokenizer joins what such a space parts. The space itself is left
    out; as every text, every piece stands for a space and its content.
    """
    data = texts.data
    back = [np.concatenate([np.full(n, 32, np.uint8), data])[: len(data)] for n in (1, 2, 3)]
    wide = (back[0] >= 128) & (((back[1] == 0xC2) & np.isin(back[0], (0x85, 0xA0))) | ((back[2] >= 0xE1) & (back[2] <= 0xE3)))
    white = wide | (back[0] == 32) | ((back[0] >= 9) & (back[0] <= 13)) | ((back[0] >= 28) & (back[0] <= 31))
    cut = (data == 32) & ~white
    begins = texts.offsets[:-1]
    cut[begins[begins < len(data)]] = False
    at = np.flatnonzero(cut)
    first = np.searchsorted(at, begins) + np.arange(texts.rows)
    starts = np.empty(texts.rows + len(at), np.int64)
    is_text = np.zeros(len(starts), bool)
    is_text[first] = True
    starts[is_text], starts[~is_text] = begins, at
    kept = np.concatenate([[0], np.cumsum(~cut)])
    offsets = np.append(kept[starts], kept[-1])
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~cut]))
    return pieces, np.append(first, len(starts))


@dataclass
class Alignment:
    """Of some strings: tokens and groups of each, its groups as text, and its links.

    The links of string i are link_ids[links[i]:links[i + 1]], each the second
    id in the upper and the first id in the lower 32 bits.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    links: np.ndarray
    link_ids: np.ndarray


def _joined(strings: pa.Array, cuts: np.ndarray, separator: str) -> pa.Array:
    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), strings)
    return pc.binary_join(lists, pa.scalar(separator, pa.large_string()))


def align(strings: pa.Array, known: Vocabularies) -> Alignment:
    """Lines up the tokens of all strings at once, by the offsets where tokens end."""
    *ids, failed = known.encode_all(strings.to_pylist())
    sizes = ([len(b) for b in table] for table in (known.bytes_a, known.bytes_b))
    ends = [np.cumsum(np.array(size)[own]) for own, size in zip(ids, sizes)]
    string_ends = np.cumsum(np.where(failed, 0, pc.binary_length(strings).to_numpy(zero_copy_only=False) + 1))
    counts = [np.diff(np.searchsorted(end, string_ends, "right"), prepend=0) for end in ends]
    # Between two neighbouring ends lie bytes of one token on each side: one link.
    stops = np.union1d(*ends)
    a, b = (own[np.searchsorted(end, stops)] for own, end in zip(ids, ends))
    group_ends = np.intersect1d(*ends, assume_unique=True)
    sides = [
        _joined(pa.array(own).cast(pa.large_string()), np.append(0, np.searchsorted(end, group_ends, "right")), ",")
        for own, end in zip(ids, ends)
    ]
    groups = np.append(0, np.searchsorted(group_ends, string_ends, "right"))
    return Alignment(
        *counts, np.diff(groups), _joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), groups, ";"),
        np.append(0, np.searchsorted(stops, string_ends, "right")), b << 32 | a,
    )


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[first])


def spill(documents: DataFrame, definition: str, model: bytes, parts: int) -> DataFrame:
    """Rows of documents and rows of runs, in one table: see ``SPILLED``.

    A run holds, for the second ids of one part, its distinct pairs with their
    counts, and its links as (pair, document row, count), both in order.
    """
    shared = documents.sparkSession.sparkContext.broadcast((definition, model))
    schema = pa.schema([
        ("run", pa.int64()), ("row", pa.int32()), ("doc_id", pa.int64()), *((f"n_{n}", pa.int64()) for n in ("a", "b", "groups", "links")),
        ("groups_sha256", pa.string()), ("part", pa.int32()), ("pairs", pa.binary()), ("links", pa.binary()),
    ])

    def rows(columns: dict) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
            schema=schema,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(*shared.value)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in slices(batch.column("text"), 4 << 20):
                pieces, first = cut_at_spaces(texts)
                coded = pieces.dictionary_encode()
                codes = coded.indices.to_numpy(zero_copy_only=False)
                found = align(coded.dictionary, known)
                good = (np.diff(texts.offsets) > 0) & (_sums(found.n_a[codes] == 0, first) == 0)
                each = np.diff(found.links)
                listed = _joined(found.groups.take(coded.indices), first, ";").to_pylist()
                columns = [np.where(good, _sums(n[codes], first), 0) for n in (found.n_a, found.n_b, found.n_groups, each)]
                digests = [hashlib.sha256(g.encode()).hexdigest() if ok else "" for g, ok in zip(listed, good.tolist())]
                yield rows({
                    "run": np.full(texts.rows, number), "row": np.arange(texts.rows),
                    "doc_id": batch.column("doc_id").slice(texts.first_row, texts.rows),
                    **dict(zip(("n_a", "n_b", "n_groups", "n_links"), columns)), "groups_sha256": digests,
                })
                row = np.repeat(np.arange(texts.rows), np.diff(first))
                codes, row = codes[good[row]], row[good[row]]
                size = each[codes]
                at = np.arange(size.sum()) + np.repeat(found.links[codes] - (np.cumsum(size) - size), size)
                pairs, pair = np.unique(found.link_ids, return_inverse=True)
                held, times = np.unique(pair[at] * texts.rows + np.repeat(row, size), return_counts=True)
                pair, row = np.divmod(held, texts.rows)
                part = (pairs >> 32) % parts
                runs = []
                for p in np.unique(part[pair]).tolist():
                    own = part[pair] == p
                    mine, nth = np.unique(pair[own], return_inverse=True)
                    total = np.bincount(nth, times[own]).astype(np.int64)
                    runs.append((p, pack(pairs[mine], total), pack(nth, row[own], times[own])))
                if runs:
                    part, pairs, links = zip(*runs)
                    yield rows({"run": np.full(len(runs), number), "part": part, "pairs": pairs, "links": links})
                number += 1

    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(run, SPILLED)


def merged(runs: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs and counts summed over sorted runs, for one second id after the other.

    The heap holds each run's next second id; all runs that share the least
    one give their pairs of it together.
    """
    borders = []
    for pairs, _ in runs:
        second = pairs >> 32
        starts = np.flatnonzero(np.diff(second, prepend=-1))
        borders.append(iter(zip(second[starts].tolist(), starts.tolist(), np.append(starts[1:], len(pairs)).tolist())))
    heap = [(*ahead, n) for n, border in enumerate(borders) if (ahead := next(border, None))]
    heapq.heapify(heap)
    while heap:
        least, own = heap[0][0], []
        while heap and heap[0][0] == least:
            _, start, stop, n = heap[0]
            own.append(runs[n][:, start:stop])
            ahead = next(borders[n], None)
            if ahead:
                heapq.heapreplace(heap, (*ahead, n))
            else:
                heapq.heappop(heap)
        pairs, nth = np.unique(np.concatenate([r[0] for r in own]), return_inverse=True)
        yield pairs, np.bincount(nth, np.concatenate([r[1] for r in own])).astype(np.int64)


def _merge_group(table: pa.Table) -> pa.Table:
    found = [np.stack(both) for both in merged([unpack(p.as_py(), 2) for p in table["pairs"]])]
    return pa.table({
        "part": table["part"][:1], "bundle": table["bundle"][:1], "pairs": pa.array([pack(*np.concatenate(found, axis=1))], pa.binary()),
    })


def _total_groups(table: pa.Table) -> pa.Table:
    """For each merged run of a part: its pairs, their totals, and whether each is its second id's best."""
    runs = [unpack(p.as_py(), 2) for p in table["pairs"]]
    pairs, totals, best = map(np.concatenate, zip(*((p, n, n == n.max()) for p, n in merged(runs))))
    at = [np.searchsorted(pairs, own) for own, _ in runs]
    packed = [pack(own, totals[i], best[i]) for (own, _), i in zip(runs, at)]
    return pa.table({"part": table["part"], "bundle": table["bundle"], "totals": pa.array(packed, pa.binary())})


def _hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's totals, summed for each of its document rows."""
    for batch in batches:
        for run, pairs, links, totals in zip(*(batch.column(c).to_pylist() for c in ("run", "pairs", "links", "totals"))):
            own, (known, total, best) = unpack(pairs, 2)[0], unpack(totals, 3)
            pair, row, times = unpack(links, 3)
            at = np.searchsorted(known, own)[pair]
            rows, nth = np.unique(row, return_inverse=True)
            count_sum = np.zeros(len(rows), np.int64)
            np.add.at(count_sum, nth, total[at] * times)
            n_best = np.bincount(nth, best[at] * times).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), run)), pa.array(rows.astype(np.int32)), pa.array(n_best), pa.array(count_sum)],
                ["run", "row", "n_best", "count_sum"],
            )


def align_tokens(documents: DataFrame, definition: str, model: bytes, parts: int = 16) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``definition`` is the JSON text of a byte-level BPE tokenizer, ``model`` a
    sentencepiece model; a space is put before each text. n_groups counts the
    shortest stretches at whose end both sides end a token. n_best counts the
    links whose pair is the most frequent one of its second id in the corpus,
    ties included; count_sum adds up the corpus-wide counts of all links.
    groups_sha256 is the digest of the groups as ``a1,a2|b1;a3|b2``.

    Texts that are null, empty or not given back by both sides have zeros and
    an empty digest. Repeated rows each count and keep their row, as do null
    ids; other columns are ignored; an empty table gives no rows.
    """
    spilled = keep(spill(documents, definition, model, parts), "token-runs")
    runs = spilled.filter("part is not null")
    # Runs are merged in bundles and bundles with each other, so that no merge takes in more
    # than the square root of their number.
    bundles = int(runs.agg(F.count_distinct("run")).first()[0] ** 0.5) + 1
    runs = runs.select("run", "part", F.pmod(F.xxhash64("run"), F.lit(bundles)).cast("int").alias("bundle"), "pairs", "links")
    bundled = runs.select("part", "bundle", "pairs").groupBy("part", "bundle").applyInArrow(_merge_group, "part int, bundle int, pairs binary")
    totals = bundled.groupBy("part").applyInArrow(_total_groups, "part int, bundle int, totals binary")
    back = runs.join(totals, ["part", "bundle"]).select("run", "pairs", "links", "totals")
    back = back.mapInArrow(_hand_back, "run long, row int, n_best long, count_sum long")
    back = back.groupBy("run", "row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return spilled.filter("part is null").join(back, ["run", "row"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"),
        "groups_sha256",
    )


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two vocabularies split the documents table, to carry token weights from one to the other."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return align_tokens(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_definition("byte_bpe_50k.json"), model
    )
