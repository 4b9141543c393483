"""Windows of text that also start in an earlier document, found exactly.

A window of ``length`` elements (words or bytes) is filed under its anchor: of
the shorter grams inside it, the one with the smallest hash. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so a text
becomes a few runs of windows, each with one anchor. Fixed-size sketches of
all anchors tell which may occur twice; they only ever overestimate, so runs
outside them are truly unique and nothing repeated is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm import textarrays as T

_CHUNK = 1 << 16
_TAG_BITS, _START_BITS = 20, 36
RUNS = "anchor long, run long, doc_id long, place long"


@dataclass(frozen=True)
class Unit:
    """What windows are made of, their length and that of anchor grams, and the
    size of a sketch row as a power of two (see ``fitted``)."""

    words: bool
    length: int = 50
    gram: int = 16
    sketch_bits: int = 20

    def fitted(self, documents: DataFrame, most_bits: int = 29) -> Unit:
        """With two to four cells for each expected anchor, up to ``2**most_bits``.

        Beyond that the sketch only filters less: more unique runs are grouped.
        """
        size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        anchors = 2 * size / (6 if self.words else 1) / (self.length - self.gram + 2)
        return replace(self, sketch_bits=min(max(20, int(2 * anchors).bit_length()), most_bits))

    @property
    def slice_bytes(self) -> int:
        """Text handled at once: each element takes a few hundred bytes meanwhile."""
        return (4 if self.words else 1) << 20


@dataclass
class Runs:
    """Runs of windows of some texts: anchor and content hashes, text row,
    first window in its text, number of windows, and what window hashes need."""

    anchor: np.ndarray
    content: np.ndarray
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    sums: np.ndarray
    first: np.ndarray
    base: int

    def pick(self, chosen: np.ndarray) -> Runs:
        own = (x[chosen] for x in (self.anchor, self.content, self.row, self.start, self.count))
        return Runs(*own, self.sums, self.first, self.base)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every single window: index of its run, its start in the text and its hash."""
        run = np.repeat(np.arange(len(self.count)), self.count)
        start = np.arange(len(run)) - np.repeat(np.cumsum(self.count) - self.count, self.count) + self.start[run]
        at = self.first[self.row[run]] + start
        return run, start, T.span_hashes(self.sums, at, at + length, self.base)


def runs_of(texts: T.Texts, unit: Unit) -> Runs:
    if unit.words:
        start, end, first = texts.word_bounds()
        base, sums = T._WORD_BASE, T.prefix_sums(texts.word_hashes(start, end), T._WORD_BASE)
    else:
        base, first, sums = T._BYTE_BASE, texts.offsets, texts.byte_hashes()
    window, row = T.window_starts(first, unit.length)
    if not len(window):
        none = np.zeros(0, np.int64)
        return Runs(none.astype(T.U64), none.astype(T.U64), none, none, none, sums, first, base)
    grams = T.rolling_hashes(sums, unit.gram, base)
    least = T.sliding_argmin(grams, unit.length - unit.gram + 1)[window]
    begins = np.ones(len(least), bool)
    begins[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(begins)
    last = np.append(at[1:], len(least)) - 1
    content = T.span_hashes(sums, window[at], window[last] + unit.length, base)
    return Runs(grams[least[at]], content, row[at], window[at] - first[row[at]], last - at + 1, sums, first, base)


def _tags(texts: T.Texts) -> np.ndarray:
    """A short hash of each text, to tell rows with the same id apart."""
    sums, cut = texts.byte_hashes(), texts.offsets
    return (T.span_hashes(sums, cut[:-1], cut[1:], T._BYTE_BASE) >> T.U64(64 - _TAG_BITS)).astype(np.int64)


def _places(tags: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (tags << 43) | (start << 7) | count


def _known(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.filter(batch.column("doc_id").is_valid())


def cells(values: np.ndarray, bits: int, row: int) -> np.ndarray:
    return ((values >> T.U64(row * 29)) & T.U64((1 << bits) - 1)).astype(np.int64)


def merged_sketch(source: DataFrame, values: Callable, bits: int, rows: int, least: int) -> np.ndarray:
    """Which cells of a count-min sketch were counted ``least`` times or more.

    ``values`` maps a batch of ``source`` to hashes. Every task sends the cells
    it counted, in chunks of the sketch; chunks are summed where they meet. The
    result has ``rows * 2**bits`` bits whatever the size of the data.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes in values(batch):
                for row in range(rows):
                    own = np.sort(cells(hashes, bits, row))
                    if least > 1:  # more than that of one cell changes nothing
                        own = own[np.concatenate([own[:least] >= 0, own[least:] != own[:-least]])]
                    else:
                        own = np.unique(own)
                    chunk = own // _CHUNK
                    cuts = np.flatnonzero(np.diff(chunk, prepend=-1))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array((row << 32) + chunk[cuts]),
                            pa.LargeBinaryArray.from_buffers(
                                pa.large_binary(), len(cuts),
                                [None, pa.py_buffer(np.append(cuts, len(own)) * 2), pa.py_buffer((own % _CHUNK).astype(np.uint16))],
                            ).cast(pa.binary()),
                        ],
                        ["chunk", "cells"],
                    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, own in zip(batch.column("chunk").to_pylist(), batch.column("cells")):
                seen = counts.setdefault(chunk, np.zeros(_CHUNK, np.uint8))
                at, times = np.unique(np.frombuffer(own.as_buffer(), np.uint16), return_counts=True)
                seen[at] = np.minimum(seen[at] + times, least)
        for chunk, seen in counts.items():
            full = np.packbits(seen >= least, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([full])], ["chunk", "cells"])

    shape = "chunk long, cells binary"
    out = np.zeros((rows, (1 << bits) // 8), np.uint8)
    for chunk, full in source.mapInArrow(count, shape).repartition("chunk").mapInArrow(merge, shape).collect():
        at = (chunk & 0xFFFFFFFF) * _CHUNK // 8
        out[chunk >> 32, at : at + _CHUNK // 8] = np.frombuffer(full, np.uint8)
    return out


def in_sketch(sketch: np.ndarray, values: np.ndarray) -> np.ndarray:
    bits = int(sketch.shape[1] * 8).bit_length() - 1
    found = np.ones(len(values), bool)
    for row in range(len(sketch)):
        at = cells(values, bits, row)
        found &= (sketch[row][at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return found


def repeated_anchors(documents: DataFrame, unit: Unit) -> Broadcast:
    """A count-min sketch of all anchors, cut to which cells were hit twice."""

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        found = [runs_of(texts, unit).anchor for texts in T.slices(_known(batch).column("text"), unit.slice_bytes)]
        yield np.concatenate([np.zeros(0, T.U64), *found])

    sketch = merged_sketch(documents, anchors, unit.sketch_bits, 2, 2)
    return documents.sparkSession.sparkContext.broadcast(sketch)


def repeated_runs(documents: DataFrame, unit: Unit, twice: Broadcast) -> DataFrame:
    """Runs whose anchor may occur twice: anchor, run (content hash), doc_id and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_known, batches):
            ids = batch.column("doc_id").to_numpy()
            for texts in T.slices(batch.column("text"), unit.slice_bytes):
                runs = runs_of(texts, unit)
                runs = runs.pick(in_sketch(twice.value, runs.anchor))
                places = _places(_tags(texts)[runs.row], runs.start, runs.count)
                own = (runs.anchor.view(np.int64), runs.content.view(np.int64), ids[texts.first_row + runs.row], places)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, own)), ["anchor", "run", "doc_id", "place"])

    return documents.mapInArrow(run, RUNS)


def _content_of_document(content: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    return T.mix(content ^ T.mix(doc_id.astype(np.int64).view(T.U64), 3), 4)


def runs_again(documents: DataFrame, unit: Unit, wanted: DataFrame, shape: str, rows_from: Callable) -> DataFrame:
    """Maps the runs of all wanted (run, doc_id) pairs, found again in the texts.

    ``rows_from`` gets the runs, their documents and their texts' tags. A
    sketch of the pairs may let a few more runs through, which changes nothing.
    """

    def pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _content_of_document(batch.column("run").to_numpy().view(T.U64), batch.column("doc_id").to_numpy())

    chosen = documents.sparkSession.sparkContext.broadcast(merged_sketch(wanted, pairs, unit.sketch_bits - 2, 2, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_known, batches):
            ids = batch.column("doc_id").to_numpy()
            for texts in T.slices(batch.column("text"), unit.slice_bytes):
                runs = runs_of(texts, unit)
                doc = ids[texts.first_row + runs.row]
                picked = in_sketch(chosen.value, _content_of_document(runs.content, doc))
                runs = runs.pick(picked)
                yield rows_from(runs, doc[picked], _tags(texts)[runs.row])

    return documents.mapInArrow(run, shape)


def single_windows(documents: DataFrame, unit: Unit, wanted: DataFrame) -> DataFrame:
    """Every window of the wanted (run, doc_id) pairs: anchor, run (the window's hash), doc_id, place."""

    def rows(runs: Runs, doc: np.ndarray, tags: np.ndarray) -> pa.RecordBatch:
        each, start, hashes = runs.windows(unit.length)
        places = _places(tags[each], start, np.ones(len(start), np.int64))
        own = (runs.anchor[each].view(np.int64), hashes.view(np.int64), doc[each], places)
        return pa.RecordBatch.from_arrays(list(map(pa.array, own)), ["anchor", "run", "doc_id", "place"])

    return runs_again(documents, unit, wanted, RUNS, rows)


_RANK_BYTES = 6


def ranked_windows(documents: DataFrame, unit: Unit, wanted: DataFrame) -> DataFrame:
    """The wanted runs with the hashes of all their windows in one value: anchor, doc_id, place, ranks.

    With the anchor's 64 bits, 48 more tell a window from any other.
    """

    def rows(runs: Runs, doc: np.ndarray, tags: np.ndarray) -> pa.RecordBatch:
        _, _, hashes = runs.windows(unit.length)
        data = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_RANK_BYTES])
        ends = np.concatenate([[0], np.cumsum(runs.count)]) * _RANK_BYTES
        ranks = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        own = (runs.anchor.view(np.int64), doc, _places(tags, runs.start, runs.count))
        return pa.RecordBatch.from_arrays([*map(pa.array, own), ranks], ["anchor", "doc_id", "place", "ranks"])

    return runs_again(documents, unit, wanted, "anchor long, doc_id long, place long, ranks binary", rows)


def later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, place) of windows that an earlier document has.

    Rows come sorted by anchor and doc_id. Between batches only the distinct
    windows of the anchor in hand are remembered, with their first document.
    """
    last, seen, owner = None, np.zeros(0, T.U64), np.zeros(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        anchor, doc, place = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "place"))
        ranks = batch.column("ranks")
        data = np.frombuffer(b"".join(ranks.to_pylist()), np.uint8).reshape(-1, _RANK_BYTES)
        rank = np.zeros((len(data), 8), np.uint8)
        rank[:, :_RANK_BYTES] = data
        rank = rank.view("<u8").ravel()
        count = place & 127
        row = np.repeat(np.arange(len(place)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        if last != anchor[0]:
            seen, owner = seen[:0], owner[:0]
        known = len(seen)
        group = np.concatenate([np.full(known, anchor[0]), anchor[row]])
        rank, whose = np.concatenate([seen, rank]), np.concatenate([owner, doc[row]])
        order = np.lexsort((whose, rank, group))
        begins = np.ones(len(order), bool)
        begins[1:] = (np.diff(group[order]) != 0) | (np.diff(rank[order]) != 0)
        first = np.empty_like(whose)
        first[order] = whose[order][np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
        last = anchor[-1]
        keep = order[begins & (group[order] == last)]
        seen, owner = rank[keep], whose[keep]
        late = np.flatnonzero((whose > first)[known:])
        # Neighbouring windows of a run become one row again.
        joint = np.diff(late, prepend=-2) != 1
        joint[1:] |= row[late[1:]] != row[late[:-1]]
        at = np.flatnonzero(joint)
        size = np.diff(np.append(at, len(late)))
        begin = late[at]
        places = (place[row[begin]] & ~127) + (nth[begin] << 7) + size
        yield pa.RecordBatch.from_arrays([pa.array(doc[row[begin]]), pa.array(places)], ["doc_id", "place"])


def covered(places: np.ndarray, tag: int, size: int, length: int) -> np.ndarray:
    """Which of a text's ``size`` elements its removed windows cover."""
    own = places[(places >> 43) & ((1 << _TAG_BITS) - 1) == tag]
    start = (own >> 7) & ((1 << _START_BITS) - 1)
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + (own & 127) - 1 + length, -1)
    return np.cumsum(change[:-1]) > 0


def without_repeats(documents: DataFrame, removed: DataFrame, unit: Unit, with_kept: bool) -> DataFrame:
    """Per document: doc_id, n, n_removed, n_spans, kept_sha256 and the kept text's bytes.

    ``removed`` has doc_id and place of every removed run of windows. Unless
    ``with_kept``, the last column is null.
    """
    lists = removed.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("place").alias("places"))
    rows = documents.join(lists, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            for texts in T.slices(batch.column("text")):
                out = []
                tags = None
                for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
                    own = places[texts.first_row + i]
                    text = texts.data[a:b]
                    parts = text.tobytes().split() if unit.words else text
                    n_removed = spans = 0
                    if own.is_valid:
                        tags = _tags(texts) if tags is None else tags
                        gone = covered(own.values.to_numpy(), tags[i], len(parts), unit.length)
                        n_removed = int(gone.sum())
                        spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                        parts = [w for w, g in zip(parts, gone.tolist()) if not g] if unit.words else text[~gone]
                    kept = b" ".join(parts) if unit.words else parts.tobytes()
                    out.append((len(parts) + n_removed, n_removed, spans, hashlib.sha256(kept).hexdigest(), kept if with_kept else None))
                names = ["n", "n_removed", "n_spans", "kept_sha256", "kept"]
                ids = batch.column("doc_id").slice(texts.first_row, texts.rows)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns = (pa.array(c, t) for c, t in zip(zip(*out), kinds))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *names])

    return rows.mapInArrow(
        run, "doc_id long, n long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def ids_and_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
