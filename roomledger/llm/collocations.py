"""Phrases whose words stand together more often than their parts suggest.

Words are numbered by frequency over the whole corpus, so that the counts of
all word pairs form a matrix whose busy corner comes first. The matrix is cut
into tiles that double in width as words get rarer. Busy tiles are counted by
address in a dense array, the others by sorting their addresses. Frequent
pairs are then numbered in turn and paired with the word after them, and so on
for longer phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.frames import pack, unpack
from roomledger.llm.keep import keep
from roomledger.llm.repeats import in_sketch, merged_sketch
from roomledger.llm.textarrays import Texts, mix, slices

#: What each byte becomes: A-Z in lower case, marks that end a piece a line break.
BYTES = np.arange(256, dtype=np.uint8)
BYTES[65:91] += 32
BYTES[list(b".,;:!?")] = 10
#: Pairs of words that one part of a tile should hold at most.
PAIRS_A_GROUP = 1 << 21
SPACE = pa.scalar(" ", pa.large_string())
#: floor(1000000 * a * a / (l * r)), exact for counts of up to 15 digits.
SCORE = """
    cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))
    div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))
"""


@dataclass
class Words:
    """Of some texts: each word's number among the distinct (language, word)s, how
    many words follow it in its piece, and those distinct ones with their counts."""

    number: np.ndarray
    followers: np.ndarray
    words: pa.Array
    langs: pa.Array
    counts: np.ndarray


def read_words(texts: Texts, langs: pa.DictionaryArray) -> Words:
    """The words of texts whose languages are ``langs``."""
    data = BYTES[texts.data]
    start, end, first = Texts(data, texts.offsets, 0).word_bounds()
    row = np.repeat(np.arange(texts.rows), np.diff(first))
    breaks = np.cumsum((data >= 10) & (data <= 13))[start]
    last = np.flatnonzero(np.append((np.diff(breaks) > 0) | (np.diff(row) > 0), True)[: len(start)])
    followers = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(start))
    inside = data[(data != 32) & ((data < 9) | (data > 13))]
    offsets = np.append(0, np.cumsum(end - start))
    coded = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(inside)).dictionary_encode()
    n_langs = max(len(langs.dictionary), 1)
    both = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * n_langs
    both += langs.indices.to_numpy(zero_copy_only=False)[row]
    counts = np.bincount(both, minlength=1)
    seen = np.flatnonzero(counts)
    number = np.zeros(len(counts), np.int64)
    number[seen] = np.arange(len(seen))
    word, lang = np.divmod(seen, n_langs)
    return Words(number[both], followers, coded.dictionary.take(pa.array(word)), langs.dictionary.take(pa.array(lang)), counts[seen])


@dataclass
class Ranked:
    """Frequent words and phrases by rank, most frequent first.

    ``pairs[k]`` are the phrases of k + 2 words: each the rank of its first
    words and that of its last word. ``complete[k]`` tells whether all
    frequent phrases of k + 1 words are listed. ``tile`` is the width of the
    first tile; each later one starts at the rank that is its width.
    """

    words: pa.Array
    langs: pa.Array
    tile: int = 1024
    pairs: list[np.ndarray] = field(default_factory=list)
    complete: list[bool] = field(default_factory=list)

    def phrases(self, size: int, ranks: np.ndarray) -> pa.Array:
        if size == 1:
            return self.words.take(pa.array(ranks))
        left, right = self.pairs[size - 2][:, ranks]
        return self.extended(size - 1, left, right)

    def extended(self, size: int, left: np.ndarray, right: np.ndarray) -> pa.Array:
        """Phrases of ``size`` words with one more word each."""
        return pc.binary_join_element_wise(self.phrases(size, left), self.words.take(pa.array(right)), SPACE)


class Finder:
    """Finds the ranked phrases in texts."""

    def __init__(self, ranked: Ranked) -> None:
        self.ranked = ranked
        self.keys = pc.binary_join_element_wise(ranked.langs, ranked.words, SPACE)
        self.sorted = []
        for left, right in ranked.pairs:
            keys = left << 32 | right
            order = np.argsort(keys)
            self.sorted.append((keys[order], order))

    def find(self, found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Phrases of ``size`` words: place, rank of all but the last word, rank of
        the last word; and the places of phrases that may be frequent but have no such ranks."""
        own = pc.binary_join_element_wise(found.langs, found.words, SPACE)
        word = pc.index_in(own, value_set=self.keys).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        word = word[found.number]
        at = np.flatnonzero((found.followers >= size - 1) & (word >= 0))
        left = word[at]
        for k, (keys, ranks) in enumerate(self.sorted[: size - 2], 1):
            right = word[at + k]
            key = np.where(right < 0, -1, left << 32 | right)
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[place] == key if len(keys) else np.zeros(len(key), bool)
            at, left = at[known], ranks[place[known]]
        right = word[at + size - 1]
        at, left, right = at[right >= 0], left[right >= 0], right[right >= 0]
        if all(self.ranked.complete[: size - 1]):
            return at, left, right, at[:0]
        others = np.setdiff1d(np.flatnonzero(found.followers >= size - 1), at, assume_unique=True)
        if self.ranked.complete[0]:
            for k in range(size):
                others = others[word[others + k] >= 0]
        return at, left, right, others


def sides(ranks: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, first rank and width of the tile side that holds each rank."""
    side = np.frexp(ranks // first)[1].astype(np.int64)
    width = first << np.maximum(side - 1, 0)
    return side, np.where(side > 0, width, 0), width


def parts_of_tiles(left: np.ndarray, right: np.ndarray, total: int, first: int) -> np.ndarray:
    """Into how many parts each tile is cut, by the counts of what is ranked on either
    side: busy tiles into many, so that the number of all parts grows with ``total`` alone."""
    across = [np.bincount(sides(np.arange(len(n)), first)[0], n, 1) for n in (left, right)]
    return 1 + (np.outer(*across) / (max(total, 1) * PAIRS_A_GROUP)).astype(np.int64)


def joined_hashes(words: Iterable[np.ndarray]) -> np.ndarray:
    """Hashes of phrases, from those of their first words, second words and so on."""
    return reduce(lambda phrase, word: mix(phrase, 1) + word, words)


def text_hashes(column: pa.Array) -> np.ndarray:
    texts = next(slices(column, column.nbytes + 1), None)
    return texts.word_hashes(texts.offsets[:-1], texts.offsets[1:]) if texts else np.zeros(0, np.uint64)


def phrase_sketch(phrases: DataFrame, size: int) -> np.ndarray:
    """A sketch of phrases of ``size`` words that holds each of them and few others."""

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in slices(batch.column("phrase")):
            start, end, _ = texts.word_bounds()
            yield joined_hashes(texts.word_hashes(start, end).reshape(-1, size).T)

    bits = min(max((4 * phrases.count()).bit_length(), 16), 29)
    return merged_sketch(phrases.select("phrase"), hashes, bits, 2, 1)


def count_addresses(address: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct addresses in order and how often each occurs: by direct address
    where they lie close together, else by sorting."""
    if len(address) and address.max() < 4 * len(address):
        counts = np.bincount(address, times).astype(np.int64)
        seen = np.flatnonzero(counts)
        return seen, counts[seen]
    if times is None:
        return np.unique(address, return_counts=True)
    seen, nth = np.unique(address, return_inverse=True)
    return seen, np.bincount(nth, times, len(seen)).astype(np.int64)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        langs = batch.column("lang").cast(pa.large_string()).dictionary_encode()
        for texts in slices(batch.column("text"), 4 << 20):
            yield read_words(texts, langs.slice(texts.first_row, texts.rows))


def word_counts(documents: DataFrame, least: int) -> DataFrame:
    """lang, phrase, n of every word found ``least`` times; the row without a phrase counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _read(batches):
            lang, nth = np.unique(found.langs.to_numpy(zero_copy_only=False), return_inverse=True)
            total = np.bincount(nth, found.counts, len(lang)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([found.langs, found.words, pa.array(found.counts)], ["lang", "phrase", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.large_string()), pa.nulls(len(lang), pa.large_string()), pa.array(total)], ["lang", "phrase", "n"]
            )

    counted = documents.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase")
    return counted.agg(F.sum("n").alias("n")).filter(F.col("phrase").isNull() | (F.col("n") >= least))


def phrase_counts(documents: DataFrame, shared: Broadcast, size: int, least: int, parts: np.ndarray) -> DataFrame:
    """lang, phrase, n and both ranks of phrases of ``size`` words found ``least`` times.

    Addresses of a tile are dealt over its ``parts``, so that no part
    grows with the corpus and one very common pair is one address among many.
    """

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(shared.value)
        for found in _read(batches):
            _, left, right, _ = finder.find(found, size)
            (down, low, _), (across, near, width) = (sides(r, shared.value.tile) for r in (left, right))
            tile, address = down * 64 + across, (left - low) * width + right - near
            order = np.argsort(tile.astype(np.int16), kind="stable")
            own, starts = np.unique(tile[order], return_index=True)
            rows = []
            for t, addresses in zip(own.tolist(), np.split(address[order], starts[1:])):
                seen, times = count_addresses(addresses)
                seen, rest = np.divmod(seen, parts[divmod(t, 64)])
                by_part = np.argsort(rest, kind="stable")
                present, cuts = np.unique(rest[by_part], return_index=True)
                dealt = (np.split(column[by_part], cuts[1:]) for column in (seen, times))
                rows += [(t, part, pack(*columns)) for part, *columns in zip(present.tolist(), *dealt)]
            if rows:
                columns = map(pa.array, zip(*rows), (pa.int32(), pa.int32(), pa.binary()))
                yield pa.RecordBatch.from_arrays(list(columns), ["tile", "part", "counts"])

    def total(table: pa.Table) -> pa.Table:
        ranked, tile, part = shared.value, table["tile"][0].as_py(), table["part"][0].as_py()
        address, times = count_addresses(*np.concatenate([unpack(c.as_py(), 2) for c in table["counts"]], axis=1))
        address, times = address[times >= least] * parts[divmod(tile, 64)] + part, times[times >= least]
        low, near = (ranked.tile << side >> 1 if side else 0 for side in divmod(tile, 64))
        width = near or ranked.tile
        left, right = address // width + low, address % width + near
        return pa.table({
            "lang": ranked.langs.take(pa.array(right)).cast(pa.string()),
            "phrase": ranked.extended(size - 1, left, right).cast(pa.string()), "n": times, "left": left, "right": right,
        })

    packed = documents.mapInArrow(tiles, "tile int, part int, counts binary")
    return packed.groupBy("tile", "part").applyInArrow(total, "lang string, phrase string, n long, left long, right long")


def unlisted_counts(documents: DataFrame, shared: Broadcast, shorter: Broadcast, size: int, least: int) -> DataFrame:
    """lang, phrase and n of frequent phrases that hold words or phrases beyond the ranked ones.

    Without its first or last word, a frequent phrase is frequent too. Only places
    where both are in ``shorter``, the sketch of frequent phrases with one word less, are counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(shared.value)
        for found in _read(batches):
            *_, at = finder.find(found, size)
            word = text_hashes(found.words)[found.number]
            for skipped in (0, 1):
                at = at[in_sketch(shorter.value, joined_hashes(word[at + skipped + k] for k in range(size - 1)))]
            code = np.zeros(len(at), np.int64)
            for k in range(size):
                _, code = np.unique(code * len(found.words) + found.number[at + k], return_inverse=True)
            _, one, times = np.unique(code, return_index=True, return_counts=True)
            words = [found.words.take(pa.array(found.number[at[one] + k])) for k in range(size)]
            phrase = pc.binary_join_element_wise(*words, SPACE)
            yield pa.RecordBatch.from_arrays(
                [found.langs.take(pa.array(found.number[at[one]])), phrase, pa.array(times)], ["lang", "phrase", "n"]
            )

    counted = documents.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase")
    return counted.agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def most_frequent(counts: DataFrame, most: int) -> tuple[pa.Table, bool]:
    """The rows with the largest n, at most ``most`` of them, in order; and whether that is all."""
    level = F.floor(F.log2("n") * 16).cast("int").alias("level")
    sizes = sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True)
    held = np.cumsum([n for _, n in sizes])
    fits = int(np.searchsorted(held, most, "right"))
    if fits < len(sizes):
        counts = counts.filter(level > sizes[fits][0])
    return counts.toArrow().sort_by([("n", "descending")]), fits == len(sizes)


def frequent_phrases(documents: DataFrame, max_words: int = 3, least: int = 10, most_ranked: int = 1 << 20, tile: int = 1024) -> DataFrame:
    """lang, size, phrase and n of all phrases found ``least`` times, and per lang a row
    of size 0 with the number of all words.

    At most ``most_ranked`` words, and phrases of each length, are ranked and
    sent to the tasks. Phrases beyond them are counted as text: the result is the same.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("string").alias("text")
    documents = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text)
    words = keep(word_counts(documents, least), "word-counts")
    total = words.agg(F.sum(F.when(F.col("phrase").isNull(), F.col("n")))).first()[0] or 0
    table, complete = most_frequent(words.filter("phrase is not null"), most_ranked)
    strings = [table[c].combine_chunks().cast(pa.large_string()) for c in ("phrase", "lang")]
    ranked = Ranked(*strings, tile, complete=[complete])
    counts = word_n = table["n"].to_numpy()
    shorter = words.filter("phrase is not null")
    sized = [words.select("lang", F.when(F.col("phrase").isNull(), 0).otherwise(1).alias("size"), "phrase", "n")]
    for size in range(2, max_words + 1):
        shared = spark.sparkContext.broadcast(ranked)
        parts = parts_of_tiles(counts, word_n, total, tile)
        found = keep(phrase_counts(documents, shared, size, least, parts), "phrase-counts")
        sized.append(found.select("lang", F.lit(size).alias("size"), "phrase", "n"))
        longer = found.select("phrase")
        if not all(ranked.complete):
            sketch = spark.sparkContext.broadcast(phrase_sketch(shorter, size - 1))
            rest = keep(unlisted_counts(documents, shared, sketch, size, least), "phrase-counts")
            sized.append(rest.select("lang", F.lit(size).alias("size"), "phrase", "n"))
            longer = longer.unionByName(rest.select("phrase"))
        shorter = longer
        if size < max_words:
            table, complete = most_frequent(found.select("left", "right", "n"), most_ranked)
            counts = table["n"].to_numpy()
            pairs = np.stack([table[c].to_numpy() for c in ("left", "right")])
            ranked = Ranked(*strings, tile, [*ranked.pairs, pairs], [*ranked.complete, complete])
    return reduce(DataFrame.unionByName, sized)


def collocations(phrases: DataFrame, top: int = 2000, within: int = 50) -> DataFrame:
    """The phrases of two or more words that hold together best: see ``mine_collocations``.

    ``phrases`` is what ``frequent_phrases`` returns. Every part of a frequent
    phrase is frequent too, so all counts needed are in that table.
    """
    frequent = phrases.filter("size > 0").select("lang", "phrase", "n")
    longer = phrases.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    def slice_of(start: int | str, length: str) -> str:
        return f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')"

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.expr(slice_of(1, "cut")).alias("head"), F.expr(slice_of("cut + 1", "size - cut")).alias("tail"),
    )
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    weakest = F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)
    # Phrases of two or more words inside each longer one.
    inner = longer.filter("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.select("lang", F.expr(slice_of("start", "length")).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    whole = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("inside").isNull() | (F.col("inside") * 100 < F.col("a") * within)
    )
    # The best of each of many parts first, so that no task sorts all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = whole
    for keys in (["lang", part], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = phrases.filter("size = 0").select("lang", F.col("n").alias("_total"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "weakest.l", "weakest.r", F.col("_total").alias("n"), "weakest.score"
    )


def mine_collocations(documents: DataFrame, top: int = 2000, max_words: int = 3, least: int = 10) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n, score.

    Words are runs without spaces and tabs, A-Z in lower case; line breaks and
    ``.,;:!?`` end a piece, and phrases lie within one. A phrase of 2 to
    ``max_words`` words counts from ``least`` occurrences (a). Cut in two, its
    parts occur l and r times, and it scores 1000000 * a * a / (l * r) rounded
    down; the lowest-scoring cut counts, ties to the first. Phrases that lie inside
    a longer one at least half the time are left out. n is the number of words
    of the language. Ties in rank go to the larger a, then by phrase.

    A null text has no words, a null lang is ``und``. Every row counts,
    repeated ones too; other columns are ignored; an empty table gives no rows.
    """
    return collocations(frequent_phrases(documents, max_words, least), top)


def mine_document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set phrases of each language of the documents table, to spot boilerplate and terms."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
