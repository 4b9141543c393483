"""Language identification with a linear-chain conditional random field.

Every word of a text gets a language label. A word speaks for a language
through its character trigrams, its first and last three bytes and its entry
in a learned lexicon; learned transitions say how readily languages switch
from word to word. Forward-backward gives each word's label probabilities in
context, and a document's language is the one with the most expected words,
so mixed documents get the language of their larger part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from roomledger.llm.sampling import hashed_sample
from roomledger.llm.textarrays import Texts, slices

TRIGRAMS, AFFIXES, LEXICON = 1 << 15, 1 << 14, 1 << 17
BLOCK = 64
UNKNOWN = "und"


@dataclass
class Features:
    """Of consecutive texts: per byte its trigram (0 outside words), per word
    its first byte, length, prefix, suffix and lexicon entry; and each text's first word."""

    trigrams: np.ndarray
    start: np.ndarray
    length: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    entry: np.ndarray
    first: np.ndarray


def features(texts: Texts) -> Features:
    start, end, first = texts.word_bounds()
    data = np.full(len(texts.data) + 6, 32, np.uint32)
    data[3:-3] = texts.data
    before, after = data[2:-4].copy(), data[4:-2].copy()
    before[start], after[end - 1] = 32, 32
    here = data[3:-3]
    hashed = (before * np.uint32(0x9E3779B1) ^ here * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) >> np.uint32(7)
    trigrams = (hashed % np.uint32(TRIGRAMS - 1) + np.uint32(1)).astype(np.int32)
    trigrams[(here == 32) | ((here >= 9) & (here <= 13))] = 0
    length = end - start

    def affix(at: np.ndarray, step: int) -> np.ndarray:
        code = np.zeros(len(at), np.uint32)
        for i in range(3):
            code = code * np.uint32(257) + np.where(i < length, data[3 + at + step * i], 0).astype(np.uint32)
        return ((code * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int32)

    entry = (texts.word_hashes(start, end) >> np.uint64(47)).astype(np.int32)
    return Features(trigrams, start, length, affix(start, 1), affix(end - 1, -1), entry, first)


@dataclass
class Model:
    """Feature weights per language and log transition weights between them."""

    languages: list[str]
    trigram: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    lexicon: np.ndarray
    transition: np.ndarray

    def scores(self, f: Features) -> np.ndarray:
        if not len(f.start):
            return np.zeros((0, len(self.languages)), np.float32)
        # One language at a time: bytes far outnumber words, so all at once would take much memory.
        grams = np.stack([np.add.reduceat(own[f.trigrams], f.start) for own in self.trigram.T.copy()], axis=1) / f.length[:, None]
        return (grams + self.prefix[f.prefix] + self.suffix[f.suffix] + self.lexicon[f.entry]).astype(np.float32)


def _normal(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-30)


def marginals(scores: np.ndarray, first: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Label probabilities of every word given its whole text, by forward-backward.

    Texts are cut into blocks of words. A block's effect on what enters it is
    a small matrix, so all blocks advance together, the blocks of a text are
    chained, and then all words get their exact messages.
    """
    k = scores.shape[1]
    move = np.exp(transition).astype(np.float32)
    counts = np.diff(first)
    blocks = -(-counts // BLOCK)
    text = np.repeat(np.arange(len(counts)), blocks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = first[text] + nth * BLOCK
    size = np.minimum(first[text + 1] - at, BLOCK)
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    grid = np.ones((BLOCK, len(at), k), np.float32)
    used = np.arange(BLOCK)[:, None] < size
    index = np.where(used, at + np.arange(BLOCK)[:, None], 0)
    grid[used] = emit[index[used]]

    effect = np.broadcast_to(np.eye(k, dtype=np.float32), (len(at), k, k)).copy()
    for t in range(BLOCK):
        step = (effect.reshape(-1, k) @ move).reshape(-1, k, k) * grid[t][:, None, :]
        step /= np.maximum(step.max(axis=(1, 2), keepdims=True), 1e-30)
        effect = np.where(used[t][:, None, None], step, effect)

    enter = np.full((len(at), k), 1 / k, np.float32)
    leave = np.ones((len(at), k), np.float32)
    by_nth = np.split(np.argsort(nth, kind="stable"), np.cumsum(np.bincount(nth))[:-1]) if len(at) else []
    for own in by_nth[1:]:
        enter[own] = _normal(np.einsum("bi,bij->bj", enter[own - 1], effect[own - 1]))
    for own in reversed(by_nth[1:]):
        leave[own - 1] = _normal(np.einsum("bij,bj->bi", effect[own], leave[own]))

    ahead = np.empty_like(grid)
    message = enter
    for t in range(BLOCK):
        message = np.where(used[t][:, None], _normal(message @ move * grid[t]), message)
        ahead[t] = message
    message = leave
    for t in range(BLOCK - 1, -1, -1):
        ahead[t] *= message
        message = np.where(used[t][:, None], _normal((message * grid[t]) @ move.T), message)
    out = np.empty_like(scores)
    out[index[used]] = _normal(ahead[used])
    return out


def fit(passages: list[str], labels: list[str], seed: int = 7, rounds: int = 60, rate: float = 0.5) -> Model:
    """Learns all weights from passages of known language.

    Passages are strung together in groups of four, so that the transitions
    see languages switch. Gradients are expected minus seen feature counts,
    with AdaGrad steps and a small penalty on large weights.
    """
    languages = sorted(set(labels))
    k = len(languages)
    order = np.random.default_rng(seed).permutation(len(passages))
    texts = next(slices(pa.array([passages[i].lower() for i in order], pa.large_string()), 1 << 40))
    f = features(texts)
    gold = np.repeat([languages.index(labels[i]) for i in order], np.diff(f.first))
    groups = np.unique(np.append(f.first[::4], f.first[-1]))
    tables = [np.zeros((n, k)) for n in (TRIGRAMS, AFFIXES, AFFIXES, LEXICON, k)]
    squares = [np.full_like(t, 1e-3) for t in tables]
    byte_word = np.repeat(np.arange(len(f.start)), f.length)
    in_word = f.trigrams[f.trigrams > 0]
    follows = np.setdiff1d(np.arange(1, len(gold)), groups)
    for _ in range(rounds):
        model = Model(languages, *tables)
        scores = model.scores(f)
        chance = marginals(scores, groups, tables[4])
        wrong = chance - np.eye(k)[gold]
        pairs = np.exp(tables[4]) * chance[follows - 1][:, :, None] * chance[follows][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        seen = np.zeros((k, k))
        np.add.at(seen, (gold[follows - 1], gold[follows]), 1)
        by_byte = wrong / f.length[:, None]
        slopes = [np.stack([np.bincount(in_word, by_byte[:, y][byte_word], TRIGRAMS) for y in range(k)], axis=1)]
        slopes += [
            np.stack([np.bincount(at, wrong[:, y], len(t)) for y in range(k)], axis=1)
            for at, t in zip((f.prefix, f.suffix, f.entry), tables[1:])
        ]
        slopes.append(pairs.sum(axis=0) - seen)
        for table, slope, square in zip(tables, slopes, squares):
            slope = slope + 0.01 * table
            square += slope**2
            table -= rate * slope / np.sqrt(square)
    return Model(languages, *(t.astype(np.float32) for t in tables))


def train(documents: DataFrame, max_documents: int = 4000, passage_chars: int = 400) -> Model | None:
    """Fits the model on a bounded sample of labelled documents; None without any.

    Documents whose crc32 of the id leaves 2 modulo 4 are held out. Of the
    rest with text and language, about ``max_documents`` give one passage of
    ``passage_chars`` characters each. They are chosen by hash, as many of
    each language as it has or as its share allows.
    """
    key = F.xxhash64("doc_id", "text")
    room = F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
    known = documents.filter(~is_held_out() & F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = (
        hashed_sample(known.select("doc_id", "text", "lang"), key, max_documents, "lang")
        .select(key.alias("key"), "lang", F.expr("text").substr((F.pmod(key, room) + 1).cast("int"), F.lit(passage_chars)).alias("passage"))
        .filter(F.col("passage").rlike(r"\p{L}"))
        .collect()
    )
    rows.sort()
    return fit([r.passage for r in rows], [r.lang for r in rows]) if rows else None


def is_held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict(documents: DataFrame, model: Model | None, added: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """All columns of ``documents`` plus two: lang_pred and score, from whole texts only.

    A text that is null or has no letter gets ``und`` and 0, as does every
    text when there is no model. score is the expected share of words in the
    predicted language. ``added`` names the two columns, for tables that have such columns.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            text = batch.column("text").cast(pa.large_string())
            known = pc.match_substring_regex(text, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            best = np.full(len(text), -1)
            score = np.zeros(len(text))
            for part in slices(pc.utf8_lower(text), 1 << 20) if model else ():
                f = features(part)
                chance = marginals(model.scores(f), f.first, model.transition)
                sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0, dtype=float)])
                share = (sums[f.first[1:]] - sums[f.first[:-1]]) / np.maximum(np.diff(f.first), 1)[:, None]
                own = slice(part.first_row, part.first_row + part.rows)
                best[own], score[own] = share.argmax(axis=1), share.max(axis=1)
            best[~known], score[~known] = -1, 0
            names = pa.array([*(model.languages if model else []), UNKNOWN], pa.string())
            lang = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lang, pa.array(np.minimum(score, 1.0))], [*batch.schema.names, *added]
            )

    schema = StructType([*documents.schema, *map(StructField, added, (StringType(), DoubleType()))])
    return documents.mapInArrow(run, schema)


def identify_languages(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score.

    Learns from the documents that are not held out; language, source and id
    play no part in a prediction. Repeated rows and null ids keep their rows.
    """
    rows = documents.select(F.col("doc_id"), F.col("text").cast("string"), F.col("lang").cast("string"))
    return predict(rows.select("doc_id", "text"), train(rows)).select(
        F.col("doc_id").cast("long"), is_held_out().alias("held_out"), "lang_pred", "score"
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, to route it to its language's corpus."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
