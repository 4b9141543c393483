"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's own vector is the sum of
those of its neighbours everywhere in the corpus, so words in like company get
like vectors. A document is the mean and the spread of its words' vectors; a
network with one hidden layer tells from them how likely the text is good.
Dividing its output by a temperature, fitted on documents it did not learn
from, makes the scores match how often they are right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from roomledger.llm.frames import pack, unpack
from roomledger.llm.sampling import hashed_sample
from roomledger.llm.textarrays import Texts, slices

#: Words share 2**BITS vectors by their hash; vectors have SIZE numbers, random ones MARKS marks.
BITS, SIZE, MARKS = 15, 64, 4
#: Neighbours on each side that count as a word's company.
REACH = 2
BLOCKS = 32
STEP = 1 << 17


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Vector number and text row of every word."""
    start, end, first = texts.word_bounds()
    number = (texts.word_hashes(start, end) >> np.uint64(64 - BITS)).astype(np.int64)
    return number, np.repeat(np.arange(texts.rows), np.diff(first))


def _company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' random vectors for each word, and in a last column its occurrences."""
    rng = np.random.default_rng(5)
    place, sign = rng.integers(0, SIZE, (MARKS, 1 << BITS)), rng.choice([-1.0, 1.0], (MARKS, 1 << BITS))
    sums = np.zeros((1 << BITS) * (SIZE + 1))
    for batch in batches:
        for texts in slices(batch.column("text")):
            word, row = _words(texts)
            sums[SIZE :: SIZE + 1] += np.bincount(word, minlength=1 << BITS)
            for gap in range(1, REACH + 1):
                same = row[gap:] == row[:-gap]
                pair = word[:-gap][same], word[gap:][same]
                for own, other in (pair, pair[::-1]):
                    for p, s in zip(place, sign):
                        sums += np.bincount(own * (SIZE + 1) + p[other], s[other], len(sums))
    yield from _frames(dict(enumerate(sums.astype(np.int64).reshape(BLOCKS, -1))))


def _frames(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for number, sums in blocks.items():
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([pack(at, sums[at])], pa.binary())], ["block", "sums"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, frame in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist()):
            at, sums = unpack(frame, 2)
            blocks.setdefault(number, np.zeros(((SIZE + 1) << BITS) // BLOCKS, np.int64))[at] += sums
    yield from _frames(blocks)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Vectors learned from all documents: mean company, less that of all words, of length 1."""
    shape = "block int, sums binary"
    sums = documents.select(F.col("text").cast("string")).mapInArrow(_company, shape)
    # Added up in two steps, so that no task takes in a table from every other one.
    sums = sums.repartition("block", F.spark_partition_id() % 64).mapInArrow(_added, shape)
    sums = sums.repartition("block").mapInArrow(_added, shape)
    table = np.zeros((BLOCKS, ((SIZE + 1) << BITS) // BLOCKS))
    for number, frame in sums.collect():
        at, values = unpack(frame, 2)
        table[number, at] = values
    table = table.reshape(-1, SIZE + 1)
    company, times = table[:, :SIZE], table[:, SIZE:]
    vectors = company / np.maximum(times, 1) - company.sum(axis=0) / max(times.sum(), 1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.where(times > 0, vectors, 0).astype(np.float32)


def pooled(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Of each text: mean and spread of its words' vectors and the logarithm of their number."""
    word, row = _words(texts)
    sums = np.zeros((2, texts.rows, SIZE))
    for at in range(0, len(word), STEP):
        own, rows = vectors[word[at : at + STEP]], row[at : at + STEP]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for total, values in zip(sums, (own, own**2)):
            total[rows[starts]] += np.add.reduceat(values, starts, axis=0, dtype=float)
    n = np.bincount(row, minlength=texts.rows)[:, None]
    mean, squares = sums / np.maximum(n, 1)
    return np.concatenate([mean, np.sqrt(np.maximum(squares - mean**2, 0)), np.log1p(n)], axis=1)


@dataclass
class Network:
    """Weights of both layers, and how inputs are centred and scaled."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh(inputs @ self.weights[0] + self.weights[1])

    def scores(self, features: np.ndarray) -> np.ndarray:
        out = self.hidden((features - self.centre) / self.scale) @ self.weights[2] + self.weights[3]
        return _chance(out / self.temperature)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(features: np.ndarray, good: np.ndarray, hidden: int = 32, steps: int = 600, rate: float = 0.01, penalty: float = 1e-3) -> Network:
    """Learns from four fifths of the documents (Adam steps on the log loss), then fits
    the temperature on the last fifth. Without documents every score is 0.5."""
    rng = np.random.default_rng(3)
    size = features.shape[1]
    weights = [rng.normal(size=(size, hidden)) / size**0.5, np.zeros(hidden), rng.normal(size=hidden) / hidden**0.5, np.zeros(1)]
    if not len(good):
        return Network(np.zeros(size), np.ones(size), [w * 0 for w in weights])
    kept_back = rng.random(len(good)) < 0.2
    if kept_back.all():
        kept_back[:] = False
    own, wanted = features[~kept_back], good[~kept_back]
    network = Network(own.mean(axis=0), own.std(axis=0) + 1e-3, weights)
    inputs = (own - network.centre) / network.scale
    speed, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        layer = network.hidden(inputs)
        wrong = (_chance(layer @ weights[2] + weights[3]) - wanted) / len(wanted)
        back = np.outer(wrong, weights[2]) * (1 - layer**2)
        slopes = [inputs.T @ back + penalty * weights[0], back.sum(axis=0), layer.T @ wrong + penalty * weights[2], wrong.sum(keepdims=True)]
        for w, v, s, slope in zip(weights, speed, square, slopes):
            v += 0.1 * (slope - v)
            s += 0.001 * (slope**2 - s)
            w -= rate * v / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if kept_back.any():
        chance = np.clip(network.scores(features[kept_back]), 1e-12, 1 - 1e-12)
        out, right = np.log(chance / (1 - chance)), good[kept_back]
        tried = np.geomspace(0.25, 32, 200)
        loss = [np.logaddexp(0, np.where(right, -out, out) / t).mean() for t in tried]
        network.temperature = float(tried[np.argmin(loss)])
    return network


def with_scores(documents: DataFrame, vectors: np.ndarray, network: Network | None) -> DataFrame:
    """The documents, whose last column is ``text``, with ``score`` in its place; without
    a network, with the ``features`` it takes."""
    shared = documents.sparkSession.sparkContext.broadcast((vectors, network))
    added = StructField("score", DoubleType()) if network else StructField("features", ArrayType(FloatType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            for texts in slices(batch.column("text")):
                found = pooled(texts, vectors)
                found = pa.array(network.scores(found)) if network else pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))
                own = batch.slice(texts.first_row, texts.rows).columns[:-1]
                yield pa.RecordBatch.from_arrays([*own, found], [*batch.schema.names[:-1], added.name])

    return documents.mapInArrow(run, StructType([*documents.schema[:-1], added]))


def is_held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = 8000, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    ``labels`` has doc_id and quality (1 good, 0 bad). Word vectors come from
    all documents. The network learns from about ``max_labelled`` labelled
    ones, chosen by hash, and none whose crc32 of the id is divisible by 5.
    Only the text enters a score. Texts that are null or without words are
    scored like any other, as texts of 0 words; without labels all scores are
    0.5. Repeated rows and null ids keep their rows; other columns are
    ignored; an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    vectors = word_vectors(texts)
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).dropna().filter(~is_held_out())
    known = hashed_sample(known, F.xxhash64("doc_id"), max_labelled)
    learned = with_scores(texts.join(known, "doc_id").select("quality", "text"), vectors, None).toArrow()
    features = np.array(learned["features"].to_pylist(), float).reshape(-1, 2 * SIZE + 1)
    network = fit(features, learned["quality"].to_numpy() == 1)
    scored = with_scores(texts, vectors, network)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document of the documents table reads, to leave junk out of training text."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
