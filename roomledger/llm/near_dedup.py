"""Groups of near-duplicate documents with an LSH forest over MinHash signatures.

Each tree sorts the documents by its own sequence of min-hashes. Documents
with a long common prefix stand next to each other, so a document's neighbours
are its candidates: where few documents share a prefix a short one suffices,
and in crowded regions the order itself reaches deeper. Candidates whose whole
signatures agree enough are confirmed on their full shingle sets.

Where more documents share a prefix than a neighbourhood holds, the order
alone can miss links, as between a template and thousands of edited copies.
There, documents that are still in different groups are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm import textarrays as T
from roomledger.llm.components import connected_components
from roomledger.llm.keep import keep
from roomledger.llm.repeats import ids_and_texts, in_sketch, merged_sketch

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Shingles in one part of a crowd; every document counts as some more, so that short ones do not pile up.
_PART, _DOCUMENT = 500_000, 200


@dataclass(frozen=True)
class Forest:
    """Words per shingle and least similarity; trees, min-hashes per tree, the
    shortest prefix that makes candidates, neighbours looked at, and how far
    below the wanted similarity an estimate may lie (four standard errors)."""

    shingle_words: int = 5
    similarity: float = 0.8
    trees: int = 16
    depth: int = 8
    shortest: int = 4
    neighbours: int = 8
    slack: float = 0.14


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[T.Texts, np.ndarray, np.ndarray]]:
    """Slices of texts with all distinct shingle hashes in order, and each text's first one."""
    for texts in T.slices(column):
        texts.data = _LOWER[texts.data]
        start, end, first = texts.word_bounds()
        sums = T.prefix_sums(texts.word_hashes(start, end), T._WORD_BASE)
        at, row = T.window_starts(first, width)
        hashes = T.span_hashes(sums, at, at + width, T._WORD_BASE)
        short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
        hashes = np.concatenate([hashes, T.span_hashes(sums, first[short], first[short + 1], T._WORD_BASE)])
        row = np.concatenate([row, short]).astype(T.U64)
        # The text's number leads, so one sort orders all sets.
        bits = max(1, int(texts.rows).bit_length())
        ordered = np.unique((row << T.U64(64 - bits)) | (hashes >> T.U64(bits)))
        cuts = np.searchsorted(ordered, np.arange(texts.rows, dtype=T.U64) << T.U64(64 - bits))
        # 48 bits are left of each hash however many texts a slice has.
        kept = (ordered << T.U64(bits)) >> T.U64(16)
        yield texts, kept, np.append(cuts, len(ordered))


def _per_text(reduce: np.ufunc, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Reduces each text's values; texts without any give 0."""
    out = np.zeros(len(first) - 1, values.dtype)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = reduce.reduceat(values, first[some])
    return out


def _set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128 bits that are equal for equal sets."""
    return np.stack([_per_text(np.add, T.mix(shingles, seed), first) for seed in (11, 12)], axis=1)


def signatures(rows: DataFrame, forest: Forest) -> DataFrame:
    """doc_id, n_shingles, set_key and signature of every document."""
    hashes = forest.trees * forest.depth
    factors = np.random.default_rng(17).integers(1 << 20, 1 << 32, (2, hashes), dtype=np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, shingles, first in shingle_sets(batch.column("text"), forest.shingle_words):
                own = (T.mix(shingles, 5) >> T.U64(32)).astype(np.uint32)
                signature = np.empty((texts.rows, hashes), np.uint16)
                for i in range(hashes):
                    signature[:, i] = _per_text(np.minimum, own * factors[0, i] + factors[1, i], first) & np.uint32(0xFFFF)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first_row, texts.rows),
                        pa.array(np.diff(first)),
                        pa.array([k.tobytes() for k in _set_keys(shingles, first)], pa.binary()),
                        pa.array([s.astype(">u2").tobytes() for s in signature], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, signature binary")


def _by_tree(forest: Forest) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree")


def prefixes(classes: DataFrame, forest: Forest) -> DataFrame:
    """node and its shortest prefix in each tree, as one hash."""
    start = F.substring("signature", F.col("tree") * 2 * forest.depth + 1, F.lit(2 * forest.shortest))
    return classes.select("node", "signature", _by_tree(forest)).select("node", F.xxhash64("tree", start).alias("prefix"))


def candidates(classes: DataFrame, forest: Forest) -> DataFrame:
    """Pairs (a, b) of neighbours in any tree with their estimated similarity.

    ``classes`` has node and signature. Documents that share no prefix of the
    shortest length with any other leave before signatures are sorted.
    """
    width = 2 * forest.depth
    starts = prefixes(classes, forest)
    shared = starts.groupBy("prefix").count().filter("count > 1").select("prefix")
    crowded = starts.join(shared, "prefix", "left_semi").select("node").distinct()
    rows = classes.join(crowded, "node", "left_semi").select("node", "signature", _by_tree(forest))
    rows = rows.withColumn("key", F.substring("signature", F.col("tree") * width + 1, F.lit(width)))
    least = forest.similarity - forest.slack

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not len(batch):
                continue
            node, tree = batch.column("node").to_numpy(), batch.column("tree").to_numpy()
            data = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(len(node), -1)
            if tail is not None:
                node, tree, data = (np.concatenate(x) for x in zip(tail, (node, tree, data)))
            tail = tuple(x[-forest.neighbours :] for x in (node, tree, data))
            for step in range(1, min(forest.neighbours, len(node) - 1) + 1):
                a, b = np.arange(len(node) - step), np.arange(step, len(node))
                same = tree[a] == tree[b]
                for i in range(forest.shortest):
                    at = tree * forest.depth + i
                    same &= data[a, at[a]] == data[b, at[b]]
                a, b = a[same], b[same]
                alike = (data[a] == data[b]).mean(axis=1)
                a, b, alike = a[alike >= least], b[alike >= least], alike[alike >= least]
                low, high = np.minimum(node[a], node[b]), np.maximum(node[a], node[b])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (low, high, alike))), ["a", "b", "alike"])

    ordered = rows.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node")
    return ordered.select("node", "tree", "signature").mapInArrow(run, "a long, b long, alike double").distinct()


def full_sets(rows: DataFrame, wanted: DataFrame, classes: DataFrame, forest: Forest) -> DataFrame:
    """node and shingles of the wanted nodes, from their whole texts."""

    def nodes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield T.mix(batch.column("node").to_numpy().view(T.U64))

    # The filter may let other documents through; the join below removes them.
    chosen = rows.sparkSession.sparkContext.broadcast(merged_sketch(wanted, nodes, 26, 1, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            batch = batch.filter(pa.array(in_sketch(chosen.value, T.mix(batch.column("doc_id").to_numpy().view(T.U64)))))
            for texts, shingles, first in shingle_sets(batch.column("text"), forest.shingle_words):
                sets = [shingles[a:b].tobytes() for a, b in zip(first, first[1:])]
                keys = [k.tobytes() for k in _set_keys(shingles, first)]
                ids = batch.column("doc_id").slice(texts.first_row, texts.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], ["node", "set_key", "shingles"])

    found = rows.mapInArrow(run, "node long, set_key binary, shingles binary")
    needed = classes.join(wanted, "node", "left_semi").select("node", "set_key")
    return keep(found.join(needed, ["node", "set_key"], "left_semi").dropDuplicates(["node", "set_key"]), "near")


def confirmed(pairs: DataFrame, sets: DataFrame, forest: Forest) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    percent = round(100 * forest.similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                a, b = (np.frombuffer(x.as_buffer(), T.U64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def crowded_prefixes(classes: DataFrame, forest: Forest) -> DataFrame:
    """node and prefix where more documents share one than a neighbourhood holds."""
    starts = prefixes(classes, forest)
    many = starts.groupBy("prefix").count().filter(F.col("count") > forest.neighbours + 1)
    return keep(starts.join(many.select("prefix"), "prefix", "left_semi").select("node", "prefix"), "near")


def crowds(crowded: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """node, crowd, own (group) and weight of documents that may lack links.

    A crowd is what crowded prefixes of several groups connect.
    """
    grouped = classes.join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("own"), (F.col("n_shingles") + _DOCUMENT).alias("weight")
    )
    several = crowded.join(grouped.select("node", "own"), "node").groupBy("prefix")
    several = several.agg(F.min("node").alias("head"), F.min("own").alias("low"), F.max("own").alias("high")).filter("low < high")
    met = connected_components(crowded.join(several, "prefix").select(F.col("node").alias("a"), F.col("head").alias("b")))
    return keep(grouped.join(met.withColumnRenamed("component", "crowd"), "node"), "near")


def pairs_of_parts(members: DataFrame) -> DataFrame:
    """node, own, part and pair: crowds in parts of bounded size, each part with each.

    Large groups have parts to themselves, which never meet each other.
    """
    sizes = members.groupBy("crowd", "own").agg(F.sum("weight").alias("weight"))
    sizes = sizes.withColumn("sole", F.when(F.col("weight") >= _PART, F.col("own").cast("string")).otherwise(""))
    parts = sizes.groupBy("crowd", "sole").agg(F.ceil(F.sum("weight") / _PART).cast("int").alias("parts"))
    part = F.xxhash64("crowd", "sole", "nth").alias("part")
    each = parts.withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("crowd", "sole", part)
    a, b = (each.select("crowd", F.col("sole").alias(f"sole_{x}"), F.col("part").alias(x)) for x in "ab")
    meet = a.join(b, "crowd").filter("a <= b and (sole_a <> sole_b or sole_a = '')")
    meet = meet.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("part"), F.xxhash64("a", "b").alias("pair"))
    placed = members.join(sizes.select("crowd", "own", "sole"), ["crowd", "own"]).join(parts, ["crowd", "sole"])
    placed = placed.withColumn("nth", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    return placed.select("node", "own", part).join(meet, "part")


def links_between_groups(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join all groups with similar enough sets, from one pair of parts.

    Sets of common shingles come first: what most others resemble joins them
    at once, and documents in one group are not compared.
    """
    node = table["node"].to_numpy()
    part, group = (np.unique(table[x].to_numpy(), return_inverse=True)[1] for x in ("part", "own"))
    sets = [np.frombuffer(x.as_buffer(), T.U64) for x in table["shingles"]]
    size = np.array([len(x) for x in sets])
    first = np.append(0, np.cumsum(size))
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(node)), size)[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(times)

    def having(shingles: np.ndarray) -> np.ndarray:
        return np.concatenate([holders[ends[s] - times[s] : ends[s]] for s in shingles])

    two_parts, groups = part.any(), group.max() + 1
    done = np.zeros(len(node), bool)
    links = []
    for i in np.argsort(-np.add.reduceat(times[shingle], first[:-1]) / size, kind="stable"):
        if groups == 1:
            break
        done[i] = True
        own = shingle[first[i] : first[i + 1]]
        own = own[np.argsort(times[own], kind="stable")]
        # A similar set lacks fewer shingles than these.
        some = np.zeros(len(node), bool)
        some[having(own[: len(own) * (100 - percent) // 100 + 1])] = True
        some &= ~done & (group != group[i])
        if two_parts:
            some &= part != part[i]
        others = np.flatnonzero(some)
        if not len(others):
            continue
        common = np.bincount(having(own), minlength=len(node))[others]
        others = others[100 * common >= percent * (size[i] + size[others] - common)]
        joined, at = np.unique(group[others], return_index=True)
        links += [(node[i], node[j]) for j in others[at]]
        group[np.isin(group, joined)] = group[i]
        groups -= len(joined)
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def links_in_crowds(members: DataFrame, sets: DataFrame, forest: Forest) -> DataFrame:
    """The links that crowds still lack between groups."""
    percent = round(100 * forest.similarity)
    compared = pairs_of_parts(members).join(sets.select("node", "shingles"), "node").groupBy("pair")
    return keep(compared.applyInArrow(lambda table: links_between_groups(table, percent), "a long, b long"), "near")


def near_duplicates(documents: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest linked doc_id), kept.

    Shingles are runs of words of the whole text with A to Z in lower case; a
    shorter text is one shingle. Texts without a word link to nothing. Equal
    sets are one class; only classes are compared. Rows that share an id are
    one document. Rows without an id link to nothing, have no component and
    are kept.
    """
    rows = ids_and_texts(documents)
    signed = keep(signatures(rows, forest), "near")
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    roots = keep(usable.groupBy("set_key").agg(F.min("doc_id").alias("node")), "near")
    classes = keep(
        usable.withColumnRenamed("doc_id", "node").join(roots, ["node", "set_key"], "left_semi").dropDuplicates(["node", "set_key"]), "near"
    )
    pairs = keep(candidates(classes, forest).filter("a <> b"), "near")
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    crowded = crowded_prefixes(classes, forest)
    nodes = nodes.unionByName(crowded.select("node")).distinct()
    sets = full_sets(rows, nodes, classes, forest)
    # First each document's likeliest partners; of the other pairs, only those
    # between different groups can still change anything.
    best = Window.partitionBy("a").orderBy(F.desc("alike"), "b")
    ranked = pairs.withColumn("nth", F.row_number().over(best))
    links = keep(confirmed(ranked.filter("nth <= 2"), sets, forest), "near")
    groups = keep(connected_components(links), "near")
    left = ranked.filter("nth > 2")
    for end in ("a", "b"):
        own = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
        left = left.join(own, end, "left")
    left = left.filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    same_id = signed.join(roots, "set_key").filter("doc_id <> node").groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("c"))
    same_id = same_id.filter("b <> c").select(F.col("b").alias("a"), F.col("c").alias("b"))
    links = links.unionByName(keep(confirmed(left, sets, forest), "near")).unionByName(same_id)
    links = keep(links, "near")
    groups = keep(connected_components(links), "near")
    links = links.unionByName(links_in_crowds(crowds(crowded, classes, groups), sets, forest))
    groups = connected_components(links).select("node", F.col("component").alias("component_id"))
    joined = signed.drop("signature").join(roots, "set_key", "left").join(groups, "node", "left")
    component = F.coalesce("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id")))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def group_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents by shingles of four words, of which training needs one each."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), Forest(shingle_words=4))
