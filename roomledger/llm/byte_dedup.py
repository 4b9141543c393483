"""Removing byte strings that an earlier document already has, by grouping hashes.

Positions are grouped by the strings that begin there: first by the hash of a
short gram, then by that of a longer stretch. A position leaves as soon as no
other shares its gram. Equal stretches past the threshold are settled whole;
only stretches that differ around an equal gram are compared window by window.
Positions are sampled so that every window of the threshold's length holds one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.keep import keep
from roomledger.llm.repeats import (
    Unit,
    ids_and_texts,
    later_windows,
    ranked_windows,
    repeated_anchors,
    repeated_runs,
    without_repeats,
)


def remove_repeated_strings(documents: DataFrame, threshold: int = 50, with_kept: bool = True) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (the remaining bytes).

    A byte goes when a string of ``threshold`` bytes that covers it also starts
    in a document with a smaller id; strings are judged on the texts as given
    and never cross documents. Null texts are empty. Rows without an id keep
    all bytes and take none from others, nor do rows that share an id.
    """
    rows = ids_and_texts(documents)
    unit = Unit(words=False, length=threshold, gram=min(20, threshold)).fitted(rows)
    twice = repeated_anchors(rows, unit)
    same_pair = Window.partitionBy("anchor", "run")
    same_gram = Window.partitionBy("anchor")
    ranked = (
        repeated_runs(rows, unit, twice)
        .repartition("anchor")
        .withColumn("first_doc", F.min("doc_id").over(same_pair))
        .withColumn("lone", F.min("run").over(same_gram) == F.max("run").over(same_gram))
        .filter("doc_id > first_doc or not lone")
    )
    unsettled = F.when(F.col("doc_id") == F.col("first_doc"), F.col("run")).alias("unsettled")
    ranked = keep(ranked.select("doc_id", "place", unsettled), "strings")
    again = ranked.filter("unsettled is not null").select(F.col("unsettled").alias("run"), "doc_id")
    windows = ranked_windows(rows, unit, again).repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    late = windows.mapInArrow(later_windows, "doc_id long, place long")
    removed = ranked.filter("unsettled is null").select("doc_id", "place").unionByName(late)
    return without_repeats(rows, removed, unit, with_kept).select(
        "doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256", "kept"
    )


def deduplicate_document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once strings seen in earlier ones are gone."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_strings(documents, with_kept=False).drop("kept")
