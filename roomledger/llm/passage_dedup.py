"""Removing passages of words that an earlier document already has.

A count-min sketch is merged from all partitions' sketches of window anchors.
It overestimates counts, so only windows that it takes for repeated are
grouped, and grouping them exactly finds all that truly repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.keep import keep
from roomledger.llm.repeats import Unit, ids_and_texts, repeated_anchors, repeated_runs, single_windows, without_repeats


def remove_repeated_passages(documents: DataFrame, window: int = 50, with_kept: bool = True) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256, n_spans, kept (the remaining text).

    A word goes when a window of ``window`` words that covers it also starts in
    a document with a smaller id; windows are judged on the texts as given.
    Null texts are empty. Rows without an id keep all words and take none from
    others; rows that share an id never take words from each other.
    """
    rows = ids_and_texts(documents)
    unit = Unit(words=True, length=window, gram=min(16, window)).fitted(rows)
    twice = repeated_anchors(rows, unit)
    runs = keep(repeated_runs(rows, unit, twice), "passages")
    # Equal runs are counted before they meet, so a passage that a third of all
    # documents share costs one row per task; the joins can split such keys.
    contents = keep(runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("first_doc")), "passages")
    several = contents.groupBy("anchor").count().filter("count > 1").select("anchor")
    unsettled = contents.join(several, "anchor", "left_semi").select("run", F.col("first_doc").alias("doc_id"))
    windows = keep(single_windows(rows, unit, unsettled), "passages")
    first_windows = windows.groupBy("anchor", "run").agg(F.min("doc_id").alias("first_doc"))
    removed = [
        found.join(first, ["anchor", "run"]).filter("doc_id > first_doc").select("doc_id", "place")
        for found, first in ((runs, contents), (windows, first_windows))
    ]
    return without_repeats(rows, removed[0].unionByName(removed[1]), unit, with_kept).select(
        "doc_id", F.col("n").alias("n_words"), "n_removed", "kept_sha256", "n_spans", F.col("kept").cast("string").alias("kept")
    )


def deduplicate_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages seen in earlier ones are gone."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(documents, with_kept=False).drop("kept")
