"""From raw documents to packed training sequences, in stages.

Every stage takes the documents that the one before it kept. Unreadable
languages go first, then near copies, documents that hold benchmark items and
the secrets in what is left; packing ends the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.decontamination import drop_contaminated
from roomledger.llm.keep import keep
from roomledger.llm.language_id import UNKNOWN, predict, train
from roomledger.llm.near_dedup import near_duplicates
from roomledger.llm.packing import pack_documents
from roomledger.llm.secrets import redact_secrets
from roomledger.llm.tokenizing import tokenizer_definition


def free_names(docs: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, longer ones where the table has such columns itself."""
    taken = {c.lower() for c in docs.columns}
    free = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters. The model gives each of them the nearest language it
    learned, so texts in other languages stay too."""
    model = train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language, share = free_names(docs, "lang_pred", "score")
    return predict(docs, model, (language, share)).filter(F.col(language) != UNKNOWN).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows that repeat an id and its text are one document. Texts without an id
    are told apart by their hash, which comes after all usual ids.
    """
    by_text = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    key, digest = free_names(docs, "_key", "_text")
    keyed = docs.withColumns({key: F.coalesce(F.col("doc_id").cast("long"), by_text), digest: F.sha2("text", 256)})
    copies = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).filter("not kept")
    kept = keyed.join(copies.select(F.col("doc_id").alias(key)), key, "left_anti")
    return kept.dropDuplicates([key, digest]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes among the training sequences."""
    return pack_documents(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again.

    Other columns of the table pass through to the last stage unchanged,
    whatever their names. Texts that are null or without a letter go in the
    first stage; rows that repeat an id and its text, and equal texts without
    an id, count as one. An empty table gives no rows.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
