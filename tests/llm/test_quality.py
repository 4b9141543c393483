"""Text statistics against plain Python, and learned rules on planted and held-out labels."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from roomledger.llm.quality import COUNTS, judge_quality, text_statistics


def _plain(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)]


def test_counts_equal_plain_python(spark, odd_dir):
    # Made-up texts besides the odd table: repeats that overlap, touch and stand apart.
    texts = [None, "", " \n\t ", "a " * 40, "a b c d e f g h " * 2, "x\nx\nx \n\n\ny", "é# 🙂$ <b>\x0b\x0c|", "w" * 300_000]
    texts += ["a b c d e f g h i j k a b c d e f g h z a b c d e f g h i"]
    texts += [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [r[c] for c in COUNTS] for r in text_statistics(docs).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}


def test_learns_to_tell_low_quality(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    # Learn from two thirds of the labels and judge the rest.
    held = F.pmod(F.xxhash64(F.col("doc_id") + 1), F.lit(3)) == 0
    out, rules = judge_quality(docs, labels.filter(~held))
    seen = out.join(labels.filter(held), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in seen.collect()}
    print([" and ".join(map(str, r)) for r in rules], kept)
    assert rules and kept[1] > 0.97 and kept[0] < 0.2


def test_without_labels_only_the_base_rules_decide(spark):
    docs = spark.createDataFrame([(1, "one " * 5, 1), (None, " ".join(map(str, range(30))), 1), (3, None, 1)], "doc_id long, text string, low int")
    out, rules = judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert not rules and {r.doc_id: r.kept for r in out.collect()} == {1: False, None: True, 3: False}
    assert judge_quality(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))[0].count() == 0
