"""Quality rules learned as decision lists over text statistics.

Statistics of whole texts are plain column expressions. From labelled
documents, sequential covering learns an ordered list of rules for texts of
low quality: a rule grows by the threshold that best separates low from good
texts among those it still covers, is cut back on documents it was not grown
on, and the texts that it catches leave before the next rule is learned. The
list becomes one conditional expression that anyone can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.keep import keep

SPACE = r"[\t-\r ]"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["n_words", "mean_word", "symbol_rate", "dup_line_rate", "repeat_rate", "capital_rate", "distinct_rate"]


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id with the counts and measures that rules are made of, one row per input row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\t-\r ]"))
    symbols = text.rlike(r"[#*$%&|<>]")
    staged = (
        documents.select(F.col("doc_id").cast("long"), text.alias("text"))
        .select(
            "doc_id",
            F.filter(F.split("text", SPACE + "+", -1), lambda w: w != "").alias("words"),
            F.when(symbols, F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).otherwise(0).alias("n_symbols"),
            lines.alias("lines"),
        )
        .select(
            "doc_id",
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.size("lines").alias("n_lines"),
            F.aggregate("words", F.lit(0), lambda n, w: n + F.length(w)).alias("word_chars"),
            F.size(F.filter("words", lambda w: (w == F.upper(w)) & (w != F.lower(w)))).alias("n_capital"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
        )
        .withColumn(
            "windows",
            F.when(
                F.size("words") >= WINDOW,
                F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
            ).otherwise(F.array().cast("array<long>")),
        )
        .withColumn(
            "ordered",
            # Only texts with a repeated window need their windows in order.
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
            ).otherwise(F.array().cast("array<struct<hash:long,at:int>>")),
        )
        .withColumn(
            "repeated",
            F.array_sort(F.transform(
                F.filter(
                    "ordered",
                    lambda w, i: F.coalesce(F.get("ordered", i - 1)["hash"] == w["hash"], F.lit(False))
                    | F.coalesce(F.get("ordered", i + 1)["hash"] == w["hash"], F.lit(False)),
                ),
                lambda w: w["at"],
            )),
        )
        .withColumn("n_words", F.size("words"))
    )
    covered = F.aggregate(
        F.transform("repeated", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, own: total + own,
    )
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return staged.withColumn("n_repeat_words", covered).select(
        "doc_id",
        *(F.col(c).cast("long") for c in COUNTS),
        per_word("word_chars").alias("mean_word"),
        per_word("n_symbols").alias("symbol_rate"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_rate"),
        per_word("n_repeat_words").alias("repeat_rate"),
        per_word("n_capital").alias("capital_rate"),
        (F.size(F.array_distinct("words")) / F.greatest("n_words", F.lit(1))).alias("distinct_rate"),
    )


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    covered = F.lit(True)
    for condition in rule:
        covered = covered & condition.column()
    return covered


def verdict(rules: list[Rule]) -> Column:
    """True for texts that no rule of the ordered list rejects."""
    if not rules:
        return F.lit(True)
    chain = F.when(covers(rules[0]), False)
    for rule in rules[1:]:
        chain = chain.when(covers(rule), False)
    return chain.otherwise(True)


def _counts_by_bin(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, int], list[int]]:
    """[good, low] texts by measure and number of thresholds reached; few rows at any size."""
    reached = [
        F.struct(F.lit(m).alias("measure"), sum(((F.col(m) >= t).cast("int") for t in c), F.lit(0)).alias("bin"))
        for m, c in cuts.items()
    ]
    found = (
        rows.select("low", F.explode(F.array(*reached)).alias("at"))
        .groupBy("at.measure", "at.bin")
        .agg(F.sum(F.lit(1) - F.col("low")).alias("good"), F.sum("low").alias("low"))
    )
    return {(r.measure, r.bin): [r.good, r.low] for r in found.collect()}


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the largest information gain over the covered rows."""
    bins = _counts_by_bin(rows, cuts)
    measure = next(iter(cuts))
    good, low = (sum(v[k] for (m, _), v in bins.items() if m == measure) for k in (0, 1))
    best, gain = None, 0.0
    for m, thresholds in cuts.items():
        for i, threshold in enumerate(thresholds):
            for above in (True, False):
                own = [v for (name, b), v in bins.items() if name == m and (b > i) == above]
                g, n = sum(v[0] for v in own), sum(v[1] for v in own)
                if n and (here := n * (math.log2(n / (n + g)) - math.log2(low / (low + good)))) > gain + 1e-9:
                    best, gain = Condition(m, above, threshold), here
    return best


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 4, precision: float = 0.9, least: int = 5
) -> list[Rule]:
    """Ordered rules for low texts from rows of measures and ``low`` (1 or 0).

    Two thirds of the rows, by id hash, grow a rule; the others prune it. A
    rule is accepted when at least ``precision`` of the texts it catches among
    the others are low, and at least ``least`` are. Only counts per measure
    and threshold reach the driver.
    """
    rows = labelled.withColumn("grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0)
    grown = rows.filter("grow")
    at = [i / 20 for i in range(1, 20)]
    low_only = grown.filter("low = 1").agg(*(F.percentile_approx(m, at, 1000).alias(m) for m in MEASURES)).first()
    all_rows = grown.agg(*(F.percentile_approx(m, at, 1000).alias(m) for m in MEASURES)).first()
    cuts = {m: sorted({*(low_only[m] or []), *(all_rows[m] or [])}) for m in MEASURES}
    rules: list[Rule] = []
    while len(rules) < max_rules and low_only[MEASURES[0]]:
        left = rows.filter(verdict(rules))
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition = _best_condition(left.filter("grow").filter(covers(rule)), cuts)
            if condition is None:
                break
            rule = (*rule, condition)
        if not rule:
            break
        tests = [covers(rule[: i + 1]).cast("int") for i in range(len(rule))]
        seen = left.filter("not grow").agg(
            *(F.sum(t * F.col("low")).alias(f"low{i}") for i, t in enumerate(tests)),
            *(F.sum(t).alias(f"all{i}") for i, t in enumerate(tests)),
        ).first()
        worth = [((seen[f"low{i}"] or 0) + 1) / ((seen[f"all{i}"] or 0) + 2) for i in range(len(rule))]
        size = max(range(len(rule)), key=lambda i: (round(worth[i], 3), -i))
        low, caught = seen[f"low{size}"] or 0, seen[f"all{size}"] or 0
        if low < least or low < precision * caught:
            break
        rules.append(rule[: size + 1])
    return rules


def judge_quality(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Per document the base counts, base_failed and kept; and the learned rules.

    ``labels`` has doc_id and quality (0 for low). Null texts count as empty.
    base_failed marks texts under 20 words or with over 30 percent of words in
    repeated windows of eight. Without labels only the base rules decide.
    """
    found = keep(text_statistics(documents), "quality")
    marked = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.min("quality") == 0).cast("int").alias("low")
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rules = learn_rules(keep(found.filter(~failed).join(marked, "doc_id"), "quality"))
    return found.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept")
    ), rules


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, by rules learned from rated ones."""
    return judge_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )[0]
