"""Secret scans that link the parts of credentials.

Three kinds of span are secrets by themselves: assigned passwords and keys,
cloud access ids and long hex strings. Identifiers, endpoints, short passwords
and key-like strings are weak on their own; they are reported only where a
complementary part stands close by: a secret next to an identifier or an
endpoint. Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.keep import keep

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Patterns of spans that are reported in any case, in the order of their kinds.
BASE = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
SHORTEST_VALUE = 8
#: Patterns of parts that need a complement: kind, role and pattern.
WEAK = {
    "identifier": r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
    "endpoint": r"(?i:https?|s3|jdbc:[a-z0-9]+|ftp|redis|mongodb)://[A-Za-z0-9_.:/@?&=%-]{4,}",
    "pin": r"""(?i:password|passwd|secret|token|api_?key|pwd|pass)["']?\x20*[:=]\x20*["']?[^\x20\x09-\x0D"']{4,}""",
    "key": r"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
}
#: Kinds that are the secret half of a credential; access ids, identifiers and endpoints are the other.
SECRET_HALF = ("assign", "hex", "pin", "key")
ORDER = {kind: n for n, kind in enumerate([*BASE, *WEAK])}
SPAN = "struct<start:int,rank:int,end:int,kind:string>"
SPANS = f"array<{SPAN}>"
#: Items of a list that are added before the list is copied.
BLOCK = 256


def folded(
    items: Column,
    item_type: str,
    start: Column,
    step: Callable[[Column, Column, Column], tuple[Column, Column]],
    enter: Callable[[Column, Column], Column] = lambda value, block: value,
) -> Column:
    """A list made by walking over ``items`` with a running value that begins as ``start``.

    ``step`` gives the list with what an item adds, and the next value. Lists
    grow in blocks, so long ones are not copied for every item; ``enter`` may
    change the value where a block of items begins.
    """
    def state(found: Column, value: Column) -> Column:
        return F.struct(found.alias("found"), value.alias("value"))

    none = F.array().cast(f"array<{item_type}>")

    def walk(own: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(own) - 1) / BLOCK).cast("int")), lambda n: F.slice(own, n * BLOCK + 1, BLOCK)
        )
        return F.aggregate(blocks, state(none, start), lambda done, block: F.aggregate(
            block, state(none, enter(done["value"], block)), lambda now, item: state(*step(now["found"], now["value"], item)),
            lambda now: state(F.concat(done["found"], now["found"]), now["value"]),
        ))

    # As an element of a list, the items are worked out once and not for each use.
    return F.get(F.transform(F.array(items), lambda own: F.when(F.size(own) > 0, walk(own)).otherwise(state(none, start))), F.lit(0))


def pattern_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern as (start, rank, end, kind), in code points.

    The stretches between matches come from splitting at the same pattern, so
    each start is the length of all that lies before it.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if kind == "assign" else matches
    between = F.transform(F.split(text, pattern, -1), F.length)
    pieces = F.arrays_zip(between.alias("skip"), matches.alias("match"), values.alias("value"))
    pieces = F.filter(pieces, lambda p: p["match"].isNotNull())

    def add(found: Column, at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + piece["skip"]
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(ORDER[kind]).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        if kind == "assign":
            return F.when(F.length(piece["value"]) >= SHORTEST_VALUE, F.array_append(found, span)).otherwise(found), end
        return F.array_append(found, span), end

    spans = folded(pieces, SPAN, F.lit(0), add)["found"]
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(documents: DataFrame, scope: int = 300) -> DataFrame:
    """Per document: doc_id, text_key, base (sorted spans), linked (weak spans with a complement).

    Parts complement each other when at most ``scope`` characters lie between
    them. Parts meet in an interval join on stretches of that length, so a
    part is compared with its neighbourhood only, however long the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.select(F.col("doc_id"), text.alias("text")).select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.array_sort(F.concat(*(pattern_spans(F.col("text"), k, p) for k, p in BASE.items()))).alias("base"),
        F.concat(*(pattern_spans(F.col("text"), k, p) for k, p in WEAK.items())).alias("weak"),
    )
    found = keep(found, "secrets")

    def parts(of: DataFrame, spans: str) -> DataFrame:
        return of.filter(F.size(spans) > 0).select("doc_id", "text_key", F.explode(spans).alias("part")).distinct()

    weak = parts(found, "weak").withColumn("near", F.explode(_stretches(F.col("part"), scope, 1)))
    every = parts(found.filter(F.size("weak") > 0).withColumn("all", F.concat("base", "weak")), "all")
    every = every.select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("part").alias("_other"),
        F.explode(_stretches(F.col("part"), scope, 0)).alias("_near"),
    )
    part, other = F.col("part"), F.col("_other")
    linked = weak.join(
        every,
        F.col("doc_id").eqNullSafe(F.col("_doc"))
        & (F.col("text_key") == F.col("_key"))
        & (F.col("near") == F.col("_near"))
        & (part["kind"].isin(*SECRET_HALF) != other["kind"].isin(*SECRET_HALF))
        & (other["start"] - part["end"] <= scope)
        & (part["start"] - other["end"] <= scope),
        "left_semi",
    )
    linked = linked.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(
        F.array_sort(F.collect_set("part")).alias("linked")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    return found.join(linked, same, "left").select(
        "doc_id", "text_key", "base", F.coalesce("linked", F.array().cast(SPANS)).alias("linked")
    )


def _stretches(part: Column, scope: int, around: int) -> Column:
    """Numbers of the stretches of ``scope`` characters that a part touches, or lies next to."""
    first = (part["start"] / scope).cast("int") - around
    return F.sequence(first, (part["end"] / scope).cast("int") + around)


def find_secrets(documents: DataFrame, scope: int = 300) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    Whole texts are scanned; null counts as empty. spans lists kind:start:end
    by start, ends exclusive; base_sha256 is the digest of the list of base
    spans alone. Repeated rows and null ids keep their rows; other columns are
    ignored.
    """
    base = F.col("base")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in BASE]
    counts = [(F.size(base) - n).cast("long").alias(f"n_{kind}") for n, kind in zip(counts, BASE)]
    return scan(documents, scope).select(
        F.col("doc_id").cast("long"),
        *counts,
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat(base, "linked"))).alias("spans"),
    )


def redact_secrets(documents: DataFrame, scope: int = 300, mark: str = "[REDACTED]") -> DataFrame:
    """The documents with every found span replaced by ``mark``; other columns stay.

    Overlapping spans become one mark. Null texts stay null.
    """
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
    found = scan(documents, scope).filter(F.size("base") + F.size("linked") > 0).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"),
        F.array_sort(F.concat("base", "linked")).alias("_spans"),
    ).distinct()
    text = F.col("row")["text"]

    def place(at: Column, base: Column, stretch: Column) -> Column:
        return F.struct(at.alias("at"), base.alias("base"), stretch.alias("stretch"))

    def enter(now: Column, spans: Column) -> Column:
        # Finding a character means counting from the start, so that is done once for each block.
        length = F.array_max(F.transform(spans, lambda s: s["end"])) - now["at"]
        return place(now["at"], now["at"], F.substring(text, now["at"] + 1, length))

    def cut(pieces: Column, now: Column, span: Column) -> tuple[Column, Column]:
        kept = F.array(F.substring(now["stretch"], now["at"] - now["base"] + 1, span["start"] - now["at"]), F.lit(mark))
        pieces = F.when(span["start"] >= now["at"], F.concat(pieces, kept)).otherwise(pieces)
        return pieces, place(F.greatest(now["at"], span["end"]), now["base"], now["stretch"])

    done = folded(F.col("_spans"), "string", place(F.lit(0), F.lit(0), F.lit("")), cut, enter)
    redacted = F.get(F.transform(
        F.array(done), lambda d: F.concat(F.array_join(d["found"], ""), F.substring(text, d["value"]["at"] + 1, F.length(text)))
    ), F.lit(0))
    same = F.col("row")["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_key"))
    text = F.when(F.col("_spans").isNotNull(), redacted).otherwise(text)
    return rows.join(found, same, "left").select(
        *((text if c == "text" else F.col("row").getField(c)).alias(c) for c in documents.columns)
    )


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents table, to keep credentials out of training text."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
