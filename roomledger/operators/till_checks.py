"""Checks of single till lines against what their item usually costs, and the reverse:
which item a line without one sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import ntz, ratio, round_money
from roomledger.functions.joins import broadcast_if
from roomledger.sources.sinks import cut_lineage

#: What a line's context is made of, from the closest description to none at all.
CONTEXTS = (
    ("gross_sales", "count", "tax", "discounts", "device_id", "hour"),
    ("gross_sales", "count", "tax", "discounts", "device_id"),
    ("gross_sales", "count", "tax", "discounts"),
    ("gross_sales", "count"),
    ("unit_price",),
    (),
)


def has_known_item(rules: VenueRules = RULES) -> Column:
    """The line names what it sold; never NULL."""
    return F.coalesce(~F.col("item").isin(rules.custom_amount_item, rules.unmapped_item), F.lit(False))


def unit_price() -> Column:
    """Gross per unit to cents; NULL without a positive count."""
    return round_money(F.when(F.col("count") > 0, F.col("gross_sales") / F.col("count"))).cast("decimal(10,2)")


def till_entry_errors(sales: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Till lines with missing tax or a price other than their item's usual one.

    Prices are counted for each item before any item is looked at whole, and
    lines meet a small table of items, so an item with a third of all lines
    stays spread over all tasks.
    """
    lines = sales.filter((F.col("net_sales") > 0) & has_known_item(rules)).withColumn("unit_price", unit_price())
    prices = lines.groupBy("item", "unit_price").agg(
        F.count(F.lit(1)).alias("n"), F.count("tax").alias("n_tax"), F.count_if(F.col("tax") > 0).alias("n_taxed")
    )
    usual = F.min(F.when(F.col("unit_price").isNotNull(), F.struct(-F.col("n"), F.col("unit_price").alias("price"))))
    items = prices.groupBy(F.col("item").alias("_item")).agg(
        usual["price"].alias("usual_price"), (F.sum("n_taxed") * 2 > F.sum("n_tax")).alias("_taxed")
    )
    joined = lines.join(broadcast_if(cut_lineage(items)), F.col("item") == F.col("_item"))
    missing = F.coalesce(F.col("_taxed") & (F.col("tax") == 0), F.lit(False))
    off = F.coalesce(F.col("unit_price") != F.col("usual_price"), F.lit(False))
    return joined.withColumns({"missing_tax": missing, "off_price": off}).filter("missing_tax or off_price").select(
        "date", "item", "count", "gross_sales", "tax", "transaction_id", "device_id",
        "unit_price", "usual_price", "missing_tax", "off_price",
    )


def suggest_items(
    sales: DataFrame, since: dt.datetime, least: int = 5, rules: VenueRules = RULES
) -> DataFrame:
    """Lines dated from ``since`` on, each with the item it most likely sold and a confidence.

    Learns from earlier lines with a known item how often each item was sold in
    a context: amounts, tax, device and hour. A line takes the commonest item of
    the closest context that at least ``least`` learned lines share (ties by
    name). Confidence is that item's share there, a little less where few
    lines share it. The line's own item and category play no part.
    """
    described = sales.withColumns({"unit_price": unit_price(), "hour": F.hour("date")})
    learned = described.filter((F.col("date") < ntz(since)) & has_known_item(rules))
    # The closest contexts once; each wider one is counted from them.
    parts = sorted({part for context in CONTEXTS for part in context})
    counts = cut_lineage(learned.groupBy("item", *parts).agg(F.count(F.lit(1)).alias("n")))
    lines = described.filter(F.col("date") >= ntz(since))
    found = []
    for nth, context in enumerate(CONTEXTS):
        key = F.struct(*(F.col(part) for part in context), F.lit(nth)).alias(f"_context{nth}")
        sold = counts.groupBy(key, "item").agg(F.sum("n").alias("n")).groupBy(f"_context{nth}")
        best = sold.agg(F.min(F.struct(-F.col("n"), F.col("item"))).alias("best"), F.sum("n").alias("all"))
        best = best.filter(F.col("all") >= (least if context else 1)).select(
            f"_context{nth}", F.struct(F.col("best.item").alias("item"), ratio(-F.col("best.col1"), F.col("all") + 1).alias("share")).alias(f"_best{nth}")
        )
        lines = lines.withColumn(f"_context{nth}", key).join(broadcast_if(cut_lineage(best)), f"_context{nth}", "left")
        found.append(F.col(f"_best{nth}"))
    best = F.coalesce(*found)
    return lines.select(
        "date", "item", "count", "gross_sales", "transaction_id",
        best["item"].alias("suggested_item"), F.coalesce(best["share"], F.lit(0.0)).alias("confidence"),
    )


def suggestion_quality(suggested: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """One row: lines with a known item, how many suggestions were right, and their share."""
    known = suggested.filter(has_known_item(rules))
    right = F.count_if(F.col("item") == F.col("suggested_item"))
    return known.agg(F.count(F.lit(1)).alias("n_known"), right.alias("n_right")).withColumn(
        "share_right", ratio(F.col("n_right"), F.col("n_known"))
    )
