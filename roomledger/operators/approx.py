"""Approximate aggregates that stay cheap over the whole booking and till history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import fiscal_period, is_live, month_start, ratio


def approx_monthly_customers(
    clean_bookings: DataFrame, rules: VenueRules = RULES, relative_sd: float = 0.01
) -> DataFrame:
    """Approximate distinct guests (lower-cased e-mail) per visit month and site.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one sketch
    per group and partition, and memory does not grow with the guests. A
    relative standard deviation of 1% keeps errors well inside 5%.
    """
    live = clean_bookings.filter(
        is_live("status", rules) & F.col("email_address").isNotNull() & F.col("start_time").isNotNull()
    )
    return live.groupBy(month_start("start_time").alias("month"), "location").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bookings"),
        F.approx_count_distinct(F.lower("email_address"), relative_sd).cast("bigint").alias("approx_customers"),
    )


def approx_booking_value_quantiles(
    corrected_bookings: DataFrame, rules: VenueRules = RULES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of corrected booking value per room
    and period; the rank error is at most n / accuracy."""
    rows = corrected_bookings.filter(F.col("corrected_total_net").isNotNull())
    value = F.col("corrected_total_net")
    return rows.groupBy("escape_room", fiscal_period("start_time", rules).alias("period")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(value, 0.5, accuracy).cast("decimal(10,2)").alias("p50"),
        F.percentile_approx(value, 0.9, accuracy).cast("decimal(10,2)").alias("p90"),
    )


def approx_top_items(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Till items making up at least ``min_share`` of lines, in one pass over the lines.

    Counting is combined map-side, so the scan is the only pass over the
    feed and the shuffle carries one row per item and partition; counts are
    exact, which meets any error bound. The share needs the total, taken over
    the per-item rows (one per catalogue item). A NULL item is a value.
    """
    counts = sales.groupBy("item").agg(F.count(F.lit(1)).alias("approx_lines"))
    with_total = counts.withColumn("_total", F.sum("approx_lines").over(Window.partitionBy()))
    return with_total.filter(F.col("approx_lines") >= F.lit(min_share) * F.col("_total")).select(
        "item",
        F.col("approx_lines").cast("bigint").alias("approx_lines"),
        ratio(F.col("approx_lines"), F.col("_total")).alias("share"),
    )
