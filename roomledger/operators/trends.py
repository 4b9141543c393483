"""Trends over the published reports: period changes, seasonality, ranks.

Inputs are report-sized (one row per month, quarter or room), so the
self-joins and windows here work on a few hundred rows whatever the feeds'
size. Comparisons with an earlier period join on the exact earlier key
(``add_months``) rather than taking the previous row, so a gap gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import fiscal_year_start, ntz, quarter_start, ratio


def _shifted(monthly: DataFrame, months: int) -> DataFrame:
    """The monthly rows keyed by the month they are ``months`` before."""
    return monthly.select(
        F.add_months(F.col("month").cast("date"), months).cast("timestamp_ntz").alias("month"),
        F.col("total_revenue").alias("_prev_revenue"),
        F.col("total_bookings").alias("_prev_bookings"),
    )


def _change_pct(current: str, previous: str):
    return ratio(F.col(current) - F.col(previous), F.col(previous))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Change from the previous calendar month and the mean monthly change of the
    July-June year; NULL across a missing month."""
    rows = monthly.filter(F.col("month").isNotNull())
    joined = rows.join(_shifted(rows, 1), "month", "left")
    change = (F.col("total_revenue") - F.col("_prev_revenue")).cast("decimal(22,2)")
    per_year = Window.partitionBy(fiscal_year_start("month"))
    out = joined.select(
        "month",
        change.alias("revenue_change"),
        _change_pct("total_revenue", "_prev_revenue").alias("revenue_pct"),
        _change_pct("total_bookings", "_prev_bookings").alias("bookings_pct"),
    )
    return out.withColumn(
        "avg_change_in_year", F.avg(F.col("revenue_change").cast("double")).over(per_year)
    )


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Change from the same month one year earlier; NULL when it is absent or zero."""
    rows = monthly.filter(F.col("month").isNotNull())
    joined = rows.join(_shifted(rows, 12), "month", "left")
    return joined.select(
        "month",
        _change_pct("total_revenue", "_prev_revenue").alias("revenue_pct"),
        _change_pct("total_bookings", "_prev_bookings").alias("bookings_pct"),
    )


def seasonality(monthly: DataFrame) -> DataFrame:
    """Calendar months ranked by mean revenue, with a seasonal index (mean of the
    month over the mean of all months)."""
    rows = monthly.filter(F.col("month").isNotNull() & F.col("total_revenue").isNotNull()).withColumn(
        "_overall", F.avg(F.col("total_revenue").cast("double")).over(Window.partitionBy())
    )
    by_month = rows.groupBy(F.month("month").cast("int").alias("month_of_year")).agg(
        F.avg(F.col("total_revenue").cast("double")).alias("avg_revenue"),
        F.first("_overall").alias("_overall"),
    )
    ranked = Window.orderBy(F.col("avg_revenue").desc())
    return by_month.select(
        "month_of_year",
        "avg_revenue",
        F.try_divide(F.col("avg_revenue"), F.col("_overall")).alias("seasonal_index"),
        F.rank().over(ranked).cast("int").alias("rank"),
    )


def quarterly_location_trend(locations: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Quarterly revenue per site from the site report, change on the previous
    quarter, rank within the quarter and the current run of falls."""
    sites = [s.lower() for s in rules.sites]
    long = locations.unpivot("month", sites, "location", "value")
    quarterly = (
        long.filter(F.col("value").isNotNull())
        .groupBy("location", quarter_start("month").alias("quarter"))
        .agg(F.sum("value").cast("decimal(31,2)").alias("revenue"))
    )
    previous = quarterly.select(
        "location",
        F.add_months("quarter", 3).alias("quarter"),
        F.col("revenue").alias("_prev"),
    )
    joined = quarterly.join(previous, ["location", "quarter"], "left")
    fell = F.coalesce(F.col("revenue") < F.col("_prev"), F.lit(False))
    by_site = Window.partitionBy("location").orderBy("quarter")
    with_run = joined.withColumn("_fell", fell).withColumn(
        "_run", F.sum(F.when(F.col("_fell"), 0).otherwise(1)).over(by_site)
    )
    in_run = Window.partitionBy("location", "_run").orderBy("quarter")
    return with_run.select(
        "location",
        "quarter",
        "revenue",
        ratio(F.col("revenue") - F.col("_prev"), F.col("_prev")).alias("change_pct"),
        F.rank().over(Window.partitionBy("quarter").orderBy(F.col("revenue").desc())).cast("int").alias("rank"),
        F.when(F.col("_fell"), F.row_number().over(in_run) - 1).otherwise(0).cast("int").alias("decline_streak"),
    )


def rank_rooms(rooms: DataFrame) -> DataFrame:
    """Rank rooms within each period by revenue and by live bookings (ties share)."""
    per_period = Window.partitionBy("period")
    return rooms.select(
        "escape_room",
        "location",
        "period",
        "total_revenue",
        "total_bookings",
        F.rank().over(per_period.orderBy(F.col("total_revenue").desc_nulls_last())).cast("int").alias("revenue_rank"),
        F.rank().over(per_period.orderBy(F.col("total_bookings").desc_nulls_last())).cast("int").alias("popularity_rank"),
    )


def revenue_amounts(corrected_bookings: DataFrame, assigned_sales: DataFrame) -> DataFrame:
    """Both feeds as one stream of ``(ts, location, amount)``."""
    return corrected_bookings.select(
        F.col("start_time").alias("ts"), "location", F.col("corrected_total_net").alias("amount")
    ).unionByName(
        assigned_sales.select(F.col("date").alias("ts"), "location", F.col("corrected_total_net").alias("amount"))
    )


def period_revenue_change(amounts: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Revenue of the twelve months from the cutoff against the twelve before, per
    site and overall (the total includes amounts without a site)."""
    cutoff = ntz(rules.cutoff)
    prior_start = F.add_months(F.lit(rules.cutoff.date()), -12).cast("timestamp_ntz")
    current_end = F.add_months(F.lit(rules.cutoff.date()), 12).cast("timestamp_ntz")
    ts = F.col("ts")
    in_prior = (ts >= prior_start) & (ts < cutoff)
    in_current = (ts >= cutoff) & (ts < current_end)
    zero = F.lit(0).cast("decimal(21,2)")
    grouped = amounts.rollup("location").agg(
        F.grouping("location").alias("_total"),
        F.coalesce(F.sum(F.when(in_prior, F.col("amount"))).cast("decimal(21,2)"), zero).alias("prior"),
        F.coalesce(F.sum(F.when(in_current, F.col("amount"))).cast("decimal(21,2)"), zero).alias("current"),
    )
    kept = grouped.filter((F.col("_total") == 1) | F.col("location").isNotNull())
    change = (F.col("current") - F.col("prior")).cast("decimal(22,2)")
    return kept.select(
        F.when(F.col("_total") == 0, F.col("location")).alias("location"),
        (F.col("_total") == 1).alias("is_total"),
        F.col("prior").cast("decimal(21,2)").alias("prior"),
        F.col("current").cast("decimal(21,2)").alias("current"),
        change.alias("change"),
        ratio(change, F.col("prior")).alias("change_pct"),
    )


def popularity_revenue_correlation(rooms: DataFrame) -> DataFrame:
    """Pearson correlation of live bookings and revenue across rooms, per period.

    Written as population covariance over the product of population standard
    deviations with ``try_divide``, so a constant series gives NULL instead of
    an error.
    """
    rows = rooms.filter(F.col("total_bookings").isNotNull() & F.col("total_revenue").isNotNull())
    b = F.col("total_bookings").cast("double")
    r = F.col("total_revenue").cast("double")
    grouped = rows.groupBy("period").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rooms"),
        F.covar_pop(b, r).alias("_cov"),
        F.stddev_pop(b).alias("_sb"),
        F.stddev_pop(r).alias("_sr"),
    )
    denominator = F.col("_sb") * F.col("_sr")
    return grouped.select(
        "period",
        "n_rooms",
        F.when(
            (F.col("n_rooms") >= 2) & (denominator > 0), F.try_divide(F.col("_cov"), denominator)
        ).alias("correlation"),
    )
