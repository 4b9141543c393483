"""What a site earns before and after one of its rooms opens or closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules


def room_changes(periods: DataFrame, days: int, rules: VenueRules = RULES) -> DataFrame:
    """escape_room, change and day: rooms ``opened`` on their first day and ``closed`` on
    the day after their last one, where ``days`` days on both sides lie in the span."""
    opened = periods.select("escape_room", F.lit("opened").alias("change"), F.col("start_date").alias("day"))
    closed = periods.select("escape_room", F.lit("closed").alias("change"), F.date_add("end_date", 1).alias("day"))
    first, last = (F.lit(end.date()) for end in (rules.span_start, rules.span_end))
    return opened.unionByName(closed).filter(F.col("day").between(F.date_add(first, days), F.date_sub(last, days))).distinct()


def _around(totals: DataFrame, keys: list[str], changes: DataFrame, days: int) -> DataFrame:
    """changes with ``before`` and ``after``: sums over the days before and from the day on.

    The days of changes join the daily totals as rows without money, so one
    window over days serves all of them and nothing is joined by range.
    """
    marks = changes.select(*keys, "day").distinct().withColumn("marked", F.lit(True))
    rows = totals.unionByName(marks, allowMissingColumns=True)
    by_day = Window.partitionBy(*keys).orderBy(F.unix_date("day"))

    def total(first: int, last: int) -> Column:
        return F.coalesce(F.sum("amount").over(by_day.rangeBetween(first, last)), F.lit(0).cast("decimal(20,2)"))

    sums = rows.select(*keys, "day", "marked", total(-days, -1).alias("before"), total(0, days - 1).alias("after"))
    return changes.join(sums.filter("marked").drop("marked"), [*keys, "day"])


def room_opening_effect(
    corrected_bookings: DataFrame, assigned_sales: DataFrame, periods: DataFrame, days: int = 90, rules: VenueRules = RULES
) -> DataFrame:
    """Revenue of a room and of the rest of its site, ``days`` days before and after each change.

    One row per change and site where the room was ever booked. The rest of
    the site is its other bookings, those without a room included, and the till
    lines placed there. Cancelled bookings count; sums of nothing are 0.00.
    If the room gains what the others lose, guests only moved.
    """
    booked = corrected_bookings.filter(F.col("location").isNotNull())
    rooms = booked.groupBy("escape_room", "location", F.col("start_time").cast("date").alias("day"))
    # A few rows for each day: everything after this is small.
    rooms = rooms.agg(F.sum("corrected_total_net").alias("amount"))
    till = assigned_sales.filter(F.col("location").isNotNull()).groupBy("location", F.col("date").cast("date").alias("day"))
    sites = rooms.select("location", "day", "amount").unionByName(till.agg(F.sum("corrected_total_net").alias("amount")))
    sites = sites.groupBy("location", "day").agg(F.sum("amount").cast("decimal(20,2)").alias("amount"))
    rooms = rooms.withColumn("amount", F.col("amount").cast("decimal(20,2)"))
    changes = room_changes(periods, days, rules).join(rooms.select("escape_room", "location").distinct(), "escape_room")
    own = _around(rooms, ["escape_room", "location"], changes, days)
    own = own.withColumnsRenamed({"before": "room_before", "after": "room_after"})
    both = _around(sites, ["location"], own, days)
    return both.select(
        "escape_room", "change", "day", "location",
        *(F.col(f"room_{x}").cast("decimal(20,2)").alias(f"room_{x}") for x in ("before", "after")),
        *((F.col(x) - F.col(f"room_{x}")).cast("decimal(21,2)").alias(f"others_{x}") for x in ("before", "after")),
    )
