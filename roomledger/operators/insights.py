"""Operational breakdowns of both feeds: demand, lead time, utilisation, items, devices.

Each is one grouped aggregation over a feed (partial aggregation before the
shuffle, so a hot group costs one row per partition), sometimes followed by a
join of two small summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import (
    fiscal_period,
    is_live,
    month_start,
    ratio,
    sum_in_cents,
    sum_or_zero,
    trim_spaces,
    wall_clock_micros,
)
from roomledger.functions.joins import broadcast_if

MONEY_SUM = "decimal(20,2)"


def party_size_distribution(
    corrected_bookings: DataFrame, categories: DataFrame, rules: VenueRules = RULES, *, small: bool | None = None
) -> DataFrame:
    """Live bookings per room category, site and party size, with the size's share."""
    cats = categories.select(
        F.col("escape_room").alias("_room"), F.col("booking_category").alias("_category")
    )
    live = corrected_bookings.filter(is_live("status", rules))
    joined = live.join(broadcast_if(cats, small), live["escape_room"] == cats["_room"], "left")
    grouped = joined.groupBy(
        F.coalesce(F.col("_category"), F.lit("Unlisted")).alias("booking_category"),
        "location",
        "participants",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bookings"),
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("revenue"),
    )
    per_group = Window.partitionBy("booking_category", "location")
    return grouped.select(
        "booking_category",
        "location",
        "participants",
        "n_bookings",
        ratio(F.col("n_bookings"), F.sum("n_bookings").over(per_group)).alias("share"),
        "revenue",
    )


def hourly_demand(corrected_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Live bookings, players and revenue by site, weekday (1 = Monday) and start hour."""
    live = corrected_bookings.filter(is_live("status", rules) & F.col("start_time").isNotNull())
    return live.groupBy(
        "location",
        (F.weekday("start_time") + F.lit(1)).cast("int").alias("day_of_week"),
        F.hour("start_time").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bookings"),
        F.sum("participants").cast("bigint").alias("players"),
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("revenue"),
    )


def booking_lead_time(clean_bookings: DataFrame) -> DataFrame:
    """Hours between entering a booking and the visit, per site and visit month.

    The difference is taken on wall-clock values, so it does not depend on
    the session time zone. Negative means entered after the visit.
    """
    lead = (wall_clock_micros("start_time") - wall_clock_micros("created")) / F.lit(3_600_000_000.0)
    rows = clean_bookings.filter(
        F.col("created").isNotNull() & F.col("start_time").isNotNull()
    ).select("location", month_start("start_time").alias("month"), lead.alias("lead_hours"))
    return rows.groupBy("location", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("lead_hours").alias("avg_lead_hours"),
        F.min("lead_hours").alias("min_lead_hours"),
        F.max("lead_hours").alias("max_lead_hours"),
        F.count(F.when(F.col("lead_hours") < 0, F.lit(1))).cast("bigint").alias("n_after_visit"),
    )


def open_days(periods: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """One row per room and day of the span on which the room was open.

    Each period is clipped to the span and expanded to days; overlapping
    periods of a room give a day once. The result is bounded by rooms times
    the days of the span, whatever the feeds' size.
    """
    first = F.lit(rules.span_start.date())
    last = F.date_sub(F.lit(rules.span_end.date()), 1)
    start = F.greatest(F.col("start_date"), first)
    end = F.least(F.coalesce(F.col("end_date"), last), last)
    return (
        periods.filter(F.col("start_date").isNotNull())
        .select("escape_room", start.alias("_from"), end.alias("_to"))
        .filter(F.col("_from") <= F.col("_to"))
        .select("escape_room", F.explode(F.sequence("_from", "_to")).alias("day"))
        .distinct()
    )


def room_utilization(
    clean_bookings: DataFrame, periods: DataFrame, rules: VenueRules = RULES, *, small: bool | None = None
) -> DataFrame:
    """Per room and month of the span: open days, live bookings, bookings per open
    day and live bookings on days the room was closed."""
    days = open_days(periods, rules)
    rooms = periods.select("escape_room").distinct()
    opened = days.groupBy("escape_room", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("open_days")
    )
    day = F.col("start_time").cast("date")
    live = (
        clean_bookings.filter(
            is_live("status", rules)
            & (day >= F.lit(rules.span_start.date()))
            & (day < F.lit(rules.span_end.date()))
        )
        .join(broadcast_if(rooms, small), "escape_room", "left_semi")
        .select("escape_room", day.alias("day"))
    )
    covered = days.withColumn("_open", F.lit(True))
    booked = (
        live.join(broadcast_if(covered), ["escape_room", "day"], "left")
        .groupBy("escape_room", F.trunc("day", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("live_bookings"),
            F.count(F.when(F.col("_open").isNull(), F.lit(1))).cast("bigint").alias("closed_bookings"),
        )
    )
    joined = opened.join(booked, ["escape_room", "month"], "full")
    n_open = F.coalesce(F.col("open_days"), F.lit(0)).cast("int")
    n_live = F.coalesce(F.col("live_bookings"), F.lit(0)).cast("bigint")
    return joined.select(
        "escape_room",
        "month",
        n_open.alias("open_days"),
        n_live.alias("live_bookings"),
        F.when(n_open > 0, ratio(n_live, n_open)).alias("bookings_per_open_day"),
        F.coalesce(F.col("closed_bookings"), F.lit(0)).cast("bigint").alias("closed_bookings"),
    )


def item_sales_by_month(corrected_sales: DataFrame) -> DataFrame:
    """Lines, units, gross, corrected revenue and refunds per till item and month."""
    refund = F.col("net_sales") < F.lit(0)
    return corrected_sales.groupBy("item", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum("count").cast("bigint").alias("units"),
        F.sum("gross_sales").cast(MONEY_SUM).alias("gross"),
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("corrected"),
        F.count(F.when(refund, F.lit(1))).cast("bigint").alias("n_refunds"),
        sum_or_zero(F.when(refund, F.col("net_sales"))).alias("refunded"),
    )


def device_activity(corrected_sales: DataFrame) -> DataFrame:
    """Lines, transactions, revenue and first and last use per till device and month."""
    return corrected_sales.groupBy("device_id", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_distinct("transaction_id").cast("bigint").alias("n_transactions"),
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("revenue"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
    )


def transaction_baskets(assigned_sales: DataFrame) -> DataFrame:
    """One row per till transaction: lines, items, totals, time, device and sites.

    A transaction has few lines, so its distinct items and sites are gathered
    as small sets in the same pass as the sums. Nearly as many rows are shuffled
    as there are transactions, so the sums are kept narrow.
    """
    return assigned_sales.groupBy("transaction_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.size(F.collect_set("item")).cast("bigint").alias("n_items"),
        sum_in_cents("gross_sales").alias("gross"),
        sum_in_cents("corrected_total_net").alias("corrected"),
        F.min("date").alias("first_time"),
        F.min("device_id").alias("device_id"),
        F.size(F.collect_set("location")).cast("bigint").alias("n_locations"),
        F.bool_or("is_mapped").alias("has_player_item"),
    )


def coupon_kind(coupons: Column) -> Column:
    """'none' for no coupon, 'empty' for an empty coupon, else 'code'."""
    return F.when(coupons.isNull(), F.lit("none")).when(coupons == F.lit(""), F.lit("empty")).otherwise(
        F.lit("code")
    )


def coupon_and_promotion_usage(corrected_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Bookings, live bookings, revenue and zero-value bookings per period, promotion
    and kind of coupon."""
    return corrected_bookings.groupBy(
        fiscal_period("start_time", rules).alias("period"),
        "promotion",
        coupon_kind(F.col("coupons")).alias("coupon_kind"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bookings"),
        F.count(F.when(is_live("status", rules), F.lit(1))).cast("bigint").alias("live_bookings"),
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("revenue"),
        F.count(F.when(F.col("corrected_total_net") == F.lit(0), F.lit(1))).cast("bigint").alias("zero_value"),
    )


def cancellation_rates_by_room(clean_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Cancellation and no-show rates per room and period (exact status spellings only)."""
    status = F.col("status")
    grouped = clean_bookings.groupBy("escape_room", fiscal_period("start_time", rules).alias("period")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bookings"),
        F.count(F.when(status == F.lit(rules.canceled_status), F.lit(1))).cast("bigint").alias("n_canceled"),
        F.count(F.when(status == F.lit(rules.no_show_status), F.lit(1))).cast("bigint").alias("n_no_show"),
        F.count(F.when(status.isNull(), F.lit(1))).cast("bigint").alias("n_unknown"),
    )
    return grouped.withColumns(
        {
            "cancel_rate": ratio(F.col("n_canceled"), F.col("n_bookings")),
            "no_show_rate": ratio(F.col("n_no_show"), F.col("n_bookings")),
        }
    )


def customer_lifetime_summary(corrected_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Per lower-cased e-mail: first and last live visit, live bookings, revenue,
    and distinct rooms and sites visited."""
    live = is_live("status", rules)
    return (
        corrected_bookings.filter(F.col("email_address").isNotNull())
        .groupBy(F.lower("email_address").alias("email"))
        .agg(
            F.min(F.when(live, F.col("start_time"))).alias("first_visit"),
            F.max(F.when(live, F.col("start_time"))).alias("last_visit"),
            F.count(F.when(live, F.lit(1))).cast("bigint").alias("live_bookings"),
            F.sum("corrected_total_net").cast(MONEY_SUM).alias("revenue"),
            F.count_distinct(F.when(live, trim_spaces("escape_room"))).cast("bigint").alias("n_rooms"),
            F.count_distinct(F.when(live, F.col("location"))).cast("bigint").alias("n_sites"),
        )
    )


def _null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on keys where NULL equals NULL; keys are coalesced."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = part if cond is None else cond & part
    joined = left.join(r, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[c for c in joined.columns if c not in keys and not c.startswith("_r_")],
    )


def site_scorecard(
    corrected_bookings: DataFrame, assigned_sales: DataFrame, rules: VenueRules = RULES
) -> DataFrame:
    """Per site and period: online and on-site revenue, live bookings and players."""
    live = is_live("status", rules)
    online = corrected_bookings.groupBy("location", fiscal_period("start_time", rules).alias("period")).agg(
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("_online"),
        F.count(F.when(live, F.lit(1))).cast("bigint").alias("_live"),
        F.sum(F.when(live, F.col("participants"))).cast("bigint").alias("_players"),
    )
    till = assigned_sales.groupBy("location", fiscal_period("date", rules).alias("period")).agg(
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("_on_site")
    )
    joined = _null_safe_full_join(online, till, ["location", "period"])
    zero = F.lit(0).cast(MONEY_SUM)
    online_rev = F.coalesce(F.col("_online"), zero)
    on_site_rev = F.coalesce(F.col("_on_site"), zero)
    return joined.select(
        "location",
        "period",
        online_rev.cast(MONEY_SUM).alias("online_revenue"),
        on_site_rev.cast(MONEY_SUM).alias("on_site_revenue"),
        (online_rev + on_site_rev).cast("decimal(21,2)").alias("total_revenue"),
        F.coalesce(F.col("_live"), F.lit(0)).cast("bigint").alias("live_bookings"),
        F.coalesce(F.col("_players"), F.lit(0)).cast("bigint").alias("players"),
    )


def week_start(ts: str) -> Column:
    """The Monday of a wall-clock timestamp's week, as a date (zone-free)."""
    day = F.col(ts).cast("date")
    return F.date_sub(day, F.weekday(day))


def weekly_site_revenue(
    corrected_bookings: DataFrame, assigned_sales: DataFrame, rules: VenueRules = RULES
) -> DataFrame:
    """Per week (Monday to Sunday) and site: online and on-site corrected revenue
    and live bookings, for staffing reviews finer than months.

    Online revenue follows the visit's start time and the booking's site; till
    revenue follows the line's time and its attributed site. Rows without a
    time are left out. Each feed is aggregated map-side to one row per week
    and site before the two small results are joined.
    """
    live = is_live("status", rules)
    online = (
        corrected_bookings.filter(F.col("start_time").isNotNull())
        .groupBy(week_start("start_time").alias("week_start"), "location")
        .agg(
            F.sum("corrected_total_net").cast(MONEY_SUM).alias("_online"),
            F.count(F.when(live, F.lit(1))).cast("bigint").alias("_live"),
        )
    )
    till = (
        assigned_sales.filter(F.col("date").isNotNull())
        .groupBy(week_start("date").alias("week_start"), "location")
        .agg(F.sum("corrected_total_net").cast(MONEY_SUM).alias("_on_site"))
    )
    joined = _null_safe_full_join(online, till, ["week_start", "location"])
    zero = F.lit(0).cast(MONEY_SUM)
    online_rev = F.coalesce(F.col("_online"), zero)
    on_site_rev = F.coalesce(F.col("_on_site"), zero)
    return joined.select(
        "week_start",
        "location",
        online_rev.alias("online_revenue"),
        on_site_rev.alias("on_site_revenue"),
        (online_rev + on_site_rev).cast("decimal(21,2)").alias("total_revenue"),
        F.coalesce(F.col("_live"), F.lit(0)).cast("bigint").alias("live_bookings"),
    )


def daily_revenue_reconciliation(corrected_bookings: DataFrame, assigned_sales: DataFrame) -> DataFrame:
    """Per day and site: recorded and corrected revenue of both feeds side by side."""
    online = (
        corrected_bookings.filter(F.col("start_time").isNotNull())
        .groupBy(F.col("start_time").cast("date").alias("day"), "location")
        .agg(
            F.sum("total_net").alias("_online_net"),
            F.sum("corrected_total_net").alias("_online_corrected"),
            F.count(F.lit(1)).alias("_n_bookings"),
        )
    )
    till = (
        assigned_sales.filter(F.col("date").isNotNull())
        .groupBy(F.col("date").cast("date").alias("day"), "location")
        .agg(
            F.sum("net_sales").alias("_till_net"),
            F.sum("corrected_total_net").alias("_till_corrected"),
            F.count(F.lit(1)).alias("_n_lines"),
        )
    )
    joined = _null_safe_full_join(online, till, ["day", "location"])
    zero = F.lit(0).cast(MONEY_SUM)
    return joined.select(
        "day",
        "location",
        *[
            F.coalesce(F.col(f"_{c}"), zero).cast(MONEY_SUM).alias(c)
            for c in ("online_net", "online_corrected", "till_net", "till_corrected")
        ],
        F.coalesce(F.col("_n_bookings"), F.lit(0)).cast("bigint").alias("n_bookings"),
        F.coalesce(F.col("_n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def customer_list_reconciliation(
    customers: DataFrame, clean_bookings: DataFrame, rules: VenueRules = RULES
) -> DataFrame:
    """The platform's per-customer booking counts against the exported bookings.

    Both sides are keyed by lower-cased e-mail without outer spaces and
    aggregated before one full outer join on that key.
    """
    key = F.lower(trim_spaces("email_address"))
    listed = (
        customers.filter(F.col("email_address").isNotNull())
        .groupBy(key.alias("email"))
        .agg(
            F.sum("total_bookings").cast("bigint").alias("listed_bookings"),
            F.count(F.lit(1)).cast("bigint").alias("_accounts"),
        )
    )
    counted = (
        clean_bookings.filter(F.col("email_address").isNotNull())
        .groupBy(key.alias("email"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("_counted"),
            F.count(F.when(F.col("status") == F.lit(rules.canceled_status), F.lit(1)))
            .cast("bigint")
            .alias("_canceled"),
        )
    )
    joined = listed.join(counted, "email", "full")
    counted_bookings = F.coalesce(F.col("_counted"), F.lit(0)).cast("bigint")
    return joined.select(
        "email",
        F.coalesce(F.col("_accounts"), F.lit(0)).cast("bigint").alias("n_accounts"),
        "listed_bookings",
        counted_bookings.alias("counted_bookings"),
        F.coalesce(F.col("_canceled"), F.lit(0)).cast("bigint").alias("counted_cancellations"),
        (counted_bookings - F.col("listed_bookings")).cast("bigint").alias("difference"),
    )


def refund_audit(assigned_sales: DataFrame) -> DataFrame:
    """Till refunds per device, site and month, and the money that the correction zeroes.

    A refund is a line with a negative net. Only groups with a refund are
    listed; refund_share compares them with all lines of the same group.
    """
    refund = F.col("net_sales") < 0
    grouped = assigned_sales.groupBy("device_id", "location", month_start("date").alias("month")).agg(
        F.count_if(refund).cast("bigint").alias("n_refunds"),
        F.count_distinct(F.when(refund, F.col("transaction_id"))).cast("bigint").alias("n_transactions"),
        F.sum(F.when(refund, F.col("net_sales"))).cast(MONEY_SUM).alias("refunded"),
        F.sum(F.when(refund, F.col("corrected_total_net") - F.col("net_sales"))).cast(MONEY_SUM).alias("zeroed"),
        F.min(F.when(refund, F.col("net_sales"))).alias("largest_refund"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return grouped.filter("n_refunds > 0").withColumn("refund_share", ratio(F.col("n_refunds"), F.col("_lines"))).drop("_lines")


def room_capacity_use(clean_bookings: DataFrame, capacities: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Players per live session against each room's capacity.

    Sessions are counted per room and party size first, so the join meets a
    few rows per room. Rooms without a session stay, with NULL ratios.
    """
    sizes = (
        clean_bookings.filter(is_live(rules=rules) & F.col("participants").isNotNull())
        .groupBy("escape_room", "participants").agg(F.count(F.lit(1)).alias("_n"))
    )
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    n, players, capacity = F.col("_n"), F.col("participants"), F.col("capacity")
    return (
        capacities.join(sizes, "escape_room", "left")
        .groupBy("escape_room", "capacity")
        .agg(
            total(n).alias("sessions"),
            total(n * players).alias("players"),
            total(F.when(players < capacity, n)).alias("below_capacity"),
            total(F.when(players > capacity, n)).alias("over_capacity"),
        )
        .select(
            "escape_room", "capacity", "sessions", "players",
            F.try_divide("players", "sessions").alias("avg_players"),
            "below_capacity", "over_capacity",
            F.try_divide("below_capacity", "sessions").alias("below_share"),
            F.try_divide(F.col("players"), F.col("sessions") * capacity).alias("fill"),
        )
    )
