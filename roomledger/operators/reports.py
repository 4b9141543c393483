"""Monthly, site and room reports and the repeat-customer rate.

Each report aggregates each feed once (one ``agg`` computing every measure,
combined map-side) and joins only the small summaries, never the raw feeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import fiscal_period, is_live, month_start, ntz, ratio
from roomledger.functions.joins import broadcast_if, rows_at_most
from roomledger.operators.lookup import LOOKUP_ITEM, enrich_sales
from roomledger.schemas import CUSTOMER_LIST_COLUMNS

MONEY_SUM = "decimal(20,2)"


def _site_column(site: str) -> str:
    return site.lower()


def monthly_on_site_summary(flagged_sales: DataFrame) -> DataFrame:
    """Till revenue of all lines and walk-in players of mapped lines, per month.

    Input lines carry ``corrected_total_net`` and ``is_mapped``. Refunds count
    in players. Lines with a NULL date form the NULL month.
    """
    return (
        flagged_sales.groupBy(month_start("date").alias("month"))
        .agg(
            F.sum("corrected_total_net").cast(MONEY_SUM).alias("total_net"),
            F.sum(F.when(F.col("is_mapped"), F.col("count"))).cast("bigint").alias("total_players"),
        )
    )


def booking_measures(rules: VenueRules = RULES) -> list:
    """Revenue of all bookings, players and count of live ones."""
    live = is_live("status", rules)
    return [
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("total_net"),
        F.sum(F.when(live, F.col("participants"))).cast("bigint").alias("total_players"),
        F.count(F.when(live, F.lit(1))).cast("bigint").alias("total_bookings"),
    ]


def monthly_booking_summary(corrected_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Online revenue (cancelled included), live players and live bookings per visit month."""
    return corrected_bookings.groupBy(month_start("start_time").alias("month")).agg(
        *booking_measures(rules)
    )


def monthly_performance(booking_summary: DataFrame, on_site_summary: DataFrame) -> DataFrame:
    """Flagship monthly report: online, on-site and total revenue, bookings, players.

    Months with till lines only are absent and the NULL month never joins.
    Missing on-site revenue counts as 0; missing on-site players make the
    total NULL. Ordered by month, NULL last.
    """
    b = booking_summary.alias("b")
    s = on_site_summary.alias("s")
    on_site = F.coalesce(F.col("s.total_net"), F.lit(0).cast(MONEY_SUM))
    return (
        b.join(s, F.col("b.month") == F.col("s.month"), "left")
        .select(
            F.col("b.month").alias("month"),
            F.col("b.total_net").alias("online_bookings_revenue"),
            on_site.cast(MONEY_SUM).alias("on_site_revenue"),
            (F.col("b.total_net") + on_site).cast("decimal(21,2)").alias("total_revenue"),
            F.col("b.total_bookings").alias("total_bookings"),
            (F.col("b.total_players") + F.col("s.total_players")).cast("bigint").alias("total_players"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def monthly_performance_paid_cancellations(
    corrected_bookings: DataFrame, on_site_summary: DataFrame, rules: VenueRules = RULES
) -> DataFrame:
    """Monthly revenue and bookings, counting cancelled bookings that kept money.

    A booking counts unless it is cancelled and worth 0 or less; an unknown
    status or value counts only when the other part proves it.
    """
    canceled = F.col("status") == F.lit(rules.canceled_status)
    worthless = F.col("corrected_total_net") <= F.lit(0)
    counted = F.coalesce(~(canceled & worthless), F.lit(False))
    b = corrected_bookings.groupBy(month_start("start_time").alias("month")).agg(
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("total_net"),
        F.count(F.when(counted, F.lit(1))).cast("bigint").alias("total_bookings"),
    ).alias("b")
    s = on_site_summary.alias("s")
    on_site = F.coalesce(F.col("s.total_net"), F.lit(0).cast(MONEY_SUM))
    return (
        b.join(s, F.col("b.month") == F.col("s.month"), "left")
        .select(
            F.col("b.month").alias("month"),
            (F.col("b.total_net") + on_site).cast("decimal(21,2)").alias("total_revenue"),
            F.col("b.total_bookings").alias("total_bookings"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def on_site_revenue_since(monthly: DataFrame, cutoff=RULES.cutoff) -> DataFrame:
    """Sum of the monthly report's on-site revenue from the cutoff month on (NULL if none)."""
    return monthly.filter(F.col("month") >= ntz(cutoff)).agg(
        F.sum("on_site_revenue").cast("decimal(30,2)").alias("on_site_revenue")
    )


def _pivot_sums(df: DataFrame, site_col: str, sites: Sequence[str], value: str) -> list:
    return [
        F.sum(F.when(F.col(site_col) == F.lit(site), F.col(value))).cast(MONEY_SUM).alias(_site_column(site))
        for site in sites
    ]


def booking_revenue_by_location(corrected_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Monthly online revenue in total and per site (cells NULL without bookings there)."""
    return corrected_bookings.groupBy(month_start("start_time").alias("month")).agg(
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("total_net"),
        *_pivot_sums(corrected_bookings, "location", rules.sites, "corrected_total_net"),
    )


def on_site_revenue_by_location(
    corrected_sales: DataFrame, lookup: DataFrame, rules: VenueRules = RULES, *, small: bool | None = None
) -> DataFrame:
    """Monthly till revenue per site of each line's lookup row.

    A line matching k lookup rows counts k times; the fallback device rules
    play no part.
    """
    joined = enrich_sales(corrected_sales, lookup, rules, small=small)
    return joined.groupBy(month_start("date").alias("month")).agg(
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("total_net"),
        *_pivot_sums(joined, "lookup_location", rules.sites, "corrected_total_net"),
    )


def assigned_revenue_by_location(assigned_sales: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Monthly till revenue per attributed site; each line counts once."""
    return assigned_sales.groupBy(month_start("date").alias("month")).agg(
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("total_net"),
        *_pivot_sums(assigned_sales, "location", rules.sites, "corrected_total_net"),
    )


def location_performance(
    booking_by_site: DataFrame, on_site_by_site: DataFrame, rules: VenueRules = RULES
) -> DataFrame:
    """Online plus on-site revenue per month and site.

    Inner join: a month missing from either feed is absent. Only the on-site
    value defaults to 0, so a site without online revenue stays NULL.
    """
    b = booking_by_site.alias("b")
    s = on_site_by_site.alias("s")
    cells = [
        (
            F.col(f"b.{_site_column(site)}")
            + F.coalesce(F.col(f"s.{_site_column(site)}"), F.lit(0).cast(MONEY_SUM))
        )
        .cast("decimal(21,2)")
        .alias(_site_column(site))
        for site in rules.sites
    ]
    return (
        b.join(s, F.col("b.month") == F.col("s.month"), "inner")
        .select(F.col("b.month").alias("month"), *cells)
        .orderBy(F.col("month").asc_nulls_last())
    )


def room_on_site_summary(
    corrected_sales: DataFrame, lookup: DataFrame, rules: VenueRules = RULES, *, small: bool | None = None
) -> DataFrame:
    """Till revenue and units per matched room and period; unmatched lines fall under
    the unmapped marker after grouping."""
    rows = broadcast_if(
        lookup.select(F.col(LOOKUP_ITEM).alias("_item"), F.col("escape_room").alias("_room")),
        small,
    )
    joined = corrected_sales.join(rows, corrected_sales["item"] == rows["_item"], "left")
    grouped = joined.groupBy(F.col("_room"), fiscal_period("date", rules).alias("period")).agg(
        F.sum("corrected_total_net").cast(MONEY_SUM).alias("total_net"),
        F.sum("count").cast("bigint").alias("total_players"),
    )
    return grouped.select(
        F.coalesce(F.col("_room"), F.lit(rules.unmapped_item)).alias("escape_room"),
        "period",
        "total_net",
        "total_players",
    )


def room_booking_summary(corrected_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Online measures per room, site and period (NULLs form their own groups)."""
    return corrected_bookings.groupBy(
        "escape_room", "location", fiscal_period("start_time", rules).alias("period")
    ).agg(*booking_measures(rules))


def room_performance(
    room_bookings: DataFrame,
    room_on_site: DataFrame,
    categories: DataFrame,
    rules: VenueRules = RULES,
    *,
    small: bool | None = None,
) -> DataFrame:
    """Combined revenue, players, live bookings and revenue per booking by room.

    Till totals join on room and period, not site, so a room at two sites has
    its till totals in both rows. Only rooms of the room category are kept.
    The average is NULL when there is no live booking.
    """
    b = room_bookings.alias("b")
    s = room_on_site.alias("s")
    rooms = (
        categories.filter(F.col("booking_category") == rules.room_category)
        .select("escape_room")
        .distinct()
    )
    revenue = (
        F.col("b.total_net") + F.coalesce(F.col("s.total_net"), F.lit(0).cast(MONEY_SUM))
    ).cast("decimal(21,2)")
    joined = b.join(
        s,
        (F.col("b.escape_room") == F.col("s.escape_room")) & (F.col("b.period") == F.col("s.period")),
        "left",
    ).select(
        F.col("b.escape_room").alias("escape_room"),
        F.col("b.location").alias("location"),
        F.col("b.period").alias("period"),
        revenue.alias("total_revenue"),
        (F.col("b.total_players") + F.coalesce(F.col("s.total_players"), F.lit(0)))
        .cast("bigint")
        .alias("total_players"),
        F.col("b.total_bookings").alias("total_bookings"),
    )
    return joined.join(broadcast_if(rooms, small), "escape_room", "left_semi").withColumn(
        "average_revenue_per_booking",
        F.round(F.try_divide(F.col("total_revenue"), F.col("total_bookings")), 2).cast("decimal(38,2)"),
    )


def guest_visits(corrected_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """email and start_time of every dated live booking that counts as a guest's visit.

    A booking counts with positive revenue, or zero revenue and any coupon
    (an empty coupon too). E-mails are lower-cased, not trimmed; staff
    addresses are left out.
    """
    email = F.lower(F.col("email_address"))
    value = F.col("corrected_total_net")
    qualifies = (value > F.lit(0)) | ((value == F.lit(0)) & F.col("coupons").isNotNull())
    return corrected_bookings.filter(
        F.col("start_time").isNotNull()
        & is_live("status", rules)
        & F.col("email_address").isNotNull()
        & ~email.isin(*rules.staff_emails)
        & qualifies
    ).select(email.alias("email"), "start_time")


def customer_visit_counts(corrected_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Visits since the cutoff per guest e-mail, as ``guest_visits`` defines them."""
    recent = guest_visits(corrected_bookings, rules).filter(F.col("start_time") >= ntz(rules.cutoff))
    return recent.groupBy("email").agg(F.count(F.lit(1)).cast("bigint").alias("total_bookings"))


def customer_cohort_retention(corrected_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """How many guests of each first-visit month come back how many months later.

    One shuffle by e-mail reduces each guest to the distinct months of their
    visits, at most one for each calendar month.
    """
    month = month_start("start_time")
    guests = guest_visits(corrected_bookings, rules).groupBy("email").agg(F.collect_set(month).alias("months"))
    seen = guests.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = seen.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("n_customers"))
    # Every guest visits in month 0, so its count is the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", ratio(F.col("n_customers"), F.col("cohort_size")))


def repeat_customer_rate(visits: DataFrame) -> DataFrame:
    """Fraction (0-1) of customers with two or more bookings, to four places; NULL if none."""
    repeat = F.count_if(F.col("total_bookings") >= 2).cast("decimal(20,0)")
    everyone = F.count(F.lit(1)).cast("decimal(20,0)")
    return visits.agg(
        F.round(F.try_divide(repeat, everyone), 4).cast("decimal(24,4)").alias("repeat_customer_rate_pct")
    )


def top_customers(customers: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the most bookings per the platform export, ranked 1..k.

    NULL counts rank highest; ties break by e-mail (NULL last) and then by
    the other columns, so the result is repeatable. Spark runs this as a
    per-partition top-k followed by one small merge.
    """
    others = [c for c in CUSTOMER_LIST_COLUMNS if c not in ("total_bookings", "email_address")]
    order = [
        F.col("total_bookings").desc_nulls_first(),
        F.col("email_address").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in others],
    ]
    top = customers.select(*CUSTOMER_LIST_COLUMNS).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *CUSTOMER_LIST_COLUMNS)


def patch_customer_bookings(
    customers: DataFrame, targets: DataFrame, value: int, max_broadcast_targets: int = 100_000
) -> DataFrame:
    """Overwrite ``total_bookings`` with ``value`` on rows whose e-mail is in ``targets``.

    ``targets`` holds the e-mails to fix (one column ``email_address``);
    matching is exact and NULL e-mails never match. Row count is unchanged.
    The targets are broadcast when they hold at most ``max_broadcast_targets``
    rows; a longer list is joined by a shuffle.
    """
    t = targets.select(F.col("email_address").alias("_target")).distinct()
    small = rows_at_most([targets], max_broadcast_targets)
    joined = customers.join(broadcast_if(t, small), customers["email_address"] == t["_target"], "left")
    return joined.withColumn(
        "total_bookings",
        F.when(F.col("_target").isNotNull(), F.lit(value).cast("int")).otherwise(F.col("total_bookings")),
    ).select(*CUSTOMER_LIST_COLUMNS)


def largest_count_email(customers: DataFrame) -> DataFrame:
    """The e-mail with the largest ``total_bookings`` (ties: smallest e-mail), as one row."""
    return (
        customers.filter(F.col("email_address").isNotNull() & F.col("total_bookings").isNotNull())
        .orderBy(F.col("total_bookings").desc(), F.col("email_address").asc())
        .limit(1)
        .select("email_address")
    )
