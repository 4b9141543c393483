"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

These are the entry points a scheduler calls. Each one reads the raw tables
of ``data_dir`` (``<name>.parquet``) through :class:`VenueData` and composes
the operators; output columns and types are fixed here.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import month_start
from roomledger.operators import approx, cleaning, identity, insights, lookup, openings, reconcile, reports, revenue, risk
from roomledger.operators import till_checks, trends
from roomledger.plans.context import VenueData
from roomledger.sources.sinks import keep_table, publish_report

ON_SITE_OUT = ["date", "item", "count", "gross_sales", "net_sales", "tax", "transaction_id", "device_id"]


# --- cleaning and corrections -------------------------------------------------


def clean_bookings(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """One current row per booking number, rooms trimmed, kept as table ``clean_bookings``."""
    return keep_table(VenueData(spark, data_dir, rules).clean_bookings, "clean_bookings")


def booking_key_violations(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Booking numbers the raw exports hold more than once."""
    return cleaning.booking_key_violations(VenueData(spark, data_dir, rules).raw.bookings)


def booking_status_changes(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Bookings whose status or payment changed between exports."""
    return cleaning.booking_status_changes(VenueData(spark, data_dir, rules).raw.bookings)


def correct_booking_revenue(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Clean bookings with ``corrected_total_net``, kept as table ``corrected_bookings``."""
    return keep_table(VenueData(spark, data_dir, rules).corrected_bookings, "corrected_bookings").select(
        "booking_number", "total_net", "total_paid", "corrected_total_net"
    )


def underpaid_bookings(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Clean bookings the revenue correction will change."""
    return revenue.underpaid_bookings(VenueData(spark, data_dir, rules).clean_bookings, rules)


def changed_bookings(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Bookings whose corrected net differs from the recorded net."""
    return revenue.changed_bookings(VenueData(spark, data_dir, rules).corrected_bookings)


def correct_on_site_revenue(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Every till line with ``corrected_total_net``."""
    return VenueData(spark, data_dir, rules).corrected_sales.select(*ON_SITE_OUT, "corrected_total_net")


# --- lookup and attribution ---------------------------------------------------


def build_room_lookup(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Room lookup: category, till item (or the unmapped marker) and inferred site,
    kept as table ``room_lookup``."""
    return keep_table(VenueData(spark, data_dir, rules).room_lookup, "room_lookup")


def flag_mapped_items(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Every till line with ``is_mapped``."""
    return VenueData(spark, data_dir, rules).flagged_sales.select(
        "date", "item", "count", "transaction_id", "is_mapped"
    )


def assign_sale_location(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Every till line with its attributed site."""
    return VenueData(spark, data_dir, rules).assigned_sales.select(
        "date", "item", "gross_sales", "device_id", "transaction_id", "location"
    )


def ingest_on_site_payments_frame(data: VenueData) -> DataFrame:
    """Clean till table: all raw columns plus corrected revenue, flag and site."""
    return data.assigned_sales


def ingest_on_site_payments(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Clean till lines: corrected revenue, mapped flag and attributed site, kept as
    table ``clean_on_site_payments`` with a partition for each month."""
    lines = ingest_on_site_payments_frame(VenueData(spark, data_dir, rules))
    monthly = lines.withColumn("month", month_start("date").cast("date"))
    return keep_table(monthly, "clean_on_site_payments", ["month"]).select(
        *ON_SITE_OUT, "corrected_total_net", "is_mapped", "location"
    )


def enrich_sales(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Till lines with the room and lookup site of their item."""
    d = VenueData(spark, data_dir, rules)
    return lookup.enrich_sales(d.corrected_sales, d.room_lookup, rules, small=d.small_config).select(
        "date", "item", "transaction_id", "corrected_total_net", "escape_room", "lookup_location"
    )


def filter_room_category(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Clean bookings of escape-room rooms."""
    d = VenueData(spark, data_dir, rules)
    return lookup.filter_room_category(
        d.clean_bookings, d.raw.booking_categories, rules.room_category, small=d.small_config
    ).select("booking_number", "escape_room", "location", "start_time")


def distinct_rooms(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Distinct room names of the clean bookings with counts."""
    return lookup.distinct_rooms(VenueData(spark, data_dir, rules).clean_bookings)


def filter_active_periods(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Clean bookings dated while their room was open."""
    d = VenueData(spark, data_dir, rules)
    return lookup.filter_active_periods(
        d.clean_bookings, d.raw.room_active_periods, small=d.small_config
    ).select("booking_number", "escape_room", "start_time")


def label_fiscal_period(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Every booking and till line with its fiscal period."""
    d = VenueData(spark, data_dir, rules)
    return lookup.label_fiscal_period(d.clean_bookings, d.raw.on_site_payments, rules)


# --- monthly reports ----------------------------------------------------------


def _monthly_on_site(d: VenueData) -> DataFrame:
    return reports.monthly_on_site_summary(d.flagged_sales)


def _monthly_bookings(d: VenueData) -> DataFrame:
    return reports.monthly_booking_summary(d.corrected_bookings, d.rules)


def monthly_on_site_summary(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Till revenue and walk-in players per month."""
    return _monthly_on_site(VenueData(spark, data_dir, rules))


def monthly_booking_summary(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Online revenue, live players and bookings per month."""
    return _monthly_bookings(VenueData(spark, data_dir, rules))


def monthly_performance_frame(d: VenueData) -> DataFrame:
    """The monthly report of one data folder, unpublished."""
    return reports.monthly_performance(_monthly_bookings(d), _monthly_on_site(d))


def monthly_performance(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Flagship monthly report, published as ``monthly_performance``."""
    return publish_report(
        monthly_performance_frame(VenueData(spark, data_dir, rules)), "monthly_performance"
    )


def monthly_performance_paid_cancellations(
    spark: SparkSession, data_dir: str, rules: VenueRules = RULES
) -> DataFrame:
    """Monthly report variant that counts cancelled bookings that kept money."""
    d = VenueData(spark, data_dir, rules)
    return reports.monthly_performance_paid_cancellations(d.corrected_bookings, _monthly_on_site(d), rules)


def on_site_revenue_since(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """On-site revenue of the current fiscal year as the monthly report shows it."""
    d = VenueData(spark, data_dir, rules)
    return reports.on_site_revenue_since(monthly_performance_frame(d), rules.cutoff)


# --- site reports ---------------------------------------------------------------


def booking_revenue_by_location(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Monthly online revenue pivoted by site."""
    return reports.booking_revenue_by_location(VenueData(spark, data_dir, rules).corrected_bookings, rules)


def _on_site_by_lookup(d: VenueData) -> DataFrame:
    return reports.on_site_revenue_by_location(d.corrected_sales, d.room_lookup, d.rules, small=d.small_config)


def on_site_revenue_by_location(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Monthly till revenue pivoted by each line's lookup site."""
    return _on_site_by_lookup(VenueData(spark, data_dir, rules))


def location_performance_frame(d: VenueData) -> DataFrame:
    """The site report of one data folder, unpublished."""
    return reports.location_performance(
        reports.booking_revenue_by_location(d.corrected_bookings, d.rules), _on_site_by_lookup(d), d.rules
    )


def location_performance(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Site report, published as ``location_performance``."""
    return publish_report(
        location_performance_frame(VenueData(spark, data_dir, rules)), "location_performance"
    )


def location_performance_assigned(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Site report where till revenue follows each line's attributed site."""
    d = VenueData(spark, data_dir, rules)
    return reports.location_performance(
        reports.booking_revenue_by_location(d.corrected_bookings, rules),
        reports.assigned_revenue_by_location(d.assigned_sales, rules),
        rules,
    )


# --- room reports ---------------------------------------------------------------


def _room_on_site(d: VenueData) -> DataFrame:
    return reports.room_on_site_summary(d.corrected_sales, d.room_lookup, d.rules, small=d.small_config)


def room_on_site_summary(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Till revenue and units per room and period."""
    return _room_on_site(VenueData(spark, data_dir, rules))


def room_booking_summary(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Online measures per room, site and period."""
    return reports.room_booking_summary(VenueData(spark, data_dir, rules).corrected_bookings, rules)


def room_performance_frame(d: VenueData) -> DataFrame:
    """The room report of one data folder, unpublished."""
    return reports.room_performance(
        reports.room_booking_summary(d.corrected_bookings, d.rules),
        _room_on_site(d),
        d.raw.booking_categories,
        d.rules,
        small=d.small_config,
    )


def room_performance(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Room report, published as ``room_performance``."""
    return publish_report(room_performance_frame(VenueData(spark, data_dir, rules)), "room_performance")


# --- customers -------------------------------------------------------------------


def customer_visit_counts(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Qualifying bookings since the cutoff per guest e-mail."""
    return reports.customer_visit_counts(VenueData(spark, data_dir, rules).corrected_bookings, rules)


def repeat_customer_rate(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Share of guests since the cutoff who booked again."""
    return reports.repeat_customer_rate(customer_visit_counts(spark, data_dir, rules))


def patch_customer_bookings(
    spark: SparkSession, data_dir: str, rules: VenueRules = RULES, value: int = 7
) -> DataFrame:
    """Customer export with the known wrong count fixed.

    The wrong row is the one with the largest count (ties: smallest e-mail);
    its e-mail's rows get ``value``.
    """
    customers = VenueData(spark, data_dir, rules).raw.customer_list
    return reports.patch_customer_bookings(customers, reports.largest_count_email(customers), value)


def top_customers(spark: SparkSession, data_dir: str, rules: VenueRules = RULES, k: int = 100) -> DataFrame:
    """The k customers with the most bookings in the customer export as exported.

    This listing is how a wrong count is spotted, so it reads the export
    before any patch; pass a patched frame to ``reports.top_customers`` to
    rank after a fix.
    """
    return reports.top_customers(VenueData(spark, data_dir, rules).raw.customer_list, k)


def mask_revenue(
    spark: SparkSession, data_dir: str, rules: VenueRules = RULES, factor: Decimal = Decimal("0.8731")
) -> DataFrame:
    """The monthly report with every money figure scaled by a secret factor."""
    monthly = monthly_performance_frame(VenueData(spark, data_dir, rules))
    masked = cleaning.mask_revenue(
        monthly, ["online_bookings_revenue", "on_site_revenue", "total_revenue"], factor
    )
    return masked.select(
        "month",
        F.col("online_bookings_revenue").cast("decimal(26,2)"),
        F.col("on_site_revenue").cast("decimal(26,2)"),
        F.col("total_revenue").cast("decimal(27,2)"),
        "total_bookings",
        "total_players",
    )


# --- reconciliation -------------------------------------------------------------


def drop_cross_source_duplicates(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Till lines left after removing payments also keyed in as bookings."""
    d = VenueData(spark, data_dir, rules)
    return reconcile.drop_cross_source_duplicates(d.raw.on_site_payments, d.clean_bookings).select(
        "date", "item", "net_sales", "customer_name", "transaction_id"
    )


def split_multi_site_bookings(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Bookings with shared payments split across sites by weight."""
    d = VenueData(spark, data_dir, rules)
    return reconcile.split_multi_site_bookings(d.corrected_bookings, d.raw.booking_shares).select(
        "booking_number", "part", "location", "total_net", "corrected_total_net"
    )


def match_custom_amounts(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Custom-amount till lines tied to the nearest scheduled event."""
    d = VenueData(spark, data_dir, rules)
    return reconcile.match_custom_amounts(d.raw.on_site_payments, d.raw.event_calendar, rules)


def infer_device_location(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Likely site of each till device from the room items it sold."""
    d = VenueData(spark, data_dir, rules)
    return reconcile.infer_device_location(d.raw.on_site_payments, d.room_lookup, rules, small=d.small_config)


def attribution_quality(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """How well till lines can be placed at a site."""
    return reconcile.attribution_quality(VenueData(spark, data_dir, rules).assigned_sales, rules)


def customer_list_reconciliation(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Platform customer counts against the exported bookings."""
    d = VenueData(spark, data_dir, rules)
    return insights.customer_list_reconciliation(d.raw.customer_list, d.clean_bookings, rules)


def weekly_site_revenue(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Online plus on-site revenue and live bookings per week and site."""
    d = VenueData(spark, data_dir, rules)
    return insights.weekly_site_revenue(d.corrected_bookings, d.assigned_sales, rules)


def daily_revenue_reconciliation(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Recorded against corrected revenue of both feeds per day and site."""
    d = VenueData(spark, data_dir, rules)
    return insights.daily_revenue_reconciliation(d.corrected_bookings, d.assigned_sales)


# --- operational breakdowns -------------------------------------------------------


def party_size_distribution(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Players per live booking by room category and site."""
    d = VenueData(spark, data_dir, rules)
    return insights.party_size_distribution(
        d.corrected_bookings, d.raw.booking_categories, rules, small=d.small_config
    )


def hourly_demand(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Live bookings and players by site, weekday and hour."""
    return insights.hourly_demand(VenueData(spark, data_dir, rules).corrected_bookings, rules)


def booking_lead_time(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Lead time between entering a booking and the visit."""
    return insights.booking_lead_time(VenueData(spark, data_dir, rules).clean_bookings)


def room_utilization(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Live bookings per open day of each room and month."""
    d = VenueData(spark, data_dir, rules)
    return insights.room_utilization(d.clean_bookings, d.raw.room_active_periods, rules, small=d.small_config)


def item_sales_by_month(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Till sales per item and month."""
    return insights.item_sales_by_month(VenueData(spark, data_dir, rules).corrected_sales)


def device_activity(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Till activity per device and month."""
    return insights.device_activity(VenueData(spark, data_dir, rules).corrected_sales)


def transaction_baskets(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """One summary row per till transaction."""
    return insights.transaction_baskets(VenueData(spark, data_dir, rules).assigned_sales)


def coupon_and_promotion_usage(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Bookings and revenue with and without coupons and promotions."""
    return insights.coupon_and_promotion_usage(VenueData(spark, data_dir, rules).corrected_bookings, rules)


def cancellation_rates_by_room(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Cancellation and no-show rates per room and period."""
    return insights.cancellation_rates_by_room(VenueData(spark, data_dir, rules).clean_bookings, rules)


def customer_lifetime_summary(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Lifetime visits, bookings and revenue per guest e-mail."""
    return insights.customer_lifetime_summary(VenueData(spark, data_dir, rules).corrected_bookings, rules)


def site_scorecard(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Revenue, live bookings and players per site and period."""
    d = VenueData(spark, data_dir, rules)
    return insights.site_scorecard(d.corrected_bookings, d.assigned_sales, rules)


# --- trends -------------------------------------------------------------------------


def period_revenue_change(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Current against prior twelve months, per site and overall."""
    d = VenueData(spark, data_dir, rules)
    return trends.period_revenue_change(trends.revenue_amounts(d.corrected_bookings, d.assigned_sales), rules)


def popularity_revenue_correlation(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Correlation of room bookings and revenue per period."""
    return trends.popularity_revenue_correlation(room_performance_frame(VenueData(spark, data_dir, rules)))


def month_over_month(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Month-on-month change of the monthly report."""
    return trends.month_over_month(monthly_performance_frame(VenueData(spark, data_dir, rules)))


def year_over_year(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Year-on-year change of the monthly report."""
    return trends.year_over_year(monthly_performance_frame(VenueData(spark, data_dir, rules)))


def seasonality(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Calendar months ranked by typical revenue."""
    return trends.seasonality(monthly_performance_frame(VenueData(spark, data_dir, rules)))


def quarterly_location_trend(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Quarterly revenue per site with change, rank and run of falls."""
    return trends.quarterly_location_trend(location_performance_frame(VenueData(spark, data_dir, rules)), rules)


def rank_rooms(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Rooms ranked by revenue and bookings within each period."""
    return trends.rank_rooms(room_performance_frame(VenueData(spark, data_dir, rules)))


# --- approximate aggregates, identity and risk ----------------------------------------


def approx_monthly_customers(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Approximate distinct guests per month and site."""
    return approx.approx_monthly_customers(VenueData(spark, data_dir, rules).clean_bookings, rules)


def approx_booking_value_quantiles(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Approximate median and 90th percentile of booking value per room and period."""
    return approx.approx_booking_value_quantiles(VenueData(spark, data_dir, rules).corrected_bookings, rules)


def approx_top_items(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Till items with at least one percent of lines."""
    return approx.approx_top_items(VenueData(spark, data_dir, rules).raw.on_site_payments)


def guest_identity_clusters(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Bookings grouped into guests through shared e-mail or phone."""
    return identity.guest_identity_clusters(VenueData(spark, data_dir, rules).clean_bookings, rules)


def cancellation_risk_scores(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Cancellation risk of bookings visiting after the analysed span."""
    d = VenueData(spark, data_dir, rules)
    return risk.cancellation_risk_scores(d.clean_bookings, d.raw.bookings, rules=rules)


def refund_audit(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Till refunds per device, site and month, with the money left out of corrected revenue."""
    return insights.refund_audit(VenueData(spark, data_dir, rules).assigned_sales)


def room_capacity_use(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """How full each room's sessions are, to see rooms often played below capacity."""
    d = VenueData(spark, data_dir, rules)
    return insights.room_capacity_use(d.clean_bookings, d.raw.room_capacities, rules)


def customer_cohort_retention(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """How many guests come back in the months after their first visit."""
    return reports.customer_cohort_retention(VenueData(spark, data_dir, rules).corrected_bookings, rules)


def till_entry_errors(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Till lines that were probably keyed in wrongly, for correction and training."""
    return till_checks.till_entry_errors(VenueData(spark, data_dir, rules).raw.on_site_payments, rules)


def settle_party_deposits(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Bookings paid by deposit with the till payment that settled them, or still open."""
    d = VenueData(spark, data_dir, rules)
    return reconcile.settle_party_deposits(d.clean_bookings, d.raw.on_site_payments, rules)


def room_opening_effect(spark: SparkSession, data_dir: str, rules: VenueRules = RULES) -> DataFrame:
    """Revenue of rooms and of the rest of their sites around openings and closings."""
    d = VenueData(spark, data_dir, rules)
    return openings.room_opening_effect(d.corrected_bookings, d.assigned_sales, d.raw.room_active_periods, rules=rules)
