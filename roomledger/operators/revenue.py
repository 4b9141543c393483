"""Correction of misrecorded revenue in both feeds, in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import dec, net_of_tax


def _underpaid(rules: VenueRules) -> Column:
    """Net at least the amount paid, and the payment is not unpaid or a deposit.

    NULL on a NULL net or payment, which every caller treats as "no".
    """
    paid = F.col("total_paid")
    return (F.col("total_net") >= paid) & ~paid.isin(*[dec(v) for v in rules.exempt_paid])


def underpaid_bookings(bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Bookings whose recorded net the correction will replace (status ignored)."""
    return bookings.filter(_underpaid(rules)).select("booking_number", "total_net", "total_paid")


def correct_booking_revenue(bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Add ``corrected_total_net``: the tax-free share of the payment for underpaid rows.

    Equality counts as underpaid, so a booking paid exactly its net is divided
    too. A NULL net or payment keeps the recorded net. Cancelled bookings are
    corrected like any other.
    """
    corrected = (
        F.when(_underpaid(rules), net_of_tax(F.col("total_paid"), rules))
        .otherwise(F.col("total_net"))
        .cast("decimal(10,2)")
    )
    return bookings.withColumn("corrected_total_net", corrected)


def changed_bookings(corrected: DataFrame) -> DataFrame:
    """Rows the correction changed; a NULL on either side drops the row."""
    return corrected.filter(F.col("corrected_total_net") != F.col("total_net")).select(
        "booking_number", "corrected_total_net", "total_net", "total_paid"
    )


def on_site_correction(rules: VenueRules = RULES) -> Column:
    """Corrected net of a till line; the first matching rule wins.

    (a) a refund (negative net) counts 0; (b) an untaxed line whose gross is
    not a listed-price multiple but whose net is whole had tax keyed into the
    amount, so it is divided out; (c) bulk group-event lines were paid online
    and count 0; (d) otherwise the recorded net. A NULL test does not match.
    """
    net = F.col("net_sales")
    zero = F.lit(0).cast("decimal(10,2)")
    untaxed_whole = (
        (F.col("tax") == dec("0"))
        & ((F.col("gross_sales") % dec(rules.price_step)) != dec("0"))
        & ((net % dec("1")) == dec("0"))
    )
    bulk = F.col("item").isin(*rules.bulk_items) & (F.col("count") >= F.lit(rules.bulk_min))
    return (
        F.when(net < dec("0"), zero)
        .when(untaxed_whole, net_of_tax(net, rules))
        .when(bulk, zero)
        .otherwise(net)
        .cast("decimal(10,2)")
    )


def correct_on_site_revenue(sales: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Add ``corrected_total_net`` to every till line; identical lines are kept."""
    return sales.withColumn("corrected_total_net", on_site_correction(rules))
