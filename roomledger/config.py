"""Business rules of the venue, kept in one frozen object.

Every operator takes a ``VenueRules`` (default ``RULES``) instead of hard-coding
names and amounts, so the same code serves another venue by passing other rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class SiteRule:
    """One fallback rule that places a till line at ``site``.

    The rule holds when any of its parts holds: the device is listed, the item
    starts with a listed prefix, the item is listed, or the item is one of
    ``amount_items`` *and* the gross amount is one of ``amounts``.
    """

    site: str
    devices: tuple[str, ...] = ()
    item_prefixes: tuple[str, ...] = ()
    items: tuple[str, ...] = ()
    amount_items: tuple[str, ...] = ()
    amounts: tuple[Decimal, ...] = ()


# Fallback site rules for till lines whose item is not a room player item,
# tried in this order. Two device names carry a mis-decoded apostrophe
# (U+201A U+00C4 U+00F4 instead of U+2019) exactly as the till exports them.
DEFAULT_SITE_RULES = (
    SiteRule(
        site="Lakeside",
        devices=("Host‚Äôs Phone", "Till Lakeside 1"),
        item_prefixes=("Party Room", "Party room"),
        items=("Wand Keychain", "Party Package"),
        amount_items=("Custom Amount",),
        amounts=(Decimal("90.00"), Decimal("180.00"), Decimal("270.00")),
    ),
    SiteRule(
        site="Harbor",
        devices=("Till Harbor 1",),
        amount_items=("Custom Amount",),
        amounts=(Decimal("120.00"), Decimal("240.00")),
    ),
    SiteRule(
        site="Midtown",
        devices=("Front Desk Tablet", "Midtown‚Äôs Tablet", "Till Midtown 1"),
        amount_items=("Custom Amount", "Event Ticket"),
        amounts=(Decimal("150.00"), Decimal("300.00")),
    ),
)

# Shared staff and test addresses; bookings under them are not guests.
DEFAULT_STAFF_EMAILS = (
    "frontdesk@example.com",
    "events@example.com",
    "owner@example.org",
    "test@example.com",
    "harbor.desk@example.com",
    "midtown.desk@example.com",
    "lakeside.desk@example.com",
)


@dataclass(frozen=True)
class VenueRules:
    """All constants the cleaning, attribution and report steps depend on."""

    # Sales tax rate plus one: a taxed gross divided by this gives the net.
    divisor: Decimal = Decimal("1.079")
    # Payments that are expected to be below the net: unpaid and deposits.
    exempt_paid: tuple[Decimal, ...] = (Decimal("0.00"), Decimal("50.00"), Decimal("100.00"))
    # Listed till prices are multiples of this; other untaxed amounts hold tax.
    price_step: Decimal = Decimal("25.00")
    # Group-event items whose bulk lines were paid online and are zeroed at the till.
    bulk_items: tuple[str, ...] = ("Corporate Ticket", "Team Challenge - 1 hour", "Add Corporate Guest")
    bulk_min: int = 10
    canceled_status: str = "canceled"
    no_show_status: str = "no show"
    unmapped_item: str = "Unsorted"
    room_category: str = "Escape Room"
    custom_amount_item: str = "Custom Amount"
    sites: tuple[str, ...] = ("Harbor", "Midtown", "Lakeside")
    site_rules: tuple[SiteRule, ...] = DEFAULT_SITE_RULES
    staff_emails: tuple[str, ...] = DEFAULT_STAFF_EMAILS
    # Start of the current fiscal year (July to June) and the two period labels.
    cutoff: dt.datetime = dt.datetime(2025, 7, 1)
    current_label: str = "Jul 2025 - Jun 2026"
    prior_label: str = "Jul 2024 - Jun 2025"
    # First day of the analysed span and first day after it.
    span_start: dt.datetime = dt.datetime(2024, 7, 1)
    span_end: dt.datetime = dt.datetime(2026, 7, 1)
    # Devices with fewer lines than this are "rare" and are not trusted alone.
    min_device_lines: int = 20
    # Largest gap between a custom-amount payment and the party it paid for.
    match_tolerance: dt.timedelta = dt.timedelta(hours=4)
    # Phone numbers need at least this many digits to identify a guest.
    min_phone_digits: int = 7
    # Upper bound on rows of the room lookup that may be broadcast.
    max_broadcast_lookup_rows: int = 100_000
    extra: dict = field(default_factory=dict, compare=False, hash=False)


RULES = VenueRules()
