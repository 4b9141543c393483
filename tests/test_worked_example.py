"""A hand-worked example with expected values derived from the rules.

Six bookings, seven till lines and a four-row lookup; sites North, Central,
South. The names, e-mails and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from roomledger.config import SiteRule, VenueRules
from roomledger.operators import cleaning, lookup, reports, revenue
from tests.frames import table

RULES = VenueRules(
    bulk_items=("Corporate Ticket",),
    sites=("North", "Central", "South"),
    site_rules=(
        SiteRule("South", devices=("Terminal 2",), item_prefixes=("Party Room", "Party room"),
                 items=("Souvenir",), amount_items=("Custom Amount",), amounts=(D("90.00"), D("115.00"))),
        SiteRule("North", devices=("Terminal 0",), amount_items=("Custom Amount",),
                 amounts=(D("140.00"), D("165.00"))),
        SiteRule("Central", devices=("Terminal 1",), amount_items=("Custom Amount", "Event Ticket"),
                 amounts=(D("190.00"), D("215.00"))),
    ),
    staff_emails=("staff@example.com",),
    current_label="current",
    prior_label="prior",
)

T = dt.datetime


def _booking(n, start, email, players, room, site, status, coupon, net, paid):
    return {
        "booking_number": n, "start_time": start, "email_address": email, "participants": players,
        "escape_room": room, "location": site, "status": status, "coupons": coupon,
        "total_net": D(net), "total_paid": D(paid), "exported_at": T(2025, 9, 1),
    }


def _sale(day, item, count, gross, tax, device):
    return {
        "date": day, "item": item, "count": count, "gross_sales": D(gross), "net_sales": D(gross),
        "tax": D(tax), "device_id": device, "transaction_id": f"t-{day:%m%d}",
    }


@pytest.fixture(scope="module")
def example(spark):
    bookings = table(spark, "bookings", [
        _booking("b1", T(2025, 6, 30, 23, 59, 59), "a@example.com", 4, "Alpha", "North", "normal", None, "100.00", "107.90"),
        _booking("b2", T(2025, 7, 1), "A@example.com", 2, "Alpha", "North", "normal", None, "250.00", "215.80"),
        _booking("b3", T(2025, 7, 10, 12), "a@example.com", 3, "Alpha", "North", "normal", None, "100.00", "50.00"),
        _booking("b4", T(2025, 7, 11, 12), "b@example.com", 5, "Beta", "Central", "canceled", None, "80.00", "0.00"),
        _booking("b5", T(2025, 8, 2, 12), "c@example.com", 2, "Gala", "South", "normal", "GIFT", "0.00", "0.00"),
        _booking("b6", T(2025, 8, 3, 12), "d@example.com", 6, "Gala", "South", "normal", None, "107.90", "107.90"),
    ])
    sales = table(spark, "on_site_payments", [
        _sale(T(2025, 7, 5), "Add Alpha", 2, "54.00", "0.00", None),
        _sale(T(2025, 7, 6), "Add Legacy", 1, "-30.00", "0.00", None),
        _sale(T(2025, 7, 7), "Party Room 1h", 1, "75.00", "0.00", "Terminal 0"),
        _sale(T(2025, 8, 4), "Corporate Ticket", 10, "540.00", "0.00", "Terminal 2"),
        _sale(T(2025, 8, 5), "Corporate Ticket", 10, "500.00", "39.50", "Terminal 0"),
        _sale(T(2025, 8, 6), "Special Event", 3, "60.00", "4.74", "Terminal 1"),
        _sale(T(2025, 9, 1), "Add Beta", 1, "25.00", "0.00", None),
    ])
    categories = table(spark, "booking_categories", [
        {"escape_room": "Alpha", "booking_category": "Escape Room"},
        {"escape_room": "Beta", "booking_category": "Escape Room"},
        {"escape_room": "Gala", "booking_category": "Special Event"},
    ])
    items = table(spark, "room_till_items", [
        {"escape_room": "Alpha", "till_item": "Add Alpha"},
        {"escape_room": "Alpha", "till_item": "Add Legacy"},
        {"escape_room": "Beta", "till_item": "Add Beta"},
        {"escape_room": "Gala", "till_item": "Special Event"},
    ])
    clean = cleaning.clean_bookings(bookings)
    booked = revenue.correct_booking_revenue(clean, RULES)
    room_lookup = lookup.build_room_lookup(categories, items, clean, RULES)
    corrected_sales = revenue.correct_on_site_revenue(sales, RULES)
    assigned = lookup.assign_sale_location(corrected_sales, room_lookup, RULES)
    return dict(booked=booked, lookup=room_lookup, sales=corrected_sales, assigned=assigned, categories=categories)


def test_booking_correction(example):
    got = {r.booking_number: r.corrected_total_net for r in example["booked"].collect()}
    assert got == {"b1": D("100.00"), "b2": D("200.00"), "b3": D("100.00"), "b4": D("80.00"),
                   "b5": D("0.00"), "b6": D("100.00")}


def test_lookup_sites(example):
    got = {(r.escape_room, r.on_site_sales_corresponding_item): r.location for r in example["lookup"].collect()}
    assert got == {("Alpha", "Add Alpha"): "North", ("Alpha", "Add Legacy"): "North",
                   ("Beta", "Add Beta"): "Central", ("Gala", "Special Event"): None}


def test_till_correction_and_site(example):
    got = sorted((r.date, r.corrected_total_net, r.location) for r in example["assigned"].collect())
    assert [(c, s) for _, c, s in got] == [
        (D("50.05"), "North"), (D("0.00"), "North"), (D("75.00"), "South"), (D("500.46"), "South"),
        (D("0.00"), "North"), (D("60.00"), None), (D("25.00"), "Central"),
    ]


def test_monthly_performance(example):
    flagged = lookup.flag_mapped_items(example["sales"], example["lookup"], RULES)
    monthly = reports.monthly_performance(
        reports.monthly_booking_summary(example["booked"], RULES), reports.monthly_on_site_summary(flagged)
    )
    rows = [tuple(r) for r in monthly.collect()]
    assert rows == [
        (T(2025, 6, 1), D("100.00"), D("0.00"), D("100.00"), 1, None),
        (T(2025, 7, 1), D("380.00"), D("125.05"), D("505.05"), 2, 8),
        (T(2025, 8, 1), D("100.00"), D("560.46"), D("660.46"), 2, 11),
    ]
    since = reports.on_site_revenue_since(monthly, RULES.cutoff).collect()[0][0]
    assert since == D("685.51")
    paid = reports.monthly_performance_paid_cancellations(
        example["booked"], reports.monthly_on_site_summary(flagged), RULES
    )
    assert [r.total_bookings for r in paid.collect()] == [1, 3, 2]


def test_site_reports(example):
    online = reports.booking_revenue_by_location(example["booked"], RULES)
    by_lookup = reports.location_performance(
        online, reports.on_site_revenue_by_location(example["sales"], example["lookup"], RULES), RULES
    )
    assert [tuple(r) for r in by_lookup.collect()] == [
        (T(2025, 7, 1), D("350.05"), D("80.00"), None),
        (T(2025, 8, 1), None, None, D("100.00")),
    ]
    assigned = reports.location_performance(
        online, reports.assigned_revenue_by_location(example["assigned"], RULES), RULES
    )
    assert [tuple(r) for r in assigned.collect()] == [
        (T(2025, 7, 1), D("350.05"), D("80.00"), None),
        (T(2025, 8, 1), None, None, D("600.46")),
    ]


def test_room_performance(example):
    rooms = reports.room_performance(
        reports.room_booking_summary(example["booked"], RULES),
        reports.room_on_site_summary(example["sales"], example["lookup"], RULES),
        example["categories"],
        RULES,
    )
    got = sorted(tuple(r) for r in rooms.collect())
    assert got == [
        ("Alpha", "North", "current", D("350.05"), 8, 2, D("175.03")),
        ("Alpha", "North", "prior", D("100.00"), 4, 1, D("100.00")),
        ("Beta", "Central", "current", D("105.00"), None, 0, None),
    ]


def test_repeat_customer_rate(example):
    visits = reports.customer_visit_counts(example["booked"], RULES)
    assert sorted(tuple(r) for r in visits.collect()) == [
        ("a@example.com", 2), ("c@example.com", 1), ("d@example.com", 1)
    ]
    assert reports.repeat_customer_rate(visits).collect()[0][0] == D("0.3333")


def test_repeat_rate_without_customers_is_null(example):
    none = reports.customer_visit_counts(example["booked"].limit(0), RULES)
    assert reports.repeat_customer_rate(none).collect()[0][0] is None
