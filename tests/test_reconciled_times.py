"""Nearest events, lead times, refunds and room use on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomledger.operators.insights import booking_lead_time, refund_audit, room_capacity_use
from roomledger.operators.reconcile import match_custom_amounts

DAY = dt.datetime(2025, 3, 9)


def _at(hours):
    return DAY + dt.timedelta(hours=hours)


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_custom_amounts_take_the_nearest_event(spark, zone):
    events = [(5, 2.0, "A"), (4, 4.0, "B"), (3, 4.0, "C"), (9, 12.0, None), (1, 23.5, "D"), (2, 24.5, "E"), (None, 1.0, "F")]
    calendar = spark.createDataFrame(
        [(i, _at(h), s) for i, h, s in events] + [(8, None, "G")], "event_id long, start_time timestamp_ntz, location string"
    )
    hours = [0.0, 2.5, 3.0, 3.0, 4.0, 8.0, 8.01, 7.99, 16.0, 16.5, 23.9, 24.1]
    sales = spark.createDataFrame(
        [("Custom Amount", _at(h), Decimal(1), str(h)) for h in hours] + [("Custom Amount", None, None, "x"), ("Tea", _at(4), None, "y")],
        "item string, date timestamp_ntz, gross_sales decimal(10,2), transaction_id string",
    )
    out = match_custom_amounts(sales, calendar).collect()

    def best(hour):
        near = [
            (abs(hour - h), i) for i, h, _ in events
            if i is not None and abs(hour - h) <= 4 and int(h // 24) == int(hour // 24)
        ]
        return min(near)[1] if near else None

    assert sorted((float(r.transaction_id), r.event_id) for r in out) == sorted((h, best(h)) for h in hours)


def test_lead_time_is_what_a_wall_clock_shows(spark, zone):
    rows = [("A", _at(1.5), _at(4.0)), ("A", _at(6), _at(4.5))]
    out = booking_lead_time(spark.createDataFrame(rows, "location string, created timestamp_ntz, start_time timestamp_ntz")).first()
    assert (out.n, out.max_lead_hours, out.min_lead_hours, out.n_after_visit) == (2, 2.5, -1.5, 1)


def test_refunds_and_room_use(spark):
    lines = [("T", "A", -5, 0, "t1"), ("T", "A", -5, 0, "t1"), ("T", "A", 9, 9, "t2"), ("T", "A", None, None, "t3"), (None, None, -1, 0, "t4"), ("U", "A", 3, 3, "t5")]
    sales = spark.createDataFrame(
        [(d, s, DAY, None if n is None else Decimal(n), None if c is None else Decimal(c), t) for d, s, n, c, t in lines],
        "device_id string, location string, date timestamp_ntz, net_sales decimal(10,2), corrected_total_net decimal(10,2), transaction_id string",
    )
    got = {r.device_id: (r.n_refunds, r.n_transactions, r.refunded, r.zeroed, r.largest_refund, r.refund_share) for r in refund_audit(sales).collect()}
    assert got == {"T": (2, 1, -10, 10, -5, 0.5), None: (1, 1, -1, 1, -1, 1.0)}

    bookings = spark.createDataFrame(
        [("X", 4, "confirmed"), ("X", 6, "no show"), ("X", 9, "confirmed"), ("X", 2, "canceled"), ("X", None, "confirmed"), ("x", 1, "confirmed"), ("X", 5, None)],
        "escape_room string, participants int, status string",
    )
    rooms = room_capacity_use(bookings, spark.createDataFrame([("X", 6), ("Y", 4)], "escape_room string, capacity int"))
    got = {r.escape_room: tuple(r)[2:] for r in rooms.withColumn("fill", F.round("fill", 3)).collect()}
    assert got["X"] == (3, 19, 19 / 3, 1, 1, 1 / 3, 1.056) and got["Y"] == (0, 0, None, 0, 0, None, None)
