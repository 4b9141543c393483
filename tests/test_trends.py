"""Hand-worked values of the trend reports: gaps, ties and runs of falls."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from roomledger.functions.joins import broadcast_if
from roomledger.operators import trends


def _monthly(spark, rows):
    rows = [(dt.datetime(y, m, 1) if y else None, None if v is None else D(v), n) for y, m, v, n in rows]
    return spark.createDataFrame(rows, "month timestamp_ntz, total_revenue decimal(20,2), total_bookings bigint")


def test_month_over_month(spark):
    monthly = _monthly(
        spark,
        [(2025, 5, 100, 10), (2025, 6, 150, 5), (2025, 7, 120, 0), (2025, 9, 90, 4), (2025, 10, 0, 4), (2025, 11, 30, 6), (None, 0, 7, 7)],
    )
    out = {(r.month.year, r.month.month): tuple(r)[1:] for r in trends.month_over_month(monthly).collect()}
    # Years run from July to June; August is missing.
    mean = pytest.approx((-30 - 90 + 30) / 3)
    assert out == {
        (2025, 5): (None, None, None, 50.0),
        (2025, 6): (D(50), 0.5, -0.5, 50.0),
        (2025, 7): (D(-30), pytest.approx(-0.2), -1.0, mean),
        (2025, 9): (None, None, None, mean),
        (2025, 10): (D(-90), -1.0, 0.0, mean),
        (2025, 11): (D(30), None, 0.5, mean),
    }


def test_seasonality_shares_ranks(spark):
    monthly = _monthly(
        spark, [(2024, 7, 100, 1), (2025, 7, 300, 1), (2025, 8, 200, 1), (2025, 9, 50, 1), (2025, 10, None, 1), (None, 0, 900, 1)]
    )
    out = {r.month_of_year: tuple(r)[1:] for r in trends.seasonality(monthly).collect()}
    overall = 650 / 4
    assert out == {
        7: (200.0, pytest.approx(200 / overall), 1),
        8: (200.0, pytest.approx(200 / overall), 1),
        9: (50.0, pytest.approx(50 / overall), 3),
    }


def test_quarterly_trend_counts_falls(spark):
    rows = [
        (2025, 1, 60, 100, None), (2025, 2, 40, None, None), (2025, 4, 90, 90, None),
        (2025, 7, 80, None, None), (2025, 10, 80, 50, 5), (2026, 1, 70, 40, None),
    ]
    rows = [(dt.datetime(y, m, 1), *(None if v is None else D(v) for v in vs)) for y, m, *vs in rows]
    sites = spark.createDataFrame(
        rows, "month timestamp_ntz, harbor decimal(20,2), midtown decimal(20,2), lakeside decimal(20,2)"
    )
    out = {(r.location, r.quarter.isoformat()[:7]): tuple(r)[2:] for r in trends.quarterly_location_trend(sites).collect()}
    near = pytest.approx
    assert out == {
        ("harbor", "2025-01"): (D(100), None, 1, 0),
        ("midtown", "2025-01"): (D(100), None, 1, 0),
        ("harbor", "2025-04"): (D(90), near(-0.1), 1, 1),
        ("midtown", "2025-04"): (D(90), near(-0.1), 1, 1),
        ("harbor", "2025-07"): (D(80), near(-1 / 9), 1, 2),
        ("harbor", "2025-10"): (D(80), 0.0, 1, 0),
        ("midtown", "2025-10"): (D(50), None, 2, 0),
        ("lakeside", "2025-10"): (D(5), None, 3, 0),
        ("harbor", "2026-01"): (D(70), near(-0.125), 1, 1),
        ("midtown", "2026-01"): (D(40), near(-0.2), 2, 1),
    }


def test_only_small_frames_are_broadcast(spark, capsys):
    df = spark.range(5)
    for limit, sent in ((5, True), (4, False)):
        broadcast_if(df, max_rows=limit).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == sent
