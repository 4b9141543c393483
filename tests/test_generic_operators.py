"""Generic table operators: key checks and row appends."""

from __future__ import annotations

import pytest

from roomledger.operators import cleaning


def test_check_primary_key_reports_repeats_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5), ("c", None)],
        "room string, v int",
    )
    got = {(r.room, r.n) for r in cleaning.check_primary_key(df, ["room"]).collect()}
    assert got == {("a", 2), (None, 2)}
    two = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", None)], "k string, j int")
    got = {(r.k, r.j, r.n) for r in cleaning.check_primary_key(two, ["k", "j"]).collect()}
    assert got == {("a", 1, 2), ("b", None, 1)}


def test_check_primary_key_passes_on_room_categories(spark, sf001):
    from roomledger.plans.context import VenueData

    d = VenueData(spark, sf001)
    assert cleaning.check_primary_key(d.raw.booking_categories, ["escape_room"]).count() == 0


def test_append_rows_fills_missing_columns_and_keeps_repeats(spark):
    df = spark.createDataFrame([("Orbit", "Orbit Player")], "escape_room string, till_item string")
    extra = spark.createDataFrame([("Orbit",), ("Orbit",)], "escape_room string")
    out = cleaning.append_rows(df, extra)
    assert out.columns == ["escape_room", "till_item"]
    assert sorted(out.collect(), key=str) == sorted(
        [("Orbit", "Orbit Player"), ("Orbit", None), ("Orbit", None)], key=str
    )
    with pytest.raises(ValueError):
        cleaning.append_rows(df, spark.createDataFrame([("x", 1)], "escape_room string, n int"))
