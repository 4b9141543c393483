"""Tables that outlive a session, and the jobs that keep them."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomledger.config import RULES
from roomledger.operators import sharing, till_checks
from roomledger.operators.reconcile import settle_party_deposits
from roomledger.plans import jobs
from roomledger.sources.tables import load_csv
from tests.frames import table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize(("type_", "value"), [("boolean", "maybe"), ("decimal(10,2)", "1.234"), ("int", "1.5"), ("date", "2024-02-30"), ("timestamp_ntz", "soon")])
def test_a_value_that_does_not_fit_stops_a_csv_load(spark, tmp_path, type_, value):
    path = tmp_path / "table.csv"
    path.write_text(f'a,b\n"x ""y""\n z ",\\N\n"",{value}\n')
    assert [tuple(r) for r in load_csv(spark, str(path), "a string, b string").collect()] == [('x "y"\n z ', None), ("", value)]
    with pytest.raises(Exception, match="not a value of type"):
        load_csv(spark, str(path), f"a string, b {type_}").collect()


def test_customer_keys_are_keyed_hashes(spark):
    secret = b"made up for this test"
    emails = [("anna@example.com",), ("é@example.com",), (None,)]
    got = spark.createDataFrame(emails, "e string").select("e", sharing.keyed_hash(F.col("e"), secret).alias("key")).collect()
    key = hashlib.sha256(secret).digest()
    assert {r.e: r.key for r in got} == {e: e and hmac.new(key, e.encode(), "sha256").hexdigest() for e, in emails}
    with pytest.raises(ValueError):
        sharing.keyed_hash(F.col("e"), b"")


def test_an_items_own_name_plays_no_part_in_its_suggestion(spark):
    def line(day, item, gross):
        return {"date": dt.datetime(2026, 3, 1) + dt.timedelta(days=day), "item": item, "count": 1, "gross_sales": Decimal(gross), "category": item}

    rows = [line(0, "tea", 3)] * 6 + [line(0, "room", 30)] * 5 + [line(0, RULES.custom_amount_item, 99)] * 20
    later = [line(40, item, gross) for item in ("tea", "room", None, RULES.custom_amount_item) for gross in (3, 30, 99)]
    sales = table(spark, "on_site_payments", rows + later + [{"item": "tea"}])
    got = till_checks.suggest_items(sales, dt.datetime(2026, 4, 1)).collect()
    assert sorted((int(r.gross_sales), r.suggested_item) for r in got) == sorted([(3, "tea"), (30, "room"), (99, "tea")] * 4)
    nothing = till_checks.suggest_items(table(spark, "on_site_payments", later), dt.datetime(2026, 4, 1)).first()
    assert nothing.suggested_item is None and nothing.confidence == 0


def test_a_busy_day_settles_each_deposit_once(spark):
    day = dt.datetime(2025, 5, 5, 12)
    bookings = [{"booking_number": str(i), "start_time": day + dt.timedelta(minutes=i % 7), "status": "confirmed", "total_paid": Decimal(50),
                 "total_due": Decimal("107.90")} for i in range(60)]
    payments = [{"item": "Custom Amount", "date": day + dt.timedelta(minutes=i % 5), "net_sales": Decimal(100), "tax": Decimal("7.90"),
                 "transaction_id": f"t{i}"} for i in range(40)]
    out = settle_party_deposits(table(spark, "bookings", bookings), table(spark, "on_site_payments", payments))
    got = {r.booking_number: r.transaction_id for r in out.collect()}
    order = sorted(bookings, key=lambda b: (b["start_time"], b["booking_number"]))
    paid = sorted(payments, key=lambda p: (p["date"], p["transaction_id"]))
    expected = {b["booking_number"]: p["transaction_id"] for b, p in zip(order, paid)}
    assert got == {b["booking_number"]: expected.get(b["booking_number"]) for b in bookings}
