"""Jobs keep exact results when one key holds most of the rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from roomledger.functions.windows import running_sum_before
from roomledger.operators import cleaning, identity, reconcile
from roomledger.schemas import ON_SITE_COLUMNS
from tests.frames import table


def test_running_sum_before_matches_one_window(spark):
    rng = random.Random(7)
    # One hot group holds most rows; a NULL order value sorts first.
    rows = [("hot", rng.randrange(1000), rng.randrange(1, 5)) for _ in range(3000)]
    rows += [(f"k{i % 40}", rng.randrange(1000), rng.randrange(1, 5)) for i in range(600)]
    rows += [("hot", None, 2), ("k1", None, 3)]
    rows = list({(g, o): (g, o, v) for g, o, v in rows}.values())
    df = spark.createDataFrame(rows, "g string, o int, v int")
    order = [F.col("o").asc_nulls_first()]
    got = {
        (r.g, r.o): r.before
        for r in running_sum_before(df, ["g"], order, "v", "before", blocks=16).collect()
    }
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = {
        (r.g, r.o): r.before
        for r in df.withColumn("before", F.coalesce(F.sum("v").over(w), F.lit(0))).collect()
    }
    assert got == want


def test_duplicates_removed_one_to_one_under_a_hot_key(spark):
    # Made-up guests: one name and day carries most till lines and bookings.
    day = dt.datetime(2025, 3, 1, 18, 0)
    sales, bookings = [], []
    rng = random.Random(11)
    for i in range(1500):
        net = D("20.00") if i % 3 else D("35.00")
        sales.append({"date": day, "item": f"Item {rng.randrange(30)}", "net_sales": net,
                      "customer_name": "Ann Lee" if i % 5 else "ann lee", "transaction_id": f"t{i}"})
    for i in range(200):
        sales.append({"date": day, "item": "Item 1", "net_sales": D("20.00"),
                      "customer_name": "Ann Lee", "transaction_id": "t1"})
        sales.append({"date": day, "item": "Item 2", "net_sales": D("9.00"),
                      "customer_name": f"Guest {i % 7}", "transaction_id": f"g{i}"})
    sales.append({"date": None, "item": "Item 1", "net_sales": D("20.00"), "customer_name": "Ann Lee"})
    for i in range(700):
        bookings.append({"booking_number": f"b{i}", "first_name": "Ann", "last_name": "LEE",
                         "start_time": day, "total_net": D("20.00") if i % 2 else D("35.00"),
                         "exported_at": day})
    for i in range(5):
        bookings.append({"booking_number": f"c{i}", "first_name": "Guest", "last_name": str(i),
                         "start_time": day, "total_net": D("9.00"), "exported_at": day})
    sales_df = table(spark, "on_site_payments", sales).repartition(8)
    clean = cleaning.clean_bookings(table(spark, "bookings", bookings))
    got = Counter(tuple(r) for r in reconcile.drop_cross_source_duplicates(sales_df, clean).collect())

    def key_of_line(r):
        if r["customer_name"] is None or r["date"] is None or r["net_sales"] is None:
            return None
        return (r["customer_name"].lower(), r["date"].date(), r["net_sales"])

    b = Counter((f"{x['first_name']} {x['last_name']}".lower(), x["start_time"].date(), x["total_net"])
                for x in bookings)
    lines = [tuple(r.get(c) for c in ON_SITE_COLUMNS) for r in sales]
    by_key = defaultdict(list)
    for full in lines:
        by_key[key_of_line(dict(zip(ON_SITE_COLUMNS, full)))].append(full)

    def sort_key(full):
        return tuple((v is not None, v) for v in full)

    want = Counter()
    for k, group in by_key.items():
        group.sort(key=sort_key)
        drop = min(b.get(k, 0), len(group)) if k is not None else 0
        want.update(group[drop:])
    assert got == want
    assert sum(got.values()) == len(sales) - sum(
        min(b.get(k, 0), len(g)) for k, g in by_key.items() if k is not None
    )


def test_long_chain_settles(spark):
    # Made-up guests: booking i shares an e-mail with i+1 when i is even and a
    # phone with i+1 when i is odd, so one chain runs through all of them.
    rows = []
    n = 120
    for i in range(n):
        email = f"g{i // 2}@example.net" if i % 2 == 0 else f"g{(i - 1) // 2}@example.net"
        phone = f"555{(i + 1) // 2:07d}" if i > 0 else None
        rows.append({"booking_number": f"{i:04d}", "email_address": email, "phone": phone,
                     "exported_at": dt.datetime(2025, 1, 1)})
    rows.append({"booking_number": "9999", "exported_at": dt.datetime(2025, 1, 1)})
    clean = cleaning.clean_bookings(table(spark, "bookings", rows))
    got = {r.booking_number: (r.cluster_id, r.cluster_size)
           for r in identity.guest_identity_clusters(clean, max_rounds=12).collect()}
    assert got == {**{f"{i:04d}": ("0000", n) for i in range(n)}, "9999": ("9999", 1)}


def test_no_matching_bookings_keeps_every_line(spark):
    # Made-up till lines whose keys no booking shares, plus a line with NULL keys.
    day = dt.datetime(2025, 3, 1, 18, 0)
    sales = [
        {"date": day, "item": "Item 1", "net_sales": D("20.00"), "customer_name": "Ann Lee"},
        {"date": day, "item": "Item 1", "net_sales": D("20.00"), "customer_name": "Ann Lee"},
        {"date": None, "item": "Item 2", "net_sales": None, "customer_name": None},
    ]
    bookings = [{"booking_number": "b1", "first_name": "Bo", "last_name": "Ng", "start_time": day,
                 "total_net": D("20.00"), "exported_at": day}]
    sales_df = table(spark, "on_site_payments", sales)
    clean = cleaning.clean_bookings(table(spark, "bookings", bookings))
    got = Counter(tuple(r) for r in reconcile.drop_cross_source_duplicates(sales_df, clean).collect())
    assert got == Counter(tuple(r.get(c) for c in ON_SITE_COLUMNS) for r in sales)


def test_only_phones_of_several_guests_need_rounds(spark):
    # Made-up bookings: guest a returns with one phone, b and c share another.
    rows = [("1", "5550001", "1"), ("2", "5550001", "1"), ("3", "5550002", "3"), ("4", "5550002", "4"), ("5", None, "4")]
    grouped = spark.createDataFrame(rows, "booking_number string, phone string, head string")
    assert sorted(map(tuple, identity.phone_edges(grouped).collect())) == [("3", "3"), ("4", "3")]
