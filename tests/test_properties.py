"""Laws the jobs must keep, checked on the shipped tables and small built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from roomledger.operators import approx, cleaning, identity, insights, reconcile, reports, revenue, risk
from roomledger.plans import jobs
from roomledger.plans.context import VenueData
from roomledger.plans.store import BookingStore
from roomledger.sources.sinks import new_run_dir
from tests.frames import table


def test_clean_bookings_is_unique_complete_and_idempotent(spark, sf001):
    raw = VenueData(spark, sf001).raw.bookings
    clean = cleaning.clean_bookings(raw)
    assert clean.count() == clean.select("booking_number").distinct().count()
    assert clean.count() == raw.select("booking_number").distinct().count()
    again = cleaning.clean_bookings(clean)
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0


def test_room_names_lose_only_plain_spaces(spark):
    rows = [
        {"booking_number": "1", "escape_room": "  Orbit ", "exported_at": dt.datetime(2025, 1, 1)},
        {"booking_number": "2", "escape_room": "Orbit ", "exported_at": dt.datetime(2025, 1, 1)},
        {"booking_number": "3", "escape_room": "   ", "exported_at": dt.datetime(2025, 1, 1)},
        {"booking_number": "4", "escape_room": None, "exported_at": dt.datetime(2025, 1, 1)},
        {"booking_number": "5", "escape_room": "\tOrbit", "exported_at": dt.datetime(2025, 1, 1)},
    ]
    got = {r.booking_number: r.escape_room for r in cleaning.clean_bookings(table(spark, "bookings", rows)).collect()}
    assert got == {"1": "Orbit", "2": "Orbit ", "3": "", "4": None, "5": "\tOrbit"}


def test_latest_export_wins_and_repeats_collapse(spark):
    rows = [
        {"booking_number": "7", "status": "confirmed", "exported_at": dt.datetime(2025, 1, 1)},
        {"booking_number": "7", "status": "canceled", "exported_at": dt.datetime(2025, 3, 1)},
        {"booking_number": "7", "status": "canceled", "exported_at": dt.datetime(2025, 3, 1)},
    ]
    raw = table(spark, "bookings", rows)
    assert [r.status for r in cleaning.clean_bookings(raw).collect()] == ["canceled"]
    v = cleaning.booking_key_violations(raw).collect()
    assert [tuple(r) for r in v] == [("7", 3, 2, 2)]


def test_basket_sums_are_exact(spark):
    most = D("99999999.99")
    lines = [("a", most, most), ("a", most, D("-0.01")), ("a", D("0.01"), None), ("b", D("-0.05"), D("0.00")),
             ("b", D("-1.10"), D("0.00")), ("c", None, None), ("c", None, None)]
    sales = table(spark, "on_site_payments", [{"transaction_id": t, "gross_sales": gross, "net_sales": net} for t, gross, net in lines])
    assigned = sales.selectExpr("*", "net_sales corrected_total_net", "false is_mapped", "cast(null as string) location")
    baskets = insights.transaction_baskets(assigned)
    assert {"gross": "decimal(20,2)", "corrected": "decimal(20,2)"}.items() <= dict(baskets.dtypes).items()
    assert {r.transaction_id: (r.n_lines, r.gross, r.corrected) for r in baskets.collect()} == {
        "a": (3, D("199999999.99"), D("99999999.98")), "b": (2, D("-1.15"), D("0.00")), "c": (2, None, None)}


def test_key_check_compares_whole_rows(spark):
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 0, 0, 1)
    rows = [
        # Same export time, values that only differ in their column or in NULL against empty text.
        {"booking_number": "1", "first_name": "Ann", "exported_at": first},
        {"booking_number": "1", "last_name": "Ann", "exported_at": first},
        {"booking_number": "1", "first_name": "Ann", "last_name": "", "exported_at": first},
        {"booking_number": "1", "first_name": "Ann", "exported_at": first},
        {"booking_number": "2", "first_name": "1:a", "last_name": "b", "exported_at": first},
        {"booking_number": "2", "first_name": "1:a1:b", "exported_at": first},
        {"booking_number": "3", "total_net": D("1.00"), "exported_at": first},
        {"booking_number": "3", "total_net": D("1.00"), "exported_at": second},
        {"booking_number": "4", "exported_at": None},
        {"booking_number": "4", "exported_at": None},
        {"booking_number": "5", "exported_at": first},
        {"booking_number": None, "exported_at": first},
        {"booking_number": None, "exported_at": first},
    ]
    got = cleaning.booking_key_violations(table(spark, "bookings", rows)).collect()
    assert sorted(map(tuple, got)) == [("1", 4, 1, 3), ("2", 2, 1, 2), ("3", 2, 2, 2), ("4", 2, 0, 1)]


def test_split_keeps_every_cent(spark, sf001):
    d = VenueData(spark, sf001)
    split = reconcile.split_multi_site_bookings(d.corrected_bookings, d.raw.booking_shares)
    original = d.corrected_bookings.select("booking_number", F.col("corrected_total_net").alias("orig"))
    sums = split.groupBy("booking_number").agg(
        F.sum("corrected_total_net").alias("parts"), F.count(F.lit(1)).alias("n")
    )
    joined = sums.join(original, "booking_number")
    assert joined.filter(~F.col("parts").eqNullSafe(F.col("orig").cast("decimal(20,2)"))).count() == 0
    shared = d.raw.booking_shares.select("booking_number").distinct().count()
    assert joined.filter(F.col("n") > 1).count() == shared
    assert split.count() == split.select("booking_number", "part").distinct().count()


def test_split_of_odd_cents(spark):
    bookings = table(spark, "bookings", [
        {"booking_number": "9", "location": "Harbor", "total_net": D("0.05"), "exported_at": dt.datetime(2025, 1, 1)}
    ]).withColumn("corrected_total_net", F.col("total_net"))
    shares = table(spark, "booking_shares", [
        {"booking_number": "9", "location": "Midtown", "weight": 1},
        {"booking_number": "9", "location": "Harbor", "weight": 1},
        {"booking_number": "9", "location": "Lakeside", "weight": 1},
    ])
    got = [tuple(r) for r in reconcile.split_multi_site_bookings(bookings, shares)
           .select("part", "location", "total_net").orderBy("part").collect()]
    assert got == [(1, "Harbor", D("0.03")), (2, "Lakeside", D("0.01")), (3, "Midtown", D("0.01"))]


def _brute_force_clusters(rows, staff, min_digits):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for bn, email, phone in rows:
        find(bn)
        if email is not None:
            e = email.strip(" ").lower()
            if e not in staff:
                owners["e" + e].append(bn)
        if phone is not None:
            digits = "".join(ch for ch in phone if ch.isdigit())
            if len(digits) >= min_digits:
                owners["p" + digits].append(bn)
    for members in owners.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for bn, _, _ in rows:
        groups[find(bn)].append(bn)
    return {bn: (min(g), len(g)) for g in groups.values() for bn in g}


def test_identity_clusters_match_union_find(spark, sf0001):
    d = VenueData(spark, sf0001)
    rows = [tuple(r) for r in d.clean_bookings.select("booking_number", "email_address", "phone").collect()]
    expected = _brute_force_clusters(rows, set(d.rules.staff_emails), d.rules.min_phone_digits)
    got = {r.booking_number: (r.cluster_id, r.cluster_size)
           for r in identity.guest_identity_clusters(d.clean_bookings, d.rules).collect()}
    assert got == expected


def test_identity_chain_links_transitively(spark):
    # Made-up guests: 1-2 share an e-mail, 2-3 a phone, 4 shares only a staff address.
    rows = [
        {"booking_number": "3", "phone": "(555) 010-2233", "exported_at": dt.datetime(2025, 1, 1)},
        {"booking_number": "2", "email_address": "x@example.com", "phone": "555-010-2233", "exported_at": dt.datetime(2025, 1, 1)},
        {"booking_number": "1", "email_address": " X@example.com", "exported_at": dt.datetime(2025, 1, 1)},
        {"booking_number": "4", "email_address": "frontdesk@example.com", "exported_at": dt.datetime(2025, 1, 1)},
        {"booking_number": "5", "email_address": "frontdesk@example.com", "phone": "12", "exported_at": dt.datetime(2025, 1, 1)},
    ]
    got = {r.booking_number: (r.cluster_id, r.cluster_size)
           for r in identity.guest_identity_clusters(cleaning.clean_bookings(table(spark, "bookings", rows))).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 1)}


def test_approx_customers_within_bounds(spark, sf001):
    d = VenueData(spark, sf001)
    got = {(r.month, r.location): (r.n_bookings, r.approx_customers)
           for r in approx.approx_monthly_customers(d.clean_bookings, d.rules).collect()}
    live = d.clean_bookings.filter(
        (F.col("status") != "canceled") & F.col("email_address").isNotNull() & F.col("start_time").isNotNull()
    )
    exact = live.groupBy(F.trunc(F.col("start_time").cast("date"), "month").cast("timestamp_ntz").alias("m"), "location").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.lower("email_address")).alias("c")
    )
    for r in exact.collect():
        n, est = got[(r.m, r.location)]
        assert n == r.n
        assert abs(est - r.c) <= (0.05 * r.c if r.c >= 100 else 5)


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    d = VenueData(spark, sf001)
    values = defaultdict(list)
    for r in d.corrected_bookings.filter(F.col("corrected_total_net").isNotNull()).select(
        "escape_room", F.when(F.col("start_time") >= F.lit("2025-07-01").cast("timestamp_ntz"), "c").otherwise("p").alias("p"),
        "corrected_total_net",
    ).collect():
        values[(r.escape_room, r.p)].append(r.corrected_total_net)
    got = approx.approx_booking_value_quantiles(d.corrected_bookings, d.rules).collect()
    assert len(got) == len(values)
    for r in got:
        key = (r.escape_room, "c" if r.period == d.rules.current_label else "p")
        vals = sorted(values[key])
        n = len(vals)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * n)
            lo, hi = vals[max(rank - 1 - slack, 0)], vals[min(rank - 1 + slack, n - 1)]
            assert lo <= v <= hi


def test_approx_top_items_covers_frequent_items(spark, sf001):
    sales = VenueData(spark, sf001).raw.on_site_payments
    total = sales.count()
    exact = Counter(r.item for r in sales.select("item").collect())
    got = {r.item: r.approx_lines for r in approx.approx_top_items(sales).collect()}
    for item, n in exact.items():
        if n >= 0.01 * total:
            assert item in got and abs(got[item] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert item not in got


def test_store_laws_any_order_and_repeats(spark, sf0001):
    raw = VenueData(spark, sf0001).raw.bookings
    exports = [r[0] for r in raw.select("exported_at").distinct().collect()]
    order = exports + random.Random(3).sample(exports, 10)
    random.Random(5).shuffle(order)
    store = BookingStore(spark, new_run_dir(spark, "test_store"))
    for ts in order:
        store.merge(raw.filter(F.col("exported_at") == F.lit(ts)))
    expected = cleaning.clean_bookings(raw)
    current = store.current()
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0


def test_store_looks_for_latest_versions_only_after_several_merges(spark):
    may, june, july = (dt.datetime(2025, month, 1) for month in (5, 6, 7))
    first = table(spark, "bookings", [
        {"booking_number": "1", "status": "confirmed", "exported_at": may},
        {"booking_number": "1", "status": "canceled", "exported_at": june},
        {"booking_number": "1", "status": "canceled", "exported_at": june},
        {"booking_number": "2", "exported_at": june},
        {"booking_number": None, "status": "kept", "exported_at": june},
    ])
    second = table(spark, "bookings", [
        {"booking_number": "1", "status": "late", "exported_at": may},
        {"booking_number": "2", "status": "paid", "exported_at": july},
    ])

    def shuffles(df):
        return "Exchange" in df._jdf.queryExecution().executedPlan().toString()

    def content(df):
        return {(r.booking_number, r.status, r.exported_at) for r in df.collect()}, df.count()

    store = BookingStore(spark, new_run_dir(spark, "test_store"))
    store.merge(first)
    once = {("1", "canceled", june), ("2", None, june), (None, "kept", june)}
    assert not shuffles(store.current()) and content(store.current()) == (once, 3)
    store.merge(second)
    twice = {("1", "canceled", june), ("2", "paid", july), (None, "kept", june)}
    assert shuffles(store.current()) and content(store.current()) == (twice, 3)

    # A table whose files have no merge ids may hold several versions of a booking.
    older = BookingStore(spark, new_run_dir(spark, "test_store"))
    first.write.parquet(older.path)
    assert content(older.current()) == (once, 3)


def _bookings_with_planted_signal(spark, n=4000):
    """Made-up bookings: those entered more than 60 days ahead cancel 70% of the
    time, others 5% (a fixed pseudo-random pattern), so a model has something to learn."""
    ids = spark.range(n)
    lead_days = (F.col("id") * 37) % 120
    noise = (F.col("id") * 7919) % 100
    canceled = F.when(lead_days > 60, noise < 70).otherwise(noise < 5)
    start = F.lit("2025-01-01 18:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.col("id") % 500)
    return ids.select(
        F.format_string("%06d", F.col("id")).alias("booking_number"),
        start.alias("start_time"),
        (start - F.make_dt_interval(lead_days)).alias("created"),
        F.when(canceled, "canceled").otherwise("confirmed").alias("status"),
        F.lit("Harbor").alias("location"),
        F.lit("Orbit").alias("escape_room"),
        (2 + F.col("id") % 5).cast("int").alias("participants"),
        F.lit(None).cast("string").alias("coupons"),
        F.lit(None).cast("string").alias("promotion"),
        F.lit(D("100.00")).alias("total_net"),
        F.lit(D("107.90")).alias("total_paid"),
    )


def test_cancellation_model_learns_planted_signal(spark):
    rows = _bookings_with_planted_signal(spark)
    auc = risk.holdout_auc(risk.risk_features(rows), dt.datetime(2030, 1, 1))
    # No model can rank the latest fifth of visits better than the planted rule does.
    latest = rows.filter(F.col("start_time") >= F.lit("2026-02-05").cast("timestamp_ntz"))
    early = F.col("start_time") - F.col("created") > F.expr("interval '60' day")
    rates = dict(latest.groupBy("status").agg(F.avg(early.cast("int"))).collect())
    assert auc > (1 + rates["canceled"] - rates["confirmed"]) / 2 - 0.01


def test_risk_uses_the_payment_of_the_first_export(spark):
    exports = table(spark, "bookings", [
        {"booking_number": "1", "exported_at": dt.datetime(2025, 8, 1), "total_net": D("100.00"), "total_paid": D("50.00")},
        {"booking_number": "1", "exported_at": dt.datetime(2025, 9, 1), "total_net": D("100.00"), "total_paid": D("0.00"), "status": "canceled"},
    ])
    [row] = risk.with_first_payment(cleaning.clean_bookings(exports), exports).collect()
    assert (row.total_paid, row.status) == (D("50.00"), "canceled")


def test_cancellation_scores_cover_upcoming_bookings(spark, sf001):
    d = VenueData(spark, sf001)
    scores = jobs.cancellation_risk_scores(spark, sf001)
    standing = F.col("status").isNull() | ~F.lower("status").isin("canceled", "cancelled")
    upcoming = d.clean_bookings.filter((F.col("start_time") >= F.lit("2026-07-01").cast("timestamp_ntz")) & standing).count()
    assert scores.count() == upcoming
    assert scores.filter((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0


def test_repartitioning_changes_nothing(spark, sf001):
    d = VenueData(spark, sf001)
    shuffled = d.with_frames(corrected_bookings=d.corrected_bookings.repartition(13))
    a = jobs.monthly_performance_frame(d).collect()
    b = jobs.monthly_performance_frame(shuffled).collect()
    assert a == b


def test_visit_rate_in_unit_interval(spark, sf001):
    rate = jobs.repeat_customer_rate(spark, sf001).collect()[0][0]
    assert D("0") <= rate <= D("1")


def _net_total(df):
    return df.agg(F.sum("net_sales")).collect()[0][0]


def test_till_lines_kept_one_for_one(spark, sf001):
    d = VenueData(spark, sf001)
    raw = d.raw.on_site_payments
    ingested = jobs.ingest_on_site_payments(spark, sf001)
    assert ingested.count() == raw.count()
    assert _net_total(ingested) == _net_total(raw)


def test_monthly_reports_add_up(spark, sf001):
    monthly = jobs.monthly_performance(spark, sf001)
    bad = monthly.filter(
        F.col("total_revenue") != F.col("online_bookings_revenue") + F.col("on_site_revenue")
    )
    assert bad.count() == 0
    assert spark.table("monthly_performance").count() == monthly.count()


def test_visits_only_count_qualifying(spark):
    rows = [
        {"booking_number": "1", "email_address": "G@example.com", "status": "confirmed", "coupons": "",
         "total_net": D("0.00"), "total_paid": D("0.00"), "start_time": dt.datetime(2025, 8, 1), "exported_at": dt.datetime(2025, 9, 1)},
        {"booking_number": "2", "email_address": "g@example.com ", "status": "confirmed",
         "total_net": D("10.00"), "total_paid": D("20.00"), "start_time": dt.datetime(2025, 8, 2), "exported_at": dt.datetime(2025, 9, 1)},
        {"booking_number": "3", "email_address": "g@example.com", "status": None,
         "total_net": D("10.00"), "total_paid": D("20.00"), "start_time": dt.datetime(2025, 8, 3), "exported_at": dt.datetime(2025, 9, 1)},
        {"booking_number": "4", "email_address": "g@example.com", "status": "Canceled",
         "total_net": D("10.00"), "total_paid": D("20.00"), "start_time": dt.datetime(2025, 8, 4), "exported_at": dt.datetime(2025, 9, 1)},
    ]
    booked = revenue.correct_booking_revenue(cleaning.clean_bookings(table(spark, "bookings", rows)))
    got = sorted(tuple(r) for r in reports.customer_visit_counts(booked).collect())
    assert got == [("g@example.com", 2), ("g@example.com ", 1)]
