"""Plan shape of the reports, and the CSV and export readers."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from roomledger.operators.cleaning import mask_revenue, merge_export_columns, patch_rows
from roomledger.plans import jobs
from roomledger.plans.context import VenueData
from roomledger.schemas import schema_of
from roomledger.sources.sinks import new_run_dir, write_table
from roomledger.sources.tables import combine_exports, load_csv


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["monthly_performance", "location_performance", "location_performance_assigned", "room_performance",
     "transaction_baskets", "match_custom_amounts", "daily_revenue_reconciliation"],
)
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_lookup_joins_are_broadcast(spark, sf001):
    # The job itself returns the table it wrote, so look at the plan that fills it.
    df = jobs.ingest_on_site_payments_frame(VenueData(spark, sf001))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_key_check_shuffles_digests_instead_of_whole_rows(spark, sf0001):
    plan = _plan(jobs.booking_key_violations(spark, sf0001))
    assert "Join" not in plan
    shuffled = plan.split("Exchange hashpartitioning(")[1:]
    assert shuffled and not any("notes" in keys.split("\n")[0] for keys in shuffled)


def test_baskets_shuffle_sums_of_cents(spark, sf0001):
    plan = _plan(jobs.transaction_baskets(spark, sf0001))
    for amount in ("gross_sales", "corrected_total_net"):
        assert re.search(rf"partial_sum\(cast\(\({amount}#\d+ \* 100\) as bigint\)\)", plan), amount


def test_kept_tables_are_found_by_name(spark, sf0001):
    for job, name in ((jobs.clean_bookings, "clean_bookings"), (jobs.build_room_lookup, "room_lookup")):
        assert job(spark, sf0001).count() == spark.table(name).count() > 0
    lines = jobs.ingest_on_site_payments(spark, sf0001)
    kept = spark.table("clean_on_site_payments")
    assert lines.count() == kept.count() and "month" in kept.columns


def test_partitions_are_written_by_size_not_by_task(spark):
    rows = spark.range(0, 60_000, numPartitions=12).selectExpr("id", "cast(id % 5 as int) month")
    path = new_run_dir(spark, "test_files")
    write_table(rows, path, ["month"])
    files = [f.split("/")[-2] for f in spark.read.parquet(path).inputFiles()]
    assert sorted(files) == [f"month={m}" for m in range(5)]
    assert spark.read.parquet(path).select("id", "month").exceptAll(rows).count() == 0


def test_scans_are_pruned(spark, sf001):
    df = jobs.monthly_booking_summary(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "notes" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_csv_round_trip_with_awkward_values(spark):
    # Made-up customers with quotes, an embedded newline and an empty coupon.
    folder = tempfile.mkdtemp(prefix="roomledger-csv-")
    path = os.path.join(folder, "bookings.csv")
    header = "booking_number,start_time,first_name,notes,coupons,cleaning_fee,total_net,exported_at"
    lines = [
        header,
        '1,2025-07-01 10:00:00,"Zoë","said ""hi""\nthen left","",t,12.50,2025-07-02 09:00:00',
        "2,\\N,Bo,\\N,\\N,f,\\N,2025-07-02 09:00:00",
    ]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    ddl = ("booking_number STRING, start_time TIMESTAMP_NTZ, first_name STRING, notes STRING, coupons STRING, "
           "cleaning_fee BOOLEAN, total_net DECIMAL(10,2), exported_at TIMESTAMP_NTZ")
    rows = load_csv(spark, path, ddl).orderBy("booking_number").collect()
    assert rows[0].notes == 'said "hi"\nthen left'
    assert rows[0].coupons == ""
    assert rows[0].cleaning_fee is True and rows[1].cleaning_fee is False
    assert rows[0].first_name == "Zoë"
    assert rows[0].start_time == dt.datetime(2025, 7, 1, 10)
    assert rows[0].total_net == D("12.50")
    assert rows[1].start_time is None and rows[1].coupons is None and rows[1].total_net is None


def test_combine_and_merge_exports(spark):
    harbor_q1 = spark.createDataFrame([("1", 4, None)], "booking_number string, players int, extra string")
    harbor_q2 = spark.createDataFrame([("2", 3)], "booking_number string, players int")
    lakeside = spark.createDataFrame([("3", 5, "x")], "booking_number string, guests int, party_room string")
    stacked = combine_exports({"Harbor": [harbor_q1, harbor_q2], "Lakeside": lakeside})
    assert stacked.count() == 3
    merged = merge_export_columns(stacked, {"participants": ["players", "guests"]}, drop=["extra"])
    got = sorted(tuple(r) for r in merged.select("booking_number", "participants", "location").collect())
    assert got == [("1", 4, "Harbor"), ("2", 3, "Harbor"), ("3", 5, "Lakeside")]
    assert "players" not in merged.columns and "extra" not in merged.columns


def test_patch_rows_touches_only_matches(spark):
    df = spark.createDataFrame(
        [("a@x", 3), ("A@x", 4), (None, 5)], "email_address string, total_bookings int"
    )
    out = patch_rows(df, F.col("email_address") == "a@x", {"total_bookings": 7})
    assert sorted(tuple(r) for r in out.collect() if r[0]) == [("A@x", 4), ("a@x", 7)]
    assert out.filter(F.col("email_address").isNull()).collect()[0][1] == 5
    assert dict(out.dtypes)["total_bookings"] == "int"


def test_mask_keeps_cents_and_nulls(spark):
    df = spark.createDataFrame([(D("100.00"),), (None,), (D("0.05"),)], "v decimal(20,2)")
    got = [r.v for r in mask_revenue(df, ["v"], D("0.8731")).collect()]
    assert got == [D("87.31"), None, D("0.04")]


def test_declared_schema_is_used(spark, sf0001):
    df = jobs.clean_bookings(spark, sf0001)
    assert df.schema["total_net"].dataType.simpleString() == "decimal(10,2)"
    assert df.schema["start_time"].dataType.simpleString() == "timestamp_ntz"
    assert len(df.columns) == len(schema_of("bookings").split(", "))
