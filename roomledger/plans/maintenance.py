"""Jobs that keep tables: the merged bookings table, the streams and the full refresh.

Kept tables and stream checkpoints live under the cluster's shared folder
(``spark.checkpoint.dir``) in a fresh folder per run, unless the caller names
an output folder. A run never overwrites an earlier run's output, so a
failed run leaves the earlier tables readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import month_start
from roomledger.operators import revenue
from roomledger.plans import jobs
from roomledger.plans.context import VenueData
from roomledger.plans.store import BookingStore
from roomledger.sources.sinks import new_run_dir, publish_report, write_table
from roomledger.sources.tables import table_files
from roomledger.streaming import ingest

SHOWN_BOOKING_COLUMNS = [
    "booking_number",
    "start_time",
    "escape_room",
    "location",
    "status",
    "total_net",
    "total_paid",
    "total_due",
    "exported_at",
]


def upsert_booking_exports(
    spark: SparkSession, data_dir: str, rules: VenueRules = RULES, target: str | None = None
) -> DataFrame:
    """Merge all waiting booking exports into a kept clean bookings table.

    The newest version of a booking wins whatever the order of exports, so one
    pass over all of them gives the same table as merging them one by one.
    """
    store = BookingStore(spark, target or new_run_dir(spark, "clean_bookings"))
    store.merge(VenueData(spark, data_dir, rules).raw.bookings)
    return store.current().select(*SHOWN_BOOKING_COLUMNS)


def stream_booking_ingest(
    spark: SparkSession, data_dir: str, rules: VenueRules = RULES, work: str | None = None
) -> DataFrame:
    """Ingest the booking exports as a stream into the kept bookings table."""
    work = work or new_run_dir(spark, "stream_bookings")
    current = ingest.stream_booking_ingest(
        spark, table_files(data_dir, "bookings"), f"{work}/table", f"{work}/checkpoint", "*"
    )
    return current.select(
        "booking_number", "start_time", "escape_room", "status", "total_net", "total_paid", "exported_at"
    )


def stream_on_site_ingest(
    spark: SparkSession, data_dir: str, rules: VenueRules = RULES, work: str | None = None
) -> DataFrame:
    """Ingest till lines as a stream into the clean till table."""
    work = work or new_run_dir(spark, "stream_till")
    lookup = VenueData(spark, data_dir, rules).room_lookup
    files = table_files(data_dir, "on_site_payments")
    clean = ingest.stream_on_site_ingest(
        spark, files, lookup, f"{work}/table", f"{work}/checkpoint", rules, "*"
    )
    return clean.select(
        "date", "item", "count", "net_sales", "transaction_id", "device_id",
        "corrected_total_net", "is_mapped", "location",
    )


def stream_monthly_site_revenue(
    spark: SparkSession, data_dir: str, rules: VenueRules = RULES, work: str | None = None
) -> DataFrame:
    """Running on-site revenue per month and attributed site over a till stream."""
    work = work or new_run_dir(spark, "stream_site_revenue")
    lookup = VenueData(spark, data_dir, rules).room_lookup
    files = table_files(data_dir, "on_site_payments")
    return ingest.stream_monthly_site_revenue(
        spark, files, lookup, f"{work}/totals", f"{work}/checkpoint", rules, "*"
    )


def refresh_reports(
    spark: SparkSession, data_dir: str, rules: VenueRules = RULES, out: str | None = None
) -> DataFrame:
    """Rebuild the clean tables, the lookup and the three published reports.

    Tables are written to a new folder (``out`` or a fresh one under the
    shared folder); the reports are then published over the written tables,
    so a run that fails before the end leaves the earlier reports in place.
    Returns one row per output with its row count.
    """
    out = (out or new_run_dir(spark, "refresh")).rstrip("/")
    d = VenueData(spark, data_dir, rules)
    write_table(d.clean_bookings, f"{out}/clean_bookings")
    stored_bookings = spark.read.parquet(f"{out}/clean_bookings")
    d = d.with_frames(clean_bookings=stored_bookings)
    write_table(d.room_lookup, f"{out}/room_lookup")
    stored_lookup = spark.read.parquet(f"{out}/room_lookup")
    d = d.with_frames(clean_bookings=stored_bookings, room_lookup=stored_lookup)
    till = jobs.ingest_on_site_payments_frame(d).withColumn("month", month_start("date"))
    write_table(till, f"{out}/clean_on_site_payments", partition_by=["month"])

    stored_till = spark.read.parquet(f"{out}/clean_on_site_payments").drop("month")
    written = d.with_frames(
        clean_bookings=stored_bookings,
        corrected_bookings=revenue.correct_booking_revenue(stored_bookings, rules),
        room_lookup=stored_lookup,
        corrected_sales=stored_till,
        flagged_sales=stored_till,
        assigned_sales=stored_till,
    )

    reports = {
        "monthly_performance": jobs.monthly_performance_frame(written),
        "location_performance": jobs.location_performance_frame(written),
        "room_performance": jobs.room_performance_frame(written),
    }
    for name, frame in reports.items():
        write_table(frame, f"{out}/{name}")
    for name in reports:
        publish_report(spark.read.parquet(f"{out}/{name}"), name)

    outputs = {
        "clean_bookings": f"{out}/clean_bookings",
        "room_lookup": f"{out}/room_lookup",
        "clean_on_site_payments": f"{out}/clean_on_site_payments",
        **{name: f"{out}/{name}" for name in reports},
    }
    counted = [
        spark.read.parquet(path).select(F.lit(name).alias("name")) for name, path in outputs.items()
    ]
    union = counted[0]
    for frame in counted[1:]:
        union = union.unionByName(frame)
    return union.groupBy("name").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
