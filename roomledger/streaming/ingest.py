"""Structured Streaming ingestion of both feeds, restartable from checkpoints.

Each stream reads Parquet files with the declared schema as they land. A
replayed micro-batch changes no result: the file sink commits each one through
its metadata log, running totals are keyed by batch id, and merging a batch of
bookings twice gives the same table. Nothing is dropped for lateness: the
project defines no lateness limit, and the stateful aggregate keeps one row
per (month, site), a state bounded by the calendar and the sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import month_start
from roomledger.operators.cleaning import latest_per_key, trim_room_names
from roomledger.operators.lookup import assign_sale_location
from roomledger.operators.revenue import correct_on_site_revenue
from roomledger.schemas import BOOKING_COLUMNS, ON_SITE_COLUMNS, schema_of
from roomledger.sources.sinks import cut_lineage, read_version, write_version


def read_stream(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``, with the table's declared schema.

    ``file_glob`` picks the table's files when the folder holds other files too
    (default ``<table>*.parquet``); each micro-batch takes up to
    ``files_per_batch`` new files.
    """
    return (
        spark.readStream.schema(schema_of(table))
        .option("pathGlobFilter", file_glob or f"{table}*.parquet")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_booking_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    file_glob: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream booking export rows into the kept bookings table and return it.

    Each micro-batch is merged into the table, which holds one row per booking
    number: the latest export, room names trimmed. Rows arriving late, after a
    newer export, never win, and merging a batch again changes nothing. Run
    again with the same checkpoint to resume after a stop.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = trim_room_names(batch).select(*BOOKING_COLUMNS)
        held = read_version(batch.sparkSession, sink)
        merged = rows if held is None else held.unionByName(rows)
        write_version(latest_per_key(merged, "booking_number", "exported_at").select(*BOOKING_COLUMNS), sink)

    query = (
        read_stream(spark, source, "bookings", file_glob, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    kept = read_version(spark, sink)
    return spark.createDataFrame([], schema_of("bookings")) if kept is None else kept


def clean_till_stream(lines: DataFrame, lookup: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Till lines with corrected revenue, mapped flag and attributed site.

    The lookup is computed once, so every micro-batch of a run sees the same one.
    """
    return assign_sale_location(correct_on_site_revenue(lines, rules), cut_lineage(lookup), rules)


def stream_on_site_ingest(
    spark: SparkSession,
    source: str,
    lookup: DataFrame,
    sink: str,
    checkpoint: str,
    rules: VenueRules = RULES,
    file_glob: str | None = None,
    files_per_month: int = 8,
) -> DataFrame:
    """Stream till lines into the clean till table (partitioned by month) and read it back.

    Every line is appended exactly once, identical lines included. A
    micro-batch writes each month in at most ``files_per_month`` files, so a
    batch that holds a single busy month still has that many tasks writing.
    """
    lines = read_stream(spark, source, "on_site_payments", file_glob)
    clean = clean_till_stream(lines, lookup, rules).withColumn("month", month_start("date"))
    share = F.pmod(F.xxhash64("date", "transaction_id", "item"), F.lit(files_per_month))
    query = (
        clean.repartition("month", share)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("month")
        .trigger(availableNow=True)
        .start(sink)
    )
    _run_to_end(query)
    return spark.read.parquet(sink).select(*ON_SITE_COLUMNS, "corrected_total_net", "is_mapped", "location")


def stream_monthly_site_revenue(
    spark: SparkSession,
    source: str,
    lookup: DataFrame,
    sink: str,
    checkpoint: str,
    rules: VenueRules = RULES,
    file_glob: str | None = None,
) -> DataFrame:
    """Running on-site revenue per month and attributed site as till lines stream in.

    The aggregation state lives in the checkpoint; each micro-batch writes
    the groups it updated, tagged with its batch id, and the current totals
    are the latest written row of each group.
    """
    lines = clean_till_stream(read_stream(spark, source, "on_site_payments", file_glob), lookup, rules)
    totals = lines.groupBy(month_start("date").alias("month"), "location").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum("corrected_total_net").cast("decimal(20,2)").alias("revenue"),
        F.sum("count").cast("bigint").alias("units"),
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sink)

    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_updates)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    written = spark.read.parquet(sink)
    return latest_per_key(written, ["month", "location"], "batch_id").select(
        "month", "location", "n_lines", "revenue", "units"
    )
