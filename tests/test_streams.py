"""Streams that stop half-way, get late files and start again."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from roomledger.operators import cleaning
from roomledger.plans import jobs, maintenance
from roomledger.plans.context import VenueData
from roomledger.sources.sinks import new_run_dir
from roomledger.streaming import ingest


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bookings_after_a_stop_and_late_files(spark, sf0001, monkeypatch):
    raw = VenueData(spark, sf0001).raw.bookings
    newer, older = raw.filter("exported_at >= '2025-10-01'"), raw.filter("exported_at < '2025-10-01'")
    work = new_run_dir(spark, "test_stream")
    newer.repartition(2).write.parquet(f"{work}/in")
    args = (spark, f"{work}/in", f"{work}/table", f"{work}/checkpoint", "*.parquet", 1)

    written = []

    def fails_once(df, folder, write=ingest.write_version):
        if len(written) == 1:
            written.append("failed")
            raise OSError("made-up failure of the second batch")
        write(df, folder)
        written.append("done")

    monkeypatch.setattr(ingest, "write_version", fails_once)
    with pytest.raises(PySparkException):
        ingest.stream_booking_ingest(*args)
    assert _same_rows(ingest.stream_booking_ingest(*args), cleaning.clean_bookings(newer))
    # Exports older than those already merged arrive late.
    older.coalesce(1).write.mode("append").parquet(f"{work}/in")
    out = ingest.stream_booking_ingest(*args)
    assert _same_rows(out, cleaning.clean_bookings(raw))
    assert written == ["done", "failed", "done", "done"]
    assert _same_rows(ingest.stream_booking_ingest(*args), out)


def test_till_streams_after_late_files(spark, sf0001):
    d = VenueData(spark, sf0001)
    work = new_run_dir(spark, "test_stream")
    early, late = (d.raw.on_site_payments.filter(c) for c in ("date < '2025-07-01'", "date >= '2025-07-01' or date is null"))
    for part in (early, late):
        part.coalesce(1).write.mode("append").parquet(f"{work}/in")
        lines = ingest.stream_on_site_ingest(
            spark, f"{work}/in", d.room_lookup, f"{work}/till", f"{work}/till-checkpoint", d.rules, "*.parquet"
        )
        totals = ingest.stream_monthly_site_revenue(
            spark, f"{work}/in", d.room_lookup, f"{work}/totals", f"{work}/totals-checkpoint", d.rules, "*.parquet"
        )
    files = Counter(f.split("month=")[1].split("/")[0] for f in spark.read.parquet(f"{work}/till").inputFiles())
    assert max(files.values()) <= 8
    expected = jobs.ingest_on_site_payments_frame(d)
    assert _same_rows(lines.select(expected.columns), expected)
    summed = expected.selectExpr("date_trunc('month', date) month", "location", "corrected_total_net", "count")
    summed = summed.groupBy("month", "location").agg({"*": "count", "corrected_total_net": "sum", "count": "sum"})
    want = {(r.month, r.location): (r["count(1)"], r["sum(corrected_total_net)"], r["sum(count)"]) for r in summed.collect()}
    assert {(r.month, r.location): (r.n_lines, r.revenue, r.units) for r in totals.collect()} == want


@pytest.mark.parametrize("job", ["stream_booking_ingest", "stream_on_site_ingest", "stream_monthly_site_revenue"])
def test_streams_read_tables_stored_as_folders(spark, sf0001, job):
    folder = new_run_dir(spark, "test_tables")
    for name in ("bookings", "on_site_payments", "booking_categories", "room_till_items", "room_active_periods"):
        getattr(VenueData(spark, sf0001).raw, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    run = getattr(maintenance, job)
    expected = run(spark, sf0001)
    assert expected.count() > 0
    assert _same_rows(run(spark, folder), expected)
