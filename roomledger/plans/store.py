"""The kept clean bookings table, updated by merging export batches.

The table is an append-only set of booking versions in Parquet; its current
content is the latest export of each booking number. Merging a batch appends
only the versions that are newer than what the table holds for their number
(or numbers it does not hold yet), so

- a newer export replaces an older one, and a late older export is ignored;
- applying a batch again appends nothing, and batches may come in any order;
- a merge that stops half way either committed its append or did not
  (Spark's job commit moves files in at the end), so re-running it resumes
  without loss or duplicates.

Every merge reads only the two key columns of the table to decide what is
new, and writes only the new versions. Its rows carry an id of the merge: as
one merge writes a booking number once, a table filled by a single merge is
read as it is, without looking for the latest versions again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.cleaning import latest_per_key, trim_room_names
from roomledger.schemas import BOOKING_COLUMNS, schema_of


class BookingStore:
    """Clean bookings kept at ``path`` and merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{schema_of('bookings')}, _merge string").parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def merge(self, batch: DataFrame) -> None:
        """Merge one export batch: newer versions win, older or repeated ones are ignored."""
        incoming = latest_per_key(trim_room_names(batch.select(*BOOKING_COLUMNS)), "booking_number", "exported_at")
        held = self._versions()
        if held is not None:
            known = held.groupBy("booking_number").agg(F.max("exported_at").alias("_held_at"))
            incoming = (
                incoming.join(known, "booking_number", "left")
                .filter(F.col("_held_at").isNull() | (F.col("exported_at") > F.col("_held_at")))
                .drop("_held_at")
            )
        merge_id = F.lit(uuid.uuid4().hex).alias("_merge")
        incoming.select(*BOOKING_COLUMNS, merge_id).write.mode("append").parquet(self.path)

    def current(self) -> DataFrame:
        """The clean bookings: latest version of each booking number."""
        held = self._versions()
        if held is None:
            return self.spark.createDataFrame([], schema_of("bookings"))
        merges = held.select("_merge").distinct().limit(2).collect()
        if len(merges) == 1 and merges[0]["_merge"] is not None:  # NULL in tables kept before merges had ids
            return held.select(*BOOKING_COLUMNS)
        return latest_per_key(held, "booking_number", "exported_at").select(*BOOKING_COLUMNS)
