"""Cleaning of the raw booking exports and generic row repairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.expressions import dec, round_money, row_digest, trim_spaces
from roomledger.schemas import BOOKING_COLUMNS


def trim_room_names(bookings: DataFrame, column: str = "escape_room") -> DataFrame:
    """Strip leading and trailing spaces from room names so a room forms one group.

    Only U+0020 is removed; a no-break space or a case difference still makes
    another room name, which the room lookup check then reports.
    """
    return bookings.withColumn(column, trim_spaces(column))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the largest ``order_col`` for each key.

    Written as ``row_number() == 1`` so Spark can add a partial group limit
    before the shuffle; ties must hold identical rows for the result to be
    deterministic, which is the case for export versions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def clean_bookings(raw_bookings: DataFrame) -> DataFrame:
    """One current row per booking: the latest export of each booking number.

    Exact repeats (a file loaded twice) collapse, a later export replaces an
    earlier one, and room names lose outer spaces. All columns keep their
    types; no row is dropped for its dates, status or money.
    """
    latest = latest_per_key(raw_bookings.select(*BOOKING_COLUMNS), "booking_number", "exported_at")
    return trim_room_names(latest).select(*BOOKING_COLUMNS)


def booking_key_violations(raw_bookings: DataFrame) -> DataFrame:
    """Booking numbers held by two or more export rows, the key check before loading.

    ``n_rows`` counts every row, ``n_versions`` the distinct export times and
    ``n_distinct_rows`` the distinct whole rows (NULLs equal). Whole rows are
    compared by digest, so only the two key columns and 16 bytes of each row
    are shuffled, and copies of a row are counted before the shuffle.
    """
    distinct_rows = (
        raw_bookings.filter(F.col("booking_number").isNotNull())
        .groupBy("booking_number", "exported_at", row_digest(BOOKING_COLUMNS).alias("_row"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        distinct_rows.groupBy("booking_number")
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count_distinct("exported_at").cast("bigint").alias("n_versions"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def booking_status_changes(raw_bookings: DataFrame) -> DataFrame:
    """Bookings exported at two or more times, with first and last status and payment.

    Distinct rows only. ``status_changed`` is NULL-safe and case-sensitive.
    One aggregation per booking number with ``min_by``/``max_by`` on the export
    time, so there is a single shuffle and it combines map-side.
    """
    rows = raw_bookings.select("booking_number", "exported_at", "status", "total_paid").distinct()
    first = F.struct("status", "total_paid")
    agg = rows.groupBy("booking_number").agg(
        F.count_distinct("exported_at").alias("n_versions"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.min_by(first, "exported_at").alias("_first"),
        F.max_by(first, "exported_at").alias("_last"),
    )
    return agg.filter(F.col("n_versions") >= 2).select(
        "booking_number",
        F.col("n_versions").cast("bigint").alias("n_versions"),
        "first_exported_at",
        "last_exported_at",
        F.col("_first.status").alias("first_status"),
        F.col("_last.status").alias("last_status"),
        F.col("_first.total_paid").alias("first_paid"),
        F.col("_last.total_paid").alias("last_paid"),
        (~F.col("_first.status").eqNullSafe(F.col("_last.status"))).alias("status_changed"),
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that break a primary key: held by two or more rows, or NULL.

    Returns the key columns and ``n``, the rows holding that value; an empty
    result means the key holds. Counting is one grouped aggregation, combined
    map-side, so a value repeated across a third of the rows costs one
    partial row per partition.
    """
    keys = list(keys)
    any_null = None
    for k in keys:
        part = F.col(k).isNull()
        any_null = part if any_null is None else any_null | part
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .filter((F.col("n") > 1) | any_null)
    )


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union by column name: ``rows`` added below ``df``.

    Columns of ``df`` that ``rows`` lacks are NULL on the added rows; columns
    only ``rows`` has are an error, so a typo cannot add a column silently.
    """
    extra = [c for c in rows.columns if c not in df.columns]
    if extra:
        raise ValueError(f"rows have columns the table lacks: {extra}")
    return df.unionByName(rows, allowMissingColumns=True).select(*df.columns)


def patch_rows(df: DataFrame, where: Column, values: Mapping[str, object]) -> DataFrame:
    """Overwrite columns on the rows matching ``where``; other rows are unchanged.

    A NULL predicate leaves the row alone. Values keep the column's type.
    """
    types = dict(df.dtypes)
    changes = {}
    for name, value in values.items():
        new = value if isinstance(value, Column) else F.lit(value)
        changes[name] = F.when(F.coalesce(where, F.lit(False)), new.cast(types[name])).otherwise(
            F.col(name)
        )
    return df.withColumns(changes)


def merge_export_columns(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Fold site-specific export columns into shared ones and drop unused ones.

    ``groups`` maps a shared column to the site columns that hold its values;
    the first non-NULL value wins, in the order given. Folded source columns
    and the ``drop`` list are removed.
    """
    out = df
    consumed: set[str] = set()
    for target, sources in groups.items():
        present = [c for c in sources if c in out.columns]
        if not present:
            continue
        out = out.withColumn(target, F.coalesce(*[F.col(c) for c in present]))
        consumed.update(c for c in present if c != target)
    to_drop = [c for c in list(consumed) + list(drop) if c in out.columns]
    return out.drop(*to_drop)


def mask_revenue(df: DataFrame, money_columns: Sequence[str], factor: Decimal | str) -> DataFrame:
    """Scale money columns by one secret factor, keeping cents.

    Each value becomes ``round(value * factor, 2)`` half away from zero in
    exact decimal arithmetic; NULL stays NULL. Apply it last, to shared
    copies only, since corrections test literal amounts.
    """
    f = dec(factor)
    out = df
    for name in money_columns:
        out = out.withColumn(name, round_money(F.col(name) * f))
    return out
