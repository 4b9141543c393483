"""Window helpers for groups that may be very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.sinks import cut_lineage


def running_sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    alias: str,
    blocks: int | None = None,
) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the rows before each row of its
    group, in ``order`` (0 for the first row).

    Gives what ``sum(value)`` over ``partitionBy(keys).orderBy(order)`` with
    frame ``(unboundedPreceding, -1)`` gives, without holding a group in one
    task. Rows are range-partitioned on ``(keys, order)`` into ``blocks``
    ranges, so a group holding a third of all rows spans a third of the
    ranges. Each range's group total is summed over the earlier ranges of its
    group (at most one row per range and group), and each row adds the
    running sum inside its own range. The numbered ranges are checkpointed to
    the shared folder, so re-run stages see the same range of every row.

    ``keys`` must not be NULL, and ``(keys, order)`` should order the rows
    totally (ties get an arbitrary order among themselves).
    """
    keys = list(keys)
    n = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocked = cut_lineage(
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(F.sum(value).alias("_block_total"))
        .select(
            *keys,
            "_block",
            F.coalesce(F.sum("_block_total").over(earlier_blocks), F.lit(0)).alias("_offset"),
        )
    )
    inside = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = blocked.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        within.join(offsets, [*keys, "_block"], "inner")
        .withColumn(alias, F.col("_offset") + F.col("_inside"))
        .drop("_block", "_offset", "_inside")
    )
