"""Samples of bounded size for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def hashed_sample(rows: DataFrame, key: Column, most: int, group: str | None = None) -> DataFrame:
    """All rows, or about ``most`` of them, chosen by the hash of ``key``.

    With a ``group`` column its values get equal shares, and a value with
    fewer rows than its share keeps them all. Rows are counted first, so each
    partition only returns rows of the sample, however many partitions there are.
    """
    by = F.col(group) if group else F.lit(0)
    sizes = sorted((n, value) for value, n in rows.groupBy(by.alias("value")).count().collect())
    limits, left = [], most
    for i, (n, value) in enumerate(sizes):
        share = left / (len(sizes) - i)
        left -= min(n, share)
        if n > share:
            limits += [F.lit(value), F.lit(int(share / n * _STEPS))]
    if not limits:
        return rows
    limit = F.coalesce(F.try_element_at(F.create_map(*limits), by), F.lit(_STEPS))
    return rows.filter(F.pmod(key, F.lit(_STEPS)) < limit)
