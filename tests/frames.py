"""Small typed frames for tests: rows name only the columns they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.schemas import columns_of, schema_of


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A frame of the named table; unlisted columns are NULL."""
    cols = columns_of(name)
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of(name))
