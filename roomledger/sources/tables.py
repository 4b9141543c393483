"""Typed readers for the venue's feeds and configuration tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

from roomledger.schemas import TABLE_DDL, schema_of
from roomledger.sources.csv_records import csv_records

#: CSV files up to this size go to one task each.
WHOLE_FILE_BYTES = 64 << 20


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(data_dir: str, name: str) -> str:
    """Pattern that matches a table's path alone, for streams: unlike a plain path,
    it may name a single file as well as a folder of files."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference).

    Column pruning and filter pushdown reach the scan because the frame is a
    plain ``spark.read.parquet`` relation.
    """
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class VenueTables:
    """Lazy handles on every raw table of one data folder."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_DDL:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def exactly(value: Column, type_: DataType) -> Column:
    """Text as a typed value; an error where the type cannot hold it unchanged."""
    if isinstance(type_, StringType):
        return value
    typed = value.try_cast(type_)
    fits = typed.isNotNull()
    if isinstance(type_, DecimalType):
        fits &= F.coalesce(value.try_cast(DecimalType(38, 18)) == typed, F.lit(False))
    problem = F.concat(F.lit(f"not a value of type {type_.simpleString()}: "), value)
    return F.when(value.isNull() | fits, typed).otherwise(F.raise_error(problem).cast(type_))


def _has_large_file(spark: SparkSession, path: str | Sequence[str]) -> bool:
    files = spark.read.format("binaryFile").load(path).select("length")  # lists the files, reads none
    return not files.filter(F.col("length") > WHOLE_FILE_BYTES).isEmpty()


def load_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str,
    *,
    multiline: bool = True,
    null_value: str = "\\N",
) -> DataFrame:
    """Load a typed table from UTF-8, comma-separated CSV files with a header.

    Doubled quotes, embedded newlines and outer white space are read as they
    are (``escape='"'``, ``multiLine``). Only ``null_value`` reads as NULL, so
    a quoted empty string stays an empty string. A value that its column's type
    cannot hold unchanged, such as a third decimal place, stops the load.

    Spark gives a multi-line file to one task. So where a file is larger than
    ``WHOLE_FILE_BYTES``, many tasks read the files in parts (see ``csv_records``),
    after one or two more passes over them that run at once. ``multiline=False``
    spares these where no value holds a line break. Compressed files stay whole.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    as_text = StructType([StructField(f.name, StringType()) for f in target])
    options = {"quote": '"', "escape": '"', "lineSep": "\n", "nullValue": null_value, "emptyValue": "", "mode": "FAILFAST"}
    if multiline and _has_large_file(spark, path):
        records = csv_records(spark, path, target.names)
        text = records.select(F.from_csv("record", as_text.toDDL(), options).alias("row")).select("row.*")
    else:
        reader = spark.read.schema(as_text).options(header=True, enforceSchema=False, encoding="UTF-8", multiLine=multiline, **options)
        text = reader.csv(path)
    return text.select([exactly(F.col(f.name), f.dataType).alias(f.name) for f in target])


def combine_exports(
    exports: Mapping[str, DataFrame | Sequence[DataFrame]],
    site_column: str = "location",
) -> DataFrame:
    """Stack per-site export files whose columns differ, tagging each row with its site.

    ``exports`` maps a site name to that site's export frames (one per quarter).
    Columns missing from a frame come out NULL; the site tag overwrites any
    existing column of that name. No row is dropped or reordered on purpose;
    sorting is left to the sink.
    """
    tagged = []
    for site, frames in exports.items():
        seq = [frames] if isinstance(frames, DataFrame) else list(frames)
        for frame in seq:
            tagged.append(frame.withColumn(site_column, F.lit(site)))
    if not tagged:
        raise ValueError("no export frames given")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
