"""CSV files that many tasks read in parts."""

from __future__ import annotations

import random

import pytest

from roomledger.sources import tables
from roomledger.sources.tables import load_csv


@pytest.fixture
def in_parts(spark, monkeypatch):
    monkeypatch.setattr(tables, "WHOLE_FILE_BYTES", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_records_survive_any_cut_of_a_large_file(spark, tmp_path, in_parts):
    # Made-up values full of quotes, commas and line breaks; some span several parts.
    draw = random.Random(5)
    rows = [(i, *("".join(draw.choices('aé,"\n\r ', k=draw.choice([0, 3, 9, 150]))) for _ in range(2)), '5" pipe') for i in range(200)]
    path = tmp_path / "table.csv"
    lines = [",".join([str(i), *('"' + v.replace('"', '""') + '"' for v in values), plain]) for i, *values, plain in rows]
    path.write_text("\n".join(["i,A,b,c", *lines[:50], "", *lines[50:]]), encoding="utf-8", newline="")
    loaded = load_csv(spark, str(path), "i int, a string, b string, c string")
    assert loaded.rdd.getNumPartitions() > 50
    assert sorted(map(tuple, loaded.collect())) == rows


@pytest.mark.parametrize(("text", "problem"), [
    ("a,x\n1,2\n", "header"), ("a,b\r\n1,2\r\n", "header"), ('a,b\n1,"2\n3\n', "ends inside a quoted value"), ("a,b\n1\n", "(?i)malformed"),
])
def test_a_broken_large_file_stops_the_load(spark, tmp_path, in_parts, text, problem):
    path = tmp_path / "table.csv"
    path.write_text(text, newline="")
    with pytest.raises(Exception, match=problem):
        load_csv(spark, str(path), "a string, b string").collect()
