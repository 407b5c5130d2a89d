"""Damaged records in exported files: each is set aside alone, with its file, text and reason. All data is made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tradewind.plans import jobs
from tradewind.sources import snapshots
from tradewind.sources.records import csv_records, json_records

SCHEMA = "id long, price decimal(10,2), at timestamp, note string, absent int"


@pytest.mark.parametrize("multiline", [True, False])
def test_csv(spark, tmp_path, multiline):
    lines = ['note,id,price,at', '"a ""q"", b",1,2.50,2018-01-01 00:00:00', "x,2,n/a,", "y,3", "z,4,1,,5", ",,,", "NA,6, 7 ,yesterday", "last,7,8,"]
    (tmp_path / "one.csv").write_text("\n".join(lines[:4]) + "\n")
    (tmp_path / "two.csv").write_text("\n".join([lines[0], *lines[4:]]) + "\n")
    good, bad = csv_records(spark, str(tmp_path), T.StructType.fromDDL(SCHEMA), "things", multiline)
    assert sorted(map(tuple, good.collect()), key=str) == sorted([
        (1, Decimal("2.50"), dt.datetime(2018, 1, 1), 'a "q", b', None), (None, None, None, None, None), (7, Decimal("8.00"), None, "last", None)], key=str)
    assert good.select("note").count() == good.select("id").count() == 3  # whatever columns are read
    found = {r.record: (r.source, r.record_id, r.reason, r.file.rsplit("/", 1)[1]) for r in bad.collect()}
    assert found == {"x,2,n/a,": ("things", "x", "bad_value", "one.csv"), "y,3": ("things", "y", "missing_columns", "one.csv"),
                     "z,4,1,,5": ("things", "z", "extra_columns", "two.csv"), "NA,6, 7 ,yesterday": ("things", "NA", "bad_value", "two.csv")}


def test_json(spark, tmp_path):
    schema = T.StructType.fromDDL("_id string, attributes string, tags array<string>, n int, at struct<made: timestamp, by: string>")
    lines = ['{"_id": "1", "attributes": {"a": 2970.0, "b": [1]}, "tags": ["x", null], "n": 5, "at": {"made": "2024-01-01T00:00:00Z"}}',
             '{"_id": "2", "attributes": {"a": 4, "n": 1}', '{"_id": "3", "attributes": [1]}', '{"_id": "4"}', "not json", "",
             '{"_id": "5", "n": "many"}', '{"_id": "6", "at": {"made": "soon"}}', '{"_id": "7", "tags": "x"}']
    (tmp_path / "docs.json").write_text("\n".join(lines) + "\n")
    good, bad = json_records(spark, str(tmp_path / "docs.json"), schema, "docs", "_id", ("attributes",))
    rows = {r["_id"]: r for r in good.collect()}
    assert set(rows) == {"1", "4"} and rows["1"].tags == ["x", None] and rows["1"].n == 5
    assert rows["1"].attributes == '{"a": 2970.0, "b": [1]}' and rows["1"]["at"].made == dt.datetime(2024, 1, 1)
    assert good.select("_id").count() == 2
    assert {(r.record_id, r.reason) for r in bad.collect()} == {
        ("2", "bad_json"), ("3", "bad_json"), (None, "bad_json"), ("5", "bad_value"), ("6", "bad_value"), ("7", "bad_value")}


def test_a_load_from_csv_survives_a_bad_number(spark, tmp_path):
    from tests.raw_rows import raw_tables

    for name, table in raw_tables(spark).items():
        folder = tmp_path / f"{name}.csv"
        folder.mkdir()
        rows = [",".join("" if v is None else str(v).replace("+00:00", "") for v in r) for r in table.collect()]
        if name == "order_items":
            rows.append("99,o1,3,p1,s1,cheap,1.00")
        (folder / "part.csv").write_text("\n".join([",".join(table.columns), *rows]) + "\n")
    jobs.load_warehouse(spark, str(tmp_path), f"{tmp_path}/warehouse", file_format="csv")
    quarantined = snapshots.read_published(spark, f"{tmp_path}/warehouse", "_quarantine")
    assert [tuple(r) for r in quarantined.where("src_line = 99").collect()] == [("order_items", "bad_value", 99)]
