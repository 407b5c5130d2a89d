"""Column helpers: zip padding, strict UTC parsing, stable ids and accent folding."""

import datetime as dt

from pyspark.sql import functions as F

from tradewind.functions import fold_accents, pad_zip, parse_utc_timestamp, stable_id


def test_pad_zip(spark):
    df = spark.createDataFrame([("1310",), (" 01310 ",), ("123456",), ("",), (None,)], "z string")
    assert [r[0] for r in df.select(pad_zip("z")).collect()] == ["01310", "01310", "123456", "00000", None]


def test_parse_is_strict_and_zone_free(spark):
    values = ["2017-02-28 10:00:00", "2017-02-30 10:00:00", "2017-2-28 10:00:00", "2017-02-28T10:00:00",
              " 2017-02-28 10:00:00", "2017-02-28 24:00:00", "", None, "2016-02-29 23:59:59"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r[0] for r in df.select(F.unix_seconds(parse_utc_timestamp("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    utc = dt.timezone.utc
    assert got == [
        int(dt.datetime(2017, 2, 28, 10, tzinfo=utc).timestamp()), None, None, None, None, None, None, None,
        int(dt.datetime(2016, 2, 29, 23, 59, 59, tzinfo=utc).timestamp()),
    ]


def test_stable_ids(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1)], "k string, n int")
    ids = [r[0] for r in df.select(stable_id("payment", "k", "n")).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 3
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)
    other = [r[0] for r in df.select(stable_id("order", "k", "n")).collect()]
    assert not set(ids) & set(other)


def test_fold_accents(spark):
    df = spark.createDataFrame([("diseño Ångström résumé ç",), ("é",)], "s string")
    assert [r[0] for r in df.select(fold_accents("s")).collect()] == ["diseno Angstrom resume c", "e"]
