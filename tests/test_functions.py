import datetime as dt

from pyspark.sql import functions as F

from eventflow.functions.json import looks_like_one_object
from eventflow.functions.keys import composite_key, fitting_row_key, key_byte_length, safe_folder_name
from eventflow.functions.time import (
    archive_destination,
    day_window_start,
    epoch_millis,
    millis_timestamp,
    parse_iso_instant,
    parse_iso_instant_micros,
    utc_hour_path,
)


def one(spark, col, text):
    return spark.createDataFrame([(text,)], "t string").select(col.alias("x")).collect()[0].x


def test_epoch_millis_floors(spark):
    assert one(spark, epoch_millis(parse_iso_instant(F.col("t"))), "2024-01-01T00:00:07.179575Z") == 1704067207179
    assert one(spark, epoch_millis(parse_iso_instant(F.col("t"))), "1969-12-31T23:59:59.9995Z") == -1
    ms = one(spark, F.unix_micros(millis_timestamp(parse_iso_instant(F.col("t")))), "1969-12-31T23:59:59.9995Z")
    assert ms == -1000


def test_composite_key_is_plain_join(spark):
    df = spark.createDataFrame([("a:b", "c"), ("a", "b:c"), (None, "x")], "p string, q string")
    got = [r.k for r in df.select(composite_key(F.col("p"), F.col("q")).alias("k")).collect()]
    assert got == ["a:b:c", "a:b:c", None]


def test_row_key_limit_counts_bytes(spark):
    t = "1741568523123"
    rows = [(t + ":" + "a" * 4082,), (t + ":" + "a" * 4083,), (t + ":" + "あ" * 1361,)]
    df = spark.createDataFrame(rows, "k string").select(key_byte_length(F.col("k")).alias("n"),
                                                        fitting_row_key(F.col("k")).alias("b"))
    got = [(r.n, r.b is not None) for r in df.collect()]
    assert got == [(4096, True), (4097, False), (4097, False)]


def test_hour_path_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        f = utc_hour_path(parse_iso_instant(F.col("t")))
        assert one(spark, f, "2024-03-10T02:30:00Z") == "2024/03/10/02"
        assert one(spark, f, "2024-11-03T06:30:00Z") == "2024/11/03/06"
        assert one(spark, f, "2025-03-01T08:30:00+09:00") == "2025/02/28/23"
        ws = one(spark, F.unix_micros(day_window_start(parse_iso_instant(F.col("t")))), "2025-03-10T23:59:59Z")
        assert ws == int(dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_archive_destination(spark):
    df = spark.createDataFrame([("co1", "2024-01-01T08:30:00+09:00"), (None, "2024-01-01T00:00:00Z"),
                                ("co1", None), ("../x", "2024-01-01T00:00:00Z")], "c string, t string")
    got = [r.d for r in df.select(archive_destination(safe_folder_name(F.col("c")),
                                                      parse_iso_instant(F.col("t"))).alias("d")).collect()]
    assert got == ["co1/2023/12/31/23", "notIdentified", "notIdentified", "notIdentified"]


def test_instants_on_the_edges(spark):
    micros = {
        "2024-02-29T23:59:59.999999999Z": 1709251199999999, "1969-12-31T23:59:59.9999999Z": -1,
        "1969-12-31T23:59:59.0000009-00:30": 1799000000, "2025-03-10T08:30:00+18:00": 1741530600000000,
        "0001-01-01T00:00:00Z": -62135596800000000, "9999-12-31T23:59:59.999999Z": 253402300799999999,
        # Not on the calendar or clock, an offset out of range, outside years 1 to 9999 in UTC, or another shape.
        "2023-02-29T00:00:00Z": None, "2025-03-10T24:00:00Z": None, "2025-03-10T00:00:60Z": None,
        "2025-03-10T00:00:00+18:01": None, "2025-03-10T00:00:00+05:60": None, "0000-12-31T00:00:00Z": None,
        "0001-01-01T00:00:00+00:01": None, "9999-12-31T23:59:59-00:01": None, "2025-03-10T00:00:00": None,
        " 2025-03-10T00:00:00Z": None, "2025-03-10T00:00:00Z\n": None, "2025-03-10": None, "epoch": None,
    }
    texts = spark.createDataFrame([(text,) for text in micros], "text STRING")
    got = texts.select("text", parse_iso_instant_micros(F.col("text")).alias("us"))
    assert dict(got.collect()) == micros


def test_whitespace_around_objects(spark):
    objects = {"{}": True, ' \t\r\n{"a":1}\n': True, '{"a":1} ': True, ' {"a":1}': True, " {}": False, "﻿{}": False,
               "{": False, "}": False, "": False, " ": False, "[{}]": False, None: False}
    values = spark.createDataFrame([(value,) for value in objects], "value STRING")
    assert dict(values.select("value", looks_like_one_object(F.col("value"))).collect()) == objects
