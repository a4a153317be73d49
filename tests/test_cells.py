# Events and cells here are made up for the test.
import datetime as dt

from pyspark.sql import functions as F

from eventflow.operators.cells import (
    cells_in_time_range,
    current_cells,
    key_collisions,
    split_oversized_keys,
    wide_rows,
    with_event_key,
)

UTC = dt.timezone.utc


def events(spark, rows):
    return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, ts timestamp, itemId string, sku string, "
                                       "userAccountId string, couponCode string")


def test_wide_rows_five_cells(spark):
    ts = dt.datetime(2025, 3, 10, 0, 0, 0, 123456, tzinfo=UTC)
    ev = events(spark, [(1, ts, ts, "it:1", "s", "u", "")])
    cells = wide_rows(with_event_key(ev)).collect()
    assert len(cells) == 5
    got = {bytes(c.qualifier).decode(): bytes(c.value).decode() for c in cells}
    assert got == {"eventTimestamp": "1741564800123", "userAccount": "u", "itemId": "it:1", "sku": "s",
                   "couponCode": ""}
    assert {bytes(c.row_key) for c in cells} == {b"1741564800123:it:1"} and {c.family for c in cells} == {"raw"}


def test_oversized_keys_are_split_off(spark):
    ts = dt.datetime(2025, 3, 10, tzinfo=UTC)
    ev = events(spark, [(1, ts, ts, "a" * 4082, "s", "u", ""), (2, ts, ts, "a" * 4083, "s", "u", "")])
    fitting, oversized = split_oversized_keys(with_event_key(ev))
    assert [r.seq for r in fitting.collect()] == [1] and [r.seq for r in oversized.collect()] == [2]


def test_current_cells_latest_wins(spark):
    t1, t2 = dt.datetime(2025, 1, 1, tzinfo=UTC), dt.datetime(2025, 1, 2, tzinfo=UTC)
    log = spark.createDataFrame([
        (b"k", "raw", b"q", b"old", t1, None), (b"k", "raw", b"q", b"new", t2, 5), (b"k", "raw", b"q", b"newer", t2, 9),
        (b"k", "raw", b"r", b"stored", t2, None), (b"k", "raw", b"r", b"fresh", t2, 1), (b"k", "meta", b"q", b"m", t1, None),
    ], "row_key binary, family string, qualifier binary, value binary, version_ts timestamp, seq long")
    order = [F.col("seq").isNotNull(), F.coalesce(F.col("seq"), F.lit(-1))]
    got = {(bytes(r.row_key), r.family, bytes(r.qualifier)): bytes(r.value) for r in current_cells(log, order).collect()}
    assert got == {(b"k", "raw", b"q"): b"newer", (b"k", "raw", b"r"): b"fresh", (b"k", "meta", b"q"): b"m"}


def test_two_buyers_same_millisecond_collide(spark):
    ts = dt.datetime(2025, 3, 10, 0, 0, 0, 123456, tzinfo=UTC)
    ts2 = dt.datetime(2025, 3, 10, 0, 0, 0, 123999, tzinfo=UTC)
    ev = events(spark, [(1, ts, ts, "i", "s", "u1", ""), (2, ts, ts2, "i", "s", "u2", ""),
                        (3, ts, ts2, "i", "s", "u2", ""), (4, ts, ts, "j", "s", "u", ""), (5, ts, ts, "j", "s", "u", "")])
    got = [(r.key_text, r.events, r.writes) for r in key_collisions(with_event_key(ev)).collect()]
    assert got == [("1741564800123:i", 2, 3)]


def test_key_range_scan(spark):
    cells = spark.createDataFrame([(b"1740009600000:a",), (b"1740095999999:b",), (b"1740096000000:c",),
                                   (b"abc:d",), (b"1740009600001",), (b"0001740009600001:e",)], "row_key binary")
    got = sorted(bytes(r.row_key) for r in cells_in_time_range(cells, 1740009600000, 1740096000000).collect())
    assert got == [b"0001740009600001:e", b"1740009600000:a", b"1740095999999:b"]


def test_key_ranges_are_even_and_adjoin(spark, scratch_dir):
    import random

    from eventflow.operators.cells import counted_keys, key_ranges

    rng = random.Random(3)
    keys = [str(rng.randrange(10**12, 10**12 + 5000)).encode() for _ in range(4000)]
    keys += [b"hot"] * 900 + [b"", b"\xff\x00", b"\x7f", b":", b"1" * 40]
    cells = spark.createDataFrame([(k,) for k in keys], "row_key binary").repartition(5)
    counted_keys(cells).write.parquet(scratch_dir + "/keys")
    ranges = key_ranges(spark.read.parquet(scratch_dir + "/keys")).orderBy("range_no").collect()
    assert [r.range_no for r in ranges] == list(range(len(ranges))) and 10 < len(ranges) <= 16
    ends = [r.to_key for r in ranges]
    assert ranges[0].from_key is None and ends[-1] is None and ends[:-1] == [r.from_key for r in ranges[1:]]
    for r in ranges:
        inside = [k for k in keys if (r.from_key is None or k >= r.from_key) and (r.to_key is None or k < r.to_key)]
        assert len(inside) == r.cells > 0
        assert r.cells <= 1.2 * len(keys) / 16 + max(inside.count(k) for k in set(inside))
    counted_keys(cells.limit(0)).write.parquet(scratch_dir + "/none")
    assert key_ranges(spark.read.parquet(scratch_dir + "/none")).count() == 0
