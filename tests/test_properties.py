"""Property tests: generated inputs in many shapes against simple invariants."""

# Generated payloads and deliberately broken tails are made up for the test.

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import messages_frame
from eventflow.operators.decode import decode_purchases
from eventflow.operators.purchases import merge_routed

# Leaf strings: any Unicode text without lone surrogates, including quotes,
# backslashes, control characters and characters outside the BMP.
TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=20)
INSTANT = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1))
OFFSET = st.integers(min_value=-14 * 60, max_value=14 * 60)


def iso(ts: dt.datetime, offset_min: int, digits: int) -> str:
    local = ts + dt.timedelta(minutes=offset_min)
    text = local.strftime("%Y-%m-%dT%H:%M:%S")
    if digits:
        text += "." + f"{local.microsecond:06d}{ts.microsecond % 1000:03d}"[:digits]
    if offset_min == 0 and digits % 2 == 0:
        return text + "Z"
    sign = "+" if offset_min >= 0 else "-"
    return text + f"{sign}{abs(offset_min) // 60:02d}:{abs(offset_min) % 60:02d}"


EVENT = st.fixed_dictionaries({
    "ts": INSTANT, "offset": OFFSET, "digits": st.sampled_from([0, 3, 6, 9]),
    "itemId": TEXT, "sku": TEXT, "userAccountId": TEXT, "couponCode": TEXT,
    "ascii": st.booleans(), "indent": st.sampled_from([None, 0, 2]), "reverse": st.booleans(),
    "extra": st.dictionaries(st.text(max_size=5).filter(lambda k: k not in {"ts", "item", "userAccountId",
                                                                            "couponCode", "companyId"}),
                             st.one_of(st.none(), st.integers(), TEXT, st.lists(st.integers(), max_size=3)),
                             max_size=3),
})


def payload(e) -> str:
    body = {"ts": iso(e["ts"], e["offset"], e["digits"]), "item": {"itemId": e["itemId"], "sku": e["sku"]},
            "userAccountId": e["userAccountId"], "couponCode": e["couponCode"], **e["extra"]}
    items = list(body.items())
    if e["reverse"]:
        items.reverse()
    return json.dumps(dict(items), ensure_ascii=e["ascii"], indent=e["indent"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(EVENT, min_size=1, max_size=60))
def test_any_valid_event_decodes_to_its_fields(spark, events):
    """However a valid event is serialised, the decode returns exactly its fields."""
    df = decode_purchases(messages_frame(spark, [payload(e) for e in events])).orderBy("seq")
    rows = df.select("error_code", F.unix_micros("ts").alias("us"), "itemId", "sku", "userAccountId",
                     "couponCode").collect()
    for e, r in zip(events, rows):
        expected_us = (e["ts"] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        if e["digits"] < 6:
            expected_us -= expected_us % {0: 1_000_000, 3: 1000}[e["digits"]]
        assert r.error_code is None
        assert (r.us, r.itemId, r.sku, r.userAccountId, r.couponCode) == \
            (expected_us, e["itemId"], e["sku"], e["userAccountId"], e["couponCode"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(EVENT, min_size=1, max_size=30), st.sampled_from([" junk", "}", "]", "{}", "\n{}", ",", "x"]))
def test_trailing_text_is_always_malformed(spark, events, tail):
    df = decode_purchases(messages_frame(spark, [payload(e) + tail for e in events]))
    assert {r.error_code for r in df.collect()} == {"malformed_json"}


ROUTES = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5)), max_size=8)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROUTES, ROUTES, ROUTES)
def test_merge_is_associative_with_identity(spark, a, b, c):
    def frame(rows):
        return spark.createDataFrame(rows, "destination string, v int")

    def content(df):
        return Counter((r.destination, r.v) for r in df.collect())

    left = merge_routed(("x", merge_routed(("x", frame(a)), ("x", frame(b))).drop("source")), ("x", frame(c)))
    right = merge_routed(("x", frame(a)), ("x", merge_routed(("x", frame(b)), ("x", frame(c))).drop("source")))
    assert content(left) == content(right) == Counter(a) + Counter(b) + Counter(c)
    assert content(merge_routed(("x", frame(a)), ("x", frame([])))) == Counter(a)


ZONES = ["UTC", "America/New_York", "Europe/London", "Australia/Lord_Howe", "America/Santiago", "Asia/Kolkata"]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2100, 1, 1)),
                min_size=1, max_size=40), st.sampled_from(ZONES))
def test_paths_and_windows_ignore_the_session_zone(spark, instants, zone):
    from eventflow.functions.time import day_window_start, parse_iso_instant, utc_hour_path

    texts = [t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z" for t in instants]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(
            utc_hour_path(parse_iso_instant(F.col("t"))).alias("path"),
            F.unix_micros(day_window_start(parse_iso_instant(F.col("t")))).alias("day_us"))
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    for t, r in zip(instants, rows):
        assert r.path == t.strftime("%Y/%m/%d/%H")
        day = dt.datetime(t.year, t.month, t.day)
        assert r.day_us == (day - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
