# Every payload in this module, broken or valid, is made up for the test.
import pytest
from pyspark.sql import functions as F

from conftest import messages_frame
from eventflow.operators.decode import decode_purchases, decode_settings, extract_archive_fields, split_errors
from eventflow.sources.feed import read_messages
from plain_decoder import company_and_time, decode

OK = '{"ts":"2025-03-10T01:02:03.123456Z","item":{"itemId":"it-1","sku":"it-1-S"},"userAccountId":"u1","couponCode":"C"}'


def codes(spark, values):
    df = decode_purchases(messages_frame(spark, values)).orderBy("seq")
    return [r.error_code for r in df.collect()]


@pytest.mark.parametrize("value", [
    None, "", "   ", "null", "5", "[]", f"[{OK}]", OK[:-1], OK.replace('"', "'"), '{"item":"x"}' + "",
    f"{OK} junk", f"{OK}\n{OK}", f"{OK}{OK}", "﻿" + OK, OK + ",", '{"a":NaN}', OK + "}", OK + "}{}",
    OK + " }", OK + "]", OK + ',"x":{}', OK + ',"v":' + OK, OK + "," + OK, OK + '],"x":[{}',
])
def test_malformed(spark, value):
    assert codes(spark, [value]) == ["malformed_json"]


def test_item_not_object_is_malformed(spark):
    for item in ['"x"', "5", "[1]", "true"]:
        v = OK.replace('{"itemId":"it-1","sku":"it-1-S"}', item)
        assert codes(spark, [v]) == ["malformed_json"], item


@pytest.mark.parametrize("value", [
    "{}", OK.replace('"couponCode":"C"', '"couponCode":null'), OK.replace('"userAccountId":"u1",', ""),
    OK.replace('"item":{"itemId":"it-1","sku":"it-1-S"}', '"item":null'), OK.replace(',"sku":"it-1-S"', ""),
])
def test_missing_field(spark, value):
    assert codes(spark, [value]) == ["missing_field"]


@pytest.mark.parametrize("ts", ["2024", "12:30:00", "2024-02-30T00:00:00Z", "2025-03-05 10:00:00",
                                "2024-02-29T24:00:00Z", "2024-01-01T00:00:60Z", "2024-01-01T00:00:00",
                                "0000-01-01T00:00:00Z", "2024-01-01T00:00:00.1234567890Z"])
def test_bad_timestamp(spark, ts):
    assert codes(spark, [OK.replace("2025-03-10T01:02:03.123456Z", ts)]) == ["bad_timestamp"]


def test_numeric_ts_is_bad_timestamp(spark):
    assert codes(spark, [OK.replace('"2025-03-10T01:02:03.123456Z"', "1741171200000")]) == ["bad_timestamp"]


def test_valid_values_and_leniency(spark):
    pretty = '{\n  "ts" : "2025-03-10T10:02:03.123456789+09:00",\n "item": {"sku":"S","itemId":"\\u3042"},' \
             '"userAccountId":7,"couponCode":"","extra":{"a":[1,2]}}\n'
    df = decode_purchases(messages_frame(spark, [OK, pretty])).orderBy("seq")
    a, b = df.select(F.unix_micros("ts").alias("us"), "itemId", "sku", "userAccountId", "couponCode",
                     "error_code").collect()
    assert a.error_code is None and a.us == 1741568523123456 and a.itemId == "it-1"
    assert b.error_code is None and b.us == 1741568523123456 and b.itemId == "あ"
    assert b.userAccountId == "7" and b.couponCode == ""


def test_strings_are_kept_exactly(spark):
    v = OK.replace('"u1"', '" U1　"').replace('"it-1"', '"é"')
    row = decode_purchases(messages_frame(spark, [v])).collect()[0]
    assert row.userAccountId == " U1　" and row.itemId == "é"


def test_every_row_on_exactly_one_side(spark, odd_dir):
    decoded = decode_purchases(read_messages(spark, odd_dir))
    errors, events = split_errors(decoded)
    total = read_messages(spark, odd_dir).count()
    assert errors.count() + events.count() == total
    assert events.filter(F.col("ts").isNull() | F.col("itemId").isNull() | F.col("sku").isNull()
                         | F.col("userAccountId").isNull() | F.col("couponCode").isNull()).count() == 0
    assert errors.filter(F.col("message").isNull()).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_plain_python_decoder(spark, name):
    """Every message decodes as an independent json.loads-based decoder says."""
    from conftest import data_dir

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = decode_purchases(read_messages(spark, data_dir(name)), with_archive_fields=True).select(
            "value", "error_code", F.unix_micros("ts").alias("us"), "itemId", "sku", "userAccountId", "couponCode",
            "companyId", F.unix_micros("event_ts").alias("ev"))
        mismatches = []
        for r in df.toLocalIterator():
            if decode(r.value) != (r.error_code, r.us, r.itemId, r.sku, r.userAccountId, r.couponCode) \
                    or company_and_time(r.value) != (r.companyId, r.ev):
                mismatches.append(r.value)
        assert mismatches == []
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_company_rules(spark):
    base = '{"companyId":%s,"ts":"2025-03-10T00:00:00Z"}'
    comps = ['"co1"', '""', '"../x"', '"c-a/b"', '".hidden"', '"_x"', '"c:9"', '"a\\u0001"', '"a\\\\b"', 'null', '"Co 1"']
    df = extract_archive_fields(messages_frame(spark, [base % c for c in comps])).orderBy("seq")
    got = [r.companyId for r in df.collect()]
    assert got == ["co1", None, None, None, None, None, None, None, None, None, "Co 1"]


def test_one_parse_per_row(spark, small_dir):
    from eventflow.operators.purchases import eligible_events
    from eventflow.sources.feed import read_table

    decoded = decode_purchases(read_messages(spark, small_dir))
    _, events = split_errors(decoded)
    eligible = eligible_events(events, read_table(spark, small_dir, "campaign_terms"),
                               read_table(spark, small_dir, "limited_items"))
    for df in (events, eligible):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        # filters on decoded columns never copy the JSON or the datetime parse
        assert plan.count("from_json") == 1
        assert plan.count("gettimestamp") == 1


def test_settings_decode(spark):
    values = ['{"hoo":"x"}\n', '{\n "hoo": "y", "owner": "ops"\n}', '{"hoo": "z"\n', "", '{"other":1}',
              '{"hoo":null}', '{"hoo":17}', '{"hoo":"a"} trailing', '{"hoo":"b"}}']
    df = spark.createDataFrame([(f"/p/{i}", v) for i, v in enumerate(values)], "path string, value string")
    got = [(r.error_code, r.hoo) for r in decode_settings(df).orderBy("path").collect()]
    assert got == [(None, "x"), (None, "y"), ("malformed_json", None), ("malformed_json", None),
                   ("missing_field", None), ("missing_field", None), (None, "17"), ("malformed_json", None),
                   ("malformed_json", None)]


def test_numbers_keep_their_text(spark):
    numbers = ["1.10", "1e2", "12345678901234567.89", "-0", "true"]
    values = [OK.replace('"u1"', n).replace('"it-1"', n) for n in numbers]
    rows = decode_purchases(messages_frame(spark, values)).orderBy("seq").collect()
    assert [(r.userAccountId, r.itemId) for r in rows] == [(n, n) for n in numbers]
    settings = decode_settings(spark.createDataFrame([('{"hoo":1.10}',), ('{"hoo":"x"},"y":{}',)], "value string"))
    assert [(r.error_code, r.hoo) for r in settings.collect()] == [(None, "1.10"), ("malformed_json", None)]


def test_company_must_be_a_string(spark):
    companies = {'"co"': "co", "42": None, "true": None, "[1]": None, '{"a":1}': None, "null": None, '"42"': "42"}
    values = [OK[:-1] + f',"companyId":{c}}}' for c in companies]
    narrow = extract_archive_fields(messages_frame(spark, values)).orderBy("seq").collect()
    full = decode_purchases(messages_frame(spark, values), with_archive_fields=True).orderBy("seq").collect()
    assert [r.companyId for r in narrow] == [r.companyId for r in full] == list(companies.values())


def test_unknown_fields_of_any_size_are_ignored(spark):
    deep, long = "[" * 1100 + "]" * 1100, "9" * 1200
    assert codes(spark, [OK[:-1] + f',"x":{x}}}' for x in (deep, long)]) == [None, None]


def test_escaped_field_names_are_names_like_others(spark):
    value = (r'{"\u0074s":"2025-03-10T00:00:00Z","item":{"item\u0049d":1.10,"s\u006Bu":2.0},"userAccountId":1e2,'
             r'"couponCode":"","\u0063ompanyId":"c"}')
    row = decode_purchases(messages_frame(spark, [value]), with_archive_fields=True).collect()[0]
    assert (row.error_code, row.itemId, row.sku, row.userAccountId, row.companyId) == (None, "1.10", "2.0", "1e2", "c")


def test_objects_read_as_text_keep_their_strings(spark):
    value = OK[:-1].replace('"u1"', '{"companyId":"co-2"}') + ',"companyId":"co-1"}'
    row = decode_purchases(messages_frame(spark, [value]), with_archive_fields=True).collect()[0]
    assert (row.userAccountId, row.companyId) == ('{"companyId":"co-2"}', "co-1")


def test_last_of_repeated_companies_counts(spark):
    pairs = {('"co"', "42"): None, ("42", '"co"'): "co", ('"7"', "{}"): None, ("1.5", '"7"'): "7"}
    values = [OK[:-1] + f',"companyId":{a},"companyId":{b}}}' for a, b in pairs]
    rows = extract_archive_fields(messages_frame(spark, values)).orderBy("seq").collect()
    assert [r.companyId for r in rows] == list(pairs.values())
