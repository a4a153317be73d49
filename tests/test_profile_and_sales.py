# The payloads are made up for the tests.
import json
import os

import pytest

from conftest import messages_frame
from eventflow.operators import profile
from eventflow.schemas import MESSAGE_SCHEMA
from eventflow.sources.feed import read_message_stream
from eventflow.streaming.sales import HourlySales


def test_fields_of_odd_objects():
    text = r'''{"a.b": 1, "a": {"b": null, "b": "x", "": true}, "\u0061": "y\"}", ":": [{"a": 1}, "]"], "n\ud800": -1.5e3, "e": {}}'''
    assert profile.object_fields(text) == {
        ("a.b", "number"), ("a", "object"), ("a.b", "null"), ("a.b", "string"), ("a.", "boolean"), ("a", "string"),
        (":", "array"), ("n?", "number"), ("e", "object"),
    }
    assert profile.object_fields(" {} ") == set()


@pytest.mark.parametrize("at_once", [0, 100_000])
def test_profile_counts_rows_once(spark, monkeypatch, at_once):
    monkeypatch.setattr(profile, "FIELDS_AT_ONCE", at_once)
    deep = '{"a":' * 3000 + "1" + "}" * 3000
    values = ['{"a":1,"a":2}', '{"a":"x"}', "[1]", '{"a":1} {"a":1}', None, "", '{"a":01}', deep]
    found = {(r.path, r.type): r for r in profile.profile_fields(messages_frame(spark, values)).collect()}
    assert len(found) == 2 + 3000
    assert [found["a", kind].messages for kind in ("number", "string", "object")] == [1, 1, 1]
    assert found[".".join("a" * 3000), "number"].messages == 1
    assert found["a", "object"].first_arrival == found["a", "object"].last_arrival


def test_sales_count_once_across_late_and_repeated_messages(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")

    def payload(ts, item):
        return json.dumps({"ts": ts, "item": {"itemId": item, "sku": "s"}, "userAccountId": "u", "couponCode": ""})

    def land(name, values, first):
        messages = messages_frame(spark, values, first)
        spark.createDataFrame(messages.rdd, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, name))

    sales = HourlySales(spark, os.path.join(scratch_dir, "warehouse"))

    def run():
        sales.start(read_message_stream(spark, f"{feed}/*"), os.path.join(scratch_dir, "checkpoint"), availableNow=True).awaitTermination()
        return {(r.itemId, r.hour_start.minute): r.purchases for r in sales.read().collect()}

    noon = payload("2025-03-10T12:59:59.999999Z", "i")
    land("one", [noon, noon, payload("2031-01-01T00:00:00Z", "j"), "{"], 1)
    assert run() == {("i", 0): 2, ("j", 0): 1}
    assert run() == {("i", 0): 2, ("j", 0): 1}
    land("two", [noon, noon, noon], 2)  # message 2 again, and two new ones; message 3 now has another item
    assert run() == {("i", 0): 4, ("j", 0): 1}
    # the last batch is delivered again, because its end was not recorded
    commits = os.path.join(scratch_dir, "checkpoint", "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.rename(os.path.join(commits, name), os.path.join(scratch_dir, f"unrecorded{name}"))
    assert run() == {("i", 0): 4, ("j", 0): 1}
