# Files, records and keys here are made up for the test.
import datetime as dt
import os

import pytest

from eventflow.operators.cells import wide_rows, with_event_key
from eventflow.schemas import MESSAGE_SCHEMA
from eventflow.sources.feed import from_kafka_records


def test_kafka_records_become_feed_rows(spark):
    t = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(b"co1", b'{"a":1}', "purchases", 0, 7, t), (None, None, "purchases", 1, 7, t)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    feed = from_kafka_records(records)
    assert [(f.name, f.dataType) for f in feed.schema] == [(f.name, f.dataType) for f in MESSAGE_SCHEMA]
    got = sorted((r.message_id, r.seq, r.ordering_key, r.value) for r in feed.collect())
    assert got == [("purchases/0/7", 7, "co1", '{"a":1}'), ("purchases/1/7", (1 << 40) + 7, None, None)]


def test_fail_fast_key_policy_stops_the_write(spark, scratch_dir):
    t = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(1, t, t, "x" * 5000, "s", "u", "")],
                                   "seq long, arrival_ts timestamp, ts timestamp, itemId string, sku string, "
                                   "userAccountId string, couponCode string")
    cells = wide_rows(with_event_key(events), fail_on_oversize=True)
    out = os.path.join(scratch_dir, "cells")
    with pytest.raises(Exception, match="row key larger than 4096 bytes"):
        cells.write.parquet(out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
