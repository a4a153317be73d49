import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from eventflow.operators.decode import decode_purchases, split_errors
from eventflow.operators.purchases import purchased_items, used_coupons
from eventflow.schemas import MESSAGE_SCHEMA
from eventflow.sinks.archive import archive_index, merge_slices, read_archive
from eventflow.sources.feed import read_message_stream, read_messages
from eventflow.streaming.days import ArchiveDays
from eventflow.streaming.jobs import fan_out_handler, run_until_caught_up
from eventflow.streaming.outputs import IngestTables


def land_in_parts(spark, folder, landing, parts=3):
    messages = read_messages(spark, folder)
    bounds = messages.agg(F.min("seq"), F.max("seq")).collect()[0]
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        part = messages.filter((F.col("seq") >= lo) & (F.col("seq") < lo + step))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part-{i}"))
    return messages


def expected_rows(messages):
    _, events = split_errors(decode_purchases(messages))
    items = [("purchasedItem.stream", r.eventDateTime, r.userAccountId, r.itemId, r.sku, None)
             for r in purchased_items(events).collect()]
    coupons = [("usedCoupon.stream", r.eventDateTime, r.userAccountId, None, None, r.couponCode)
               for r in used_coupons(events).collect()]
    return Counter(items + coupons)


def test_stream_equals_batch_across_restart_and_replay(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    messages = land_in_parts(spark, small_dir, landing, parts=3)
    tables = IngestTables(spark, os.path.join(scratch_dir, "warehouse"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def stream():
        return spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", "1") \
            .option("recursiveFileLookup", "true").parquet(landing)

    run_until_caught_up(stream(), fan_out_handler(tables, checkpoint), checkpoint)
    expected = expected_rows(messages)
    assert Counter(tuple(r) for r in tables.analytics_union().collect()) == expected
    assert tables.purchased.read().select("slice").distinct().count() == 3

    # restart from the checkpoint: nothing new, nothing repeated
    run_until_caught_up(stream(), fan_out_handler(tables, checkpoint), checkpoint)
    assert Counter(tuple(r) for r in tables.analytics_union().collect()) == expected

    # a batch delivered again after a failure replaces its own rows
    handler = fan_out_handler(tables, checkpoint)
    handler(read_messages(spark, small_dir).filter(F.col("seq") < 0).unionByName(
        spark.read.parquet(os.path.join(landing, "part-0"))), 0)
    assert Counter(tuple(r) for r in tables.analytics_union().collect()) == expected

    # a batch that has no rows when it is delivered again leaves none of its old ones
    for batch_id in range(3):
        handler(messages.limit(0), batch_id)
    assert tables.analytics_union().count() == 0


def test_message_stream_reads_every_row_once(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    messages = land_in_parts(spark, small_dir, landing, parts=2)
    out = os.path.join(scratch_dir, "out")
    checkpoint = os.path.join(scratch_dir, "cp")

    def land(batch, batch_id):
        batch.withColumn("b", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("b").parquet(out)

    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    first = [f for f in os.listdir(os.path.join(landing, "part-0")) if f.endswith(".parquet")][0]
    os.link(os.path.join(landing, "part-0", first), os.path.join(feed, "a.parquet"))
    run_until_caught_up(read_message_stream(spark, feed), land, checkpoint)
    run_until_caught_up(read_message_stream(spark, feed), land, checkpoint)  # restart: nothing new
    second = [f for f in os.listdir(os.path.join(landing, "part-1")) if f.endswith(".parquet")][0]
    os.link(os.path.join(landing, "part-1", second), os.path.join(feed, "b.parquet"))  # landed after a restart
    run_until_caught_up(read_message_stream(spark, feed), land, checkpoint)
    got = Counter(tuple(r) for r in spark.read.parquet(out).select("value", "arrival_ts", "seq").collect())
    expected = Counter(tuple(r) for r in messages.select("value", "arrival_ts", "seq").collect())
    assert got == expected and sum(got.values()) == messages.count()


def test_compaction_keeps_the_current_cells(spark, small_dir, scratch_dir):
    """Snapshot + newer batches give the same current cells as the whole log."""
    from eventflow.operators.purchases import CampaignRules
    from eventflow.plans.store import campaign_terms, limited_items, stored_cells
    from eventflow.streaming.outputs import decoded_batch, split_batch, write_keyed

    tables = IngestTables(spark, os.path.join(scratch_dir, "warehouse"))
    tables.load_store(stored_cells(spark, small_dir))
    rules = CampaignRules(campaign_terms(spark, small_dir), limited_items(spark, small_dir))
    messages = read_messages(spark, small_dir)
    middle = messages.agg(F.expr("percentile_approx(seq, 0.5)")).collect()[0][0]
    _, first = split_batch(decoded_batch(messages.filter(F.col("seq") <= middle)))
    _, second = split_batch(decoded_batch(messages.filter(F.col("seq") > middle)))

    def write(events, writer, batch):
        with tables.batch(writer, batch) as version:
            write_keyed(tables, events, rules, version)

    write(first, "w1", 0)
    tables.compact_store()
    write(second, "w1", 1)
    write(second.filter(F.col("seq") % 2 == 0), "w2", 0)
    from eventflow.operators.cells import current_cells
    from eventflow.streaming.outputs import store_order

    whole = current_cells(tables.cells.read(), order=store_order())
    assert Counter(tuple(r) for r in tables.current_store().collect()) == Counter(tuple(r) for r in whole.collect())
    tables.compact_store()
    assert Counter(tuple(r) for r in tables.current_store().collect()) == Counter(tuple(r) for r in whole.collect())
    assert tables.store_inputs().count() == tables.current_store().count()


def test_archive_days_close_once_and_list_late_messages(spark, scratch_dir):
    """Days in order, one message that comes after its day closed, a restart and a batch delivered twice."""
    tables = IngestTables(spark, os.path.join(scratch_dir, "warehouse"))
    days = ArchiveDays(tables, os.path.join(scratch_dir, "checkpoint"))
    assert days.closed().count() == 0

    def batch(*arrivals):
        rows = [(f"m{seq}", seq, dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc), None, value)
                for seq, day, value in arrivals]
        return spark.createDataFrame(rows, MESSAGE_SCHEMA)

    def closed():
        columns = [F.dayofmonth(F.col("window_start")), "messages", "bytes", "late_messages"]
        return sorted(tuple(row) for row in days.closed().select(*columns).collect())

    first, second = batch((1, 10, "é"), (2, 10, None), (2, 10, None)), batch((3, 11, "a\nb"), (4, 10, "x"))
    days.handle(first, 0)
    assert closed() == []  # the day may go on
    days.handle(second, 1)
    assert closed() == [(10, 4, 7, 0)]
    days.handle(second, 1)  # delivered again
    assert closed() == [(10, 4, 7, 0)]

    days = ArchiveDays(tables, os.path.join(scratch_dir, "checkpoint"))  # a restarted job
    late = batch((5, 10, "late"), (6, 9, "later"), (7, 11, ""))
    for _ in range(2):
        days.handle(late, 2)
    days.handle(batch(), 3)
    assert closed() == [(9, 1, 6, 1), (10, 5, 12, 1)]
    assert sorted((r.seq, r.text) for r in days.late_messages().collect()) == [(5, "late"), (6, "later")]
    files = days.closed_files().groupBy("window_start").agg(F.count("*").alias("files"), F.sum("messages").alias("messages"))
    assert Counter(map(tuple, files.collect())) == Counter(
        map(tuple, days.closed().select("window_start", "files", "messages").collect()))

    def archived():
        return sorted((r.seq, r.text) for r in read_archive(spark, tables.archive_root).collect())

    # merged batches read as before, a batch delivered again afterwards replaces its own messages
    everything = archived()
    assert len(everything) == 8
    merge_slices(spark, tables.archive_root)
    merge_slices(spark, tables.archive_root)
    assert archive_index(spark, tables.archive_root).select("version").distinct().count() == 1
    assert archived() == everything
    days.handle(late, 2)
    assert archived() == everything
    assert sorted((r.seq, r.text) for r in days.late_messages().collect()) == [(5, "late"), (6, "later")]
    merge_slices(spark, tables.archive_root)
    days.handle(batch((8, 12, "next")), 4)
    merge_slices(spark, tables.archive_root)
    assert archived() == [*everything, (8, "next")]
