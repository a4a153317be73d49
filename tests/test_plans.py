"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from eventflow.plans import archive, feed, store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(feed.purchased_item_rows(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<value:string>"]


def test_limited_items_join_is_broadcast(spark, small_dir):
    plan = plan_of(store.eligible(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_dedupe_shuffles_once_on_message_id(spark, small_dir):
    plan = plan_of(feed.dedupe_redelivered_messages(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(message_id", plan)) == 1


def test_key_range_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(store.scan_cells_key_range(spark, small_dir))
    pushed = plan.split("PushedFilters: [", 1)[1].split(", ReadSchema", 1)[0]
    assert pushed.startswith("Or(") and "row_key" in pushed


@pytest.mark.parametrize("query", [
    feed.decode_events, feed.valid_events, feed.routed_event_rows, feed.error_counts_by_code_hour,
    store.events_in_campaign, store.events_limited_time, store.eligible_wide_rows, store.colliding_keys,
    store.current_stored_cells, archive.file_names, archive.archive_manifest, archive.hot_companies_by_window,
     feed.coupon_usage,
    feed.redelivery_report,
])
def test_no_cartesian_products(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
