"""Every query's full result at sf0.01 against a brute-force computation."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from conftest import data_dir
from eventflow.plans import archive, feed, jobs, store


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def rows_of(df):
    """Collect with timestamps as epoch microseconds and binaries as bytes."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r))
    return out


def same(df, expected):
    assert Counter(rows_of(df)) == Counter(tuple(e) for e in expected)


def test_decode_events(spark, folder):
    exp = [(d["seq"], d["arrival"], d["ts"], d["itemId"], d["sku"], d["userAccountId"], d["couponCode"], d["code"])
           for d in brute.decoded(folder)]
    same(feed.decode_events(spark, folder), exp)


def test_valid_and_errors_partition_the_feed(spark, folder):
    dec = brute.decoded(folder)
    same(feed.valid_events(spark, folder), [(d["seq"], d["arrival"], d["ts"], d["itemId"], d["sku"],
                                             d["userAccountId"], d["couponCode"]) for d in dec if d["code"] is None])
    errs = feed.decode_errors(spark, folder).drop("message")
    same(errs, [(d["seq"], d["arrival"], d["code"], d["value"]) for d in dec if d["code"] is not None])


def test_projections(spark, folder):
    v = brute.valid(folder)
    same(feed.purchased_item_rows(spark, folder),
         [(brute.floor_ms(e["ts"]) * 1000, e["userAccountId"], e["itemId"], e["sku"]) for e in v])
    same(feed.used_coupon_rows(spark, folder),
         [(brute.floor_ms(e["ts"]) * 1000, e["userAccountId"], e["couponCode"]) for e in v])
    exp = [("purchasedItem.stream", brute.floor_ms(e["ts"]) * 1000, e["userAccountId"], e["itemId"], e["sku"], None)
           for e in v] + [("usedCoupon.stream", brute.floor_ms(e["ts"]) * 1000, e["userAccountId"], None, None,
                           e["couponCode"]) for e in v]
    same(feed.routed_event_rows(spark, folder), exp)
    same(feed.split_routed_by_table(spark, folder), [r[:5] for r in exp if r[0] == "purchasedItem.stream"])
    same(feed.append_table(spark, folder), [r[1:5] for r in exp if r[0] == "purchasedItem.stream"])
    same(feed.append_tables(spark, folder), exp)


def test_keys(spark, folder):
    v = brute.valid(folder)
    same(feed.epoch_millis(spark, folder),
         [(e["seq"], e["ts"], e["ts"] // 1000, str(e["ts"] // 1000), e["ts"] // 1000 * 1000) for e in v])
    same(feed.composite_key(spark, folder), [(e["seq"], brute.key_text(e)) for e in v])
    exp = []
    for e in v:
        k = brute.key_text(e).encode("utf-8")
        exp.append((e["seq"], len(k), k if len(k) <= 4096 else None, None if len(k) <= 4096 else "key_too_large"))
    same(feed.row_key(spark, folder), exp)


def test_archive_fields(spark, folder):
    ms = brute.messages(folder)
    fields = {m["seq"]: brute.company_and_time(m["value"]) for m in ms}
    same(feed.extract_company_id(spark, folder), [(m["seq"], fields[m["seq"]][0]) for m in ms])
    same(feed.extract_event_time(spark, folder), [(m["seq"], fields[m["seq"]][1]) for m in ms])
    same(feed.messages_with_company(spark, folder), [(m["seq"], fields[m["seq"]][0]) for m in ms
                                                     if fields[m["seq"]][0] is not None])
    same(archive.hour_paths(spark, folder), [(m["seq"], brute.hour_path(fields[m["seq"]][1])) for m in ms
                                             if fields[m["seq"]][1] is not None])
    same(archive.destinations(spark, folder), [(m["seq"], brute.destination(m["value"])) for m in ms])
    windows = [(m["seq"], brute.micros(m["arrival_ts"]) // brute.DAY_US * brute.DAY_US) for m in ms]
    same(archive.daily_windows(spark, folder), [(s, w, w + brute.DAY_US) for s, w in windows])


def test_shards_names_and_manifest(spark, folder):
    ms = {m["seq"]: m for m in brute.messages(folder)}
    placed = rows_of(archive.file_names(spark, folder))
    assert Counter(r[0] for r in placed) == Counter(m["seq"] for m in brute.messages(folder))
    shard_sets = defaultdict(set)
    for seq, dest, ws, shard, name in placed:
        assert dest == brute.destination(ms[seq]["value"]) and 0 <= shard < 3
        assert name.startswith(dest + "/part-") and name.endswith(f"-{shard:05d}-of-00003.jsonl")
        assert ":" not in name[len(dest):]
        shard_sets[(dest, ws)].add(shard)
    manifest = {(r[0], r[1]): r[2:] for r in rows_of(archive.archive_manifest(spark, folder))}
    expected = defaultdict(lambda: [0, 0])
    for m in brute.messages(folder):
        key = (brute.destination(m["value"]), brute.micros(m["arrival_ts"]) // brute.DAY_US * brute.DAY_US)
        expected[key][0] += 1
        expected[key][1] += len((m["value"] or "").encode("utf-8")) + 1
    assert {k: tuple(v[:2]) for k, v in manifest.items()} == {k: tuple(v) for k, v in expected.items()}
    assert all(v[2] == len(shard_sets[k]) and 1 <= v[2] <= 3 for k, v in manifest.items())


def test_late_arrivals_and_hot_companies(spark, folder):
    exp = []
    totals, per_company = Counter(), Counter()
    for m in brute.messages(folder):
        _, ev = brute.company_and_time(m["value"])
        arr = brute.micros(m["arrival_ts"])
        ws = arr // brute.DAY_US * brute.DAY_US
        dest = brute.destination(m["value"])
        totals[ws] += 1
        per_company[(ws, dest.split("/")[0])] += 1
        if ev is not None and ev // brute.DAY_US != arr // brute.DAY_US:
            exp.append((m["seq"], dest, ws, ev, arr // 1000 - ev // 1000))
    same(archive.late_arrivals(spark, folder), exp)
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(archive.hot_companies_by_window(spark, folder))}
    for (ws, company), n in per_company.items():
        share = n / totals[ws]
        if share >= 0.022:
            assert (ws, company) in got
        if share < 0.018:
            assert (ws, company) not in got
    for (ws, company), (approx, approx_share) in got.items():
        assert abs(approx - per_company[(ws, company)]) <= 0.002 * totals[ws]
        assert abs(approx_share - per_company[(ws, company)] / totals[ws]) <= 0.002


def test_dedupe_and_error_counts(spark, folder):
    first = {}
    for m in brute.messages(folder):
        if m["message_id"] not in first or m["seq"] < first[m["message_id"]]["seq"]:
            first[m["message_id"]] = m
    same(feed.dedupe_redelivered_messages(spark, folder),
         [(m["message_id"], m["seq"], brute.micros(m["arrival_ts"]), m["ordering_key"], m["value"])
          for m in first.values()])
    per_hour, per_code = Counter(), Counter()
    for d in brute.decoded(folder):
        h = d["arrival"] // brute.HOUR_US * brute.HOUR_US
        per_hour[h] += 1
        if d["code"]:
            per_code[(h, d["code"])] += 1
    same(feed.error_counts_by_code_hour(spark, folder),
         [(h, c, n, per_hour[h], n / per_hour[h]) for (h, c), n in per_code.items()])
    codes = Counter(d["code"] for d in brute.decoded(folder) if d["code"])
    same(feed.record_errors(spark, folder), list(codes.items()))


def test_campaign_rules(spark, folder):
    terms = brute.table(folder, "campaign_terms")
    limited = {r["item_id"] for r in brute.table(folder, "limited_items")}
    v = brute.valid(folder)
    same(store.events_in_campaign(spark, folder), [(e["seq"], e["ts"], brute.in_campaign(e["ts"], terms)) for e in v])
    same(store.events_limited_time(spark, folder), [(e["seq"], e["itemId"], e["itemId"] in limited) for e in v])
    same(store.eligible(spark, folder), [(e["seq"], e["arrival"], e["ts"], e["itemId"], e["sku"], e["userAccountId"],
                                          e["couponCode"]) for e in brute.eligible(folder)])


def test_cells(spark, folder):
    el = brute.eligible(folder)
    exp = []
    for e in el:
        k = brute.key_text(e).encode("utf-8")
        if len(k) > 4096:
            continue
        for q, v in [("eventTimestamp", str(e["ts"] // 1000)), ("userAccount", e["userAccountId"]),
                     ("itemId", e["itemId"]), ("sku", e["sku"]), ("couponCode", e["couponCode"])]:
            exp.append((e["seq"], k, "raw", q.encode(), v.encode("utf-8")))
    same(store.eligible_wide_rows(spark, folder), exp)
    same(store.routed_wide_rows(spark, folder), [("purchaseEvent",) + r for r in exp])
    same(store.write_cells(spark, folder), [(r[1], r[2], r[3], r[4], e["arrival"], r[0]) for r, e in
                                            zip(exp, [e for e in el if len(brute.key_text(e).encode()) <= 4096
                                                      for _ in range(5)])])
    quarantine = [(e["seq"], e["arrival"], len(brute.key_text(e).encode()), "key_too_large", e["value"])
                  for e in el if len(brute.key_text(e).encode()) > 4096]
    same(store.oversized_keys_quarantine(spark, folder), quarantine)
    distinct, writes = defaultdict(set), Counter()
    for e in el:
        if len(brute.key_text(e).encode()) <= 4096:
            distinct[brute.key_text(e)].add((e["ts"], e["itemId"], e["sku"], e["userAccountId"], e["couponCode"]))
            writes[brute.key_text(e)] += 1
    same(store.colliding_keys(spark, folder), [(k, len(s), writes[k]) for k, s in distinct.items() if len(s) >= 2])
    cells = [v for v in store.event_cells(spark, folder).collect()]
    assert len(cells) == 4 * len(brute.valid(folder))


def test_stored_cells(spark, folder):
    stored = [dict(r, version=brute.micros(r["version_ts"])) for r in brute.table(folder, "stored_cells")]
    best = brute.current_cells(stored)
    same(store.current_stored_cells(spark, folder),
         [(k[0], k[1], k[2], r["value"], r["version"]) for k, r in best.items()])
    exp = []
    for k, r in best.items():
        text = k[0].decode("utf-8")
        prefix = text.split(":", 1)[0] if ":" in text else None
        if prefix and prefix.isdigit() and 1740009600000 <= int(prefix) < 1740096000000:
            exp.append((text, k[1], k[2].decode("utf-8"), r["value"].decode("utf-8"), r["version"]))
    same(store.scan_cells_key_range(spark, folder), exp)


def test_keyed_store_job(spark, folder):
    log = [dict(r, version=brute.micros(r["version_ts"]), seq=None) for r in brute.table(folder, "stored_cells")]
    for e in brute.eligible(folder):
        k = brute.key_text(e).encode("utf-8")
        if len(k) > 4096:
            continue
        for q, v in [("eventTimestamp", str(e["ts"] // 1000)), ("userAccount", e["userAccountId"]),
                     ("itemId", e["itemId"]), ("sku", e["sku"]), ("couponCode", e["couponCode"])]:
            log.append({"row_key": k, "family": "raw", "qualifier": q.encode(), "value": v.encode("utf-8"),
                        "version": e["arrival"], "seq": e["seq"]})
    best = brute.current_cells(log, order=lambda r: (r["version"], r["seq"] is not None, r["seq"] or -1))
    expected = [(k[0], k[1], k[2], r["value"], r["version"]) for k, r in best.items()]
    same(jobs.keyed_store_stream_job(spark, folder), expected)
    same(jobs.compacted_store_cells(spark, folder), expected)


def test_fan_out_and_backfill(spark, folder):
    v = brute.valid(folder)
    exp = [("purchasedItem.stream", e["ts"] // 1000 * 1000, e["userAccountId"], e["itemId"], e["sku"], None) for e in v]
    exp += [("usedCoupon.stream", e["ts"] // 1000 * 1000, e["userAccountId"], None, None, e["couponCode"]) for e in v]
    same(jobs.fan_out_stream_job(spark, folder), exp)
    import datetime as dt

    day = brute.micros(dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc))
    back = rows_of(jobs.fan_out_backfill_day(spark, folder))
    in_day = [e for e in v if day <= e["arrival"] < day + brute.DAY_US]
    exp_day = [(r[0],) + r[1:] for r in
               [("purchasedItem.stream", e["ts"] // 1000 * 1000, e["userAccountId"], e["itemId"], e["sku"], None)
                for e in in_day] + [("usedCoupon.stream", e["ts"] // 1000 * 1000, e["userAccountId"], None, None,
                                     e["couponCode"]) for e in in_day]]
    assert Counter(r[1:] for r in back) == Counter(exp_day) and {r[0] for r in back} == {dt.date(2025, 3, 10)}


def _archive_expected(folder, day=None):
    out = []
    for m in brute.messages(folder):
        arr = brute.micros(m["arrival_ts"])
        ws = arr // brute.DAY_US * brute.DAY_US
        if day is not None and ws != day:
            continue
        out.append((brute.destination(m["value"]), ws, m["value"] or ""))
    return out


def test_archive_jsonl_and_daily_batch(spark, small_dir):
    folder = small_dir  # file-heavy: one archive file per company and hour
    same(archive.archive_jsonl(spark, folder), _archive_expected(folder))
    import datetime as dt

    day = brute.micros(dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc))
    same(archive.archive_daily_batch(spark, folder), _archive_expected(folder, day))


def test_archive_stream_job(spark, small_dir):
    folder = small_dir  # file-heavy: one archive file per company and hour
    rows = rows_of(jobs.archive_stream_job(spark, folder))
    assert Counter((r[0], r[1], r[5]) for r in rows) == Counter(_archive_expected(folder))
    for dest, ws, we, shard, name, _ in rows:
        assert we == ws + brute.DAY_US and 0 <= shard < 3 and name.startswith(dest + "/part-")
        assert name.endswith(f"-{shard:05d}-of-00003.jsonl")


def test_archive_partitioned(spark, small_dir):
    folder = small_dir  # file-heavy: one archive file per company and hour
    exp = []
    for m in brute.messages(folder):
        company, ev = brute.company_and_time(m["value"])
        ws = brute.micros(m["arrival_ts"]) // brute.DAY_US * brute.DAY_US
        import datetime as dt

        day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ws)).date()
        if company is None or ev is None:
            exp.append(("notIdentified", "", "", "", "", day, m["value"] or ""))
        else:
            y, mo, d, h = brute.hour_path(ev).split("/")
            exp.append((company, y, mo, d, h, day, m["value"] or ""))
    back = archive.archive_partitioned(spark, folder)
    same(back, exp)
    # a reader filtering on company and hour reads only the matching folders
    company, hour = next((e[0], e[4]) for e in exp if e[0] != "notIdentified")
    picked = back.filter((F.col("company") == company) & (F.col("hour") == hour))
    import re

    plan = picked._jdf.queryExecution().executedPlan().toString()
    # ... as the filter reaches the index of the files, before the files are opened
    read, scan = plan.index("ArrowEvalPython"), plan.index("FileScan parquet [company")
    assert plan.count("ArrowEvalPython") == 1 and read < scan
    index_filters = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan[scan:]).group(1)
    assert "company" in index_filters and "hour" in index_filters
    same(picked, [e for e in exp if e[0] == company and e[4] == hour])


def test_replay_from_archive(spark, small_dir):
    folder = small_dir  # file-heavy: one archive file per company and hour
    exp = []
    for m in brute.messages(folder):
        for line in (m["value"] or "").split("\n"):
            code, ts, item, sku, user, _ = brute.decode(line)
            if code is None:
                exp.append((ts // 1000 * 1000, user, item, sku))
    same(archive.replay_from_archive(spark, folder), exp)


def test_combined_counts(spark, small_dir):
    folder = small_dir  # file-heavy: one archive file per company and hour
    got = dict(rows_of(jobs.combined_ingest_job(spark, folder)))
    dec = brute.decoded(folder)
    valid = [d for d in dec if d["code"] is None]
    el = brute.eligible(folder)
    fits = [e for e in el if len(brute.key_text(e).encode()) <= 4096]
    assert got == {"purchasedItem.stream": len(valid), "usedCoupon.stream": len(valid),
                   "dead_letters": len(dec) - len(valid), "cells": 5 * len(fits), "quarantine": len(el) - len(fits),
                   "archive_lines": len(dec)}
    stopped = len(fits) < len(el)
    assert rows_of(jobs.keyed_store_fail_on_oversize(spark, folder)) == [
        ("stopped", "row key larger than 4096 bytes", 0) if stopped else ("completed", None, 5 * len(fits))]


def test_coupon_usage_and_redelivery(spark, folder):
    uses, users = Counter(), defaultdict(set)
    for e in brute.valid(folder):
        key = (e["ts"] // 1000 * 1000 // brute.DAY_US * brute.DAY_US, e["couponCode"])
        uses[key] += 1
        users[key].add(e["userAccountId"])
    same(feed.coupon_usage(spark, folder), [k + (n, len(users[k])) for k, n in uses.items()])
    by_id = defaultdict(list)
    for m in brute.messages(folder):
        by_id[m["message_id"]].append((m["seq"], brute.micros(m["arrival_ts"])))
    days = defaultdict(lambda: [0, 0, 0, 0, 0])
    for deliveries in by_id.values():
        seqs = {s for s, _ in deliveries}
        arrivals = [a for _, a in deliveries]
        d = days[min(arrivals) // brute.DAY_US * brute.DAY_US]
        d[0] += 1
        d[1] += len(deliveries)
        d[2] += 1 if len(seqs) > 1 else 0
        d[3] += len(deliveries) - len(seqs)
        d[4] = max(d[4], max(arrivals) // 1000 - min(arrivals) // 1000)
    same(feed.redelivery_report(spark, folder), [(k, *v) for k, v in days.items()])


def test_dead_letter_replay(spark, folder):
    expected = []
    for letter in brute.table(folder, "dead_letters"):
        code, *event = brute.decode(letter["raw"])
        expected.append((letter["seq"], letter["code"], code, *event))
    same(feed.dead_letter_replay(spark, folder), expected)


def test_archive_integrity(spark, folder):
    first = 1_741_564_800_000_000  # 2025-03-10 in UTC microseconds
    fed, kept = Counter(), Counter()
    for message in brute.table(folder, "messages"):
        if first <= brute.micros(message["arrival_ts"]) < first + 86_400_000_000:
            value = message["value"] or ""
            fed.update((brute.destination(message["value"]), line) for line in value.split("\n"))
    for file in brute.table(folder, "archive_files"):
        if brute.micros(file["window_start"]) == first:
            place = file["path"].removeprefix("/archive/purchase-messages/").rpartition("/")[0]
            kept.update((place, line) for line in file["value"].split("\n")[:-1])
    expected = [(*key, fed[key], kept[key]) for key in fed | kept if fed[key] != kept[key]]
    same(archive.archive_integrity(spark, folder), expected)


def test_store_events(spark, folder):
    latest = defaultdict(dict)
    for cell in brute.table(folder, "stored_cells"):
        if cell["family"] == "raw":
            at = brute.micros(cell["version_ts"])
            columns = latest[bytes(cell["row_key"])]
            name = bytes(cell["qualifier"]).decode()
            columns[name] = max(columns.get(name, (at, b"")), (at, bytes(cell["value"])))
    names = ["userAccount", "itemId", "sku", "couponCode"]
    expected = []
    for key, columns in latest.items():
        time = columns.get("eventTimestamp", (None, b""))[1].decode()
        known = [columns[n][0] for n in ["eventTimestamp", *names] if n in columns]
        texts = [columns[n][1].decode() if n in columns else None for n in names]
        expected.append((key, int(time) * 1000 if time.removeprefix("-").isdigit() else None, *texts, max(known, default=None)))
    same(store.store_events(spark, folder), expected)


def test_fan_out_dead_letters(spark, folder):
    expected = [(m["seq"], brute.micros(m["arrival_ts"]), brute.decode(m["value"])[0], m["value"])
                for m in brute.messages(folder) if brute.decode(m["value"])[0] is not None]
    same(jobs.fan_out_dead_letters(spark, folder), expected)


def test_campaign_results(spark, folder):
    limited = {i["item_id"] for i in brute.table(folder, "limited_items")}
    first = {}
    for m in brute.messages(folder):
        if m["message_id"] not in first or m["seq"] < first[m["message_id"]]["seq"]:
            first[m["message_id"]] = m
    decoded = [brute.decode(m["value"]) for m in first.values()]
    bought = [event for code, *event in decoded if code is None and event[1] not in limited]
    expected = {}
    for c in brute.table(folder, "campaign_terms"):
        start, end = brute.micros(c["start_ts"]), c["end_ts"] and brute.micros(c["end_ts"])
        within = [e for e in bought if start <= e[0] and (end is None or e[0] < end)]
        expected[c["campaign_id"]] = (c["name"], len(within), len({e[3] for e in within}), sum(e[4] != "" for e in within))
    assert any(n for _, n, _, _ in expected.values())
    same(store.campaign_results(spark, folder), [(i, *rest) for i, rest in expected.items()])


def test_hourly_item_sales(spark, folder):
    sold = defaultdict(set)
    for m in brute.messages(folder):
        code, ts, item, *_ = brute.decode(m["value"])
        if code is None:
            sold[ts // brute.HOUR_US * brute.HOUR_US, item].add(m["message_id"])
    same(jobs.hourly_item_sales(spark, folder), [(*key, len(ids)) for key, ids in sold.items()])


def test_payload_fields(spark, folder):
    import json

    def refuse(text):
        raise ValueError(text)

    def walk(prefix, pairs):
        for name, value in pairs:
            kind = {str: "string", int: "number", bool: "boolean", type(None): "null", list: "array", tuple: "object"}[type(value)]
            yield prefix + name, kind
            if kind == "object":
                yield from walk(f"{prefix}{name}.", value)

    seen = defaultdict(list)
    for m in brute.messages(folder):
        try:  # objects become tuples of pairs, so names that occur twice stay
            pairs = json.loads((m["value"] or "").strip(" \t\r\n"), object_pairs_hook=tuple, parse_constant=refuse,
                               parse_int=lambda _: 0, parse_float=lambda _: 0)
        except ValueError:
            continue
        if type(pairs) is tuple:
            for field in set(walk("", pairs)):
                seen[field].append(brute.micros(m["arrival_ts"]))
    assert len(seen) > 6
    same(feed.payload_fields(spark, folder), [(*field, len(at), min(at), max(at)) for field, at in seen.items()])


def first_deliveries(folder):
    first = {}
    for m in brute.messages(folder):
        if m["message_id"] not in first or m["seq"] < first[m["message_id"]]["seq"]:
            first[m["message_id"]] = m
    decoded = [brute.decode(m["value"]) for m in first.values()]
    return [event for code, *event in decoded if code is None]  # ts, item, sku, user, coupon


def test_double_purchases(spark, folder):
    times, expected = defaultdict(list), []
    for ts, item, _, user, _ in first_deliveries(folder):
        times[user, item].append(ts)
    for key, at in times.items():
        chain = []
        for ts in [*sorted(at), None]:
            if chain and (ts is None or ts - chain[-1] > 60_000_000):
                if len(chain) > 1:
                    expected.append((*key, chain[0], chain[-1], len(chain)))
                chain = []
            chain.append(ts)
    same(store.double_purchases(spark, folder), expected)


def test_campaign_shared_buyers(spark, folder):
    limited = {i["item_id"] for i in brute.table(folder, "limited_items")}
    bought = [(e[0], e[3]) for e in first_deliveries(folder) if e[1] not in limited]
    buyers = {}
    for c in brute.table(folder, "campaign_terms"):
        start, end = brute.micros(c["start_ts"]), c["end_ts"] and brute.micros(c["end_ts"])
        buyers[c["campaign_id"]] = {user for ts, user in bought if start <= ts and (end is None or ts < end)}
    got = {tuple(r)[:2]: r[2] for r in rows_of(store.campaign_shared_buyers(spark, folder))}
    assert set(got) == {(a, b) for a in buyers for b in buyers if a < b}
    for (a, b), shared in got.items():
        assert abs(shared - len(buyers[a] & buyers[b])) <= 0.02 * len(buyers[a] | buyers[b])


def test_store_key_ranges(spark, folder):
    keys = sorted(bytes(c["row_key"]) for c in brute.table(folder, "stored_cells"))
    ranges = sorted(rows_of(store.store_key_ranges(spark, folder)))
    assert len(ranges) == 16 and sum(r[3] for r in ranges) == len(keys)
    for _, start, end, cells in ranges:
        inside = Counter(k for k in keys if (start is None or k >= start) and (end is None or k < end))
        assert inside.total() == cells <= 1.2 * len(keys) / 16 + max(inside.values())


def test_recovered_purchases(spark, folder):
    stored = {row[0]: (row[2], row[-1]) for row in rows_of(store.store_events(spark, folder))}
    expected = {}
    for letter in brute.table(folder, "dead_letters"):
        code, ts, item, _, user, _ = brute.decode(letter["raw"])
        key = f"{ts // 1000}:{item}".encode() if code is None else b""
        if code is None and len(key) <= 4096:
            expected[letter["seq"]] = (letter["seq"], key, user, key in stored, *stored.get(key, (None, None)))
    assert len({row[3] for row in expected.values()}) == 2
    same(store.recovered_purchases(spark, folder), expected.values())


def test_compacted_archive(spark, folder):
    attempts = {}
    for file in brute.table(folder, "archive_files"):
        stem, number, rest = re.fullmatch(r"(.*-a)([0-9]+)(-[^/]*)", file["path"], re.S).groups()
        attempts.setdefault((stem, rest), []).append((int(number), file))
    expected = []
    for tried in attempts.values():
        file = max(tried, key=lambda attempt: attempt[0])[1]
        place = file["path"].removeprefix("/archive/purchase-messages/").rpartition("/")[0]
        lines = file["value"].split("\n")
        if not lines[-1]:
            lines.pop()
        expected += [(place, brute.micros(file["window_start"]), line) for line in lines]
    same(archive.compacted_archive(spark, folder), expected)


def test_closed_archive_days(spark, small_dir):
    days = defaultdict(lambda: [0, 0])
    places = defaultdict(set)
    for message in brute.messages(small_dir):
        day = brute.micros(message["arrival_ts"]) // brute.DAY_US * brute.DAY_US
        days[day][0] += 1
        days[day][1] += len((message["value"] or "").encode()) + 1
        places[day].add(brute.destination(message["value"]))
    last = max(days)
    rows = rows_of(jobs.closed_archive_days(spark, small_dir))
    assert Counter(row[:5] for row in rows) == Counter(
        (day, day + brute.DAY_US, *totals, 0) for day, totals in days.items() if day != last)
    assert all(row[5] >= len(places[row[0]]) for row in rows)


def test_message_stream_rows(spark, folder):
    same(feed.read_message_stream(spark, folder).select("seq", "arrival_ts", "value"),
         [(m["seq"], brute.micros(m["arrival_ts"]), m["value"]) for m in brute.messages(folder)])
