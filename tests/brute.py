"""Brute-force answers computed in plain Python from the raw Parquet tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq

from plain_decoder import company_and_time, decode

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def micros(value):
    if value is None:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def messages(folder):
    return table(folder, "messages")


def decoded(folder):
    out = []
    for m in messages(folder):
        code, ts, item, sku, user, coupon = decode(m["value"])
        out.append(dict(m, code=code, ts=ts, itemId=item, sku=sku, userAccountId=user, couponCode=coupon,
                        arrival=micros(m["arrival_ts"])))
    return out


def valid(folder):
    return [d for d in decoded(folder) if d["code"] is None]


def floor_ms(us):
    return us // 1000


def hour_path(us):
    t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
    return t.strftime("%Y/%m/%d/%H") if t.year >= 1000 else f"{t.year:04d}" + t.strftime("/%m/%d/%H")


def destination(value):
    company, ev = company_and_time(value)
    if company is None or ev is None:
        return "notIdentified"
    return f"{company}/{hour_path(ev)}"


def in_campaign(ts, terms):
    for t in terms:
        s, e = micros(t["start_ts"]), micros(t["end_ts"])
        if s <= ts and (e is None or ts < e):
            return True
    return False


def eligible(folder):
    terms = table(folder, "campaign_terms")
    limited = {r["item_id"] for r in table(folder, "limited_items")}
    return [v for v in valid(folder) if in_campaign(v["ts"], terms) and v["itemId"] not in limited]


def key_text(v):
    return f"{floor_ms(v['ts'])}:{v['itemId']}"


def current_cells(rows, order=lambda r: (r["version"],)):
    best = {}
    for r in rows:
        k = (r["row_key"], r["family"], r["qualifier"])
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


def glob_match(pattern, path):
    rx = "".join("[^/]*" if c == "*" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, path) is not None


def multiset(rows):
    return Counter(tuple(r) for r in rows)
