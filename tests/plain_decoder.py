"""A plain-Python decoder of purchase messages, written independently of the
Spark implementation, used as the brute-force answer in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

_TS = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})")
_WS = " \t\n\r"


def _reject_constant(name):
    raise ValueError(name)


def parse_one_object(value):
    """The decoded top-level object, or None when value is not exactly one JSON object."""
    if value is None or value.startswith("﻿"):
        return None
    text = value.strip(_WS)
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        obj = json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def leaf_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return v


def parse_instant_micros(text):
    """Microseconds since the epoch, floored, or None."""
    if not isinstance(text, str):
        return None
    m = _TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        oh, om = int(off[1:3]), int(off[4:6])
        if om > 59 or oh * 60 + om > 18 * 60:
            return None
        base = base - sign * dt.timedelta(hours=oh, minutes=om)
    micros = int((base - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    micros += int((frac or "").ljust(6, "0")[:6] or 0)
    if not (-62135596800000000 <= micros < 253402300800000000):
        return None
    return micros


def decode(value):
    """(error_code, ts_micros, itemId, sku, userAccountId, couponCode)."""
    obj = parse_one_object(value)
    if obj is None:
        return ("malformed_json", None, None, None, None, None)
    item = obj.get("item")
    if item is not None and not isinstance(item, dict):
        return ("malformed_json", None, None, None, None, None)
    item = item or {}
    leaves = [obj.get("ts"), item.get("itemId"), item.get("sku"), obj.get("userAccountId"), obj.get("couponCode")]
    if any(v is None for v in leaves):
        return ("missing_field", None, None, None, None, None)
    ts_text, item_id, sku, user, coupon = [leaf_text(v) for v in leaves]
    micros = parse_instant_micros(ts_text)
    if micros is None:
        return ("bad_timestamp", None, None, None, None, None)
    return (None, micros, item_id, sku, user, coupon)


def company_and_time(value):
    """(companyId or None, event micros or None) as the archive reads them."""
    obj = parse_one_object(value)
    if obj is None:
        return (None, None)
    company = obj.get("companyId")
    if not isinstance(company, str) or company == "" or company[0] in "._" or re.search(r"[/\\:\x00-\x1f\x7f]", company):
        company = None
    return (company, parse_instant_micros(obj.get("ts")))
