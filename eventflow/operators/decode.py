"""Decoding of purchase messages, landed event files and settings documents.

A decode never drops a row: every input row comes out once, either with the
event columns set and ``error_code`` null, or with the event columns null and
one error code.  The first applicable code wins:

``malformed_json``  the value is not exactly one JSON object, or ``item`` is present but not an object
``missing_field``   a required leaf (ts, item.itemId, item.sku, userAccountId, couponCode) is absent or null
``bad_timestamp``   ``ts`` is not an ISO-8601 instant with an offset on a real date and time

Strings are JSON-unescaped and otherwise untouched (case, spaces and Unicode
form kept); number and boolean leaves keep their JSON text.

The parse runs once per row: it is placed in a generator (``explode`` of a
one-element array), which Catalyst does not inline into later filters, so a
filter on ``error_code`` does not parse the JSON a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.json import (
    is_one_object,
    object_fields,
    parse_object,
    text_fields_schema,
    type_mismatch,
)
from eventflow.functions.keys import safe_folder_name
from eventflow.functions.time import parsed_iso_micros, supported_micros

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
BAD_SETTINGS = "bad_settings"

EVENT_COLUMNS = ["ts", "itemId", "sku", "userAccountId", "couponCode"]
ITEM_SCHEMA = T.StructType([T.StructField("itemId", T.StringType()), T.StructField("sku", T.StringType())])

# Leaves whose numbers keep their JSON text.
TEXT_LEAVES = ["itemId", "sku", "userAccountId", "couponCode"]

_FIELDS = "__fields"
_DERIVED = {"ts", "itemId", "sku", "userAccountId", "couponCode", "error_code", "error_message", "companyId",
            "event_ts"}


def _purchase_schema(with_company: bool) -> T.StructType:
    fields = [
        T.StructField("ts", T.StringType()),
        T.StructField("item", ITEM_SCHEMA),
        T.StructField("userAccountId", T.StringType()),
        T.StructField("couponCode", T.StringType()),
    ]
    if with_company:
        fields.append(T.StructField("companyId", T.StringType()))
    return T.StructType(fields)


def _parse_once(df: DataFrame, value: Column, schema: T.StructType, numbers_in: Sequence[str] = (),
                strings_in: Sequence[str] = ()) -> DataFrame:
    """Add the parse of ``value``, computed by a generator, as ``__one_object``, ``__mismatch`` and ``__fields``.

    A generator's output is opaque to Catalyst: a later filter on columns
    derived from the parse cannot be rewritten to parse again.
    """
    parsed = F.array(parse_object(value, schema, numbers_in, strings_in))
    return df.select("*", F.inline(F.transform(parsed, lambda one: F.struct(
        is_one_object(one).alias("__one_object"), type_mismatch(one).alias("__mismatch"),
        object_fields(one).alias(_FIELDS)))))


def _with_generated(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add one computed column through a generator (opaque to filter push-down)."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _with_company(staged: DataFrame) -> DataFrame:
    """Add the path-safe company id of parsed values as ``__company``.

    The generator keeps the generated code of each step small enough for the JVM to optimise.
    """
    company = safe_folder_name(F.col(_FIELDS)["companyId"])
    return _with_generated(staged, F.when(F.col("__one_object"), company), "__company")


def decode_purchases(df: DataFrame, value_col: str = "value", with_archive_fields: bool = False,
                     default_sku: Column | None = None) -> DataFrame:
    """Decode the JSON purchase payload in ``value_col``.

    Adds ``ts``, ``itemId``, ``sku``, ``userAccountId``, ``couponCode`` (null on
    error), ``error_code`` and ``error_message``.  With ``with_archive_fields``
    the same single parse also yields ``companyId`` (a path-safe company id or
    null) and ``event_ts`` (the payload time whenever the value is one object
    with a valid ``ts``, even if other fields are broken).  ``default_sku`` is the sku of
    an item that has none, or a null one.
    """
    staged = _parse_once(df, F.col(value_col), _purchase_schema(with_archive_fields), TEXT_LEAVES,
                         ["companyId"] if with_archive_fields else [])
    obj = F.col(_FIELDS)
    # Stage 1: the payload time, also behind a generator so that filters on
    # derived columns never copy the datetime parse; then the per-field facts.
    timed = _with_generated(staged, F.when(F.col("__one_object"), parsed_iso_micros(obj["ts"])), "__ts_raw")
    if with_archive_fields:
        timed = _with_company(timed)
    facts = timed.select("*", supported_micros(F.col("__ts_raw")).alias("__ts_us"))
    item = obj["item"]
    sku = item["sku"] if default_sku is None else F.coalesce(item["sku"], F.when(item.isNotNull(), default_sku))
    required = {
        "ts": obj["ts"],
        "item.itemId": item["itemId"],
        "item.sku": sku,
        "userAccountId": obj["userAccountId"],
        "couponCode": obj["couponCode"],
    }
    missing = F.lit(False)
    for c in required.values():
        missing = missing | c.isNull()
    malformed = ~F.col("__one_object") | F.col("__mismatch")
    ts_us = F.col("__ts_us")
    # Stage 2: the error code.
    coded = facts.select(
        "*",
        F.when(malformed, F.lit(MALFORMED_JSON)).when(missing, F.lit(MISSING_FIELD))
        .when(ts_us.isNull(), F.lit(BAD_TIMESTAMP)).alias("__code"),
    )
    code = F.col("__code")
    missing_names = F.concat_ws(", ", *[F.when(c.isNull(), F.lit(name)) for name, c in required.items()])
    error_message = (
        F.when(code == MALFORMED_JSON, F.lit("payload is not exactly one JSON object with an object-valued item"))
        .when(code == MISSING_FIELD, F.concat(F.lit("required field absent or null: "), missing_names))
        .when(code == BAD_TIMESTAMP, F.concat(F.lit("ts is not an ISO-8601 instant with offset: "),
                                              F.substring(obj["ts"], 1, 80)))
    )
    ok = code.isNull()
    out = [
        F.when(ok, F.timestamp_micros(ts_us)).alias("ts"),
        F.when(ok, item["itemId"]).alias("itemId"),
        F.when(ok, sku).alias("sku"),
        F.when(ok, obj["userAccountId"]).alias("userAccountId"),
        F.when(ok, obj["couponCode"]).alias("couponCode"),
        code.alias("error_code"),
        error_message.alias("error_message"),
    ]
    if with_archive_fields:
        out += [F.col("__company").alias("companyId"), F.timestamp_micros(ts_us).alias("event_ts")]
    keep = [c for c in df.columns if c not in _DERIVED]
    return coded.select(*keep, *out)


def extract_archive_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``companyId`` and ``event_ts`` from a narrow parse of the raw value.

    Only the two top-level fields are read; nothing else about the payload is
    checked, so a message with a broken user or item still yields both.
    """
    staged = _parse_once(df, F.col(value_col), text_fields_schema(["companyId", "ts"]), strings_in=["companyId"])
    obj = F.col(_FIELDS)
    timed = _with_generated(staged, F.when(F.col("__one_object"), parsed_iso_micros(obj["ts"])), "__ts_raw")
    keep = [c for c in df.columns if c not in {"companyId", "event_ts"}]
    return _with_company(timed).select(
        *keep,
        F.col("__company").alias("companyId"),
        F.timestamp_micros(supported_micros(F.col("__ts_raw"))).alias("event_ts"),
    )


def split_errors(decoded: DataFrame, keep: Sequence[str] = ("seq", "arrival_ts"),
                 raw_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split a decoded frame into (errors, events), in that order.

    Every row lands on exactly one side.  Errors carry ``code``, ``message`` and
    the untouched ``raw`` payload; events carry the five event columns.
    """
    errors = decoded.filter(F.col("error_code").isNotNull()).select(
        *keep,
        F.col("error_code").alias("code"),
        F.col("error_message").alias("message"),
        F.col(raw_col).alias("raw"),
    )
    events = decoded.filter(F.col("error_code").isNull()).select(*keep, *EVENT_COLUMNS)
    return errors, events


def keep_defined(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose optional column is undefined (null); the rest pass unchanged."""
    return df.filter(F.col(column).isNotNull())


def decode_settings(df: DataFrame, value_col: str = "value", fields: Sequence[str] = ("hoo",)) -> DataFrame:
    """Decode settings documents: every field of ``fields`` is required.

    Adds ``error_code`` (malformed_json or missing_field) and one text column
    per field, null on error.
    """
    staged = _parse_once(df, F.col(value_col), text_fields_schema(list(fields)), numbers_in=fields)
    obj = F.col(_FIELDS)
    missing = F.lit(False)
    for name in fields:
        missing = missing | obj[name].isNull()
    error_code = F.when(~F.col("__one_object"), F.lit(MALFORMED_JSON)).when(missing, F.lit(MISSING_FIELD))
    keep = [c for c in df.columns if c not in set(fields) | {"error_code"}]
    return staged.select(
        *keep,
        error_code.alias("error_code"),
        *[F.when(error_code.isNull(), obj[name]).alias(name) for name in fields],
    )


def decode_event_files(files_with_settings: DataFrame, value_col: str = "value",
                       settings_error_col: str = "settings_error", default_sku: Column | None = None) -> DataFrame:
    """Decode whole event files that carry the attached settings result.

    A settings error turns every file into ``bad_settings``; otherwise each
    file's text is decoded exactly like one message.  The settings change no event unless
    ``default_sku`` names one of them as the sku of items without one.
    """
    decoded = decode_purchases(files_with_settings, value_col, default_sku=default_sku)
    bad = F.col(settings_error_col).isNotNull()
    cols = [c for c in decoded.columns if c not in EVENT_COLUMNS + ["error_code", "error_message"]]
    return decoded.select(
        *cols,
        F.when(bad, F.lit(BAD_SETTINGS)).otherwise(F.col("error_code")).alias("error_code"),
        F.when(bad, F.concat(F.lit("settings could not be decoded: "), F.col(settings_error_col)))
        .otherwise(F.col("error_message")).alias("error_message"),
        *[F.when(~bad, F.col(c)).alias(c) for c in EVENT_COLUMNS],
    )
