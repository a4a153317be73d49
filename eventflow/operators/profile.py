"""Which fields payloads of unknown shape carry, with their JSON types."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.json import is_one_object, parse_object

# A task passes its counts on once it has seen so many different fields.
FIELDS_AT_ONCE = 100_000

_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[{}\[\],]|[^ \t\r\n{}\[\]:,"]+', re.DOTALL)
_TYPES = {'"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def _unescaped(name: str) -> str:
    """The text of a JSON string; half a surrogate pair becomes '?', as in the decoded events."""
    return json.loads(name, strict=False).encode("utf-8", "replace").decode() if "\\" in name else name[1:-1]


def object_fields(text: str) -> set[tuple[str, str]]:
    """(path, type) of each field of a valid JSON object and of the objects inside it, but not inside arrays.

    The text is read token by token, so nesting has no limit and a name that an object has twice counts with both types.
    """
    found = set()
    prefixes: list[str] = []
    path, arrays = None, 0
    for token in _TOKEN.finditer(text):
        first = token[0][0]
        if arrays:
            arrays += (first in "[{") - (first in "]}")
        elif first == "{":
            if path is not None:
                found.add((path, "object"))
            prefixes.append("" if path is None else f"{path}.")
            path = None
        elif first in "},":
            if first == "}":
                prefixes.pop()
            path = None
        elif path is None:
            path = prefixes[-1] + _unescaped(token[0])
        else:
            found.add((path, "array" if first == "[" else _TYPES.get(first, "number")))
            arrays = int(first == "[")
    return found


def _count_fields(batches: Iterator) -> Iterator:
    import pyarrow as pa

    counts: dict[tuple[str, str], list[int]] = {}

    def passed_on() -> pa.RecordBatch:
        rows = [(*field, *seen) for field, seen in counts.items()]
        counts.clear()
        names = ["path", "type", "messages", "first", "last"]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        for text, at in zip(batch.column("text").to_pylist(), batch.column("at").to_pylist()):
            for field in object_fields(text):
                seen = counts.get(field)
                if seen is None:
                    counts[field] = [1, at, at]
                else:
                    seen[:] = seen[0] + 1, min(seen[1], at), max(seen[2], at)
        if len(counts) > FIELDS_AT_ONCE:
            yield passed_on()
    yield passed_on()


def profile_fields(messages: DataFrame, value_col: str = "value", arrival_col: str = "arrival_ts") -> DataFrame:
    """Each field and JSON type that payloads carry: (path, type, messages, first_arrival, last_arrival).

    Only values that are exactly one JSON object count. A path joins unescaped names with '.'; it enters nested
    objects, not arrays. Counts are added up within each task before they are shuffled.
    """
    parsed = parse_object(F.col(value_col), T.StructType([]))
    whole = messages.where(is_one_object(parsed)).select(F.col(value_col).alias("text"), F.unix_micros(arrival_col).alias("at"))
    counts = whole.mapInArrow(_count_fields, "path string, type string, messages long, first long, last long")
    return counts.groupBy("path", "type").agg(
        F.sum("messages").alias("messages"),
        F.timestamp_micros(F.min("first")).alias("first_arrival"),
        F.timestamp_micros(F.max("last")).alias("last_arrival"),
    )
