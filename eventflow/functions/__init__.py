"""Column expressions: strict JSON decoding, instants, paths and store keys."""

from eventflow.functions.json import (
    JSON_WHITESPACE,
    STRICT_JSON_OPTIONS,
    looks_like_one_object,
    parse_object,
)
from eventflow.functions.keys import (
    MAX_ROW_KEY_BYTES,
    checked_row_key,
    composite_key,
    row_key_bytes,
    safe_folder_name,
)
from eventflow.functions.time import (
    archive_destination,
    day_window_start,
    epoch_millis,
    hour_start,
    millis_timestamp,
    parse_iso_instant,
    utc_hour_path,
    utc_ntz,
)

__all__ = [
    "JSON_WHITESPACE", "STRICT_JSON_OPTIONS", "looks_like_one_object", "parse_object",
    "MAX_ROW_KEY_BYTES", "checked_row_key", "composite_key", "row_key_bytes", "safe_folder_name",
    "archive_destination", "day_window_start", "epoch_millis", "hour_start", "millis_timestamp",
    "parse_iso_instant", "utc_hour_path", "utc_ntz",
]
