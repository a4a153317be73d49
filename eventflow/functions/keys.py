"""Store keys and folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest row key the keyed store accepts, in UTF-8 bytes (inclusive).
MAX_ROW_KEY_BYTES = 4096
KEY_SEPARATOR = ":"
KEY_TOO_LARGE = "key_too_large"

# A folder name is unsafe when it starts with '.' or '_', or holds '/', '\', ':' or a control character.
UNSAFE_FOLDER_PATTERN = r"^[._]|[/\\:\x00-\x1F\x7F]"


def composite_key(*parts: Column) -> Column:
    """Parts joined with ':' as they are: no escaping, padding or size check.

    A null part makes the key null (``concat`` propagates nulls, unlike ``concat_ws``).
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(part)
    return F.concat(*pieces)


def key_byte_length(key_text: Column) -> Column:
    return F.octet_length(key_text)


def row_key_bytes(key_text: Column) -> Column:
    """UTF-8 bytes of the key text (no size check)."""
    return key_text.cast("binary")


def fitting_row_key(key_text: Column) -> Column:
    """UTF-8 bytes of the key, or null when it exceeds the store's limit."""
    return F.when(key_byte_length(key_text) <= MAX_ROW_KEY_BYTES, row_key_bytes(key_text))


def checked_row_key(key_text: Column) -> Column:
    """UTF-8 bytes of the key; raises when it exceeds the limit (the fail-fast policy)."""
    message = F.concat(F.lit(f"row key larger than {MAX_ROW_KEY_BYTES} bytes: "), F.substring(key_text, 1, 64))
    return F.when(key_byte_length(key_text) > MAX_ROW_KEY_BYTES, F.raise_error(message)).otherwise(
        row_key_bytes(key_text)
    )


def key_prefix(key: Column) -> Column:
    """Text before the first ':' of a binary or string key, or null when there is no ':'."""
    text = key.cast("string")
    pos = F.instr(text, KEY_SEPARATOR)
    return F.when(pos > 0, F.substring(text, F.lit(1), pos - 1))


def safe_folder_name(name: Column) -> Column:
    """The name when it can be used as one path segment, else null."""
    return F.when(name.isNotNull() & (name != "") & ~name.rlike(UNSAFE_FOLDER_PATTERN), name)
