"""Instant parsing and formatting that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T', time, 1-9 optional fraction digits, 'Z' or +-HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
_ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# Supported instants: 0001-01-01T00:00:00Z (inclusive) to 10000-01-01T00:00:00Z (exclusive), in microseconds.
MIN_INSTANT_MICROS = -62135596800000000
END_INSTANT_MICROS = 253402300800000000

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_iso_instant_micros(text: Column) -> Column:
    """Microseconds since the epoch of an ISO-8601 instant with offset, floored; null if invalid.

    The shape is checked with a regular expression first, because the datetime
    parser alone accepts partial input; the strict parser then rejects
    impossible dates and times (February 30th, hour 24, second 60) and offsets
    beyond 18 hours.  Instants outside years 1 to 9999 in UTC are rejected.
    """
    return supported_micros(parsed_iso_micros(text))


def parsed_iso_micros(text: Column) -> Column:
    """The shape check and the datetime parse alone (one parse per row).

    Combine with :func:`supported_micros`; keeping the two apart lets callers
    compute the parse once and check its result as a plain column.  Spark's cast reads such
    texts several times faster than its datetime parser, which gets only what the cast refuses.
    """
    instant = F.coalesce(text.try_cast("timestamp"), F.try_to_timestamp(text, F.lit(_ISO_INSTANT_FORMAT)))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.unix_micros(instant))


def supported_micros(micros: Column) -> Column:
    """Keep an instant only inside years 1 to 9999 in UTC."""
    return F.when((micros >= F.lit(MIN_INSTANT_MICROS)) & (micros < F.lit(END_INSTANT_MICROS)), micros)


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 instant with an explicit offset, floored to microseconds; null if invalid."""
    return F.timestamp_micros(parse_iso_instant_micros(text))


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, floored toward negative infinity."""
    return F.unix_millis(ts)


def millis_timestamp(ts: Column) -> Column:
    """The instant floored to the millisecond, as a timestamp."""
    return F.timestamp_millis(F.unix_millis(ts))


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def day_window_start(ts: Column) -> Column:
    """Start of the UTC calendar day holding the instant."""
    return _floor_micros(ts, MICROS_PER_DAY)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding the instant."""
    return _floor_micros(ts, MICROS_PER_HOUR)


def utc_ntz(ts: Column) -> Column:
    """UTC wall-clock time of an instant as TIMESTAMP_NTZ, whatever the session zone."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def utc_hour_path(ts: Column) -> Column:
    """'yyyy/MM/dd/HH' of the instant in UTC.

    Formatting goes through the zone-free string form of TIMESTAMP_NTZ, so
    neither the session zone nor daylight-saving gaps can shift the hour.
    """
    text = utc_ntz(ts).cast("string")
    return F.translate(F.substring(text, 1, 13), "- ", "//")


def archive_destination(company: Column, event_ts: Column, fallback: str = "notIdentified") -> Column:
    """'<company>/<yyyy/MM/dd/HH>', or the fallback folder when either part is missing."""
    return F.coalesce(F.concat(company, F.lit("/"), utc_hour_path(event_ts)), F.lit(fallback))
