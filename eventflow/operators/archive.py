"""Archive layout: arrival windows, folders, shards and file names of raw messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import (
    MICROS_PER_DAY,
    archive_destination,
    day_window_start,
    utc_hour_path,
    utc_ntz,
)

NOT_IDENTIFIED = "notIdentified"
DEFAULT_SHARDS = 3


def with_daily_window(df: DataFrame, arrival_col: str = "arrival_ts") -> DataFrame:
    """Add the one-day UTC arrival window: ``window_start`` and ``window_end``.

    Windows follow arrival time only; nothing is aggregated or dropped as late.
    """
    start = day_window_start(F.col(arrival_col))
    return (df.withColumn("window_start", start)
            .withColumn("window_end", F.timestamp_micros(F.unix_micros(start) + F.lit(MICROS_PER_DAY))))


def with_destination(df: DataFrame, company_col: str = "companyId", event_ts_col: str = "event_ts") -> DataFrame:
    """Add ``destination``: '<company>/<yyyy/MM/dd/HH of payload time>' or notIdentified."""
    return df.withColumn("destination", archive_destination(F.col(company_col), F.col(event_ts_col), NOT_IDENTIFIED))


def shard_of(key: Column, shards: int = DEFAULT_SHARDS) -> Column:
    """Deterministic shard in [0, shards) from a per-message key (replays pick the same shard)."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _compact_utc(ts: Column) -> Column:
    """'yyyyMMddHHmmss' in UTC: colon-free and session-zone independent."""
    return F.translate(F.substring(utc_ntz(ts).cast("string"), 1, 19), "-: ", "")


def archive_file_name(destination: Column, window_start: Column, window_end: Column, shard: Column,
                      shards: int = DEFAULT_SHARDS) -> Column:
    """'<destination>/part-<start>-<end>-<shard:05d>-of-<shards:05d>.jsonl'."""
    parts = [destination, F.lit("/part-"), _compact_utc(window_start), F.lit("-"), _compact_utc(window_end)]
    parts += [F.lit("-"), F.format_string("%05d", shard), F.lit(f"-of-{shards:05d}.jsonl")]
    return F.concat(*parts)


def latest_attempts(files: DataFrame) -> DataFrame:
    """Archive files without those that an earlier attempt at the same file left behind.

    The attempt is the number in '-a<number>-' of the file's name; the greatest counts.  Only paths are
    compared; the texts of the files stay where they are until the last join.
    """
    attempt = r"-a([0-9]+)(-[^/]*)$"
    number = F.regexp_extract("path", attempt, 1).try_cast("decimal(38,0)")
    attempts = files.groupBy(F.regexp_replace("path", attempt, "-a$2").alias("same")).agg(
        F.max(F.struct(number.alias("attempt"), "path")).alias("last"))
    return files.join(attempts.select(F.col("last.path").alias("path")), "path", "left_semi")


def archived_lines(files: DataFrame, root: str) -> DataFrame:
    """One row for each line of archive files below ``root``: (path, destination, window_start, line_no, line).

    A line ends at a line feed; text after a file's last one is a line too.  A file without a text, such as
    one of broken UTF-8, stops the job, as its lines would be lost.
    """
    text = F.coalesce("value", F.raise_error(F.concat(F.lit("archive file without text: "), "path")))
    lines = F.split(text, "\n", -1)
    complete = text.endswith("\n") | (text == "")
    lines = F.when(complete, F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)
    folder = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    below = F.substr(folder, F.lit(len(root.rstrip("/")) + 2))
    return files.where(F.col("path").startswith(root.rstrip("/") + "/")).select(
        "path", below.alias("destination"), "window_start", F.posexplode(lines).alias("line_no", "line"))


def archive_manifest(placed: DataFrame) -> DataFrame:
    """Messages, bytes (UTF-8 length + newline) and files per (destination, window_start).

    The file count is the number of distinct shards, of which a folder has few.
    """
    bytes_ = F.coalesce(F.octet_length(F.col("value")), F.lit(0)) + F.lit(1)
    return (placed.groupBy("destination", "window_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(bytes_).cast("long").alias("bytes"),
                 F.size(F.collect_set("shard")).alias("files")))


def late_arrivals(placed: DataFrame) -> DataFrame:
    """Messages whose payload's UTC date differs from the arrival's UTC date."""
    event_day = day_window_start(F.col("event_ts"))
    lateness = F.unix_millis(F.col("arrival_ts")) - F.unix_millis(F.col("event_ts"))
    return (placed.filter(F.col("event_ts").isNotNull() & (event_day != F.col("window_start")))
            .select("seq", "destination", "window_start", "event_ts", lateness.alias("lateness_ms")))


def hot_companies(placed: DataFrame, share: float = 0.02) -> DataFrame:
    """Company folders holding at least ``share`` of a window's messages.

    Counts are exact (a pre-aggregated group-by per window and company), which
    is well inside the tolerance a shard-sizing report needs; the window totals
    come from the same aggregate, so the input is read once.
    """
    from pyspark.sql import Window

    company = F.substring_index(F.col("destination"), "/", 1)
    counts = placed.groupBy("window_start", company.alias("company")).agg(F.count(F.lit(1)).alias("approx_messages"))
    total = F.sum("approx_messages").over(Window.partitionBy("window_start"))
    return (counts.withColumn("__total", total)
            .withColumn("approx_share", F.col("approx_messages") / F.col("__total"))
            .filter(F.col("approx_share") >= F.lit(share))
            .select("window_start", "company", "approx_messages", "approx_share"))


def utc_hour_fields(event_ts: Column) -> list[Column]:
    """year, month, day, hour of the payload time in UTC as text ('' when missing)."""
    path = utc_hour_path(event_ts)
    return [F.coalesce(F.split_part(path, F.lit("/"), F.lit(i)), F.lit("")) for i in (1, 2, 3, 4)]
