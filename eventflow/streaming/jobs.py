"""The streaming ingestion jobs.

Each job is ``readStream`` -> ``foreachBatch`` handler -> tables, with a
checkpoint.  A handler decodes its micro-batch once, persists the decoded
rows while it writes several outputs from them, and commits all of them under the
batch's name, so a replayed batch replaces its own rows instead of adding
copies (see :mod:`eventflow.streaming.outputs`).

``run_until_caught_up`` drives a job over everything landed so far
(``availableNow``) and returns when it is done; ``start`` with a
processing-time trigger runs it continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.purchases import CampaignRules
from eventflow.streaming.outputs import (
    IngestTables,
    decoded_batch,
    split_batch,
    write_archive_batch,
    write_errors,
    write_fan_out,
    write_keyed,
    writer_id_for,
)

BatchHandler = Callable[[DataFrame, int], None]


def start(stream: DataFrame, handler: BatchHandler, checkpoint: str, available_now: bool = False,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(stream: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
    query = start(stream, handler, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fan_out_handler(tables: IngestTables, checkpoint: str, keep_errors: bool = False) -> BatchHandler:
    """Valid events to the purchased-item and used-coupon tables.

    Errors are discarded, or go to the dead letters with ``keep_errors``.
    """
    writer_id = writer_id_for(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_batch(batch)
        if not keep_errors:  # then the raw payload is not needed either
            decoded = decoded.filter("error_code is null").withColumn("value", F.lit(None).cast("string"))
        decoded = _persisted(decoded)
        try:
            errors, events = split_batch(decoded)
            with tables.batch(writer_id, batch_id) as version:
                write_fan_out(tables, events, version)
                if keep_errors:
                    write_errors(tables, errors, version)
        finally:
            decoded.unpersist()

    return handle


def keyed_store_handler(tables: IngestTables, rules: Callable[[], CampaignRules], checkpoint: str,
                        fail_on_oversize: bool = False) -> BatchHandler:
    """Errors to the dead letters with counts; eligible events to the cell log or the quarantine.

    ``rules`` is called for every batch, so a running job sees new campaigns.
    """
    writer_id = writer_id_for(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = _persisted(decoded_batch(batch))
        try:
            errors, events = split_batch(decoded)
            with tables.batch(writer_id, batch_id) as version:
                write_errors(tables, errors, version)
                write_keyed(tables, events, rules(), version, fail_on_oversize)
        finally:
            decoded.unpersist()

    return handle


def archive_handler(tables: IngestTables, checkpoint: str, shards: int = 3) -> BatchHandler:
    """Every raw message, unchanged, into the named JSONL archive."""
    writer_id = writer_id_for(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        from eventflow.operators.decode import extract_archive_fields

        write_archive_batch(tables, extract_archive_fields(batch), writer_id, batch_id, shards)

    return handle


def combined_handler(tables: IngestTables, rules: Callable[[], CampaignRules], checkpoint: str,
                     shards: int = 3) -> BatchHandler:
    """One decode per batch feeding the analytics tables, the store, the dead letters and the archive."""
    writer_id = writer_id_for(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = _persisted(decoded_batch(batch, with_archive_fields=True))
        try:
            errors, events = split_batch(decoded)
            with tables.batch(writer_id, batch_id) as version:
                write_fan_out(tables, events, version)
                write_errors(tables, errors, version)
                write_keyed(tables, events, rules(), version)
            write_archive_batch(tables, decoded, writer_id, batch_id, shards)
        finally:
            decoded.unpersist()

    return handle
