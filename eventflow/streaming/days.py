"""Which arrival days of a streamed archive are complete, and what came after that."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.time import MICROS_PER_DAY
from eventflow.operators.decode import extract_archive_fields
from eventflow.sinks.archive import archive_index, read_archive, written_days
from eventflow.sinks.versions import SliceCommits, SlicedTable, new_version
from eventflow.streaming.outputs import IngestTables, archive_slice, write_archive_batch, writer_id_for

TOTALS = [T.StructField(name, T.LongType()) for name in ("messages", "bytes", "files", "late_messages")]
DAY = T.StructField("window_start", T.TimestampType())
DAYS_SCHEMA = T.StructType([DAY, *TOTALS])
BATCHES_SCHEMA = T.StructType([DAY, *TOTALS, T.StructField("archive_slice", T.StringType())])


class ArchiveDays:
    """Archives a stream of messages and closes each arrival day once a message of a later day has been read.

    Each batch writes what it holds of each day, and the totals of all days so far: those of the batch before
    plus its own, so its work doesn't grow with the batches before it.  Both are committed together under the
    batch's number, and a replayed batch starts from the batch before it again.  A day's messages are late if an
    earlier batch had already closed the day.
    """

    def __init__(self, tables: IngestTables, checkpoint: str):
        self.tables = tables
        self.spark = tables.spark
        self.writer_id = writer_id_for(checkpoint)
        folder = f"{tables.warehouse}/archive_days/{self.writer_id}"
        self.commits = SliceCommits(self.spark, folder, "commits")
        self.batches = SlicedTable(self.spark, folder, "batches", BATCHES_SCHEMA, self.commits)
        self.days = SlicedTable(self.spark, folder, "days", DAYS_SCHEMA, self.commits)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Archive one micro-batch; for ``foreachBatch``."""
        archived = write_archive_batch(self.tables, extract_archive_fields(batch), self.writer_id, batch_id)
        name = archive_slice(self.writer_id, batch_id)
        before = self._totals(batch_id)
        closed = F.col("window_start") < before.agg(F.max("window_start")).scalar()
        added = written_days(self.spark, self.tables.archive_root, name, archived).withColumns(
            {"late_messages": F.when(closed, F.col("messages")).otherwise(0), "archive_slice": F.lit(name)})
        version = new_version()
        self.batches.write(added, version)
        totals = before.unionByName(self.batches.read_versions([version]).drop("archive_slice"))
        totals = totals.groupBy("window_start").agg(*[F.sum(field.name).alias(field.name) for field in TOTALS])
        self.days.write(totals.coalesce(1), version)  # a row for each day of the archive
        self.commits.commit(self._slice(batch_id), version)

    @staticmethod
    def _slice(batch_id: int) -> str:
        return f"{batch_id:012d}"

    def _totals(self, before: int | None = None) -> DataFrame:
        """Totals of each day after the last batch, or after the last one before a given batch."""
        batches = self.commits.latest()
        if before is not None:
            batches = batches.where(F.col("slice") < self._slice(before))
        last = batches.agg(F.max_by("version", "slice")).first()[0]
        return self.days.read_versions([last] if last else [])

    def closed(self) -> DataFrame:
        """One row for each closed day: its window, messages, bytes, late messages and the files written for it."""
        days = self._totals()
        end = F.timestamp_micros(F.unix_micros("window_start") + MICROS_PER_DAY)
        return days.where(F.col("window_start") < days.agg(F.max("window_start")).scalar()).select(
            "window_start", end.alias("window_end"), "messages", "bytes", "late_messages", "files")

    def closed_files(self) -> DataFrame:
        """The present archive files of the closed days: (window_start, file_name, messages)."""
        files = archive_index(self.spark, self.tables.archive_root).groupBy("window_start", "file_name").agg(
            F.count("*").alias("messages"))
        return files.join(F.broadcast(self.closed().select("window_start")), "window_start", "left_semi")

    def late_messages(self) -> DataFrame:
        """The messages that came after their day had closed: (window_start, file_name, seq, text)."""
        late = self.batches.read().where("late_messages > 0").select("window_start", F.col("archive_slice").alias("slice"))
        return read_archive(self.spark, self.tables.archive_root, only=late).select("window_start", "file_name", "seq", "text")
