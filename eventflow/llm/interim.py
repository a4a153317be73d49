"""Interim results, written as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventflow.workspace import new_run_folder


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write rows as Parquet to the shared work folder and read them back.

    That cuts lineage as a checkpoint does, so a lost executor costs only the step under way. Unlike a
    checkpoint, later steps read just the columns they need, Spark knows the table's real size when it
    plans joins, and small files are read together instead of by a task each.
    """
    folder = new_run_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
