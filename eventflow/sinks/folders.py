"""Parquet tables in one folder for each combination of key values, with very many folders.

Spark's own ``partitionBy`` creates and renames every file and folder through Hadoop, which on some storage costs
a process or several requests each.  Here the tasks write the files themselves, under Spark's usual
folder names, and list them in an index.  Readers filter the index and open the remaining files in the tasks, so the
driver never lists the folders.
"""

from __future__ import annotations

import itertools
import json
import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from eventflow import storage
from eventflow.sinks.archive import write_tasks
from eventflow.sinks.versions import SliceCommits, new_version

FORMAT_NAME = "eventflow_folders"
COMMITS = "_commits"
ROWS = "rows"
INDEX = "index"
FILE_COLUMN, GROUP_COLUMN = "__file", "__row_group"
# A write task flushes its index rows after this many.
INDEX_ROWS = 10_000
# Bytes of rows that a reading task holds at once, unless one row group is larger.
READ_BYTES = 32 << 20
# How Spark names the folder of a null or empty key.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark writes as '%' and two hexadecimal digits in folder names.
ESCAPED = re.compile(r"[\x01-\x1f\"#%'*/:=?\\\x7f{\[\]^]")


class FolderWriter(DataSourceArrowWriter):
    """Writes rows that arrive sorted by their keys; a file ends where a key changes.

    The task's index has a row for each row group: its keys, file and number.
    """

    def __init__(self, root: str, version: str, keys: list[str]):
        self.root = root
        self.version = version
        self.keys = keys

    def write(self, iterator):
        import numpy as np
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        fs, base = storage.filesystem(self.root)
        task = TaskContext.get().partitionId() if TaskContext.get() else 0
        schema = pa.schema([*[(key, pa.string()) for key in self.keys], (FILE_COLUMN, pa.string()), (GROUP_COLUMN, pa.int32())])
        index_file = storage.HiddenFile(fs, posixpath.join(base, INDEX, f"version={self.version}", f"{task:06d}.parquet"))
        index_writer = pq.ParquetWriter(index_file.stream, schema)
        index: list[tuple] = []
        values = name = file = writer = None
        group = 0

        def finish() -> None:
            if file is not None:
                writer.close()
                file.publish()

        def write_index() -> None:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*index), schema)]
            if columns:
                index_writer.write_batch(pa.record_batch(columns, schema=schema))
            index.clear()

        for batch in iterator:
            if not batch.num_rows:
                continue
            changes = np.zeros(batch.num_rows - 1, dtype=bool)
            for key in self.keys:
                column = batch.column(key)
                changes |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
            rows = batch.drop_columns(self.keys)
            for first, last in zip(bounds[:-1], bounds[1:]):
                here = [batch.column(key)[first].as_py() for key in self.keys]
                if here != values:
                    finish()
                    values, group = here, 0
                    folder = [f"{key}={self._escaped(value)}" for key, value in zip(self.keys, here)]
                    name = posixpath.join(ROWS, f"version={self.version}", *folder, f"part-{task:06d}.parquet")
                    file = storage.HiddenFile(fs, posixpath.join(base, name))
                    writer = pq.ParquetWriter(file.stream, rows.schema)
                writer.write_batch(rows.slice(first, last - first))
                index.append((*here, name, group))
                group += 1
                if len(index) >= INDEX_ROWS:
                    write_index()
        finish()
        write_index()
        index_writer.close()
        index_file.publish()
        return WriterCommitMessage()

    @staticmethod
    def _escaped(value: str) -> str:
        return ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", value) or NO_VALUE


class FolderDataSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT_NAME

    def writer(self, schema, overwrite):
        return FolderWriter(self.options["path"], self.options["version"], json.loads(self.options["keys"]))


def write_folders(df: DataFrame, root: str, keys: list[str], slice_id: str, spread: Column) -> None:
    """Write ``df`` as one slice, in a folder for each combination of ``keys``; writing a slice again replaces it.

    Each task writes a range of the keys, so most folders get one file.  ``spread`` says where the rows of a large folder may
    be parted, so that it is not written by one task.
    """
    import sys

    from pyspark import cloudpickle

    spark = df.sparkSession
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(storage)
    spark.dataSource.register(FolderDataSource)
    version = new_version()
    texts = {key: F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys}
    rows = df.withColumns({**texts, "__spread": spread})
    others = [column for column in df.columns if column not in keys]
    # In one order whatever the shuffle's, so that a task that runs again cuts the same row groups.
    (rows.repartitionByRange(write_tasks(spark), *keys, "__spread").drop("__spread").sortWithinPartitions(*keys, *others)
     .write.format(FORMAT_NAME).mode("append").option("path", root).option("version", version)
     .option("keys", json.dumps(keys)).save())
    SliceCommits(spark, root, COMMITS).commit(slice_id, version)


def _read_row_groups(root: str, columns: list[str]):
    """Arrow function: files below ``root`` and numbers of their row groups -> the rows of each, as a list."""

    def read(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        import pyarrow.parquet as pq

        fs, base = storage.filesystem(root)
        for names, groups in batches:
            held, tables = 0, []
            for i, (name, group) in enumerate(zip(names.to_pylist(), groups.to_pylist())):
                with fs.open_input_file(posixpath.join(base, name)) as file:
                    tables.append(pq.ParquetFile(file).read_row_group(group, columns, use_threads=False).select(columns))
                held += tables[-1].nbytes
                if held >= READ_BYTES or i + 1 == len(names):
                    ends = itertools.accumulate((table.num_rows for table in tables), initial=0)
                    rows = pa.concat_tables(tables).combine_chunks().to_struct_array().combine_chunks()
                    yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
                    held, tables = 0, []

    return read


def read_folders(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest version of each slice, with the columns of ``schema``; files that a filter on ``keys`` rules out stay closed.

    A text key that was null is read as empty.
    """
    latest = SliceCommits(spark, root, COMMITS).latest()
    if not storage.exists(f"{root}/{INDEX}"):
        return spark.createDataFrame([], schema)
    listed = T.StructType([*[T.StructField(key, T.StringType()) for key in keys], T.StructField(FILE_COLUMN, T.StringType()),
                           T.StructField(GROUP_COLUMN, T.IntegerType()), T.StructField("version", T.StringType())])
    index = spark.read.schema(listed).parquet(f"{root}/{INDEX}").join(F.broadcast(latest), "version")
    stored = T.StructType([field for field in schema if field.name not in keys])
    read = F.arrow_udf(_read_row_groups(root, stored.names), T.ArrayType(stored))
    rows = index.repartition(write_tasks(spark), FILE_COLUMN).withColumn("__rows", read(FILE_COLUMN, GROUP_COLUMN))
    typed = [F.col(field.name) if field.name not in keys or field.dataType == T.StringType()
             else F.when(F.col(field.name) != "", F.col(field.name)).cast(field.dataType).alias(field.name) for field in schema]
    # No row group is empty; the outer form keeps Spark from reading twice to drop empty lists first.
    return rows.select(*keys, F.inline_outer("__rows")).select(*typed)
