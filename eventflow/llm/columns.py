"""Result schemas of operators that keep the columns of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_columns(docs: DataFrame, more: str) -> StructType:
    """The columns of docs and further ones, given as DDL."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(more).fields])


def free_name(docs: DataFrame, name: str) -> str:
    """A column name like this that docs doesn't have, whatever the case."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name
