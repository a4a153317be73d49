"""Ready-made queries over a folder of input tables.

Every query is a function ``(spark, folder) -> DataFrame`` where ``folder``
holds the input tables as '<name>.parquet'.  Queries that write (tables,
cell logs, archives) write under a fresh folder below the session's
checkpoint directory and return what they read back.
"""
