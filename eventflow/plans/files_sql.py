"""Reference SQL (DuckDB) for matching landed files; see feed_sql."""

MATCH_FILES_SQL = r"""
SELECT path, length, modified_ts FROM event_files
WHERE regexp_full_match(path, '/landing/purchase-files/[^/]*/[^/]*\.json')
"""

READ_WHOLE_FILES_SQL = r"""
SELECT path, value AS text FROM event_files
WHERE regexp_full_match(path, '/landing/purchase-files/[^/]*/[^/]*\.json')
"""
