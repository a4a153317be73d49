"""Reference SQL (DuckDB) for the archive's arrival windows; see feed_sql."""

DAILY_WINDOWS_SQL = r"""
SELECT seq,
       timezone('UTC', make_timestamp((epoch_us(arrival_ts) // 86400000000) * 86400000000)) AS window_start,
       timezone('UTC', make_timestamp((epoch_us(arrival_ts) // 86400000000 + 1) * 86400000000)) AS window_end
FROM messages
"""
