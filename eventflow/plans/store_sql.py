"""Reference SQL (DuckDB) for the campaign rules and the cell store; see feed_sql."""

from eventflow.plans.feed_sql import DECODED_MESSAGES

IN_CAMPAIGN_SQL = DECODED_MESSAGES + r"""
SELECT e.seq, e.ts,
       EXISTS (SELECT 1 FROM campaign_terms t
               WHERE t.start_ts <= e.ts AND (t.end_ts IS NULL OR e.ts < t.end_ts)) AS in_campaign
FROM events e
"""

IS_LIMITED_TIME_SQL = DECODED_MESSAGES + r"""
SELECT e.seq, e.itemId, EXISTS (SELECT 1 FROM limited_items l WHERE l.item_id = e.itemId) AS is_limited
FROM events e
"""

ELIGIBLE_EVENTS_SQL = DECODED_MESSAGES + r"""
SELECT e.seq, e.arrival_ts, e.ts, e.itemId, e.sku, e.userAccountId, e.couponCode
FROM events e
WHERE EXISTS (SELECT 1 FROM campaign_terms t WHERE t.start_ts <= e.ts AND (t.end_ts IS NULL OR e.ts < t.end_ts))
  AND NOT EXISTS (SELECT 1 FROM limited_items l WHERE l.item_id = e.itemId)
"""

CURRENT_CELLS_SQL = r"""
SELECT row_key, family, qualifier, value, version_ts
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version_ts DESC) AS rn
      FROM stored_cells)
WHERE rn = 1
"""

SCAN_CELLS_KEY_RANGE_SQL = r"""
WITH current AS (""" + CURRENT_CELLS_SQL + r"""),
keyed AS (
  SELECT *, decode(row_key) AS key_text FROM current
)
SELECT key_text AS row_key, family, decode(qualifier) AS qualifier, decode(value) AS value, version_ts
FROM keyed
WHERE strpos(key_text, ':') > 1
  AND regexp_full_match(split_part(key_text, ':', 1), '[0-9]{1,18}')
  AND CAST(split_part(key_text, ':', 1) AS BIGINT) >= 1740009600000
  AND CAST(split_part(key_text, ':', 1) AS BIGINT) < 1740096000000
"""
