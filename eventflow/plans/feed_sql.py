"""Reference SQL (DuckDB) for the feed queries, written from the decoding rules
independently of the Spark code; tests compare the queries with it.

Tables are views named after the input tables.  ``DECODED_MESSAGES`` is the
common prefix: it decodes every message with DuckDB's JSON functions into
``error_code``, ``ts_us`` and the four strings.
"""

DECODED_MESSAGES = r"""
WITH parsed AS (
  SELECT m.*,
         CASE WHEN value IS NOT NULL AND NOT starts_with(value, chr(65279)) AND json_valid(value)
                   AND json_type(value::JSON) = 'OBJECT'
                   AND NOT regexp_matches(value, '[:\[,]\s*-?(NaN|Infinity)')
              THEN value::JSON END AS j
  FROM messages m
),
leaves AS (
  SELECT *,
         json_type(j, '$.item') AS item_type,
         CASE WHEN json_type(j, '$.ts') <> 'NULL' THEN json_extract_string(j, '$.ts') END AS ts_text,
         CASE WHEN json_type(j, '$.item.itemId') <> 'NULL' THEN json_extract_string(j, '$.item.itemId') END AS item_text,
         CASE WHEN json_type(j, '$.item.sku') <> 'NULL' THEN json_extract_string(j, '$.item.sku') END AS sku_text,
         CASE WHEN json_type(j, '$.userAccountId') <> 'NULL' THEN json_extract_string(j, '$.userAccountId') END AS user_text,
         CASE WHEN json_type(j, '$.couponCode') <> 'NULL' THEN json_extract_string(j, '$.couponCode') END AS coupon_text
  FROM parsed
),
parts AS (
  SELECT *, regexp_extract(ts_text,
              '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?(Z|([+-])(\d{2}):(\d{2}))$',
              ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'frac', 'z', 'sign', 'oh', 'om']) AS p
  FROM leaves
),
instants AS (
  SELECT *,
    CASE WHEN p.y <> '' AND TRY_CAST(p.h AS INT) < 24 AND TRY_CAST(p.mi AS INT) < 60 AND TRY_CAST(p.s AS INT) < 60
              AND (p.z = 'Z' OR (TRY_CAST(p.om AS INT) < 60 AND TRY_CAST(p.oh AS INT) * 60 + TRY_CAST(p.om AS INT) <= 1080))
         THEN epoch_us(try(make_timestamp(TRY_CAST(p.y AS BIGINT), TRY_CAST(p.mo AS BIGINT), TRY_CAST(p.d AS BIGINT),
                                          TRY_CAST(p.h AS BIGINT), TRY_CAST(p.mi AS BIGINT), TRY_CAST(p.s AS DOUBLE))))
              + coalesce(TRY_CAST(rpad(p.frac, 6, '0')[1:6] AS BIGINT), 0)
              - CASE WHEN p.z = 'Z' THEN 0
                     ELSE (CASE WHEN p.sign = '-' THEN -1 ELSE 1 END)
                          * (TRY_CAST(p.oh AS BIGINT) * 3600 + TRY_CAST(p.om AS BIGINT) * 60) * 1000000 END
    END AS ts_raw
  FROM parts
),
decoded AS (
  SELECT *,
    CASE WHEN j IS NULL OR (item_type IS NOT NULL AND item_type NOT IN ('OBJECT', 'NULL')) THEN 'malformed_json'
         WHEN ts_text IS NULL OR item_text IS NULL OR sku_text IS NULL OR user_text IS NULL OR coupon_text IS NULL
              THEN 'missing_field'
         WHEN ts_raw IS NULL OR ts_raw < -62135596800000000 OR ts_raw >= 253402300800000000 THEN 'bad_timestamp'
    END AS error_code
  FROM instants
),
events AS (
  SELECT seq, arrival_ts, ts_raw AS ts_us, timezone('UTC', make_timestamp(ts_raw)) AS ts,
         item_text AS itemId, sku_text AS sku, user_text AS userAccountId, coupon_text AS couponCode,
         timezone('UTC', make_timestamp((ts_raw // 1000) * 1000)) AS eventDateTime, ts_raw // 1000 AS epoch_ms,
         value
  FROM decoded WHERE error_code IS NULL
)
"""

DECODE_EVENTS_SQL = DECODED_MESSAGES + r"""
SELECT seq, arrival_ts,
       CASE WHEN error_code IS NULL THEN timezone('UTC', make_timestamp(ts_raw)) END AS ts,
       CASE WHEN error_code IS NULL THEN item_text END AS itemId,
       CASE WHEN error_code IS NULL THEN sku_text END AS sku,
       CASE WHEN error_code IS NULL THEN user_text END AS userAccountId,
       CASE WHEN error_code IS NULL THEN coupon_text END AS couponCode,
       error_code
FROM decoded
"""

VALID_PURCHASE_EVENTS_SQL = DECODED_MESSAGES + r"""
SELECT seq, arrival_ts, ts, itemId, sku, userAccountId, couponCode FROM events
"""

PURCHASED_ITEMS_SQL = DECODED_MESSAGES + r"""
SELECT eventDateTime, userAccountId, itemId, sku FROM events
"""

USED_COUPONS_SQL = DECODED_MESSAGES + r"""
SELECT eventDateTime, userAccountId, couponCode FROM events
"""

ROUTE_EVENT_ROWS_SQL = DECODED_MESSAGES + r"""
SELECT 'purchasedItem.stream' AS destination, eventDateTime, userAccountId, itemId, sku, NULL::VARCHAR AS couponCode
FROM events
UNION ALL
SELECT 'usedCoupon.stream', eventDateTime, userAccountId, NULL::VARCHAR, NULL::VARCHAR, couponCode FROM events
"""

EPOCH_MILLIS_SQL = DECODED_MESSAGES + r"""
SELECT seq, ts, epoch_ms, CAST(epoch_ms AS VARCHAR) AS epoch_ms_text, eventDateTime FROM events
"""

COMPOSITE_KEY_SQL = DECODED_MESSAGES + r"""
SELECT seq, CAST(epoch_ms AS VARCHAR) || ':' || itemId AS key_text FROM events
"""

ERROR_COUNTS_BY_CODE_HOUR_SQL = DECODED_MESSAGES + r"""
, hours AS (
  SELECT timezone('UTC', make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000)) AS hour_start, error_code
  FROM decoded
)
SELECT hour_start, error_code AS code, count(*) AS errors,
       (SELECT count(*) FROM hours h2 WHERE h2.hour_start = h.hour_start) AS messages,
       count(*) / (SELECT count(*) FROM hours h2 WHERE h2.hour_start = h.hour_start)::DOUBLE AS error_share
FROM hours h WHERE error_code IS NOT NULL
GROUP BY hour_start, error_code
"""

DEDUPE_REDELIVERED_MESSAGES_SQL = r"""
SELECT message_id, seq, arrival_ts, ordering_key, value
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM messages)
WHERE rn = 1
"""

# Company id and payload time as the archive reads them: the value must be one
# JSON object; nothing else about it is checked.
ARCHIVE_FIELDS = DECODED_MESSAGES + r"""
, archive_fields AS (
  SELECT seq, arrival_ts,
         CASE WHEN json_type(j, '$.companyId') = 'VARCHAR'
                   AND json_extract_string(j, '$.companyId') <> ''
                   AND NOT regexp_matches(json_extract_string(j, '$.companyId'), '^[._]|[/\\:\x00-\x1f\x7f]')
              THEN json_extract_string(j, '$.companyId') END AS companyId,
         CASE WHEN ts_raw >= -62135596800000000 AND ts_raw < 253402300800000000 THEN ts_raw END AS event_us
  FROM decoded
)
"""

EXTRACT_COMPANY_ID_SQL = ARCHIVE_FIELDS + r"""
SELECT seq, companyId FROM archive_fields
"""

EXTRACT_EVENT_TIME_SQL = ARCHIVE_FIELDS + r"""
SELECT seq, timezone('UTC', make_timestamp(event_us)) AS event_ts FROM archive_fields
"""

KEEP_DEFINED_SQL = ARCHIVE_FIELDS + r"""
SELECT seq, companyId FROM archive_fields WHERE companyId IS NOT NULL
"""

UTC_HOUR_PATH_SQL = ARCHIVE_FIELDS + r"""
SELECT seq, strftime(make_timestamp(event_us), '%Y/%m/%d/%H') AS hour_path
FROM archive_fields WHERE event_us IS NOT NULL
"""

ARCHIVE_DESTINATION_SQL = ARCHIVE_FIELDS + r"""
SELECT seq, coalesce(companyId || '/' || strftime(make_timestamp(event_us), '%Y/%m/%d/%H'), 'notIdentified')
       AS destination
FROM archive_fields
"""
