"""DuckDB batch queries that compute the expected output of the feed jobs for testing."""

from quaywork.risk.crosschecks import typed_fields_sql

_DECODED = """
SELECT *, try(decode(payload)) AS text, coalesce(event_at, published_at) AS event_time
FROM feed_messages
"""

_RESULTS = typed_fields_sql(
    f"SELECT *, string_split(text, ',') AS fields FROM ({_DECODED}) WHERE sub_name = 'pnl_results'"
)
_VALID_RESULTS = (
    f"SELECT * FROM ({_RESULTS}) WHERE text IS NOT NULL AND bad_column IS NULL"
)

ALL_DELIVERIES = "SELECT * FROM feed_messages"

DELIVERY_RECEIPTS = """
SELECT message_id, sub_name, published_at, octet_length(payload) AS payload_bytes,
       sha256(payload) AS payload_sha256
FROM feed_messages
"""

PRINTED_PAYLOADS = rf"""
SELECT message_id,
       coalesce(array_to_string(
           [if(pair BETWEEN '20' AND '7e' AND pair <> '5c', chr(('0x' || pair)::INT), '\x' || pair)
            FOR pair IN regexp_extract_all(lower(hex(payload)), '..')], ''), '') AS printed,
       text IS NOT NULL AS is_utf8
FROM ({_DECODED})
"""

LISTENER_RUNS = """
SELECT 1 AS run_no, sub_name, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       sum(octet_length(payload))::BIGINT AS payload_bytes, false AS timed_out
FROM feed_messages GROUP BY sub_name
UNION ALL
SELECT DISTINCT 2, sub_name, 0, 0, 0, true FROM feed_messages
"""

SUBSCRIPTION_COUNTS = """
SELECT sub_name, count(*) AS deliveries, sum(octet_length(payload))::BIGINT AS payload_bytes,
       max(published_at) AS last_published_at
FROM feed_messages GROUP BY sub_name
"""

WINDOW_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS window_start, sub_name,
       count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
       sum(if(late, 0, octet_length(payload)))::BIGINT AS on_time_bytes
FROM (SELECT *, published_at > event_time + INTERVAL 1 HOUR AS late FROM ({_DECODED}))
GROUP BY ALL
"""

PUBLISHER_SESSIONS = """
WITH marked AS (
    SELECT *, published_at > INTERVAL 30 MINUTE
              + lag(published_at) OVER (PARTITION BY publisher ORDER BY published_at) AS starts
    FROM feed_messages WHERE publisher IS NOT NULL)
SELECT publisher, min(published_at) AS first_at, max(published_at) AS last_at,
       count(*) AS deliveries, sum(octet_length(payload))::BIGINT AS payload_bytes
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY publisher ORDER BY published_at) AS nth
      FROM marked)
GROUP BY publisher, nth
"""

STREAMED_RESULTS = f"""
SELECT message_id, 'loaded' AS status, jobid, scenarioid, migration_pl, default_pl
FROM ({_VALID_RESULTS})
UNION ALL BY NAME
SELECT message_id, if(text IS NULL, 'not_utf8', 'bad_number') AS status
FROM ({_RESULTS}) WHERE text IS NULL OR bad_column IS NOT NULL
"""

LATEST_RESULTS = f"""
SELECT jobid, scenarioid, migration_pl, default_pl, event_time, message_id
FROM ({_VALID_RESULTS}) WHERE jobid <> '' AND scenarioid IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY jobid, scenarioid
                               ORDER BY event_time DESC, message_id DESC)
"""

DESK_TOTALS = f"""
SELECT desk, run_date, count(*) AS message_count, sum(total) AS total_pl, min(total) AS worst_pl
FROM (SELECT DISTINCT message_id, jobid, migration_pl + default_pl AS total FROM ({_VALID_RESULTS}))
LEFT JOIN risk_runs USING (jobid) LEFT JOIN risk_books USING (book_id)
WHERE total IS NOT NULL GROUP BY desk, run_date
"""

QUOTE_LATENCIES = f"""
WITH events AS (
    SELECT DISTINCT message_id, event_time, try_cast(body ->> '$.quote_id' AS BIGINT) AS quote_id,
           body ->> '$.kind' AS kind
    FROM (SELECT *, if(json_valid(text), text, NULL) AS body FROM ({_DECODED}))
    WHERE sub_name = 'quote_events' AND json_type(body, '$.quote_id') IN ('BIGINT', 'UBIGINT')
      AND quote_id IS NOT NULL)
SELECT asked.message_id AS request_id, asked.quote_id, asked.event_time AS requested_at,
       coalesce(answer.kind, 'unanswered') AS outcome,
       epoch_us(answer.event_time) - epoch_us(asked.event_time) AS latency_us
FROM events AS asked
LEFT JOIN events AS answer
  ON answer.quote_id = asked.quote_id AND answer.kind IN ('priced', 'declined')
 AND answer.event_time BETWEEN asked.event_time AND asked.event_time + INTERVAL 10 MINUTE
WHERE asked.kind = 'requested'
QUALIFY 1 = row_number() OVER (PARTITION BY request_id
                               ORDER BY answer.event_time, answer.message_id)
"""
