"""DuckDB reference SQL for the topic and log queries."""

from quayside.plans.shared_sql import ascii_words, json_integer, json_text, parsed_json

_POLLED_MESSAGES = "(SELECT DISTINCT * FROM topic_messages WHERE topic = 'mytest.todo')"
_ROUTED_TOPIC = "if(regexp_full_match(topic, '[^.]+[.][^.]+[.][^.]+'), split_part(topic, '.', 3), topic)"
_CHANGES = f"""(
    SELECT topic, partition_no, msg_offset,
           {json_text("envelope", "$.source.db")} AS database_name,
           {json_text("envelope", "$.source.table")} AS table_name,
           {json_text("envelope", "$.op")} AS op,
           {json_integer("envelope", "$.before.id")} AS old_id,
           {json_text("envelope", "$.before.title")} AS old_title,
           coalesce(json_type(envelope, '$.after') = 'OBJECT', false) AS has_after,
           {json_integer("envelope", "$.after.id")} AS id,
           {json_text("envelope", "$.after.title")} AS title,
           epoch_ms({json_integer("envelope", "$.after.EVENT_TIME")}) AS event_time,
           epoch_ms({json_integer("envelope", "$.ts_ms")}) AS changed_at
    FROM (SELECT DISTINCT *, {parsed_json("msg_value")} AS envelope FROM topic_messages)
)"""
_LOG_LINES = """(
    SELECT DISTINCT *, date_trunc('minute', ts) AS slice_start,
           arrived_at > date_trunc('minute', ts) + INTERVAL 70 SECOND AS is_late
    FROM log_lines
)"""

TOKENIZE_WORDS = f"""
SELECT partition_no, msg_offset, unnest({ascii_words("msg_value")}) AS word FROM {_POLLED_MESSAGES}
"""

WINDOWED_WORD_COUNT = f"""
SELECT window_start, word, count(*) AS word_count, word || ' count: ' || count(*) AS count_line
FROM (
    SELECT date_trunc('minute', ts) AS window_start, unnest({ascii_words("msg_value")}) AS word
    FROM {_POLLED_MESSAGES}
) GROUP BY window_start, word
"""

TABLE_TO_WORD_COUNTS = f"""
WITH messages AS (
    SELECT ts, json_object(
        'id', event_id,
        'title', regexp_replace(event_type, '[^ -~]', ' ', 'g'),
        'EVENT_TIME', epoch_ms(date_trunc('millisecond', ts))
    )::VARCHAR AS msg_value
    FROM events WHERE ts IS NOT NULL
)
SELECT window_start, word, count(*) AS word_count
FROM (
    SELECT date_trunc('minute', ts) AS window_start, unnest({ascii_words("msg_value")}) AS word
    FROM messages
) GROUP BY ALL
"""

CAPTURE_CHANGES = f"""
SELECT topic, partition_no, msg_offset, {_ROUTED_TOPIC} AS routed_topic, op,
       coalesce(id, old_id) AS row_id, old_title, title AS new_title, changed_at
FROM {_CHANGES} WHERE database_name = 'test'
"""

ROUTE_TOPIC = f"""
SELECT topic, {_ROUTED_TOPIC} AS routed_topic, count(*) AS delivery_count
FROM topic_messages GROUP BY topic
"""

UNWRAP_CHANGES = f"""
SELECT id, title, event_time, topic, partition_no, msg_offset
FROM {_CHANGES} WHERE database_name = 'test' AND has_after
"""

CHANGE_HISTORY = f"""
SELECT id, partition_no, msg_offset, title, event_time, changed_at AS valid_from,
       lead(changed_at) OVER versions AS valid_to, lead(msg_offset) OVER versions AS next_offset,
       next_offset IS NULL AS is_current
FROM {_CHANGES} WHERE topic = 'mytest.test.todo' AND if(has_after, id, old_id) IS NOT NULL
WINDOW versions AS (PARTITION BY if(has_after, id, old_id) ORDER BY msg_offset, partition_no)
QUALIFY has_after
"""

UPSERT_STREAM = f"""
SELECT id, title, event_time, msg_offset
FROM {_CHANGES} WHERE topic = 'mytest.test.todo' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC, partition_no DESC) = 1
"""

REPLICA_WITH_DELETES = f"""
SELECT table_name, id, title, event_time
FROM (SELECT *, if(has_after, id, old_id) AS row_id FROM {_CHANGES})
WHERE database_name = 'test' AND table_name IS NOT NULL AND row_id IS NOT NULL
QUALIFY has_after AND row_number() OVER (
    PARTITION BY table_name, row_id ORDER BY msg_offset DESC, partition_no DESC, topic DESC
) = 1
"""

ARCHIVE_TOPIC = f"""
SELECT partition_no, msg_offset, ts::DATE AS archive_day, msg_key, msg_value, ts FROM {_POLLED_MESSAGES}
"""

ARCHIVE_LOG_SLICES = f"""
SELECT log_file, line_no, ts::DATE AS archive_day, slice_start, log_tag, message, is_late
FROM {_LOG_LINES} WHERE log_tag = 'log' OR starts_with(log_tag, 'log.')
"""

INGEST_LINES = f"""
SELECT unnest(['collection', 'echo']) AS output_name, log_file, line_no, message,
       arrived_at AS ingested_at
FROM {_LOG_LINES}
"""

LOG_LEVEL_COUNTS = rf"""
SELECT slice_start, if(is_parsed, pieces[2], '(unparsed)') AS logger,
       if(is_parsed, pieces[3], '(unparsed)') AS log_level,
       count(*) AS line_count, count(*) FILTER (is_late) AS late_count
FROM (
    SELECT *, string_split(message, ' - ') AS pieces,
           regexp_full_match(pieces[1], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d,\d{{3}}')
               AND len(pieces) >= 4 AS is_parsed
    FROM {_LOG_LINES}
) GROUP BY ALL
"""
