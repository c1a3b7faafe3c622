"""Expected results of the file-store queries, in DuckDB SQL."""

from quayside.plans.shared_sql import (
    bulk_pairs,
    file_lines,
    file_texts,
    json_integer,
    json_text,
    parsed_json,
)


def _json_files(prefix: str) -> str:
    return f"(SELECT *, {parsed_json('content')} AS parsed FROM {file_texts(prefix)})"


def _object_members(prefix: str) -> str:
    return f"""(
        SELECT file_path, unnest(json_keys(parsed)) AS key,
               unnest(json_extract(parsed, '$.*')) AS value
        FROM {_json_files(prefix)} WHERE json_type(parsed) = 'OBJECT'
    )"""


def _decoded_outputs(prefix: str) -> str:
    return f"""(
        SELECT file_path, modified_at,
               try(decode(from_base64({json_text("parsed", "$.stdout")}))) AS output_text
        FROM {_json_files(prefix)}
    )"""


def _attribute(name: str) -> str:
    expressions = (json_text("item", f'$."{name}".{type_tag}') for type_tag in "SN")
    return f"coalesce({', '.join(expressions)})"


def _integer_attribute(name: str) -> str:
    return f"try_cast(regexp_extract({_attribute(name)}, '^-?[0-9]+$') AS BIGINT)"


def _utc_timestamp(field: str) -> str:
    return f"make_timestamp(epoch_us(try_cast({json_text('run', f'$.{field}')} AS TIMESTAMPTZ)))"


READ_LINES = f"SELECT * FROM {file_lines('live/notes/')}"

DROP_LINES = f"""
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS line_no, line_text
FROM {file_lines("live/notes/")} WHERE NOT contains(line_text, 'test')
"""

READ_KEYED_JSON = f"""
SELECT file_path, key AS email, {json_text("value", "$")} AS status
FROM {_object_members("live/rosters/")}
"""

READ_BULK = f"""
SELECT * EXCLUDE (document), document IS NOT NULL AS is_valid FROM {bulk_pairs("live/bulk/")}
"""

SCAN_ITEMS = f"""
SELECT {_integer_attribute("CustomerID")} AS customerid, {_attribute("Gender")} AS gender,
       {_integer_attribute("Age")} AS age,
       {_integer_attribute("Annual Income (k$)")} AS annual_income,
       {_integer_attribute("Spending Score (1-100)")} AS spending_score
FROM (SELECT {parsed_json("line_text")} AS item FROM {file_lines("live/keyed/")})
WHERE json_type(item) = 'OBJECT'
"""

COUNT_FILES = """
SELECT coalesce(folder, '*') AS folder, count(*) AS file_count
FROM (
    SELECT regexp_replace(file_path, '/[^/]*$', '') AS folder
    FROM stored_files WHERE starts_with(file_path, 'live/')
) GROUP BY ROLLUP (folder)
"""

DIRECTORY_SIZES = """
SELECT pieces[1] AS store_name, if(len(pieces) > 2, pieces[2], '') AS top_folder,
       sum(octet_length(file_bytes))::BIGINT AS total_bytes, count(*) AS file_count
FROM (SELECT string_split(file_path, '/') AS pieces, file_bytes FROM stored_files) GROUP BY ALL
"""

LIVE_AND_BACKUP = """(
    SELECT * FROM (
        SELECT file_path[6:] AS relative_path, file_bytes AS live
        FROM stored_files WHERE starts_with(file_path, 'live/')
    ) FULL JOIN (
        SELECT file_path[8:] AS relative_path, file_bytes AS backup
        FROM stored_files WHERE starts_with(file_path, 'backup/')
    ) USING (relative_path)
)"""

VERIFY_FILE_COPY = f"""
SELECT relative_path,
       CASE WHEN backup IS NULL THEN 'missing' WHEN live IS NULL THEN 'extra'
            WHEN octet_length(live) <> octet_length(backup) THEN 'size_differs'
            WHEN live <> backup THEN 'content_differs' ELSE 'same' END AS verdict,
       octet_length(live) AS source_bytes, octet_length(backup) AS target_bytes
FROM {LIVE_AND_BACKUP}
"""

RECONCILE_ROWS = f"""
SELECT line_text, count(*) FILTER (starts_with(file_path, 'live/')) AS source_count,
       count(*) FILTER (starts_with(file_path, 'backup/')) AS target_count
FROM (FROM {file_lines("live/keyed/")} UNION ALL FROM {file_lines("backup/keyed/")})
WHERE line_text <> '' GROUP BY line_text HAVING source_count <> target_count
"""

IMPORT_CONNECTIONS = f"""
SELECT split_part(file_path, '/', 3) AS env, key AS conn_id,
       CASE WHEN count(*) OVER same_id = 2 THEN 'updated'
            WHEN ends_with(file_path, '/import.json') THEN 'inserted' ELSE 'kept' END AS outcome,
       {json_text("value", "$.conn_type")} AS conn_type,
       {json_text("value", "$.description")} AS description,
       {json_text("value", "$.host")} AS host, {json_text("value", "$.login")} AS login,
       {json_text("value", "$.schema")} AS schema_name,
       try_cast({json_integer("value", "$.port")} AS INTEGER) AS port,
       {json_text("value", "$.extra")} AS extra
FROM {_object_members("live/connections/")}
WHERE regexp_full_match(file_path, 'live/connections/[^/]+/(current|import)[.]json')
WINDOW same_id AS (PARTITION BY split_part(file_path, '/', 3), key)
QUALIFY file_path = max(file_path) OVER same_id
"""

RUN_HISTORY = f"""
WITH listed AS (
    SELECT file_path, modified_at, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
    FROM (
        SELECT *, json_extract({parsed_json("output_text")}, '$[*]') AS runs
        FROM {_decoded_outputs("live/runs/list/")}
    )
)
SELECT {json_text("run", "$.dag_id")} AS dag_id, {json_text("run", "$.run_id")} AS run_id,
       {json_text("run", "$.state")} AS run_state, {_utc_timestamp("execution_date")} AS execution_at,
       {_utc_timestamp("start_date")} AS started_at, {_utc_timestamp("end_date")} AS ended_at
FROM listed WHERE dag_id IS NOT NULL AND run_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dag_id, run_id ORDER BY modified_at DESC, file_path DESC, place DESC
) = 1
"""

DECODE_RUN_OUTPUT = rf"""
SELECT file_path, output_text,
       replace(nullif(regexp_extract(
           output_text,
           '\d{{4}}-\d?\d-\d?\d (2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\+\d{{2}}:\d{{2}}'
       ), ''), ' ', 'T') AS execution_date,
       string_split(output_text, chr(10))[-2] AS status_line
FROM {_decoded_outputs("live/runs/reply/")}
"""
