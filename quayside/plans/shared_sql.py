"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

ASCII_SPACE = r"[\t-\r ]"
UNICODE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def trimmed(expr: str, whitespace: str = UNICODE_SPACE) -> str:
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def truncated_integer(expr: str) -> str:
    pattern = rf"^{ASCII_SPACE}*([+-]?[0-9]+)(\.[0-9]*)?{ASCII_SPACE}*$"
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS INTEGER)"


def ascii_words(expr: str) -> str:
    return f"regexp_extract_all(lower({expr}), '[a-z0-9_]+')"


def parsed_json(expr: str) -> str:
    return f"try_cast({expr} AS JSON)"


def json_text(expr: str, path: str) -> str:
    return f"CASE json_type({expr}, '{path}') WHEN 'VARCHAR' THEN ({expr} ->> '{path}') END"


def json_integer(expr: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({expr}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast({expr} ->> '{path}' AS BIGINT) END"
    )


def file_texts(prefix: str) -> str:
    """Build a subquery that decodes the files under a prefix as UTF-8.

    Columns: ``file_path, modified_at, content``.
    """
    return (
        "(SELECT file_path, modified_at, try(decode(file_bytes)) AS content "
        f"FROM stored_files WHERE starts_with(file_path, '{prefix}'))"
    )


def file_lines(prefix: str) -> str:
    """Build a subquery that splits the UTF-8 files under a prefix into lines.

    Columns: ``file_path, line_no, line_text``.
    """
    return rf"""(
        SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
        FROM (
            SELECT file_path,
                   regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
            FROM {file_texts(prefix)} WHERE content <> ''
        )
    )"""


def bulk_pairs(prefix: str) -> str:
    """Build a subquery that parses bulk files into action/document pairs.

    Columns: ``file_path, pair_no, index_name, doc_id, source_json, document``.
    """
    return f"""(
        WITH numbered AS (
            SELECT file_path, line_text, {parsed_json("line_text")} AS parsed,
                   row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS n
            FROM {file_lines(prefix)} WHERE {trimmed("line_text", ASCII_SPACE)} <> ''
        )
        SELECT a.file_path, d.n // 2 AS pair_no,
               {json_text("a.parsed", "$.index._index")} AS index_name,
               {json_text("a.parsed", "$.index._id")} AS doc_id,
               d.line_text AS source_json,
               CASE json_type(d.parsed) WHEN 'OBJECT' THEN d.parsed END AS document
        FROM numbered a JOIN numbered d ON a.file_path = d.file_path AND d.n = a.n + 1
        WHERE d.n % 2 = 0
    )"""


def bulk_accounts(prefix: str) -> str:
    """Build a subquery that selects the last valid account document per ID.

    Columns: ``doc_id, account_name, document, file_path``.
    """
    return f"""(
        SELECT doc_id, {json_text("document", "$.Name")} AS account_name, document, file_path
        FROM {bulk_pairs(prefix)}
        WHERE index_name = 'user_account' AND doc_id IS NOT NULL AND document IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY file_path DESC, pair_no DESC) = 1
    )"""
