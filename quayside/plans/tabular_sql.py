"""DuckDB reference SQL for the tabular queries."""

from quayside.plans.shared_sql import ascii_words, trimmed, truncated_integer

_NUMERIC_COLUMNS = ("customer_id", "age", "annual_income", "spending_score")
_RATED_MOVIES = (
    "SELECT doc_id, title, release_year, rating FROM movies WHERE NOT isnan(rating)"
)


def _apply_to_columns(columns: tuple[str, ...], template: str) -> str:
    return ", ".join(
        f"{template.replace('CELL', column)} AS {column}" for column in columns
    )


def _format_two_decimals(expr: str) -> str:
    return f"if(NOT isnan({expr}), printf('%.2f', {expr}), 'NaN')"


_REMOVE_SPACES_TEMPLATE = "replace(CELL, ' ', '')"
_CLEAN_TEXT_TEMPLATE = f"replace({trimmed('CELL')}, chr(13), '')"

CAST_COLUMN = f"""
SELECT * REPLACE ({truncated_integer("customer_id")} AS customer_id) FROM shopper_rows
"""

CLEAN_CAST = f"""
SELECT * REPLACE ({_apply_to_columns(_NUMERIC_COLUMNS, truncated_integer(_REMOVE_SPACES_TEMPLATE))}) FROM shopper_rows
"""

STRIP_SPACES = (
    "SELECT doc_id, replace(product_name, ' ', '') AS compact_name FROM products"
)

CLEAN_TEXT = f"SELECT * REPLACE ({_apply_to_columns(('gender', *_NUMERIC_COLUMNS), _CLEAN_TEXT_TEMPLATE)}) FROM shopper_rows"

PROJECT_EXPR = """
SELECT l_orderkey, l_linenumber, l_quantity + 10 AS shifted,
       ((l_quantity + 5) * 200) - 6 < l_extendedprice AS is_below
FROM lineitem
"""

NUMBER_RANGE = """
SELECT number, number + 10 AS plus_ten
FROM (SELECT row_number() OVER () - 1 AS number FROM lineitem)
"""

APPLY_UDF = f"""
SELECT * EXCLUDE (feed) REPLACE ({_apply_to_columns(_NUMERIC_COLUMNS, _REMOVE_SPACES_TEMPLATE)}) FROM shopper_rows
"""

FLAT_MAP = f"""
SELECT log_file, line_no, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word
FROM (SELECT DISTINCT log_file, line_no, {ascii_words("message")} AS words FROM log_lines)
"""

ORDERS_WITH_CUSTOMERS = """
SELECT c_custkey AS custkey, c_name, c_mktsegment, o_orderkey, o_totalprice
FROM customer JOIN orders ON c_custkey = o_custkey
"""

DISTINCT_REQUESTS = "SELECT DISTINCT * FROM search_requests"

PRODUCTS_BY_PRICE = "SELECT * FROM products ORDER BY price NULLS FIRST"

BEST_FILMS = f"{_RATED_MOVIES} ORDER BY rating DESC, doc_id LIMIT 25"

BEST_FILMS_PER_YEAR = f"""
SELECT *, row_number() OVER (
    PARTITION BY release_year ORDER BY rating DESC, doc_id
)::INTEGER AS year_rank
FROM ({_RATED_MOVIES}) QUALIFY year_rank <= 10
"""

PREVIEW_ROWS = """
SELECT side, row_number() OVER (PARTITION BY side ORDER BY row_no)::INTEGER AS preview_no,
       * EXCLUDE (side)
FROM (
    (SELECT 'head' AS side, * FROM shopper_rows ORDER BY row_no LIMIT 10)
    UNION ALL
    (SELECT 'tail', * FROM shopper_rows ORDER BY row_no DESC LIMIT 10)
)
"""

PUT_ITEMS = """
SELECT customer_id, nullif(gender, '') AS gender, nullif(age, '') AS age
FROM shopper_rows WHERE feed = 'profile' AND customer_id <> ''
QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
"""

WRITE_CSV = """
SELECT nullif(doc_id, '') AS doc_id, nullif(product_name, '') AS product_name,
       price::VARCHAR AS price, nullif(img_url, '') AS img_url, nullif(prd_no, '') AS prd_no
FROM products
"""

PUBLISH_CSV = """
SELECT nullif(prd_no, '') AS prd_no, nullif(product_name, '') AS product_name, price FROM products
"""

WRITE_PARQUET = "SELECT DISTINCT * FROM log_lines"

WRITE_FORMATTED_CSV = f"""
SELECT doc_id, coalesce(title, 'NaN') AS title,
       coalesce(release_year::VARCHAR, 'NaN') AS release_year,
       {_format_two_decimals("rating")} AS rating,
       {_format_two_decimals("running_time_secs / 3600")} AS running_hours
FROM movies
"""
