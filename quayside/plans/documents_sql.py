"""Expected results of the document queries, in DuckDB SQL."""

from quayside.plans.shared_sql import bulk_accounts, bulk_pairs, json_text

_PRODUCT_PAIRS = bulk_pairs("live/bulk/products/")
_LIVE_ACCOUNTS = bulk_accounts("live/bulk/accounts/")

APPLY_MAPPING = f"""
SELECT file_path, pair_no, doc_id, {json_text("document", "$.Name")} AS product_name, price,
       {json_text("document", "$.Img_url")} AS img_url,
       {json_text("document", "$.PrdNo")} AS prd_no,
       CASE
           WHEN index_name IS DISTINCT FROM 'master_product' THEN 'action names another collection'
           WHEN doc_id IS NULL THEN 'action has no text id'
           WHEN document IS NULL THEN 'document is not a JSON object'
           WHEN price IS NULL AND json_type(document, '$.Price') <> 'NULL'
               THEN 'Price is not a valid integer'
       END AS problem
FROM (
    SELECT *, CASE
        WHEN json_type(document, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          OR regexp_full_match(document ->> '$.Price', '[0-9]+')
        THEN try_cast(trunc(try_cast(document ->> '$.Price' AS DOUBLE)) AS INTEGER)
    END AS price
    FROM {_PRODUCT_PAIRS}
)
"""

BULK_LOAD_PRODUCTS = f"""
WITH loaded AS (
    SELECT doc_id, product_name, price, img_url, prd_no FROM ({APPLY_MAPPING}) WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY file_path DESC, pair_no DESC) = 1
)
SELECT *, true AS is_loaded FROM loaded
UNION ALL
SELECT *, false FROM products ANTI JOIN loaded USING (doc_id)
"""

BULK_LOAD_ACCOUNTS = f"""
SELECT doc_id, account_name, list_sort([
    key || '=' || (document ->> key) FOR key IN json_keys(document)
    IF key NOT IN ('Name', 'Password') AND (document ->> key) IS NOT NULL
]) AS extra_fields
FROM {_LIVE_ACCOUNTS}
"""

PRODUCTS_NAMED_IN_BULK = (
    f"SELECT * FROM products SEMI JOIN {_PRODUCT_PAIRS} USING (doc_id)"
)

UPSERT_BACKUP_ACCOUNTS = f"""
SELECT doc_id, account_name, file_path AS source_file
FROM (FROM {bulk_accounts("backup/bulk/accounts/")} UNION ALL FROM {_LIVE_ACCOUNTS})
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY starts_with(file_path, 'live/') DESC) = 1
"""

EXPORT_COLLECTION = """
SELECT * REPLACE (
    nullif(title, '') AS title, nullif(plot, '') AS plot, nullif(image_url, '') AS image_url
) FROM movies
"""

DUMP_JSON = "SELECT * FROM search_log"

SNAPSHOT_DUE = """
WITH due AS (
    SELECT index_name, min(logged_at) AS created_at, CASE
        WHEN min(logged_at) <= TIMESTAMP '2024-01-07 00:00:00' THEN TIMESTAMP '2024-01-08 00:00:00'
        WHEN min(logged_at) <= TIMESTAMP '2024-01-09 16:00:00' THEN TIMESTAMP '2024-01-10 16:00:00'
    END AS snapshot_at
    FROM search_log WHERE starts_with(index_name, 'rank_list-') GROUP BY index_name
)
SELECT index_name, created_at, snapshot_at, count(*) AS doc_count
FROM due JOIN search_log USING (index_name) WHERE logged_at < snapshot_at GROUP BY ALL
"""

COUNT_DOCUMENTS = """
SELECT index_name, sum(size)::BIGINT AS doc_count
FROM (
    SELECT index_name, count(*) AS size FROM search_log GROUP BY index_name
    UNION ALL SELECT 'master_product', count(*) FROM products
    UNION ALL SELECT 'movies', count(*) FROM movies
) GROUP BY index_name
"""

ROLE_VIEW = """
SELECT doc_id, title, rating, release_year FROM movies
WHERE rating >= 7 AND NOT isnan(rating) OR list_contains(genres, 'Drama')
"""
