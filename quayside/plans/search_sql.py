"""DuckDB SQL equivalents of the search queries."""

from quayside.plans.shared_sql import bulk_accounts, json_text

_ACTIVE_RULE_KINDS = "('synonym')"
_RULE_KINDS_WITH_DRAFTS = "('synonym', 'draft')"
_PRODUCT_NAMES = "(SELECT doc_id AS id, product_name AS content FROM products)"


def _request_texts(kind: str, content_expr: str, condition: str = "true") -> str:
    return (
        f"(SELECT DISTINCT request_id AS id, {content_expr} AS content FROM search_requests "
        f"WHERE request_kind = '{kind}' AND {condition})"
    )


def _dictionary_tokens(source_sql: str) -> str:
    """Build a subquery that tokenizes ``id, content`` rows into ``id, tokens``.

    User dictionary words are isolated first, then the text is split on script boundaries.
    """
    return rf"""(
        SELECT id, regexp_extract_all(
            regexp_replace(coalesce(content, ''), pattern, ' \0 ', 'g'), '[가-힣]+|[A-Za-z]+|[0-9]+'
        ) AS tokens
        FROM (
            SELECT *, (
                SELECT coalesce(string_agg(rule_text, '|' ORDER BY length(rule_text) DESC), ' ')
                FROM analyzer_rules
                WHERE rule_kind = 'word' AND regexp_full_match(rule_text, '[가-힣]+')
            ) AS pattern
            FROM {source_sql}
        )
    )"""


def _replace_synonyms(source_sql: str, rule_kinds: str = _ACTIVE_RULE_KINDS) -> str:
    """Build an ``id, tokens`` subquery that applies one-way synonym rules left to right."""
    return f"""(
        WITH RECURSIVE rewrites AS (
            SELECT trim(source, ' ') AS source, arg_min(trim(target, ' '), rule_no) AS target
            FROM (
                SELECT rule_no, unnest(string_split(split_part(rule_text, '=>', 1), ',')) AS source,
                       split_part(rule_text, '=>', 2) AS target
                FROM analyzer_rules WHERE rule_kind IN {rule_kinds} AND contains(rule_text, '=>')
            ) GROUP BY 1
        ), walk AS (
            SELECT id, []::VARCHAR[] AS done, tokens AS rest FROM {_dictionary_tokens(source_sql)}
            UNION ALL
            SELECT id, list_append(done, coalesce(two.target, one.target, rest[1])),
                   rest[if(two.target IS NULL, 2, 3):]
            FROM walk
            LEFT JOIN rewrites two ON two.source = rest[1] || ' ' || rest[2]
            LEFT JOIN rewrites one ON one.source = rest[1]
            WHERE len(rest) > 0
        )
        SELECT id, done AS tokens FROM walk WHERE len(rest) = 0
    )"""


def _product_postings(rule_kinds: str = _ACTIVE_RULE_KINDS) -> str:
    return f"""(
        WITH listed AS (
            SELECT rule_no, trim(unnest(string_split(rule_text, ',')), ' ') AS term
            FROM analyzer_rules WHERE rule_kind IN {rule_kinds} AND NOT contains(rule_text, '=>')
        ), equivalents AS (
            SELECT DISTINCT a.term AS token, b.term FROM listed a JOIN listed b USING (rule_no)
        )
        SELECT 'product_name' AS field_name, coalesce(term, token) AS term, id AS doc_id,
               count(*)::INTEGER AS term_count, doc_length
        FROM (
            SELECT id, len(tokens)::INTEGER AS doc_length, unnest(tokens) AS token
            FROM {_replace_synonyms(_PRODUCT_NAMES, rule_kinds)}
        ) LEFT JOIN equivalents USING (token)
        GROUP BY ALL
    )"""


def _standard_tokens(expr: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({expr}, '')), '[\p{{L}}\p{{Nd}}]+')"


def _top_hits(queries: str, postings: str, k: int) -> str:
    """Build a subquery that scores all matches with BM25 and keeps the top ``k`` per query.

    Columns: ``request_id, hit_rank, doc_id, score``.
    """
    return f"""(
        WITH postings AS MATERIALIZED (
            SELECT *, count(*) OVER (PARTITION BY field_name, term) AS df FROM {postings}
        ), sizes AS (
            SELECT field_name, count(*) AS n, avg(doc_length) AS mean_length
            FROM (SELECT DISTINCT field_name, doc_id, doc_length FROM postings) GROUP BY field_name
        ), field_scores AS (
            SELECT id, doc_id, sum(
                ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5)) * term_count * 2.2
                / (term_count + 1.2 * (0.25 + 0.75 * doc_length / mean_length))
            ) AS score
            FROM (SELECT id, unnest(tokens) AS term FROM {queries})
            JOIN postings USING (term) JOIN sizes USING (field_name)
            GROUP BY id, doc_id, field_name
        )
        SELECT id AS request_id,
               row_number() OVER (
                   PARTITION BY id ORDER BY round(max(score), 6) DESC, doc_id
               )::INTEGER AS hit_rank,
               doc_id, max(score) AS score
        FROM field_scores GROUP BY id, doc_id QUALIFY hit_rank <= {k}
    )"""


def _top_products(entries: str, group_by: str) -> str:
    return f"""
    SELECT {group_by},
           row_number() OVER (
               PARTITION BY {group_by} ORDER BY count(*) DESC, product_name
           )::INTEGER AS trend_rank,
           product_name, count(*) AS search_count
    FROM {entries} GROUP BY {group_by}, product_name QUALIFY trend_rank <= 10
    """


_SEARCHES = _request_texts("search", "split_part(q, '/', 1)", "q IS NOT NULL")
_VALID_ENTRY_FILTER = """
    starts_with(index_name, 'rank_list-') AND user_name IS NOT NULL AND product_name IS NOT NULL
"""
_RECENT_FILTER = """
    logged_at >= TIMESTAMP '2024-01-10 13:00:00' AND logged_at < TIMESTAMP '2024-01-10 16:00:00'
"""

ANALYZE_DICTIONARY = (
    f"SELECT id AS doc_id, tokens FROM {_dictionary_tokens(_PRODUCT_NAMES)}"
)

REPLACE_SYNONYMS = (
    f"SELECT id AS doc_id, tokens FROM {_replace_synonyms(_PRODUCT_NAMES)}"
)

EXPAND_SYNONYMS = f"""
SELECT doc_id, coalesce(list_sort(list(term) FILTER (term IS NOT NULL)), []) AS terms
FROM products LEFT JOIN {_product_postings()} USING (doc_id) GROUP BY doc_id
"""

ANALYZE_STANDARD = f"""
SELECT doc_id, {_standard_tokens("title")} AS title, {_standard_tokens("plot")} AS plot,
       {_standard_tokens("array_to_string(actors, ' ')")} AS actors,
       {_standard_tokens("array_to_string(directors, ' ')")} AS directors
FROM movies
"""

_MOVIE_POSTINGS = f"""(
    SELECT field_name, term, doc_id, count(*) AS term_count, doc_length
    FROM (
        SELECT field_name, doc_id, len(tokens) AS doc_length, unnest(tokens) AS term
        FROM ({ANALYZE_STANDARD})
        UNPIVOT (tokens FOR field_name IN (title, plot, actors, directors))
    ) GROUP BY ALL
)"""

DOCUMENT_FREQUENCY = f"""
SELECT field_name, term, count(*) AS doc_count, sum(term_count)::BIGINT AS occurrence_count
FROM {_MOVIE_POSTINGS} GROUP BY ALL
"""

BUILD_POSTINGS = f"""
SELECT term, doc_id, term_count, doc_length, count(*) OVER (PARTITION BY term) AS doc_frequency
FROM {_product_postings()}
"""

REINDEX_SYNONYMS = f"""
SELECT term, doc_id, coalesce(a.term_count, 0) AS old_count, coalesce(b.term_count, 0) AS new_count
FROM {_product_postings()} a FULL JOIN {_product_postings(_RULE_KINDS_WITH_DRAFTS)} b USING (term, doc_id)
WHERE a.term_count IS DISTINCT FROM b.term_count
"""

PRODUCT_SEARCH = f"""
SELECT request_id, hit_rank, doc_id, score, product_name, price
FROM {_top_hits(_replace_synonyms(_SEARCHES), _product_postings(), 25)} JOIN products USING (doc_id)
"""

SUGGEST_PRODUCTS = f"""
SELECT request_id, hit_rank AS suggestion_rank, product_name
FROM {_top_hits(_replace_synonyms(_request_texts("auto-complete", "q", "length(q) > 2")), _product_postings(), 10)}
JOIN products USING (doc_id)
"""

_MOVIE_QUERIES = f"""(
    SELECT id, {_standard_tokens("content")} AS tokens FROM {_request_texts("movie", "q", "length(q) > 2")}
)"""

MOVIE_SEARCH = f"""
SELECT request_id, hit_rank, doc_id, score, title
FROM {_top_hits(_MOVIE_QUERIES, _MOVIE_POSTINGS, 25)} JOIN movies USING (doc_id)
"""


def _searches_with_hits(rule_kinds: str) -> str:
    return f"""(
        SELECT id FROM (SELECT id, unnest(tokens) AS term FROM {_replace_synonyms(_SEARCHES, rule_kinds)})
        WHERE term IN (SELECT term FROM {_product_postings(rule_kinds)})
    )"""


ZERO_HIT_QUERIES = f"""
SELECT split_part(q, '/', 1) AS search_word, count(DISTINCT request_id) AS request_count,
       max(requested_at) AS last_requested_at,
       bool_or(request_id IN {_searches_with_hits(_RULE_KINDS_WITH_DRAFTS)}) AS is_fixed_by_drafts
FROM search_requests
WHERE request_kind = 'search' AND q IS NOT NULL AND request_id NOT IN {_searches_with_hits(_ACTIVE_RULE_KINDS)}
GROUP BY 1
"""

ACCOUNT_LOOKUP = f"""
SELECT id AS request_id, doc_id IS NOT NULL AS is_found, account_name,
       {json_text("document", "$.Email")} AS email
FROM {_request_texts("login", "q")} LEFT JOIN {bulk_accounts("live/bulk/accounts/")} ON content = doc_id
"""

SPLIT_REQUEST = """
SELECT DISTINCT request_id, string_split(q, '/')[1] AS search_word,
       string_split(q, '/')[2] AS user_name
FROM search_requests WHERE request_kind = 'search'
"""

LOG_SEARCHES = f"""
SELECT DISTINCT request_id, 'rank_list-' || strftime(requested_at, '%Y-%m-%d') AS index_name,
       split_part(q, '/', 2) AS user_name, split_part(q, '/', 1) AS search_word,
       product_name, prd_no, date_trunc('second', requested_at) AS logged_at
FROM {_top_hits(_replace_synonyms(_SEARCHES), _product_postings(), 1)}
JOIN products USING (doc_id) JOIN search_requests USING (request_id)
WHERE contains(q, '/')
"""

SEARCH_TO_TRENDING = f"""
WITH added AS MATERIALIZED ({LOG_SEARCHES}), merged AS (
    SELECT * FROM added
    UNION ALL BY NAME
    SELECT * FROM search_log ANTI JOIN added USING (request_id)
)
{_top_products(f"merged WHERE {_VALID_ENTRY_FILTER} AND {_RECENT_FILTER}", "user_name")}
"""

TRENDING_PRODUCTS = _top_products(
    f"search_log WHERE {_VALID_ENTRY_FILTER} AND {_RECENT_FILTER}", "user_name"
)

ANSWER_RANK_REQUESTS = _top_products(
    f"""(
        SELECT asked.request_id, product_name
        FROM (SELECT DISTINCT * FROM search_requests WHERE request_kind = 'rank-list') asked
        JOIN search_log ON user_name = q
        WHERE {_VALID_ENTRY_FILTER}
          AND logged_at >= requested_at - INTERVAL 3 HOUR AND logged_at < requested_at
    )""",
    "request_id",
)

TRENDING_STREAM = f"""
WITH counted AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, max(logged_at) OVER ()) + INTERVAL 10 SECOND AS as_of
    FROM search_log WHERE {_VALID_ENTRY_FILTER}
)
SELECT user_name, trend_rank, product_name, search_count, as_of
FROM ({_top_products("counted WHERE logged_at >= as_of - INTERVAL 3 HOUR", "user_name, as_of")})
"""

TOP_TERMS = """
WITH ranked AS (
    SELECT field_name, term, count(*) AS doc_count,
           row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, term) AS term_rank
    FROM search_log UNPIVOT (term FOR field_name IN (user_name, product_name, prd_no))
    GROUP BY field_name, term
)
SELECT field_name, term_rank::INTEGER AS term_rank, term, doc_count,
       sum(if(term_rank > 10, doc_count, 0)) OVER (PARTITION BY field_name)::BIGINT AS other_count
FROM ranked QUALIFY term_rank <= 10
"""

GUEST_SEARCHES = "SELECT * FROM search_log WHERE user_name = 'guest'"

RECENT_SEARCHES = f"SELECT * FROM search_log WHERE {_RECENT_FILTER}"

TIME_LABELS = """
SELECT DISTINCT request_id, strftime(requested_at, '%Y-%m-%d %H:%M:%S') AS log_stamp,
       strftime(requested_at, 'rank_list-%Y-%m-%d') AS index_name,
       strftime(requested_at + INTERVAL 2 DAY, '%Y-%m-%d') AS expiry_date,
       strftime(requested_at, '%Y-%m-%dT%H-%M-%S') AS file_stamp
FROM search_requests
"""

RESULT_LABELS = """
SELECT 'master_product' AS index_name, doc_id,
       'https://shop.example/product?prdNo=' || prd_no AS link, price || '원' AS caption,
       left(upper(product_name), 1) AS initial_letter
FROM products
UNION ALL
SELECT 'movies', doc_id, 'https://films.example/title/' || doc_id, release_year || ' — ' || plot,
       left(upper(title), 1)
FROM movies
"""

DAILY_ALIAS_ROLLOVER = """
WITH runs AS (SELECT DISTINCT logged_at::DATE AS run_day FROM search_log)
SELECT runs.run_day, 'rank_list-' || members.run_day AS index_name, count(request_id) AS doc_count
FROM runs JOIN runs members ON members.run_day <= runs.run_day
LEFT JOIN search_log
    ON search_log.index_name = 'rank_list-' || members.run_day AND logged_at::DATE <= runs.run_day
GROUP BY runs.run_day, members.run_day
"""
