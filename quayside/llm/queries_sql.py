"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT_SQL = "coalesce(text, '')"
_STRIPPED_LINE_SQL = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

LINE_DEDUP = f"""
WITH split AS (SELECT doc_id, string_split({_TEXT_SQL}, chr(10)) AS parts FROM documents),
numbered AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (SELECT *, {_LOWER_SQL.format(_STRIPPED_LINE_SQL)} AS line_key FROM numbered),
repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS goes
    FROM keyed LEFT JOIN repeated USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format(_TEXT_SQL)} AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS wording, count(*) OVER ahead AS width FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
repeats AS (
    SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY wording) < doc_id AS is_repeat
    FROM windows),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BACKOFF_SCORES = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format(_TEXT_SQL))} AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
ngrams AS (
    SELECT *, lag(word) OVER reading AS one_back, lag(word, 2) OVER reading AS two_back FROM words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
others AS (
    SELECT doc_id, place, count(*) OVER () - 1 AS total,
        count(*) OVER (PARTITION BY word) - 1 AS unigrams,
        count(one_back) OVER (PARTITION BY one_back, word) - 1 AS bigrams,
        count(two_back) OVER (PARTITION BY two_back, one_back, word) - 1 AS trigrams
    FROM ngrams),
scored AS (
    SELECT doc_id, least(place - 1, 2) - (trigrams > 0)::INT - (bigrams > 0)::INT AS backoffs,
        backoffs * log10(0.4) + log10(CASE
            WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER reading
            WHEN bigrams > 0 THEN bigrams / lag(unigrams) OVER reading
            ELSE greatest(unigrams, 1) / greatest(total, 1) END) AS score
    FROM others WINDOW reading AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(score), 0) AS log10_score, avg(score) AS mean_log10_score
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
