"""Unoptimized DuckDB SQL reference implementations of the corpus queries."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS earliest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND earliest < page_id, 'revisit', 'response') AS record_type,
    if(payload_bytes >= 100 AND earliest < page_id, earliest, NULL) AS refers_to
FROM payloads
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(w) - 1, 2)), lambda i: array_to_string(w[i:i + 2], ' '))) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BACKOFF_SCORES = f"""
WITH words AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents),
tokens AS (SELECT doc_id, unnest(w) AS c, generate_subscripts(w, 1) AS i FROM words),
trigrams AS (
    SELECT *, lag(c, 2) OVER in_text AS a, lag(c) OVER in_text AS b
    FROM tokens WINDOW in_text AS (PARTITION BY doc_id ORDER BY i)
),
elsewhere AS (
    SELECT doc_id, i,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS c1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS c2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS c3
    FROM trigrams
),
scored AS (
    SELECT doc_id, i, sign(c1) + sign(c2) + sign(c3) AS matched,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
             WHEN c2 > 0 THEN c2 / lag(c1) OVER in_text
             ELSE greatest(c1, 1) / greatest(c0, 1) END AS share
    FROM elsewhere WINDOW in_text AS (PARTITION BY doc_id ORDER BY i)
)
SELECT doc_id, count(i) AS n_words,
    coalesce(sum(log10(share * pow(0.4, least(i, 3) - matched))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity,
    count(*) FILTER (matched = 0) AS n_unknown, count(*) FILTER (matched = 1) AS n_unigram,
    count(*) FILTER (matched = 2) AS n_bigram, count(*) FILTER (matched = 3) AS n_trigram
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH words AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents),
tokens AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i,
        unnest(list_transform(range(1, len(w) - 48), lambda i: array_to_string(w[i:i + 49], ' '))) AS passage
    FROM words
),
repeats AS (SELECT *, passage NOTNULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM tokens),
covered AS (SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS goes FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
