"""Reference DuckDB SQL for the corpus queries that have exactly defined results."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (('0x' || substr(sha1(payload), 1 + digit // 4 * 5, 5))::BIGINT
                >> (15 - digit % 4 * 5)) % 32]), '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM original_id, 'response', 'revisit') AS record_type,
       nullif(original_id, page_id) AS refers_to
FROM payloads
"""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranking AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranking = 1 AS kept, text_sha256
FROM digests
WINDOW ranking AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM texts
), shingles AS MATERIALIZED (
    SELECT node, shingle, count(*) OVER (PARTITION BY node) AS size
    FROM (
        SELECT DISTINCT node, concat_ws(' ', word, next_word) AS shingle
        FROM placed WHERE next_word IS NOT NULL OR n_words = 1
    )
), links AS MATERIALIZED (
    SELECT one.node, other.node AS neighbour
    FROM shingles one JOIN shingles other USING (shingle)
    WHERE 100 * least(one.size, other.size) >= 80 * greatest(one.size, other.size)
    GROUP BY one.node, other.node, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT node, doc_id FROM texts
    UNION
    SELECT neighbour, doc_id FROM reached JOIN links USING (node)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE node = texts.node) AS n_shingles,
       component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN (SELECT node, min(doc_id) AS component_id FROM reached GROUP BY node) USING (node)
"""
