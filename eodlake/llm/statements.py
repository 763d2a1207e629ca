"""Brute-force DuckDB SQL reference implementations of three queries, used by the tests to verify their results."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT DISTINCT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), items AS (
    SELECT row_number() OVER () AS item, words, least(len(words), 5) AS width
    FROM worded WHERE kind = 'item' AND len(words) >= 3
), item_shingles AS (
    SELECT item, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (
        SELECT item, list_distinct([
            array_to_string(words[first:first + width - 1], ' ') FOR first IN range(1, len(words) - width + 2)
        ]) AS shingles
        FROM items
    )
), document_shingles AS (
    SELECT id AS doc_id, unnest(list_distinct([
        array_to_string(words[first:first + width - 1], ' ') FOR first IN range(1, len(words) - width + 2)
    ])) AS shingle
    FROM worded, (SELECT DISTINCT width FROM items) WHERE kind = 'document'
), leaks AS (
    SELECT doc_id, item, count(*) / size AS containment
    FROM document_shingles JOIN item_shingles USING (shingle)
    GROUP BY doc_id, item, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(item) > 0 AS contaminated, count(item) AS n_items, coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

MAXIMAL_CHATS = """
WITH messages AS (
    SELECT DISTINCT conv_id, coalesce(turn, 0) AS turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), digested AS (
    SELECT *, md5(length(role) || ':' || role || text) AS digest, text || '<|im_end|>' || chr(10) AS body FROM messages
), different AS (
    SELECT digests, min(conv_id) AS conv_id, any_value(n_turns) AS n_turns, count(*) AS n_copies
    FROM (
        SELECT conv_id, count(*) AS n_turns, string_agg(digest, '' ORDER BY turn, digest) AS digests
        FROM digested GROUP BY conv_id
    )
    GROUP BY digests
), maximal AS (
    SELECT * FROM different QUALIFY NOT starts_with(lead(digests, 1, '') OVER (ORDER BY digests), digests)
)
SELECT conv_id, turn // 1024 AS part, n_turns, n_copies,
    string_agg('<|im_start|>' || role || chr(10) || body, '' ORDER BY turn, digest) AS text,
    coalesce(sum(length(body)) FILTER (role = 'assistant'), 0)::BIGINT AS trained_chars
FROM digested JOIN maximal USING (conv_id)
GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[first:first + 4])::INTEGER + 1] FOR first IN range(1, 160, 5)
    ], '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""
