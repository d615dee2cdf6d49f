"""DuckDB SQL reference implementations of two queries, comparing every window by brute force."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), words AS (
    SELECT kind, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), ahead AS (
    SELECT kind, id, place, list(word) OVER (
        PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM words
), windows AS (
    SELECT id AS item_id, words FROM ahead WHERE kind = 'item' AND (len(words) = 13 OR place = 0)
), candidates AS (
    SELECT id, place, words, unnest((SELECT list(DISTINCT len(words)) FROM windows)) AS length
    FROM ahead WHERE kind = 'document'
), hits AS (
    SELECT id, item_id, unnest(range(place, place + len(windows.words))) AS place
    FROM candidates JOIN windows ON candidates.words[1:length] = windows.words
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE kind = 'document'
"""

DEDUPLICATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM words
), judged AS (
    SELECT *, place + 13 <= size AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
