"""DuckDB reference queries for cross-checking the text queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, row_number() OVER () AS row_id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, 0, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT kind, id, row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), spans AS (
    SELECT DISTINCT least(len(words), 13) AS span FROM worded WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, row_id, span, unnest(range(1, len(words) - span + 2)) AS place,
        unnest([array_to_string(words[p:p + span - 1], ' ')
                FOR p IN range(1, len(words) - span + 2)]) AS passage
    FROM worded JOIN spans ON kind = 'document' OR span = least(len(words), 13)
), hits AS (
    SELECT d.row_id, i.id AS item_id, unnest(range(d.place, d.place + d.span)) AS place
    FROM windows d JOIN windows i USING (passage)
    WHERE d.kind = 'document' AND i.kind = 'item'
), found AS (
    SELECT row_id, count(DISTINCT place) AS hit_words, count(DISTINCT item_id) AS items,
        array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS listed
    FROM hits GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN found USING (row_id)
WHERE kind = 'document'
"""
