WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text, false FROM benchmark
), worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(13, len(words)) AS n,
        unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(2, len(words) - 11))]) AS phrase
    FROM worded WHERE NOT is_document AND len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS first_word,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM worded WHERE is_document)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + n)) AS word FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE is_document
