WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 11, 2)), lambda i: array_to_string(words[i:i + 12], ' ')
    )) AS phrase
    FROM worded
    WHERE doc_id IS NULL AND len(words) > 0
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
    WHERE doc_id IS NOT NULL
),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM places
),
phrases AS (
    SELECT doc_id, place, array_to_string(ahead[1:width], ' ') AS phrase
    FROM runs
    JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM phrases
    JOIN windows USING (phrase)
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
