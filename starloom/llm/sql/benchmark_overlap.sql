WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, words[first:first + 9] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS first FROM texts WHERE doc_id IS NULL)
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE doc_id IS NOT NULL)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, size, run[:size] AS phrase FROM runs, (SELECT DISTINCT len(phrase) AS size FROM windows))
    JOIN windows USING (phrase)
    WHERE len(phrase) = size
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM documents LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts JOIN totals USING (doc_id)
