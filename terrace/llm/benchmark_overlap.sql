WITH texts AS (
    SELECT row_number() OVER () AS text_no, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents UNION ALL SELECT item_id, text, true FROM benchmark)
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT text_no, id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
), windows AS (
    SELECT id::VARCHAR AS item, run, len(run) AS width FROM runs WHERE is_item AND (len(run) = 10 OR position = 1)
), hits AS (
    SELECT text_no, count(DISTINCT position + step) AS hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT text_no, position, run[:width] AS run FROM runs, (SELECT DISTINCT width FROM windows) WHERE NOT is_item)
        JOIN windows USING (run), range(width) AS steps(step)
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE NOT is_item
