WITH docs AS (
    SELECT row_number() OVER () AS doc, *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, text, source, count(*) AS repeats FROM documents GROUP BY ALL)
), lines AS (
    SELECT doc, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
        regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'), '\pN+', '0', 'g') AS form
    FROM (SELECT doc, source, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE n_words > 0
), judged AS (
    SELECT *, count(DISTINCT doc) OVER (PARTITION BY form, source) > 6
        OR count(DISTINCT doc) OVER (PARTITION BY form) > 100 AS frequent
    FROM lines
), by_line AS (
    SELECT doc, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (frequent) AS lines_removed,
        sum(n_words) FILTER (frequent) AS words_removed
    FROM judged GROUP BY doc
), runs AS (
    SELECT doc, position, list(word) OVER (PARTITION BY doc ORDER BY position ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs)
), by_run AS (
    SELECT doc, count(DISTINCT position + step) AS repeated
    FROM (FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc, run) > 1), range(8) AS steps(step)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(words_removed, 0) >= greatest(10, 0.3 * n_words) AS kept,
    coalesce(lines_removed, 0) AS n_lines_removed, coalesce(words_removed, 0)::BIGINT AS n_words_removed
FROM docs LEFT JOIN by_line USING (doc) LEFT JOIN by_run USING (doc), range(repeats)
