WITH lines AS (
    SELECT line_id, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM csv_lines WHERE entity = 'student' AND line_no > 1 AND trim(line_text, ' ') <> ''
), judged AS (
    SELECT *, if(regexp_full_match(f[5], '\d{4}-\d\d-\d\d') AND f[5] >= '0001',
        try_cast(f[5] AS DATE), NULL) AS born,
        CASE WHEN len(f) <> 6 THEN 'field_count'
            WHEN f[1] IS NULL THEN 'missing_key'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_key'
            WHEN f[5] IS NOT NULL AND born IS NULL THEN 'bad_date' END AS reject_reason
    FROM lines
)
SELECT line_id, reject_reason, f[1]::BIGINT AS student_usi, f[2] AS student_unique_id,
    f[3] AS first_name, f[4] AS last_surname, born AS birth_date, f[6] AS email
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
