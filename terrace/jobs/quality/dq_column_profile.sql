WITH counts AS (
    SELECT column_name, cell, count(*) AS n
    FROM source_students UNPIVOT INCLUDE NULLS (cell FOR column_name
        IN (student_unique_id, first_name, middle_name, last_surname, birth_date, email))
    GROUP BY ALL
    UNION ALL
    SELECT unnest(
        ['student_unique_id', 'first_name', 'middle_name', 'last_surname', 'birth_date', 'email']),
        NULL, 0
)
SELECT column_name, sum(if(cell IS NULL, n, 0))::BIGINT AS null_rows,
    sum(if(trim(cell, ' ') = '', n, 0))::BIGINT AS blank_rows,
    count(cell) AS distinct_values, max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    max(if(cell IS NULL, 0, n)) AS top_rows
FROM counts GROUP BY column_name
