WITH cells AS (
    SELECT 'birth_date' AS column_name, trim(birth_date, ' ') AS cell,
        if(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001',
        try_cast(cell AS DATE), NULL) IS NOT NULL AS fits
    FROM source_students
    UNION ALL
    SELECT 'student_unique_id', trim(student_unique_id, ' ') AS cell,
        regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
    FROM source_students
    UNION ALL
    SELECT 'capacity', trim(capacity, ' ') AS cell,
        regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL
    FROM source_schools
    UNION ALL
    SELECT unnest(['birth_date', 'student_unique_id', 'capacity']), NULL, NULL
)
SELECT column_name, count(cell) AS checked, count(cell) FILTER (NOT fits) AS invalid,
    invalid = 0 AS passed
FROM cells GROUP BY column_name
