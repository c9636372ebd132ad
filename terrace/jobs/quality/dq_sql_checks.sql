SELECT 'has_rows' AS check_name, count(*) AS observed, observed > 0 AS passed FROM target_students
UNION ALL
SELECT 'emails_filled', count(*) - count(email) AS n, n = 0 FROM target_students
UNION ALL
SELECT 'first_id', min(dim_student_id) AS n, (n IN (0, 1)) IS TRUE FROM target_students
UNION ALL
SELECT 'names_vary', count(DISTINCT last_name) AS n, n NOT IN (0, 1) FROM target_students
UNION ALL
SELECT 'null_result', max(dim_student_id) AS n, (n >= 0) IS TRUE
FROM target_students WHERE student_key IS NULL
UNION ALL
SELECT 'no_row', max(dim_student_id) AS n, (n <> 0) IS TRUE
FROM target_students WHERE student_key IS NULL
