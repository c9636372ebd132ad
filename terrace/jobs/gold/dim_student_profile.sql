WITH students AS (
    SELECT * FROM source_students WHERE student_usi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_usi ORDER BY modified_at DESC, change_id DESC) = 1
), latest AS (
    SELECT * FROM source_enrollments WHERE enrollment_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_key ORDER BY modified_at DESC, change_id DESC) = 1
), totals AS (
    SELECT student_key, count(*) AS n,
        list(translate(trim(enrollment_status, ' '), 'acdegirtuv', 'ACDEGIRTUV')) AS statuses
    FROM latest GROUP BY student_key
)
SELECT row_number() OVER (ORDER BY student_usi) AS dim_student_id, student_usi AS student_id,
    nullif(concat_ws(' ', nullif(trim(first_name, ' '), ''), nullif(trim(middle_name, ' '), ''),
        nullif(trim(last_surname, ' '), '')), '') AS full_name,
    code_value AS language, coalesce(n, 0) AS enrollments,
    CASE WHEN n IS NULL THEN 'never_enrolled'
        WHEN list_contains(statuses, 'ACTIVE') THEN 'active'
        WHEN list_contains(statuses, 'GRADUATED') THEN 'graduated' ELSE 'inactive' END AS status
FROM students
LEFT JOIN totals ON student_key = student_usi
LEFT JOIN code_values ON code_id = language_id
