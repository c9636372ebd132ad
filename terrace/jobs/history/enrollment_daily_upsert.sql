WITH changes AS (
    SELECT enrollment_key, enrollment_status, enrollment_date, load_date,
        first_value(student_key) OVER loads AS student_key,
        first_value(school_key) OVER loads AS school_key
    FROM source_enrollments WHERE enrollment_key IS NOT NULL
    WINDOW loads AS (PARTITION BY enrollment_key ORDER BY load_date, modified_at, change_id)
    QUALIFY lead(change_id) OVER loads IS NULL
)
SELECT * FROM target_enrollments ANTI JOIN changes USING (enrollment_key)
UNION ALL
SELECT s.enrollment_key,
    if(t.enrollment_key IS NULL, s.student_key, t.student_key),
    if(t.enrollment_key IS NULL, s.school_key, t.school_key),
    s.enrollment_status, s.enrollment_date, s.load_date::TIMESTAMP
FROM changes s LEFT JOIN target_enrollments t ON s.enrollment_key = t.enrollment_key
