WITH latest AS (
    SELECT * FROM source_enrollments WHERE enrollment_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_key ORDER BY modified_at DESC, change_id DESC) = 1
), schools AS (
    SELECT * FROM source_schools WHERE school_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY school_id ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT school_id, nullif(upper(trim(enrollment_status, ' ')), '') AS enrollment_status, school_name,
    count(*) AS enrollments, count(DISTINCT student_key) AS students
FROM latest JOIN schools ON school_id = school_key
WHERE (enrollment_date > graduation_date) IS NOT TRUE
    AND student_key IN (SELECT student_usi FROM source_students)
GROUP BY 1, 2, 3
