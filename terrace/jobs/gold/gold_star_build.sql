WITH latest AS (
    SELECT * FROM source_enrollments WHERE enrollment_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_key ORDER BY modified_at DESC, change_id DESC) = 1
), students AS (
    SELECT student_usi, row_number() OVER (ORDER BY student_usi) AS dim_student_id
    FROM source_students WHERE student_usi IS NOT NULL GROUP BY student_usi
), schools AS (
    SELECT school_id, row_number() OVER (ORDER BY school_id) AS dim_school_id
    FROM source_schools WHERE school_id IS NOT NULL GROUP BY school_id
)
SELECT enrollment_key, dim_student_id, dim_school_id,
    enrollment_status, enrollment_date, graduation_date
FROM latest
LEFT JOIN students ON student_usi = student_key
LEFT JOIN schools ON school_id = school_key
WHERE (enrollment_date > graduation_date) IS NOT TRUE
