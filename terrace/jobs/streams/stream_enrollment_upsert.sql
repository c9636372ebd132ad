WITH latest AS (
    SELECT * FROM source_enrollments WHERE enrollment_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_key ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT enrollment_key, change_id, student_key, school_key, enrollment_status, enrollment_date,
    modified_at
FROM latest
