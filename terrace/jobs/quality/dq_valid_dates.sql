WITH latest AS (
    SELECT * FROM source_enrollments WHERE enrollment_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_key ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT school_key, count(*) AS enrollments, count(enrollment_date > graduation_date) AS compared,
    count(*) FILTER (enrollment_date > graduation_date) AS start_after_end,
    count(*) FILTER (enrollment_date = graduation_date) AS same_day,
    start_after_end = 0 AS passed, passed AND same_day = 0 AS passed_strict
FROM latest GROUP BY school_key
