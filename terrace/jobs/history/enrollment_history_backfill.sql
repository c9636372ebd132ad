WITH daily AS (
    SELECT *, modified_at::DATE AS start_date,
        [enrollment_status, enrollment_date::VARCHAR] AS tracked
    FROM source_enrollments WHERE enrollment_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_key, start_date ORDER BY modified_at DESC, change_id DESC) = 1
), versions AS (
    SELECT * FROM daily QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY enrollment_key ORDER BY start_date)
)
SELECT enrollment_key, student_key, school_key, enrollment_status, enrollment_date, start_date,
    lead(start_date) OVER (PARTITION BY enrollment_key ORDER BY start_date) AS end_date,
    (end_date IS NULL)::INT AS current_flag
FROM versions
