WITH changes AS (
    SELECT *, if(load_date < '2025-08-31' AND modified_at < '2025-08-31', modified_at::DATE, DATE '2025-08-31') AS start_date
    FROM source_enrollments WHERE enrollment_key IS NOT NULL
), days AS (
    SELECT enrollment_key, enrollment_status, enrollment_date, start_date FROM changes
    QUALIFY row_number() OVER (PARTITION BY enrollment_key, start_date ORDER BY modified_at DESC, change_id DESC) = 1
), opened AS (
    FROM days WINDOW w AS (PARTITION BY enrollment_key ORDER BY start_date)
    QUALIFY row_number() OVER w = 1 OR enrollment_status IS DISTINCT FROM lag(enrollment_status) OVER w
        OR enrollment_date IS DISTINCT FROM lag(enrollment_date) OVER w
), versions AS (
    SELECT *, lead(start_date) OVER (PARTITION BY enrollment_key ORDER BY start_date) AS end_date FROM opened
)
SELECT 'history' AS step_name, *, (end_date IS NULL)::INTEGER AS current_flag FROM versions
UNION ALL
SELECT 'current', enrollment_key, enrollment_status, enrollment_date, NULL, NULL, NULL FROM versions WHERE end_date IS NULL
