WITH changes AS (
    SELECT DISTINCT enrollment_key, modified_at, change_id,
        upper(trim(enrollment_status, ' ')) AS status
    FROM source_enrollments WHERE enrollment_key IS NOT NULL AND trim(enrollment_status, ' ') <> ''
), spells AS (
    SELECT * FROM changes QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY enrollment_key ORDER BY modified_at, change_id)
), steps AS (
    SELECT enrollment_key, status AS from_status, lead(status) OVER in_order AS to_status,
        (epoch_us(lead(modified_at) OVER in_order) - epoch_us(modified_at)) / 3.6e9 AS waited
    FROM spells WINDOW in_order AS (PARTITION BY enrollment_key ORDER BY modified_at, change_id)
)
SELECT from_status, to_status, count(*) AS transitions,
    count(DISTINCT enrollment_key) AS enrollments, avg(waited) AS mean_hours
FROM steps WHERE to_status IS NOT NULL GROUP BY ALL
