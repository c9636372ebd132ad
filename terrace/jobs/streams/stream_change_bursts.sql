WITH changes AS (
    SELECT *, lag(modified_at) OVER (PARTITION BY enrollment_key ORDER BY modified_at, change_id)
        AS previous_at
    FROM (SELECT DISTINCT enrollment_key, change_id, modified_at FROM source_enrollments)
    WHERE enrollment_key IS NOT NULL
), numbered AS (
    SELECT *, sum(if(modified_at <= previous_at + INTERVAL 60 MINUTE, 0, 1))
        OVER (PARTITION BY enrollment_key ORDER BY modified_at, change_id) AS burst
    FROM changes
)
SELECT enrollment_key, min(modified_at) AS first_change_at, max(modified_at) AS last_change_at,
    count(*) AS changes
FROM numbered GROUP BY enrollment_key, burst HAVING count(*) >= 3
