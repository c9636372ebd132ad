WITH changes AS (
    SELECT enrollment_key, modified_at::DATE AS changed_on,
        upper(trim(enrollment_status, ' ')) AS status
    FROM source_enrollments WHERE enrollment_key IS NOT NULL
)
SELECT enrollment_key, min(changed_on) FILTER (status = 'REGISTERED') AS registered_on,
    min(changed_on) FILTER (status = 'ACTIVE') AS started_on,
    min(changed_on) FILTER (status IN ('TRANSFERRED', 'WITHDRAWN')) AS left_on,
    min(changed_on) FILTER (status = 'GRADUATED') AS graduated_on,
    if(started_on >= registered_on, started_on - registered_on, NULL)::INT AS days_to_start
FROM changes GROUP BY enrollment_key
