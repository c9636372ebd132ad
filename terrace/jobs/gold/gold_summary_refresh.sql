WITH latest AS (
    SELECT * FROM source_enrollments WHERE enrollment_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_key ORDER BY modified_at DESC, change_id DESC) = 1
), earlier AS (
    SELECT enrollment_key, school_key, enrollment_status FROM target_enrollments
), merged AS (
    SELECT enrollment_key, if(t.enrollment_key IS NULL, s.school_key, t.school_key) AS school_key,
        if(s.enrollment_key IS NULL, t.enrollment_status, s.enrollment_status) AS enrollment_status
    FROM earlier t FULL JOIN latest s USING (enrollment_key)
), memberships AS (
    SELECT school_key, enrollment_status, bool_or(is_old) AS was_in, bool_or(NOT is_old) AS is_in
    FROM (SELECT *, true AS is_old FROM earlier UNION ALL SELECT *, false FROM merged)
    GROUP BY enrollment_key, school_key, enrollment_status
)
SELECT school_key, enrollment_status, count(*) FILTER (was_in) AS count_before,
    count(*) FILTER (NOT was_in) AS moved_in, count(*) FILTER (NOT is_in) AS moved_out,
    count(*) FILTER (is_in) AS count_after
FROM memberships GROUP BY ALL
