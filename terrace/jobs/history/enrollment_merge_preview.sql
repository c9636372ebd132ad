WITH latest AS (
    SELECT * FROM source_enrollments WHERE enrollment_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_key ORDER BY modified_at DESC, change_id DESC) = 1
), matched AS (
    SELECT enrollment_key,
        s.enrollment_status IS DISTINCT FROM t.enrollment_status AS status_differs,
        s.enrollment_date IS DISTINCT FROM t.enrollment_date AS date_differs,
        s.student_key IS DISTINCT FROM t.student_key
            OR s.school_key IS DISTINCT FROM t.school_key AS owner_differs
    FROM latest s JOIN target_enrollments t USING (enrollment_key)
)
SELECT enrollment_key, if(status_differs OR date_differs, 'changed', 'unchanged') AS action,
    status_differs, date_differs, owner_differs
FROM matched
UNION ALL
SELECT enrollment_key, 'new', NULL, NULL, NULL
FROM latest ANTI JOIN target_enrollments USING (enrollment_key)
UNION ALL
SELECT enrollment_key, 'target_only', NULL, NULL, NULL
FROM target_enrollments ANTI JOIN latest USING (enrollment_key)
