WITH changes AS (
    SELECT enrollment_key, student_key, school_key, enrollment_status, enrollment_date, load_date, modified_at, change_id, 1 AS turn
    FROM source_enrollments WHERE enrollment_key IS NOT NULL
    UNION ALL BY NAME SELECT * EXCLUDE (last_updated), 0 AS turn FROM target_enrollments
), states AS (
    SELECT enrollment_key, afterwards,
        first(student_key ORDER BY turn, load_date, modified_at, change_id) AS student_key,
        first(school_key ORDER BY turn, load_date, modified_at, change_id) AS school_key,
        last(enrollment_status ORDER BY turn, load_date, modified_at, change_id) AS enrollment_status,
        last(enrollment_date ORDER BY turn, load_date, modified_at, change_id) AS enrollment_date
    FROM changes, (VALUES (false), (true)) AS moments(afterwards)
    WHERE NOT afterwards OR turn = 0 OR load_date NOT BETWEEN '2025-08-18' AND '2025-08-20'
    GROUP BY ALL
)
SELECT a.enrollment_key,
    CASE WHEN b.enrollment_key IS NULL THEN 'removed'
        WHEN (a.student_key, a.school_key, a.enrollment_status, a.enrollment_date)
            IS DISTINCT FROM (b.student_key, b.school_key, b.enrollment_status, b.enrollment_date) THEN 'restored'
        ELSE 'kept' END AS action,
    b.student_key, b.school_key, b.enrollment_status, b.enrollment_date
FROM states a LEFT JOIN states b ON b.enrollment_key = a.enrollment_key AND b.afterwards
WHERE NOT a.afterwards
