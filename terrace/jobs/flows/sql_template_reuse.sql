WITH feeds AS (
    SELECT 'source_students' AS table_name, batch_id, load_date, student_usi::VARCHAR AS id
    FROM source_students
    UNION ALL
    SELECT 'source_schools', batch_id, load_date, school_id::VARCHAR FROM source_schools
    UNION ALL
    SELECT 'source_enrollments', batch_id, load_date, enrollment_key FROM source_enrollments
)
SELECT table_name, batch_id, count(*) AS row_count, count(DISTINCT id) AS distinct_keys,
    'it''s; --daily' AS label
FROM feeds WHERE load_date >= DATE '2025-06-01' GROUP BY table_name, batch_id
