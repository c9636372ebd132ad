WITH keys AS (
    SELECT student_key AS student_id, load_date, 'target_students' AS record_source
    FROM target_students
    UNION ALL
    SELECT student_usi, min(load_date), 'source_students'
    FROM source_students ANTI JOIN target_students ON student_usi = student_key
    WHERE student_usi IS NOT NULL GROUP BY student_usi
)
SELECT student_id, sha256(length(student_id::VARCHAR) || ':' || student_id) AS hub_key,
    load_date, record_source
FROM keys
