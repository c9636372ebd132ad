WITH schools AS (
    SELECT school_key, max(version_id) AS school_version_id
    FROM target_schools WHERE current_flag = 1 GROUP BY school_key
)
SELECT change_id, enrollment_key, dim_student_id, school_version_id,
    dim_student_id IS NOT NULL AND school_version_id IS NOT NULL AS resolved
FROM source_enrollments
LEFT JOIN target_students USING (student_key)
LEFT JOIN schools USING (school_key)
