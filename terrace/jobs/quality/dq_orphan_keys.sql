WITH orphans AS (
    SELECT 'source_enrollments' AS child_table, 'student_key' AS child_column,
        student_key AS missing_key
    FROM source_enrollments ANTI JOIN source_students ON student_key = student_usi
    UNION ALL
    SELECT 'source_enrollments', 'school_key', school_key
    FROM source_enrollments ANTI JOIN source_schools ON school_key = school_id
    UNION ALL
    SELECT 'school_associations', 'student_usi', student_usi
    FROM school_associations ANTI JOIN source_students USING (student_usi)
    UNION ALL
    SELECT 'school_associations', 'school_id', school_id
    FROM school_associations ANTI JOIN source_schools USING (school_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
