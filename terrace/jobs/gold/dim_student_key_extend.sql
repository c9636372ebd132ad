SELECT student_key, dim_student_id, false AS is_new FROM target_students
UNION ALL
SELECT student_usi, (SELECT coalesce(max(dim_student_id), 0) FROM target_students)
    + row_number() OVER (ORDER BY student_usi), true
FROM source_students ANTI JOIN target_students ON student_usi = student_key
WHERE student_usi IS NOT NULL GROUP BY student_usi
