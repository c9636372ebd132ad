WITH schools AS (
    SELECT * FROM source_schools WHERE school_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY school_id ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT association_id, last_name AS student_name, school_name, category.code_value AS category,
    entry.code_value AS entry_type, leaving.code_value AS exit_type
FROM school_associations
LEFT JOIN target_students ON student_key = student_usi
LEFT JOIN schools USING (school_id)
LEFT JOIN code_values category ON category.code_id = category_id
LEFT JOIN code_values entry ON entry.code_id = entry_type_id
LEFT JOIN code_values leaving ON leaving.code_id = exit_type_id
