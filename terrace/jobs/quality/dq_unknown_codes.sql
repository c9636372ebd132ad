WITH uses(table_name, column_name, code_set, code_id) AS (
    SELECT 'source_students', 'language_id', 'language', language_id FROM source_students
    UNION ALL
    SELECT 'source_schools', 'category_id', 'school_category', category_id FROM source_schools
    UNION ALL
    SELECT 'school_associations', 'entry_type_id', 'entry_type', entry_type_id
    FROM school_associations
    UNION ALL
    SELECT 'school_associations', 'exit_type_id', 'exit_type', exit_type_id FROM school_associations
)
SELECT table_name, column_name, code_id, count(*) AS row_count
FROM uses ANTI JOIN code_values USING (code_set, code_id) WHERE code_id IS NOT NULL GROUP BY ALL
