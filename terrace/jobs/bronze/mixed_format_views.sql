WITH schools AS (
    SELECT * FROM source_schools WHERE school_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY school_id ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT code_value AS category, school_year, count(*) AS associations,
    count(DISTINCT student_usi) AS students
FROM school_associations
LEFT JOIN schools USING (school_id)
LEFT JOIN code_values ON code_id = category_id
GROUP BY ALL
