WITH hub AS (
    SELECT student_usi FROM source_students WHERE student_usi IS NOT NULL
    UNION
    SELECT student_key FROM target_students
), demographics AS (
    SELECT * FROM source_students
    QUALIFY row_number() OVER (
        PARTITION BY student_usi ORDER BY load_date DESC, modified_at DESC, change_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY student_usi) AS dim_student_id, student_usi AS student_id,
    first_name, last_surname, email, change_id IS NOT NULL AS has_demographics
FROM hub LEFT JOIN demographics USING (student_usi)
