WITH latest AS (
    SELECT * FROM source_students WHERE student_usi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_usi ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT student_key, first_name, last_name, email, last_updated
FROM target_students ANTI JOIN latest ON student_usi = student_key
UNION ALL
SELECT student_usi, first_name, last_surname, email, TIMESTAMP '2025-09-01' FROM latest
