WITH padded AS (
    SELECT *, ' ' || chr(9) || chr(10) || chr(13) || chr(160) AS padding,
        trim(birth_date, padding) AS born
    FROM source_students
)
SELECT change_id, student_usi AS student_id,
    nullif(trim(student_unique_id, padding), '') AS student_unique_id,
    nullif(trim(first_name, padding), '') AS first_name,
    nullif(trim(last_surname, padding), '') AS last_name,
    if(regexp_full_match(born, '\d{4}-\d\d-\d\d') AND born >= '0001',
        try_cast(born AS DATE), NULL) AS birth_date,
    lower(nullif(trim(email, padding), '')) AS email
FROM padded
