WITH daily AS (
    SELECT *, [first_name, last_surname, birth_date, email, language_id::VARCHAR] AS attributes
    FROM source_students WHERE student_usi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_usi, load_date ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT student_usi AS student_id, load_date,
    sha256(array_to_string(
        list_transform(attributes, lambda a: coalesce(strlen(a) || ':' || a, '~')), ''))
        AS hash_diff,
    first_name, last_surname, birth_date, email, language_id
FROM daily
QUALIFY attributes IS DISTINCT FROM
    lag(attributes) OVER (PARTITION BY student_usi ORDER BY load_date)
