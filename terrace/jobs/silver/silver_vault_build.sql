WITH daily AS (
    SELECT *, [first_name, last_surname, birth_date, email, language_id::VARCHAR] AS attributes
    FROM source_students WHERE student_usi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_usi, load_date ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT 'hub_student' AS vault_table, student_usi AS student_id, NULL::BIGINT AS school_id,
    min(load_date) AS load_date
FROM daily GROUP BY student_usi
UNION ALL
SELECT 'hub_school', NULL, school_id, min(load_date)
FROM source_schools WHERE school_id IS NOT NULL GROUP BY school_id
UNION ALL
SELECT 'link_enrollment', student_key, school_key, min(load_date) FROM source_enrollments
WHERE student_key IN (SELECT student_usi FROM source_students)
    AND school_key IN (SELECT school_id FROM source_schools)
GROUP BY student_key, school_key
UNION ALL
SELECT 'sat_student_demographics', student_usi, NULL, load_date FROM daily
QUALIFY attributes IS DISTINCT FROM
    lag(attributes) OVER (PARTITION BY student_usi ORDER BY load_date)
