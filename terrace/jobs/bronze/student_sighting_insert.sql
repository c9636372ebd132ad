SELECT student_key AS student_id, load_date FROM target_students
UNION ALL
SELECT DISTINCT student_usi, load_date FROM source_students
