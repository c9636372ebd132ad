SELECT last_surname, count(*) AS student_count FROM source_students GROUP BY last_surname
