SELECT count(*) FROM students WHERE student_usi IS NULL
