SELECT count(*) FROM students
