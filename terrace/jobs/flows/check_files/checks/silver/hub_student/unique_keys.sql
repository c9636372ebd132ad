SELECT student_id, count(*) AS occurrences FROM hub_student GROUP BY student_id HAVING count(*) > 1
