WITH students AS (FROM source_students WHERE student_usi IS NOT NULL), hub AS (
    SELECT student_key, load_date FROM target_students UNION ALL (SELECT DISTINCT student_usi, load_date FROM students)
), fact AS (SELECT DISTINCT * FROM source_enrollments), checks AS (
    SELECT 'students' AS step_name, 'row_count' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM students
    UNION ALL SELECT 'students', 'keys_filled', 0, true
    UNION ALL SELECT 'hub_student', 'unique_keys', count(*), count(*) = 0 FROM (SELECT 1 FROM hub GROUP BY student_key HAVING count(*) > 1)
    UNION ALL SELECT 'fact_enrollment', 'valid_dates', count(*), count(*) = 0 FROM fact WHERE enrollment_date > graduation_date
    UNION ALL SELECT 'fact_enrollment', 'row_count', count(*), count(*) > 0 FROM fact
), sizes AS (
    SELECT 'students' AS step_name, count(*) AS published, 0 AS held FROM students
    UNION ALL SELECT 'hub_student', count(*), (SELECT count(*) FROM target_students) FROM hub
    UNION ALL SELECT 'fact_enrollment', count(*), 0 FROM fact
)
SELECT checks.*, if(bool_and(passed) OVER (PARTITION BY step_name), published, held) AS visible_rows
FROM checks JOIN sizes USING (step_name)
