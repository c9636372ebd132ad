WITH stays AS (
    SELECT student_usi, school_id, entry_date, exit_date FROM school_associations
    WHERE student_usi IS NOT NULL AND school_id IS NOT NULL
        AND entry_date <= coalesce(exit_date, entry_date)
), turning_days AS (
    SELECT student_usi, entry_date AS first_day FROM stays
    UNION
    SELECT student_usi, exit_date + 1 FROM stays WHERE exit_date IS NOT NULL
), counted AS (
    SELECT d.student_usi, first_day, count(DISTINCT school_id) AS schools
    FROM turning_days d LEFT JOIN stays s ON s.student_usi = d.student_usi
        AND first_day BETWEEN entry_date AND coalesce(exit_date, DATE 'infinity')
    GROUP BY d.student_usi, first_day
), spans AS (
    SELECT * FROM counted
    QUALIFY schools IS DISTINCT FROM lag(schools) OVER (PARTITION BY student_usi ORDER BY first_day)
)
SELECT student_usi, first_day,
    lead(first_day) OVER (PARTITION BY student_usi ORDER BY first_day) - 1 AS last_day, schools
FROM spans QUALIFY schools > 1
