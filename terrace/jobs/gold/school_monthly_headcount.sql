WITH censuses AS (
    SELECT unnest(generate_series(DATE '2023-09-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
        AS census_date
), covered AS (
    SELECT DISTINCT school_id, student_usi, census_date
    FROM school_associations
    JOIN censuses ON census_date BETWEEN entry_date AND coalesce(exit_date, DATE 'infinity')
    WHERE school_id IS NOT NULL AND student_usi IS NOT NULL
)
SELECT c.school_id, c.census_date, count(*) AS students,
    if(c.census_date > DATE '2023-09-01', count(*) - count(p.student_usi), NULL) AS new_students
FROM covered c LEFT JOIN covered p ON c.school_id = p.school_id AND c.student_usi = p.student_usi
    AND p.census_date = c.census_date - INTERVAL 1 MONTH
GROUP BY c.school_id, c.census_date
