SELECT student_usi, school_id, entry_date, count(*) AS row_count,
    min(association_id) AS first_association_id,
    count(DISTINCT (school_year, exit_date, grade_level, entry_type_id, exit_type_id)) AS variants
FROM school_associations GROUP BY ALL HAVING count(*) > 1
