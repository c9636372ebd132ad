WITH followed AS (
    SELECT a.school_id, a.school_year, bool_or(b.school_id = a.school_id) AS stays
    FROM school_associations a LEFT JOIN school_associations b
        ON b.student_usi = a.student_usi AND b.school_year = a.school_year + 1
    WHERE a.student_usi IS NOT NULL AND a.school_id IS NOT NULL AND a.school_year IS NOT NULL
    GROUP BY a.student_usi, a.school_id, a.school_year
)
SELECT school_id, school_year, count(*) AS students, count(*) FILTER (stays) AS stayed,
    count(*) FILTER (NOT stays) AS moved, count(*) FILTER (stays IS NULL) AS gone
FROM followed GROUP BY ALL
