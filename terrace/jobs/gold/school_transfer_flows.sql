WITH stays AS (
    SELECT student_usi, school_id AS to_school_id, lag(school_id) OVER (
        PARTITION BY student_usi ORDER BY entry_date, school_id) AS from_school_id
    FROM school_associations
    WHERE student_usi IS NOT NULL AND school_id IS NOT NULL AND entry_date IS NOT NULL
)
SELECT from_school_id, to_school_id, count(*) AS moves, count(DISTINCT student_usi) AS students,
    count(*) / sum(count(*)) OVER (PARTITION BY from_school_id) AS share
FROM stays WHERE from_school_id <> to_school_id GROUP BY from_school_id, to_school_id
