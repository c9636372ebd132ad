WITH stays AS (
    SELECT *, coalesce(exit_date, DATE 'infinity') AS last_day,
        max(coalesce(exit_date + 120, DATE 'infinity')) OVER (
            PARTITION BY student_usi, school_id ORDER BY entry_date, association_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM school_associations
    WHERE student_usi IS NOT NULL AND school_id IS NOT NULL
        AND entry_date <= coalesce(exit_date, entry_date)
), numbered AS (
    SELECT *, sum(if(entry_date <= reach, 0, 1)) OVER (
        PARTITION BY student_usi, school_id ORDER BY entry_date, association_id) AS period_no
    FROM stays
)
SELECT student_usi, school_id, min(entry_date) AS start_date,
    nullif(max(last_day), DATE 'infinity') AS end_date, count(*) AS associations
FROM numbered GROUP BY student_usi, school_id, period_no
