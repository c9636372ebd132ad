WITH arrivals AS (
    SELECT student_usi, min(load_date) AS arrival FROM source_students GROUP BY student_usi
)
SELECT student_key, min(load_date) AS placeholder_date, count(DISTINCT change_id) AS early_changes,
    arrival AS resolved_date, (arrival - min(load_date))::INT AS wait_days
FROM source_enrollments LEFT JOIN arrivals ON student_usi = student_key
WHERE student_key IS NOT NULL AND (arrival IS NULL OR arrival > load_date)
GROUP BY student_key, arrival
