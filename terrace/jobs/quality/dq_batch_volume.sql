WITH loads AS (
    SELECT 'source_students' AS table_name, load_date, change_id FROM source_students
    UNION ALL SELECT 'source_schools', load_date, change_id FROM source_schools
    UNION ALL SELECT 'source_enrollments', load_date, change_id FROM source_enrollments
), nights AS (
    SELECT table_name,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY table_name
), counts AS (
    SELECT table_name, load_date, count(change_id) AS row_count
    FROM nights LEFT JOIN loads USING (table_name, load_date) GROUP BY ALL
)
SELECT *, if(count(*) OVER earlier = 7, median(row_count) OVER earlier, NULL)::BIGINT AS baseline,
    CASE WHEN row_count = 0 THEN 'missing' WHEN coalesce(baseline, 0) = 0 THEN 'unknown'
        WHEN row_count < baseline / 2 THEN 'short' WHEN row_count > 2 * baseline THEN 'surge'
        ELSE 'ok' END AS status
FROM counts
WINDOW earlier AS (
    PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
