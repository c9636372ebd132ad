WITH changes AS (
    SELECT 'source_students' AS table_name, load_date, modified_at FROM source_students
    UNION ALL SELECT 'source_schools', load_date, modified_at FROM source_schools
    UNION ALL SELECT 'source_enrollments', load_date, modified_at FROM source_enrollments
), delays AS (
    SELECT table_name, (load_date - modified_at::DATE)::INT AS delay_days,
        cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS share_arrived
    FROM changes
)
SELECT table_name, delay_days, count(*) AS row_count, share_arrived FROM delays GROUP BY ALL
