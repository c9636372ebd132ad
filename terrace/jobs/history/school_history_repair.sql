WITH daily AS (
    SELECT * FROM target_schools
    QUALIFY version_id = max(version_id) OVER (PARTITION BY school_key, start_date)
), versions AS (
    SELECT * EXCLUDE (end_date, current_flag) FROM daily
    QUALIFY [school_name, address] IS DISTINCT FROM
        lag([school_name, address]) OVER (PARTITION BY school_key ORDER BY start_date)
)
SELECT *, lead(start_date) OVER (PARTITION BY school_key ORDER BY start_date) AS end_date,
    (end_date IS NULL)::INT AS current_flag
FROM versions
