WITH versions AS (
    SELECT *, lead(start_date) OVER (PARTITION BY school_key ORDER BY start_date, version_id)
        AS next_start
    FROM target_schools
)
SELECT school_key, count(*) AS versions, count(*) FILTER (current_flag = 1) AS current_rows,
    count(next_start) FILTER (end_date IS NULL OR end_date > next_start) AS overlap_rows,
    count(*) FILTER (end_date < next_start) AS gap_rows,
    count(*) FILTER (end_date <= start_date) AS bad_ranges,
    count(*) FILTER (NOT (current_flag = 1 AND end_date IS NULL)
        AND NOT (current_flag = 0 AND end_date IS NOT NULL)) AS bad_flags,
    current_rows = 1 AND overlap_rows + gap_rows + bad_ranges + bad_flags = 0 AS passed
FROM versions GROUP BY school_key
