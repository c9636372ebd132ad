WITH latest AS (
    SELECT * FROM source_schools WHERE school_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY school_id ORDER BY modified_at DESC, change_id DESC) = 1
), judged AS (
    SELECT t.*, current_flag = 1 AND school_id IS NOT NULL AND (
        t.school_name IS DISTINCT FROM s.school_name OR t.address IS DISTINCT FROM s.address)
        AS closes
    FROM target_schools t LEFT JOIN latest s ON school_id = school_key
)
SELECT school_key, school_name, address, start_date,
    if(closes, DATE '2025-09-01', end_date) AS end_date, if(closes, 0, current_flag) AS current_flag
FROM judged
UNION ALL
SELECT school_id, school_name, address, DATE '2025-09-01', NULL, 1 FROM latest
WHERE school_id NOT IN (SELECT school_key FROM judged WHERE current_flag = 1 AND NOT closes)
