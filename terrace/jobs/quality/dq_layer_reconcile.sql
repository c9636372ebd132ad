WITH fates AS (
    SELECT batch_id, CASE
        WHEN row_number() OVER (PARTITION BY change_id) > 1 THEN 'repeated'
        WHEN enrollment_key IS NULL THEN 'keyless'
        WHEN rank() OVER (PARTITION BY enrollment_key ORDER BY modified_at DESC, change_id DESC) > 1
            THEN 'superseded'
        WHEN enrollment_date > graduation_date THEN 'bad_dates' ELSE 'published' END AS fate
    FROM source_enrollments
)
SELECT batch_id, count(*) AS received,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'keyless') AS keyless,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'bad_dates') AS bad_dates,
    count(*) FILTER (fate = 'published') AS published
FROM fates GROUP BY batch_id
