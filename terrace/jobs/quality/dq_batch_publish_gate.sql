SELECT batch_id, count(*) AS row_count,
    count(*) FILTER (enrollment_key IS NULL OR student_key IS NULL OR school_key IS NULL)
        AS null_keys,
    count(*) FILTER (enrollment_date > graduation_date) AS bad_dates,
    null_keys = 0 AND bad_dates = 0 AS published, if(published, row_count, 0) AS published_rows
FROM source_enrollments GROUP BY batch_id
