SELECT modified_at::DATE AS change_date, count(*) AS row_count,
    count(*) - count(enrollment_key) AS null_keys,
    count(*) - count(enrollment_status) AS null_statuses,
    count(*) FILTER (enrollment_date > graduation_date) AS bad_dates,
    count(*) FILTER (load_date > modified_at::DATE + 2) AS late_rows,
    greatest(null_keys, null_statuses, bad_dates) * 10 > row_count AS alert
FROM source_enrollments GROUP BY change_date
