WITH calendar AS (
    SELECT unnest(generate_series(min(enrollment_date), max(enrollment_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM target_enrollments
)
SELECT row_number() OVER (ORDER BY calendar_date) - 1 AS dim_date_id, calendar_date,
    (year(calendar_date) + if(month(calendar_date) >= 7, 1, 0))::INT AS school_year,
    isodow(calendar_date)::INT AS iso_weekday, count(enrollment_key) AS enrollments
FROM calendar LEFT JOIN target_enrollments ON enrollment_date = calendar_date
GROUP BY calendar_date
