SELECT enrollment_key, state.*
FROM (
    SELECT enrollment_key, max_by(
        struct(student_id, school_id, enrollment_status, enrollment_date, graduation_date), load_date
    ) AS state
    FROM sat_enrollment GROUP BY enrollment_key
)
