WITH judged AS (
    SELECT *, concat_ws(',',
        if(coalesce(trim(enrollment_key, ' '), '') = '', 'no_key', NULL),
        if(student_key IS NULL, 'no_student', NULL),
        if(school_key IS NULL, 'no_school', NULL),
        if(enrollment_date > graduation_date, 'bad_dates', NULL)) AS faults
    FROM source_enrollments
)
SELECT change_id, enrollment_key, if(faults = '', 'kept', 'rejected') AS destination,
    nullif(faults, '') AS reasons
FROM judged
