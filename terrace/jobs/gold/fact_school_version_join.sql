SELECT change_id, e.school_key, enrollment_date, version_id, school_name
FROM source_enrollments e LEFT JOIN target_schools s ON e.school_key = s.school_key
    AND start_date <= enrollment_date AND enrollment_date < coalesce(end_date, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY start_date DESC, version_id DESC) = 1
