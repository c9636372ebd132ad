WITH latest AS (
    SELECT * FROM source_enrollments WHERE enrollment_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_key ORDER BY modified_at DESC, change_id DESC) = 1
), schools AS (
    SELECT * FROM source_schools WHERE school_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY school_id ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT CASE grouping(district_id, school_key)
        WHEN 0 THEN 'school' WHEN 1 THEN 'district' ELSE 'total' END AS level,
    district_id, school_key, count(*) AS enrollments, count(DISTINCT student_key) AS students
FROM latest LEFT JOIN schools ON school_id = school_key
GROUP BY ROLLUP (district_id, school_key) HAVING count(*) > 0
