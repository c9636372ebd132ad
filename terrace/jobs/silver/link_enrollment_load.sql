WITH pairs AS (
    SELECT student_key AS student_id, school_key AS school_id, min(load_date) AS load_date,
        length(student_key::VARCHAR) || ':' || student_key AS student_text,
        length(school_key::VARCHAR) || ':' || school_key AS school_text
    FROM source_enrollments WHERE student_key IS NOT NULL AND school_key IS NOT NULL
    GROUP BY student_key, school_key
)
SELECT student_id, school_id, sha256(student_text || school_text) AS link_key,
    sha256(student_text) AS student_hub_key, sha256(school_text) AS school_hub_key, load_date
FROM pairs
