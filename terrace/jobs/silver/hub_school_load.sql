WITH mentions AS (
    SELECT school_id, load_date, 'source_schools' AS record_source FROM source_schools
    UNION ALL
    SELECT school_key, load_date, 'source_enrollments' FROM source_enrollments
)
SELECT school_id, sha256(length(school_id::VARCHAR) || ':' || school_id) AS hub_key,
    load_date, record_source
FROM mentions WHERE school_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY load_date, record_source DESC) = 1
