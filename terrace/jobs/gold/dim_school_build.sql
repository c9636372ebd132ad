SELECT row_number() OVER (ORDER BY school_id) AS dim_school_id, school_id,
    min(load_date) AS load_date
FROM source_schools WHERE school_id IS NOT NULL GROUP BY school_id
