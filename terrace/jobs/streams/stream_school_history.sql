WITH states AS (
    SELECT * FROM source_schools WHERE school_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school_id, modified_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT * FROM states QUALIFY [school_name, address] IS DISTINCT FROM
        lag([school_name, address]) OVER (PARTITION BY school_id ORDER BY modified_at)
)
SELECT school_id, modified_at AS valid_from,
    lead(modified_at) OVER (PARTITION BY school_id ORDER BY modified_at) AS valid_to,
    school_name, address, (valid_to IS NULL)::INT AS current_flag
FROM versions
