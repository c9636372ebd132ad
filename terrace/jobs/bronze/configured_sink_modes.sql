WITH kept AS (
    SELECT *, unnest(if(load_date < DATE '2025-07-01',
        ['append', 'ignore', 'error'], ['append', 'overwrite'])) AS write_mode
    FROM source_schools
)
SELECT unnest(['parquet', 'json']) AS sink_format, write_mode,
    change_id, school_id, school_name, address, modified_at, load_date
FROM kept
