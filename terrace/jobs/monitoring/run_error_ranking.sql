WITH kinds AS (
    SELECT step_name, if(error_message IS NULL, '(none)',
            regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g')) AS signature,
        count(*) AS failures, count(DISTINCT pipeline_name) AS flows, max(logged_at) AS last_seen
    FROM (SELECT DISTINCT * FROM run_log) WHERE event_name = 'STEP_FAIL' AND step_name IS NOT NULL
    GROUP BY ALL
)
SELECT step_name,
    row_number() OVER (PARTITION BY step_name ORDER BY failures DESC, signature)::INT AS error_rank,
    signature, failures, flows, last_seen
FROM kinds QUALIFY error_rank <= 3
