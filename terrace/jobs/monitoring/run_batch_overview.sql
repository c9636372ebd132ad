SELECT pipeline_name, batch_id, min(logged_at) AS first_event_at, max(logged_at) AS last_event_at,
    count(*) FILTER (event_name = 'PIPELINE_START') AS launches,
    count(DISTINCT step_name) FILTER (event_name = 'STEP_END') AS steps_done,
    count(DISTINCT step_name) - steps_done AS steps_open,
    CASE WHEN count(*) FILTER (event_name = 'PIPELINE_END') = 0
        OR max(logged_at) FILTER (event_name = 'PIPELINE_START')
            > max(logged_at) FILTER (event_name = 'PIPELINE_END') THEN 'interrupted'
        WHEN steps_open > 0 THEN 'failed' ELSE 'success' END AS status
FROM (SELECT DISTINCT * FROM run_log) WHERE pipeline_name IS NOT NULL AND batch_id IS NOT NULL
GROUP BY pipeline_name, batch_id
