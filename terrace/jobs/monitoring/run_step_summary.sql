WITH steps AS (
    SELECT pipeline_name, batch_id, step_name,
        count(*) FILTER (event_name = 'STEP_START') AS attempts,
        count(*) FILTER (event_name = 'STEP_FAIL') AS failures,
        count(*) FILTER (event_name = 'STEP_END') AS ends,
        max(logged_at) FILTER (event_name = 'STEP_START')
            > max(logged_at) FILTER (event_name = 'STEP_FAIL') AS restarted,
        max(duration_sec) FILTER (event_name = 'STEP_END' AND isfinite(duration_sec))
            AS duration_sec,
        max(row_count) FILTER (event_name = 'STEP_END') AS row_count,
        first(error_message ORDER BY logged_at DESC, error_message DESC NULLS LAST)
            FILTER (event_name = 'STEP_FAIL') AS last_error
    FROM (SELECT DISTINCT * FROM run_log)
    WHERE step_name IS NOT NULL AND event_name IN ('STEP_START', 'STEP_END', 'STEP_FAIL')
    GROUP BY ALL
)
SELECT pipeline_name, batch_id, step_name,
    CASE WHEN ends > 0 THEN 'success' WHEN failures > 0 AND restarted IS NOT TRUE THEN 'failed'
        ELSE 'unfinished' END AS status,
    attempts, failures, duration_sec, row_count,
    if(status = 'failed', last_error, NULL) AS error_message
FROM steps
