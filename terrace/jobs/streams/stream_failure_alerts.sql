WITH failed AS (
    SELECT DISTINCT pipeline_name, batch_id, step_name, logged_at,
        time_bucket(INTERVAL 30 MINUTE, logged_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM run_log WHERE event_name = 'STEP_FAIL' AND pipeline_name IS NOT NULL
)
SELECT pipeline_name, window_start, count(*) AS failures,
    min(logged_at) AS first_failure_at, max(logged_at) AS last_failure_at
FROM failed GROUP BY ALL HAVING count(*) >= 3
