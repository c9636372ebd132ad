WITH executions AS (
    SELECT DISTINCT pipeline_name, step_name, logged_at, duration_sec FROM run_log
    WHERE event_name = 'STEP_END' AND pipeline_name IS NOT NULL AND step_name IS NOT NULL
        AND isfinite(duration_sec) AND duration_sec > 0
)
SELECT *, quantile_disc(duration_sec, 0.5) OVER recent AS baseline_sec FROM executions
WINDOW recent AS (PARTITION BY pipeline_name, step_name ORDER BY logged_at, duration_sec
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND duration_sec > 3 * baseline_sec
