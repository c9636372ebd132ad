WITH events AS (
    SELECT DISTINCT *,
        event_name = 'STEP_END' AND isfinite(duration_sec) AND duration_sec > 0 AS timed
    FROM run_log WHERE step_name IS NOT NULL AND event_name IN ('STEP_END', 'STEP_FAIL')
)
SELECT step_name, date_trunc('week', logged_at)::DATE AS week_start,
    count(*) FILTER (event_name = 'STEP_END') AS successes,
    count(*) FILTER (event_name = 'STEP_FAIL') AS failures, failures / count(*) AS failure_rate,
    avg(duration_sec) FILTER (timed) AS mean_duration_sec,
    sum(row_count) FILTER (timed AND row_count >= 0)
        / sum(duration_sec) FILTER (timed AND row_count >= 0) AS rows_per_sec
FROM events GROUP BY step_name, week_start
