WITH outcomes AS (
    SELECT step_name, count(DISTINCT logged_at) FILTER (event_name = 'STEP_FAIL') AS failures,
        bool_or(event_name = 'STEP_END') AS finished
    FROM run_log WHERE pipeline_name IS NOT NULL AND batch_id IS NOT NULL AND step_name IS NOT NULL
    GROUP BY pipeline_name, batch_id, step_name
), counts AS (
    SELECT step_name, failures, count(*) FILTER (finished) AS recovered,
        count(*) FILTER (NOT finished) AS abandoned,
        (SELECT count(*) FROM outcomes worse
            WHERE worse.step_name = o.step_name AND worse.failures >= o.failures) AS executions
    FROM outcomes o WHERE failures > 0 GROUP BY step_name, failures
)
SELECT *, recovered / executions AS recovery_rate FROM counts
