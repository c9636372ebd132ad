SELECT DISTINCT pipeline_name, batch_id, step_name, logged_at AS started_at FROM run_log s
WHERE event_name = 'STEP_START'
    AND pipeline_name IS NOT NULL AND batch_id IS NOT NULL AND step_name IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM run_log e
        WHERE e.event_name IN ('STEP_END', 'STEP_FAIL') AND e.pipeline_name = s.pipeline_name
            AND e.batch_id = s.batch_id AND e.step_name = s.step_name
            AND e.logged_at BETWEEN s.logged_at AND s.logged_at + INTERVAL 30 MINUTE)
