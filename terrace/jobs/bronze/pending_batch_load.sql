WITH events AS (
    SELECT batch_id, event_name FROM run_log
    WHERE pipeline_name = 'enrollment_daily' AND step_name = 'enrollments' AND batch_id IS NOT NULL
)
SELECT batch_id,
    CASE WHEN batch_id IN (SELECT batch_id FROM events WHERE event_name = 'STEP_FAIL') THEN 'failed'
        WHEN batch_id IN (SELECT batch_id FROM events WHERE event_name = 'STEP_START')
        THEN 'started' ELSE 'unseen' END AS prior_state,
    count(*) AS row_count
FROM source_enrollments
WHERE batch_id NOT IN (SELECT batch_id FROM events WHERE event_name = 'STEP_END')
GROUP BY batch_id
