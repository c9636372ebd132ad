WITH logged AS (
    SELECT batch_id, last(row_count ORDER BY logged_at, row_count) AS logged_rows FROM run_log
    WHERE pipeline_name = 'enrollment_daily' AND step_name = 'enrollments'
        AND event_name = 'STEP_END' AND batch_id IS NOT NULL AND row_count IS NOT NULL
    GROUP BY batch_id
)
SELECT batch_id, count(change_id) AS stored_rows, logged_rows,
    CASE WHEN logged_rows IS NULL THEN 'unlogged' WHEN logged_rows = stored_rows THEN 'matched'
        WHEN stored_rows = 0 AND logged_rows > 0 THEN 'lost' ELSE 'mismatched' END AS status
FROM source_enrollments FULL JOIN logged USING (batch_id) GROUP BY batch_id, logged_rows
