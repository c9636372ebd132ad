WITH events AS (
    SELECT DISTINCT * FROM run_log WHERE batch_id IS NOT NULL
), runs AS (
    SELECT pipeline_name, batch_id,
        coalesce(list(step_name) FILTER (event_name = 'STEP_END'), []) AS done,
        coalesce(list(step_name) FILTER (event_name = 'STEP_FAIL'), []) AS failed
    FROM events GROUP BY ALL
), steps AS (
    SELECT pipeline_name, step_name, list_distinct(flatten(list(coalesce(depends_on, [])))) AS needs
    FROM flow_steps GROUP BY ALL
)
SELECT pipeline_name, batch_id, step_name,
    len(list_filter(failed, lambda s: s = step_name)) AS failures,
    len(list_filter(needs, lambda s: NOT list_contains(done, s))) AS waiting_for,
    waiting_for = 0 AS ready
FROM runs JOIN steps USING (pipeline_name) WHERE NOT list_contains(done, step_name)
