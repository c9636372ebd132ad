WITH RECURSIVE edges AS (
    SELECT DISTINCT pipeline_name, step_name, upstream_step
    FROM (SELECT *, unnest(depends_on) AS upstream_step FROM flow_steps)
    WHERE upstream_step IS NOT NULL
), paths(pipeline_name, step_name, upstream_step, distance)
    USING KEY (pipeline_name, step_name, upstream_step) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.pipeline_name, p.step_name, e.upstream_step, p.distance + 1
    FROM paths p JOIN edges e ON e.pipeline_name = p.pipeline_name AND e.step_name = p.upstream_step
    ANTI JOIN recurring.paths known ON known.pipeline_name = p.pipeline_name
        AND known.step_name = p.step_name AND known.upstream_step = e.upstream_step
), states AS (
    SELECT pipeline_name, batch_id, step_name, bool_or(event_name = 'STEP_END') AS done
    FROM run_log WHERE batch_id IS NOT NULL AND event_name IN ('STEP_END', 'STEP_FAIL') GROUP BY ALL
), affected AS (
    SELECT p.pipeline_name, batch_id, p.step_name, count(*) AS broken_upstreams,
        min(distance) AS distance
    FROM states s
    JOIN paths p ON s.pipeline_name = p.pipeline_name AND s.step_name = p.upstream_step
    WHERE NOT done AND p.step_name <> p.upstream_step GROUP BY ALL
)
SELECT affected.*, done IS TRUE AS ran_anyway
FROM affected LEFT JOIN states USING (pipeline_name, batch_id, step_name)
