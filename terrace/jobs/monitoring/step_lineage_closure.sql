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
)
SELECT *, EXISTS (
    SELECT 1 FROM flow_steps f
    WHERE f.pipeline_name = paths.pipeline_name AND f.step_name = paths.upstream_step) AS is_defined
FROM paths
