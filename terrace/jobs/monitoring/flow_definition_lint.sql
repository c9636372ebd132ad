WITH RECURSIVE edges AS (
    SELECT DISTINCT pipeline_name, step_name, upstream_step
    FROM (SELECT *, unnest(depends_on) AS upstream_step FROM flow_steps)
    WHERE upstream_step IS NOT NULL
), paths AS (
    SELECT * FROM edges
    UNION
    SELECT p.pipeline_name, p.step_name, e.upstream_step
    FROM paths p JOIN edges e ON e.pipeline_name = p.pipeline_name AND e.step_name = p.upstream_step
), steps AS (
    SELECT pipeline_name, step_name, count(*) AS definitions,
        min(list_position(['bronze', 'silver', 'gold'], stage_name)) AS stage
    FROM flow_steps GROUP BY ALL
)
SELECT e.pipeline_name, e.step_name, if(u.step_name IS NULL, 'undefined', 'later_stage') AS mistake,
    upstream_step
FROM edges e JOIN steps s USING (pipeline_name, step_name)
LEFT JOIN steps u ON u.pipeline_name = e.pipeline_name AND u.step_name = upstream_step
WHERE u.step_name IS NULL OR u.stage > s.stage
UNION ALL
SELECT pipeline_name, step_name, 'defined_twice', NULL FROM steps WHERE definitions > 1
UNION ALL
SELECT pipeline_name, step_name, 'on_cycle', NULL FROM paths WHERE step_name = upstream_step
