WITH known AS (
    SELECT *, modified_at::DATE AS start_date,
        unnest(if(load_date < DATE '2025-08-01', ['old', 'new'], ['new'])) AS side
    FROM source_enrollments WHERE enrollment_key IS NOT NULL AND modified_at < DATE '2025-08-01'
), daily AS (
    SELECT * FROM known QUALIFY row_number() OVER (
        PARTITION BY side, enrollment_key, start_date ORDER BY modified_at DESC, change_id DESC) = 1
), openings AS (
    SELECT * FROM daily QUALIFY [enrollment_status] IS DISTINCT FROM
        lag([enrollment_status]) OVER (PARTITION BY side, enrollment_key ORDER BY start_date)
), versions AS (
    SELECT *, lead(start_date) OVER (PARTITION BY side, enrollment_key ORDER BY start_date)
        AS end_date
    FROM openings
)
SELECT enrollment_key, start_date,
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END
        AS action,
    o.enrollment_status AS old_status, n.enrollment_status AS new_status,
    o.end_date AS old_end_date, n.end_date AS new_end_date
FROM (SELECT * FROM versions WHERE side = 'old') o
FULL JOIN (SELECT * FROM versions WHERE side = 'new') n USING (enrollment_key, start_date)
WHERE action <> 'changed' OR old_status IS DISTINCT FROM new_status
    OR old_end_date IS DISTINCT FROM new_end_date
