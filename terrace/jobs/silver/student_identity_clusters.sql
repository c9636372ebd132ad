WITH RECURSIVE ids AS (
    SELECT DISTINCT student_usi, trim(student_unique_id, ' ') AS public_id FROM source_students
    WHERE student_usi IS NOT NULL
), spokes AS (
    SELECT student_usi AS a, min(student_usi) OVER (PARTITION BY public_id) AS b
    FROM ids WHERE NOT regexp_full_match(public_id, '0*')
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached(origin, student_usi) AS (
    SELECT student_usi, student_usi FROM ids ANTI JOIN spokes ON student_usi = a AND b < a
    UNION
    SELECT origin, b FROM reached JOIN links ON student_usi = a WHERE b > origin
)
SELECT student_usi, min(origin) AS master_usi,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY student_usi
