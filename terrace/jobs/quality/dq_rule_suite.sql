WITH cells AS (
    SELECT 'source_students' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM source_students)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'source_schools', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM source_schools)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'source_enrollments', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM source_enrollments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'target_students', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM target_students)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, 0 FROM information_schema.columns
    WHERE table_name
        IN ('source_students', 'source_schools', 'source_enrollments', 'target_students')
), per_column AS (
    SELECT table_name, column_name, sum(n) AS all_rows, sum(n) FILTER (cell IS NULL) AS null_count,
        count(cell) AS distinct_count, count(cell) FILTER (n > 1) AS duplicate_keys
    FROM counts GROUP BY ALL
), measured AS (
    SELECT rule_id,
        CASE rule_kind WHEN 'row_count' THEN row_count WHEN 'null_count' THEN null_count
            WHEN 'distinct_count' THEN distinct_count WHEN 'duplicate_keys' THEN duplicate_keys
            END::BIGINT AS metric,
        CASE check_operator WHEN '==' THEN metric = expected WHEN '!=' THEN metric <> expected
            WHEN '<' THEN metric < expected WHEN '<=' THEN metric <= expected
            WHEN '>' THEN metric > expected WHEN '>=' THEN metric >= expected END AS verdict
    FROM dq_rules
    LEFT JOIN per_column USING (table_name, column_name)
    LEFT JOIN (SELECT DISTINCT table_name, all_rows AS row_count FROM per_column) USING (table_name)
)
SELECT rule_id, if(verdict IS NULL, NULL, metric) AS observed,
    CASE verdict WHEN true THEN 'passed' WHEN false THEN 'failed' ELSE 'invalid' END AS status
FROM measured
