SELECT school_key, count(*) AS changes,
    count(*) FILTER (contains(remark, ';')) AS with_semicolon,
    count(*) FILTER (contains(remark, '--')) AS with_dashes, 'a;--b' AS tag
FROM (SELECT DISTINCT * FROM source_enrollments)
WHERE contains(remark, ';') OR contains(remark, '--') GROUP BY school_key
