WITH agreed(entity, header, width) AS (VALUES
    ('student', 'StudentUSI,StudentUniqueId,FirstName,LastSurname,BirthDate,Email', 6),
    ('school', 'SchoolId,SchoolName,Address,AttendanceRate,OpenedOn', 5),
    ('association', 'StudentUSI,SchoolId,EntryDate,GradeLevel', 4)
), lines AS (
    SELECT *, line_no > 1 AND trim(line_text, ' ') <> '' AS is_data, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM csv_lines JOIN agreed USING (entity)
)
SELECT entity, file_name,
    count(*) FILTER (line_no = 1) = 1 AND bool_or(line_no = 1 AND line_text = header) AS header_ok,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(fields) <> width) AS ragged_lines,
    header_ok AND data_lines > 0 AND ragged_lines = 0 AS passed
FROM lines GROUP BY entity, file_name
