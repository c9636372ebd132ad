WITH lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1 AS is_header
    FROM csv_lines WHERE entity = 'student'
)
SELECT record.fields[list_position(header.fields, 'StudentUSI')] AS student_usi,
    record.fields[list_position(header.fields, 'LastSurname')] AS last_surname,
    record.fields[list_position(header.fields, 'Email')] AS email,
    record.fields[list_position(header.fields, 'Homeroom')] AS homeroom
FROM lines AS record JOIN lines AS header USING (file_name)
WHERE header.is_header AND NOT record.is_header AND trim(record.line_text, ' ') <> ''
