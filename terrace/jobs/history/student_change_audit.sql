WITH cells AS (
    SELECT DISTINCT change_id, student_usi, modified_at,
        unnest(['first_name', 'last_surname', 'email']) AS column_name,
        unnest([first_name, last_surname, email]) AS new_value
    FROM source_students WHERE student_usi IS NOT NULL
)
SELECT change_id, column_name, student_usi, modified_at,
    lag(new_value) OVER in_order AS old_value, new_value
FROM cells
WINDOW in_order AS (PARTITION BY student_usi, column_name ORDER BY modified_at, change_id)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
