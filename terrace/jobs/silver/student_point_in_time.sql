WITH daily AS (
    SELECT student_usi, load_date, [first_name, last_surname] AS full_name, [email] AS contact
    FROM source_students WHERE student_usi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_usi, load_date ORDER BY modified_at DESC, change_id DESC) = 1
), entries AS (
    SELECT *, full_name IS DISTINCT FROM lag(full_name) OVER loads AS new_name,
        contact IS DISTINCT FROM lag(contact) OVER loads AS new_contact
    FROM daily WINDOW loads AS (PARTITION BY student_usi ORDER BY load_date)
), snapshots AS (
    SELECT unnest(['2025-05-31', '2025-06-30', '2025-07-31', '2025-08-31'])::DATE AS snapshot_date
)
SELECT student_usi AS student_id, snapshot_date,
    max(load_date) FILTER (new_name) AS names_load_date,
    max(load_date) FILTER (new_contact) AS contact_load_date
FROM entries JOIN snapshots ON load_date <= snapshot_date GROUP BY ALL
