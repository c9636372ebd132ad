WITH audits AS (SELECT make_date(unnest(generate_series(2019, 2024)), 10, 1) AS as_of_date)
SELECT as_of_date, school_key, version_id, school_name, address,
    count(*) OVER (PARTITION BY as_of_date, school_key) AS valid_versions
FROM target_schools
JOIN audits ON start_date <= as_of_date AND as_of_date < coalesce(end_date, DATE 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY as_of_date, school_key ORDER BY start_date DESC, version_id DESC) = 1
