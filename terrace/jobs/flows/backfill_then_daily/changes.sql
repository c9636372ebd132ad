-- A backfill takes what both happened and was loaded before the run date, a daily run the rest.
SELECT enrollment_key, enrollment_status, enrollment_date, modified_at, change_id
FROM feed
WHERE (greatest(load_date, date(modified_at)) < date(:run_date)) = (:run = 'backfill')
