SELECT DISTINCT change_id, enrollment_key, enrollment_status, modified_at, batch_id
FROM source_enrollments
