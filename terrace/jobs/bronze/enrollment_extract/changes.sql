SELECT "change_id", "enrollment_key", "student_key" AS "student_id", "school_key" AS "school_id",
    "enrollment_status", "enrollment_date", "graduation_date", "modified_at", "load_date", "batch_id"
FROM source_enrollments
WHERE "enrollment_key" IS NOT NULL AND "load_date" BETWEEN {first_night} AND {last_night}
