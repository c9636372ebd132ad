SELECT count(*) FROM fact_enrollment WHERE enrollment_date > graduation_date
