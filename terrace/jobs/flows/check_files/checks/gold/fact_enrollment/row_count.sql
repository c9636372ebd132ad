SELECT count(*) FROM fact_enrollment
