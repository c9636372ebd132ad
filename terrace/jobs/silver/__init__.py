"""Silver layer: the Data Vault of students, schools and enrollments."""
