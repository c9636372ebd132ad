"""Model-based data quality checks for errors that no explicit rule covers."""
