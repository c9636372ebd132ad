"""End-to-end flows from source feed to report, and SQL-based transforms."""
