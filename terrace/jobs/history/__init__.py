"""Jobs that merge change feeds into target tables, and maintain and query their history."""
