"""Data quality: checks that gate publishing, and audits that diagnose data errors."""
