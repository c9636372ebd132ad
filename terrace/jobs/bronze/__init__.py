"""Bronze layer: ingest raw tables, CSV exports and database extracts into the lake."""
