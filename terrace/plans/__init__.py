"""Pipeline orchestration: SQL transforms, multi-step flows, nightly runs and the run log."""
