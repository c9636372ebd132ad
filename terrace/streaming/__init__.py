"""Structured Streaming utilities: available-now query runners, lake sinks and table replay."""
